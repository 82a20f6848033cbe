"""In-play forecasts: useful, blind to the future, and fair to both sides."""

import math
from datetime import datetime, timezone

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from arenalytics.operators import dedup
from arenalytics.operators.live_forecasts import live_win_forecast
from arenalytics.plans import matches as plans
from arenalytics.sources.tables import read_table

CUTOFF = datetime(2024, 11, 1, tzinfo=timezone.utc)


def chances(df):
    return {(r.partition, r.offset): r.team_1_win_probability for r in df.collect()}


def close(one, other):
    return one.keys() == other.keys() and all(abs(one[k] - other[k]) < 1e-6 for k in one)


@pytest.fixture(scope="module")
def feed(spark, lake):
    return read_table(spark, lake, "match_feed")


@pytest.fixture(scope="module")
def got(spark, lake):
    return chances(plans.live_win_forecast(spark, lake))


def test_every_snapshot_has_a_useful_forecast(feed, got):
    live = feed.where("status = 'live'").where(F.col("started_at") >= F.lit(CUTOFF)).dropDuplicates(["partition", "offset"]).collect()
    assert got.keys() == {(r.partition, r.offset) for r in live}
    assert all(0 < p < 1 for p in got.values())
    decided = dedup.latest_matches(feed).where("status = 'finished' AND (winner_id = team_1_id OR winner_id = team_2_id)")
    won = {r.match_id: r.winner_id == r.team_1_id for r in decided.collect()}
    losses = [-math.log(p if won[r.match_id] else 1 - p) for r in live if r.match_id in won and (p := got[r.partition, r.offset])]
    assert sum(losses) / len(losses) < 0.3


def test_later_results_change_nothing(feed, got):
    later = (F.col("started_at") >= F.lit(CUTOFF)) & (F.col("status") == "finished")
    changed = feed.withColumns({
        "winner_id": F.when(later, F.col("team_2_id")).otherwise(F.col("winner_id")),
        "team_1_gold": F.when(later, F.lit(1)).otherwise(F.col("team_1_gold")),
        "finished_at": F.when(later, F.lit(CUTOFF) - F.expr("INTERVAL 9 DAYS")).otherwise(F.col("finished_at")),
    })
    assert close(chances(live_win_forecast(changed, CUTOFF)), got)


def test_swapped_teams_get_the_opposite_chance(feed, got):
    names = [c for c in feed.columns if c.startswith("team_1_")]
    other = {c: c.replace("team_1_", "team_2_") for c in names}
    swapped = feed.select(*[F.col({**other, **{b: a for a, b in other.items()}}.get(c, c)).alias(c) for c in feed.columns])
    assert close(chances(live_win_forecast(swapped, CUTOFF)), {k: 1 - p for k, p in got.items()})


def test_without_history_every_match_is_open(feed):
    start = datetime(2020, 1, 1, tzinfo=timezone.utc)
    assert {r[0] for r in live_win_forecast(feed, start).select("team_1_win_probability").distinct().collect()} == {0.5}


def test_forecasts_in_a_session_that_has_counted_rows(spark, feed, got):
    counted = Observation()
    spark.range(3).observe(counted, F.count("id").alias("rows")).collect()
    assert counted.get == {"rows": 3}
    assert close(chances(live_win_forecast(feed, CUTOFF)), got)
