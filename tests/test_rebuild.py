"""A rebuilt lake holds every message somewhere, and a second run leaves the same lake."""

import pytest
from pyspark.sql import functions as F

from arenalytics.operators import vendor
from arenalytics.plans import rebuild
from arenalytics.plans.families import FAMILIES
from arenalytics.session import fresh_dir
from arenalytics.sources.tables import read_table


def contents(spark, path):
    """Rows of a dataset in any order, as a count and a sum of hashes."""
    df = spark.read.parquet(path)
    return df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*sorted(df.columns)).cast("decimal(38,0)"))).first()


def test_every_message_is_accounted_for(spark, lake):
    out = fresh_dir(spark, "lake")
    rows = rebuild.lake_rebuild(spark, lake, out).collect()
    count = {row.dataset: row.row_count for row in rows}
    assert len(rows) == len(count) == 30
    assert {r.dataset for r in rows if r.layer == "gold"} == {view for views in FAMILIES.values() for view in views}
    log = read_table(spark, lake, "topic_log")
    judged = vendor.judged_payloads(log).where("_reason IS NULL")
    tests = judged.count() - vendor.accepted_silver_rows(judged).count()
    assert tests > 0
    assert count["messages"] == log.count() == count["matches"] + count["players"] + count["quarantine"] + tests
    archived = spark.read.schema(log.schema).parquet(f"{out}/bronze/messages")
    assert archived.select(*log.columns).exceptAll(log).count() == 0

    silver = spark.read.parquet(f"{out}/silver/matches").where("match_id <> ''")
    latest = spark.read.parquet(f"{out}/silver/latest_matches")
    assert count["latest_matches"] == latest.count() == silver.select("match_id").distinct().count()

    paths = [f"{out}/silver/latest_players", f"{out}/gold/match/team_performance", f"{out}/gold/player/player_win_rate", f"{out}/silver/quarantine"]
    before = [contents(spark, path) for path in paths]
    again = {row.dataset: row.row_count for row in rebuild.lake_rebuild(spark, lake, out).collect()}
    assert again == count and [contents(spark, path) for path in paths] == before


def test_a_failing_part_fails_the_run(spark, small_lake, monkeypatch):
    def broken(silver):
        raise RuntimeError("broken for the test")

    monkeypatch.setitem(FAMILIES["player"], "role_performance", broken)
    with pytest.raises(RuntimeError, match="broken for the test"):
        rebuild.lake_rebuild(spark, small_lake)
