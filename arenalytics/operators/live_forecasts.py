"""Forecasts of the winner while a match is being played.

A logistic regression learns from the live snapshots of past matches how leads in gold,
kills and towers turn into wins.  A lead counts by itself, by the minute and as a share
of what both teams have.  There is no constant term and every input changes its sign with
the sides, so swapping the teams gives the opposite chance.

A forecast reads nothing but its own snapshot.  Missing figures count as no lead.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenalytics.operators.dedup import latest_by_key, latest_matches
from arenalytics.session import materialize

LEADS = ("gold", "kills", "towers")
REGULARISATION = 1e-4
LEAST_CHANCE = 1e-6


def _leads() -> dict[str, Column]:
    """Inputs of a snapshot, positive where team 1 is ahead."""
    minutes = F.greatest(F.coalesce("match_duration", F.lit(0)), F.lit(60)) / 60
    inputs = {}
    for name in LEADS:
        one, two = F.col(f"team_1_{name}").cast("double"), F.col(f"team_2_{name}").cast("double")
        lead = F.coalesce(one - two, F.lit(0.0))
        inputs[f"{name}_lead"] = lead
        inputs[f"{name}_pace"] = lead / minutes
        inputs[f"{name}_share"] = F.coalesce(lead / F.greatest(one + two, F.lit(1.0)), F.lit(0.0))
    return inputs


def live_snapshots(match_feed: DataFrame) -> DataFrame:
    """Rows of matches in play, replayed copies once."""
    live = match_feed.where("status = 'live'")
    return latest_by_key(live, ["partition", "offset"], ["ingestion_timestamp"])


def live_win_forecast(match_feed: DataFrame, cutoff: datetime) -> DataFrame:
    """Chance of team 1 to win at every live snapshot of the matches that start at or after
    ``cutoff``, learnt from matches that had ended by then."""
    start = F.lit(cutoff.isoformat()).cast("timestamp")
    inputs = _leads()
    columns = ["match_id", "partition", "offset", "match_duration", "started_at"]
    snapshots = materialize(live_snapshots(match_feed).select(*columns, *[value.alias(name) for name, value in inputs.items()]))

    one, two = F.col("winner_id") == F.col("team_1_id"), F.col("winner_id") == F.col("team_2_id")
    ended = (F.col("status") == "finished") & (F.col("started_at") < start) & (F.col("finished_at") < start)
    winners = latest_matches(match_feed).where(ended & (one | two)).select("match_id", F.coalesce(one, F.lit(False)).cast("double").alias("won"))
    assembler = VectorAssembler(inputCols=list(inputs), outputCol="inputs")
    known = materialize(assembler.transform(snapshots.join(winners, "match_id")).select("inputs", "won"))

    if known.select("won").distinct().count() < 2:
        chance = F.lit(0.5)
    else:
        learner = LogisticRegression(featuresCol="inputs", labelCol="won", fitIntercept=False, regParam=REGULARISATION)
        # The model's own transform sends the session along to the tasks, which fails once any job has observed row counts.
        weights = learner.fit(known).coefficients.toArray().tolist()
        chance = 1 / (1 + F.exp(-sum(weight * F.col(name) for name, weight in zip(inputs, weights))))
    chance = F.least(F.greatest(chance, F.lit(LEAST_CHANCE)), F.lit(1 - LEAST_CHANCE))
    coming = snapshots.where(F.col("started_at") >= start)
    return coming.select("match_id", "partition", "offset", "match_duration", chance.alias("team_1_win_probability"))
