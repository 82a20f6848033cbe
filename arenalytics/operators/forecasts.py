"""Forecasts of match winners from what is known before the matches begin.

The forecast of a match is the chance that the strengths of its teams give
(``operators.ratings``), learnt from matches that had ended by the cutoff.  Strengths
fit the matches they come from better than later ones, so their differences are
scaled down: strengths of the first four fifths of the learnt matches, in order of
time, forecast the last fifth, and the scale that does so best is used.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenalytics.operators.ratings import decided_matches, pair_results, team_strengths
from arenalytics.session import materialize

SCALES = [n / 20 for n in range(25)]  # 0 (a coin) to 1.2
MAX_GAP = 30.0  # keeps chances off 0 and 1


def _chance(gap: Column) -> Column:
    return 1 / (1 + F.exp(-F.greatest(F.least(gap, F.lit(MAX_GAP)), F.lit(-MAX_GAP))))


def strength_gap(matches: DataFrame, strengths: DataFrame, one: str, two: str) -> DataFrame:
    """``matches`` with ``gap``, the strength of team ``one`` less that of ``two``; an
    unknown or missing team counts as average."""
    for side, team in (("_one", one), ("_two", two)):
        known = strengths.select(F.col("team").alias(f"{side}_team"), F.col("strength").alias(side))
        matches = matches.join(known, F.col(team) == F.col(f"{side}_team"), "left").drop(f"{side}_team")
    gap = F.coalesce("_one", F.lit(0.0)) - F.coalesce("_two", F.lit(0.0))
    return matches.withColumn("gap", gap).drop("_one", "_two")


def best_scale(learnt: DataFrame) -> float:
    """Scale of strength differences that forecasts the last fifth of ``learnt`` best."""
    border = learnt.agg(F.percentile_approx(F.unix_micros("started_at"), 0.8)).first()[0]
    if border is None:
        return 0.0
    earlier = F.unix_micros("started_at") < border
    strengths = team_strengths(pair_results(learnt.where(earlier)))
    gaps = strength_gap(learnt.where(~earlier), strengths, "winner", "loser")
    losses = gaps.agg(*[F.avg(-F.log(_chance(scale * F.col("gap")))).alias(str(scale)) for scale in SCALES]).first()
    return min(SCALES, key=lambda scale: losses[str(scale)])


def match_outcome_forecast(matches: DataFrame, cutoff: datetime) -> DataFrame:
    """Chance of team 1 to win each match that starts at or after ``cutoff`` (UTC).

    Learns from matches that started and finished earlier.  ``matches`` has one row
    per match."""
    start = F.lit(cutoff.isoformat()).cast("timestamp")
    ended = (F.col("started_at") < start) & (F.col("finished_at") < start)
    learnt = materialize(decided_matches(matches.where(ended)).select("winner", "loser", "started_at"))
    scale = best_scale(learnt)
    strengths = team_strengths(pair_results(learnt))
    coming = matches.where(F.col("started_at") >= start).select("match_id", "started_at", "team_1_id", "team_2_id")
    gaps = strength_gap(coming, strengths, "team_1_id", "team_2_id")
    return gaps.select("match_id", "started_at", "team_1_id", "team_2_id", _chance(scale * F.col("gap")).alias("team_1_win_probability"))
