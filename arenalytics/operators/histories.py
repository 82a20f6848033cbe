"""What changed for a player over time: team, role and activity, and unusual games."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenalytics.operators.dedup import latest_by_key

STATE = ("current_team_id", "role", "active")
GAME_METRICS = ("kills", "deaths", "assists", "cs", "gold_earned", "damage_dealt", "damage_taken", "vision_score")


def player_history(profile_feed: DataFrame) -> DataFrame:
    """One row per period in which a player's team, role and activity stay the same.

    Versions are ordered by ingestion time, so one that arrives late takes its place.
    ``valid_to`` is the start of the player's next period, NULL for the current one."""
    columns = ["player_id", "ingestion_timestamp", "kafka_timestamp", "partition", "offset", *STATE]
    versions = latest_by_key(profile_feed.select(*columns), ["player_id", "ingestion_timestamp"], columns[2:5])
    in_time = Window.partitionBy("player_id").orderBy(F.col("ingestion_timestamp").asc_nulls_first())
    state = F.struct(*STATE)
    changed = ~F.lag(state).over(in_time).eqNullSafe(state)
    starts = versions.withColumn("changed", changed).where("changed")
    starts = starts.withColumn("valid_from", F.timestamp_millis("ingestion_timestamp"))
    return starts.select("player_id", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"), *STATE)


def performance_anomalies(games: DataFrame, threshold: float = 3.0, min_games: int = 10) -> DataFrame:
    """Per-minute figures of a game that lie more than ``threshold`` standard deviations
    from the player's mean in all earlier games, of which there must be ``min_games``.

    ``games`` has one row per player and match."""
    timed = games.where(F.col("game_timestamp").isNotNull() & (F.col("game_duration") > 0))
    minutes = F.col("game_duration") / 60
    rates = F.array(*[F.struct(F.lit(m).alias("metric"), (F.col(m) / minutes).alias("value")) for m in GAME_METRICS])
    values = timed.select("player_id", "match_id", "game_timestamp", F.unix_micros("game_timestamp").alias("at"), F.inline(rates))
    # Games that start in the same moment don't count as earlier.
    earlier = Window.partitionBy("player_id", "metric").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    known = values.where(F.col("value").isNotNull()).select(
        "*", F.count("value").over(earlier).alias("n"), F.avg("value").over(earlier).alias("expected"),
        F.stddev_pop("value").over(earlier).alias("spread"),
        # Rounding can give equal values a tiny spread.
        (F.min("value").over(earlier) < F.max("value").over(earlier)).alias("varied"),
    )
    score = (F.col("value") - F.col("expected")) / F.col("spread")
    usual = known.where((F.col("n") >= min_games) & F.col("varied")).withColumn("score", score)
    return usual.where(F.abs("score") > threshold).select(
        "player_id", "match_id", "game_timestamp", "metric", "value", "expected", "score"
    )
