"""Latest-version selection over append-only feeds.

Silver keeps every received version of a record (snapshots, corrections,
replayed copies).  The analytics read one row per business key: the version
with the greatest ``ingestion_timestamp`` (NULL lowest), ties broken by the
broker position ``(kafka_timestamp, partition, offset)``.

The plan is a ``row_number() = 1`` filter, which Spark executes with a
partial ``WindowGroupLimit`` on the map side: every map task keeps only its
best row per key before the shuffle, so a key holding a large share of all
versions does not arrive whole at one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VERSION_ORDER = ("ingestion_timestamp", "kafka_timestamp", "partition", "offset")


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = VERSION_ORDER) -> DataFrame:
    """Keep, per ``keys``, the row that is greatest on ``order`` (NULLs lowest)."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop("_version_rank")


def latest_matches(match_feed: DataFrame) -> DataFrame:
    """One row per ``match_id``: its latest version, all columns unchanged."""
    return latest_by_key(match_feed, ["match_id"])


def latest_players(profile_feed: DataFrame) -> DataFrame:
    """One row per ``player_id``: its latest profile snapshot."""
    return latest_by_key(profile_feed, ["player_id"])


def latest_games(player_games: DataFrame) -> DataFrame:
    """One box score per ``(player_id, match_id)``: the latest ingested one.

    Rows equal in key and ``ingestion_timestamp`` are replayed copies, so any
    of them may stand for the group.
    """
    return latest_by_key(player_games, ["player_id", "match_id"], ["ingestion_timestamp"])
