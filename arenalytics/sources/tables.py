"""Access to the landed tables of a lake folder.

A lake folder holds one Parquet dataset per table, named ``<table>.parquet``
(a single file or a folder of part files).  Reads take the schema from the
Parquet footers, so column pruning and predicate pushdown reach the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from arenalytics.schemas import MATCH_SILVER_SCHEMA, PLAYER_SILVER_SCHEMA

MATCH_FEED = "match_feed"
PLAYER_GAMES = "player_games"
PROFILE_FEED = "profile_feed"
TOPIC_LOG = "topic_log"
ACCOUNT_LOOKUPS = "account_lookups"
HANDLE_REQUESTS = "handle_requests"
MATCH_INDEX = "match_index"
STREAM_PROGRESS = "stream_progress"


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside lake folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from lake folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def exact_name(column: str) -> str:
    """Column of a silver file that repeats the partition value ``column``."""
    return f"exact_{column}"


def with_exact_values(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Silver rows as stored.  Folder names can't tell an empty text from NULL,
    so the files keep the partition values as well."""
    return rows.withColumns({exact_name(c): F.col(c) for c in partition_by})


def read_silver(spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str]) -> DataFrame:
    """Read a silver table written by an ingest stream.

    Partition values (``status``, ``role``) come from folder names, so a filter
    on them prunes folders.  Only rows in a folder without a name take theirs from
    the files; every folder is read once.
    """
    exact = [StructField(exact_name(c), StringType()) for c in partition_by]
    stored = spark.read.schema(StructType([*schema.fields, *exact])).parquet(path)
    unnamed = F.lit(False)
    for c in partition_by:
        unnamed = unnamed | F.col(c).isNull()
    restored = stored.where(unnamed).withColumns({c: F.col(exact_name(c)) for c in partition_by})
    return stored.where(~unnamed).unionByName(restored).select(*schema.names)


def read_match_silver(spark: SparkSession, path: str) -> DataFrame:
    return read_silver(spark, path, MATCH_SILVER_SCHEMA, ["status"])


def read_player_silver(spark: SparkSession, path: str) -> DataFrame:
    return read_silver(spark, path, PLAYER_SILVER_SCHEMA, ["status", "role"])
