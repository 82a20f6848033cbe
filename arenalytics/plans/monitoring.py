"""Jobs over the stream progress log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arenalytics.operators import progress as ops
from arenalytics.sources.tables import STREAM_PROGRESS, read_table


def batch_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count and topic of each ingest micro-batch."""
    return ops.batch_row_counts(read_table(spark, root, STREAM_PROGRESS))


def progress_report(spark: SparkSession, root: str, keep: int = 5) -> DataFrame:
    """The ``keep`` latest progress reports per query, one row per source."""
    return ops.progress_report(read_table(spark, root, STREAM_PROGRESS), keep)


def backlog_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Micro-batches that processed slower than input arrived."""
    return ops.backlog_alerts(read_table(spark, root, STREAM_PROGRESS))
