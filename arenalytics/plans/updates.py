"""Latest tables and document collections that are brought up to date rather than rebuilt."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalytics.functions.columns import utc_date
from arenalytics.operators.dedup import latest_by_key
from arenalytics.session import fresh_dir, run_concurrently
from arenalytics.sources.documents import DocumentCollection, documents, synchronise
from arenalytics.sources.latest import PARTS, LatestTable
from arenalytics.sources.tables import MATCH_FEED, PROFILE_FEED, read_table

# Table, the feed that its loads come from, and its key.
TABLES = [("latest_matches", MATCH_FEED, "match_id"), ("latest_players", PROFILE_FEED, "player_id")]
REPORT_SCHEMA = (
    "dataset string, load_month date, row_count long, added long, replaced long, kept long, total_rows long"
)


def _arrived_in(month: date) -> F.Column:
    """Broker time within a UTC month, as a range that reaches the file scan."""
    start = datetime(month.year, month.month, 1, tzinfo=timezone.utc)
    end = datetime(month.year + month.month // 12, month.month % 12 + 1, 1, tzinfo=timezone.utc)
    return (F.col("kafka_timestamp") >= F.lit(start)) & (F.col("kafka_timestamp") < F.lit(end))


def update_by_month(feed: DataFrame, table: LatestTable) -> list[tuple]:
    """Apply the months of ``feed`` in order; one row of figures for each."""
    month = F.trunc(utc_date("kafka_timestamp"), "month").alias("month")
    rows = []
    for load_month, row_count in feed.groupBy(month).count().orderBy("month").collect():
        report = table.apply(feed.where(_arrived_in(load_month)))
        rows.append((load_month, row_count, report.added, report.replaced, report.kept, table.count()))
    return rows


def latest_tables_update(spark: SparkSession, root: str, out: str | None = None, parts: int = PARTS) -> DataFrame:
    """Apply the monthly loads of both feeds to the latest tables; return what each load changed."""
    out = out or fresh_dir(spark, "latest_tables")

    def update(name: str, source: str, key: str) -> list[tuple]:
        feed = read_table(spark, root, source)
        return [(name, *row) for row in update_by_month(feed, LatestTable(spark, f"{out}/{name}", feed.schema, [key], parts=parts))]

    changes = run_concurrently([lambda table=table: update(*table) for table in TABLES])
    return spark.createDataFrame([row for rows in changes for row in rows], REPORT_SCHEMA)


COLLECTIONS = {"matches": (MATCH_FEED, "match_id"), "players": (PROFILE_FEED, "player_id")}


def latest_documents(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The latest version of each match or player as a document."""
    source, key = COLLECTIONS[name]
    return documents(latest_by_key(read_table(spark, root, source), [key]), key)


def document_sync(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Bring the match and player collections under ``target`` up to date by writing only documents that differ; return every difference."""
    target = target or fresh_dir(spark, "documents")

    def sync(name: str) -> DataFrame:
        source = latest_documents(spark, root, name)
        found = synchronise(source, DocumentCollection(spark, f"{target}/{name}", source.schema))
        return found.select(F.lit(name).alias("collection"), "*")

    matches, players = run_concurrently([lambda name=name: sync(name) for name in COLLECTIONS])
    return matches.union(players)
