"""Loading results into serving stores: relational tables, document
collections, CSV exports and keyed messages.

Each job writes to a target folder (or JDBC table / Kafka topic) and
returns what the target holds afterwards, read back through Spark.  With no
target given, a fresh folder under the session's shared folder is used.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenalytics.operators import lookups as lookup_ops
from arenalytics.operators import matches as match_ops
from arenalytics.operators import players as player_ops
from arenalytics.operators import rankings as ranking_ops
from arenalytics.operators import vendor as vendor_ops
from arenalytics.operators.quality import assert_unique
from arenalytics.plans.families import FAMILIES, analytics_run
from arenalytics.plans.matches import latest_match_rows
from arenalytics.plans.players import latest_game_rows, latest_player_rows
from arenalytics.schemas import MATCH_FEED_SCHEMA
from arenalytics.session import fresh_dir, materialize, path_exists, run_concurrently
from arenalytics.sources.sinks import (
    dataset_exists,
    export_csv,
    publish_messages,
    read_collection,
    read_csv_export,
    read_dataset,
    replace_collection,
    replace_jdbc_table,
    write_dataset,
)
from arenalytics.sources.tables import (
    ACCOUNT_LOOKUPS, HANDLE_REQUESTS, MATCH_FEED, MATCH_INDEX, TOPIC_LOG, read_table, table_path,
)

LOADED_BY = "spark_analytics"
# What the analytics views group by; views of players have one row per player.
VIEW_KEY_COLUMNS = ("match_date", "tournament_name", "team_id", "team_name", "role", "nationality", "status")

log = logging.getLogger(__name__)


def load_table(spark: SparkSession, name: str, rows: DataFrame, target: str | None = None) -> DataFrame:
    """Replace serving table ``name`` under ``target`` with ``rows`` and
    return the table as loaded."""
    target = target or fresh_dir(spark, "serving")
    write_dataset(rows, f"{target}/{name}")
    return read_dataset(spark, f"{target}/{name}", rows.schema)


def serving_team_rankings_rows(spark: SparkSession, root: str) -> DataFrame:
    return match_ops.serving_team_rankings(materialize(latest_match_rows(spark, root)), latest_game_rows(spark, root))


def serving_matches(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the relational match rows into ``matches_analytics``."""
    rows = match_ops.serving_matches(latest_match_rows(spark, root))
    return load_table(spark, "matches_analytics", rows, target)


def serving_players(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the relational player rows into ``player_analytics``."""
    rows = player_ops.serving_players(latest_player_rows(spark, root), materialize(latest_game_rows(spark, root)))
    return load_table(spark, "player_analytics", rows, target)


def serving_team_rankings(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the ranked team table into ``team_rankings``."""
    return load_table(spark, "team_rankings", serving_team_rankings_rows(spark, root), target)


def serving_team_performance(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the team records into ``match_team_performance``."""
    rows = match_ops.serving_team_performance(latest_match_rows(spark, root))
    return load_table(spark, "match_team_performance", rows, target)


def serving_role_stats(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the per-role figures into ``player_role_stats``."""
    return load_table(spark, "player_role_stats", player_ops.serving_role_stats(latest_player_rows(spark, root)), target)


def serving_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five relational serving tables, by table name.  Each feed is
    deduplicated once and written, since several tables build on it."""
    matches, players, games = run_concurrently([
        lambda read=read: materialize(read(spark, root))
        for read in (latest_match_rows, latest_player_rows, latest_game_rows)
    ])
    return {
        "matches_analytics": match_ops.serving_matches(matches),
        "player_analytics": player_ops.serving_players(players, games),
        "team_rankings": match_ops.serving_team_rankings(matches, games),
        "match_team_performance": match_ops.serving_team_performance(matches),
        "player_role_stats": player_ops.serving_role_stats(players),
    }


def _stamped(df: DataFrame) -> DataFrame:
    now = F.current_timestamp()
    return df.withColumns({"created_at": now, "updated_at": now})


def serving_tables_reload(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Empty and reload each serving table (here: Parquet tables under
    ``target``); return ``table_name, row_count`` counted from the tables
    after the load.  Any failure raises; rerunning gives the same rows."""
    target = target or fresh_dir(spark, "serving")
    tables = {name: _stamped(df) for name, df in serving_tables(spark, root).items()}
    run_concurrently([
        (lambda name=name, df=df: write_dataset(df, f"{target}/{name}")) for name, df in tables.items()
    ])
    counted = []
    for name, df in tables.items():
        loaded = read_dataset(spark, f"{target}/{name}", df.schema)
        counted.append(loaded.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    out = counted[0]
    for c in counted[1:]:
        out = out.unionByName(c)
    return out


def serving_tables_reload_jdbc(
    spark: SparkSession, root: str, url: str, properties: dict[str, str] | None = None
) -> DataFrame:
    """The same reload into existing tables of a relational database."""
    rows = [
        (name, replace_jdbc_table(_stamped(df), url, name, properties))
        for name, df in serving_tables(spark, root).items()
    ]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def csv_export(spark: SparkSession, root: str, report: DataFrame | None = None, target: str | None = None) -> DataFrame:
    """Export a report (default: team performance) as CSV; return the files
    read back, every value as text."""
    if report is None:
        report = match_ops.team_performance(latest_match_rows(spark, root)).select(
            "team_name", "total_matches", "total_wins", "total_losses", "win_rate"
        )
    target = target or fresh_dir(spark, "csv")
    export_csv(report, target)
    return read_csv_export(spark, target, report.columns)


def _with_id_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField("_id", T.StringType())] + list(schema.fields))


def document_export(
    spark: SparkSession, root: str, dataset: DataFrame | None = None, id_field: str = "match_id",
    target: str | None = None,
) -> DataFrame:
    """Replace a document collection with a dataset (default: the latest
    version of each match, ``_id`` = match id); return the collection.

    The loaded count is logged.  A missing or empty input loads 0 documents and
    leaves the collection as it is."""
    if dataset is None:
        found = dataset_exists(spark, table_path(root, MATCH_FEED))
        dataset = latest_match_rows(spark, root) if found else spark.createDataFrame([], MATCH_FEED_SCHEMA)
    target = target or fresh_dir(spark, "documents")
    loaded = replace_collection(dataset, target, id_column=id_field)
    log.info("%d documents loaded into %s", loaded, target)
    schema = _with_id_schema(dataset.schema)
    if not loaded and not path_exists(spark, target):
        return spark.createDataFrame([], schema)
    return read_collection(spark, target, schema)


def view_documents(view: DataFrame) -> DataFrame:
    """Rows of an analytics view as documents.  ``_id`` lists the values of the view's
    key, so that a reload gives every document the id it had."""
    columns = ("player_id",) if "player_id" in view.columns else VIEW_KEY_COLUMNS
    values = [F.col(c).cast("string") for c in columns if c in view.columns]
    return view.select(F.to_json(F.array(*values)).alias("_id"), "*")


def document_collections_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the latest matches and players and every analytics view into a document
    collection each; return ``collection, source_rows, loaded_rows, ok``.

    Each feed is deduplicated once, and the views are built from the result.  The
    loaded rows are counted in the collections after the load.  An empty source
    loads nothing and leaves its collection as it is."""
    target = target or fresh_dir(spark, "documents")
    work = fresh_dir(spark, "analytics")
    views = analytics_run(spark, root, list(FAMILIES), work, with_family=True).collect()  # one row per view
    sources = {"matches": (f"{work}/silver/latest_matches", "match_id"),
               "players": (f"{work}/silver/latest_players", "player_id")}
    sources |= {v.view_name: (f"{work}/{v.family}/{v.view_name}", None) for v in views}

    def load(name: str, path: str, key: str | None) -> tuple[str, int, int]:
        rows = spark.read.parquet(path)
        expected = rows.count()
        if not expected:
            return name, 0, 0
        replace_collection(rows if key else view_documents(rows), f"{target}/{name}", id_column=key)
        return name, expected, spark.read.text(f"{target}/{name}").count()

    counts = run_concurrently([lambda name=name, at=at: load(name, *at) for name, at in sources.items()])
    loaded = spark.createDataFrame(counts, "collection string, source_rows long, loaded_rows long")
    return loaded.withColumn("ok", F.col("source_rows") == F.col("loaded_rows"))


def load_reconciliation(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Export the latest matches and players to collections of the same
    names and compare source and loaded row counts per dataset."""
    from arenalytics.operators.quality import reconcile

    target = target or fresh_dir(spark, "documents")
    sources = {"latest_matches": (materialize(latest_match_rows(spark, root)), "match_id"),
               "latest_players": (materialize(latest_player_rows(spark, root)), "player_id")}
    run_concurrently([
        (lambda name=name, df=df, key=key: replace_collection(df, f"{target}/{name}", id_column=key))
        for name, (df, key) in sources.items()
    ])
    src_counts, loaded_counts = [], []
    for name, (df, key) in sources.items():
        back = read_collection(spark, f"{target}/{name}", _with_id_schema(df.schema))
        src_counts.append(df.agg(F.count(F.lit(1)).alias("source_rows")).select(F.lit(name).alias("dataset"), "source_rows"))
        loaded_counts.append(back.agg(F.count(F.lit(1)).alias("loaded_rows")).select(F.lit(name).alias("dataset"), "loaded_rows"))
    return reconcile(src_counts[0].unionByName(src_counts[1]), loaded_counts[0].unionByName(loaded_counts[1]))


DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("collection", T.StringType()),
        T.StructField("player_id", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("summoner_name", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("source", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)


def ranking_documents(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the KDA top 100, the top 20 per role and the composite ranking
    into three collections, each replaced, with load metadata; keys are
    checked for uniqueness first.  Returns every document read back."""
    players = materialize(latest_player_rows(spark, root))
    target = target or fresh_dir(spark, "documents")
    null_role = F.lit(None).cast("string")
    collections = {
        "top_players_by_kda": (
            ranking_ops.top_players_by_kda(players).select(
                "player_id", null_role.alias("role"), "rank", "summoner_name", F.col("kda").alias("score")
            ),
            ["player_id"],
        ),
        "player_rankings_by_role": (
            ranking_ops.top_players_by_role(players).select(
                "player_id", "role", F.col("role_rank").alias("rank"), "summoner_name", F.col("kda").alias("score")
            ),
            ["player_id", "role"],
        ),
        "composite_player_rankings": (
            ranking_ops.composite_player_rankings(players).select(
                "player_id", null_role.alias("role"), F.col("overall_rank").alias("rank"), "summoner_name",
                F.col("composite_score").alias("score"),
            ),
            ["player_id"],
        ),
    }

    def load(name: str, docs: DataFrame, keys: list[str]) -> int:
        assert_unique(docs, keys, name)
        stamped = docs.select(
            F.lit(name).alias("collection"), "player_id", "role", F.col("rank").cast("int").alias("rank"),
            "summoner_name", F.col("score").cast("double").alias("score"),
            F.lit(LOADED_BY).alias("source"), F.current_timestamp().alias("loaded_at"),
        )
        return replace_collection(stamped, f"{target}/{name}")

    run_concurrently([
        (lambda name=name, docs=docs, keys=keys: load(name, docs, keys))
        for name, (docs, keys) in collections.items()
    ])
    found = [read_collection(spark, f"{target}/{name}", DOCUMENT_SCHEMA) for name in collections if path_exists(spark, f"{target}/{name}")]
    return reduce(DataFrame.unionByName, found, spark.createDataFrame([], DOCUMENT_SCHEMA))


def champion_daily_stats(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write per-day champion statistics partitioned by date; a rerun
    replaces only the dates it covers.  Returns the written table."""
    df = vendor_ops.champion_daily_stats(read_table(spark, root, TOPIC_LOG))
    target = target or fresh_dir(spark, "champion_daily")
    # A day has a row per game mode and champion: one file holds it.
    write_dataset(df.repartition("date"), target, partition_by=["date"], replace_partitions=True)
    return read_dataset(spark, target, df.schema).select(*df.columns)


def publish_keyed_json(spark: SparkSession, root: str, target: str | dict[str, str] | None = None) -> DataFrame:
    """Serialise vendor payloads as keyed messages and publish them (Kafka
    options or a folder); returns the published messages with their source
    position (read back when published to a folder)."""
    msgs = vendor_ops.publish_keyed_json(read_table(spark, root, TOPIC_LOG))
    if isinstance(target, dict):
        publish_messages(msgs, target)
        return msgs
    target = target or fresh_dir(spark, "published")
    write_dataset(msgs, target)
    return read_dataset(spark, target, msgs.schema)


def match_history_collect(spark: SparkSession, root: str, target: str | dict[str, str] | None = None) -> DataFrame:
    """Collect the recent matches of every tracked handle and publish each
    payload once, keyed by match id.  Unresolved handles and listed matches
    without a payload are written as reports beside the messages."""
    requests = read_table(spark, root, HANDLE_REQUESTS)
    accounts = read_table(spark, root, ACCOUNT_LOOKUPS)
    index = read_table(spark, root, MATCH_INDEX)
    log = read_table(spark, root, TOPIC_LOG)
    out = fresh_dir(spark, "match_history")
    resolved = materialize(lookup_ops.resolve_handles(requests, accounts))
    recent = lookup_ops.tracked_matches(resolved, index)
    found = materialize(lookup_ops.first_payloads(log, recent))
    msgs = found.select(F.col("match_id").alias("key"), F.col("payload").alias("value"))
    destination = target if isinstance(target, dict) else (target or f"{out}/messages")
    run_concurrently([
        lambda: write_dataset(lookup_ops.unresolved_handles(resolved), f"{out}/unresolved_handles"),
        lambda: write_dataset(recent.join(found, "match_id", "left_anti"), f"{out}/missing_payloads"),
        lambda: publish_messages(msgs, destination),
    ])
    if isinstance(destination, dict):
        return msgs
    return read_dataset(spark, destination, msgs.schema)
