"""Quality jobs: key checks and the audit of written datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from arenalytics.functions.columns import utc_date
from arenalytics.operators import dedup
from arenalytics.operators.quality import duplicate_keys as duplicate_key_rows
from arenalytics.operators.quality import field_quality
from arenalytics.plans.families import FAMILIES, NEEDS, Silver, analytics_run
from arenalytics.session import fresh_dir, run_concurrently
from arenalytics.sources.tables import MATCH_FEED, PLAYER_GAMES, PROFILE_FEED, read_table


def duplicate_keys(spark: SparkSession, root: str, table: str = MATCH_FEED, keys: Sequence[str] = ("match_id",)) -> DataFrame:
    """Key values of ``table`` held by more than one row."""
    return duplicate_key_rows(read_table(spark, root, table), keys)


def silver_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Missing and unexpected values per field and UTC day of arrival, over every row
    of the match, profile and box-score tables, old versions and copies included."""
    arrival = {
        MATCH_FEED: utc_date("kafka_timestamp"),
        PROFILE_FEED: utc_date("kafka_timestamp"),
        PLAYER_GAMES: utc_date(F.timestamp_millis("ingestion_timestamp")),
    }
    matches, profiles, games = (field_quality(read_table(spark, root, name), name, day) for name, day in arrival.items())
    return matches.union(profiles).union(games)


AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("present", T.BooleanType()),
        T.StructField("rows", T.LongType()),
        T.StructField("schema_ok", T.BooleanType()),
    ]
)


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def audit(spark: SparkSession, manifest: list[tuple[str, str, T.StructType]]) -> DataFrame:
    """For each (dataset, path, expected schema): whether Parquet data is
    present, its row count and whether its columns match.  A missing
    dataset is reported, not raised."""

    def check(entry: tuple[str, str, T.StructType]) -> tuple[str, bool, int, bool]:
        name, path, expected = entry
        try:
            df = spark.read.parquet(path)
            return name, True, df.count(), _shape(df.schema) == _shape(expected)
        except AnalysisException:
            return name, False, 0, False

    results = run_concurrently([lambda entry=entry: check(entry) for entry in manifest])
    return spark.createDataFrame(results, AUDIT_SCHEMA)


def expected_manifest(spark: SparkSession, root: str, out: str) -> list[tuple[str, str, T.StructType]]:
    """Silver and gold datasets the analytics runs write under ``out``."""
    matches = dedup.latest_matches(read_table(spark, root, MATCH_FEED))
    players = dedup.latest_players(read_table(spark, root, PROFILE_FEED))
    games = dedup.latest_games(read_table(spark, root, PLAYER_GAMES))
    silver = Silver(matches, players, games)
    manifest = [
        ("latest_matches", f"{out}/silver/latest_matches", matches.schema),
        ("latest_players", f"{out}/silver/latest_players", players.schema),
    ]
    for family, views in FAMILIES.items():
        for name, view in views.items():
            manifest.append((name, f"{out}/{family}/{name}", view(silver).schema))
    return manifest


def dataset_audit(spark: SparkSession, root: str, out: str | None = None, run_first: bool = True) -> DataFrame:
    """Audit the silver and gold datasets under ``out``; by default the
    deduplication and the three analytics families run first."""
    out = out or fresh_dir(spark, "analytics")
    if run_first:
        analytics_run(spark, root, list(NEEDS), out)
    return audit(spark, expected_manifest(spark, root, out))
