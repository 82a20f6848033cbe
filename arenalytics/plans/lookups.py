"""Jobs that resolve tracked handles and collect their recent matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arenalytics.operators import lookups as ops
from arenalytics.operators import suggestions
from arenalytics.operators.vendor import vendor_box_scores
from arenalytics.session import fresh_dir, materialize
from arenalytics.sources.sinks import write_dataset
from arenalytics.sources.tables import ACCOUNT_LOOKUPS, HANDLE_REQUESTS, MATCH_INDEX, TOPIC_LOG, read_table


def resolve_handles(spark: SparkSession, root: str) -> DataFrame:
    """Requested handles resolved to account ids."""
    return ops.resolve_handles(read_table(spark, root, HANDLE_REQUESTS), read_table(spark, root, ACCOUNT_LOOKUPS))


def recent_match_history(spark: SparkSession, root: str, count: int = 20) -> DataFrame:
    """Payloads of each resolved account's ``count`` most recent listed matches."""
    return ops.recent_match_history(
        read_table(spark, root, HANDLE_REQUESTS),
        read_table(spark, root, ACCOUNT_LOOKUPS),
        read_table(spark, root, MATCH_INDEX),
        read_table(spark, root, TOPIC_LOG),
        count,
    )


def handle_suggestions(spark: SparkSession, root: str, max_distance: int = 2, max_suggestions: int = 5) -> DataFrame:
    """The nearest accounts of each requested handle that matches no account."""
    return suggestions.handle_suggestions(
        read_table(spark, root, HANDLE_REQUESTS), read_table(spark, root, ACCOUNT_LOOKUPS), max_distance, max_suggestions
    )


def tracked_player_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Results of every account that users track, over all its vendor matches; requests without an account are written under ``out``."""
    accounts = read_table(spark, root, ACCOUNT_LOOKUPS)
    resolved = materialize(ops.resolve_handles(read_table(spark, root, HANDLE_REQUESTS), accounts))
    write_dataset(ops.unresolved_handles(resolved), f"{out or fresh_dir(spark, 'tracked_players')}/unresolved_handles")
    return ops.tracked_player_report(resolved, accounts, vendor_box_scores(read_table(spark, root, TOPIC_LOG)))
