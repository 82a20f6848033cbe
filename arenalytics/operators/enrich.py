"""Derived columns added when silver rows land.

Both functions are stateless projections, so they serve batch tables and
streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalytics.functions.columns import filled_kda, filled_win_rate, player_status, whole_minutes


def enrich_matches(matches: DataFrame) -> DataFrame:
    """Add ``duration_minutes`` (seconds / 60 truncated to INT) and
    ``is_completed`` (status exactly 'finished'; NULL status gives NULL)."""
    return matches.withColumns(
        {
            "duration_minutes": whole_minutes("match_duration"),
            "is_completed": F.col("status") == F.lit("finished"),
        }
    )


def enrich_players(players: DataFrame) -> DataFrame:
    """Add filled win rate and KDA, status text, full name and activity flag.

    ``full_name`` joins the non-NULL first and last names with one space
    (empty text when both are NULL).
    """
    return players.withColumns(
        {
            "calculated_win_rate": filled_win_rate(),
            "calculated_kda": filled_kda(),
            "status": player_status(),
            "full_name": F.concat_ws(" ", F.col("first_name"), F.col("last_name")),
            "has_activity": F.col("total_games") > 0,
        }
    )
