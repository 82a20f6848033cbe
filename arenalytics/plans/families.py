"""The analytics runs: deduplicate silver once, then write every view.

Each family writes one Parquet dataset per view under
``<out>/<family>/<view>``, replacing earlier contents, registers the view
under its name for SQL (``spark.sql("SELECT * FROM team_performance")``) and
returns ``(view_name, row_count)`` rows, counted while writing.

The deduplicated silver tables are written first (``<out>/silver/...``) and
read back, so every view starts from the compact latest-version table
rather than re-deduplicating the feed, and a lost executor recomputes from
those files instead of from the raw feed.  For the same reason the ranking
views skip staging their inputs (``stage_input=False``).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from arenalytics.operators import dedup
from arenalytics.operators import matches as match_ops
from arenalytics.operators import players as player_ops
from arenalytics.operators import rankings as ranking_ops
from arenalytics.session import fresh_dir, run_concurrently
from arenalytics.sources.sinks import read_dataset, write_dataset
from arenalytics.sources.tables import MATCH_FEED, PLAYER_GAMES, PROFILE_FEED, read_table


@dataclass
class Silver:
    """Latest-version silver tables."""

    matches: DataFrame | None
    players: DataFrame | None
    games: DataFrame | None


View = Callable[[Silver], DataFrame]

# Independent view writes submitted at once.
DEFAULT_CONCURRENCY = 4

MATCH_VIEWS: dict[str, View] = {
    "matches_by_status": lambda s: match_ops.matches_by_status(s.matches),
    "avg_duration_by_status": lambda s: match_ops.avg_duration_by_status(s.matches),
    "team_performance": lambda s: match_ops.team_performance(s.matches),
    "tournament_stats": lambda s: match_ops.tournament_stats(s.matches),
    "daily_match_volume": lambda s: match_ops.daily_match_volume(s.matches),
    "kill_statistics": lambda s: match_ops.kill_statistics(s.matches),
    "gold_efficiency": lambda s: match_ops.gold_efficiency(s.matches),
}

PLAYER_VIEWS: dict[str, View] = {
    "player_win_rate": lambda s: player_ops.player_win_rate(s.games, s.players, stage_input=False),
    "player_kda_metrics": lambda s: player_ops.player_kda_metrics(s.players),
    "player_efficiency": lambda s: player_ops.player_efficiency(s.players),
    "active_players_by_role": lambda s: player_ops.active_players_by_role(s.players),
    "team_composition": lambda s: player_ops.team_composition(s.players),
    "high_performers": lambda s: ranking_ops.high_performers(s.players, stage_input=False),
    "player_activity": lambda s: player_ops.player_activity(s.players),
    "role_performance": lambda s: player_ops.role_performance(s.players),
    "nationality_stats": lambda s: player_ops.nationality_stats(s.players),
}

RANKING_VIEWS: dict[str, View] = {
    "top_players_by_kda": lambda s: ranking_ops.top_players_by_kda(s.players),
    "top_players_by_role": lambda s: ranking_ops.top_players_by_role(s.players),
    "team_rankings": lambda s: match_ops.team_rankings(s.matches, stage_input=False),
    "player_percentiles": lambda s: ranking_ops.player_percentiles(s.players, stage_input=False),
    "tournament_running_totals": lambda s: match_ops.tournament_running_totals(s.matches),
    "player_momentum": lambda s: ranking_ops.player_momentum(s.players, stage_input=False),
    "composite_player_rankings": lambda s: ranking_ops.composite_player_rankings(s.players, stage_input=False),
    "player_performance_trends": lambda s: ranking_ops.player_performance_trends(s.games),
}

FAMILIES: dict[str, dict[str, View]] = {"match": MATCH_VIEWS, "player": PLAYER_VIEWS, "ranking": RANKING_VIEWS}


NEEDS = {
    "match": {"latest_matches"},
    "player": {"latest_players", "latest_games"},
    "ranking": {"latest_matches", "latest_players", "latest_games"},
}


def write_silver(spark: SparkSession, root: str, out: str, families: list[str]) -> Silver:
    """Deduplicate the feeds the families need, write them under
    ``<out>/silver`` and return the written tables."""
    builders = {
        "latest_matches": lambda: dedup.latest_matches(read_table(spark, root, MATCH_FEED)),
        "latest_players": lambda: dedup.latest_players(read_table(spark, root, PROFILE_FEED)),
        "latest_games": lambda: dedup.latest_games(read_table(spark, root, PLAYER_GAMES)),
    }
    needed = [name for name in builders if name in set().union(*(NEEDS[f] for f in families))]

    def write_one(name: str) -> tuple[str, T.StructType]:
        df = builders[name]()
        write_dataset(df, f"{out}/silver/{name}")
        return name, df.schema

    written = run_concurrently([lambda name=name: write_one(name) for name in needed], max_workers=len(needed))
    read: dict[str, DataFrame | None] = {name: None for name in builders}
    for name, schema in written:
        read[name] = read_dataset(spark, f"{out}/silver/{name}", schema)
        read[name].createOrReplaceTempView(name)
    return Silver(read["latest_matches"], read["latest_players"], read["latest_games"])


def run_views(spark: SparkSession, family: str, silver: Silver, out: str,
              concurrency: int = DEFAULT_CONCURRENCY) -> list[tuple[str, str, int]]:
    """Write every view of ``family``; return (family, view, rows written).

    The views are independent jobs over the same silver tables, so up to
    ``concurrency`` of them are submitted at once and share the executors;
    each job's own tasks are still spread over the cluster.
    """

    def write_one(item: tuple[str, View]) -> tuple[str, str, int, T.StructType]:
        name, view = item
        df = view(silver)
        return family, name, write_dataset(df, f"{out}/{family}/{name}"), df.schema

    written = run_concurrently(
        [lambda item=item: write_one(item) for item in FAMILIES[family].items()], max_workers=concurrency
    )
    for fam, name, _, schema in written:
        read_dataset(spark, f"{out}/{fam}/{name}", schema).createOrReplaceTempView(name)
    return [(fam, name, rows) for fam, name, rows, _ in written]


def write_reports(spark: SparkSession, family: str, silver: Silver, out: str) -> None:
    """One-row key figures and the leaderboard head, written beside the views."""
    if family == "match":
        write_dataset(match_ops.match_summary(silver.matches), f"{out}/reports/match_summary")
    elif family == "player":
        write_dataset(player_ops.player_summary(silver.players), f"{out}/reports/player_summary")
    elif family == "ranking":
        write_dataset(ranking_ops.top_rankings(silver.players, stage_input=False), f"{out}/reports/top_rankings")


def run_family(spark: SparkSession, family: str, silver: Silver, out: str) -> list[tuple[str, str, int]]:
    if family == "ranking":
        # The ranking views build on the team and daily match views.
        match_ops.team_performance(silver.matches).createOrReplaceTempView("team_performance")
        match_ops.daily_match_volume(silver.matches).createOrReplaceTempView("daily_match_volume")
    counts = run_views(spark, family, silver, out)
    write_reports(spark, family, silver, out)
    return counts


def _counts_frame(spark: SparkSession, counts: list[tuple[str, str, int]], with_family: bool) -> DataFrame:
    if with_family:
        return spark.createDataFrame(counts, "family string, view_name string, row_count bigint")
    return spark.createDataFrame([(v, n) for _, v, n in counts], "view_name string, row_count bigint")


def analytics_run(spark: SparkSession, root: str, families: list[str], out: str | None = None,
                  with_family: bool = False) -> DataFrame:
    """Deduplicate silver, then run ``families`` in order; fails as a whole
    if any family fails."""
    out = out or fresh_dir(spark, "analytics")
    silver = write_silver(spark, root, out, families)
    counts: list[tuple[str, str, int]] = []
    for family in families:
        counts.extend(run_family(spark, family, silver, out))
    return _counts_frame(spark, counts, with_family)


def match_analytics_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Deduplicate matches, write the seven match views; return rows written per view."""
    return analytics_run(spark, root, ["match"], out)


def player_analytics_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Deduplicate players and box scores, write the nine player views; return rows per view."""
    return analytics_run(spark, root, ["player"], out)


def ranking_analytics_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Deduplicate silver, write the eight ranking views; return rows per view."""
    return analytics_run(spark, root, ["ranking"], out)


def analytics_all_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the match, player and ranking families in turn; return rows per view and family."""
    return analytics_run(spark, root, ["match", "player", "ranking"], out, with_family=True)
