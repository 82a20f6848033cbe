"""Player-family jobs over the landed profile feed and box scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arenalytics.operators import dedup, histories
from arenalytics.operators import players as ops
from arenalytics.operators.enrich import enrich_players
from arenalytics.plans.matches import latest_match_rows
from arenalytics.session import fresh_dir, materialize
from arenalytics.sources.sinks import read_dataset, write_dataset
from arenalytics.sources.tables import PLAYER_GAMES, PROFILE_FEED, read_table


def latest_player_rows(spark: SparkSession, root: str) -> DataFrame:
    """The latest snapshot of every player in the profile feed."""
    return dedup.latest_players(read_table(spark, root, PROFILE_FEED))


def latest_game_rows(spark: SparkSession, root: str) -> DataFrame:
    """One box score per player and match."""
    return dedup.latest_games(read_table(spark, root, PLAYER_GAMES))


def latest_players(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the latest snapshot of every player and return the written table."""
    rows = latest_player_rows(spark, root)
    target = target or fresh_dir(spark, "latest_players")
    write_dataset(rows, target)
    return read_dataset(spark, target, rows.schema)


def enrich_player_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every profile row with filled rates, status, full name and activity flag."""
    return enrich_players(read_table(spark, root, PROFILE_FEED)).select(
        "player_id", "partition", "offset", "calculated_win_rate", "calculated_kda", "status", "full_name",
        "has_activity",
    )


def player_win_rate(spark: SparkSession, root: str, min_games: int = 5) -> DataFrame:
    """Box-score win rate of players with at least ``min_games`` games, ranked."""
    return ops.player_win_rate(latest_game_rows(spark, root), latest_player_rows(spark, root), min_games)


def player_kda_metrics(spark: SparkSession, root: str) -> DataFrame:
    """KDA and per-game averages of players with recorded games."""
    return ops.player_kda_metrics(latest_player_rows(spark, root))


def player_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Creep score and gold per minute, and gold per creep, of players with games."""
    return ops.player_efficiency(latest_player_rows(spark, root))


def active_players_by_role(spark: SparkSession, root: str) -> DataFrame:
    """Active players per role."""
    return ops.active_players_by_role(latest_player_rows(spark, root))


def team_composition(spark: SparkSession, root: str) -> DataFrame:
    """Roster per team: players, active players and roles covered."""
    return ops.team_composition(latest_player_rows(spark, root))


def player_activity(spark: SparkSession, root: str, as_of: str = "2025-01-01") -> DataFrame:
    """Days since each player's last match and the activity class."""
    return ops.player_activity(latest_player_rows(spark, root), as_of)


def role_performance(spark: SparkSession, root: str) -> DataFrame:
    """Players and mean KDA, win rate, kills, deaths and assists per role."""
    return ops.role_performance(latest_player_rows(spark, root))


def serving_role_stats(spark: SparkSession, root: str) -> DataFrame:
    return ops.serving_role_stats(latest_player_rows(spark, root))


def nationality_stats(spark: SparkSession, root: str) -> DataFrame:
    """Players and mean KDA and win rate per nationality."""
    return ops.nationality_stats(latest_player_rows(spark, root))


def player_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row: players, active players, raw mean win rate and KDA, distinct teams."""
    return ops.player_summary(latest_player_rows(spark, root))


def win_rate_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Players per ten-point win-rate bin, empty bins included."""
    bins = spark.range(10).withColumnRenamed("id", "bin")
    return ops.win_rate_distribution(latest_player_rows(spark, root), bins)


def active_players(spark: SparkSession, root: str) -> DataFrame:
    """Active players with team, role, KDA and win rate."""
    return ops.active_players(latest_player_rows(spark, root))


def search_players(
    spark: SparkSession,
    root: str,
    name: str | None = "ka",
    role: str | None = None,
    team_id: str | None = None,
    min_games: int | None = 20,
) -> DataFrame:
    """Profile search; the defaults find names containing 'ka' with at least 20 games."""
    return ops.search_players(latest_player_rows(spark, root), name, role, team_id, min_games)


def serving_players(spark: SparkSession, root: str) -> DataFrame:
    return ops.serving_players(latest_player_rows(spark, root), latest_game_rows(spark, root))


def game_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per box score: KDA, per-minute creep score and gold, kill participation."""
    games = latest_game_rows(spark, root).select(
        "player_id", "match_id", "side", "kills", "deaths", "assists", "cs", "gold_earned", "game_duration"
    )
    return ops.game_metrics(materialize(games))


def daily_performance_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per player and UTC day: games, pooled KDA and win rate from box scores."""
    return ops.daily_performance_trend(latest_game_rows(spark, root))


def champion_pick_rates(spark: SparkSession, root: str) -> DataFrame:
    """Picks per champion and the share of matches it appears in."""
    return ops.champion_pick_rates(materialize(latest_game_rows(spark, root).select("match_id", "champion_played")))


def explode_rosters(spark: SparkSession, root: str) -> DataFrame:
    """One row per box score of an existing match, with team, opponent and win flag."""
    return ops.explode_rosters(latest_game_rows(spark, root), latest_match_rows(spark, root))


def champion_win_rates(spark: SparkSession, root: str, min_games: int = 1) -> DataFrame:
    """Games, wins and win rate per champion from box scores."""
    return ops.champion_win_rates(latest_game_rows(spark, root), min_games)


def role_matchups(spark: SparkSession, root: str) -> DataFrame:
    """Win rate of each champion against its opponent in the same position, to prepare picks."""
    return ops.role_matchups(latest_game_rows(spark, root))


def player_history(spark: SparkSession, root: str) -> DataFrame:
    """Periods of each player's team, role and activity, to see transfers and look up past dates."""
    return histories.player_history(read_table(spark, root, PROFILE_FEED))


def performance_anomalies(spark: SparkSession, root: str, threshold: float = 3.0) -> DataFrame:
    """Box scores in which a player did far better or worse than in all earlier games."""
    return histories.performance_anomalies(latest_game_rows(spark, root), threshold)
