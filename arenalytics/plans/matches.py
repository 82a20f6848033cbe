"""Match-family jobs over the landed match feed."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from arenalytics.operators import dedup, durations, forecasts, live_forecasts, ratings
from arenalytics.operators import matches as ops
from arenalytics.operators.enrich import enrich_matches
from arenalytics.session import fresh_dir
from arenalytics.sources.sinks import read_dataset, write_dataset
from arenalytics.sources.tables import MATCH_FEED, read_table


def latest_match_rows(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of every match in the feed."""
    return dedup.latest_matches(read_table(spark, root, MATCH_FEED))


def latest_matches(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the latest version of every match (default: a fresh folder
    under the shared root) and return the written table."""
    rows = latest_match_rows(spark, root)
    target = target or fresh_dir(spark, "latest_matches")
    write_dataset(rows, target)
    return read_dataset(spark, target, rows.schema)


def scan_matches(spark: SparkSession, root: str) -> DataFrame:
    """Every feed row, with duration in fractional minutes."""
    df = ops.scan_matches(read_table(spark, root, MATCH_FEED))
    return df.select("match_id", "partition", "offset", "status", "match_duration", "duration_minutes")


def enrich_match_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every feed row with whole-minute duration and completion flag."""
    df = enrich_matches(read_table(spark, root, MATCH_FEED))
    return df.select("match_id", "partition", "offset", "status", "match_duration", "duration_minutes", "is_completed")


def matches_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Matches per status (exact values, NULL its own group)."""
    return ops.matches_by_status(latest_match_rows(spark, root))


def avg_duration_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Count and duration figures per status, largest group first."""
    return ops.avg_duration_by_status(latest_match_rows(spark, root))


def team_match_rows(spark: SparkSession, root: str) -> DataFrame:
    """Two rows per finished match, one per side, with win flag, kills and gold."""
    return ops.team_match_rows(latest_match_rows(spark, root))


def team_performance(spark: SparkSession, root: str) -> DataFrame:
    """Win-loss record, win rate, kills and gold per team name over finished matches."""
    return ops.team_performance(latest_match_rows(spark, root))


def tournament_stats(spark: SparkSession, root: str) -> DataFrame:
    """Matches, completed matches, mean duration and first and last start per tournament."""
    return ops.tournament_stats(latest_match_rows(spark, root))


def daily_match_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day and tournament: matches, completed and live counts, mean duration; newest first."""
    return ops.daily_match_volume(latest_match_rows(spark, root))


def daily_matches(spark: SparkSession, root: str) -> DataFrame:
    """Matches per UTC day of their start."""
    return ops.daily_matches(latest_match_rows(spark, root))


def kill_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Kill totals, means and maximum per tournament over finished matches."""
    return ops.kill_statistics(latest_match_rows(spark, root))


def gold_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Gold per minute and kills per 1000 gold per team over finished matches."""
    return ops.gold_efficiency(latest_match_rows(spark, root))


def match_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row: matches, distinct tournaments, distinct teams and mean duration."""
    return ops.match_summary(latest_match_rows(spark, root))


def distinct_teams(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct team name on either side of any match."""
    return ops.distinct_teams(latest_match_rows(spark, root))


def metric_time_series(spark: SparkSession, root: str) -> DataFrame:
    """Hourly match count and mean duration in long form."""
    return ops.metric_time_series(latest_match_rows(spark, root))


def gold_difference_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean signed and absolute team 1 minus team 2 gold gap over finished matches."""
    return ops.gold_difference_trend(latest_match_rows(spark, root))


def filter_matches(
    spark: SparkSession,
    root: str,
    status: str | None = "finished",
    tournament_id: str | None = "TRN-OPEN-0000",
    team_id: str | None = None,
    date_from: str | None = "2024-03-01",
    date_to: str | None = "2024-06-01",
) -> DataFrame:
    """Filtered latest matches; the defaults select finished matches of the
    open ladder between March and June 2024."""
    return ops.filter_matches(
        latest_match_rows(spark, root), status, tournament_id, team_id, date_from, date_to
    )


def serving_matches(spark: SparkSession, root: str) -> DataFrame:
    return ops.serving_matches(latest_match_rows(spark, root))


def serving_team_performance(spark: SparkSession, root: str) -> DataFrame:
    return ops.serving_team_performance(latest_match_rows(spark, root))


def team_rankings(spark: SparkSession, root: str) -> DataFrame:
    """Teams ranked by win rate, then wins; ties share a rank."""
    return ops.team_rankings(latest_match_rows(spark, root))


def tournament_running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative matches and completed matches per tournament by day."""
    return ops.tournament_running_totals(latest_match_rows(spark, root))


def team_head_to_head(spark: SparkSession, root: str) -> DataFrame:
    """Win-loss record of each team against each opponent it met."""
    return ops.team_head_to_head(latest_match_rows(spark, root))


def patch_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Finished matches, mean duration and mean kills per game patch."""
    return ops.patch_statistics(latest_match_rows(spark, root))


def tournament_standings(spark: SparkSession, root: str) -> DataFrame:
    """Each team's record and rank within each tournament."""
    return ops.tournament_standings(latest_match_rows(spark, root))


def team_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Rating of each team from its results, weighed by the strength of its opponents."""
    return ratings.team_ratings(latest_match_rows(spark, root))


FORECAST_START = datetime(2024, 11, 1, tzinfo=timezone.utc)


def live_win_forecast(spark: SparkSession, root: str, cutoff: datetime = FORECAST_START) -> DataFrame:
    """Chance of team 1 to win at every live snapshot of matches from ``cutoff`` on, learnt from earlier matches."""
    return live_forecasts.live_win_forecast(read_table(spark, root, MATCH_FEED), cutoff)


def match_outcome_forecast(spark: SparkSession, root: str, cutoff: datetime = FORECAST_START) -> DataFrame:
    """Chance of team 1 to win each match from ``cutoff`` on, learnt from earlier matches."""
    return forecasts.match_outcome_forecast(latest_match_rows(spark, root), cutoff)


def duration_percentiles(
    spark: SparkSession, root: str, window_days: tuple[int, ...] = (1, 7, 28), target: str | None = None
) -> DataFrame:
    """Median and 95th percentile of match durations over windows of days, from hourly summaries written to ``target``."""
    hours = durations.hourly_durations(latest_match_rows(spark, root))
    target = target or fresh_dir(spark, "hourly_durations")
    write_dataset(hours, target)
    return durations.duration_percentiles(read_dataset(spark, target, hours.schema), window_days)
