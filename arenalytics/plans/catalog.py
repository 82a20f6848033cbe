"""Every job of the library by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from arenalytics.plans import (
    families, feeds, lookups, matches, monitoring, players, quality, rankings, rebuild, serving, streams, updates,
)

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    return {
        # silver, decoding and streams
        "match_stream_ingest": streams.match_stream_ingest,
        "player_stream_ingest": streams.player_stream_ingest,
        "vendor_match_ingest": streams.vendor_match_ingest,
        "bronze_archive": streams.bronze_archive,
        "stream_dedup": streams.stream_dedup,
        "live_feed_kpis": streams.live_feed_kpis,
        "live_team_records": streams.live_team_records,
        "parse_matches": feeds.parse_matches,
        "parse_players": feeds.parse_players,
        "quarantine_corrupt_messages": feeds.quarantine_corrupt_messages,
        "enrich_matches": matches.enrich_match_rows,
        "enrich_players": players.enrich_player_rows,
        "scan_matches": matches.scan_matches,
        "latest_matches": matches.latest_matches,
        "latest_players": players.latest_players,
        "latest_tables_update": updates.latest_tables_update,
        # matches and teams
        "matches_by_status": matches.matches_by_status,
        "avg_duration_by_status": matches.avg_duration_by_status,
        "team_match_rows": matches.team_match_rows,
        "team_performance": matches.team_performance,
        "team_rankings": matches.team_rankings,
        "tournament_stats": matches.tournament_stats,
        "daily_match_volume": matches.daily_match_volume,
        "daily_matches": matches.daily_matches,
        "tournament_running_totals": matches.tournament_running_totals,
        "kill_statistics": matches.kill_statistics,
        "gold_efficiency": matches.gold_efficiency,
        "gold_difference_trend": matches.gold_difference_trend,
        "match_summary": matches.match_summary,
        "distinct_teams": matches.distinct_teams,
        "metric_time_series": matches.metric_time_series,
        "filter_matches": matches.filter_matches,
        "team_head_to_head": matches.team_head_to_head,
        "patch_statistics": matches.patch_statistics,
        "tournament_standings": matches.tournament_standings,
        "team_ratings": matches.team_ratings,
        "live_win_forecast": matches.live_win_forecast,
        "match_outcome_forecast": matches.match_outcome_forecast,
        "duration_percentiles": matches.duration_percentiles,
        # players and rankings
        "player_win_rate": players.player_win_rate,
        "player_kda_metrics": players.player_kda_metrics,
        "player_efficiency": players.player_efficiency,
        "active_players": players.active_players,
        "active_players_by_role": players.active_players_by_role,
        "team_composition": players.team_composition,
        "player_activity": players.player_activity,
        "search_players": players.search_players,
        "role_performance": players.role_performance,
        "nationality_stats": players.nationality_stats,
        "player_summary": players.player_summary,
        "win_rate_distribution": players.win_rate_distribution,
        "daily_performance_trend": players.daily_performance_trend,
        "game_metrics": players.game_metrics,
        "explode_rosters": players.explode_rosters,
        "champion_pick_rates": players.champion_pick_rates,
        "champion_win_rates": players.champion_win_rates,
        "role_matchups": players.role_matchups,
        "player_history": players.player_history,
        "performance_anomalies": players.performance_anomalies,
        "top_players_by_kda": rankings.top_players_by_kda,
        "top_players_by_win_rate": rankings.top_players_by_win_rate,
        "top_players_by_avg_kda": rankings.top_players_by_avg_kda,
        "top_players_by_role": rankings.top_players_by_role,
        "player_percentiles": rankings.player_percentiles,
        "composite_player_rankings": rankings.composite_player_rankings,
        "high_performers": rankings.high_performers,
        "top_rankings": rankings.top_rankings,
        "player_momentum": rankings.player_momentum,
        "player_performance_trends": rankings.player_performance_trends,
        # vendor feed and lookups
        "drop_test_messages": feeds.drop_test_messages,
        "flatten_raw_matches": feeds.flatten_raw_matches,
        "normalize_raw_matches": feeds.normalize_raw_matches,
        "match_timeline": feeds.match_timeline,
        "topic_snapshot": feeds.topic_snapshot,
        "feed_kpis": feeds.feed_kpis,
        "game_mode_distribution": feeds.game_mode_distribution,
        "duration_histogram": feeds.duration_histogram,
        "message_audit": feeds.message_audit,
        "vendor_box_scores": feeds.vendor_box_scores,
        "resolve_handles": lookups.resolve_handles,
        "handle_suggestions": lookups.handle_suggestions,
        "tracked_player_report": lookups.tracked_player_report,
        "recent_match_history": lookups.recent_match_history,
        # serving, monitoring, checks and runs
        "serving_matches": serving.serving_matches,
        "serving_players": serving.serving_players,
        "serving_team_performance": serving.serving_team_performance,
        "serving_team_rankings": serving.serving_team_rankings,
        "serving_role_stats": serving.serving_role_stats,
        "serving_tables_reload": serving.serving_tables_reload,
        "document_export": serving.document_export,
        "document_sync": updates.document_sync,
        "document_collections_load": serving.document_collections_load,
        "ranking_documents": serving.ranking_documents,
        "load_reconciliation": serving.load_reconciliation,
        "csv_export": serving.csv_export,
        "publish_keyed_json": serving.publish_keyed_json,
        "champion_daily_stats": serving.champion_daily_stats,
        "match_history_collect": serving.match_history_collect,
        "ingest_progress_log": streams.ingest_progress_log,
        "batch_row_counts": monitoring.batch_row_counts,
        "progress_report": monitoring.progress_report,
        "backlog_alerts": monitoring.backlog_alerts,
        "duplicate_keys": quality.duplicate_keys,
        "dataset_audit": quality.dataset_audit,
        "silver_quality_report": quality.silver_quality_report,
        "match_analytics_run": families.match_analytics_run,
        "player_analytics_run": families.player_analytics_run,
        "ranking_analytics_run": families.ranking_analytics_run,
        "analytics_all_run": families.analytics_all_run,
        "lake_rebuild": rebuild.lake_rebuild,
    }
