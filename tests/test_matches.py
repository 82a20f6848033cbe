import pytest

from arenalytics.plans import matches as plans
from arenalytics.plans.sql import statement
from tests.compare import assert_same_rows

MATCH_JOBS = [
    "latest_matches", "scan_matches", "matches_by_status", "avg_duration_by_status",
    "team_match_rows", "team_performance", "tournament_stats", "daily_match_volume", "daily_matches",
    "kill_statistics", "gold_efficiency", "match_summary", "distinct_teams", "metric_time_series",
    "gold_difference_trend", "filter_matches", "serving_matches", "serving_team_performance",
    "team_rankings", "tournament_running_totals", "team_head_to_head", "patch_statistics",
    "tournament_standings",
]


def test_enrich_matches(spark, lake):
    assert_same_rows(plans.enrich_match_rows(spark, lake), statement("enrich_matches"), lake)


def test_team_rows_invariants(spark, lake):
    from pyspark.sql import functions as F

    rows = plans.team_match_rows(spark, lake)
    finished = plans.latest_match_rows(spark, lake).where("status = 'finished'").count()
    assert rows.count() == 2 * finished
    bad = rows.where(F.col("wins") + F.col("losses") != 1).count()
    assert bad == 0


def test_latest_matches_one_row_per_id(spark, lake):
    from arenalytics.sources.tables import read_table

    df = plans.latest_matches(spark, lake)
    distinct = read_table(spark, lake, "match_feed").select("match_id").distinct().count()
    assert df.count() == distinct == df.select("match_id").distinct().count()
