"""Checks on physical plans: work stays in the JVM, scans are pruned and
filtered, and no ranking of all rows runs in a single task."""

import pytest

from arenalytics.plans import lookups, matches, players


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_both_team_sides_from_one_scan(spark, small_lake):
    plan = plan_of(matches.team_match_rows(spark, small_lake))
    assert plan.count("FileScan parquet") == 1
    assert "Generate inline" in plan


def test_scan_reads_only_needed_columns(spark, small_lake):
    plan = plan_of(matches.matches_by_status(spark, small_lake))
    read_schema = plan.split("ReadSchema: ")[1].splitlines()[0]
    assert "status" in read_schema and "team_1_name" not in read_schema and "tournament_name" not in read_schema


@pytest.mark.parametrize("module,name", [(matches, "team_rankings"),
                                         (players, "player_win_rate")])
def test_single_task_only_for_partition_totals(spark, small_lake, module, name):
    lines = plan_of(getattr(module, name)(spark, small_lake)).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "_pid" in lines[i + 1], f"{name}: single-partition exchange over row data"


@pytest.mark.parametrize("module,name", [(matches, "match_summary"), (matches, "tournament_standings"),
                                         ])
def test_feed_is_read_once(spark, small_lake, module, name):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # shared steps then show before the run
    try:
        plan = plan_of(getattr(module, name)(spark, small_lake))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len([line for line in plan.splitlines() if "FileScan parquet" in line and "/stage-" not in line]) <= 1


def test_unwanted_payloads_are_dropped_before_the_shuffle(spark, small_lake):
    plan = plan_of(lookups.recent_match_history(spark, small_lake))
    above, _, below = plan.partition("LeftSemi")
    assert "Window" in above and "Exchange hashpartitioning" not in below.split("FileScan parquet")[0]
