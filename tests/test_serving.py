import pytest
from pyspark.sql import functions as F

from arenalytics.operators import matches as match_ops
from arenalytics.plans import families, matches, players, quality, serving
from arenalytics.plans.sql import statement
from arenalytics.session import fresh_dir
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "name", ["serving_team_rankings", "serving_matches", "serving_players", "serving_team_performance",
             "serving_role_stats"],
)
def test_loaded_serving_table_matches_sql(spark, lake, name):
    assert_same_rows(getattr(serving, name)(spark, lake), statement(name), lake)


def test_explode_rosters(spark, lake):
    assert_same_rows(players.explode_rosters(spark, lake), statement("explode_rosters"), lake)


def test_duplicate_keys(spark, lake):
    assert_same_rows(quality.duplicate_keys(spark, lake), statement("duplicate_keys"), lake)


def test_csv_export_round_trip(spark, lake):
    back = serving.csv_export(spark, lake)
    report = match_ops.team_performance(matches.latest_match_rows(spark, lake)).select(
        "team_name", "total_matches", "total_wins", "total_losses", "win_rate"
    )
    assert back.count() == report.count()
    got = {r.team_name: r for r in back.collect()}
    for r in report.collect():
        g = got[r.team_name if r.team_name is not None else None]
        assert int(g.total_matches) == r.total_matches and int(g.total_wins) == r.total_wins
        assert float(g.win_rate) == pytest.approx(r.win_rate, rel=1e-12)


def test_document_export_replaces(spark, lake):
    target = fresh_dir(spark, "docs-test")
    first = serving.document_export(spark, lake, target=target).count()
    second = serving.document_export(spark, lake, target=target)
    n = matches.latest_match_rows(spark, lake).count()
    assert first == second.count() == n
    assert second.where(F.col("_id") != F.col("match_id")).count() == 0
    assert second.drop("_id").exceptAll(matches.latest_match_rows(spark, lake)).count() == 0
    empty = matches.latest_match_rows(spark, lake).limit(0)
    serving.document_export(spark, lake, dataset=empty, target=target)
    assert spark.read.json(target).count() == n


def test_load_reconciliation(spark, lake):
    rows = {r.dataset: r for r in serving.load_reconciliation(spark, lake).collect()}
    assert set(rows) == {"latest_matches", "latest_players"}
    assert all(r.ok for r in rows.values())
    assert rows["latest_matches"].source_rows == matches.latest_match_rows(spark, lake).count()
    assert rows["latest_players"].source_rows == players.latest_player_rows(spark, lake).count()


def test_serving_tables_reload_twice(spark, lake):
    target = fresh_dir(spark, "serving-test")
    first = dict(serving.serving_tables_reload(spark, lake, target).collect())
    second = dict(serving.serving_tables_reload(spark, lake, target).collect())
    assert first == second
    expected = {name: df.count() for name, df in serving.serving_tables(spark, lake).items()}
    assert first == expected


def test_champion_daily_rerun_replaces_only_covered_dates(spark, lake):
    target = fresh_dir(spark, "champion-test")
    full = serving.champion_daily_stats(spark, lake, target=target)
    total = full.count()
    some_date = full.select(F.min("date")).first()[0]
    from arenalytics.sources.sinks import write_dataset

    one_day = full.where(F.col("date") == some_date).limit(1)
    write_dataset(one_day, target, partition_by=["date"], replace_partitions=True)
    after = spark.read.parquet(target)
    kept_other = after.where(F.col("date") != some_date).count()
    assert kept_other == full.where(F.col("date") != some_date).count()
    assert after.where(F.col("date") == some_date).count() == 1
    assert total >= 1


def test_family_counts_equal_queries(spark, lake):
    out = fresh_dir(spark, "family-test")
    counts = {r.view_name: r.row_count for r in families.match_analytics_run(spark, lake, out).collect()}
    assert counts["team_performance"] == matches.team_performance(spark, lake).count()
    assert counts["daily_match_volume"] == matches.daily_match_volume(spark, lake).count()
    again = {r.view_name: r.row_count for r in families.match_analytics_run(spark, lake, out).collect()}
    assert again == counts
    assert spark.read.parquet(f"{out}/match/team_performance").exceptAll(
        matches.team_performance(spark, lake)
    ).count() == 0


def test_dataset_audit(spark, small_lake):
    out = fresh_dir(spark, "audit-test")
    rows = {r.dataset: r for r in quality.dataset_audit(spark, small_lake, out).collect()}
    assert len(rows) == 26
    assert all(r.present and r.schema_ok for r in rows.values())
    missing = {r.dataset: r for r in quality.dataset_audit(spark, small_lake, fresh_dir(spark, "empty"), run_first=False).collect()}
    assert not any(r.present for r in missing.values())
    assert all(r.rows == 0 for r in missing.values())


def test_missing_input_leaves_the_collection(spark, small_lake, caplog):
    target = fresh_dir(spark, "docs-missing")
    missing = fresh_dir(spark, "no-lake")
    assert serving.document_export(spark, missing, target=target).count() == 0
    with caplog.at_level("INFO"):
        loaded = serving.document_export(spark, small_lake, target=target).count()
        assert serving.document_export(spark, missing, target=target).count() == loaded > 0
    assert [r.args[0] for r in caplog.records if r.name == serving.__name__] == [loaded, 0]
