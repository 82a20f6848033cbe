import pytest

from arenalytics.plans import players as player_jobs
from arenalytics.plans.sql import statement
from tests.compare import assert_same_rows

PLAYER_JOBS = [
    "latest_players", "player_win_rate", "player_kda_metrics", "player_efficiency", "active_players_by_role",
    "team_composition", "player_activity", "role_performance", "serving_role_stats", "nationality_stats",
    "player_summary", "win_rate_distribution", "active_players", "search_players", "serving_players",
    "game_metrics", "daily_performance_trend", "champion_pick_rates", "champion_win_rates", "role_matchups",
]


def test_enrich_players(spark, lake):
    assert_same_rows(player_jobs.enrich_player_rows(spark, lake), statement("enrich_players"), lake)


def test_histogram_counts_sum(spark, lake):
    from pyspark.sql import functions as F

    from arenalytics.operators.players import with_player_metrics

    hist = player_jobs.win_rate_distribution(spark, lake)
    assert hist.count() == 10
    total = hist.agg(F.sum("player_count")).first()[0]
    players = with_player_metrics(player_jobs.latest_player_rows(spark, lake))
    assert total == players.where("wr IS NOT NULL").count()


def test_role_matchups_pairs_every_opponent_in_the_position(spark):
    """Made-up box scores: two players share a position, and one result is unknown."""
    from arenalytics.operators.players import role_matchups

    games = spark.createDataFrame(
        [("m1", "Mid", 1, "Ahri", "win"), ("m1", "mid", 2, "Zed", "loss"), ("m1", "MID", 2, "Ahri", "loss"),
         ("m2", "mid", 1, "Zed", "win"), ("m2", "mid", 2, "Ahri", "loss"), ("m2", "top", 1, "Ornn", None),
         ("m2", "top", 2, "Gnar", "loss"), ("m3", None, 1, "Ahri", "win"), ("m3", None, 2, "Zed", "loss")],
        "match_id string, position string, side int, champion_played string, team_result string",
    )
    rows = {tuple(r) for r in role_matchups(games).collect()}
    assert rows == {("mid", "Ahri", "Zed", 2, 1, 50.0), ("mid", "Zed", "Ahri", 2, 1, 50.0), ("mid", "Ahri", "Ahri", 2, 1, 50.0)}
