"""Leaderboards over the latest player profiles and box scores.

Eligibility, score formulas and tie rules:

* eligible players have at least ``min_games`` (default 10) career games;
* ``kda_score = min(100, 20 * kda)``, ``winrate_score = wr``,
  ``efficiency_score = min(100, 5 * cs_per_min + gold_per_min / 10)``, a
  NULL component counting as 0; the composite weighs them 0.25 / 0.50 /
  0.25 and is rounded to 2 places;
* top-k lists order by the metric, then ``player_id``, and number 1..k;
* shared ranks are SQL RANK / DENSE_RANK, computed with ``ranks.add_ranks``
  so that no ranking of all players runs in a single partition.

Top-k lists use ``orderBy().limit(k)`` (each task keeps its own k best
before the merge) and per-group top-k a ``row_number`` filter (Spark keeps
k rows per group on the map side before the shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenalytics.functions.columns import hundredths_half_up, int_div
from arenalytics.operators.players import with_player_metrics
from arenalytics.operators.ranks import add_ranks, add_row_numbers, ntile_of

KDA_WEIGHT, WINRATE_WEIGHT, EFFICIENCY_WEIGHT = 0.25, 0.50, 0.25


def _zero(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0))


def eligible_players(players: DataFrame, min_games: int = 10) -> DataFrame:
    return with_player_metrics(players).where(F.col("total_games") >= min_games)


def _numbered(top: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """Number an already limited result 1..k (a bounded, single-task window)."""
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def _profile_board(players: DataFrame, metric: str, limit: int, min_games: int) -> DataFrame:
    p = eligible_players(players, min_games).where(F.col(metric).isNotNull())
    order = [F.col(metric).desc(), F.col("player_id").asc()]
    top = p.orderBy(*order).limit(limit)
    return _numbered(top, order).select(
        "player_id", "summoner_name", F.col("current_team_name").alias("team"), "role", "kda",
        F.col("wr").alias("win_rate"), F.col("total_games").alias("total_matches"), "rank",
    )


def top_players_by_kda(players: DataFrame, limit: int = 100, min_games: int = 10) -> DataFrame:
    """Top players by KDA; the no-deaths marker 99.99 ranks as a value."""
    return _profile_board(players, "kda", limit, min_games)


def top_players_by_win_rate(players: DataFrame, limit: int = 100, min_games: int = 10) -> DataFrame:
    """Top players by win rate, taken as supplied (a fraction stays a fraction)."""
    return _profile_board(players, "wr", limit, min_games)


def top_players_by_avg_kda(
    games: DataFrame, players: DataFrame, limit: int = 100, min_games: int = 10
) -> DataFrame:
    """Top players by mean per-game KDA (NULL stats as 0), with row numbers
    and dense ranks.  Values above any listed row are themselves listed, so
    the dense rank is exact when computed over the top rows.

    Per-game KDA and the mean are kept in exact integer hundredths, so the
    result does not depend on the order in which rows are summed."""
    z = _zero
    deaths = F.greatest(z("deaths"), F.lit(1)).cast("long")
    per_game = games.select(
        "player_id", hundredths_half_up((z("kills") + z("assists")).cast("long"), deaths).alias("k100")
    )
    agg = per_game.groupBy("player_id").agg(F.count(F.lit(1)).alias("n"), F.sum("k100").alias("s"))
    agg = agg.where(F.col("n") >= min_games).select(
        "player_id", (int_div(F.col("s") * 2 + F.col("n"), F.col("n") * 2) / 100.0).alias("avg_kda")
    )
    order = [F.col("avg_kda").desc(), F.col("player_id").asc()]
    top = agg.orderBy(*order).limit(limit)
    top = _numbered(top, order).withColumn(
        "dense_rank", F.dense_rank().over(Window.orderBy(F.col("avg_kda").desc())).cast("int")
    )
    names = players.select("player_id", "summoner_name")
    return top.join(names, "player_id", "left").select("player_id", "summoner_name", "avg_kda", "rank", "dense_rank")


def top_players_by_role(players: DataFrame, limit: int = 20, min_games: int = 10) -> DataFrame:
    p = eligible_players(players, min_games).where(F.col("kda").isNotNull() & F.col("role").isNotNull())
    w = Window.partitionBy("role").orderBy(F.col("kda").desc(), F.col("player_id").asc())
    return (
        p.withColumn("role_rank", F.row_number().over(w).cast("int"))
        .where(F.col("role_rank") <= limit)
        .select("role", "role_rank", "player_id", "summoner_name", "kda")
    )


def player_percentiles(players: DataFrame, stage_input: bool = True) -> DataFrame:
    """Percentile (100 x percent rank) and quartile of KDA, ascending."""
    p = with_player_metrics(players).where(F.col("kda").isNotNull()).select(
        "player_id", F.round("kda", 2).alias("kda")
    )
    ranked = add_ranks(p, [("kda", True)], rank_col="_rank", count_col="_n", stage_input=stage_input)
    numbered = add_row_numbers(ranked, [("kda", True), ("player_id", True)], row_col="_row")
    pct = F.when(F.col("_n") > 1, (F.col("_rank") - 1) * 100.0 / (F.col("_n") - 1)).otherwise(F.lit(0.0))
    return numbered.select(
        "player_id", "kda", pct.cast("double").alias("percentile"),
        ntile_of(F.col("_row"), F.col("_n"), 4).alias("quartile"),
    )


def with_composite_scores(players: DataFrame, min_games: int = 10) -> DataFrame:
    p = eligible_players(players, min_games)
    kda_score = F.coalesce(F.least(F.lit(100.0), F.col("kda") * 20), F.lit(0.0))
    wr_score = F.coalesce(F.col("wr"), F.lit(0.0))
    eff = F.col("avg_cs_per_min") * 5 + F.col("avg_gold_per_min") / 10
    eff_score = F.coalesce(F.least(F.lit(100.0), eff), F.lit(0.0))
    p = p.withColumns({"kda_score": kda_score, "winrate_score": wr_score, "efficiency_score": eff_score})
    composite = (
        F.col("kda_score") * KDA_WEIGHT
        + F.col("winrate_score") * WINRATE_WEIGHT
        + F.col("efficiency_score") * EFFICIENCY_WEIGHT
    )
    return p.withColumn("composite_score", F.round(composite, 2))


def composite_player_rankings(players: DataFrame, min_games: int = 10, stage_input: bool = True) -> DataFrame:
    scored = with_composite_scores(players, min_games)
    ranked = add_ranks(scored, [("composite_score", False)], rank_col="overall_rank", count_col="_eligible",
                       stage_input=stage_input)
    return ranked.select(
        "overall_rank", "player_id", "summoner_name", "current_team_name", "role", "composite_score",
        "kda_score", "winrate_score", "efficiency_score",
    )


def high_performers(players: DataFrame, min_games: int = 10, share: float = 0.1, stage_input: bool = True) -> DataFrame:
    """Players whose composite rank is within the top ``share`` of eligible
    players (rank <= ceil(n * share)); ties at the cut are kept."""
    scored = with_composite_scores(players, min_games)
    ranked = add_ranks(scored, [("composite_score", False)], rank_col="rank", count_col="_n", stage_input=stage_input)
    return ranked.where(F.col("rank") <= F.ceil(F.col("_n") * share)).select(
        "player_id", F.col("composite_score").alias("performance_score"), "rank"
    )


def top_rankings(players: DataFrame, limit: int = 10, min_games: int = 10, stage_input: bool = True) -> DataFrame:
    """Leading rows of the composite ranking: rank <= ``limit``, ties kept."""
    scored = with_composite_scores(players, min_games)
    ranked = add_ranks(scored, [("composite_score", False)], rank_col="overall_rank", stage_input=stage_input)
    return (
        ranked.where(F.col("overall_rank") <= limit)
        .select("overall_rank", "player_id", "summoner_name", "current_team_name", "role", "composite_score")
        .orderBy("overall_rank", "player_id")
    )


def player_momentum(players: DataFrame, stage_input: bool = True) -> DataFrame:
    """Win share of the last five results minus career win rate, dense
    ranked (highest first) within role."""
    five_results = F.col("recent_form").rlike(r"\A[WL]{5}\z")
    p = with_player_metrics(players).where(five_results & F.col("wr").isNotNull())
    wins = F.length(F.col("recent_form")) - F.length(F.regexp_replace("recent_form", "W", ""))
    p = p.select(
        "player_id", "role", (wins * 100.0 / 5).cast("double").alias("recent_win_rate"), "wr"
    ).withColumn("momentum", F.col("recent_win_rate") - F.col("wr"))
    ranked = add_ranks(p, [("momentum", False)], groups=["role"], rank_col=None, dense_col="momentum_rank",
                       stage_input=stage_input)
    return ranked.select("player_id", "role", "recent_win_rate", "momentum", "momentum_rank")


def player_performance_trends(games: DataFrame, window: int = 5) -> DataFrame:
    """Pooled KDA of each player's latest ``window`` dated games against the
    ``window`` before them: up, down or flat; NULL under 2 x window games.

    Only the latest 2 x window games per player are kept, with a
    ``row_number`` filter that Spark applies per map task before the
    shuffle; the aggregate then reuses the window's partitioning.
    """
    ts = F.col("game_timestamp")
    w = Window.partitionBy("player_id").orderBy(ts.isNull().asc(), ts.desc(), F.col("match_id").desc())
    recent = games.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= 2 * window)
    z = _zero
    dated = ts.isNotNull()
    first = dated & (F.col("_n") <= window)
    second = dated & (F.col("_n") > window)
    agg = recent.groupBy("player_id").agg(
        F.count_if(dated).alias("_dated"),
        F.sum(F.when(first, z("kills"))).alias("k1"), F.sum(F.when(first, z("deaths"))).alias("d1"),
        F.sum(F.when(first, z("assists"))).alias("a1"),
        F.sum(F.when(second, z("kills"))).alias("k2"), F.sum(F.when(second, z("deaths"))).alias("d2"),
        F.sum(F.when(second, z("assists"))).alias("a2"),
    )
    enough = F.col("_dated") >= 2 * window
    rec = F.when(enough, (F.col("k1") + F.col("a1")) / F.greatest(F.col("d1"), F.lit(1)))
    prev = F.when(enough, (F.col("k2") + F.col("a2")) / F.greatest(F.col("d2"), F.lit(1)))
    out = agg.select("player_id", rec.cast("double").alias("recent_kda"), prev.cast("double").alias("previous_kda"))
    trend = (
        F.when(F.col("recent_kda") > F.col("previous_kda"), "up")
        .when(F.col("recent_kda") < F.col("previous_kda"), "down")
        .when(F.col("recent_kda") == F.col("previous_kda"), "flat")
    )
    return out.withColumn("trend_direction", trend)
