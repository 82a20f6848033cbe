"""Player statistics over the latest profile snapshots and box scores.

Profiles carry career totals and averages; ``kda`` and ``wr`` below are the
supplied KDA ratio and win rate, filled from the totals when missing (see
``functions.columns.filled_kda`` / ``filled_win_rate``).  Box scores are one
row per player and match after ``dedup.latest_games``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenalytics.functions.columns import (
    exact_mean,
    filled_kda,
    filled_win_rate,
    kda_without_marker,
    player_status,
    pooled_kda,
    safe_div,
    to_decimal,
    utc_date,
)
from arenalytics.operators.joins import attach_scalar, null_safe_join
from arenalytics.operators.ranks import add_ranks
from arenalytics.schemas import PLAYER_COLUMNS

WIN = "win"


def with_player_metrics(players: DataFrame) -> DataFrame:
    """Add ``kda`` and ``wr`` (filled KDA and win rate)."""
    return players.withColumns({"kda": filled_kda(), "wr": filled_win_rate(scale_first=True)})


def player_kda_metrics(players: DataFrame) -> DataFrame:
    p = with_player_metrics(players).where(F.col("total_games") > 0)
    return p.select(
        "player_id", "summoner_name", "role", "kda",
        F.col("avg_kills").alias("kills"), F.col("avg_deaths").alias("deaths"),
        F.col("avg_assists").alias("assists"), "total_games",
    )


def player_efficiency(players: DataFrame) -> DataFrame:
    cs, gold = F.col("avg_cs_per_min"), F.col("avg_gold_per_min")
    return players.where(F.col("total_games") > 0).select(
        "player_id", "summoner_name", "role",
        cs.alias("cs_per_min"), gold.alias("gold_per_min"),
        F.try_divide(gold, cs).alias("gold_per_cs"),
    )


def active_players_by_role(players: DataFrame) -> DataFrame:
    return players.where(F.col("active")).groupBy("role").agg(F.count(F.lit(1)).alias("active_count"))


def team_composition(players: DataFrame) -> DataFrame:
    """Roster per team id.  The role list is a set of role values, so its
    size is bounded by the number of distinct roles, not by roster size."""
    return (
        players.where(F.col("current_team_id").isNotNull())
        .groupBy(F.col("current_team_id").alias("team_id"))
        .agg(
            F.count(F.lit(1)).alias("player_count"),
            F.count_if(F.col("active")).alias("active_count"),
            F.array_join(F.array_sort(F.collect_set("role")), ",").alias("roles"),
        )
    )


def player_activity(players: DataFrame, as_of: str = "2025-01-01") -> DataFrame:
    """Days since the last match before ``as_of``: recent (<= 7), idle
    (<= 30), dormant (more) or never (no match date)."""
    last = utc_date("last_match_date")
    days = F.datediff(F.lit(as_of).cast("date"), last)
    activity = (
        F.when(last.isNull(), "never").when(days <= 7, "recent").when(days <= 30, "idle").otherwise("dormant")
    )
    return players.select(
        "player_id", last.alias("last_match_date"), days.cast("int").alias("days_idle"), activity.alias("activity")
    )


def role_performance(players: DataFrame) -> DataFrame:
    p = with_player_metrics(players)
    return p.groupBy("role").agg(
        F.count(F.lit(1)).alias("total_players"),
        F.avg(kda_without_marker(F.col("kda"))).alias("avg_kda"),
        F.avg("wr").alias("avg_win_rate"),
        F.avg("avg_kills").alias("avg_kills"),
        F.avg("avg_deaths").alias("avg_deaths"),
        F.avg("avg_assists").alias("avg_assists"),
    )


def serving_role_stats(players: DataFrame) -> DataFrame:
    """Role averages as fixed-point figures for the serving database."""
    p = with_player_metrics(players).where(F.col("role").isNotNull())
    r = p.groupBy("role").agg(
        F.count(F.lit(1)).alias("total_players"),
        exact_mean(kda_without_marker(F.col("kda"))).alias("avg_kda"),
        exact_mean("wr").alias("avg_win_rate"),
        exact_mean("avg_kills").alias("avg_kills"),
        exact_mean("avg_deaths").alias("avg_deaths"),
        exact_mean("avg_assists").alias("avg_assists"),
    )
    return r.select(
        "role",
        F.col("total_players").cast("int").alias("total_players"),
        to_decimal(F.col("avg_kda"), 8, 2).alias("avg_kda"),
        to_decimal(F.col("avg_win_rate"), 5, 2).alias("avg_win_rate"),
        to_decimal(F.col("avg_kills"), 8, 2).alias("avg_kills"),
        to_decimal(F.col("avg_deaths"), 8, 2).alias("avg_deaths"),
        to_decimal(F.col("avg_assists"), 8, 2).alias("avg_assists"),
    )


def nationality_stats(players: DataFrame) -> DataFrame:
    p = with_player_metrics(players).where(F.col("nationality").isNotNull())
    return p.groupBy("nationality").agg(
        F.count(F.lit(1)).alias("player_count"),
        F.avg(kda_without_marker(F.col("kda"))).alias("avg_kda"),
        F.avg("wr").alias("avg_win_rate"),
    )


def player_summary(players: DataFrame) -> DataFrame:
    """One row of key figures; averages use the raw supplied columns and
    the team count treats NULL as one value."""
    by_team = players.groupBy("current_team_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("active")).alias("a"),
        F.sum("win_rate").alias("wr_sum"),
        F.count("win_rate").alias("wr_n"),
        F.sum("kda_ratio").alias("kda_sum"),
        F.count("kda_ratio").alias("kda_n"),
    )
    return by_team.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_players"),
        F.coalesce(F.sum("a"), F.lit(0)).cast("long").alias("active_players"),
        F.try_divide(F.sum("wr_sum"), F.sum("wr_n").cast("double")).alias("avg_win_rate"),
        F.try_divide(F.sum("kda_sum"), F.sum("kda_n").cast("double")).alias("avg_kda"),
        F.count(F.lit(1)).cast("long").alias("unique_teams"),
    )


def win_rate_distribution(players: DataFrame, bins: DataFrame) -> DataFrame:
    """Histogram of ``wr`` in ten bins of ten points; 100 falls in the last.

    ``bins`` is a ten-row frame with column ``bin`` 0..9, so empty bins are
    reported with a zero count.
    """
    wr = with_player_metrics(players).where(F.col("wr").isNotNull())
    b = F.greatest(F.least(F.floor(F.col("wr") / 10), F.lit(9)), F.lit(0)).cast("int")
    counts = wr.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("player_count"))
    return bins.join(F.broadcast(counts), "bin", "left").select(
        (F.col("bin") * 10).cast("int").alias("bin_start"),
        F.coalesce(F.col("player_count"), F.lit(0)).cast("long").alias("player_count"),
    )


def active_players(players: DataFrame) -> DataFrame:
    p = with_player_metrics(players).where(F.col("active"))
    return p.select(
        "player_id", "summoner_name", F.col("current_team_name").alias("team"), "role", "kda",
        F.col("wr").alias("win_rate"),
    )


def search_players(
    players: DataFrame,
    name: str | None = None,
    role: str | None = None,
    team_id: str | None = None,
    min_games: int | None = None,
) -> DataFrame:
    """Profiles passing every given filter.  ``name`` is a case-insensitive
    substring of ``summoner_name``; an absent filter passes all rows and a
    NULL field fails a present filter."""
    cond = F.lit(True)
    if name is not None:
        cond = cond & F.lower(F.col("summoner_name")).contains(F.lower(F.lit(name)))
    if role is not None:
        cond = cond & (F.col("role") == role)
    if team_id is not None:
        cond = cond & (F.col("current_team_id") == team_id)
    if min_games is not None:
        cond = cond & (F.col("total_games") >= min_games)
    return players.where(F.coalesce(cond, F.lit(False))).select(*PLAYER_COLUMNS)


def game_kda(kills="kills", deaths="deaths", assists="assists") -> F.Column:
    """Per-game KDA rounded half up to 2 places; NULL stats give NULL."""
    d = F.col(deaths)
    return F.when(d.isNotNull(), F.round(pooled_kda(F.col(kills), d, F.col(assists)), 2))


def game_metrics(games: DataFrame) -> DataFrame:
    """Per box score: KDA, per-minute creep score and gold, and kill
    participation within the side (may exceed 1).

    Side kill totals are a partial-plus-final aggregate joined back, so a
    side with very many rows is summed on the map side, and adaptive
    execution can split its join partition.
    """
    minutes = F.when(F.col("game_duration") != 0, F.col("game_duration") / 60.0)
    totals = games.groupBy("match_id", "side").agg(F.sum("kills").alias("_side_kills"))
    side_kills = F.col("_side_kills")
    games = null_safe_join(games, totals, ["match_id", "side"], "left")
    return games.select(
        "player_id", "match_id", "side",
        game_kda().alias("kda"),
        F.try_divide(F.col("cs").cast("double"), minutes).alias("cs_per_min"),
        F.try_divide(F.col("gold_earned").cast("double"), minutes).alias("gold_per_min"),
        safe_div(F.col("kills") + F.col("assists"), side_kills).alias("kill_participation"),
    )


def _zero(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0))


def daily_performance_trend(games: DataFrame) -> DataFrame:
    """Per player and UTC day: games, pooled KDA (NULL stats as 0) and win rate."""
    g = games.where(F.col("game_timestamp").isNotNull())
    agg = g.groupBy("player_id", utc_date("game_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(_zero("kills")).alias("k"),
        F.sum(_zero("deaths")).alias("d"),
        F.sum(_zero("assists")).alias("a"),
        F.count_if(F.col("team_result") == WIN).alias("w"),
    )
    return agg.select(
        "player_id", "day", "games",
        pooled_kda(F.col("k"), F.col("d"), F.col("a")).alias("kda"),
        (F.col("w") * 100.0 / F.col("games")).cast("double").alias("win_rate"),
    )


def player_win_rate(games: DataFrame, players: DataFrame, min_games: int = 5, stage_input: bool = True) -> DataFrame:
    """Game win rate of players with at least ``min_games`` box scores,
    ranked best first (ties share a rank)."""
    agg = games.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("total_matches"),
        F.count_if(F.col("team_result") == WIN).alias("wins"),
    ).where(F.col("total_matches") >= min_games)
    agg = agg.withColumn("win_rate", F.round(F.col("wins") * 100.0 / F.col("total_matches"), 2).cast("double"))
    ranked = add_ranks(agg, [("win_rate", False)], rank_col="rank", stage_input=stage_input)
    names = players.select("player_id", "summoner_name")
    return ranked.join(names, "player_id", "left").select(
        "player_id", "summoner_name", "total_matches", "wins", "win_rate", "rank"
    )


def champion_pick_rates(games: DataFrame) -> DataFrame:
    """Picks per champion and the share of all matches it appears in.

    Distinct matches are counted by grouping on ``(match_id, champion)``
    first, so no per-champion set of match ids is ever built.
    """
    per_match = games.groupBy("match_id", F.col("champion_played").alias("champion")).agg(
        F.count(F.lit(1)).alias("picks")
    )
    total = per_match.select("match_id").distinct().agg(F.count(F.lit(1)).alias("_all_matches"))
    champs = per_match.where(F.col("champion").isNotNull()).groupBy("champion").agg(
        F.sum("picks").cast("long").alias("picks"), F.count(F.lit(1)).alias("matches")
    )
    return attach_scalar(champs, total).select(
        "champion", "picks", "matches",
        (F.col("matches") * 100.0 / F.col("_all_matches")).cast("double").alias("pick_rate"),
    )


def most_played_champion(games: DataFrame) -> DataFrame:
    """Per player, the champion with most games (ties by smallest name).

    The window runs over per-(player, champion) counts, whose size per
    player is bounded by the number of champions.
    """
    counts = games.where(F.col("champion_played").isNotNull()).groupBy("player_id", "champion_played").agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("player_id").orderBy(F.col("n").desc(), F.col("champion_played").asc())
    return (
        counts.withColumn("_r", F.row_number().over(w))
        .where("_r = 1")
        .select("player_id", F.col("champion_played").alias("champion_name"))
    )


def serving_players(players: DataFrame, games: DataFrame) -> DataFrame:
    """Relational player rows with most-played champion and box-score means."""
    p = with_player_metrics(players)
    box = games.groupBy("player_id").agg(
        exact_mean("cs").alias("_avg_cs"), F.avg("gold_earned").alias("_avg_gold")
    )
    champ = most_played_champion(games)
    out = p.join(box, "player_id", "left").join(champ, "player_id", "left")
    return out.select(
        "player_id", "summoner_name",
        F.col("current_team_name").alias("team"), "role", "champion_name",
        player_status().alias("status"),
        F.col("total_games").alias("total_matches"),
        F.col("total_wins").alias("wins"),
        F.col("total_losses").alias("losses"),
        to_decimal(F.col("wr"), 5, 2).alias("win_rate"),
        to_decimal(F.col("avg_kills"), 8, 2).alias("avg_kills"),
        to_decimal(F.col("avg_deaths"), 8, 2).alias("avg_deaths"),
        to_decimal(F.col("avg_assists"), 8, 2).alias("avg_assists"),
        to_decimal(F.col("kda"), 8, 2).alias("kda_ratio"),
        to_decimal(F.col("_avg_cs"), 10, 2).alias("avg_cs"),
        F.floor("_avg_gold").cast("int").alias("avg_gold"),
    )


def explode_rosters(games: DataFrame, matches: DataFrame) -> DataFrame:
    """One row per box score whose match exists: side, own and opposing
    team name and the win flag (NULL when the result is unknown)."""
    m = matches.select("match_id", "team_1_name", "team_2_name")
    side1 = F.col("side") == 1
    return games.join(m, "match_id").select(
        "player_id", "match_id", "side",
        F.when(side1, F.col("team_1_name")).otherwise(F.col("team_2_name")).alias("team_name"),
        F.when(side1, F.col("team_2_name")).otherwise(F.col("team_1_name")).alias("opponent_name"),
        (F.col("team_result") == WIN).alias("won"),
        "champion_played", "kills", "deaths", "assists",
    )


def champion_win_rates(games: DataFrame, min_games: int = 1) -> DataFrame:
    """Games, wins and win rate per champion from box scores, for champions
    with at least ``min_games`` games (a NULL result is not a win)."""
    return (
        games.where(F.col("champion_played").isNotNull())
        .groupBy(F.col("champion_played").alias("champion"))
        .agg(F.count(F.lit(1)).alias("games"), F.count_if(F.col("team_result") == WIN).alias("wins"))
        .where(F.col("games") >= min_games)
        .withColumn("win_rate", (F.col("wins") * 100.0 / F.col("games")).cast("double"))
    )


def role_matchups(games: DataFrame, min_games: int = 1) -> DataFrame:
    """Record of each champion against the champions in the same position on the
    other side, for pairs that met at least ``min_games`` times.

    Positions compare in lower case.  A side with several players in a position
    pairs each of them with each opponent there; both sides need a known champion
    and opposite results.  Equal picks of a match and position are counted before
    they are gathered, so a gathered list is no longer than there are champions.
    """
    known = games.where(
        "match_id IS NOT NULL AND position IS NOT NULL AND champion_played IS NOT NULL AND side IN (1, 2) "
        "AND team_result IN ('win', 'loss')"
    )
    picks = known.groupBy(
        "match_id", F.lower("position").alias("position"), "side", F.col("champion_played").alias("champion"),
        (F.col("team_result") == WIN).alias("won"),
    ).agg(F.count(F.lit(1)).alias("n"))
    lanes = picks.groupBy("match_id", "position").agg(
        F.collect_list(F.struct("side", "champion", "won", "n")).alias("picks")
    )

    def met(pick: F.Column) -> F.Column:
        others = F.filter("picks", lambda other: (other.side != pick.side) & (other.won != pick.won))
        return F.transform(others, lambda other: F.struct(
            pick.champion.alias("champion"), other.champion.alias("opponent"), pick.won.alias("won"),
            (pick.n * other.n).alias("n"),
        ))

    return (
        lanes.select("position", F.inline(F.flatten(F.transform("picks", met))))
        .groupBy("position", "champion", "opponent")
        .agg(F.sum("n").alias("games"), F.coalesce(F.sum(F.when(F.col("won"), F.col("n"))), F.lit(0)).alias("wins"))
        .where(F.col("games") >= min_games)
        .withColumn("win_rate", (F.col("wins") * 100.0 / F.col("games")).cast("double"))
    )
