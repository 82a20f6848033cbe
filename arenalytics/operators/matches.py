"""Match and team statistics over the latest version of each match.

Inputs are deduplicated match rows (see ``dedup.latest_matches``).  Every
aggregate is an ordinary partial-plus-final hash aggregate, so a hot group
(one tournament or team holding a large share of matches) is combined on the
map side before the shuffle.  Status and names compare exactly: 'Live' is not
'live' and a winner name with a trailing space is not the team name.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenalytics.functions.columns import fractional_minutes, to_decimal, utc_date, utc_hour_start
from arenalytics.operators.ranks import add_ranks
from arenalytics.schemas import MATCH_COLUMNS

FINISHED = "finished"
LIVE = "live"


def is_finished() -> F.Column:
    return F.col("status") == FINISHED


def scan_matches(match_feed: DataFrame) -> DataFrame:
    """Match rows for batch analytics: ``duration_minutes`` becomes the
    fractional ``match_duration / 60`` (replacing any earlier value)."""
    return match_feed.withColumn("duration_minutes", fractional_minutes("match_duration"))


def team_match_rows(matches: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Two rows per finished match, one per side, in a single scan.
    ``extra`` names further match columns to keep.

    ``wins`` is 1 when ``winner_name`` equals the side's name exactly; any
    other winner, NULL included, is a loss.
    """

    def side(n: int) -> F.Column:
        return F.struct(
            F.lit(n).alias("side"),
            F.col(f"team_{n}_name").alias("team_name"),
            F.col(f"team_{n}_kills").alias("total_kills"),
            F.col(f"team_{n}_gold").alias("total_gold"),
        )

    rows = matches.where(is_finished()).select(
        "match_id", "winner_name", "match_duration", *extra, F.inline(F.array(side(1), side(2)))
    )
    wins = F.coalesce((F.col("winner_name") == F.col("team_name")).cast("int"), F.lit(0))
    return rows.select(
        "match_id",
        "side",
        "team_name",
        wins.alias("wins"),
        (F.lit(1) - wins).alias("losses"),
        "total_kills",
        "total_gold",
        "match_duration",
        *extra,
    )


def team_performance(matches: DataFrame) -> DataFrame:
    """Win-loss record, unrounded win rate, kill and gold totals per team name."""
    rows = team_match_rows(matches)
    return rows.groupBy("team_name").agg(
        F.count(F.lit(1)).alias("total_matches"),
        F.sum("wins").cast("long").alias("total_wins"),
        F.sum("losses").cast("long").alias("total_losses"),
        (F.sum("wins") * 100.0 / F.count(F.lit(1))).cast("double").alias("win_rate"),
        F.sum("total_kills").cast("long").alias("total_kills"),
        F.sum("total_gold").cast("long").alias("total_gold"),
        F.avg("total_kills").alias("avg_kills_per_game"),
        F.avg("total_gold").alias("avg_gold_per_game"),
    )


def matches_by_status(matches: DataFrame) -> DataFrame:
    return matches.groupBy("status").agg(F.count(F.lit(1)).alias("match_count"))


def avg_duration_by_status(matches: DataFrame) -> DataFrame:
    """Count and duration statistics per status, largest group first."""
    return (
        matches.groupBy("status")
        .agg(
            F.count(F.lit(1)).alias("match_count"),
            F.avg("match_duration").alias("avg_duration"),
            F.min("match_duration").alias("min_duration"),
            F.max("match_duration").alias("max_duration"),
        )
        .orderBy(F.col("match_count").desc(), F.col("status").asc_nulls_first())
    )


def tournament_stats(matches: DataFrame) -> DataFrame:
    return matches.groupBy("tournament_name").agg(
        F.count(F.lit(1)).alias("match_count"),
        F.count_if(is_finished()).alias("completed_count"),
        F.avg("match_duration").alias("avg_duration"),
        F.min("started_at").alias("first_start"),
        F.max("started_at").alias("last_start"),
    )


def daily_match_volume(matches: DataFrame) -> DataFrame:
    """Per UTC day and tournament, newest day first.

    ``tournaments`` counts non-NULL names (not distinct).  The status counts
    are NULL when every status in the group is NULL.
    """
    status = F.col("status")
    return (
        matches.where(F.col("started_at").isNotNull())
        .groupBy(utc_date("started_at").alias("match_date"), "tournament_name")
        .agg(
            F.count(F.lit(1)).alias("total_matches"),
            F.count("tournament_name").alias("tournaments"),
            F.sum((status == FINISHED).cast("long")).alias("completed_matches"),
            F.sum((status == LIVE).cast("long")).alias("live_matches"),
            F.avg("match_duration").alias("avg_duration"),
        )
        .orderBy(F.col("match_date").desc(), F.col("tournament_name").asc_nulls_first())
    )


def daily_matches(matches: DataFrame) -> DataFrame:
    return (
        matches.where(F.col("started_at").isNotNull())
        .groupBy(utc_date("started_at").alias("match_date"))
        .agg(F.count(F.lit(1)).alias("match_count"))
    )


def kill_statistics(matches: DataFrame) -> DataFrame:
    """Per tournament over finished matches; a match's kills are both sides'
    sum, NULL when either side is NULL."""
    kills = F.col("team_1_kills") + F.col("team_2_kills")
    return (
        matches.where(is_finished())
        .select("tournament_name", kills.alias("kills"))
        .groupBy("tournament_name")
        .agg(
            F.sum("kills").cast("long").alias("total_kills"),
            F.avg("kills").alias("avg_kills"),
            F.max("kills").alias("max_kills"),
        )
    )


def gold_efficiency(matches: DataFrame) -> DataFrame:
    """Gold per minute and kills per 1000 gold per team, finished matches
    with a positive duration.  Each ratio is a ratio of sums."""
    rows = team_match_rows(matches).where(F.col("match_duration") > 0)
    gold = F.col("total_gold")
    kills = F.col("total_kills")
    dur = F.col("match_duration").cast("long")
    agg = rows.groupBy("team_name").agg(
        F.sum(gold).cast("double").alias("_gold"),
        F.sum(F.when(gold.isNotNull(), dur)).alias("_secs"),
        F.sum(F.when(gold.isNotNull() & kills.isNotNull(), kills)).cast("double").alias("_kills_b"),
        F.sum(F.when(gold.isNotNull() & kills.isNotNull(), gold)).cast("double").alias("_gold_b"),
    )
    return agg.select(
        "team_name",
        F.try_divide(F.col("_gold"), F.col("_secs") / 60.0).alias("gold_per_minute"),
        F.try_divide(F.col("_kills_b") * 1000.0, F.col("_gold_b")).alias("efficiency"),
    )


def _names_both_sides(matches: DataFrame) -> DataFrame:
    return matches.select(F.explode(F.array("team_1_name", "team_2_name")).alias("team_name"))


def distinct_teams(matches: DataFrame) -> DataFrame:
    """Every distinct name on either side of any match, NULL included."""
    return _names_both_sides(matches).distinct()


def match_summary(matches: DataFrame) -> DataFrame:
    """One row of key figures.  Distinct counts treat NULL as one value.

    Every match gives its tournament name and both team names as rows of one
    group-by, so the groups of either kind are the distinct names and the
    matches are read once.
    """
    def name(column: str, is_match: bool) -> F.Column:
        seconds = F.col("match_duration") if is_match else F.lit(None)
        return F.struct(
            F.lit(is_match).alias("is_match"), F.col(column).alias("name"), seconds.cast("long").alias("seconds")
        )

    names = matches.select(
        F.inline(F.array(name("tournament_name", True), name("team_1_name", False), name("team_2_name", False)))
    )
    groups = names.groupBy("is_match", "name").agg(
        F.count(F.lit(1)).alias("n"), F.sum("seconds").alias("seconds"), F.count("seconds").alias("timed")
    )
    return groups.agg(
        F.coalesce(F.sum(F.when(F.col("is_match"), F.col("n"))), F.lit(0)).cast("long").alias("total_matches"),
        F.count_if(F.col("is_match")).alias("unique_tournaments"),
        F.count_if(~F.col("is_match")).alias("unique_teams"),
        F.try_divide(F.sum("seconds").cast("double"), F.sum("timed").cast("double")).alias("avg_duration_seconds"),
    )


def metric_time_series(matches: DataFrame) -> DataFrame:
    """Hourly match count and mean duration, in long form (time, metric, value)."""
    hourly = (
        matches.where(F.col("started_at").isNotNull())
        .groupBy(utc_hour_start("started_at").alias("time"))
        .agg(
            F.count(F.lit(1)).cast("double").alias("match_count"),
            F.avg("match_duration").alias("avg_duration"),
        )
    )
    return hourly.unpivot(["time"], ["match_count", "avg_duration"], "metric", "value")


def gold_difference_trend(matches: DataFrame) -> DataFrame:
    diff = (F.col("team_1_gold") - F.col("team_2_gold")).cast("long")
    return (
        matches.where(
            is_finished()
            & F.col("started_at").isNotNull()
            & F.col("team_1_gold").isNotNull()
            & F.col("team_2_gold").isNotNull()
        )
        .groupBy(utc_date("started_at").alias("match_date"))
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.avg(diff).alias("avg_diff"),
            F.avg(F.abs(diff)).alias("avg_abs_diff"),
        )
    )


def utc_midnight(day: date | str) -> F.Column:
    """00:00 UTC of ``day`` as a timestamp literal, whatever the session zone."""
    d = day if isinstance(day, date) else date.fromisoformat(str(day))
    seconds = int(datetime(d.year, d.month, d.day, tzinfo=timezone.utc).timestamp())
    return F.timestamp_seconds(F.lit(seconds))


def filter_matches(
    matches: DataFrame,
    status: str | None = None,
    tournament_id: str | None = None,
    team_id: str | None = None,
    date_from: date | str | None = None,
    date_to: date | str | None = None,
) -> DataFrame:
    """Matches passing every given filter; an absent filter passes all.

    Dates form a half-open UTC range ``[from 00:00, to 00:00)`` on
    ``started_at``.  All filters are plain predicates, so they reach the
    Parquet scan (and partition pruning on ``status``) when applied to a
    table rather than to a deduplicated view.
    """
    cond = F.lit(True)
    if status is not None:
        cond = cond & (F.col("status") == status)
    if tournament_id is not None:
        cond = cond & (F.col("tournament_id") == tournament_id)
    if team_id is not None:
        cond = cond & ((F.col("team_1_id") == team_id) | (F.col("team_2_id") == team_id))
    if date_from is not None:
        cond = cond & (F.col("started_at") >= utc_midnight(date_from))
    if date_to is not None:
        cond = cond & (F.col("started_at") < utc_midnight(date_to))
    return matches.where(F.coalesce(cond, F.lit(False))).select(*MATCH_COLUMNS)


def team_rankings(matches: DataFrame, stage_input: bool = True) -> DataFrame:
    """Teams ranked by win rate, then wins; teams equal on both share a rank."""
    perf = team_performance(matches).where(F.col("team_name").isNotNull())
    perf = perf.withColumn("score", F.col("win_rate"))
    ranked = add_ranks(perf, [("score", False), ("total_wins", False)], rank_col="rank", stage_input=stage_input)
    return ranked.select(
        "rank", "team_name", "score", "total_matches", "total_wins", "total_losses", "win_rate",
        "total_kills", "total_gold",
    )


def tournament_running_totals(matches: DataFrame) -> DataFrame:
    """Cumulative matches and completed matches per tournament by day.

    The window runs over the daily table (one row per tournament and day),
    so its partitions are bounded by the number of days, not matches.
    """
    daily = (
        matches.where(F.col("started_at").isNotNull())
        .groupBy("tournament_name", utc_date("started_at").alias("match_date"))
        .agg(
            F.count(F.lit(1)).alias("total_matches"),
            F.count_if(is_finished()).alias("completed_matches"),
        )
    )
    w = Window.partitionBy("tournament_name").orderBy("match_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "tournament_name",
        "match_date",
        F.sum("total_matches").over(w).cast("long").alias("running_matches"),
        F.sum("completed_matches").over(w).cast("long").alias("running_completed"),
    )


def serving_matches(matches: DataFrame) -> DataFrame:
    """Relational match rows: loser derived from the winner, 'A vs B' label."""
    w, t1, t2 = F.col("winner_name"), F.col("team_1_name"), F.col("team_2_name")
    loser = F.when(w == t1, t2).when(w == t2, t1)
    teams = F.when(t1.isNotNull() | t2.isNotNull(), F.concat_ws(" vs ", t1, t2))
    return matches.select(
        "match_id",
        "tournament_name",
        "status",
        "started_at",
        F.col("finished_at").alias("completed_at"),
        F.col("match_duration").alias("duration_seconds"),
        "winner_name",
        loser.alias("loser_name"),
        teams.alias("teams"),
    )


def serving_team_performance(matches: DataFrame) -> DataFrame:
    """Team record for serving: DECIMAL(5,2) win rate, floored mean duration."""
    rows = team_match_rows(matches).where(F.col("team_name").isNotNull())
    agg = rows.groupBy("team_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("wins").alias("w"),
        F.sum("losses").alias("l"),
        F.avg("match_duration").alias("d"),
    )
    return agg.select(
        "team_name",
        F.col("n").cast("int").alias("total_matches"),
        F.col("w").cast("int").alias("wins"),
        F.col("l").cast("int").alias("losses"),
        to_decimal(F.col("w") * 100.0 / F.col("n"), 5, 2).alias("win_rate"),
        F.floor("d").cast("int").alias("avg_match_duration"),
    )


def serving_team_rankings(matches: DataFrame, games: DataFrame) -> DataFrame:
    """Ranked team table for serving, with combat totals from box scores.

    Records come from finished matches grouped by exact team name; the rank
    orders by the two-decimal win rate, then wins.  Combat totals join each
    box score to its match (side 1 to team 1's name, side 2 to team 2's)
    and are 0 for teams without box scores.
    """
    rows = team_match_rows(matches).where(F.col("team_name").isNotNull())
    record = rows.groupBy("team_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum("wins").alias("w"), F.sum("losses").alias("l")
    ).select(
        "team_name",
        F.col("n").cast("int").alias("total_matches"),
        F.col("w").cast("int").alias("wins"),
        F.col("l").cast("int").alias("losses"),
        to_decimal(F.col("w") * 100.0 / F.col("n"), 5, 2).alias("win_rate"),
    )
    ranked = add_ranks(record, [("win_rate", False), ("wins", False)], rank_col="rank")
    sides = matches.select("match_id", "team_1_name", "team_2_name")
    combat = (
        games.join(sides, "match_id")
        .select(
            F.when(F.col("side") == 1, F.col("team_1_name")).when(F.col("side") == 2, F.col("team_2_name")).alias(
                "team_name"
            ),
            "kills", "deaths", "assists",
        )
        .where(F.col("team_name").isNotNull())
        .groupBy("team_name")
        .agg(F.sum("kills").alias("k"), F.sum("deaths").alias("d"), F.sum("assists").alias("a"))
    )
    out = ranked.join(combat, "team_name", "left").select(
        "team_name", "rank", "total_matches", "wins", "losses", "win_rate",
        F.coalesce(F.col("k"), F.lit(0)).alias("k"),
        F.coalesce(F.col("d"), F.lit(0)).alias("d"),
        F.coalesce(F.col("a"), F.lit(0)).alias("a"),
    )
    kda = (F.col("k") + F.col("a")).cast("double") / F.greatest(F.col("d"), F.lit(1)).cast("double")
    return out.select(
        "team_name", "rank", "total_matches", "wins", "losses", "win_rate",
        to_decimal(kda, 8, 2).alias("avg_kda"),
        F.col("k").cast("int").alias("total_kills"),
        F.col("d").cast("int").alias("total_deaths"),
        F.col("a").cast("int").alias("total_assists"),
    )


def team_head_to_head(matches: DataFrame) -> DataFrame:
    """Win-loss record of each team against each opponent it met.

    Every finished match yields one row per side with the other side as
    opponent, so the work is linear in matches; only pairs that actually
    played appear.
    """
    def side(n: int, other: int) -> F.Column:
        return F.struct(
            F.col(f"team_{n}_name").alias("team_name"),
            F.col(f"team_{other}_name").alias("opponent_name"),
        )

    rows = matches.where(is_finished()).select("winner_name", F.inline(F.array(side(1, 2), side(2, 1))))
    wins = F.coalesce((F.col("winner_name") == F.col("team_name")).cast("int"), F.lit(0))
    return rows.groupBy("team_name", "opponent_name").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(wins).cast("long").alias("wins"),
        F.sum(F.lit(1) - wins).cast("long").alias("losses"),
    )


def patch_statistics(matches: DataFrame) -> DataFrame:
    """Finished matches per game patch with mean duration and mean total
    kills (a match's kills are NULL when either side's are)."""
    kills = F.col("team_1_kills") + F.col("team_2_kills")
    return matches.where(is_finished()).groupBy("patch").agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg("match_duration").alias("avg_duration"),
        F.avg(kills).alias("avg_kills"),
    )


def tournament_standings(matches: DataFrame) -> DataFrame:
    """Each team's record within each tournament over finished matches, and
    its rank there by win rate, then wins (ties share a rank).  Teams are
    grouped by exact name (NULL names left out); a NULL tournament name is
    its own tournament."""
    rows = team_match_rows(matches, ("tournament_name",)).where(F.col("team_name").isNotNull())
    record = (
        rows.groupBy("tournament_name", "team_name")
        .agg(F.count(F.lit(1)).alias("matches"), F.sum("wins").cast("long").alias("wins"),
             F.sum("losses").cast("long").alias("losses"))
        .withColumn("win_rate", (F.col("wins") * 100.0 / F.col("matches")).cast("double"))
    )
    ranked = add_ranks(record, [("win_rate", False), ("wins", False)], groups=["tournament_name"], rank_col="rank")
    return ranked.select("tournament_name", "team_name", "matches", "wins", "losses", "win_rate", "rank")
