"""Resolving tracked handles to accounts and collecting their recent matches.

The game API is queried one handle at a time by a collector; here the same
lookups run as joins over landed API responses (account lookups, per-account
match lists and the vendor payload topic).

Handle rules: ``name#tag`` splits at the first '#' (so 'a#b#c' has tag
'b#c') and matches an account's ``game_name`` and ``tag_line``.  A bare
handle first matches an older ``legacy_name``, then ``game_name`` with the
default tag 'NA1'.  Matching is exact; several matches resolve to the
smallest account id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenalytics.operators.dedup import latest_by_key
from arenalytics.operators.vendor import payloads
from arenalytics.session import materialize

DEFAULT_TAG = "NA1"


def latest_accounts(account_lookups: DataFrame) -> DataFrame:
    """The latest lookup of every account (greatest ``fetched_at``)."""
    return latest_by_key(account_lookups, ["puuid"], ["fetched_at", "game_name", "tag_line"])


def resolve_handles(handle_requests: DataFrame, account_lookups: DataFrame, default_tag: str = DEFAULT_TAG) -> DataFrame:
    """One row per request with a handle: ``request_id, handle, puuid``
    (NULL when nothing matches)."""
    accounts = latest_accounts(account_lookups)
    by_name_tag = accounts.groupBy("game_name", "tag_line").agg(F.min("puuid").alias("_by_id"))
    by_legacy = (
        accounts.where(F.col("legacy_name").isNotNull())
        .groupBy("legacy_name")
        .agg(F.min("puuid").alias("_by_legacy"))
    )
    handle = F.col("handle")
    has_tag = F.instr(handle, "#") > 0
    pos = F.instr(handle, "#")
    name = F.when(has_tag, F.substring(handle, F.lit(1), pos - 1)).otherwise(handle)
    tag = F.when(has_tag, F.expr("substring(handle, instr(handle, '#') + 1)")).otherwise(F.lit(default_tag))
    req = handle_requests.where(handle.isNotNull()).select(
        "request_id", "handle", has_tag.alias("_has_tag"), name.alias("_name"), tag.alias("_tag")
    )
    j = req.join(
        by_name_tag, (F.col("_name") == F.col("game_name")) & (F.col("_tag") == F.col("tag_line")), "left"
    ).join(by_legacy, (~F.col("_has_tag")) & (F.col("handle") == F.col("legacy_name")), "left")
    puuid = F.when(F.col("_has_tag"), F.col("_by_id")).otherwise(F.coalesce("_by_legacy", "_by_id"))
    return j.select("request_id", "handle", puuid.alias("puuid"))


def first_payloads(messages: DataFrame, wanted: DataFrame) -> DataFrame:
    """One payload text per match id of ``wanted``: the earliest message by offset
    (then partition) among values that are JSON objects.

    Other payloads are dropped before any text is sorted by match.  When
    ``wanted`` is a written table, Spark knows its size, and if it is small the
    texts are filtered where they are read.
    """
    p = payloads(messages).select(F.col("p.metadata.matchId").alias("match_id"), "offset", "partition", "value_text")
    w = Window.partitionBy("match_id").orderBy(F.col("offset").asc(), F.col("partition").asc())
    return (
        p.join(wanted.select("match_id"), "match_id", "left_semi")
        .withColumn("_r", F.row_number().over(w))
        .where("_r = 1")
        .select("match_id", F.col("value_text").alias("payload"))
    )


def recent_listed_matches(match_index: DataFrame, puuids: DataFrame, count: int = 20) -> DataFrame:
    """Per resolved account, its ``count`` most recent distinct listed
    matches (played_at descending, NULL last, then match id).

    The per-account limit is a ``row_number`` filter, which Spark applies
    per map task before the shuffle, so an account with a very long history
    does not arrive whole at one task.
    """
    listed = match_index.join(puuids, "puuid", "left_semi")
    distinct = latest_by_key(listed, ["puuid", "match_id"], ["played_at"])
    w = Window.partitionBy("puuid").orderBy(F.col("played_at").desc_nulls_last(), F.col("match_id").asc())
    return distinct.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= count).select(
        "puuid", "match_id", "played_at"
    )


def tracked_matches(resolved: DataFrame, match_index: DataFrame, count: int = 20) -> DataFrame:
    """The recent listed matches of all resolved accounts, written once."""
    puuids = resolved.where(F.col("puuid").isNotNull()).select("puuid").distinct()
    return materialize(recent_listed_matches(match_index, puuids, count))


def recent_match_history(
    handle_requests: DataFrame, account_lookups: DataFrame, match_index: DataFrame, messages: DataFrame,
    count: int = 20,
) -> DataFrame:
    """Payloads of each resolved account's recent listed matches; listed ids
    without a payload are skipped."""
    recent = tracked_matches(resolve_handles(handle_requests, account_lookups), match_index, count)
    return recent.join(first_payloads(messages, recent), "match_id").select("puuid", "match_id", "played_at", "payload")


def unresolved_handles(resolved: DataFrame) -> DataFrame:
    return resolved.where(F.col("puuid").isNull()).select("request_id", "handle")


def tracked_player_report(resolved: DataFrame, account_lookups: DataFrame, games: DataFrame) -> DataFrame:
    """Match results of every account that a requested handle resolves to.

    ``resolved`` is as ``resolve_handles`` returns it, ``games`` has one row per player
    and match.  Accounts without games have a row too."""
    requests = resolved.where(F.col("puuid").isNotNull()).groupBy("puuid").agg(F.count("request_id").alias("requests"))
    requests = materialize(requests)
    played = games.join(requests.select(F.col("puuid").alias("player_id")), "player_id", "left_semi")
    # Summed per champion first: the most played one and the totals come from the same few rows.
    per_champion = played.groupBy("player_id", "champion_played").agg(
        F.count("match_id").alias("games"), F.count(F.when(F.col("team_result") == "win", 1)).alias("wins"),
        F.sum(F.col("kills") + F.col("assists")).alias("scored"), F.sum("deaths").alias("deaths"),
        F.max("game_timestamp").alias("last_played"),
    )
    # The smallest of these is the most played champion, or the first by name of several.
    order = F.when(F.col("champion_played").isNotNull(), F.struct(-F.col("games"), "champion_played"))
    totals = per_champion.groupBy(F.col("player_id").alias("puuid")).agg(
        F.sum("games").alias("games"), F.sum("wins").alias("wins"), F.sum("scored").alias("scored"),
        F.sum("deaths").alias("deaths"), F.min(order)["champion_played"].alias("top_champion"),
        F.max("last_played").alias("last_played"),
    )
    accounts = latest_accounts(account_lookups).select("puuid", "game_name", "tag_line")
    report = requests.join(accounts, "puuid").join(totals, "puuid", "left")
    return report.select(
        "puuid", "game_name", "tag_line", "requests",
        F.coalesce("games", F.lit(0)).alias("games"), F.coalesce("wins", F.lit(0)).alias("wins"),
        (F.col("wins") * 100 / F.col("games")).alias("win_rate"),
        (F.col("scored") / F.greatest("deaths", F.lit(1))).alias("kda"), "top_champion", "last_played",
    )
