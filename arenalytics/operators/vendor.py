"""Vendor match payloads (the ``api-matches`` topic).

A payload is ``{test?, metadata{matchId, ...}, info{gameId, gameMode, ...,
participants[...]}}``.  Only values that are JSON objects count as
payloads.  A payload is a *test message* when its top-level ``test`` is true
or its ``metadata.matchId`` starts with 'TEST' (case-sensitive); a missing
id is not a test.  Participant arrays are summed with higher-order array
functions inside the row, so no explode or shuffle is needed per match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arenalytics.functions.columns import millis_to_ts, whole_minutes
from arenalytics.functions.messages import finish_parse, is_blank, is_json_object, key_text, raw_text, stage_parse
from arenalytics.operators.decode import EMPTY, MALFORMED, VENDOR_TOPIC, on_topic
from arenalytics.operators.dedup import latest_by_key
from arenalytics.operators.joins import attach_scalar
from arenalytics.schemas import MATCH_COLUMNS, VENDOR_SCHEMA

NOT_AVAILABLE = "N/A"
VENDOR_FIELDS = [(f.name, f.dataType) for f in VENDOR_SCHEMA.fields]


def staged_payloads(vendor_messages: DataFrame) -> DataFrame:
    """Vendor messages with the whole-payload parse staged (see
    ``functions.messages.stage_parse``)."""
    return stage_parse(vendor_messages, "value", VENDOR_FIELDS)


def payloads(messages: DataFrame) -> DataFrame:
    """Vendor-topic messages whose value is a JSON object, with the parsed
    payload in ``p`` and the value text in ``value_text``."""
    return _finished(staged_payloads(on_topic(messages, VENDOR_TOPIC)).where("_is_object"))


def _finished(staged: DataFrame) -> DataFrame:
    return finish_parse(staged, "value", VENDOR_FIELDS, out="p").drop("_is_object").withColumn(
        "value_text", raw_text("value")
    )


def judged_payloads(messages: DataFrame) -> DataFrame:
    """Vendor messages parsed once, with the reason to reject each in
    ``_reason`` (NULL: accepted)."""
    reason = F.when(is_blank("value"), F.lit(EMPTY)).when(~F.col("_is_object") | F.col("_mistyped"), F.lit(MALFORMED))
    return staged_payloads(on_topic(messages, VENDOR_TOPIC)).withColumn("_reason", reason)


def is_test() -> Column:
    test_flag = F.coalesce(F.col("p.test"), F.lit(False))
    test_id = F.coalesce(F.col("p.metadata.matchId").startswith("TEST"), F.lit(False))
    return test_flag | test_id


def real_payloads(messages: DataFrame) -> DataFrame:
    """JSON-object payloads with test messages removed."""
    return payloads(messages).where(~is_test())


def drop_test_messages(messages: DataFrame) -> DataFrame:
    return real_payloads(messages).select(
        "partition", "offset", F.col("p.metadata.matchId").alias("match_id"), F.col("value_text").alias("value")
    )


def _parts() -> Column:
    return F.col("p.info.participants")


def _sum_stat(parts: Column, stat: str) -> Column:
    """Sum of one participant stat, missing as 0 (NULL instead of an error
    if absurd values overflow)."""
    return F.aggregate(parts, F.lit(0).cast("long"), lambda acc, x: F.try_add(acc, F.coalesce(x[stat], F.lit(0))))


def participant_totals(parts: Column) -> dict[str, Column]:
    """Kill, death and assist totals and the rounded (half to even) pooled
    KDA; all NULL when there are no participants."""
    has = F.coalesce(F.size(parts), F.lit(0)) > 0
    k, d, a = (_sum_stat(parts, s) for s in ("kills", "deaths", "assists"))
    kda = F.bround((k + a).cast("double") / F.greatest(d, F.lit(1)).cast("double"), 2)
    return {
        "total_kills": F.when(has, k),
        "total_deaths": F.when(has, d),
        "total_assists": F.when(has, a),
        "avg_kda": F.when(has, kda),
    }


def flatten_raw_matches(messages: DataFrame) -> DataFrame:
    """One feed row per non-test payload, as the live dashboard shows it.

    Text fields default to 'N/A', the duration to 0 and the participant
    count to 0; start and end are NULL when absent or 0.
    """
    def info(f: str) -> Column:
        return F.col(f"p.info.{f}")

    totals = participant_totals(_parts())
    return real_payloads(messages).select(
        "partition",
        "offset",
        F.coalesce(F.col("p.metadata.matchId"), F.lit(NOT_AVAILABLE)).alias("match_id"),
        F.coalesce(info("gameId"), F.lit(NOT_AVAILABLE)).alias("game_id"),
        F.coalesce(info("gameMode"), F.lit(NOT_AVAILABLE)).alias("game_mode"),
        F.coalesce(info("gameType"), F.lit(NOT_AVAILABLE)).alias("game_type"),
        F.coalesce(info("gameVersion"), F.lit(NOT_AVAILABLE)).alias("game_version"),
        F.coalesce(info("mapId"), F.lit(NOT_AVAILABLE)).alias("map_id"),
        F.coalesce(info("gameDuration"), F.lit(0)).try_cast("int").alias("game_duration"),
        F.coalesce(F.size(_parts()), F.lit(0)).cast("int").alias("participants_count"),
        millis_to_ts(info("gameStartTimestamp")).alias("game_start"),
        millis_to_ts(info("gameEndTimestamp")).alias("game_end"),
        *[c.alias(name) for name, c in totals.items()],
    )


def match_timeline(feed: DataFrame) -> DataFrame:
    """Feed rows with a start time, length in fractional minutes."""
    return feed.where(F.col("game_start").isNotNull()).select(
        "partition", "offset", "match_id", "game_start",
        (F.col("game_duration") / 60.0).alias("duration_minutes"),
        "game_mode", "participants_count", "total_kills",
    )


def normalize_raw_matches(messages: DataFrame) -> DataFrame:
    """Non-test payloads as the 27-field flat match record (plus lineage)."""
    return _flat_matches(real_payloads(messages))


def _flat_matches(real: DataFrame) -> DataFrame:
    """Payloads as flat match records.

    The first floor(n / 2) participants form team 1 ('Blue'), the rest team
    2 ('Red').  A side's kills are its participants' kills (missing as 0),
    NULL for an empty side.  The winner is the side whose first participant
    won; the match is 'finished' when anyone won, else 'live'.  Fields with
    no source in the payload are NULL.
    """
    parts = F.coalesce(_parts(), F.array())
    n = F.size(parts)
    half = F.floor(n / 2).cast("int")
    blue = F.slice(parts, F.lit(1), half)
    red = F.slice(parts, half + 1, n - half)

    def side_kills(side: Column) -> Column:
        return F.when(F.size(side) > 0, _sum_stat(side, "kills").try_cast("int"))

    blue_won = F.coalesce(F.try_element_at(blue, F.lit(1))["win"], F.lit(False))
    red_won = F.coalesce(F.try_element_at(red, F.lit(1))["win"], F.lit(False))
    any_won = F.exists(parts, lambda x: F.coalesce(x["win"], F.lit(False)))
    null_s = F.lit(None).cast("string")
    null_i = F.lit(None).cast("int")
    values = {
        "match_id": F.col("p.metadata.matchId"),
        "game_id": F.col("p.info.gameId"),
        "platform_game_id": null_s,
        "tournament_id": null_s,
        "tournament_name": null_s,
        "game_version": F.col("p.info.gameVersion"),
        "patch": null_s,
        "team_1_id": null_s,
        "team_1_name": F.lit("Blue"),
        "team_2_id": null_s,
        "team_2_name": F.lit("Red"),
        "winner_id": null_s,
        "winner_name": F.when(blue_won, F.lit("Blue")).when(red_won, F.lit("Red")),
        "match_duration": F.col("p.info.gameDuration").try_cast("int"),
        "team_1_kills": side_kills(blue),
        "team_2_kills": side_kills(red),
        "team_1_gold": null_i,
        "team_2_gold": null_i,
        "team_1_towers": null_i,
        "team_2_towers": null_i,
        "status": F.when(any_won, F.lit("finished")).otherwise(F.lit("live")),
        "started_at": millis_to_ts(F.col("p.info.gameStartTimestamp")),
        "finished_at": millis_to_ts(F.col("p.info.gameEndTimestamp")),
        "match_type": null_s,
        "game_number": null_i,
        "data_source": null_s,
        "ingestion_timestamp": F.unix_millis(F.col("timestamp")),
    }
    return real.select(
        "partition", "offset", *[values[c].alias(c) for c in MATCH_COLUMNS], "timestamp"
    )


def vendor_silver_rows(messages: DataFrame) -> DataFrame:
    """Normalised vendor matches shaped like silver match rows.  Payloads
    with a field of the wrong type are left out (ingest quarantines them)."""
    return accepted_silver_rows(judged_payloads(messages))


def accepted_silver_rows(judged: DataFrame) -> DataFrame:
    """Silver rows of the accepted messages that are not tests."""
    accepted = _finished(judged.where(F.col("_reason").isNull()))
    return _flat_matches(accepted.where(~is_test())).select(
        *MATCH_COLUMNS,
        F.col("timestamp").alias("kafka_timestamp"),
        "partition",
        "offset",
        whole_minutes("match_duration").alias("duration_minutes"),
        (F.col("status") == "finished").alias("is_completed"),
    )


def topic_snapshot(messages: DataFrame, n: int | None = 100) -> DataFrame:
    """The first ``n`` non-test payloads by (timestamp, partition, offset).

    With ``n`` set this is a top-k (each task keeps its own n first rows);
    ``None`` returns every payload in that order.
    """
    rows = real_payloads(messages).select(
        "partition", "offset", "timestamp", key_text("key").alias("key"), F.col("value_text").alias("value")
    )
    ordered = rows.orderBy("timestamp", "partition", "offset")
    return ordered.limit(n) if n is not None else ordered


def publish_keyed_json(messages: DataFrame) -> DataFrame:
    """Payloads as keyed messages: compact JSON value, key = match id.

    The value is re-serialised from a VARIANT parse, so every field and
    value of the payload survives, unknown ones included.  A payload that
    repeats a key has no such form and is passed on as it came.  The key is
    'unknown' when metadata or its id is absent and NULL when the id is ''.
    """
    p = payloads(messages)
    match_id = F.col("p.metadata.matchId")
    key = F.when(match_id.isNull(), F.lit("unknown")).when(match_id == "", F.lit(None).cast("string")).otherwise(
        match_id
    )
    return p.select(
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        key.alias("key"),
        F.coalesce(F.to_json(F.try_parse_json(F.col("value_text"))), F.col("value_text")).alias("value"),
    )


def message_audit(messages: DataFrame) -> DataFrame:
    """Counts of vendor messages read, valid (non-empty JSON object) and
    identified (a non-empty match id, or a test field without metadata)."""
    m = on_topic(messages, VENDOR_TOPIC)
    keys = F.json_object_keys(F.col("value").cast("string"))
    valid = is_json_object("value") & (F.size(keys) > 0)
    match_id = F.get_json_object(F.col("value").cast("string"), "$.metadata.matchId")
    ident = valid & (
        (F.coalesce(match_id, F.lit("")) != "")
        | (F.array_contains(keys, "test") & ~F.array_contains(keys, "metadata"))
    )
    return m.agg(
        F.count(F.lit(1)).alias("messages_read"),
        F.count_if(valid).alias("valid"),
        F.count_if(ident).alias("identified"),
    )


def feed_kpis(feed: DataFrame) -> DataFrame:
    return feed.agg(
        F.count(F.lit(1)).alias("total_matches"),
        F.avg(F.col("game_duration") / 60.0).alias("avg_duration_minutes"),
        F.coalesce(F.sum("participants_count"), F.lit(0)).cast("long").alias("total_participants"),
        F.avg("avg_kda").alias("avg_kda"),
    )


def feed_kpis_by_mode(feed: DataFrame) -> DataFrame:
    return feed.groupBy("game_mode").agg(
        F.count(F.lit(1)).alias("total_matches"),
        F.avg(F.col("game_duration") / 60.0).alias("avg_duration_minutes"),
        F.sum("participants_count").cast("long").alias("total_participants"),
        F.avg("avg_kda").alias("avg_kda"),
    )


def game_mode_distribution(feed: DataFrame) -> DataFrame:
    """Matches per mode and each mode's share of all feed rows.  The total adds up
    the modes, so the topic is parsed once."""
    modes = feed.groupBy("game_mode").agg(F.count(F.lit(1)).alias("match_count"))
    total = modes.agg(F.sum("match_count").alias("_total"))
    return attach_scalar(modes, total).select(
        "game_mode", "match_count", (F.col("match_count") / F.col("_total")).alias("share")
    )


def duration_histogram(feed: DataFrame, bin_axis: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width histogram of minutes from the minimum to the maximum.

    ``bin_axis`` holds the bin numbers 1..bins in column ``bin``.  Bin b
    covers [lo + (b-1) w, lo + b w), the last bin closed; when every value
    is equal all rows fall in bin 1.  Only the one-row bounds are broadcast.
    """
    minutes = feed.groupBy((F.col("game_duration") / 60.0).alias("m")).agg(F.count(F.lit(1)).alias("n"))
    # The bounds use ``n`` so that Spark keeps it there, and shares one count of
    # lengths between the bounds and the bins.
    filled = F.sum("n") > 0
    bounds = minutes.agg(F.when(filled, F.min("m")).alias("_lo"), F.when(filled, F.max("m")).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("m") - F.col("_lo")) / width) + 1, F.lit(bins))
    ).cast("int")
    counts = attach_scalar(minutes, bounds).groupBy(b.alias("bin")).agg(F.sum("n").alias("match_count"))
    axis = attach_scalar(bin_axis, bounds)
    lo, w = F.col("_lo"), (F.col("_hi") - F.col("_lo")) / bins
    return axis.join(counts, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"),
        (lo + (F.col("bin") - 1) * w).alias("low"),
        (lo + F.col("bin") * w).alias("high"),
        F.coalesce(F.col("match_count"), F.lit(0)).cast("long").alias("match_count"),
    )


def champion_daily_stats(messages: DataFrame) -> DataFrame:
    """Games and win share per UTC day, game mode and champion.

    Each match id counts once (its first message by offset).  Participants
    are exploded only after that deduplication.
    """
    real = real_payloads(messages).withColumn("_match_id", F.col("p.metadata.matchId"))
    first = latest_by_key(real.withColumn("_neg_offset", -F.col("offset")).withColumn(
        "_neg_partition", -F.col("partition")), ["_match_id"], ["_neg_offset", "_neg_partition"])
    start = F.col("p.info.gameStartTimestamp")
    dated = first.where(millis_to_ts(start).isNotNull()).select(
        F.date_from_unix_date(F.floor(start / 86_400_000).try_cast("int")).alias("date"),
        F.coalesce(F.col("p.info.gameMode"), F.lit(NOT_AVAILABLE)).alias("game_mode"),
        F.explode(_parts()).alias("x"),
    )
    players = dated.where(F.col("x.championName").isNotNull())
    return players.groupBy("date", "game_mode", F.col("x.championName").alias("champion")).agg(
        F.count(F.lit(1)).alias("games_played"),
        F.avg(F.when(F.coalesce(F.col("x.win"), F.lit(False)), 100.0).otherwise(0.0)).alias("avg_win_rate"),
    )


def vendor_box_scores(messages: DataFrame) -> DataFrame:
    """Box scores of identified, real vendor matches, in the columns of the
    landed box scores; what the payload does not tell is NULL.

    The first message of a match counts, by time and then position in the topic.
    The first half of the participants is side 1.  Participants without an
    account id are left out, and one listed twice keeps its first entry.
    """
    match_id = F.col("p.metadata.matchId")
    order = Window.partitionBy("match_id").orderBy("timestamp", "partition", "offset")
    first = (
        real_payloads(messages).where(match_id != "")
        .select(match_id.alias("match_id"), "timestamp", "partition", "offset", F.col("p.info").alias("info"))
        .withColumn("_r", F.row_number().over(order)).where("_r = 1")
    )
    parts = F.col("info.participants")
    rows = first.select(
        "match_id", "timestamp", "info.gameStartTimestamp", "info.gameDuration", F.size(parts).alias("_n"),
        F.col("info.participants.puuid").alias("_accounts"), F.posexplode(parts).alias("_at", "x"),
    ).where((F.col("x.puuid") != "") & (F.array_position("_accounts", F.col("x.puuid")) == F.col("_at") + 1))

    def stat(name: str) -> Column:
        return F.coalesce(F.col(f"x.{name}"), F.lit(0)).try_cast("int").alias(name)

    def unknown(name: str, dtype: str = "int") -> Column:
        return F.lit(None).cast(dtype).alias(name)

    return rows.select(
        F.col("x.puuid").alias("player_id"), "match_id",
        millis_to_ts(F.col("gameStartTimestamp")).alias("game_timestamp"),
        F.col("x.championName").alias("champion_played"), unknown("position", "string"),
        stat("kills"), stat("deaths"), stat("assists"),
        *map(unknown, ("cs", "gold_earned", "damage_dealt", "damage_taken", "vision_score")),
        F.col("gameDuration").try_cast("int").alias("game_duration"),
        F.when(F.col("x.win"), "win").when(~F.col("x.win"), "loss").alias("team_result"),
        F.when(F.col("_at") < F.floor(F.col("_n") / 2), 1).otherwise(2).alias("side"),
        F.unix_millis("timestamp").alias("ingestion_timestamp"),
    )
