"""Decoding landed topic messages into flat match and profile records.

``parse_*`` keep every message whose value is a JSON object (including
ones without a key) with the typed fields and message lineage.
``quarantine`` reports every message that ingest rejects, with the raw text
and one reason:

* ``empty``       -- NULL value, empty text or only white space;
* ``malformed``   -- not valid UTF-8, not a JSON object, or a known field
  whose value is not of its type (such as text in ``match_duration``);
* ``missing_key`` -- the key field is absent, NULL or empty.

Accepted plus rejected messages always equal the input.  Every function is a
projection or filter, so it runs unchanged on a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenalytics.functions.messages import finish_parse, is_blank, raw_text, stage_parse
from arenalytics.schemas import MATCH_FIELDS, PLAYER_FIELDS

MATCH_TOPIC = "match-updates"
PROFILE_TOPIC = "profile-updates"
VENDOR_TOPIC = "api-matches"

EMPTY, MALFORMED, MISSING_KEY = "empty", "malformed", "missing_key"


def on_topic(messages: DataFrame, topic: str) -> DataFrame:
    return messages.where(F.col("topic") == topic)


def with_record(messages: DataFrame, fields: list[tuple[str, T.DataType]]) -> DataFrame:
    """Add ``_record`` (parsed fields) and ``_is_object`` to raw messages."""
    return finish_parse(stage_parse(messages, "value", fields), "value", fields)


def rejection_reason(key_field: str) -> F.Column:
    """Reason a staged message (``_typed``, ``_mistyped``, ``_is_object``)
    is rejected, or NULL when it is accepted.  The key is read from the
    whole-record parse: it only matters for records that parsed cleanly."""
    key = F.col(f"_typed.{key_field}")
    return (
        F.when(is_blank("value"), F.lit(EMPTY))
        .when(~F.col("_is_object") | F.col("_mistyped"), F.lit(MALFORMED))
        .when(key.isNull() | (key == ""), F.lit(MISSING_KEY))
    )


def _flat(parsed: DataFrame, fields: list[tuple[str, T.DataType]]) -> DataFrame:
    return parsed.select(
        *[F.col(f"_record.{name}").alias(name) for name, _ in fields],
        F.col("timestamp").alias("kafka_timestamp"),
        "partition",
        "offset",
    )


def parse_matches(messages: DataFrame) -> DataFrame:
    """Match-topic messages holding a JSON object, as the 27 typed fields
    plus ``kafka_timestamp``, ``partition`` and ``offset``."""
    parsed = with_record(messages, MATCH_FIELDS).where("_is_object")
    return _flat(parsed, MATCH_FIELDS)


def parse_players(messages: DataFrame) -> DataFrame:
    """Profile-topic messages holding a JSON object, as the 28 typed fields
    plus lineage."""
    parsed = with_record(messages, PLAYER_FIELDS).where("_is_object")
    return _flat(parsed, PLAYER_FIELDS)


def judged_messages(messages: DataFrame, fields: list[tuple[str, T.DataType]], key_field: str) -> DataFrame:
    """Messages parsed once, with the reason to reject each in ``_reason``
    (NULL: accepted)."""
    return stage_parse(messages, "value", fields).withColumn("_reason", rejection_reason(key_field))


def accepted_records(judged: DataFrame, fields: list[tuple[str, T.DataType]]) -> DataFrame:
    """Typed fields plus lineage of the accepted messages."""
    return _flat(finish_parse(judged.where(F.col("_reason").isNull()), "value", fields), fields)


def rejected_messages(judged: DataFrame) -> DataFrame:
    """Topic, partition, offset, raw_text and reason of the rejected messages."""
    return judged.where(F.col("_reason").isNotNull()).select(
        "topic", "partition", "offset", raw_text("value").alias("raw_text"), F.col("_reason").alias("reason")
    )


def split_messages(
    messages: DataFrame, fields: list[tuple[str, T.DataType]], key_field: str
) -> tuple[DataFrame, DataFrame]:
    """Accepted records and rejected messages of one topic."""
    judged = judged_messages(messages, fields, key_field)
    return accepted_records(judged, fields), rejected_messages(judged)


def split_matches(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    return split_messages(messages, MATCH_FIELDS, "match_id")


def split_players(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    return split_messages(messages, PLAYER_FIELDS, "player_id")


def quarantine(messages: DataFrame) -> DataFrame:
    """Rejected messages of the match and profile topics, with reasons."""
    _, bad_matches = split_matches(on_topic(messages, MATCH_TOPIC))
    _, bad_players = split_players(on_topic(messages, PROFILE_TOPIC))
    return bad_matches.unionByName(bad_players)
