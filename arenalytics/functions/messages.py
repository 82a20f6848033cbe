"""Expressions over raw topic messages (binary key and value).

A message value is accepted as a record only when it is valid UTF-8 text
holding a JSON object.  Parsing is permissive: unknown fields are ignored
and missing ones are NULL.  A field whose JSON value does not convert to the
declared type becomes NULL *on its own*; the rest of the record is kept.
Spark's ``from_json`` nulls the whole record in that case, so such records
(flagged through the corrupt-record column) are re-read one field at a time.
That second read is inside a CASE branch and runs only for flagged rows.

Times are ISO-8601 text, in UTC where no zone is given.  They are read as text
first, since the typed parse would also take a bare number for a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenalytics.schemas import CORRUPT_COLUMN, struct_of

STRICT = {"allowSingleQuotes": "false"}
JSON_OPTIONS = STRICT | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN, "timeZone": "UTC"}


ISO_TIME = r"\A\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?\z"


def iso_time(text: Column) -> Column:
    """ISO-8601 text as a timestamp, NULL for anything else."""
    seconds = F.regexp_replace(text, r"([T ]\d{2}:\d{2})(?=[Z+-]|\z)", "$1:00")
    zoned = (
        F.when(F.length(text) == 10, F.concat(text, F.lit("T00:00:00Z")))
        .when(text.rlike(r"(Z|[+-]\d{2}(:?\d{2})?)\z"), seconds)
        .otherwise(F.concat(seconds, F.lit("Z")))
    )
    return F.when(text.rlike(ISO_TIME), zoned.try_cast("timestamp"))


def _wire(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    """The layout to parse ``fields`` with: times are still text."""
    text_times = [(name, T.StringType() if dtype == T.TimestampType() else dtype) for name, dtype in fields]
    return struct_of(text_times, corrupt_column=True)


def raw_text(value: str | Column = "value") -> Column:
    """Message value as text, invalid UTF-8 bytes replaced by U+FFFD."""
    v = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(v.cast("string"))


def key_text(key: str | Column = "key") -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return F.make_valid_utf8(k.cast("string"))


def is_blank(value: str | Column = "value") -> Column:
    """NULL value, empty text or only white space."""
    v = F.col(value) if isinstance(value, str) else value
    return v.isNull() | v.cast("string").rlike(r"^\s*$")


def is_valid_utf8(value: str | Column = "value") -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.is_valid_utf8(v.cast("string")), F.lit(False))


def _single_value(text: Column) -> Column:
    """Nothing follows the JSON value: wrapped in brackets it is an array of one."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))


def _strict_object(text: Column) -> Column:
    return F.from_json(text, "map<string,string>", STRICT).isNotNull() & _single_value(text)


def is_json_object(value: str | Column = "value") -> Column:
    """Valid UTF-8 text that is one JSON object and nothing else."""
    v = F.col(value) if isinstance(value, str) else value
    return is_valid_utf8(v) & _strict_object(v.cast("string"))


def stage_parse(df: DataFrame, value: str, fields: list[tuple[str, T.DataType]]) -> DataFrame:
    """First step of reading records: add ``_typed`` (the whole-record parse),
    ``_is_object`` and ``_mistyped``.  Cheap checks such as rejection
    reasons should be computed from these columns, before ``finish_parse``.

    The text is parsed once per row.  A clean parse proves the value is a
    JSON object; only values whose parse failed are examined again to tell
    a non-object (or broken JSON) from an object with a mistyped field.

    The parse is emitted by a one-element ``inline`` generator.  Filters on
    its fields therefore run above it; a filter pushed below a plain
    projection would inline the parse once per field it tests.
    """
    text = F.col(value).cast("string")
    typed = F.from_json(text, _wire(fields), JSON_OPTIONS)
    corrupt = F.col(f"_typed.{CORRUPT_COLUMN}")
    is_object = (
        F.when(F.col("_typed").isNull(), F.lit(False))
        .when(corrupt.isNull(), _single_value(text))
        .otherwise(_strict_object(text))
    )
    wrong = corrupt.isNotNull()
    for name, dtype in fields:
        if dtype == T.TimestampType():
            time = F.col(f"_typed.{name}")
            wrong = wrong | (time.isNotNull() & iso_time(time).isNull())
    return (
        df.select("*", F.inline(F.array(F.struct(typed.alias("_typed")))))
        .withColumn("_is_object", is_valid_utf8(value) & is_object)
        .withColumn("_mistyped", F.col("_is_object") & wrong)
    )


def finish_parse(df: DataFrame, value: str, fields: list[tuple[str, T.DataType]], out: str = "_record") -> DataFrame:
    """Second step: add ``out``, a struct of ``fields`` plus ``_mistyped``, true
    when some field did not convert to its type.

    Filters should not test ``out`` directly: pushed below the projection they
    would carry the per-field parses with them.
    """
    text = F.col(value).cast("string")
    parts = []
    for name, dtype in fields:
        alone = F.from_json(text, _wire([(name, dtype)]), JSON_OPTIONS)[name]
        field = F.when(F.col("_mistyped"), alone).otherwise(F.col(f"_typed.{name}"))
        parts.append((iso_time(field) if dtype == T.TimestampType() else field).alias(name))
    parts.append(F.col("_mistyped"))
    return df.withColumn(out, F.struct(*parts)).drop("_typed", "_mistyped")
