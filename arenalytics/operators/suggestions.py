"""Accounts that users probably meant by handles that match none.

Two texts are at most ``n`` edits apart only if deleting up to ``n`` characters from each
can make them equal.  So the texts that such deletions leave serve as join keys: close
texts meet, while texts that merely share a common name part or tag do not.  The exact
distance is then taken for these few pairs.  Equal texts are looked up once, however many
requests or accounts have them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arenalytics.operators.lookups import latest_accounts, resolve_handles
from arenalytics.session import materialize

MAX_DISTANCE = 2
MAX_SUGGESTIONS = 5


def plain_text(text: Column) -> Column:
    """Lower case, without white space at either end."""
    return F.regexp_replace(F.lower(text), r"(?U)^\s+|\s+$", "")


def _shortened(text: Column) -> Column:
    """All texts that deleting one character leaves."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def _remains(text: Column, deletions: int) -> Column:
    """Hashes of the texts that up to ``deletions`` deleted characters leave."""
    level = found = F.array(text)
    for _ in range(deletions):
        level = F.array_distinct(F.flatten(F.transform(level, _shortened)))
        found = F.concat(found, level)
    return F.array_distinct(F.transform(found, lambda rest: F.xxhash64(rest)))


def close_texts(left: DataFrame, right: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs of rows of two tables whose columns ``kind`` are equal and whose columns
    ``text`` are at most ``max_distance`` single-character edits apart.

    Returns ``kind``, ``text``, ``match`` (the text of ``right``) and ``distance``."""
    keys = F.explode(_remains(F.col("text"), max_distance)).alias("rest")
    one = left.select("kind", "text").distinct().select("*", keys)
    other = right.select("kind", "text").distinct().select("kind", F.col("text").alias("match"), keys)
    pairs = one.join(other, ["kind", "rest"]).select("kind", "text", "match").distinct()
    distance = F.levenshtein("text", "match", max_distance)
    return pairs.withColumn("distance", distance).where("distance >= 0")


def handle_suggestions(
    handle_requests: DataFrame, account_lookups: DataFrame,
    max_distance: int = MAX_DISTANCE, max_suggestions: int = MAX_SUGGESTIONS,
) -> DataFrame:
    """The nearest accounts of each requested handle that resolves to none.

    Handles with a '#' are compared with ``game_name#tag_line``, others with the game
    name and the legacy name, of which the closer counts."""
    open_requests = resolve_handles(handle_requests, account_lookups).where("puuid IS NULL")
    text = plain_text(F.col("handle"))
    tagged = F.instr("handle", "#") > 0
    requests = materialize(open_requests.select("request_id", tagged.alias("kind"), text.alias("text")).where("text <> ''"))

    accounts = materialize(latest_accounts(account_lookups))
    names = F.array(
        F.struct(F.lit(True).alias("kind"), F.concat("game_name", F.lit("#"), "tag_line").alias("text")),
        F.struct(F.lit(False).alias("kind"), F.col("game_name").alias("text")),
        F.struct(F.lit(False).alias("kind"), F.col("legacy_name").alias("text")),
    )
    named = accounts.select("puuid", F.inline(names)).where("text IS NOT NULL")
    named = named.select("puuid", "kind", plain_text(F.col("text")).alias("text")).distinct()
    # Of accounts with the same text only the first few can be among the suggestions.
    first = Window.partitionBy("kind", "text").orderBy("puuid")
    named = named.withColumn("n", F.row_number().over(first)).where(F.col("n") <= max_suggestions).drop("n")
    named = materialize(named)

    close = close_texts(requests, named, max_distance)
    found = close.join(named.withColumnRenamed("text", "match"), ["kind", "match"])
    found = found.groupBy("kind", "text", "puuid").agg(F.min("distance").alias("distance"))
    nearest = Window.partitionBy("kind", "text").orderBy("distance", "puuid")
    best = found.withColumn("suggestion", F.row_number().over(nearest)).where(F.col("suggestion") <= max_suggestions)
    return requests.join(best, ["kind", "text"]).join(accounts.select("puuid", "game_name", "tag_line"), "puuid").select(
        "request_id", "suggestion", "puuid", "game_name", "tag_line", "distance"
    )
