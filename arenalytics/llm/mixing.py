"""Mix sources to target weights by weighted fair queueing.

Every source shares one clock.  Its documents are shuffled and queue up one
after another; a document finishes when the words of its source so far,
divided by the source's target, have been served.  All sources reach their
target at virtual time 1, which is also when the total budget is used up, so
the mix is everything that has been served by then, in order of finish time.
A source with a high weight starts over when its documents run out, up to a
fixed number of times.  The document being served at time 1 is cut there.

Cases: NULL and empty texts hold no words and are never taken; a NULL source
is a source of its own, ordered last; rows with equal id, source and text are one
document, with or without an id, and rows that share only the id are several; other
columns are carried along whatever their names, those of one row for rows that
are one document; an empty table gives an empty mix.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenalytics.operators.joins import null_safe_join
from arenalytics.operators.ranks import exclusive_prefix_sums
from arenalytics.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3


def _word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``target``.

    ``sizes`` has one row per document with ``source`` and ``size``.  Sources
    in code-point order get ``weights`` in turn and share the total size in
    proportion; a target stops at ``max_repeats`` times its source, and what it
    leaves goes to the others by weight.

    The common price ``level`` (words per weight) solves
    ``sum(min(cap, weight * level)) = total``.  With sources ordered by
    ``cap / weight``, the candidate at each source is what is left of the total
    over the weights from there on, and the largest candidate is the level.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("_last", F.col("source").isNull().cast("int")).withColumn("_one", F.lit(1))
    numbered = exclusive_prefix_sums(sources, [("_last", True), ("source", True)], ["_one"])
    turn = F.pmod(F.col("_before__one"), F.lit(len(weights))).cast("int")
    weighted = numbered.select(
        "source", "source_size", "_last",
        F.get(F.array(*map(F.lit, weights)), turn).cast("double").alias("weight"),
        (F.col("source_size") * max_repeats).alias("cap"),
    ).withColumn("_fill", F.col("cap") / F.col("weight"))
    filled = exclusive_prefix_sums(
        weighted, [("_fill", True), ("_last", True), ("source", True)], ["cap", "weight", "source_size"]
    )
    left = (F.col("_total_source_size") - F.col("_before_cap")) / (F.col("_total_weight") - F.col("_before_weight"))
    filled = materialize(filled.select("source", "source_size", "cap", "weight", left.alias("candidate")))
    level = filled.agg(F.max("candidate").alias("level"))
    return filled.join(F.broadcast(level)).select(
        "source", "source_size", F.least(F.col("cap").cast("double"), F.col("weight") * F.col("level")).alias("target")
    )


def _identity(id_col: str, text_col: str, source_col: str) -> list[Column]:
    """Two hashes that tell documents apart, also those that share an id or have none."""
    return [F.xxhash64(id_col).alias("id_key"), F.xxhash64(id_col, source_col, text_col).alias("key")]


def mixture_plan(
    docs: DataFrame,
    weights: Sequence[int] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How much of each document the mix takes, and where it stands there.

    Returns ``id_col``, ``id_key`` and ``key`` (see ``_identity``), ``source``, ``size``,
    ``source_size``, ``target``, ``taken`` and ``places``: for every time that the
    document is served, ``position`` (words of the mix ahead of it) and ``words``.
    The shuffled order depends on contents and ``seed`` alone, so a rerun gives
    the same mix.
    """
    sizes = docs.select(
        F.col(id_col).alias("id"), *_identity(id_col, text_col, source_col),
        F.col(source_col).alias("source"), _word_count(F.col(text_col)).alias("size"),
    ).dropDuplicates(["id_key", "key"])
    sizes = materialize(sizes)
    targets = source_targets(sizes, weights, max_repeats)
    unique = [("id_key", True), ("key", True)]
    shuffled = sizes.withColumn("shuffled", F.xxhash64("id_key", "key", F.lit(seed)))
    queued = exclusive_prefix_sums(shuffled, [("shuffled", True), *unique], ["size"], ["source"])
    queued = null_safe_join(queued.drop("shuffled", "_total_size"), targets, ["source"])

    passes = []
    for turn in range(max_repeats):
        ahead = F.col("source_size") * turn + F.col("_before_size")
        words = F.least(F.round("target").cast("long") - ahead, F.col("size"))
        passes.append(F.struct(words.alias("words"), ((ahead + words) / F.col("target")).alias("finish")))
    # A document that is never served keeps one row, at the end of the queue.
    served = queued.withColumn("served", F.explode_outer(F.filter(F.array(*passes), lambda one: one["words"] > 0)))
    served = served.select(
        "id", "id_key", "key", "source", "size", "source_size", "target",
        F.coalesce("served.words", F.lit(0)).alias("words"), F.coalesce("served.finish", F.lit(math.inf)).alias("finish"),
    )
    mix = exclusive_prefix_sums(served, [("finish", True), *unique], ["words"])
    place = F.when(F.col("words") > 0, F.struct(F.col("_before_words").alias("position"), "words"))
    return mix.groupBy(F.col("id").alias(id_col), "id_key", "key", "source", "size", "source_size", "target").agg(
        F.sum("words").alias("taken"), F.sort_array(F.collect_list(place)).alias("places")
    )


def _first_words(text: Column, n: Column) -> Column:
    """``text`` up to the end of its ``n``-th word."""
    pieces = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    return F.array_join(F.slice(pieces, F.lit(1), n.cast("int")), "")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[int] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The mixed corpus, with the columns of ``docs``, in order of finish time.

    A document taken more than once appears as often; one that the budget cuts
    keeps its first words.  The global order comes from a range partitioning,
    so each output partition holds one stretch of the mix.
    """
    plan = mixture_plan(docs, weights, max_repeats, seed, id_col, text_col, source_col)
    taken = plan.where(F.col("taken") > 0).select("id_key", "key", "size", "places")
    # Under one name, the columns of the input can't clash with those added here.
    rows = docs.select(F.struct("*").alias("row"), *_identity(id_col, text_col, source_col)).dropDuplicates(["id_key", "key"])
    rows = rows.join(taken.hint("shuffle_hash"), ["id_key", "key"]).withColumn("place", F.explode("places"))
    whole, words = F.col("row")[text_col], F.col("place.words")
    text = F.when(words < F.col("size"), _first_words(whole, words)).otherwise(whole)
    mixed = rows.select("row", text.alias("text"), F.col("place.position").alias("position")).orderBy("position")
    return mixed.select(*[F.col("text" if c == text_col else f"row.`{c}`").alias(c) for c in docs.columns])
