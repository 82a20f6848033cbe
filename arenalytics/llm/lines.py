"""Removal of repeated line runs with a suffix array over lines.

A document is a sequence of lines.  Sorting all suffixes of all documents puts
equal line runs side by side, however long they are.  The order comes from
distributed prefix doubling: suffixes are ranked by their first line, and each
round ranks them by twice as many lines, from the rank of the suffix and that of
the one as many lines further on.  Suffixes with the same rank are an interval of
the suffix array with that many lines in common.

Only runs of ``min_words`` words or more count as repeated.  Compared are the
shortest such run that starts at each line and the shortest that ends there: any
longer run is the union of those inside it, up to its last line.  The length of a
run lies between two powers of two, so two overlapping ranks name it, and equal
names are one interval.  Its first place in the corpus keeps the run; the others
lose it.  A line that no other line equals ends every run, so only repeated lines
are sorted, and a suffix drops out once its rank is its own.

Cases: NULL and empty texts have no lines and stay as they are; blank lines are
skipped in comparisons and go with the run around them; repeated rows are copies,
of which the first keeps its text; rows that share an id share one removal; a row
without an id keeps its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType
from xxhash import xxh3_64_intdigest

from arenalytics.llm.text import slices, texts_of
from arenalytics.operators.ranks import exclusive_prefix_sums
from arenalytics.session import materialize

MIN_WORDS = 50


def _line_table(docs: DataFrame, min_words: int) -> DataFrame:
    """One row per line with a word: ``id``, ``at`` (its number among them),
    ``line`` (hash), ``span`` (lines from here that hold ``min_words`` words; 0
    where the document ends before) and ``reach``.

    The runs from here that are the shortest up to their last line have ``span``
    to ``reach`` lines: without this line they hold fewer than ``min_words``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, ats, lines, spans, reaches = [], [], [], [], []
            for number, text in enumerate(texts_of(batch.column(1))):
                rows = [line for line in map(bytes.strip, text.split(b"\n")) if line]
                ends = np.cumsum([0, *(len(row.split()) for row in rows)])
                last = np.searchsorted(ends, ends[:-1] + min_words)
                at = np.arange(len(rows))
                ids.append(np.full(len(rows), number))
                ats.append(at)
                lines.append(np.fromiter(map(xxh3_64_intdigest, rows), np.uint64, len(rows)))
                span = np.where(last < len(ends), last - at, 0)
                # The next line's run ends one line after the longest of these.
                reach = np.append(last[1:], len(ends))[: len(rows)] - 1 - at
                spans.append(span)
                reaches.append(np.where(span > 0, np.maximum(span, reach), 0))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(np.concatenate(ids))),
                    pa.array(np.concatenate(ats), pa.int32()),
                    pa.array(np.concatenate(lines).view(np.int64)),
                    pa.array(np.concatenate(spans), pa.int32()),
                    pa.array(np.concatenate(reaches), pa.int32()),
                ],
                names=["id", "at", "line", "span", "reach"],
            )

    return docs.mapInArrow(run, "id long, at int, line long, span int, reach int")


def _ranked(suffixes: DataFrame, keys: list[str]) -> DataFrame:
    """Rank suffixes by ``keys`` and keep those that share their rank.

    The rank is the number of smaller suffixes.  Equal keys are counted before
    anything moves, so a line with many copies is one row in the ordering.
    """
    counts = suffixes.groupBy(*keys).agg(F.count("id").alias("n")).where("n > 1")
    ranks = exclusive_prefix_sums(counts, [(key, True) for key in keys], ["n"])
    ranks = ranks.select(*keys, F.col("_before_n").alias("_rank"))
    return materialize(suffixes.join(ranks, keys).select("id", "at", "span", "reach", F.col("_rank").alias("rank")))


def _pairs(suffixes: DataFrame, ranked: DataFrame, step: F.Column) -> DataFrame:
    """Each suffix with the rank of the one ``step`` lines further on."""
    further = ranked.select("id", F.col("at").alias("_to"), F.col("rank").alias("next"))
    return suffixes.withColumn("_to", F.col("at") + step).join(further, ["id", "_to"]).drop("_to")


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Later copies of line runs: ``id``, ``at`` (first line, counting lines with a
    word from 0) and ``span`` (number of lines)."""
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    lines = materialize(_line_table(source, min_words))
    longest = lines.agg(F.max("reach")).first()[0] or 0
    ranked = _ranked(lines, ["line"])
    size, found = 1, []
    while size <= longest:
        # Runs of at least ``size`` and less than twice as many lines.
        due = ranked.where((F.col("reach") >= size) & (F.col("span") < 2 * size))
        spans = F.sequence(F.greatest("span", F.lit(size)), F.least("reach", F.lit(2 * size - 1)))
        due = due.select("id", "at", "rank", F.explode(spans).alias("span"))
        runs = _pairs(due, ranked, F.col("span") - size)
        interval = ["span", "rank", "next"]
        first = runs.groupBy(*interval).agg(F.min(F.struct("id", "at")).alias("first"), F.count("id").alias("n"))
        copies = runs.join(first.where("n > 1"), interval).where(F.struct("id", "at") > F.col("first"))
        found.append(materialize(copies.select("id", "at", "span")))
        if 2 * size <= longest:
            ranked = _ranked(_pairs(ranked, ranked, F.lit(size)), ["rank", "next"])
        size *= 2
    if not found:
        return lines.select("id", "at", "span").limit(0)
    union = found[0]
    for more in found[1:]:
        union = union.union(more)
    return union


def without_runs(text: str, runs: list[tuple[int, int]]) -> tuple[str, int]:
    """``text`` without the lines of ``runs``, and how many lines with a word went."""
    lines = text.split("\n")
    worded = [number for number, line in enumerate(lines) if line.encode("utf-8", "replace").strip()]
    gone = np.zeros(len(lines), bool)
    lost = np.zeros(len(worded), bool)
    for at, span in runs:
        gone[worded[at] : worded[at + span - 1] + 1] = True
        lost[at : at + span] = True
    return "\n".join(line for line, out in zip(lines, gone) if not out), int(lost.sum())


def remove_repeated_lines(
    docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text",
    removed_col: str = "n_removed_lines",
) -> DataFrame:
    """``docs`` with later copies of repeated line runs taken out of the text, and
    the number of lines removed from each as ``removed_col``, unless ``docs`` has
    a column of that name, which then stays as it is."""
    runs = repeated_runs(docs, min_words, id_col, text_col)
    # At most one entry per first line and one per last line of a run.
    per_doc = runs.groupBy("id").agg(F.collect_list(F.struct("at", "span")).alias("runs"))
    # Under one name, the columns of the input can't clash with those added here.
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("id"))
    joined = rows.join(per_doc.hint("shuffle_hash"), "id", "left")
    joined = joined.select(*[F.col(f"row.`{column}`").alias(f"c{n}") for n, column in enumerate(docs.columns)], "runs")
    counted = removed_col.lower() not in map(str.lower, docs.columns)
    names = [*docs.columns, *[removed_col] * counted]
    at = names.index(text_col)
    schema = StructType([*docs.schema, *[StructField(removed_col, IntegerType())] * counted])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, removed = [], []
            for text, cuts in zip(batch.column(at).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
                if cuts and text is not None:
                    text, count = without_runs(text, [(cut["at"], cut["span"]) for cut in cuts])
                else:
                    count = 0
                texts.append(text)
                removed.append(count)
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, *[pa.array(removed, pa.int32())] * counted], names=names)

    return joined.mapInArrow(run, schema)
