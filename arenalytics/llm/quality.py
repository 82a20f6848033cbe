"""Quality rules: drop documents that are too short or mostly repetition.

The method measures how much of a document lies inside repeated text.  Rolling
hashes of five to ten consecutive words find repeated n-grams; the characters
of every word inside a later copy count as repeated, each once.  Repeated lines
are measured the same way.  A document fails when, for some length, the share
of repeated characters exceeds the limit for that length.  The limits are those
published for the MassiveText corpus (Rae et al., 2021).  A text may quote itself
once: its longest repeated passage, and its longest repeated line, doesn't count
if it is no longer than a sentence.

Cases: a NULL or empty text has no words and fails; repeated rows are judged
one by one; other columns pass through untouched whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalytics.llm.text import slices, texts_of, window_hashes, word_hashes

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

# Largest share of characters inside repeated n-grams, by n-gram length, and
# inside repeated lines.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_LIMIT = 0.20
QUOTE_WORDS = 40  # words of a long sentence


class Profile(NamedTuple):
    """Repetition figures of one text."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    dup_line_share: float  # of characters, without a quoted line
    dup_ngram_excess: float  # largest share of repeated characters over its limit
    base_failed: bool
    kept: bool


PROFILE_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "dup_line_share double, dup_ngram_excess double, base_failed boolean, kept boolean"
)


def _copies(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of windows that occur more than once, and of those that
    repeat an earlier one."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    same = ordered[1:] == ordered[:-1]
    later = np.concatenate(([False], same))
    return order[later | np.concatenate((same, [False]))], order[later]


def _covered(starts: np.ndarray, n: int, n_words: int) -> np.ndarray:
    """Mask of the words inside a window of ``n`` words at any of ``starts``."""
    steps = np.zeros(n_words + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + n, -1)
    return np.cumsum(steps[:-1]) > 0


def _repeated_chars(covered: np.ndarray, lengths: np.ndarray) -> int:
    """Characters of the ``covered`` words, without the longest passage that may be a quotation."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], covered, [False]))))
    starts, ends = edges[::2], edges[1::2]
    before = np.concatenate(([0], np.cumsum(lengths)))
    chars = before[ends] - before[starts]
    return int(chars.sum() - chars[ends - starts <= QUOTE_WORDS].max(initial=0))


def _repeated_lines(text: bytes) -> tuple[int, int]:
    """Lines with a word that equal an earlier line: their number, and their
    characters without the longest line that may be a quotation."""
    seen: set[bytes] = set()
    count = chars = quoted = 0
    for line in text.split(b"\n"):
        if not line or line.isspace():
            continue
        if line in seen:
            words = line.split()
            size = len(b"".join(words).decode("utf-8", "replace"))
            count += 1
            chars += size
            if len(words) <= QUOTE_WORDS:
                quoted = max(quoted, size)
        seen.add(line)
    return count, chars - quoted


def profile(text: bytes) -> Profile:
    """Repetition figures and verdict of one whole text."""
    words = text.split()
    n_words = len(words)
    word_chars = len(b"".join(words).decode("utf-8", "replace"))
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    n_dup_lines, dup_line_chars = _repeated_lines(text)

    hashes = word_hashes(words)
    n_repeat_words, excess = 0, 0.0
    repeated, _ = _copies(window_hashes(hashes, 3)) if n_words > 3 else ((), ())
    if len(repeated):
        n_repeat_words = int(_covered(repeated, 3, n_words).sum())
        lengths = None
        for n, limit in NGRAM_LIMITS.items():
            windows = window_hashes(hashes, n)
            _, later = _copies(windows) if len(windows) > 1 else ((), ())
            if not len(later):  # no longer n-gram can repeat either
                break
            if lengths is None:
                lengths = np.fromiter((len(w.decode("utf-8", "replace")) for w in words), np.int64, n_words)
            excess = max(excess, _repeated_chars(_covered(later, n, n_words), lengths) / word_chars / limit)

    line_share = dup_line_chars / word_chars if word_chars else 0.0
    base_failed = n_words < MIN_WORDS or 100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    kept = not base_failed and excess <= 1 and line_share <= LINE_LIMIT
    return Profile(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, line_share, excess, base_failed, kept)


def repetition_profiles(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and its ``Profile``."""
    schema = f"{docs.select(id_col).schema.simpleString()[7:-1]}, {PROFILE_SCHEMA}".replace(f"{id_col}:", f"`{id_col}` ", 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = zip(*map(profile, texts_of(batch.column(1))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns)], names=[id_col, *Profile._fields]
            )

    return docs.select(id_col, F.col(text_col).cast("binary")).mapInArrow(run, schema)


def keep_good_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes the rules, columns unchanged.

    Rows are judged where they are read: nothing is shuffled.
    """
    position = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = texts_of(batch.column(position).cast(pa.binary()))
            yield batch.filter(pa.array([profile(text).kept for text in texts], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
