"""Toxicity scores of restored text.

Insults are often written so that filters miss them: ``1d10t``, ``s t u p i d``,
``looooser``.  Such a word is read as the output of a noisy channel.  Each of its
characters may stand for a few letters, and each space or mark between them may
end a word or mean nothing.  This gives a lattice of spellings, and a Viterbi
search finds the likeliest one under a model of letter triples counted over the
whole corpus.  A classifier then scores the restored words.

The classifier looks at whole words and at word beginnings, which also catches
inflected forms.  Spark counts in how many labelled documents each occurs; those
that point to toxic documents become its features, and a logistic regression
weighs them.  It learns from a bounded sample of labelled documents.

Cases: NULL and empty texts get the score of a text without features; labels that
are NULL are ignored; without labels of both kinds every document scores 0;
repeated rows are scored one by one; other columns are ignored.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenalytics.llm.text import slices, texts_of
from arenalytics.session import materialize

MAX_LABELLED = 20_000  # labelled documents to learn from
MAX_FEATURES = 20_000  # of the classifier; those in most toxic documents come first
MIN_TOXIC = 5  # labelled toxic documents that must hold a feature
MIN_PRECISION = 0.6  # of a feature, with two clean documents added
STEMS = (4, 5, 6)  # letters of word beginnings

# Letters that a character may stand for.
LEET = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e",
}
EDGES = re.compile(r"^[^\w@$]+|[^\w@$]+$")
SYMBOL_RUN = re.compile(r"^[@$]{2,}|[@$]{2,}$")
LONG_RUN = re.compile(r"(.)\1\1+")
PLACE = re.compile(r"([^ ])(?: ?\1)*| ")  # equal characters, spaced or not, or a gap

# Letter codes of the model: 0 between words, 1 to 26 for a to z, 27 for others.
SIZE = 28
CODES = bytes(
    c - 96 if 97 <= c <= 122 else c - 64 if 65 <= c <= 90 else 27 if c >= 128 else 0 for c in range(256)
)


def letter_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How often each triple of letters occurs in all texts.

    A task sends one row per triple it has seen, so what reaches the driver is
    bounded by the alphabet.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SIZE**3, np.int64)
        for batch in slices(batches):
            for text in texts_of(batch.column(0)):
                code = np.frombuffer(b" " + text.translate(CODES) + b"\0", np.uint8).astype(np.int32) % 32
                total += np.bincount((code[:-2] * SIZE + code[1:-1]) * SIZE + code[2:], minlength=SIZE**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["triple", "n"])

    counts = docs.select(F.col(text_col).cast("binary")).mapInArrow(run, "triple long, n long")
    table = np.zeros(SIZE**3)
    for triple, n in counts.groupBy("triple").agg(F.sum("n")).collect():
        table[triple] = n
    return table.reshape(SIZE, SIZE, SIZE)


class Restorer:
    """Finds the likeliest spelling of disguised words."""

    def __init__(self, counts: np.ndarray):
        smoothed = counts + 0.5
        self.cost = (-np.log(smoothed / smoothed.sum(axis=2, keepdims=True))).tolist()

    def _lattice(self, word: str) -> list[tuple[str, ...]]:
        """Per place, what it may stand for; a run of equal letters is one letter
        or two, and a gap is a word break or nothing."""
        places: list[tuple[str, ...]] = []
        for run in PLACE.finditer(word):
            char = run.group(1)
            if char is None:
                places.append(("", " "))
                continue
            letters = tuple(LEET.get(char, char))
            length = run.group().count(char)
            places.append(letters)
            if length == 2:
                if " " in run.group():
                    places.append(("", " "))
                places.append(letters)
            elif length > 2:
                places.append(("", *letters))
        return places

    def decode(self, word: str) -> str:
        """The likeliest restored spelling of a word with gaps, as one word or several."""
        # By last two letters, the least cost and its spelling as a chain of letters
        # from the last to the first, so that a step costs the same in words of any length.
        best: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
        for letters in self._lattice(word):
            step: dict[tuple[int, int], tuple[float, tuple]] = {}
            for (before, last), (cost, chain) in best.items():
                for letter in letters:
                    if letter > "\x7f":  # the model counts its bytes
                        more = len(letter.encode("utf-8", "replace")) - 2
                        total = cost + self.cost[before][last][27] + self.cost[last][27][27] + more * self.cost[27][27][27]
                        state = (27, 27)
                    elif letter:
                        code = ord(letter) - 96 if "a" <= letter <= "z" else 0
                        state, total = (last, code), cost + self.cost[before][last][code]
                    else:
                        state, total = (before, last), cost
                    if state not in step or total < step[state][0]:
                        step[state] = (total, (letter, chain) if letter else chain)
            best = step
        _, chain = min(
            ((cost + self.cost[before][last][0], chain) for (before, last), (cost, chain) in best.items()), key=itemgetter(0)
        )
        spelling = []
        while chain:
            letter, chain = chain
            spelling.append(letter)
        return "".join(reversed(spelling))

    def restore(self, word: str) -> str:
        """Lower-case word without punctuation around it, decoded if disguised,
        which may give several words."""
        word = SYMBOL_RUN.sub("", EDGES.sub("", word.lower()))
        if word.isalpha() and not LONG_RUN.search(word):
            return word
        if any(map(str.isalpha, word)) or LONG_RUN.search(word):
            parts = "".join(char if char.isalnum() or char in LEET else " " for char in word).split()
            if parts and not "".join(parts).isdigit():
                return self.decode(" ".join(parts))
        return word


def features_of(word: str) -> list[str]:
    """A word and its beginnings."""
    return [f"{word} ", *(word[:n] for n in STEMS if len(word) >= n)] if len(word) > 2 else []


class Reader:
    """Features of texts; at most ``max_words`` words are remembered.

    With ``wanted``, only those features count, which leaves most words empty.
    """

    def __init__(self, counts: np.ndarray, wanted: dict[str, int] | None = None, max_words: int = 500_000):
        self.restorer = Restorer(counts)
        self.wanted = wanted
        self.max_words = max_words
        self.known: dict[bytes, tuple] = {}

    def _look_up(self, word: bytes) -> tuple:
        restored = self.restorer.restore(word.decode("utf-8", "replace")).split()
        features = {feature: None for part in restored for feature in features_of(part)}
        if self.wanted is None:
            return tuple(features)
        return tuple(self.wanted[feature] for feature in features if feature in self.wanted)

    def read(self, text: bytes) -> set:
        """Distinct features of a text."""
        words = text.split()
        distinct = set(words)
        distinct |= spaced_words(words)
        if len(self.known) > self.max_words:
            self.known.clear()
        found: set = set()
        for word in distinct:
            features = self.known.get(word)
            if features is None:
                features = self.known[word] = self._look_up(word)
            if features:
                found.update(features)
        return found


def spaced_words(words: list[bytes]) -> set[bytes]:
    """Words written letter by letter: runs of three or more single characters,
    with the spaces between them."""
    single = {word for word in set(words) if len(word) == 1 or len(word) < 5 and len(word.decode("utf-8", "replace")) == 1}
    places = [at for at, word in enumerate(words) if word in single] if single else []
    found, start = set(), 0
    for end in range(1, len(places) + 1):
        if end == len(places) or places[end] != places[end - 1] + 1:
            if end - start >= 3:
                found.add(b" ".join(words[places[start] : places[end - 1] + 1]))
            start = end
    return found


class Model(NamedTuple):
    """Everything that scoring needs."""

    letters: np.ndarray
    features: dict[str, int]
    weights: np.ndarray
    intercept: float


def _fit(rows: list[tuple[int, list[int]]], n_features: int, steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression on feature lists by gradient descent with momentum."""
    labels = np.array([label for label, _ in rows], float)
    row = np.repeat(np.arange(len(rows)), [len(found) for _, found in rows])
    column = np.array([feature for _, found in rows for feature in found], np.int64)
    weights, intercept = np.zeros(n_features), math.log((labels.sum() + 1) / (len(rows) - labels.sum() + 1))
    speed, speed_0 = np.zeros(n_features), 0.0
    for _ in range(steps):
        logits = intercept + np.bincount(row, weights[column], len(rows))
        error = 1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels
        speed = 0.9 * speed - 20 * (np.bincount(column, error[row], n_features) / len(rows) + 1e-5 * weights)
        speed_0 = 0.9 * speed_0 - 0.5 * error.mean()
        weights, intercept = weights + speed, intercept + speed_0
    return weights, float(intercept)


def train(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    max_labelled: int = MAX_LABELLED, max_features: int = MAX_FEATURES,
) -> Model | None:
    """Learn to tell toxic documents from ``labels`` (``id_col``, ``label_col``).

    At most ``max_labelled`` labelled documents are used, chosen by a hash of
    their ids, so the table of labels is small enough to send to every executor.
    The classifier has at most ``max_features`` features, which bounds the model.
    """
    letters = letter_counts(docs, text_col)
    spark = docs.sparkSession
    chosen = (
        labels.where(F.col(label_col).isin(0, 1))
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id").limit(max_labelled)
    )
    learning = materialize(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
        .join(F.broadcast(chosen), "id").select("label", "text")
    )
    sent = spark.sparkContext.broadcast(letters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, seen = Reader(sent.value), (Counter(), Counter())
        for batch in slices(batches):
            for label, text in zip(batch.column(0).to_pylist(), texts_of(batch.column(1))):
                seen[label].update(reader.read(text))
                seen[label][""] += 1
        features = [*(seen[0].keys() | seen[1].keys())]
        numbers = [pa.array([part[feature] for feature in features], pa.int64()) for part in seen]
        yield pa.RecordBatch.from_arrays([pa.array(features, pa.string()), *numbers], names=["feature", "clean", "toxic"])

    counts = materialize(
        learning.mapInArrow(count, "feature string, clean long, toxic long")
        .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(F.col("toxic") >= MIN_TOXIC)
    )
    precision = F.col("toxic") / (F.col("toxic") + F.col("clean") + 2)
    telling = counts.where((F.col("feature") != "") & (precision >= MIN_PRECISION))
    features = {
        row.feature: number
        for number, row in enumerate(telling.orderBy(F.desc("toxic"), "feature").limit(max_features).collect())
    }
    if not features:
        return None
    wanted = spark.sparkContext.broadcast(features)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(sent.value, wanted.value)
        for batch in slices(batches):
            found = [sorted(reader.read(text)) for text in texts_of(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))], names=["label", "found"])

    rows = [tuple(row) for row in learning.mapInArrow(find, "label int, found array<int>").collect()]
    return Model(letters, features, *_fit(rows, len(features)))


def score_toxicity(docs: DataFrame, model: Model | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1, higher for toxic texts) of every row."""
    if model is None:
        return docs.select(id_col, F.lit(0.0).alias("score"))
    sent = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, features, weights, intercept = sent.value
        reader = Reader(letters, features)
        for batch in slices(batches):
            logits = np.array([intercept + weights[list(reader.read(text))].sum() for text in texts_of(batch.column(1))])
            scores = 1 / (1 + np.exp(-np.clip(logits, -500, 500)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=[id_col, "score"])

    return docs.select(id_col, F.col(text_col).cast("binary")).mapInArrow(run, f"`{id_col}` {id_type}, score double")


def in_held_out_fold(id_column: Column, folds: int = 5) -> Column:
    """Whether an id falls into the fold that is kept for evaluation."""
    return F.crc32(id_column.cast("string").cast("binary")) % folds == 0
