"""Near-duplicate documents by circulant MinHash.

A document is the set of its word shingles.  Two permutations of a hash universe
give all coordinates of its signature: the first scatters the shingles, the
second is read from a start that moves by one place for every coordinate, so one
shingle's values for all coordinates lie side by side in one table.  Signatures
are cut into bands, documents that agree on a band are candidates, and the full
sets decide.

Documents with equal sets form one class from the start, so a class of any size
costs one signature.  Different texts that candidates connect form a family.
Families are cut into blocks, and each pair of blocks is compared at once: the
sizes of all intersections are one product of two membership matrices.  A block
pair returns links that connect its similar documents, not every similar pair.

Cases: documents without words have an empty set and no links; one with fewer
words than a shingle is one shingle; rows that repeat an id are one document
and share its fate; other columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from arenalytics.llm.components import components
from arenalytics.llm.text import MIX, SHIFT, slices, texts_of, window_hashes, word_hashes
from arenalytics.session import materialize

SHINGLE_WORDS = 5
MIN_PERCENT = 80  # of the union that two linked documents share

# A pair at 80 % agrees on one band with probability 0.8 ** 5, so 30 bands miss
# it once in 150,000 times.
BANDS = 30
BAND_ROWS = 5
UNIVERSE_BITS = 22

BLOCK = 512  # documents of a family compared at once with as many others
MATRIX_COLUMNS = 8192


def shingle_set(text: bytes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``size`` words of a text."""
    hashes = word_hashes(text.lower().split())
    return np.unique(window_hashes(hashes, min(size, len(hashes)))) if len(hashes) else hashes


@cache
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    """The scattering permutation, and for every start the run of values that the
    shifted permutation gives to all coordinates."""
    random = np.random.default_rng(0)
    universe = 1 << UNIVERSE_BITS
    scatter = random.permutation(universe).astype(np.uint32)
    ring = random.permutation(universe).astype(np.uint32)
    width = BANDS * BAND_ROWS
    return scatter, np.lib.stride_tricks.sliding_window_view(np.concatenate((ring, ring[: width - 1])), width)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of the signature of a shingle set."""
    scatter, ring = _permutations()
    places = scatter[shingles >> np.uint64(64 - UNIVERSE_BITS)]
    signature = ring[places[:2048]].min(axis=0)
    for at in range(2048, len(places), 2048):
        np.minimum(signature, ring[places[at : at + 2048]].min(axis=0), out=signature)
    rows = signature.reshape(BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in rows.T:
        keys = (keys + row + np.uint64(1)) * MIX
        keys ^= keys >> SHIFT
    return keys.view(np.int64)


def _signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``id``, ``n_shingles``, ``digest`` of the set and ``bands`` of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingle_set(text, shingle_words) for text in texts_of(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(map(len, sets), pa.int64()),
                    pa.array([xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    pa.array([band_keys(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ],
                names=["id", "n_shingles", "digest", "bands"],
            )

    return docs.mapInArrow(run, "id long, n_shingles long, digest binary, bands array<long>")


def _common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every left set with every right set."""
    owners = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in (*left, *right)])
    _, shingle, count = np.unique(np.concatenate((*left, *right)), return_inverse=True, return_counts=True)
    shared = count[shingle] > 1  # what only one document has is in no intersection
    _, shingle = np.unique(shingle[shared], return_inverse=True)
    owners = owners[shared]
    order = np.argsort(shingle, kind="stable")
    shingle, owners = shingle[order], owners[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, MATRIX_COLUMNS):
        at, end = np.searchsorted(shingle, (start, start + MATRIX_COLUMNS))
        member = np.zeros((len(left) + len(right), MATRIX_COLUMNS), np.float32)
        member[owners[at:end], shingle[at:end] - start] = 1
        common += member[: len(left)] @ member[len(left) :].T
    return common.astype(np.int64)


def similar_links(
    left: list[np.ndarray], right: list[np.ndarray], min_percent: int = MIN_PERCENT
) -> list[tuple[int, int]]:
    """Links (left index, right index) that connect whatever the similar pairs
    of two blocks of shingle sets connect; at most one per document."""
    sizes = np.array([len(x) for x in left])[:, None], np.array([len(x) for x in right])
    common = _common(left, right)
    similar = 100 * common >= min_percent * (sizes[0] + sizes[1] - common)
    links = []
    new_left, new_right = np.ones(len(left), bool), np.ones(len(right), bool)
    for start in range(len(left)):
        waiting = [start] if new_left[start] else []
        new_left[start] = False
        while waiting:  # walk through everything that similar pairs connect to ``start``
            row = waiting.pop()
            for column in np.flatnonzero(similar[row] & new_right):
                new_right[column] = False
                links.append((row, int(column)))
                for other in np.flatnonzero(similar[:, column] & new_left):
                    new_left[other] = False
                    links.append((int(other), int(column)))
                    waiting.append(int(other))
    return links


def _links(families: DataFrame, source: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """Links (a, b) between similar documents of one family.

    ``families`` has ``id`` and ``family``.  A family of n blocks has a cell for
    every two blocks, so a task holds two blocks whatever the size of the family.
    """
    blocks = families.groupBy("family").agg(F.ceil(F.count("id") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = (
        families.join(blocks, "family")
        .select("id", "family", own.alias("own"), other.alias("other"))
        .select("id", "family", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )

    def compare(cell: pa.Table) -> pa.Table:
        ids, own, i, j = (cell[name].to_numpy() for name in ("id", "own", "i", "j"))
        sets = [shingle_set(text, shingle_words) for text in texts_of(cell["text"])]
        left, right = np.flatnonzero(own == i), np.flatnonzero(own == j)
        links = similar_links([sets[x] for x in left], [sets[x] for x in right], min_percent)
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": ids[left[a]], "b": ids[right[b]]})

    return cells.hint("shuffle_hash").join(source, "id").groupBy("family", "i", "j").applyInArrow(compare, "a long, b long").where("a <> b")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group of every document: ``id_col``, ``n_shingles``, ``component_id`` (the
    smallest id that links reach) and ``kept`` (whether that is its own)."""
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    signatures = materialize(_signatures(source, shingle_words))

    # One representative per distinct set carries the bands.
    classes = signatures.where("digest IS NOT NULL").groupBy("digest").agg(F.min("id").alias("a"))
    bands = materialize(
        signatures.join(classes.select(F.col("a").alias("id"), "digest"), ["id", "digest"])
        .select("id", F.explode("bands").alias("key"))
    )
    firsts = bands.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("last")).where("a < last")
    candidates = bands.withColumnRenamed("id", "b").join(firsts, "key").where("a < b").select("a", "b")
    near = components(candidates)
    families = near.select(F.col("node").alias("id"), F.col("component").alias("family"))
    families = families.union(near.select("component", "component").distinct())
    groups = components(_links(families, source.dropDuplicates(["id"]), shingle_words, min_percent))

    found = signatures.drop("bands").join(classes, "digest", "left").withColumn("a", F.coalesce("a", "id"))
    found = found.join(groups.withColumnRenamed("node", "a"), "a", "left")
    component = F.coalesce("component", "a")
    return found.select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id."""
    groups = near_duplicate_groups(docs, shingle_words, min_percent, id_col, text_col)
    return docs.join(groups.where("NOT kept").select(id_col).hint("shuffle_hash"), id_col, "left_anti").select(*docs.columns)
