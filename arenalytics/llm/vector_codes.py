"""Short codes for vectors: product quantisation over cover trees.

Every vector is cut into consecutive parts, and each part is replaced by the number
of the nearest entry in the codebook of its position.  The codebooks come from
Lloyd's rounds: assign all parts, then move every entry to the mean of its parts.

Each task groups its vectors into blocks and builds one cover tree per block and
position: nested sets of centres, each with the radius that holds its points and
with cumulative sums over them.  A round walks down from the roots.  Where one
entry is nearer to a centre than every other by more than twice the radius, the
triangle inequality gives it the whole subtree, whose sum is the difference of two
cumulative sums.  Only ambiguous nodes are opened, and only points of ambiguous
leaves are compared one by one.  The trees are written once and serve all rounds;
a round sends one sum per entry and task.

All arithmetic is on integers, components being ``floor(scale * x)``, so the result
does not depend on how rows are dealt to tasks.

Cases: vectors that are NULL, empty, hold a NULL or non-finite component or differ
in length from the vector with the smallest id take no part; fewer vectors than
entries make a smaller codebook; ties go to the lower entry; an entry without parts
stays; rows with a NULL id get a code, but start no entry unless ids run out;
repeated rows count each time; an empty table gives an empty table.  A scaled
component beyond ``LARGEST`` is an error, because squares would overflow.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from arenalytics.session import materialize

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
LARGEST = 2**26
BLOCK = 8192  # vectors that share one tree per position
LEAF = 32  # points that are compared one by one rather than split again

Codebooks = list[np.ndarray]  # by position: one row of integers per entry


def comparable(vector: Column) -> Column:
    """Whether all components of a vector are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & ~bad


def scaled(vectors: np.ndarray, scale: int) -> np.ndarray:
    """Components as whole numbers, rounded down."""
    values = np.floor(vectors.astype(np.float64) * scale)
    if values.size and np.abs(values).max() > LARGEST:
        raise ValueError(f"vector components must stay within {LARGEST // scale} in size")
    return values.astype(np.int64)


def parts_of(vectors: np.ndarray, parts: int) -> list[np.ndarray]:
    return np.array_split(vectors, parts, axis=1)


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    gaps = points[:, None, :] - entries
    return np.einsum("pew,pew->pe", gaps, gaps)


def _spread(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of the ranges from ``starts`` to ``ends``, one range after another."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


@dataclass
class CoverTree:
    """``points`` stand in tree order, and ``order`` has their numbers in the block.

    A node covers the points from ``start`` to ``end``, which lie within ``radius`` of
    ``centre``.  Its children are the nodes from ``child`` to ``last``; a leaf has none.
    """

    points: np.ndarray
    order: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    start: np.ndarray
    end: np.ndarray
    child: np.ndarray
    last: np.ndarray

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        small = {name: a.astype(np.int32) if a.dtype == np.int64 else a for name, a in vars(self).items()}
        np.savez(out, **small)
        return out.getvalue()

    @staticmethod
    def from_bytes(data: bytes) -> CoverTree:
        with np.load(io.BytesIO(data)) as arrays:
            return CoverTree(**{k: arrays[k].astype(np.int64) if arrays[k].dtype == np.int32 else arrays[k] for k in arrays})


def cover_tree(points: np.ndarray, leaf: int = LEAF) -> CoverTree:
    """Split ``points`` into ever smaller balls.

    The children of a node have centres more than half its scale apart, and every
    point lies within that distance of the first centre that reaches it.
    """
    exact = points.astype(np.float64)
    order = np.arange(len(points))
    nodes: list[tuple[int, int, int]] = [(0, 0, len(points))]  # centre, start, end
    radii, children = [], []
    for centre, start, end in nodes:
        members = order[start:end].copy()
        away = np.sqrt(((exact[members] - exact[centre]) ** 2).sum(axis=1))
        radius = away.max()
        radii.append(radius)
        first = len(nodes)
        if len(members) > leaf and radius > 0:
            scale = 2.0 ** (np.ceil(np.log2(radius)) - 1)
            left, at = members, start
            while len(left):
                near = away <= scale
                ball = left[near]
                order[at : at + len(ball)] = ball
                nodes.append((centre, at, at + len(ball)))
                at += len(ball)
                left = left[~near]
                if len(left):
                    centre = left[0]
                    away = np.sqrt(((exact[left] - exact[centre]) ** 2).sum(axis=1))
        children.append((first, len(nodes)))
    centres, starts, ends = np.array(nodes).T
    child, last = np.array(children).T
    return CoverTree(points[order], order, points[centres], np.array(radii), starts, ends, child, last)


def assigned(tree: CoverTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entry of every point: whole nodes and their entry, then the places of
    single points and their entry."""
    whole, whole_entry, single, single_entry = [], [], [], []
    nodes = np.zeros(1, np.int64)
    while len(nodes):
        away = np.sqrt(squared_distances(tree.centre[nodes], entries).astype(np.float64))
        near = away.argmin(axis=1)
        least = away[np.arange(len(nodes)), near]
        away[np.arange(len(nodes)), near] = np.inf
        # The margin covers the rounding of square roots.
        sure = away.min(axis=1) - least > 2 * tree.radius[nodes] + 1e-9 * (1 + least + tree.radius[nodes])
        whole.append(nodes[sure])
        whole_entry.append(near[sure])
        open_nodes = nodes[~sure]
        is_leaf = tree.child[open_nodes] == tree.last[open_nodes]
        leaves, inner = open_nodes[is_leaf], open_nodes[~is_leaf]
        places = _spread(tree.start[leaves], tree.end[leaves])
        single.append(places)
        single_entry.append(squared_distances(tree.points[places], entries).argmin(axis=1))
        nodes = _spread(tree.child[inner], tree.last[inner])
    return tuple(map(np.concatenate, (whole, whole_entry, single, single_entry)))


def entry_totals(tree: CoverTree, entries: np.ndarray) -> np.ndarray:
    """Per entry the sum of its points and, in the last column, their number."""
    nodes, node_entry, places, place_entry = assigned(tree, entries)
    counted = np.column_stack([tree.points, np.ones(len(tree.points), np.int64)])
    before = np.vstack([np.zeros_like(counted[:1]), counted.cumsum(axis=0)])
    totals = np.zeros((len(entries), counted.shape[1]), np.int64)
    np.add.at(totals, node_entry, before[tree.end[nodes]] - before[tree.start[nodes]])
    np.add.at(totals, place_entry, counted[places])
    return totals


def entry_codes(tree: CoverTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry of every point and its squared distance, in the order of the block."""
    nodes, node_entry, places, place_entry = assigned(tree, entries)
    found = np.empty(len(tree.points), np.int64)
    found[_spread(tree.start[nodes], tree.end[nodes])] = np.repeat(node_entry, tree.end[nodes] - tree.start[nodes])
    found[places] = place_entry
    codes, errors = np.empty_like(found), np.empty_like(found)
    codes[tree.order] = found
    errors[tree.order] = ((tree.points - entries[found]) ** 2).sum(axis=1)
    return codes, errors


def _tree_blocks(vectors: DataFrame, kept: Sequence[str], parts: int, scale: int) -> DataFrame:
    """One row per block: the ``kept`` columns of its vectors as lists, and its trees."""
    names = [f"c{n}" for n in range(len(kept))]
    lists = [StructField(name, ArrayType(vectors.schema[column].dataType)) for name, column in zip(names, kept)]
    schema = StructType([*lists, StructField("trees", ArrayType(BinaryType()))])

    def block(table: pa.Table) -> pa.RecordBatch:
        columns = [column.combine_chunks() for column in table.columns]
        matrix = columns[-1].flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)
        trees = [cover_tree(part).to_bytes() for part in parts_of(scaled(matrix, scale), parts)]
        ends = pa.array([0, table.num_rows], pa.int32())
        arrays = [pa.ListArray.from_arrays(ends, column) for column in columns[:-1]]
        return pa.RecordBatch.from_arrays([*arrays, pa.array([trees], pa.list_(pa.binary()))], names=[*names, "trees"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            while sum(b.num_rows for b in waiting) >= BLOCK:
                table = pa.Table.from_batches(waiting)
                yield block(table.slice(0, BLOCK))
                waiting = table.slice(BLOCK).to_batches()
        if any(b.num_rows for b in waiting):
            yield block(pa.Table.from_batches(waiting))

    return vectors.mapInArrow(run, schema)


def _moved(blocks: DataFrame, books: Codebooks) -> Codebooks:
    """The codebooks after one round."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(book), book.shape[1] + 1), np.int64) for book in books]
        for batch in batches:
            for row in batch.column(0):
                for total, tree, book in zip(totals, row, books):
                    total += entry_totals(CoverTree.from_bytes(tree.as_py()), book)
        values = np.concatenate([total.ravel() for total in totals])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], names=["place", "total"])

    # One row per component of an entry, whatever the number of vectors.
    sums = blocks.select("trees").mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum("total")).collect()
    values = np.zeros(sum(len(book) * (book.shape[1] + 1) for book in books), np.int64)
    for place, total in sums:
        values[place] = total
    moved, at = [], 0
    for book in books:
        total = values[at : at + len(book) * (book.shape[1] + 1)].reshape(len(book), -1)
        at += total.size
        count = total[:, -1:]
        moved.append(np.where(count > 0, total[:, :-1] // np.maximum(count, 1), book))
    return moved


def compress_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", keep: Sequence[str] = (),
    parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE,
) -> tuple[DataFrame, Codebooks]:
    """Codes of all vectors and the codebooks that turn them back into vectors.

    The table has the id, the columns ``keep``, ``code`` (two hex digits per part)
    and ``error``, the squared distance to what the code stands for.  The codebooks
    start from the vectors with the smallest ids.
    """
    good = vectors.where(comparable(F.col(vector_col)))
    first = good.orderBy(F.asc_nulls_last(id_col), vector_col).select(vector_col).limit(entries).collect()
    kept = [id_col, *keep]
    schema = StructType(
        [*(vectors.schema[name] for name in kept), StructField("code", StringType()), StructField("error", LongType())]
    )
    if not first:
        return vectors.sparkSession.createDataFrame([], schema), []
    length = len(first[0][0])
    start = np.array([row[0] for row in first if len(row[0]) == length])
    books = parts_of(scaled(start, scale), parts)
    good = good.where(F.size(vector_col) == length)
    blocks = materialize(_tree_blocks(good.select(*kept, vector_col), kept, parts, scale))
    for _ in range(rounds):
        books = _moved(blocks, books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                row = batch.slice(n, 1)
                trees = [CoverTree.from_bytes(tree) for tree in row.column(len(kept)).flatten().to_pylist()]
                codes, errors = zip(*map(entry_codes, trees, books))
                text = np.stack(codes, axis=1).astype(np.uint8).tobytes().hex()
                width = 2 * len(books)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(row.column(k).flatten() for k in range(len(kept))),
                        pa.array([text[at : at + width] for at in range(0, len(text), width)]),
                        pa.array(np.sum(errors, axis=0)),
                    ],
                    names=schema.names,
                )

    return blocks.mapInArrow(run, schema), books
