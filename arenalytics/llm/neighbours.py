"""Nearest neighbours by a block matrix join.

Queries and candidates are dealt into blocks, and every query block meets every
candidate block in one cell of a grid.  A cell holds its vectors as int8 codes
with one scale each, multiplies the code matrices, and bounds the error of every
product by the lengths of the rounding errors.  Pairs that may still be among
the nearest are computed again from the original vectors in double precision,
so the result is exact.  Heaps merge the lists that a task gets from its cells,
and a last ranking merges the tasks.

Cases: vectors that are NULL, zero or hold a NULL or non-finite component take
no part; vectors of different length are not compared; ties go to the smaller
id; repeated rows are candidates of their own; a query with fewer candidates than
asked for gets all of them; other columns are ignored.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CANDIDATE_BLOCK = 8192
QUERY_BLOCK = 1024
MAX_QUEUES = 50_000  # queries whose heaps a task holds before it passes them on
EXACT_FLOAT = 2**24 // 127**2  # longest vectors whose code products single precision holds exactly


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: finite components, not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)


def _quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes, their scales, and the lengths of the vectors and of their rounding errors."""
    scale = np.abs(vectors).max(axis=1) / 127
    scale[scale == 0] = np.finfo(np.float64).tiny
    codes = np.rint(vectors / scale[:, None]).astype(np.int8)
    error = vectors - codes * scale[:, None]
    return codes, scale, np.linalg.norm(vectors, axis=1), np.linalg.norm(error, axis=1)


def nearest_in_cell(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest vectors of each query within one cell, and no certain loser's
    score is computed twice: parallel arrays of query id, vector id and score."""
    with np.errstate(over="ignore", invalid="ignore"):
        q_codes, q_scale, q_norm, q_error = _quantised(queries)
        codes, scale, norm, error = _quantised(vectors)
        kind = np.float32 if queries.shape[1] <= EXACT_FLOAT else np.float64
        near = (q_codes.astype(kind) @ codes.astype(kind).T) * q_scale[:, None] * scale
        # |<q, x> - <q', x'>| <= |q - q'| |x| + |q'| |x - x'|, and a little for rounding
        bound = q_error[:, None] * norm + (q_norm + q_error)[:, None] * error + 1e-6 * q_norm[:, None] * norm
        low = near - bound
        own = query_ids[:, None] == ids
        low[own] = -np.inf
        least = np.partition(low, -k, axis=1)[:, -k, None] if low.shape[1] > k else -np.inf
        query, found = np.nonzero(~(near + bound < least) & ~own)
        scores = (queries[query] * vectors[found]).sum(axis=1)
    order = np.lexsort((ids[found], -scores, query))
    query, found, scores = query[order], found[order], scores[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    best = rank < k
    return query_ids[query[best]], ids[found[best]], scores[best]


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query row.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    good = vectors.where(usable(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("is_query")
    )
    n_rows, n_queries = good.agg(F.count("id"), F.count(F.when(F.col("is_query"), 1))).first()
    n_blocks, n_query_blocks = -(-n_rows // CANDIDATE_BLOCK) or 1, -(-n_queries // QUERY_BLOCK) or 1

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        block = F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).cast("int")
        grid = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return rows.select("id", "vector", F.size("vector").alias("length"), block.alias(own), grid.alias(other))

    queries = dealt(good.where("is_query"), "q", n_query_blocks, "c", n_blocks)
    candidates = dealt(good, "c", n_blocks, "q", n_query_blocks)

    def cell(left: pa.Table, right: pa.Table) -> pa.Table:
        found = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        if left.num_rows and right.num_rows:
            found = nearest_in_cell(
                left["id"].to_numpy(), _matrix(left["vector"], left.num_rows),
                right["id"].to_numpy(), _matrix(right["vector"], right.num_rows), k,
            )
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, list[tuple[float, int]]] = {}

        def merged() -> pa.RecordBatch:
            rows = [(query, -vec, score) for query, heap in heaps.items() for score, vec in heap]
            columns = zip(*rows) if rows else ((), (), ())
            types = (pa.int64(), pa.int64(), pa.float64())
            return pa.RecordBatch.from_arrays(list(map(pa.array, columns, types)), names=["query_id", "vec_id", "score"])

        for batch in batches:
            for query, vec, score in zip(*(column.to_pylist() for column in batch.columns)):
                heap = heaps.setdefault(query, [])
                if len(heap) < k:
                    heapq.heappush(heap, (score, -vec))
                else:
                    heapq.heappushpop(heap, (score, -vec))
            if len(heaps) > MAX_QUEUES:
                yield merged()
                heaps.clear()
        yield merged()

    schema = "query_id long, vec_id long, score double"
    keys = ["q", "c", "length"]
    lists = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(cell, schema).mapInArrow(merge, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
