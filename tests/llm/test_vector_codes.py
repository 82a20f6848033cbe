"""Codes of vectors against Lloyd's rounds over the whole table.  The vectors are made up for the tests."""

import numpy as np
import pytest

from arenalytics.llm import vector_codes
from arenalytics.llm.vector_codes import compress_vectors, cover_tree, entry_codes, entry_totals

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error int, trees int"


def plain_codes(vectors, parts, entries, rounds):
    """Assign every part to every entry, all at once."""
    codes, errors, books = [], 0, []
    for part in np.array_split(np.floor(vectors.astype(float) * 4096).astype(int), parts, axis=1):
        book = part[:entries].copy()
        for _ in range(rounds):
            near = ((part[:, None] - book) ** 2).sum(axis=2).argmin(axis=1)
            for k in set(near.tolist()):
                book[k] = part[near == k].sum(axis=0) // (near == k).sum()
        away = ((part[:, None] - book) ** 2).sum(axis=2)
        codes.append(away.argmin(axis=1))
        errors = errors + away.min(axis=1)
        books.append(book)
    return ["".join(f"{c:02x}" for c in row) for row in np.array(codes).T], errors, books


@pytest.mark.parametrize("n", [9, 700])
def test_codes_equal_plain_rounds(spark, monkeypatch, n):
    monkeypatch.setattr(vector_codes, "BLOCK", 100)
    rng = np.random.default_rng(n)
    vectors = (rng.normal(size=(n, 20)) * 0.1 + rng.integers(0, 5, size=(n, 1))).astype(np.float32)
    vectors[n // 3 : n // 2] = vectors[1]  # a hot vector
    vectors[3] = vectors[2]  # equal entries
    odd = [None, [], [float("nan")] * 20, [float("inf")] * 20, [None] * 20, [1.0] * 4]
    rows = [(i, v.tolist(), i % 3 or None, "x", 1, 2) for i, v in enumerate(vectors)]
    rows += [(-1 - i, v, None, "x", 1, 2) for i, v in enumerate(odd[:5])] + [(n + 1, odd[5], 1, "x", 1, 2)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    table, books = compress_vectors(df, keep=["label"], parts=6, entries=12, rounds=4)
    codes, errors, want = plain_codes(vectors, 6, 12, 4)
    assert all((a == b).all() for a, b in zip(books, want, strict=True))
    got = {row.vec_id: (row.code, row.error, row.label) for row in table.collect()}
    assert got == {i: (codes[i], errors[i], i % 3 or None) for i in range(n)}


def test_tree_is_nested_and_settles_whole_nodes():
    rng = np.random.default_rng(4)
    points = (rng.normal(size=(2000, 3)) * 20).astype(int) + rng.integers(0, 4, size=(2000, 1)) * 5000
    tree = cover_tree(points, leaf=8)
    assert sorted(tree.order.tolist()) == list(range(2000))
    for node in range(len(tree.start)):
        covered = tree.points[tree.start[node] : tree.end[node]]
        assert np.sqrt(((covered - tree.centre[node]) ** 2).sum(axis=1)).max() <= tree.radius[node]
    entries = np.array([[0, 0, 0], [5000] * 3, [10000] * 3, [15000] * 3])
    nodes, _, places, _ = vector_codes.assigned(tree, entries)
    assert len(places) == 0 and len(nodes) < 50
    codes, _ = entry_codes(tree, entries)
    totals = entry_totals(tree, entries)
    assert all((totals[k, :-1] == points[codes == k].sum(axis=0)).all() for k in range(4))


def test_no_vectors_and_too_large_components(spark):
    table, books = compress_vectors(spark.createDataFrame([(1, None, 1, "x", 1, 2)], SCHEMA))
    assert table.count() == 0 and books == []
    with pytest.raises(ValueError, match="components"):
        compress_vectors(spark.createDataFrame([(1, [1e20] * 8, 1, "x", 1, 2)], SCHEMA))
