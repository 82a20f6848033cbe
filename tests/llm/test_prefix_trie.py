"""Conversation tries against a trie of nested dictionaries.  The conversations are made up for the tests."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from arenalytics.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, node int, depth string, at int"
WORD = re.compile(trie.WORD)


def plain_trie(rows, extra=()):
    talks = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            talks[conv_id].append((-1 if turn is None else turn, role or "", text or ""))
    talks = {c: [turn[1:] for turn in sorted(turns)] for c, turns in talks.items()} | {c: [] for c in extra}
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in sorted(talks.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    leaves, saved, found = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + (len(members[node]) - 1) * (len(WORD.findall(node[-1][1])) if node else 0)
        ends = ",".join(str(c) for c in members[node] if len(talks[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        found[members[node][0], len(node)] = (
            parent, len(members[node]), len(below), leaves[node], saved[node], sha256(ends.encode()).hexdigest(),
        )
    return found


def found_trie(df, members=None):
    rows = trie.prefix_trie(trie.numbered_turns(df), members).collect()
    assert len({(r.conv_id, r.depth) for r in rows}) == len(rows)
    return {(r.conv_id, r.depth): tuple(r[2:]) for r in rows}


@pytest.mark.parametrize("longest", [1, 5, 21])
def test_equals_plain_trie(spark, monkeypatch, longest):
    monkeypatch.setattr(trie, "MAX_LIST_BYTES", 60)
    rng = random.Random(longest)
    rows = []
    for conv_id in range(60):
        length = rng.choice([1, longest, rng.randint(1, longest)])
        rows += [(conv_id, turn, rng.choice(["user", "user", None]), rng.choice(["one two", "one two", "three", None])) for turn in range(length)]
    rows += [(conv_id, turn, "user", f"hello {turn}") for conv_id in range(100, 140) for turn in range(longest)]
    rows += [(200, None, "user", "b"), (200, None, "user", "a"), (200, 1, "", " "), (200, 1, "", " "), (None, 1, "user", "lost")]
    df = spark.createDataFrame([(*row, 1, "x", 2) for row in rows], SCHEMA).repartition(4)
    assert found_trie(df) == plain_trie(rows)
    members = spark.createDataFrame([(-5,), (100,), (None,), (300,)], "conv_id long")
    assert found_trie(df, members) == plain_trie(rows, [-5, 300])


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert found_trie(empty) == {}
    assert found_trie(empty, spark.createDataFrame([(4,)], "conv_id long")) == plain_trie([], [4])
