"""Suggested accounts against the distance of every handle to every account."""

import random

import pytest
from pyspark.sql import functions as F

from arenalytics.operators.suggestions import close_texts
from arenalytics.plans import lookups
from arenalytics.sources.tables import read_table


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_close_texts_equal_all_pairs(spark):
    # Made-up short texts, so that many pairs are close; some letters take more than one byte.
    rng = random.Random(6)
    texts = sorted({"".join(rng.choice("abü日#") for _ in range(rng.randrange(7))) for _ in range(150)})
    left, right = texts[::2], texts[1::2] + texts[:6]
    frame = lambda texts: spark.createDataFrame([(True, t, 1) for t in texts * 2], "kind boolean, text string, rest int")
    got = {(r.text, r.match): r.distance for r in close_texts(frame(left), frame(right)).collect()}
    assert got == {(a, b): d for a in left for b in right if (d := edits(a, b)) <= 2}


@pytest.mark.parametrize("lake", ["sf0.001", "odd"])
def test_suggestions(spark, small_lake, lake):
    root = small_lake.replace("sf0.001", lake)
    accounts = {}
    for r in read_table(spark, root, "account_lookups").orderBy("fetched_at", "game_name", "tag_line").collect():
        accounts[r.puuid] = r
    want = []
    open_requests = lookups.resolve_handles(spark, root).where(F.col("puuid").isNull()).collect()
    for request in open_requests:
        handle = request.handle.lower().strip()
        near = []
        for puuid, r in accounts.items() if handle else ():
            names = [f"{r.game_name}#{r.tag_line}"] if "#" in handle else [r.game_name, r.legacy_name]
            distance = min(edits(handle, name.lower().strip()) for name in names if name is not None)
            if distance <= 2:
                near.append((distance, puuid))
        for n, (distance, puuid) in enumerate(sorted(near)[:5], 1):
            want.append((request.request_id, n, puuid, accounts[puuid].game_name, accounts[puuid].tag_line, distance))
    assert sorted(map(tuple, lookups.handle_suggestions(spark, root).collect())) == sorted(want)
    assert want
