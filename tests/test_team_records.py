"""Live team records must not depend on how and when messages arrive."""

import json
import os
import random
import tempfile
from collections import Counter
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from arenalytics.sources.versions import VersionedTable
from arenalytics.streaming import records
START = datetime(2024, 5, 1, tzinfo=timezone.utc)


def made_up_messages(seed):
    """Versions of a few matches with corrected results and statuses, made up for the test."""
    rng = random.Random(seed)
    names = ["Ants", "Bees", "bees", "Cats ", None]
    rows = []
    for offset in range(300):
        match = {
            "match_id": f"m{rng.randrange(25)}", "status": rng.choice(["finished", "finished", "live", "Finished", None]),
            "team_1_name": rng.choice(names), "team_2_name": rng.choice(names), "winner_name": rng.choice(names),
            "ingestion_timestamp": rng.choice([None, *range(1, 12)]),
        }
        rows.append((offset % 3, offset, START + timedelta(seconds=rng.randrange(40)), match))
    return rows


def expected(rows):
    latest = {}
    for partition, offset, at, match in rows:
        version = (match["ingestion_timestamp"] or 0, at, partition, offset)
        if match["match_id"] not in latest or version > latest[match["match_id"]][0]:
            latest[match["match_id"]] = version, match
    total, wins = Counter(), Counter()
    for _, match in latest.values():
        for side in ("team_1_name", "team_2_name"):
            if match["status"] == "finished" and match[side] is not None:
                total[match[side]] += 1
                wins[match[side]] += match["winner_name"] == match[side]
    return {team: (total[team], wins[team]) for team in total}


def land(folder, name, rows):
    columns = {
        "topic": ["match-updates"] * len(rows), "partition": pa.array([r[0] for r in rows], pa.int32()), "offset": [r[1] for r in rows],
        "timestamp": pa.array([r[2] for r in rows], pa.timestamp("us", "UTC")), "key": [b"k"] * len(rows),
        "value": [json.dumps(r[3]).encode() for r in rows],
    }
    pq.write_table(pa.table(columns), os.path.join(folder, name))


def current(spark, out):
    return {r.team_name: (r.matches, r.wins) for r in VersionedTable(spark, f"{out}/team_records").read().collect()}


def test_readers_see_finished_versions_only(spark):
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="versions-") + "/t", keep=2)
    assert table.read() is None
    for version in range(4):
        table.write(spark.range(version + 1), version)
    os.makedirs(f"{table.path}/version=9")
    assert table.versions() == [2, 3]
    assert table.read().count() == 4 and table.read(before=3).count() == 3
