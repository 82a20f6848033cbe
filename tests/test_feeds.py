import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from arenalytics.plans import lookups, monitoring
from arenalytics.schemas import MATCH_FIELDS
from tests import brute
from tests.compare import _norm


def spark_tuples(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def same_multiset(got, want):
    def key(t):
        return tuple((v is None, str(v)) for v in t)

    got, want = sorted(got, key=key), sorted(want, key=key)
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    for a, b in zip(got, want):
        assert len(a) == len(b) and all(brute.is_close(x, y) for x, y in zip(a, b)), f"\n got  {a}\n want {b}"


def test_resolve_handles(spark, lake):
    same_multiset(spark_tuples(lookups.resolve_handles(spark, lake)), brute.resolve(lake))


def test_recent_match_history(spark, lake):
    puuids = {p for _, _, p in brute.resolve(lake) if p is not None}
    listed = {}
    for m in brute.rows(lake, "match_index"):
        if m["puuid"] in puuids:
            k = (m["puuid"], m["match_id"])
            pa = m["played_at"]
            if k not in listed or (pa is not None and (listed[k] is None or pa > listed[k])):
                listed[k] = pa
    per = defaultdict(list)
    for (p, mid), pa in listed.items():
        per[p].append((mid, pa))
    payload = {}
    for r, obj in brute.payloads(lake, drop_tests=False):
        mid = (obj.get("metadata") or {}).get("matchId") if isinstance(obj.get("metadata"), dict) else None
        if mid is None:
            continue
        if mid not in payload or (r["offset"], r["partition"]) < payload[mid][0]:
            payload[mid] = ((r["offset"], r["partition"]), r["value"].decode())
    want = []
    for p, items in per.items():
        items.sort(key=lambda x: (x[1] is None, -(x[1].timestamp()) if x[1] else 0, x[0]))
        for mid, pa in items[:20]:
            if mid in payload:
                want.append((p, mid, _norm(pa), payload[mid][1]))
    same_multiset(spark_tuples(lookups.recent_match_history(spark, lake)), want)


def _report_fields(p):
    return {
        "batch_id": p.get("batchId", -1) if p.get("batchId") is not None else -1,
        "rows": p.get("numInputRows") or 0,
        "in": float(p.get("inputRowsPerSecond") or 0.0),
        "done": float(p.get("processedRowsPerSecond") or 0.0),
    }


def test_batch_row_counts(spark, lake):
    want = []
    for r in brute.progress_reports(lake):
        p = r["p"]
        f = _report_fields(p)
        srcs = p.get("sources") or []
        topic = None
        if srcs:
            import re

            m = re.search(r"Subscribe\[([^\]]*)\]", srcs[0].get("description") or "")
            topic = m.group(1) if m and m.group(1) else None
        want.append((r["query_name"], p.get("runId"), f["batch_id"], f["rows"], topic))
    same_multiset(spark_tuples(monitoring.batch_row_counts(spark, lake)), want)


def test_backlog_alerts(spark, lake):
    want = []
    for r in brute.progress_reports(lake):
        f = _report_fields(r["p"])
        if f["in"] > 0 and f["done"] * 5 < f["in"] * 4:
            want.append((r["query_name"], f["batch_id"], r["logged_at"], f["in"], f["done"]))
    same_multiset(spark_tuples(monitoring.backlog_alerts(spark, lake)), want)


def test_progress_report_keeps_five_latest(spark, lake):
    df = monitoring.progress_report(spark, lake)
    per_query = df.groupBy("query_name").agg(F.countDistinct("batch_id", "logged_at").alias("n")).collect()
    assert all(r.n <= 5 for r in per_query)
    reports = brute.progress_reports(lake)
    by_q = defaultdict(list)
    for r in reports:
        by_q[r["query_name"]].append(r)
    expected_rows = 0
    for q, rs in by_q.items():
        rs.sort(key=lambda r: (r["logged_at"], _report_fields(r["p"])["batch_id"]), reverse=True)
        for r in rs[:5]:
            expected_rows += max(1, len(r["p"].get("sources") or []))
    assert df.count() == expected_rows


@pytest.mark.parametrize("keep", [1, 5])
def test_progress_report_parameter(spark, lake, keep):
    df = monitoring.progress_report(spark, lake, keep)
    assert df.select("query_name", "batch_id", "logged_at").distinct().groupBy("query_name").count().agg(
        F.max("count")
    ).first()[0] <= keep
