"""Duration percentiles from merged summaries against all durations."""

from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from arenalytics.operators import durations
from arenalytics.plans import matches as plans


def within_error(values, found, q):
    smaller = sum(v < found for v in values) / len(values)
    up_to = sum(v <= found for v in values) / len(values)
    return found in values and smaller <= q + 0.01 and up_to >= q - 0.01


def test_windows(spark, lake):
    by_day = defaultdict(list)
    for r in plans.latest_match_rows(spark, lake).where("status = 'finished'").select("started_at", "match_duration").collect():
        if r.started_at is not None and r.match_duration is not None:
            by_day[r.started_at.date()].append(r.match_duration)
    rows = plans.duration_percentiles(spark, lake, (1, 7, 28)).collect()
    assert {(r.window_days, r.end_date) for r in rows} == {(n, day) for n in (1, 7, 28) for day in by_day} and len(rows) == 3 * len(by_day)
    for r in rows:
        values = [v for n in range(r.window_days) for v in by_day.get(r.end_date - timedelta(days=n), [])]
        assert r.matches == len(values)
        assert within_error(values, r.median_duration, 0.5) and within_error(values, r.p95_duration, 0.95)


@pytest.mark.parametrize("hours", [1, 400])
def test_many_summaries_stay_accurate(spark, hours):
    # Made-up durations: 60,000 matches with a long tail, spread over many hours.
    start = datetime(2024, 3, 1, tzinfo=timezone.utc)
    rows = spark.range(60_000).select(
        F.lit("finished").alias("status"), (F.lit(start) + F.make_interval(hours=F.col("id") % hours)).alias("started_at"),
        (F.pmod(F.xxhash64("id"), F.lit(1000)) * F.pmod(F.xxhash64("id", F.lit(1)), F.lit(7))).cast("int").alias("match_duration"),
    )
    summaries = durations.hourly_durations(rows)
    assert summaries.count() == hours
    values = sorted(r[0] for r in rows.select("match_duration").collect())
    got = durations.durations_between(summaries, F.lit(start), F.lit(start + timedelta(hours=hours))).first()
    assert got.matches == 60_000
    for found, q in ((got.median_duration, 0.5), (got.p95_duration, 0.95)):
        assert values[int((q - 0.01) * 60_000)] <= found <= values[int((q + 0.01) * 60_000)]
    assert durations.durations_between(summaries, F.lit(start - timedelta(hours=5)), F.lit(start)).count() == 0
