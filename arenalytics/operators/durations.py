"""Typical and long match durations over any range of hours, from small summaries.

Each hour keeps one quantile sketch of the durations of the matches that started in it.
Sketches merge without loss of accuracy, so a range of dates is answered from as many
small rows as it has hours, and never from the matches.  A returned percentile is a
duration that occurs in the range; its share of smaller durations is off by less than
a hundredth.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenalytics.functions.columns import utc_date
from arenalytics.operators.matches import is_finished

SKETCH_SIZE = 2048  # ranks are then off by about 0.2 %
PERCENTILES = {"median_duration": 0.5, "p95_duration": 0.95}


def hourly_durations(matches: DataFrame) -> DataFrame:
    """``hour`` (its first moment), ``matches`` and the ``durations`` sketch of each hour
    in which a finished match started."""
    known = matches.where(is_finished() & F.col("started_at").isNotNull() & F.col("match_duration").isNotNull())
    hour = F.timestamp_seconds(F.floor(F.unix_micros("started_at") / 3_600_000_000) * 3600)
    sketch = F.kll_sketch_agg_bigint(F.col("match_duration").cast("long"), F.lit(SKETCH_SIZE))
    return known.groupBy(hour.alias("hour")).agg(F.count("match_duration").alias("matches"), sketch.alias("durations"))


def _merged() -> list[Column]:
    return [F.sum("matches").alias("matches"), F.kll_merge_agg_bigint("durations").alias("durations")]


def _percentiles() -> list[Column]:
    return [F.kll_sketch_get_quantile_bigint("durations", F.lit(q)).cast("int").alias(name) for name, q in PERCENTILES.items()]


def durations_between(hours: DataFrame, start: Column, end: Column) -> DataFrame:
    """Matches, median and 95th percentile of all hours from ``start`` to before ``end``; no
    row if no match started then."""
    within = hours.where((F.col("hour") >= start) & (F.col("hour") < end))
    return within.agg(*_merged()).where("matches > 0").select("matches", *_percentiles())


def duration_percentiles(hours: DataFrame, window_days: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """Figures of the windows that end on each date with a match, one row per length."""
    days = hours.groupBy(utc_date("hour").alias("day")).agg(*_merged())
    lengths = F.explode(F.array(*map(F.lit, window_days))).alias("window_days")
    # A day counts in the windows that end on it or on one of the days after it.
    later = F.explode(F.sequence(F.lit(0), F.col("window_days") - 1))
    shares = days.select("*", lengths).select("*", later.alias("after")).withColumn("end_date", F.date_add("day", F.col("after")))
    ends = days.select(F.col("day").alias("end_date"))
    windows = shares.join(ends, "end_date").groupBy("window_days", "end_date").agg(*_merged())
    return windows.select("window_days", "end_date", "matches", *_percentiles())
