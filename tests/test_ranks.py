"""The distributed rank helpers must equal Spark's window functions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from arenalytics.operators.ranks import add_ranks, add_row_numbers, ntile_of


def _frame(spark, n, seed):
    rnd = random.Random(seed)
    groups = ["a", "b", None, "c"]
    rows = [(f"p{i:05d}", rnd.choice(groups), float(rnd.randint(0, 30)) / 4, rnd.randint(0, 3)) for i in range(n)]
    # made-up rows for the test: a hot score shared by many players, and a
    # group holding a single row
    rows += [(f"h{i:05d}", "a", 2.5, 1) for i in range(n // 3)]
    rows.append(("solo", "lonely", 1.0, 0))
    return spark.createDataFrame(rows, "player_id string, grp string, score double, wins int")


@pytest.mark.parametrize("n,seed", [(1, 1), (50, 2), (600, 3)])
def test_rank_and_dense_rank(spark, n, seed):
    df = _frame(spark, n, seed)
    got = add_ranks(df, [("score", False), ("wins", False)], groups=["grp"], rank_col="r", dense_col="d", count_col="n")
    w = Window.partitionBy("grp").orderBy(F.col("score").desc(), F.col("wins").desc())
    want = df.select(
        "player_id", F.rank().over(w).alias("r"), F.dense_rank().over(w).alias("d"),
        F.count(F.lit(1)).over(Window.partitionBy("grp")).alias("n"),
    )
    assert sorted(got.select("player_id", "r", "d", "n").collect()) == sorted(want.collect())


@pytest.mark.parametrize("n,seed", [(1, 4), (7, 5), (333, 6)])
def test_row_number_and_ntile(spark, n, seed):
    df = _frame(spark, n, seed)
    got = add_row_numbers(df, [("score", True), ("player_id", True)], row_col="rn", count_col="n")
    got = got.select("player_id", "rn", ntile_of(F.col("rn"), F.col("n"), 4).alias("q"))
    w = Window.orderBy(F.col("score").asc(), F.col("player_id").asc())
    want = df.select("player_id", F.row_number().over(w).alias("rn"), F.ntile(4).over(w).alias("q"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_only_partition_totals_meet_in_one_task(spark):
    """The one exchange into a single partition carries the per-range-partition
    totals (at most one row per shuffle partition), never row-level data."""
    df = _frame(spark, 100, 7)
    plan = add_ranks(df, [("score", False)], rank_col="r")._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert singles
    for i in singles:
        assert "HashAggregate(keys=[_pid" in lines[i + 1]


def test_ranks_hold_when_range_borders_are_sampled(spark):
    """With far more rows than Spark samples for its range borders, and without
    shuffle reuse, every number must still equal the window functions'."""
    n = 300_000
    df = spark.range(n).select(
        F.format_string("p%07d", "id").alias("player_id"),
        (F.pmod(F.xxhash64("id"), F.lit(90_001)) / 8).alias("score"),
        F.repeat(F.lit("x"), 20).alias("padding"),
    )
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        numbered = add_row_numbers(df, [("score", True), ("player_id", True)], row_col="rn", count_col="n")
        got = add_ranks(numbered, [("score", True)], rank_col="r", dense_col="d")
        got = got.withColumn("q", ntile_of(F.col("rn"), F.col("n"), 4))
        w = Window.orderBy("score")
        unique = Window.orderBy("score", "player_id")
        want = df.select(
            F.col("player_id").alias("p"), F.rank().over(w).alias("wr"), F.dense_rank().over(w).alias("wd"),
            F.ntile(4).over(unique).alias("wq"),
        )
        same = (F.col("r") == F.col("wr")) & (F.col("d") == F.col("wd")) & (F.col("q") == F.col("wq"))
        assert got.join(want, F.col("player_id") == F.col("p")).filter(same).count() == n
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")
