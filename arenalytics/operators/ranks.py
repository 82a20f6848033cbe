"""Ranking over a whole table without a single-partition window.

``rank() OVER (ORDER BY score)`` with no PARTITION BY moves every row into
one task.  The helpers here compute the same numbers with distributed steps:

1. count rows per distinct ordering value (map-side combined, so a value
   shared by a large share of the rows collapses to one row early);
2. range-partition the distinct values, and take exclusive running sums
   inside each range partition plus per-partition offsets (a table with
   one row per range partition and group);
3. join the result back on the ordering value.

Range borders come from a random sample, so two evaluations of the same
range split can cut the rows differently.  The split rows are therefore
written once to the shared folder (``session.materialize``) with their
partition number, and both the running sums and the per-partition totals
read that one table.

``rank = rows strictly ahead + 1`` and ``dense_rank = distinct values ahead
+ 1``, which are exactly SQL's RANK and DENSE_RANK.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arenalytics.operators.joins import null_safe_join
from arenalytics.session import materialize

Order = Sequence[tuple[str, bool]]  # (column, ascending)


def _sort_exprs(order: Order) -> list[Column]:
    return [F.col(c).asc_nulls_first() if asc else F.col(c).desc_nulls_last() for c, asc in order]


def exclusive_prefix_sums(
    df: DataFrame,
    order: Order,
    value_cols: Sequence[str],
    groups: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Add, per row, the sum of each value column over rows strictly ahead
    of it in ``order`` within its group (``_before_<v>``) and the group total
    (``_total_<v>``).

    Rows must be unique on ``groups + order`` columns.  Work is spread over
    ``partitions`` range partitions; only a table of one row per range
    partition and group is ever ordered as a whole.  The split is written
    once, so every row keeps the partition it was counted in.
    """
    groups = list(groups)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(g).asc_nulls_first() for g in groups] + _sort_exprs(order)
    ranged = materialize(df.repartitionByRange(n, *sort).withColumn("_pid", F.spark_partition_id()))

    local_w = Window.partitionBy("_pid", *groups).orderBy(*_sort_exprs(order)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = ranged.select(
        "*", *[F.coalesce(F.sum(v).over(local_w), F.lit(0)).alias(f"_local_{v}") for v in value_cols]
    )

    totals = ranged.groupBy("_pid", *groups).agg(*[F.sum(v).alias(f"_part_{v}") for v in value_cols])
    ahead_w = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    whole_w = Window.partitionBy(*groups)
    offsets = totals.select(
        "_pid",
        *groups,
        *[F.coalesce(F.sum(f"_part_{v}").over(ahead_w), F.lit(0)).alias(f"_offset_{v}") for v in value_cols],
        *[F.sum(f"_part_{v}").over(whole_w).alias(f"_total_{v}") for v in value_cols],
    )
    joined = null_safe_join(local, offsets, ["_pid", *groups])
    return joined.select(
        *df.columns,
        *[(F.col(f"_local_{v}") + F.col(f"_offset_{v}")).alias(f"_before_{v}") for v in value_cols],
        *[F.col(f"_total_{v}") for v in value_cols],
    )


def add_ranks(
    df: DataFrame,
    order: Order,
    groups: Sequence[str] = (),
    rank_col: str | None = "rank",
    dense_col: str | None = None,
    count_col: str | None = None,
    stage_input: bool = True,
) -> DataFrame:
    """Add SQL RANK / DENSE_RANK over ``order`` within ``groups``.

    The input is read twice (counts, then the join back), so it is written
    once first.  ``count_col`` receives the number of rows in the group, for percent
    ranks.  Ordering columns should be non-NULL; groups may hold NULL, which
    forms its own group.  ``stage_input=False`` skips writing the input
    first, for inputs that are already cheap to re-read (written tables).
    """
    if stage_input:
        df = materialize(df)
    keys = list(groups) + [c for c, _ in order]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).withColumn("_one", F.lit(1))
    pref = exclusive_prefix_sums(counts, order, ["_n", "_one"], groups)
    cols = list(keys)
    if rank_col:
        cols.append((F.col("_before__n") + 1).cast("int").alias(rank_col))
    if dense_col:
        cols.append((F.col("_before__one") + 1).cast("int").alias(dense_col))
    if count_col:
        cols.append(F.col("_total__n").alias(count_col))
    ranked = pref.select(*cols)
    return null_safe_join(df, ranked, keys)


def add_row_numbers(
    df: DataFrame, order: Order, row_col: str = "row_number", count_col: str | None = None
) -> DataFrame:
    """Add a global ROW_NUMBER over ``order``, which must be unique per row."""
    pref = exclusive_prefix_sums(df.withColumn("_one", F.lit(1)), order, ["_one"])
    cols = [c for c in df.columns] + [(F.col("_before__one") + 1).alias(row_col)]
    if count_col:
        cols.append(F.col("_total__one").alias(count_col))
    return pref.select(*cols)


def ntile_of(row_number: Column, total: Column, buckets: int) -> Column:
    """NTILE(buckets) from a 1-based row number and the row count.

    Groups differ in size by at most one row, larger groups first.
    """
    q = F.floor(total / buckets)
    r = total - q * buckets
    big = r * (q + 1)
    return (
        F.when(row_number <= big, F.floor((row_number - 1) / (q + 1)) + 1)
        .otherwise(r + F.floor((row_number - 1 - big) / F.greatest(q, F.lit(1))) + 1)
        .cast("int")
    )
