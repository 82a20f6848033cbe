"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; keeps left's key columns.

    No broadcast hint: adaptive execution switches to a broadcast join at run
    time when the right side turns out small, and keeps the shuffle join
    otherwise.
    """
    extra = [c for c in right.columns if c not in keys]
    renamed = right.select(*[F.col(k).alias(f"_jk{i}") for i, k in enumerate(keys)], *extra)
    cond = None
    for i, k in enumerate(keys):
        c = F.col(k).eqNullSafe(F.col(f"_jk{i}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_jk{i}" for i in range(len(keys))])


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a single-row aggregate to every row.

    ``one_row`` must be a global aggregate (exactly one row), which is why
    broadcasting it is safe at any scale; the join key is a constant.
    """
    return (
        df.withColumn("_scalar_key", F.lit(1))
        .join(F.broadcast(one_row.withColumn("_scalar_key", F.lit(1))), "_scalar_key")
        .drop("_scalar_key")
    )
