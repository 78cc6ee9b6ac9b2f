"""Running positions over a total order without putting a group in one task.

A window ordered over a whole group (or over the whole table) runs in a
single task.  Here the rows are range-partitioned on (group, order) instead,
so each task holds a contiguous slice of about the same size.  Each slice
sums its rows per group, a tiny table turns those sums into offsets, and a
window inside each slice adds the running count.  The slices are written to
the shared checkpoint folder first, which fixes every row's slice number even
if an executor is lost and tasks run again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rfmcat.runtime import cached_rows, default_parallelism, materialize

SLICE = "_slice"
WEIGHT = "_weight"
UPTO = "_upto"


def running_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    weight_col: str | None = None,
    slices: int | None = None,
    broadcast_rows: int = 2_000_000,
) -> tuple[DataFrame, DataFrame, int]:
    """Add ``_upto``: the summed weight of the rows of the same group that come
    at or before each row in ``order_cols`` order (ascending, NULLs first).

    With no weight every row weighs 1, so ``_upto`` is the row number.  The
    order must be total inside a group for row numbers to be unique.

    Returns ``(rows, totals, bound)``; ``totals`` has one row per group with
    its total weight in ``_total``, and ``bound`` is a proven upper bound on
    the number of groups (the number of (slice, group) pairs).
    """
    spark = df.sparkSession
    groups = list(group_cols)
    if not groups:
        df = df.withColumn("_all", F.lit(0))
        groups = ["_all"]
    weight = F.col(weight_col).cast("long") if weight_col else F.lit(1).cast("long")
    n = slices or default_parallelism(spark)
    ordered = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    sliced = (
        df.withColumn(WEIGHT, weight)
        .repartitionByRange(n, *[F.col(g) for g in groups], *ordered)
        .withColumn(SLICE, F.spark_partition_id())
    )
    sliced = materialize(sliced)

    slice_sums = sliced.groupBy(SLICE, *groups).agg(F.sum(WEIGHT).alias("_slice_weight"))
    earlier = Window.partitionBy(*groups).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets, n_offsets = cached_rows(
        slice_sums.withColumn("_offset", F.coalesce(F.sum("_slice_weight").over(earlier), F.lit(0).cast("long")))
    )
    totals = offsets.groupBy(*groups).agg((F.max(F.col("_offset") + F.col("_slice_weight"))).alias("_total"))
    small = offsets.select(F.col(SLICE).alias("_o_slice"), *[F.col(g).alias(f"_o_{g}") for g in groups], "_offset")
    if n_offsets <= broadcast_rows:
        small = F.broadcast(small)

    inside = Window.partitionBy(SLICE, *groups).orderBy(*ordered).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cond = F.col(SLICE) == F.col("_o_slice")
    for g in groups:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_o_{g}"))
    joined = sliced.join(small, cond, "inner").drop("_o_slice", *[f"_o_{g}" for g in groups])
    rows = joined.withColumn(UPTO, F.col("_offset") + F.sum(WEIGHT).over(inside))
    rows = rows.drop("_offset")
    if not group_cols:
        rows = rows.drop("_all")
        totals = totals.drop("_all")
    return rows, totals, n_offsets


def number_rows(df: DataFrame, order_cols: Sequence[Column | str], name: str = "row_num", slices: int | None = None) -> DataFrame:
    """Number all rows 1..N in ``order_cols`` order, without a single-task window.

    Numbers are consecutive and unique when the order is total.
    """
    rows, _, _ = running_positions(df, [], order_cols, slices=slices)
    return rows.withColumn(name, F.col(UPTO)).drop(UPTO, WEIGHT, SLICE)
