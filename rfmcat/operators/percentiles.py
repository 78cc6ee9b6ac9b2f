"""Discrete percentiles per group: the value at position ceil(p * n).

``exact_percentiles`` first counts the values of each group in narrow stretches of
the number line, which shows in which stretch the position ceil(p * n) lies.  Only
the values of these stretches are then put in order, by :func:`running_positions`,
which never holds a group in one task.  Positions are computed in exact decimal
arithmetic, so p = 0.07 over 100 values is position 7, and the cut is always one of
the input values, in full precision.

``approx_percentiles`` is the fast path for very large groups: Spark's
mergeable quantile sketch, whose rank error is at most n / accuracy.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rfmcat.operators.positions import UPTO, WEIGHT, running_positions
from rfmcat.runtime import cached_rows, small_table

P_TYPE = "decimal(9,6)"
#: Stretches of values for each factor of e; more make more counts, fewer leave more values to order.
STRETCHES = 50


def _probability_expr(probabilities: Sequence[Decimal] | Mapping[str, Sequence[Decimal]], by: str | None):
    def arr(ps):
        return F.array(*[F.lit(Decimal(str(p))).cast(P_TYPE) for p in ps])

    if isinstance(probabilities, Mapping):
        if by is None:
            raise ValueError("a probability mapping needs the column it is keyed by")
        expr = None
        for key, ps in probabilities.items():
            cond = F.col(by) == F.lit(key)
            expr = F.when(cond, arr(ps)) if expr is None else expr.when(cond, arr(ps))
        return expr
    return arr(probabilities)


def _rank() -> Column:
    """Position ceil(p * n) (at least 1) of columns ``p`` and ``_total``, in decimal arithmetic."""
    return F.greatest(F.ceil(F.col("p") * F.col("_total").cast("decimal(20,0)")).cast("long"), F.lit(1).cast("long"))


def _stretch(value: Column) -> Column:
    """The stretch of numbers that holds ``value``; it never falls while the value rises."""
    number = value.cast("double")
    return F.signum(number) * F.rint(F.log1p(F.abs(number)) * STRETCHES)


def _targets(values: DataFrame, groups: list[str], probabilities, by: str | None) -> DataFrame:
    """One row per group and p: its ``_stretch`` and the ``_rank`` of its cut in there."""
    counts = values.groupBy(*groups, "_stretch").agg(F.count(F.lit(1)).alias("_count"))
    # A group has a few thousand stretches at most, however many values there are.
    whole = Window.partitionBy(*groups)
    upto = F.sum("_count").over(whole.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = counts.select("*", upto.alias("_end"), F.sum("_count").over(whole).alias("_total"))
    ranked = placed.select("*", F.explode(_probability_expr(probabilities, by)).alias("p")).withColumn("_rank", _rank())
    start = F.col("_end") - F.col("_count")
    inside = ranked.where((F.col("_rank") > start) & (F.col("_rank") <= F.col("_end")))
    return inside.select(*[F.col(g).alias(f"_w_{g}") for g in groups], F.col("_stretch").alias("_w__stretch"), "p", (F.col("_rank") - start).alias("_rank"))


def exact_percentiles_bounded(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Sequence[Decimal] | Mapping[str, Sequence[Decimal]],
    by: str | None = None,
    slices: int | None = None,
    broadcast_rows: int = 2_000_000,
) -> tuple[DataFrame, int]:
    """:func:`exact_percentiles` plus a proven upper bound on the number of
    groups in the result, known without counting it."""
    groups = list(group_cols)
    values = df.where(F.col(value_col).isNotNull()).select(*groups, value_col, _stretch(F.col(value_col)).alias("_stretch"))
    wanted, n_wanted = cached_rows(_targets(values, groups, probabilities, by))
    if n_wanted <= broadcast_rows:
        wanted = F.broadcast(wanted)

    parts = [*groups, "_stretch"]
    same = F.lit(True)
    for g in parts:
        same = same & F.col(g).eqNullSafe(F.col(f"_w_{g}"))
    near = values.join(wanted, same, "left_semi")
    counts = near.groupBy(*parts, value_col).agg(F.count(F.lit(1)).alias("_count"))
    positioned, _, _ = running_positions(counts, parts, [value_col], weight_col="_count", slices=slices, broadcast_rows=broadcast_rows)
    at = (F.col("_rank") <= F.col(UPTO)) & (F.col("_rank") > F.col(UPTO) - F.col(WEIGHT))
    cuts = positioned.join(wanted, same & at, "inner").select(*groups, "p", F.col(value_col).alias("cut"))
    return cuts, n_wanted


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Sequence[Decimal] | Mapping[str, Sequence[Decimal]],
    by: str | None = None,
    slices: int | None = None,
    broadcast_rows: int = 2_000_000,
) -> DataFrame:
    """One row per group and p: ``group_cols``, ``p``, ``cut``.

    NULL values are ignored.  Groups with no non-NULL value give no rows, so
    callers left-join to keep them with NULL cuts.  ``probabilities`` is a
    list, or a mapping from the values of column ``by`` (one of the group
    columns) to lists.
    """
    return exact_percentiles_bounded(df, group_cols, value_col, probabilities, by, slices, broadcast_rows)[0]


def approx_cut_lists(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: Mapping[str, Sequence[Decimal]],
    accuracy: int = 10000,
    broadcast_rows: int = 2_000_000,
) -> DataFrame:
    """One row per group with, for each column, the list of its approximate cuts.

    One aggregation holds the sketches of all columns.  Sketches work in
    doubles, which cannot hold every amount, so each result is then mapped back
    to the smallest stored value of the group that rounds to it.  A column
    without values in a group gets NULL cuts.
    """
    groups = list(group_cols)
    sketches = df.groupBy(*groups).agg(
        *[F.percentile_approx(F.col(c).cast("double"), [float(p) for p in ps], accuracy).alias(f"_{c}") for c, ps in columns.items()]
    )
    small = small_table(sketches.select(*[F.col(g).alias(f"_g_{g}") for g in groups], *[f"_{c}" for c in columns]), broadcast_rows)
    same = F.lit(True)
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_g_{g}"))
    return df.join(small, same).groupBy(*groups).agg(
        *[
            F.array(*[F.min(F.when(F.col(c).cast("double") == F.col(f"_{c}")[i], F.col(c))) for i in range(len(ps))]).alias(c)
            for c, ps in columns.items()
        ]
    )


def approx_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Sequence[Decimal],
    accuracy: int = 10000,
) -> DataFrame:
    """One row per group and p with an approximate cut: an input value whose
    rank is within n / accuracy of the exact one."""
    cuts = approx_cut_lists(df.where(F.col(value_col).isNotNull()), group_cols, {value_col: probabilities}, accuracy)
    pairs = F.arrays_zip(
        F.array(*[F.lit(Decimal(str(p))).cast(P_TYPE) for p in probabilities]).alias("p"),
        F.col(value_col).alias("cut"),
    )
    return cuts.select(*group_cols, F.inline(pairs))


def discrete_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    ps: Sequence[Decimal],
    method: str = "exact",
    accuracy: int = 10000,
) -> DataFrame:
    """Discrete percentiles of ``column`` per group of ``keys``: one row per
    group and p with its ``cut``; ``method`` is "exact" or "approx"."""
    if method == "exact":
        return exact_percentiles(df, keys, column, ps)
    if method == "approx":
        return approx_percentiles(df, keys, column, ps, accuracy)
    raise ValueError(f"unknown percentile method {method!r}")
