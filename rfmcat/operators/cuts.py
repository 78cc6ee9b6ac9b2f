"""Per-category band cuts of the three metrics, and attaching them to customers."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmcat.config import SegmentationConfig
from rfmcat.operators.percentiles import approx_cut_lists, exact_percentiles_bounded
from rfmcat.runtime import small_table

METRIC_TYPES = {"recency": "int", "frequency": "bigint", "monetary": "decimal(28,4)"}
COMMON_TYPE = "decimal(28,4)"


def cut_column(metric: str, p: Decimal) -> str:
    """Column name of a cut: recency at 0.02 is ``recency_p02``."""
    return f"{metric}_p{int(Decimal(str(p)) * 100):02d}"


def cut_plan(config: SegmentationConfig) -> dict[str, tuple[Decimal, ...]]:
    """Which metrics are cut at which percentiles under ``config``."""
    plan: dict[str, tuple[Decimal, ...]] = {}
    if config.recency_rule == "quantile":
        plan["recency"] = config.recency_percentiles
    plan["frequency"] = config.frequency_percentiles
    plan["monetary"] = config.monetary_percentiles
    return plan


def cut_columns(config: SegmentationConfig) -> list[str]:
    return [cut_column(m, p) for m, ps in cut_plan(config).items() for p in ps]


def metric_cuts_bounded(
    eligible: DataFrame, keys: Sequence[str], config: SegmentationConfig, method: str | None = None
) -> tuple[DataFrame, int | None]:
    """One row per group of ``keys`` with each cut in its metric's own type,
    and a proven bound on the number of rows (None when unknown).

    ``exact``: all metrics are stacked into one long column and cut in a
    single distributed pass.  ``approx``: one sketch aggregation per group.
    A metric with no non-NULL value in a group gets NULL cuts.  Every
    eligible group has a frequency (a count, never NULL), so every group
    gets a row.
    """
    plan = cut_plan(config)
    method = method or config.percentile_method
    if method == "exact":
        stacked = F.array(
            *[F.struct(F.lit(m).alias("metric"), F.col(m).cast(COMMON_TYPE).alias("value")) for m in plan]
        )
        long = eligible.select(*keys, F.inline(stacked))
        cuts, bound = exact_percentiles_bounded(
            long,
            [*keys, "metric"],
            "value",
            plan,
            by="metric",
            broadcast_rows=config.broadcast_rows,
        )
        wide = cuts.groupBy(*keys).agg(
            *[
                F.max(F.when((F.col("metric") == m) & (F.col("p") == F.lit(Decimal(str(p)))), F.col("cut")))
                .cast(METRIC_TYPES[m])
                .alias(cut_column(m, p))
                for m, ps in plan.items()
                for p in ps
            ]
        )
        return wide.select(*keys, *cut_columns(config)), bound
    if method == "approx":
        lists = approx_cut_lists(eligible, keys, plan, config.approx_accuracy, config.broadcast_rows)
        wide = lists.select(
            *keys,
            *[F.col(m)[i].cast(METRIC_TYPES[m]).alias(cut_column(m, p)) for m, ps in plan.items() for i, p in enumerate(ps)],
        )
        return wide, None
    raise ValueError(f"unknown percentile method {method!r}")


def metric_cuts(eligible: DataFrame, keys: Sequence[str], config: SegmentationConfig, method: str | None = None) -> DataFrame:
    """One row per group of ``keys`` with its cuts (see :func:`metric_cuts_bounded`)."""
    return metric_cuts_bounded(eligible, keys, config, method)[0]


def attach_cuts(
    eligible: DataFrame, cuts: DataFrame, keys: Sequence[str], broadcast_rows: int, bound: int | None = None
) -> DataFrame:
    """Give each customer row its group's cuts (one small row per category).

    With a proven ``bound`` on the cut rows no count is needed; otherwise the
    cuts are cached and counted before they are broadcast.
    """
    if bound is not None and bound <= broadcast_rows:
        small = F.broadcast(cuts)
    else:
        small = small_table(cuts, broadcast_rows)
    return eligible.join(small, list(keys), "inner")
