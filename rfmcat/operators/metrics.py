"""Recency, frequency and monetary value per customer and category."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmcat.functions.dates import days_between, key_to_date


def group_metrics(tagged: DataFrame, keys: Sequence[str], run_date: dt.date | None = None) -> DataFrame:
    """One row per ``keys`` + customer_id (a NULL customer is one group).

    Recency counts days to the ``run_date`` column, or to ``run_date`` when
    one date is given; the result then gets that date as a constant column,
    which keeps the output partitioned on the keys alone.

    recency   days from the latest line's date to ``run_date``
    frequency distinct non-NULL orders (lines of one order count once)
    monetary  sum of non-NULL line values, NULL when there are none

    Only the maximum key is converted to a date.  The distinct count is
    planned as two partial aggregations, so a customer with a large share of
    the lines is spread over tasks by order first and combined map-side.
    """
    agg = tagged.groupBy(*keys, "customer_id").agg(
        F.max("date_id").alias("_last_key"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum("nmv").alias("monetary"),
    )
    run = F.col("run_date") if run_date is None else F.lit(run_date)
    extra = [] if run_date is None else [F.lit(run_date).alias("run_date")]
    return agg.select(
        *keys,
        *extra,
        "customer_id",
        days_between(key_to_date("_last_key"), run).cast("int").alias("recency"),
        F.col("frequency").cast("long").alias("frequency"),
        F.col("monetary").cast("decimal(28,4)").alias("monetary"),
    )


def day_totals(tagged: DataFrame) -> DataFrame:
    """Spend per category, customer, order and day.

    Metrics of any window can be taken from these rows as from the lines
    themselves, so lines that several runs or batches share are summed once.
    """
    return tagged.groupBy("type_id", "category_id", "customer_id", "order_id", "date_id").agg(
        F.sum("nmv").cast("decimal(28,4)").alias("nmv")
    )


def filter_eligible(metrics: DataFrame, min_orders: int = 2, max_recency: int = 369) -> DataFrame:
    """Repeat customers who are still active: frequency >= min_orders and
    recency <= max_recency, judged per row."""
    return metrics.where((F.col("frequency") >= min_orders) & (F.col("recency") <= max_recency))


def recency(sales: DataFrame, keys: Sequence[str], as_of: dt.date) -> DataFrame:
    """Days from each group's latest line to ``as_of``."""
    return sales.groupBy(*keys).agg(
        days_between(key_to_date(F.max("date_id")), F.lit(as_of)).cast("int").alias("recency")
    )


def frequency(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct non-NULL orders per group (lines of one order count once)."""
    return sales.groupBy(*keys).agg(F.count_distinct("order_id").cast("long").alias("frequency"))


def monetary(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summed non-NULL line value per group, NULL when there is none."""
    return sales.groupBy(*keys).agg(F.sum("nmv").cast("decimal(28,4)").alias("monetary"))


def category_metrics(sales: DataFrame, bridge: DataFrame, as_of: dt.date, type_ids: Sequence[int] = (1,)) -> DataFrame:
    """All three metrics per (type_id, category_id, customer_id) in one
    aggregation, for lines already limited to the run's window."""
    tagged = sales.join(bridge.where(F.col("type_id").isin(list(type_ids))), "item_id", "inner")
    return group_metrics(tagged, ["type_id", "category_id"], as_of)


def hierarchy_metrics(sales: DataFrame, bridge: DataFrame, as_of: dt.date) -> DataFrame:
    """The three metrics at every level of the bridge, each straight from the lines."""
    return category_metrics(sales, bridge, as_of, (1, 2, 3))
