"""Bringing each customer's lines together once, before they are summed in several ways.

Metrics group lines by category, customer and order.  Lines that already lie together
by customer need no further exchange for any of these steps, and are exchanged before
they are repeated per category level.  A customer with a large share of the lines
would fill one task, so such customers stay apart and are exchanged step by step.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A customer with more than this share of the lines is too large for one task.
LARGE_SHARE = 1 / 2000
#: Lines that one task brings together, so that its memory does not grow with the table.
LINES_A_TASK = 150_000


class Spread(NamedTuple):
    """How lines are dealt to tasks: the ``large`` customers, and the ``tasks`` for all others."""

    large: list[int]
    tasks: int


def spread_of(lines: DataFrame) -> Spread:
    """Large customers have more than ``LARGE_SHARE`` of ``lines``; there are fewer than 1 / ``LARGE_SHARE``."""
    counts = lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("lines"))
    counts = counts.cache()
    try:
        total = counts.agg(F.sum("lines")).first()[0] or 0
        large = [r[0] for r in counts.where(F.col("lines") > total * LARGE_SHARE).select("customer_id").collect()]
    finally:
        counts.unpersist()
    return Spread(large, max(lines.sparkSession.sparkContext.defaultParallelism, math.ceil(total / LINES_A_TASK)))


def large_customers(lines: DataFrame) -> list[int]:
    """Customers whose lines would fill one task."""
    return spread_of(lines).large


def per_customer(lines: DataFrame, metrics: Callable[[DataFrame], DataFrame], spread: Spread | None = None) -> DataFrame:
    """``metrics(lines)``, for metrics that never mix the lines of two customers.

    ``spread`` is that of ``lines`` if it is known.  The NULL customer is one group
    and counts as a large one.
    """
    spread = spread or spread_of(lines)
    large = F.col("customer_id").isNull() | F.col("customer_id").isin(spread.large)
    return metrics(lines.where(~large).repartition(spread.tasks, "customer_id")).unionByName(metrics(lines.where(large)))
