"""Customer metrics of many run dates from one pass over the lines.

Windows only move forward, so the runs that count a line follow one another: the
line enters at one run and leaves at a later one, or never.  Lines are summed per
order and stay, each stay becomes a change where it starts and one where it ends,
and adding up a customer's changes in date order gives the metrics of every run.
No line is copied once per run.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rfmcat.functions.dates import days_between, key_to_date
from rfmcat.operators.lines import Run

_GROUP = ["type_id", "category_id", "customer_id"]


def _enters(day: Column, runs: Sequence[Run]) -> Column:
    """Position of the first run on or after ``day``; the number of runs if there is none."""
    first = F.when(day <= runs[0].run_key, 0)
    for i, run in enumerate(runs[1:], 1):
        first = first.when(day <= run.run_key, i)
    return first.otherwise(len(runs))


def _leaves(day: Column, runs: Sequence[Run]) -> Column:
    """Position of the first run whose window starts after ``day``; the number of runs if there is none."""
    last = F.when(day >= runs[-1].cutoff_key, len(runs))
    for i in reversed(range(1, len(runs))):
        last = last.when(day >= runs[i - 1].cutoff_key, i)
    return last.otherwise(0)


def _stays(tagged: DataFrame, runs: Sequence[Run], since: Column | None) -> DataFrame:
    """Lines summed per customer, category, order and the runs that count them.

    ``counted_to`` is where the earlier stays of the same order end, so that an
    order with lines of several days counts once in each run.
    """
    enters = F.lit(0) if since is None else _enters(since, runs)
    placed = tagged.select(*_GROUP, "order_id", "date_id", "nmv", enters.alias("enters"), _leaves(F.col("date_id"), runs).alias("leaves"))
    stays = (
        placed.where("enters < leaves")
        .groupBy(*_GROUP, "order_id", "enters", "leaves")
        .agg(F.sum("nmv").cast("decimal(28,4)").alias("nmv"), F.count("nmv").alias("valued"), F.max("date_id").alias("last_key"))
    )
    earlier = Window.partitionBy(*_GROUP, "order_id").orderBy("enters", "leaves").rowsBetween(Window.unboundedPreceding, -1)
    return stays.withColumn("counted_to", F.max("leaves").over(earlier))


def _changes(stays: DataFrame, n_runs: int) -> DataFrame:
    """What each customer and category gains and loses at each run."""
    starts = F.greatest("enters", "counted_to")
    order = (F.col("order_id").isNotNull() & (starts < F.col("leaves"))).cast("long")
    late = starts > F.col("enters")
    nmv = F.coalesce("nmv", F.lit(0).cast("decimal(28,4)"))

    def change(at: Column, lines: int, orders: Column, last_key: Column) -> Column:
        return F.struct(
            at.alias("at"),
            F.lit(lines).alias("stays"),
            orders.alias("orders"),
            (nmv * lines).cast("decimal(28,4)").alias("nmv"),
            (F.col("valued") * lines).alias("valued"),
            last_key.alias("last_key"),
        )

    no_key = F.lit(None).cast("int")
    changes = F.array(
        change(F.col("enters"), 1, F.when(late, F.lit(0)).otherwise(order), F.col("last_key")),
        change(F.when(late, starts), 0, order, no_key),
        change(F.col("leaves"), -1, -order, no_key),
    )
    return (
        stays.select(*_GROUP, F.inline(changes))
        .where(F.col("at") < n_runs)
        .groupBy(*_GROUP, "at")
        .agg(*[F.sum(c).alias(c) for c in ("stays", "orders", "nmv", "valued")], F.max("last_key").alias("last_key"))
    )


def metrics_of_runs(tagged: DataFrame, runs: Sequence[Run], exclude_future: bool = True, known_key: str | None = None) -> DataFrame:
    """Recency, frequency and monetary per run date, category and customer.

    ``tagged`` holds lines with valid date keys and their categories; the result
    equals the metrics of each run's own window, one run after the other.  With
    ``known_key``, a column of date keys, a line counts from that day on only, and
    never if the key is NULL.  ``runs`` must be in date order, and no window may
    start before the one of the run before.
    """
    runs = list(runs)
    if not runs or any(a.run_key >= b.run_key or a.cutoff_key > b.cutoff_key for a, b in pairwise(runs)):
        raise ValueError("runs must follow one another in date order, with windows that only move forward")
    since = F.col("date_id") if exclude_future else None
    if known_key is not None:
        tagged = tagged.where(F.col(known_key).isNotNull())
        since = F.greatest(known_key, "date_id") if exclude_future else F.col(known_key)
    changes = _changes(_stays(tagged, runs, since), len(runs))

    # A customer has at most one change per run here, however many lines there were.
    in_order = Window.partitionBy(*_GROUP).orderBy("at")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = changes.select(
        *_GROUP,
        "at",
        F.lead("at", 1, len(runs)).over(in_order).alias("until"),
        F.max("last_key").over(so_far).alias("last_key"),
        *[F.sum(c).over(so_far).alias(c) for c in ("stays", "orders", "nmv", "valued")],
    )
    dates = F.array(*[F.lit(r.run_date) for r in runs])
    each_run = state.where("stays > 0").withColumn("run_date", F.explode(F.slice(dates, F.col("at") + 1, F.col("until") - F.col("at"))))
    return each_run.select(
        "run_date",
        *_GROUP,
        days_between(key_to_date("last_key"), F.col("run_date")).cast("int").alias("recency"),
        F.col("orders").cast("long").alias("frequency"),
        F.when(F.col("valued") > 0, F.col("nmv")).cast("decimal(28,4)").alias("monetary"),
    )
