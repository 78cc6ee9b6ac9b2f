"""Row filters that choose the order lines a segmentation counts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmcat.functions.dates import is_valid_key, key_of


@dataclass(frozen=True)
class Run:
    """One run date and the first date key of its input window."""

    run_date: dt.date
    cutoff_key: int

    @property
    def run_key(self) -> int:
        return key_of(self.run_date)


def filter_status(lines: DataFrame, statuses: Sequence[int] = (4,)) -> DataFrame:
    """Keep lines of completed orders; a NULL status never qualifies."""
    return lines.where(F.col("order_status").isin(list(statuses)))


def filter_lookback(lines: DataFrame, cutoff_key: int, run_key: int | None) -> DataFrame:
    """Keep lines with a real date key from ``cutoff_key`` to ``run_key`` inclusive.

    The bounds are literals on the stored column, so they reach the Parquet
    scan as pushed filters; the validity test drops keys that are not days.
    ``run_key=None`` keeps lines dated after the run date.
    """
    cond = F.col("date_id") >= F.lit(cutoff_key)
    if run_key is not None:
        cond = cond & (F.col("date_id") <= F.lit(run_key))
    return lines.where(cond & is_valid_key("date_id"))


def completed_window_lines(lines: DataFrame, run: Run, statuses: Sequence[int] = (4,), exclude_future: bool = True) -> DataFrame:
    """Completed lines inside one run's window, all columns kept, repeats kept."""
    return filter_lookback(filter_status(lines, statuses), run.cutoff_key, run.run_key if exclude_future else None)


def filter_known_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Keep lines whose ``product_item_id`` is a catalogue item.

    A semi join: each line is kept once however often the item is listed, and
    a NULL key never matches.
    """
    known = products.select(F.col("item_id").alias("_known_item")).where(F.col("_known_item").isNotNull())
    return lines.join(known, lines["product_item_id"] == known["_known_item"], "left_semi")
