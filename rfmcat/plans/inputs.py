"""Loading one data set's inputs and settling its run date and window."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmcat.config import ALL_LEVELS, SegmentationConfig
from rfmcat.operators.bridge import product_bridge
from rfmcat.operators.lines import Run
from rfmcat.operators.scoring import Scores
from rfmcat.plans.segmentation import resolve_run, resolve_runs
from rfmcat.runtime import materialize
from rfmcat.sources.tables import TableSet, calendar_today


def todays_run(calendar: DataFrame, lookback_days: int = 750) -> Run:
    """The run of the calendar's day 0, with the key of day lag ``lookback_days``
    as cutoff; both rows are read in one small scan and must be unique."""
    rows = (
        calendar.where(F.col("day_lag").isin(0, lookback_days))
        .select("day_lag", "calendar_date", "date_id")
        .limit(4)
        .collect()
    )
    today = [r for r in rows if r.day_lag == 0]
    cutoff = [r for r in rows if r.day_lag == lookback_days]
    if len(today) != 1:
        raise ValueError(f"the calendar must have exactly one day with lag 0, found {len(today)}")
    if len(cutoff) != 1:
        raise ValueError(f"the calendar must have exactly one row with day lag {lookback_days}, found {len(cutoff)}")
    return Run(today[0].calendar_date, int(cutoff[0].date_id))


@dataclass
class Inputs:
    """The tables of one data set, and the runs scored from them.

    The run date defaults to the calendar's day 0 (the data set's "today"), and
    its window's cutoff comes from the calendar, which is read only when a run
    is asked for.
    """

    spark: SparkSession
    tables: TableSet
    lookback_days: int = 750
    as_of: dt.date | None = None
    _bridges: dict = field(default_factory=dict)

    @classmethod
    def load(cls, spark: SparkSession, root: str, as_of: dt.date | None = None, lookback_days: int = 750) -> Inputs:
        return cls(spark, TableSet(spark, root), lookback_days, as_of)

    @cached_property
    def run(self) -> Run:
        if self.as_of is not None:
            return self.run_for(self.as_of)
        return todays_run(self.tables.calendar_dim, self.lookback_days)

    def run_of(self, config: SegmentationConfig) -> Run:
        """This data set's run with the window that ``config`` asks for."""
        if config.lookback_days == self.lookback_days:
            return self.run
        return self.run_for(self.as_of or self.today, config.lookback_days)

    @property
    def today(self) -> dt.date:
        return calendar_today(self.tables.calendar_dim)

    def run_for(self, as_of: dt.date, lookback_days: int | None = None) -> Run:
        return resolve_run(self.tables.calendar_dim, as_of, lookback_days or self.lookback_days)

    def runs_for(self, dates: Sequence[dt.date]) -> list[Run]:
        return resolve_runs(self.tables.calendar_dim, dates, self.lookback_days)

    @property
    def lines(self) -> DataFrame:
        return self.tables.order_lines

    @property
    def products(self) -> DataFrame:
        return self.tables.product_dim

    @property
    def scores(self) -> Scores:
        t = self.tables
        return Scores(t.recency_scores, t.frequency_scores, t.monetary_scores)

    def bridge(self, config: SegmentationConfig) -> DataFrame:
        """The item-to-category bridge of all levels, written once and reused."""
        if "all" not in self._bridges:
            self._bridges["all"] = materialize(product_bridge(self.products, ALL_LEVELS))
        return self._bridges["all"]
