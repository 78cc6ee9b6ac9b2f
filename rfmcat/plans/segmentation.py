"""The segmentation plan: lines -> metrics -> cuts -> bands -> scores -> history.

One plan serves both jobs.  The grouping key is ``(type_id, category_id,
customer_id)``, with ``run_date`` in front when several run dates are scored
together (replays and backfills score every date in the same jobs).  Flat and
hierarchical runs differ only in their :class:`SegmentationConfig`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmcat.config import FLAT, HIERARCHY, SegmentationConfig
from rfmcat.functions.dates import date_to_key, key_of
from rfmcat.operators.bridge import attach_categories, product_bridge
from rfmcat.operators.customers import per_customer
from rfmcat.operators.cuts import attach_cuts, metric_cuts_bounded
from rfmcat.operators.history import attach_previous, previous_labels
from rfmcat.operators.lines import Run, filter_known_products, filter_lookback, filter_status
from rfmcat.operators.metrics import day_totals, filter_eligible, group_metrics
from rfmcat.operators.run_dates import metrics_of_runs
from rfmcat.operators.scoring import Scores, attach_scores, band_metrics
from rfmcat.runtime import materialize
from rfmcat.sources.tables import default_scores

METRICS = ["recency", "frequency", "monetary"]
BANDS = ["recency_band", "frequency_band", "monetary_band"]


def lookback_cutoff(calendar: DataFrame, days: int = 750, as_of: dt.date | None = None) -> int:
    """The first date key of a ``days``-day window, from the calendar.

    Without ``as_of`` the window ends on the calendar's own day 0 and the
    cutoff is the key of the row with day lag ``days``.  With ``as_of`` the
    window ends on that day: the cutoff has a lag ``days`` larger than the
    lag of ``as_of``.  Exactly one matching row is required; a missing or
    ambiguous calendar entry raises before anything is computed or written.
    """
    lag = F.lit(days)
    if as_of is not None:
        base = calendar.where(F.col("calendar_date") == F.lit(as_of)).select("day_lag").limit(2).collect()
        if len(base) != 1:
            raise ValueError(f"the calendar must list {as_of} exactly once, found {len(base)}")
        lag = F.lit(days + base[0][0])
    rows = calendar.where(F.col("day_lag") == lag).select("date_id").limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"the calendar must have exactly one row with day lag {days}, found {len(rows)}")
    return int(rows[0][0])


def resolve_run(calendar: DataFrame | None, as_of: dt.date, days: int = 750) -> Run:
    """The run of ``as_of``: cutoff from the calendar, or ``as_of - days`` without one."""
    if calendar is None:
        return Run(as_of, key_of(as_of - dt.timedelta(days=days)))
    return Run(as_of, lookback_cutoff(calendar, days, as_of))


def resolve_runs(calendar: DataFrame, dates: Sequence[dt.date], days: int = 750) -> list[Run]:
    """The runs of several dates, from two reads of the calendar however many there are.

    Raises as :func:`lookback_cutoff` does if a date or its cutoff is missing or repeated.
    """
    lags: dict[dt.date, list[int]] = {}
    for date, lag in calendar.where(F.col("calendar_date").isin(list(dates))).select("calendar_date", "day_lag").collect():
        lags.setdefault(date, []).append(lag)
    for date in dates:
        if len(lags.get(date, [])) != 1 or lags[date][0] is None:
            raise ValueError(f"the calendar must list {date} exactly once, with its day lag")
    keys: dict[int, list[int]] = {}
    for lag, key in calendar.where(F.col("day_lag").isin([lags[d][0] + days for d in dates])).select("day_lag", "date_id").collect():
        keys.setdefault(lag, []).append(key)
    for date in dates:
        if len(keys.get(lags[date][0] + days, [])) != 1:
            raise ValueError(f"the calendar must have exactly one row {days} days before {date}")
    return [Run(d, int(keys[lags[d][0] + days][0])) for d in dates]


def group_keys(runs: Sequence[Run]) -> list[str]:
    """Cut groups: per level and category, and per run date when there are several."""
    return ["run_date", "type_id", "category_id"] if len(runs) > 1 else ["type_id", "category_id"]


def segmentation_lines(lines: DataFrame, products: DataFrame, config: SegmentationConfig) -> DataFrame:
    """Completed lines, restricted to known catalogue keys when required."""
    kept = filter_status(lines, config.statuses)
    if config.require_known_product:
        kept = filter_known_products(kept, products)
    return kept


def counted_lines(lines: DataFrame, runs: Sequence[Run], config: SegmentationConfig, *extra: Column) -> DataFrame:
    """The lines that any of ``runs`` counts, with ``extra`` columns."""
    first = min(r.cutoff_key for r in runs)
    last = max(r.run_key for r in runs) if config.exclude_future else None
    return filter_lookback(lines, first, last).select("customer_id", "order_id", "item_id", "date_id", "nmv", *extra)


def category_lines(
    lines: DataFrame, bridge: DataFrame, runs: Sequence[Run], config: SegmentationConfig, *extra: Column
) -> DataFrame:
    """The lines that any of ``runs`` counts, once per category of the line's item,
    with ``extra`` columns."""
    return attach_categories(counted_lines(lines, runs, config, *extra), bridge, config.broadcast_rows, config.type_ids)


def category_days(lines: DataFrame, bridge: DataFrame, runs: Sequence[Run], config: SegmentationConfig) -> DataFrame:
    """Day totals of the lines that any of ``runs`` counts, per category of the line's item."""
    return totals_per_day(counted_lines(lines, runs, config), bridge, config)


def totals_per_day(lines: DataFrame, bridge: DataFrame, config: SegmentationConfig) -> DataFrame:
    """Day totals of all ``lines``, which are exchanged before they are repeated per category."""
    return per_customer(lines, lambda rows: day_totals(attach_categories(rows, bridge, config.broadcast_rows, config.type_ids)))


def run_metrics(days: DataFrame, run: Run, config: SegmentationConfig) -> DataFrame:
    """Metrics of one run from day totals."""
    kept = filter_lookback(days, run.cutoff_key, run.run_key if config.exclude_future else None)
    return per_customer(kept, lambda rows: group_metrics(rows, ["type_id", "category_id"], run.run_date))


def customer_metrics(
    lines: DataFrame, bridge: DataFrame, runs: Sequence[Run], config: SegmentationConfig, known: Column | None = None
) -> DataFrame:
    """Recency, frequency and monetary per (run, level, category, customer).

    Several runs, given in date order, share one pass over the lines.  With
    ``known``, a date key, a line counts from that day on only.
    """
    extra = [] if known is None else [known.alias("known_key")]

    def metrics(kept: DataFrame) -> DataFrame:
        tagged = attach_categories(kept, bridge, config.broadcast_rows, config.type_ids)
        if len(runs) > 1 or extra:
            return metrics_of_runs(tagged, runs, config.exclude_future, "known_key" if extra else None)
        return group_metrics(tagged, group_keys(runs), runs[0].run_date)

    return per_customer(counted_lines(lines, runs, config, *extra), metrics)


def score_metrics(metrics: DataFrame, scores: Scores, runs: Sequence[Run], config: SegmentationConfig) -> DataFrame:
    """Eligible customers with their bands and segment code.

    The eligible rows feed both the cuts and the banding, so they are written
    once to the shared checkpoint folder and both branches read that copy.  Of
    several runs each can be read alone.
    """
    keys = group_keys(runs)
    several = len(runs) > 1
    eligible = materialize(filter_eligible(metrics, config.min_orders, config.max_recency), by="run_date" if several else None)
    cuts, bound = metric_cuts_bounded(eligible, keys, config)
    if several:
        cuts = materialize(cuts)
    banded = band_metrics(attach_cuts(eligible, cuts, keys, config.broadcast_rows, bound), config)
    scored = attach_scores(banded, scores.recency, scores.frequency, scores.monetary, config.broadcast_rows)
    return scored.select("run_date", "type_id", "category_id", "customer_id", *METRICS, *BANDS, "segment_code")


def scored_segments(
    lines: DataFrame,
    products: DataFrame,
    scores: Scores,
    runs: Sequence[Run],
    config: SegmentationConfig,
    bridge: DataFrame | None = None,
    known: Column | None = None,
) -> DataFrame:
    """Scored segments of every run in ``runs``, without history; ``known`` as in
    :func:`customer_metrics`."""
    if bridge is None:
        bridge = materialize(product_bridge(products, config.levels))
    metrics = customer_metrics(segmentation_lines(lines, products, config), bridge, runs, config, known)
    return score_metrics(metrics, scores, runs, config)


def with_history(scored: DataFrame, previous: DataFrame | None, config: SegmentationConfig) -> DataFrame:
    """Attach the previous run's labels (all NULL when there is no previous run)."""
    if previous is None:
        out = scored.withColumn("prev_segment_code", F.lit(None).cast("int"))
        if config.history_bands:
            for b in BANDS:
                out = out.withColumn(f"prev_{b}", F.lit(None).cast("int"))
        return out
    return attach_previous(scored, previous_labels(previous, config.history_bands), config.history_bands)


def project_snapshot(scored_with_history: DataFrame, config: SegmentationConfig) -> DataFrame:
    """Shape rows as the stored snapshot: the flat layout has no type_id."""
    cols = [date_to_key(F.col("run_date")).alias("date_id")]
    if not config.flat:
        cols.append(F.col("type_id"))
    cols += ["category_id", "customer_id", *METRICS, *BANDS, "segment_code", "prev_segment_code"]
    if config.history_bands:
        cols += [f"prev_{b}" for b in BANDS]
    return scored_with_history.select(*cols)


def segment_rows(scored: DataFrame, config: SegmentationConfig) -> DataFrame:
    """Scored rows without history: flat rows drop type_id and run_date."""
    cols = [] if config.flat else ["type_id"]
    return scored.select(*cols, "category_id", "customer_id", *METRICS, *BANDS, "segment_code")


def _run_job(sales, products, as_of, previous, scores, calendar, config, bridge):
    run = as_of if isinstance(as_of, Run) else resolve_run(calendar, as_of, config.lookback_days)
    if scores is None:
        spark = sales.sparkSession
        scores = Scores(default_scores(spark, "recency"), default_scores(spark, "frequency"), default_scores(spark, "monetary"))
    scored = scored_segments(sales, products, scores, [run], config, bridge)
    return project_snapshot(with_history(scored, previous, config), config)


def rfm_flat(sales, products, as_of, previous=None, scores=None, calendar=None, config=FLAT, bridge=None) -> DataFrame:
    """The flat job for one run date: top-level segments with the previous code.

    ``as_of`` is the run date (or a resolved :class:`Run`); the window's
    cutoff comes from ``calendar`` when given, else ``as_of`` minus the
    lookback.  ``scores`` defaults to the standard band scores.
    """
    return _run_job(sales, products, as_of, previous, scores, calendar, config, bridge)


def rfm_hierarchy(sales, products, as_of, previous=None, scores=None, calendar=None, config=HIERARCHY, bridge=None) -> DataFrame:
    """The hierarchical job for one run date: all three levels, previous code and bands."""
    return _run_job(sales, products, as_of, previous, scores, calendar, config, bridge)
