"""Jobs that write snapshots: the daily runs, re-runs, replays and backfills.

A run resolves its window from the calendar first (and fails there, before
any write, if the calendar is ambiguous), scores the segments, attaches the
newest complete snapshot dated before the run, and writes the result as the
run date's snapshot in a :class:`SnapshotStore`.  What is returned is the
snapshot read back from storage.

Replays score all their run dates in one pass over the lines, then write one
snapshot after the other, each taking the stored snapshot before it as its history.
Days already complete in the store are skipped, so a stopped replay resumes where
it stopped.
"""

from __future__ import annotations

import calendar as pycal
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rfmcat.config import FLAT, HIERARCHY, SegmentationConfig
from rfmcat.functions.dates import date_to_key
from rfmcat.operators.bridge import attach_categories
from rfmcat.operators.customers import per_customer, spread_of
from rfmcat.operators.lines import Run
from rfmcat.operators.run_dates import metrics_of_runs
from rfmcat.plans import segmentation as seg
from rfmcat.plans.inputs import Inputs, todays_run
from rfmcat.runtime import materialize, new_workspace
from rfmcat.schemas import snapshot_schema
from rfmcat.sources.snapshots import SnapshotStore


#: Runs whose marks fit one number.
_RUNS_A_WORD = 62


def snapshot_store(spark: SparkSession, root: str, config: SegmentationConfig) -> SnapshotStore:
    return SnapshotStore(spark, root, snapshot_schema(config.flat))


def import_snapshots(store: SnapshotStore, table: DataFrame) -> list[int]:
    """Store the rows of an existing snapshot table, one snapshot per date it holds."""
    dates = sorted(r[0] for r in table.select("date_id").distinct().collect() if r[0] is not None)
    for d in dates:
        store.write(table.where(F.col("date_id") == d), d)
    return dates


def _previous(store: SnapshotStore, run_key: int) -> DataFrame | None:
    key = store.latest_before(run_key)
    return None if key is None else store.read(key)


def run_snapshot(
    inputs: Inputs,
    config: SegmentationConfig,
    store: SnapshotStore,
    run: Run | None = None,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Score one run, attach its previous snapshot, write it, and read it back."""
    run = run or inputs.run_of(config)
    source = inputs.lines if lines is None else lines
    scored = seg.scored_segments(source, inputs.products, inputs.scores, [run], config, inputs.bridge(config))
    rows = seg.project_snapshot(seg.with_history(scored, _previous(store, run.run_key), config), config)
    store.write(rows, run.run_key, config.file_rows)
    return store.read(run.run_key)


def replay(
    inputs: Inputs,
    config: SegmentationConfig,
    store: SnapshotStore,
    runs: Sequence[Run],
    lines: DataFrame | None = None,
    known: Column | None = None,
) -> DataFrame:
    """Write the snapshots of ``runs`` in date order and return them stacked.

    Every snapshot is complete in the store before the next one is written, and
    its history is the newest stored snapshot before it, whether this replay
    wrote that or an earlier job did.  Days the store already holds are kept.  With
    ``known``, the date key from which each of ``lines`` was known, no run counts
    a line before that day.
    """
    runs = sorted(runs, key=lambda r: r.run_date)
    done = set(store.dates())
    pending = [r for r in runs if r.run_key not in done]
    if pending:
        source = inputs.lines if lines is None else lines
        scored = seg.scored_segments(source, inputs.products, inputs.scores, pending, config, inputs.bridge(config), known)
        for run in pending:
            rows = seg.with_history(scored.where(F.col("run_date") == F.lit(run.run_date)), _previous(store, run.run_key), config)
            store.write(seg.project_snapshot(rows, config), run.run_key, config.file_rows)
    return store.history([r.run_key for r in runs])


def scored_runs(inputs: Inputs, runs: Sequence[Run]) -> DataFrame:
    """Flat segments of all ``runs`` at once, without history: ``date_id``,
    category, customer, metrics and code.  For reports that compare runs."""
    scored = seg.scored_segments(inputs.lines, inputs.products, inputs.scores, runs, FLAT, inputs.bridge(FLAT))
    return materialize(seg.project_snapshot(seg.with_history(scored, None, FLAT), FLAT).drop("prev_segment_code"))


def daily_runs(inputs: Inputs, days: int, last: dt.date | None = None) -> list[Run]:
    end = last or inputs.today
    return inputs.runs_for([end - dt.timedelta(days=i) for i in reversed(range(days))])


def month_end_runs(inputs: Inputs, months: int, last: dt.date | None = None) -> list[Run]:
    end = last or inputs.today
    ends: list[dt.date] = []
    y, m = end.year, end.month
    while len(ends) < months:
        day = dt.date(y, m, pycal.monthrange(y, m)[1])
        if day <= end:
            ends.append(day)
        y, m = (y, m - 1) if m > 1 else (y - 1, 12)
    return inputs.runs_for(ends[::-1])


# -- queries ----------------------------------------------------------------------
def rfm_flat_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Today's flat snapshot, with the stored previous flat run as history."""
    inputs = Inputs.load(spark, root)
    store = snapshot_store(spark, new_workspace(spark, "flat"), FLAT)
    import_snapshots(store, inputs.tables.flat_previous)
    return run_snapshot(inputs, FLAT, store)


def rfm_hierarchy_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Today's hierarchical snapshot, with the stored previous run as history."""
    inputs = Inputs.load(spark, root)
    store = snapshot_store(spark, new_workspace(spark, "detail"), HIERARCHY)
    import_snapshots(store, inputs.tables.detail_previous)
    return run_snapshot(inputs, HIERARCHY, store)


def rfm_flat_first_run(spark: SparkSession, root: str) -> DataFrame:
    """Today's flat snapshot in an empty store: no history."""
    inputs = Inputs.load(spark, root)
    return run_snapshot(inputs, FLAT, snapshot_store(spark, new_workspace(spark, "flat-first"), FLAT))


def rfm_hierarchy_first_run(spark: SparkSession, root: str) -> DataFrame:
    """Today's hierarchical snapshot in an empty store: no history."""
    inputs = Inputs.load(spark, root)
    return run_snapshot(inputs, HIERARCHY, snapshot_store(spark, new_workspace(spark, "detail-first"), HIERARCHY))


def segment_history_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The segment history after today's flat run is upserted twice: every
    earlier date as stored, today's rows exactly once."""
    inputs = Inputs.load(spark, root)
    store = snapshot_store(spark, new_workspace(spark, "history"), FLAT)
    import_snapshots(store, inputs.tables.flat_previous)
    rows = run_snapshot(inputs, FLAT, store)
    store.write(rows, inputs.run.run_key, FLAT.file_rows)
    return store.history()


def rfm_flat_daily_replay(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """The flat snapshots of the last ``days`` days, rebuilt in order."""
    inputs = Inputs.load(spark, root)
    store = snapshot_store(spark, new_workspace(spark, "flat-replay"), FLAT)
    return replay(inputs, FLAT, store, daily_runs(inputs, days))


def rfm_hierarchy_daily_replay(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """The hierarchical snapshots of the last ``days`` days, rebuilt in order."""
    inputs = Inputs.load(spark, root)
    store = snapshot_store(spark, new_workspace(spark, "detail-replay"), HIERARCHY)
    return replay(inputs, HIERARCHY, store, daily_runs(inputs, days))


def rfm_flat_monthly_backfill(spark: SparkSession, root: str, months: int = 12) -> DataFrame:
    """Month-end flat snapshots of the last ``months`` months, each taking the
    month before as history."""
    inputs = Inputs.load(spark, root)
    store = snapshot_store(spark, new_workspace(spark, "flat-months"), FLAT)
    return replay(inputs, FLAT, store, month_end_runs(inputs, months))


def segment_value_trend(spark: SparkSession, root: str, months: int = 12) -> DataFrame:
    """Per month end of the backfill, top-level category and segment code:
    the customers scored and their summed spend, for the dashboard's trend lines."""
    inputs = Inputs.load(spark, root)
    history = scored_runs(inputs, month_end_runs(inputs, months))
    return history.groupBy("date_id", "category_id", "segment_code").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary").cast("decimal(38,4)").alias("spend"),
    )


def returning_customers(history: DataFrame, run_keys: Sequence[int]) -> DataFrame:
    """Rows of ``history`` whose (category, customer) was not scored in the
    run just before, but was scored in an earlier one of ``run_keys``.

    Rows without a customer name nobody to win back and are left out.
    ``last_seen_date_id`` is the latest earlier run that scored them and
    ``runs_missed`` how many runs in between did not.  A window per category
    and customer holds at most one row per run.
    """
    keys = list(run_keys)
    pos = F.array_position(F.array(*[F.lit(k) for k in keys]), F.col("date_id")).cast("int")
    named = history.where(F.col("customer_id").isNotNull())
    scored = named.select("date_id", "category_id", "customer_id", "segment_code").withColumn("_pos", pos)
    in_order = Window.partitionBy("category_id", "customer_id").orderBy("_pos")
    seen = scored.select(
        "*",
        F.lag("_pos").over(in_order).alias("_last_pos"),
        F.lag("date_id").over(in_order).alias("last_seen_date_id"),
    )
    return seen.where(F.col("_last_pos") < F.col("_pos") - 1).select(
        "date_id",
        "category_id",
        "customer_id",
        "segment_code",
        "last_seen_date_id",
        (F.col("_pos") - F.col("_last_pos") - 1).cast("int").alias("runs_missed"),
    )


def reactivated_customers(spark: SparkSession, root: str, months: int = 12) -> DataFrame:
    """Win-back audience: per month end of the backfill, customers scored in a
    top-level category again after at least one month end without a score there."""
    inputs = Inputs.load(spark, root)
    runs = month_end_runs(inputs, months)
    return returning_customers(scored_runs(inputs, runs), [r.run_key for r in runs])


def code_tenure(history: DataFrame, run_keys: Sequence[int]) -> DataFrame:
    """For each (category, customer) of the last run: how many consecutive
    runs, ending with the last, scored it with its current code.

    Each code that a customer had is one row with a bit for every run, the newest
    last; the ones at its end are the runs asked for.
    """
    n = len(run_keys)
    back = F.lit(n) - F.array_position(F.array(*[F.lit(k) for k in run_keys]), F.col("date_id")).cast("int")
    words = range((n - 1) // _RUNS_A_WORD, -1, -1)
    bits = [F.when(F.floor(back / _RUNS_A_WORD) == w, F.call_function("shiftleft", F.lit(1).cast("long"), back % _RUNS_A_WORD)) for w in words]
    keys = ["category_id", "customer_id", "segment_code"]
    named = history.where(F.col("date_id").isin(list(run_keys))).dropna(subset=keys)
    codes = named.groupBy(*keys).agg(*[F.coalesce(F.bit_or(b), F.lit(0)).alias(f"_{w}") for w, b in zip(words, bits)])
    kept = F.concat(*[F.lpad(F.bin(f"_{w}"), _RUNS_A_WORD, "0") for w in words])
    tenure = F.length(kept) - F.length(F.rtrim(kept, F.lit("1")))
    return codes.select(*keys, tenure.cast("int").alias("tenure_days")).where("tenure_days > 0")


def segment_tenure(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Consecutive daily runs (up to ``days``) each customer has kept today's
    code in each top-level category."""
    inputs = Inputs.load(spark, root)
    runs = daily_runs(inputs, days)
    return code_tenure(scored_runs(inputs, runs), [r.run_key for r in runs])


def quarter_back(today: dt.date, months: int = 3) -> dt.date:
    """The last day of the month ``months`` months before ``today``'s month."""
    y, m = today.year, today.month - months
    while m < 1:
        y, m = y - 1, m + 12
    return dt.date(y, m, pycal.monthrange(y, m)[1])


def rfm_flat_point_in_time(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """The flat segmentation as it could have been computed at the end of
    ``as_of`` (default: month end three months back), from lines loaded by then."""
    inputs = Inputs.load(spark, root)
    day = as_of or quarter_back(inputs.today)
    loaded_by = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
    lines = inputs.lines.where(F.col("loaded_at") < F.lit(loaded_by))
    store = snapshot_store(spark, new_workspace(spark, "flat-pit"), FLAT)
    return run_snapshot(inputs, FLAT, store, inputs.run_for(day), lines=lines)



def code_stability(history: DataFrame, run_keys: Sequence[int]) -> DataFrame:
    """Per run after the first and category: the customers scored in the run
    before, and how many of them have the same code now.

    Customers who are no longer scored count as scored before and as changed;
    rows without a customer cannot be followed and are left out.
    """
    keys = list(run_keys)
    following = F.array(*[F.lit(k) for k in [*keys[1:], None]])
    codes = history.where(F.col("customer_id").isNotNull()).select("date_id", "category_id", "customer_id", "segment_code")
    before = codes.withColumn("date_id", following[F.array_position(F.array(*[F.lit(k) for k in keys]), F.col("date_id")).cast("int") - 1])
    now = codes.withColumnRenamed("segment_code", "code_now")
    return (
        before.where(F.col("date_id").isNotNull())
        .join(now, ["date_id", "category_id", "customer_id"], "left")
        .groupBy("date_id", "category_id")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count(F.when(F.col("code_now") == F.col("segment_code"), 1)).alias("unchanged"),
        )
        .withColumn("unchanged_share", (F.col("unchanged") / F.col("customers")).cast("double"))
    )


def daily_code_stability(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Per day and top-level category of the last ``days`` daily runs: how many
    customers had a code the day before, and how many kept it."""
    inputs = Inputs.load(spark, root)
    runs = daily_runs(inputs, days)
    return code_stability(scored_runs(inputs, runs), [r.run_key for r in runs])


def changed_customers(then: DataFrame, now: DataFrame) -> DataFrame:
    """Per ``date_id``: ``customers`` in either of two results, and those with a
    category whose metrics, whose code, or either of them differ.  A category in
    one result only differs in both."""
    keys = ["date_id", "category_id", "customer_id"]

    def side(rows: DataFrame, name: str) -> DataFrame:
        metrics = F.struct("recency", "frequency", "monetary")
        return rows.where(F.col("customer_id").isNotNull()).select(*keys, metrics.alias(f"metrics_{name}"), F.col("segment_code").alias(f"code_{name}"))

    both = side(then, "then").join(side(now, "now"), keys, "full_outer")
    customers = both.groupBy("date_id", "customer_id").agg(
        F.max(~F.col("metrics_then").eqNullSafe(F.col("metrics_now"))).alias("metrics"),
        F.max(~F.col("code_then").eqNullSafe(F.col("code_now"))).alias("code"),
    )
    return customers.groupBy("date_id").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if("metrics").alias("metrics_changed"),
        F.count_if("code").alias("code_changed"),
        F.count_if(F.col("metrics") | F.col("code")).alias("changed"),
    )


def late_line_recount(spark: SparkSession, root: str, months: int = 12) -> DataFrame:
    """Per month end: customers whose flat metrics or code change once the lines
    loaded after that day are counted too, to size the window of re-runs."""
    inputs = Inputs.load(spark, root)
    runs = month_end_runs(inputs, months)
    lines = seg.segmentation_lines(inputs.lines, inputs.products, FLAT)
    loaded = date_to_key(F.to_date(F.to_utc_timestamp("loaded_at", F.current_timezone()))).alias("loaded_key")
    kept, bridge = seg.counted_lines(lines, runs, FLAT, loaded), inputs.bridge(FLAT)
    spread = spread_of(kept)

    def result(known_key: str | None) -> DataFrame:
        def of_lines(rows: DataFrame) -> DataFrame:
            return metrics_of_runs(attach_categories(rows, bridge, FLAT.broadcast_rows, FLAT.type_ids), runs, known_key=known_key)

        metrics = per_customer(kept, of_lines, spread)
        return seg.project_snapshot(seg.with_history(seg.score_metrics(metrics, inputs.scores, runs, FLAT), None, FLAT), FLAT)

    changes = changed_customers(result("loaded_key"), result(None))
    dates = spark.createDataFrame([(r.run_key,) for r in runs], "date_id int")
    counts = ["customers", "metrics_changed", "code_changed", "changed"]
    return dates.join(changes, "date_id", "left").select("date_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])


def lookback_comparison(spark: SparkSession, root: str, lookbacks: Sequence[int] = (365, 730, 1095), base: int = 750) -> DataFrame:
    """Per input window and category: customers whose flat code stays, changes,
    appears or goes when that window takes the place of the usual one."""
    inputs = Inputs.load(spark, root)
    runs = {days: todays_run(inputs.tables.calendar_dim, days) for days in [*lookbacks, base]}
    lines = seg.segmentation_lines(inputs.lines, inputs.products, FLAT)
    days = materialize(seg.category_days(lines, inputs.bridge(FLAT), list(runs.values()), FLAT))

    def codes(lookback: int, name: str) -> DataFrame:
        scored = seg.score_metrics(seg.run_metrics(days, runs[lookback], FLAT), inputs.scores, [runs[lookback]], FLAT)
        return scored.where(F.col("customer_id").isNotNull()).select("category_id", "customer_id", F.col("segment_code").alias(name))

    usual = materialize(codes(base, "usual"))
    out = None
    for lookback in lookbacks:
        both = codes(lookback, "other").withColumn("here", F.lit(1)).join(usual.withColumn("there", F.lit(1)), ["category_id", "customer_id"], "full_outer")
        in_both = F.col("here").isNotNull() & F.col("there").isNotNull()
        counted = both.groupBy(F.lit(lookback).alias("lookback_days"), "category_id").agg(
            F.count_if(in_both & F.col("other").eqNullSafe(F.col("usual"))).alias("same_code"),
            F.count_if(in_both & ~F.col("other").eqNullSafe(F.col("usual"))).alias("changed_code"),
            F.count_if(F.col("there").isNull()).alias("gained"),
            F.count_if(F.col("here").isNull()).alias("lost"),
        )
        out = counted if out is None else out.unionByName(counted)
    return out
