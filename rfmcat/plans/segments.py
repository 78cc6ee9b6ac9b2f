"""Queries over one data set: each stage of the segmentation as a table.

Every function takes ``(spark, root)``, where ``root`` is a folder of the
input tables (see :class:`rfmcat.sources.TableSet`), and returns a
DataFrame.  The run date is the calendar's day 0 and the window's cutoff the
calendar row 750 days earlier.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmcat.config import FLAT, HIERARCHY, SegmentationConfig
from rfmcat.operators import bridge as bridge_ops
from rfmcat.operators import lines as line_ops
from rfmcat.operators.cuts import attach_cuts, cut_columns, metric_cuts, metric_cuts_bounded
from rfmcat.operators.metrics import filter_eligible, group_metrics
from rfmcat.operators.percentiles import exact_percentiles
from rfmcat.operators.scoring import band_metrics, recency_band_fixed
from rfmcat.operators.scoring import band_scores as stack_scores
from rfmcat.plans import segmentation as seg
from rfmcat.plans.inputs import Inputs
from rfmcat.runtime import materialize

LINE_COLUMNS = ["customer_id", "order_id", "item_id", "product_item_id", "date_id", "nmv", "order_status", "loaded_at"]
METRIC_COLUMNS = ["recency", "frequency", "monetary"]
FLAT_KEYS = ["category_id", "customer_id"]
DETAIL_KEYS = ["type_id", "category_id", "customer_id"]

# Analyst-chosen spend percentiles reported beside the fixed cuts.
CUSTOM_SPEND_PERCENTILES = (Decimal("0.07"), Decimal("0.33"), Decimal("0.90"), Decimal("0.99"))


# -- inputs -------------------------------------------------------------------
def lookback_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """The first date key of the 750-day window, checked against the calendar."""
    inputs = Inputs.load(spark, root)
    cutoff = seg.lookback_cutoff(inputs.tables.calendar_dim, FLAT.lookback_days)
    return spark.range(1).select(F.lit(cutoff).cast("int").alias("cutoff_date_id"))


def band_scores(spark: SparkSession, root: str) -> DataFrame:
    """The three band-to-score lookups as one table."""
    t = Inputs.load(spark, root).tables
    return stack_scores(t.recency_scores, t.frequency_scores, t.monetary_scores)


def completed_window_lines(spark: SparkSession, root: str) -> DataFrame:
    """Completed lines inside the window ending on the run date (repeats kept)."""
    inputs = Inputs.load(spark, root)
    return line_ops.completed_window_lines(inputs.lines, inputs.run, FLAT.statuses).select(LINE_COLUMNS)


def known_product_lines(spark: SparkSession, root: str) -> DataFrame:
    """Completed window lines whose catalogue key is in the catalogue."""
    inputs = Inputs.load(spark, root)
    lines = line_ops.completed_window_lines(inputs.lines, inputs.run, HIERARCHY.statuses)
    return line_ops.filter_known_products(lines, inputs.products).select(LINE_COLUMNS)


def product_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Item-to-category bridge of all three levels, deduplicated on ids and
    written once so both jobs reuse it."""
    inputs = Inputs.load(spark, root)
    return inputs.bridge(HIERARCHY).select("item_id", "type_id", "category_id")


def categorized_lines(spark: SparkSession, root: str) -> DataFrame:
    """Completed window lines tagged once per distinct top-level category."""
    inputs = Inputs.load(spark, root)
    lines = line_ops.completed_window_lines(inputs.lines, inputs.run, FLAT.statuses)
    tagged = bridge_ops.attach_categories(lines, inputs.bridge(FLAT), FLAT.broadcast_rows, [1])
    return tagged.select("category_id", "customer_id", "order_id", "item_id", "date_id", "nmv")


# -- metrics --------------------------------------------------------------------
def _metrics(inputs: Inputs, config: SegmentationConfig) -> DataFrame:
    lines = seg.segmentation_lines(inputs.lines, inputs.products, config)
    return seg.customer_metrics(lines, inputs.bridge(config), [inputs.run_of(config)], config)


def category_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and spend per top-level category and customer."""
    return _metrics(Inputs.load(spark, root), FLAT).select(*FLAT_KEYS, *METRIC_COLUMNS)


def eligible_category_customers(spark: SparkSession, root: str) -> DataFrame:
    """Repeat, still-active customers per top-level category."""
    m = _metrics(Inputs.load(spark, root), FLAT)
    return filter_eligible(m, FLAT.min_orders, FLAT.max_recency).select(*FLAT_KEYS, *METRIC_COLUMNS)


def hierarchy_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The three metrics at every level, each level straight from the lines."""
    return _metrics(Inputs.load(spark, root), HIERARCHY).select(*DETAIL_KEYS, *METRIC_COLUMNS)


def eligible_hierarchy_customers(spark: SparkSession, root: str) -> DataFrame:
    """Repeat, still-active customers per category at each level."""
    m = _metrics(Inputs.load(spark, root), HIERARCHY)
    return filter_eligible(m, HIERARCHY.min_orders, HIERARCHY.max_recency).select(*DETAIL_KEYS, *METRIC_COLUMNS)


# -- cuts -----------------------------------------------------------------------
def _eligible(inputs: Inputs, config: SegmentationConfig) -> DataFrame:
    return materialize(filter_eligible(_metrics(inputs, config), config.min_orders, config.max_recency))


def _cuts(spark: SparkSession, root: str, config: SegmentationConfig, method: str) -> DataFrame:
    eligible = _eligible(Inputs.load(spark, root), config)
    return metric_cuts(eligible, ["type_id", "category_id"], config, method)


def category_cuts(spark: SparkSession, root: str) -> DataFrame:
    """The twelve exact discrete percentile cuts per top-level category."""
    return _cuts(spark, root, FLAT, "exact").select("category_id", *cut_columns(FLAT))


def hierarchy_cuts(spark: SparkSession, root: str) -> DataFrame:
    """The eight frequency and spend cuts per level and category."""
    return _cuts(spark, root, HIERARCHY, "exact").select("type_id", "category_id", *cut_columns(HIERARCHY))


def approx_category_cuts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate twelve cuts per top-level category (sketch-based)."""
    return _cuts(spark, root, FLAT, "approx").select("category_id", *cut_columns(FLAT))


def approx_hierarchy_cuts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate frequency and spend cuts per level and category."""
    return _cuts(spark, root, HIERARCHY, "approx").select("type_id", "category_id", *cut_columns(HIERARCHY))


def _with_cuts(inputs: Inputs, config: SegmentationConfig) -> DataFrame:
    eligible = _eligible(inputs, config)
    keys = ["type_id", "category_id"]
    cuts, bound = metric_cuts_bounded(eligible, keys, config)
    return attach_cuts(eligible, cuts, keys, config.broadcast_rows, bound)


def metrics_with_cuts(spark: SparkSession, root: str) -> DataFrame:
    """Each eligible customer row with its category's twelve cuts."""
    rows = _with_cuts(Inputs.load(spark, root), FLAT)
    return rows.select(*FLAT_KEYS, *METRIC_COLUMNS, *cut_columns(FLAT))


def discrete_percentile_custom(spark: SparkSession, root: str, probabilities=CUSTOM_SPEND_PERCENTILES) -> DataFrame:
    """Exact spend percentiles per top-level category at chosen probabilities."""
    eligible = _eligible(Inputs.load(spark, root), FLAT)
    cuts = exact_percentiles(eligible, ["category_id"], "monetary", probabilities, broadcast_rows=FLAT.broadcast_rows)
    wanted = eligible.select("category_id").distinct().select(
        "category_id", F.explode(F.array(*[F.lit(Decimal(str(p))).cast("decimal(9,6)") for p in probabilities])).alias("p")
    )
    return wanted.join(cuts, ["category_id", "p"], "left").select(
        "category_id", F.col("p").cast("decimal(4,2)").alias("p"), F.col("cut").cast("decimal(28,4)").alias("cut")
    )


# -- bands and codes ------------------------------------------------------------
def _banded(inputs: Inputs, config: SegmentationConfig) -> DataFrame:
    return band_metrics(_with_cuts(inputs, config), config)


def recency_quantile_bands(spark: SparkSession, root: str) -> DataFrame:
    """Recency band per top-level category against the category's own cuts."""
    return _banded(Inputs.load(spark, root), FLAT).select(*FLAT_KEYS, "recency", "recency_band")


def frequency_bands(spark: SparkSession, root: str) -> DataFrame:
    """Frequency band per top-level category against its order-count cuts."""
    return _banded(Inputs.load(spark, root), FLAT).select(*FLAT_KEYS, "frequency", "frequency_band")


def monetary_bands(spark: SparkSession, root: str) -> DataFrame:
    """Spend band per top-level category against its spend cuts."""
    return _banded(Inputs.load(spark, root), FLAT).select(*FLAT_KEYS, "monetary", "monetary_band")


def recency_fixed_bands(spark: SparkSession, root: str) -> DataFrame:
    """Recency band at every level from fixed, inclusive day limits."""
    eligible = _eligible(Inputs.load(spark, root), HIERARCHY)
    return eligible.select(*DETAIL_KEYS, "recency", recency_band_fixed(HIERARCHY).alias("recency_band"))


def flat_scored(inputs: Inputs, config: SegmentationConfig = FLAT) -> DataFrame:
    """Scored top-level segments of ``inputs`` (with ``type_id`` and ``run_date``)."""
    return seg.scored_segments(inputs.lines, inputs.products, inputs.scores, [inputs.run_of(config)], config, inputs.bridge(config))


def hierarchy_scored(inputs: Inputs, config: SegmentationConfig = HIERARCHY) -> DataFrame:
    """Scored segments at all three levels of ``inputs``."""
    return seg.scored_segments(inputs.lines, inputs.products, inputs.scores, [inputs.run_of(config)], config, inputs.bridge(config))


def flat_segment_codes(spark: SparkSession, root: str) -> DataFrame:
    """Scored top-level segments without history."""
    return seg.segment_rows(flat_scored(Inputs.load(spark, root)), FLAT)


def hierarchy_segment_codes(spark: SparkSession, root: str) -> DataFrame:
    """Scored segments at all three levels without history."""
    return seg.segment_rows(hierarchy_scored(Inputs.load(spark, root)), HIERARCHY)


def rfm_flat_approx(spark: SparkSession, root: str) -> DataFrame:
    """Flat segmentation with approximate cuts, for very large categories."""
    config = FLAT.with_(percentile_method="approx")
    return seg.segment_rows(flat_scored(Inputs.load(spark, root), config), config)


def union_levels(*frames: DataFrame) -> DataFrame:
    """Stack per-level results as one set: identical rows appear once."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()


def stacked_levels(spark: SparkSession, root: str) -> DataFrame:
    """The per-level banded rows stacked, tagged with level and brand marker -1."""
    scored = hierarchy_scored(Inputs.load(spark, root))
    cols = ["category_id", "customer_id", "recency", "recency_band", "frequency", "frequency_band", "monetary", "monetary_band"]
    return union_levels(bridge_ops.tag_level(scored.select("type_id", *cols), "category_id", F.col("type_id")))


def general_scored(inputs: Inputs, config: SegmentationConfig = FLAT) -> DataFrame:
    """Customers of ``inputs`` scored over all categories together (no catalogue join)."""
    run = inputs.run_of(config)
    lines = line_ops.completed_window_lines(inputs.lines, run, config.statuses, config.exclude_future)
    tagged = lines.select("customer_id", "order_id", "date_id", "nmv", F.lit(0).alias("type_id"), F.lit(0).alias("category_id"))
    metrics = group_metrics(tagged, ["type_id", "category_id"], run.run_date)
    return seg.score_metrics(metrics, inputs.scores, [run], config)


def rfm_all_categories(spark: SparkSession, root: str) -> DataFrame:
    """One segmentation over all categories together."""
    return general_scored(Inputs.load(spark, root)).select("customer_id", *METRIC_COLUMNS, *seg.BANDS, "segment_code")


def approx_category_buyers(spark: SparkSession, root: str, lg_entries: int = 14) -> DataFrame:
    """Distinct buyers per level and category from a mergeable theta sketch.

    The sketch counts exactly up to 2**lg_entries distinct buyers and within
    about 1% above that; it is merged map-side, so no buyer list is shuffled.
    """
    inputs = Inputs.load(spark, root)
    lines = line_ops.completed_window_lines(inputs.lines, inputs.run, FLAT.statuses).select("customer_id", "item_id")
    tagged = bridge_ops.attach_categories(lines, inputs.bridge(HIERARCHY), HIERARCHY.broadcast_rows)
    return tagged.groupBy("type_id", "category_id").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("customer_id", lg_entries)).cast("long").alias("buyers")
    )
