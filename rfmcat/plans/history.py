"""Queries about change between runs: stored labels, migrations, new and lost customers.

The current run's rows come from the same plan the snapshot job writes
(scored segments with the stored previous snapshot attached), so these
tables can be built without writing a snapshot first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmcat.config import FLAT, HIERARCHY
from rfmcat.operators.history import migration_counts, previous_labels
from rfmcat.operators.positions import number_rows
from rfmcat.plans import segmentation as seg
from rfmcat.plans.inputs import Inputs
from rfmcat.plans.segments import flat_scored, hierarchy_scored


def flat_with_history(inputs: Inputs, previous: DataFrame | None = None) -> DataFrame:
    """The flat run's snapshot rows, with the stored previous snapshot attached."""
    prev = inputs.tables.flat_previous if previous is None else previous
    return seg.project_snapshot(seg.with_history(flat_scored(inputs), prev, FLAT), FLAT)


def hierarchy_with_history(inputs: Inputs, previous: DataFrame | None = None) -> DataFrame:
    """The hierarchical run's snapshot rows, with the stored previous snapshot attached."""
    prev = inputs.tables.detail_previous if previous is None else previous
    return seg.project_snapshot(seg.with_history(hierarchy_scored(inputs), prev, HIERARCHY), HIERARCHY)


def previous_flat_labels(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (category, customer, code) kept from the last flat run."""
    prev = Inputs.load(spark, root).tables.flat_previous
    return previous_labels(prev, with_bands=False).select("category_id", "customer_id", "segment_code")


def previous_detail_labels(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (level, category, customer, code, bands) kept from the last hierarchical run."""
    prev = Inputs.load(spark, root).tables.detail_previous
    return previous_labels(prev, with_bands=True)


def snapshot_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Keys stored with more than one code, which would multiply the next run's rows."""
    t = Inputs.load(spark, root).tables
    stored = t.flat_previous.select(
        F.lit("level1").alias("snapshot"), F.lit(1).cast("int").alias("type_id"), "category_id", "customer_id", "segment_code"
    ).unionByName(
        t.detail_previous.select(F.lit("detail").alias("snapshot"), "type_id", "category_id", "customer_id", "segment_code")
    )
    return (
        stored.groupBy("snapshot", "type_id", "category_id", "customer_id")
        .agg(F.count_distinct("segment_code").alias("codes"), F.count(F.lit(1)).alias("stored_rows"))
        .where(F.col("codes") > 1)
    )


def segment_migration(spark: SparkSession, root: str) -> DataFrame:
    """Customers per top-level category moving from each previous code to each current one."""
    return migration_counts(flat_with_history(Inputs.load(spark, root)), ["category_id"])


def hierarchy_segment_migration(spark: SparkSession, root: str) -> DataFrame:
    """Customers per level and category moving between codes since the last run."""
    return migration_counts(hierarchy_with_history(Inputs.load(spark, root)), ["type_id", "category_id"])


def band_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Per level and metric, customers moving from each previous band to each current band."""
    rows = hierarchy_with_history(Inputs.load(spark, root))
    pairs = F.array(
        *[
            F.struct(F.lit(m).alias("metric"), F.col(f"prev_{m}_band").alias("prev_band"), F.col(f"{m}_band").alias("band"))
            for m in ("recency", "frequency", "monetary")
        ]
    )
    known = rows.where(
        F.col("prev_recency_band").isNotNull() & F.col("prev_frequency_band").isNotNull() & F.col("prev_monetary_band").isNotNull()
    )
    return known.select("type_id", F.inline(pairs)).groupBy("type_id", "metric", "prev_band", "band").agg(
        F.count(F.lit(1)).alias("customers")
    )


def segment_dropouts(spark: SparkSession, root: str) -> DataFrame:
    """Customers scored in a top-level category last run but not now."""
    inputs = Inputs.load(spark, root)
    current = flat_scored(inputs).select("category_id", "customer_id")
    last = (
        inputs.tables.flat_previous.where(F.col("customer_id").isNotNull())
        .select("category_id", "customer_id", F.col("segment_code").alias("last_segment_code"))
        .distinct()
    )
    return last.join(current, ["category_id", "customer_id"], "left_anti")


def new_segment_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers scored in a top-level category now with no code there last run."""
    rows = flat_with_history(Inputs.load(spark, root))
    return rows.where(F.col("prev_segment_code").isNull()).select("category_id", "customer_id", "segment_code")


def hierarchy_new_and_dropped(spark: SparkSession, root: str) -> DataFrame:
    """New, continuing and dropped customers per level and category."""
    inputs = Inputs.load(spark, root)
    keys = ["type_id", "category_id", "customer_id"]
    current = (
        hierarchy_scored(inputs).where(F.col("customer_id").isNotNull()).select(*keys).distinct()
        .withColumn("_now", F.lit(True))
    )
    previous = (
        inputs.tables.detail_previous.where(F.col("customer_id").isNotNull()).select(*keys).distinct()
        .withColumn("_before", F.lit(True))
    )
    both = current.join(previous, keys, "full_outer")
    return both.groupBy("type_id", "category_id").agg(
        F.count(F.when(F.col("_now") & F.col("_before"), 1)).alias("continuing"),
        F.count(F.when(F.col("_now") & F.col("_before").isNull(), 1)).alias("new_customers"),
        F.count(F.when(F.col("_now").isNull() & F.col("_before"), 1)).alias("dropped"),
    )


def snapshot_row_numbers(spark: SparkSession, root: str, batch_rows: int = 4_000_000) -> DataFrame:
    """Number the scored hierarchical rows 1..N by customer, level and category,
    and give each its load batch of at most ``batch_rows`` rows."""
    scored = seg.segment_rows(hierarchy_scored(Inputs.load(spark, root)), HIERARCHY)
    numbered = number_rows(
        scored.select("type_id", "category_id", "customer_id", "segment_code"),
        [F.col("customer_id").asc_nulls_first(), F.col("type_id"), F.col("category_id")],
    )
    return numbered.select(
        F.col("row_num").cast("long").alias("row_num"),
        F.floor((F.col("row_num") - 1) / F.lit(batch_rows)).cast("long").alias("batch"),
        "type_id",
        "category_id",
        "customer_id",
        "segment_code",
    )
