"""Data-quality tables: what the segmentation silently loses, doubles or skips.

Each function takes ``(spark, root)`` and reports on the input tables of
that folder, over the same window the segmentation uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmcat.config import FLAT
from rfmcat.functions.dates import is_valid_key, key_to_date, utc_day_number
from rfmcat.operators import lines as line_ops
from rfmcat.plans.inputs import Inputs
from rfmcat.runtime import bounded_broadcast, materialize, new_workspace
from rfmcat.schemas import ORDER_LINE_COLUMNS
from rfmcat.sources import ingest
from rfmcat.sources.tables import TableSet

# Characters removed before names are compared: the zero-width non-joiner.
ZERO_WIDTH_NON_JOINER = "\u200c"


def _window_lines(inputs: Inputs) -> DataFrame:
    return line_ops.completed_window_lines(inputs.lines, inputs.run, FLAT.statuses)


def _catalogue_items(inputs: Inputs) -> DataFrame:
    items = inputs.products.where(F.col("item_id").isNotNull()).select("item_id").distinct()
    return bounded_broadcast(materialize(items), FLAT.broadcast_rows)


def order_lines_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load order lines: accepted rows stored by day (returned as read back);
    unreadable dates go to the quarantine."""
    inputs = Inputs.load(spark, root)
    result = ingest.ingest_order_lines(spark, inputs.lines, new_workspace(spark, "ingest"))
    return ingest.read_accepted(spark, result.accepted_path)


def order_lines_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Order lines whose date key is missing or not a real day, with the reason."""
    return ingest.quarantined_lines(Inputs.load(spark, root).lines)


def unknown_item_lines(spark: SparkSession, root: str) -> DataFrame:
    """Completed window sales of items missing from the catalogue, per item."""
    inputs = Inputs.load(spark, root)
    lines = _window_lines(inputs).where(F.col("item_id").isNotNull())
    unknown = lines.join(_catalogue_items(inputs), "item_id", "left_anti")
    return unknown.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("nmv").cast("decimal(28,4)").alias("spend"),
    )


def item_key_mismatch_lines(spark: SparkSession, root: str) -> DataFrame:
    """Completed window lines whose catalogue key is missing or differs from
    the item key, and whether the hierarchical job drops them."""
    inputs = Inputs.load(spark, root)
    item, key = F.col("item_id"), F.col("product_item_id")
    odd = _window_lines(inputs).where(
        key.isNull() | (item.isNotNull() & (key != item)) | (item.isNull() & key.isNotNull())
    )
    known = _catalogue_items(inputs).select(F.col("item_id").alias("_known"), F.lit(True).alias("_is_known"))
    # Lines without a key are dropped whatever the catalogue holds, so they need no join.
    joined = (
        odd.where(key.isNotNull())
        .join(known, F.col("product_item_id") == F.col("_known"), "left")
        .drop("_known")
        .unionByName(odd.where(key.isNull()).withColumn("_is_known", F.lit(None).cast("boolean")))
    )
    return joined.select(
        *ORDER_LINE_COLUMNS,
        F.when(key.isNull(), F.lit("missing_key")).otherwise(F.lit("different_key")).alias("reason"),
        F.col("_is_known").isNull().alias("dropped"),
    )


def future_dated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines (any status) dated after the run date, with days ahead."""
    inputs = Inputs.load(spark, root)
    run_key = inputs.run.run_key
    later = inputs.lines.where((F.col("date_id") > F.lit(run_key)) & is_valid_key("date_id"))
    return later.select(
        *ORDER_LINE_COLUMNS, F.datediff(key_to_date("date_id"), F.lit(inputs.run.run_date)).alias("days_ahead")
    )


def arrival_lag_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Lines per number of days between the order date and the UTC day the
    line was loaded (negative when loaded before its date)."""
    lines = Inputs.load(spark, root).lines.where(is_valid_key("date_id"))
    lag = (utc_day_number("loaded_at") - F.unix_date(key_to_date("date_id"))).cast("int")
    return lines.groupBy(lag.alias("lag_days")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("order_status") == 4, 1)).alias("completed_lines"),
    )


def duplicate_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines stored more than once identically (NULLs equal), with copies."""
    lines = Inputs.load(spark, root).lines
    return (
        lines.groupBy(*ORDER_LINE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def catalog_duplicate_items(spark: SparkSession, root: str) -> DataFrame:
    """Items listed more than once, and whether listings differ in ids or only names."""
    products = Inputs.load(spark, root).products.where(F.col("item_id").isNotNull())
    return (
        products.groupBy("item_id")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count_distinct(F.struct("level1_id", "level2_id", "leaf_id")).alias("id_variants"),
            F.count_distinct(F.struct("level1_name", "level2_name", "leaf_name")).alias("name_variants"),
        )
        .where(F.col("listings") > 1)
    )


def uncategorized_items(spark: SparkSession, root: str) -> DataFrame:
    """Items with no top-level category and the completed sales they keep out."""
    inputs = Inputs.load(spark, root)
    items = (
        inputs.products.where(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.count("level1_id").alias("_categorized"))
        .where(F.col("_categorized") == 0)
        .select("item_id")
    )
    sales = _window_lines(inputs).join(items, "item_id", "left_semi").groupBy("item_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("nmv").cast("decimal(28,4)").alias("spend")
    )
    return items.join(sales, "item_id", "left").select(
        "item_id", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"), "spend"
    )


def clean_name(name):
    """A name compared without case, zero-width non-joiners or spacing differences."""
    no_zwnj = F.regexp_replace(name, ZERO_WIDTH_NON_JOINER, "")
    return F.lower(F.trim(F.regexp_replace(no_zwnj, r"(?U)\s+", " ")))


def category_names(spark: SparkSession, root: str) -> DataFrame:
    """One display name per category and level, for reports that show names."""
    return display_names(TableSet(spark, root).product_dim)


def display_names(products: DataFrame) -> DataFrame:
    """``category_name`` of every level and category of the catalogue.

    Names are compared without white space and non-joiners at their ends and with
    single spaces inside.  The one that most catalogue rows carry wins, and of
    equals the first in order; a category without any name has NULL.
    """
    ends = rf"(?U)^[\s{ZERO_WIDTH_NON_JOINER}]+|[\s{ZERO_WIDTH_NON_JOINER}]+$"
    names = F.array(
        *[
            F.struct(F.lit(t).cast("int").alias("type_id"), F.col(i).alias("category_id"), F.col(n).alias("name"))
            for t, i, n in ((1, "level1_id", "level1_name"), (2, "level2_id", "level2_name"), (3, "leaf_id", "leaf_name"))
        ]
    )
    stacked = products.select(F.inline(names)).where(F.col("category_id").isNotNull())
    clean = F.regexp_replace(F.regexp_replace("name", ends, ""), r"(?U)\s+", " ")
    counted = stacked.groupBy("type_id", "category_id", F.nullif(clean, F.lit("")).alias("name")).agg(F.count(F.lit(1)).alias("rows"))
    best = F.min(F.when(F.col("name").isNotNull(), F.struct((-F.col("rows")).alias("rows"), F.col("name"))))
    return counted.groupBy("type_id", "category_id").agg(best["name"].alias("category_name"))


def category_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Categories stored under several names, and how many remain once case
    and spacing are ignored."""
    products = Inputs.load(spark, root).products
    names = F.array(
        *[
            F.struct(F.lit(t).cast("int").alias("type_id"), F.col(i).alias("category_id"), F.col(n).alias("name"))
            for t, i, n in ((1, "level1_id", "level1_name"), (2, "level2_id", "level2_name"), (3, "leaf_id", "leaf_name"))
        ]
    )
    stacked = products.select(F.inline(names)).where(F.col("category_id").isNotNull() & F.col("name").isNotNull())
    distinct_names = stacked.distinct()
    return (
        distinct_names.groupBy("type_id", "category_id")
        .agg(F.count(F.lit(1)).alias("raw_names"), F.count_distinct(clean_name(F.col("name"))).alias("clean_names"))
        .where(F.col("raw_names") > 1)
    )


def spend_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Completed window lines with missing, negative or zero value."""
    lines = _window_lines(Inputs.load(spark, root))
    kind = (
        F.when(F.col("nmv").isNull(), F.lit("null"))
        .when(F.col("nmv") < 0, F.lit("negative"))
        .when(F.col("nmv") == 0, F.lit("zero"))
    )
    return (
        lines.select(kind.alias("kind"), "customer_id", "nmv")
        .where(F.col("kind").isNotNull())
        .groupBy("kind")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("nmv").cast("decimal(28,4)").alias("spend"),
        )
    )


def window_status_mix(spark: SparkSession, root: str) -> DataFrame:
    """Lines, orders and spend per order status inside the window (any status)."""
    inputs = Inputs.load(spark, root)
    lines = line_ops.filter_lookback(inputs.lines, inputs.run.cutoff_key, inputs.run.run_key)
    return lines.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("nmv").cast("decimal(28,4)").alias("spend"),
    )

