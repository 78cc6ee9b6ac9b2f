"""Dashboard and campaign tables built on the scored segments."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rfmcat.config import FLAT, HIERARCHY
from rfmcat.plans import segmentation as seg
from rfmcat.plans.inputs import Inputs
from rfmcat.plans.segments import flat_scored, hierarchy_scored

# Segment codes of the best customers targeted by the default campaign.
TOP_SEGMENT_CODES = (555, 554, 545, 455)


def _flat(spark: SparkSession, root: str) -> DataFrame:
    return seg.segment_rows(flat_scored(Inputs.load(spark, root)), FLAT)


def _detail(spark: SparkSession, root: str) -> DataFrame:
    return seg.segment_rows(hierarchy_scored(Inputs.load(spark, root)), HIERARCHY)


def top_customers(scored: DataFrame, group: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` most valuable customers per group: monetary band, frequency
    band and spend descending, then customer id.  Rows without a customer or
    spend are skipped.  Planned with a per-task group limit before the
    shuffle, so a large category never reaches one task whole."""
    order = Window.partitionBy(*group).orderBy(
        F.col("monetary_band").desc(), F.col("frequency_band").desc(), F.col("monetary").desc(), F.col("customer_id").asc()
    )
    ranked = scored.where(F.col("customer_id").isNotNull() & F.col("monetary").isNotNull()).withColumn(
        "customer_rank", F.row_number().over(order)
    )
    return ranked.where(F.col("customer_rank") <= k).select(
        *group,
        F.col("customer_rank").cast("int").alias("customer_rank"),
        "customer_id",
        "monetary_band",
        "frequency_band",
        "monetary",
        "segment_code",
    )


def high_value_customers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most valuable customers of each top-level category."""
    return top_customers(_flat(spark, root), ["category_id"], k)


def hierarchy_high_value_customers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most valuable customers of each category at every level."""
    return top_customers(_detail(spark, root), ["type_id", "category_id"], k)


def summarize_segments(scored: DataFrame, group: Sequence[str]) -> DataFrame:
    """Customers, orders and spend per group and segment code."""
    return scored.groupBy(*group, "segment_code").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("frequency").cast("long").alias("orders"),
        F.sum("monetary").cast("decimal(38,4)").alias("spend"),
    )


def segment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Customers, orders and spend per top-level category and code."""
    return summarize_segments(_flat(spark, root), ["category_id"])


def hierarchy_segment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Customers, orders and spend per level, category and code."""
    return summarize_segments(_detail(spark, root), ["type_id", "category_id"])


def sort_segments(scored: DataFrame) -> DataFrame:
    """Display order: recency, frequency and spend descending (NULL spend
    last), then category and customer ascending (NULL customer last).  A
    range-partitioned global sort."""
    return scored.orderBy(
        F.col("recency").desc(),
        F.col("frequency").desc(),
        F.col("monetary").desc_nulls_last(),
        F.col("category_id").asc(),
        F.col("customer_id").asc_nulls_last(),
    )


def sorted_segments(spark: SparkSession, root: str) -> DataFrame:
    """The scored top-level segments in export order."""
    return sort_segments(_flat(spark, root))


def category_band_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Share of scored customers in each band of each metric per category."""
    scored = _flat(spark, root)
    bands = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"{m}_band").alias("band")) for m in ("recency", "frequency", "monetary")])
    counts = scored.select("category_id", F.inline(bands)).groupBy("category_id", "metric", "band").agg(
        F.count(F.lit(1)).alias("customers")
    )
    totals = Window.partitionBy("category_id", "metric")
    return counts.withColumn("share", (F.col("customers") / F.sum("customers").over(totals)).cast("double"))


def campaign_audience(spark: SparkSession, root: str, codes: Iterable[int] = TOP_SEGMENT_CODES) -> DataFrame:
    """Customers in the chosen segment codes, per top-level category."""
    scored = _flat(spark, root)
    return scored.where(F.col("segment_code").isin(list(codes)) & F.col("customer_id").isNotNull()).select(
        "category_id", "customer_id", "segment_code", "monetary"
    )


def cross_category_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers scored in two or more top-level categories."""
    scored = _flat(spark, root).where(F.col("customer_id").isNotNull())
    return (
        scored.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("categories"),
            F.sum("monetary").cast("decimal(38,4)").alias("total_monetary"),
            F.min("recency").alias("best_recency"),
        )
        .where(F.col("categories") >= 2)
    )


def customer_segment_profile(spark: SparkSession, root: str) -> DataFrame:
    """One row per customer with their code in every scored top-level category.

    The list per customer is bounded by the number of top-level categories.
    """
    scored = _flat(spark, root).where(F.col("customer_id").isNotNull())
    return scored.groupBy("customer_id").agg(
        F.sort_array(F.collect_list(F.struct("category_id", "segment_code"))).alias("segments")
    ).select("customer_id", F.size("segments").cast("int").alias("categories"), "segments")


def category_spend_share(spark: SparkSession, root: str) -> DataFrame:
    """Each scored customer's share of their scored spend that falls in each
    top-level category, to rank cross-category offers.  Rows with NULL spend,
    and customers whose scored spend totals zero, get a NULL share."""
    scored = _flat(spark, root).where(F.col("customer_id").isNotNull())
    of_customer = Window.partitionBy("customer_id")
    joined = scored.withColumn("total_monetary", F.sum("monetary").over(of_customer).cast("decimal(38,4)"))
    share = F.when(F.col("total_monetary") != 0, F.col("monetary").cast("double") / F.col("total_monetary").cast("double"))
    return joined.select("category_id", "customer_id", "segment_code", "monetary", "total_monetary", share.alias("share"))
