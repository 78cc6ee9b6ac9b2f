"""The labels of the previous run and attaching them to the current one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABEL_KEYS = ["type_id", "category_id", "customer_id"]
PREV_BANDS = ["recency_band", "frequency_band", "monetary_band"]


def with_type(snapshot: DataFrame, type_id: int = 1) -> DataFrame:
    """A flat snapshot has no level column; its categories are level 1."""
    if "type_id" in snapshot.columns:
        return snapshot
    return snapshot.withColumn("type_id", F.lit(type_id).cast("int"))


def previous_labels(snapshot: DataFrame, with_bands: bool) -> DataFrame:
    """Distinct (type, category, customer, code[, bands]) of a stored snapshot.

    Exact repeats collapse; a key stored with two codes keeps both rows,
    which the history join then reports as two rows, as stored.
    """
    cols = [*LABEL_KEYS, "segment_code", *(PREV_BANDS if with_bands else [])]
    # Partitioning on the join key first lets the de-duplication and the
    # history join share one shuffle of the stored snapshot.
    return with_type(snapshot).select(*cols).repartition(*LABEL_KEYS).distinct()


def attach_previous(current: DataFrame, labels: DataFrame, with_bands: bool) -> DataFrame:
    """Left join on (type, category, customer) with plain equality, so a NULL
    customer never matches; adds prev_segment_code[, prev_*_band]."""
    prev = labels.select(
        *LABEL_KEYS,
        F.col("segment_code").alias("prev_segment_code"),
        *([F.col(b).alias(f"prev_{b}") for b in PREV_BANDS] if with_bands else []),
    )
    return current.join(prev, LABEL_KEYS, "left")


def attach_previous_code(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Left join of the previous run's distinct codes on (category, customer)."""
    return attach_previous(with_type(current), previous_labels(previous, with_bands=False), with_bands=False)


def attach_previous_bands(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Left join of the previous run's distinct codes and bands on (level, category, customer)."""
    return attach_previous(current, previous_labels(previous, with_bands=True), with_bands=True)


def migration_counts(snapshot: DataFrame, group: list[str]) -> DataFrame:
    """Rows per group, previous code and current code; a NULL previous code is new."""
    return snapshot.groupBy(*group, "prev_segment_code", "segment_code").agg(F.count(F.lit(1)).alias("customers"))
