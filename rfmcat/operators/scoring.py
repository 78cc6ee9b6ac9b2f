"""Banding the metrics and turning bands into scores and a segment code."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmcat.config import BAND_IDS, SegmentationConfig
from rfmcat.functions.bands import band_by_bounds
from rfmcat.functions.codes import segment_code
from rfmcat.operators.cuts import cut_column


@dataclass(frozen=True)
class Scores:
    """The three band-to-score lookup tables."""

    recency: DataFrame
    frequency: DataFrame
    monetary: DataFrame


def recency_band_quantile(config: SegmentationConfig):
    return band_by_bounds(F.col("recency"), [F.col(cut_column("recency", p)) for p in config.recency_percentiles])


def recency_band_fixed(config: SegmentationConfig):
    return band_by_bounds(F.col("recency"), list(config.recency_limits))


def frequency_band(config: SegmentationConfig):
    return band_by_bounds(F.col("frequency"), [F.col(cut_column("frequency", p)) for p in config.frequency_percentiles])


def monetary_band(config: SegmentationConfig):
    return band_by_bounds(F.col("monetary"), [F.col(cut_column("monetary", p)) for p in config.monetary_percentiles])


def band_recency_quantile(df: DataFrame, config: SegmentationConfig) -> DataFrame:
    """Add ``recency_band`` against the row's recency cuts; 10 is most recent."""
    return df.withColumn("recency_band", recency_band_quantile(config))


def band_recency_fixed(df: DataFrame, config: SegmentationConfig) -> DataFrame:
    """Add ``recency_band`` against fixed, inclusive day limits."""
    return df.withColumn("recency_band", recency_band_fixed(config))


def band_frequency(df: DataFrame, config: SegmentationConfig) -> DataFrame:
    """Add ``frequency_band`` against the row's order-count cuts; 50 is most orders."""
    return df.withColumn("frequency_band", frequency_band(config))


def band_monetary(df: DataFrame, config: SegmentationConfig) -> DataFrame:
    """Add ``monetary_band`` against the row's spend cuts; NULL spend gives 50."""
    return df.withColumn("monetary_band", monetary_band(config))


def band_metrics(with_cuts: DataFrame, config: SegmentationConfig) -> DataFrame:
    """Add recency_band, frequency_band and monetary_band.

    Recency is banded against the category's own cuts or against fixed day
    limits; frequency and monetary always against the category's cuts.
    """
    recency = recency_band_quantile(config) if config.recency_rule == "quantile" else recency_band_fixed(config)
    return with_cuts.select(
        "*",
        recency.alias("recency_band"),
        frequency_band(config).alias("frequency_band"),
        monetary_band(config).alias("monetary_band"),
    )


def band_scores(recency_scores: DataFrame, frequency_scores: DataFrame, monetary_scores: DataFrame) -> DataFrame:
    """The three band-to-score lookups as one table: metric, band_id, score."""
    parts = [
        t.select(F.lit(name).alias("metric"), "band_id", "score")
        for name, t in (("recency", recency_scores), ("frequency", frequency_scores), ("monetary", monetary_scores))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def attach_scores(
    banded: DataFrame,
    recency_scores: DataFrame,
    frequency_scores: DataFrame,
    monetary_scores: DataFrame,
    broadcast_rows: int,
) -> DataFrame:
    """Look up each band's score (inner joins: a band without a score row
    drops the customer row) and add ``segment_code``.

    Only rows of the five band ids can match, and band ids are unique in a
    score table, so each lookup side is at most five rows and is broadcast.
    """
    out = banded
    for metric, table in (("recency", recency_scores), ("frequency", frequency_scores), ("monetary", monetary_scores)):
        lookup = table.where(F.col("band_id").isin(list(BAND_IDS))).select(
            F.col("band_id").alias(f"{metric}_band"), F.col("score").alias(f"_{metric}_score")
        )
        out = out.join(F.broadcast(lookup), f"{metric}_band", "inner")
    return out.withColumn(
        "segment_code", segment_code(F.col("_recency_score"), F.col("_frequency_score"), F.col("_monetary_score"))
    ).drop("_recency_score", "_frequency_score", "_monetary_score")
