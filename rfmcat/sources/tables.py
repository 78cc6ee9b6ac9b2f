"""Readers of the segmentation's input tables.

Every table is read with its declared schema (never an inferred one), from a
folder holding one Parquet table per name (``<root>/<name>.parquet``) or from
a catalog database.  Column selection and filters applied afterwards are
pushed into the Parquet scan by the optimizer.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rfmcat.operators.scoring import Scores
from rfmcat.schemas import ORDER_LINES, TABLES


@dataclass(frozen=True)
class TableSet:
    """Input tables of one data set.

    ``root`` is a folder of Parquet tables, or ``catalog:<database>`` to read
    tables registered in the session catalog.
    """

    spark: SparkSession
    root: str

    def read(self, name: str) -> DataFrame:
        schema = TABLES[name]
        if self.root.startswith("catalog:"):
            db = self.root.split(":", 1)[1]
            df = self.spark.table(f"{db}.{name}")
            return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        return self.spark.read.schema(schema).parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    def read_as(self, name: str, schema: T.StructType) -> DataFrame:
        """Read a table stored under ``name`` with another declared schema."""
        return self.spark.read.schema(schema).parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    @property
    def order_lines(self) -> DataFrame:
        return self.read("order_lines")

    @property
    def product_dim(self) -> DataFrame:
        return self.read("product_dim")

    @property
    def calendar_dim(self) -> DataFrame:
        return self.read("calendar_dim")

    @property
    def recency_scores(self) -> DataFrame:
        return self.read("recency_scores")

    @property
    def frequency_scores(self) -> DataFrame:
        return self.read("frequency_scores")

    @property
    def monetary_scores(self) -> DataFrame:
        return self.read("monetary_scores")

    @property
    def campaign_contacts(self) -> DataFrame:
        return self.read("campaign_contacts")

    @property
    def flat_previous(self) -> DataFrame:
        return self.read("rfm_level1_prev")

    @property
    def detail_previous(self) -> DataFrame:
        return self.read("rfm_detail_prev")


def calendar_today(calendar: DataFrame) -> dt.date:
    """The calendar's reference day: the one date with day lag 0."""
    rows = calendar.where(F.col("day_lag") == 0).select("calendar_date").distinct().limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"the calendar must have exactly one day with lag 0, found {len(rows)}")
    return rows[0][0]


def default_calendar(spark: SparkSession, today: dt.date, days: int = 1500) -> DataFrame:
    """A calendar of ``days`` + 1 days ending on ``today``, for data sets without one."""
    return (
        spark.range(0, days + 1)
        .select(F.col("id").cast("int").alias("day_lag"))
        .withColumn("calendar_date", F.date_sub(F.lit(today), F.col("day_lag")))
        .select(
            (F.year("calendar_date") * 10000 + F.month("calendar_date") * 100 + F.dayofmonth("calendar_date"))
            .cast("int")
            .alias("date_id"),
            "calendar_date",
            "day_lag",
        )
    )


def default_scores(spark: SparkSession, metric: str) -> DataFrame:
    """Band-to-score lookup when none is given: recency band 10 scores 5 and
    band 50 scores 1; frequency and monetary band 10 score 1 and band 50 score 5."""
    bands = spark.range(1, 6).select((F.col("id") * 10).cast("int").alias("band_id"))
    score = (F.lit(6) - F.col("band_id") / 10) if metric == "recency" else F.col("band_id") / 10
    return bands.select("band_id", score.cast("int").alias("score"))


def _read(
    spark: SparkSession, src: str, schema: T.StructType, columns: dict[str, str] | None, defaults: dict[str, str | None] | None = None
) -> DataFrame:
    """Read ``src`` (a Parquet path, or ``catalog:<db>.<table>``) and shape it to
    ``schema``; ``columns`` maps our column names to the source's names.

    Names match in any case.  A column that the source lacks takes the column
    that ``defaults`` names for it, or NULL where that is None; a missing column
    without a default makes the read fail.
    """
    df = spark.table(src.split(":", 1)[1]) if src.startswith("catalog:") else spark.read.parquet(src)
    present = {c.lower(): c for c in df.columns}
    source = {f.name: (columns or {}).get(f.name, f.name) for f in schema.fields}
    for name, default in (defaults or {}).items():
        if source[name].lower() not in present:
            source[name] = default and source[default]
    missing = sorted(c for c in source.values() if c and c.lower() not in present)
    if missing:
        raise ValueError(f"{src} has no column {', '.join(missing)}")

    def value(name: str | None) -> Column:
        return F.lit(None) if name is None else F.col(f"`{present[name.lower()]}`")

    return df.select(*[value(source[f.name]).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_sales(spark: SparkSession, src: str, columns: dict[str, str] | None = None) -> DataFrame:
    """Order lines with the declared columns and types.  Without a catalogue
    key column, ``product_item_id`` takes the item key; a load time is optional."""
    return _read(spark, src, ORDER_LINES, columns, {"product_item_id": "item_id", "loaded_at": None})


def read_products(spark: SparkSession, src: str, columns: dict[str, str] | None = None) -> DataFrame:
    """Catalogue items with their three category levels; names are optional."""
    names = {"level1_name": None, "level2_name": None, "leaf_name": None}
    return _read(spark, src, TABLES["product_dim"], columns, names)


def read_calendar(spark: SparkSession, src: str | None = None, as_of: dt.date | None = None, columns=None) -> DataFrame:
    """The date dimension; without ``src``, a calendar ending on ``as_of``."""
    if src is None:
        if as_of is None:
            raise ValueError("a calendar needs a source or an as_of day")
        return default_calendar(spark, as_of)
    return _read(spark, src, TABLES["calendar_dim"], columns)


def read_scores(spark: SparkSession, src: dict[str, str] | None = None):
    """The three band-to-score lookups (``src`` maps metric to a table path);
    without ``src``, the default scores."""
    def one(metric: str) -> DataFrame:
        if src and metric in src:
            return _read(spark, src[metric], TABLES["recency_scores"], None)
        return default_scores(spark, metric)

    return Scores(one("recency"), one("frequency"), one("monetary"))
