"""Loading raw order lines: enforce the schema, quarantine unreadable dates,
store the rest partitioned by day.

A line is accepted when its ``date_id`` is a real ``yyyyMMdd`` day (years
1900-2099); otherwise it goes to the quarantine with reason
``missing_date`` or ``invalid_date``.  Nothing else is changed or dropped,
so accepted plus quarantined rows account for every input row once.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rfmcat.functions.dates import is_valid_key
from rfmcat.runtime import default_parallelism
from rfmcat.schemas import ORDER_LINE_COLUMNS, ORDER_LINES

log = logging.getLogger("rfmcat.ingest")

QUARANTINE = T.StructType([*ORDER_LINES.fields, T.StructField("reason", T.StringType(), True)])


def accepted_lines(lines: DataFrame) -> DataFrame:
    """Lines whose date key is a real day."""
    return lines.where(is_valid_key("date_id"))


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines whose date key is missing or not a real day, with the reason."""
    reason = F.when(F.col("date_id").isNull(), F.lit("missing_date")).otherwise(F.lit("invalid_date"))
    return lines.where(~is_valid_key("date_id")).select(*ORDER_LINE_COLUMNS, reason.alias("reason"))


def by_day_layout(lines: DataFrame, slices: int | None = None) -> DataFrame:
    """Arrange accepted lines for a write partitioned by ``date_id``.

    Range partitioning on (date_id, row hash) gives tasks of even size: small
    days share a task and a very large day is split over several, and each
    task writes a contiguous run of days, so few files stay open.
    """
    n = slices or default_parallelism(lines.sparkSession)
    spread = F.xxhash64(*[F.col(c) for c in ORDER_LINE_COLUMNS])
    return lines.repartitionByRange(n, F.col("date_id"), spread).sortWithinPartitions("date_id")


@dataclass(frozen=True)
class IngestResult:
    accepted_path: str
    quarantine_path: str
    accepted: int
    quarantined: int


def ingest_order_lines(spark: SparkSession, lines: DataFrame, target: str, slices: int | None = None) -> IngestResult:
    """Write accepted lines to ``<target>/accepted`` (partitioned by date_id)
    and quarantined lines to ``<target>/quarantine``; return both counts,
    read from what was written."""
    base = target.rstrip("/")
    accepted_path, quarantine_path = f"{base}/accepted", f"{base}/quarantine"
    typed = lines.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in ORDER_LINES.fields])
    by_day_layout(accepted_lines(typed), slices).write.mode("errorifexists").partitionBy("date_id").parquet(accepted_path)
    quarantined_lines(typed).write.mode("errorifexists").parquet(quarantine_path)
    result = IngestResult(
        accepted_path,
        quarantine_path,
        read_accepted(spark, accepted_path).count(),
        spark.read.schema(QUARANTINE).parquet(quarantine_path).count(),
    )
    log.info("accepted %d order lines into %s, quarantined %d into %s",
             result.accepted, accepted_path, result.quarantined, quarantine_path)
    return result


def read_accepted(spark: SparkSession, path: str) -> DataFrame:
    """Read stored accepted lines back with their declared schema and column order."""
    return spark.read.schema(ORDER_LINES).parquet(path).select(*ORDER_LINE_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(QUARANTINE).parquet(path).select(*QUARANTINE.fieldNames())
