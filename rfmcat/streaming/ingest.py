"""Streaming load of order lines into the accepted table and the quarantine.

Two file-sink queries read the same source: accepted lines are written
partitioned by ``date_id``, unreadable date keys go to the quarantine with
their reason.  File sinks commit each batch in their metadata log, so
readers see only whole batches and a restart neither loses nor duplicates
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rfmcat.schemas import ORDER_LINES
from rfmcat.sources.ingest import accepted_lines, quarantined_lines


def start_ingest_streams(stream: DataFrame, target: str, available_now: bool = True):
    """Start both sinks under ``target``; returns the two streaming queries."""
    base = target.rstrip("/")
    queries = []
    for name, rows, parts in (
        ("accepted", accepted_lines(stream), ["date_id"]),
        ("quarantine", quarantined_lines(stream), []),
    ):
        writer = (
            rows.writeStream.format("parquet")
            .option("path", f"{base}/{name}")
            .option("checkpointLocation", f"{base}/_checkpoints/{name}")
            .outputMode("append")
        )
        if parts:
            writer = writer.partitionBy(*parts)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        queries.append(writer.start())
    return queries


def order_line_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Order lines arriving as Parquet files in ``landing``, read with their
    declared schema, oldest files first; a batch takes all that have landed, or
    at most ``files_per_batch`` of them."""
    reader = spark.readStream.schema(ORDER_LINES)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)
