"""Per-category customer metrics kept current from a stream of order lines.

Each micro-batch sums its lines per category, customer, order and day and adds
these few rows to a :class:`SnapshotStore` keyed by batch id; nothing stored
before is rewritten, and a repeated batch replaces its own rows.  The metrics of
any run date follow from the stored totals: the window is applied when they are
read, so lines dated after today count once their day has come, and lines leave
when the window has passed them.  Progress is recorded in the query's checkpoint
folder, so a restart neither loses nor double-counts lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rfmcat.config import SegmentationConfig
from rfmcat.functions.dates import is_valid_key
from rfmcat.operators.lines import Run
from rfmcat.plans.segmentation import run_metrics, segmentation_lines, totals_per_day
from rfmcat.sources.snapshots import SnapshotStore

DAY_TOTALS = T.StructType(
    [
        T.StructField("type_id", T.IntegerType(), True),
        T.StructField("category_id", T.IntegerType(), True),
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("order_id", T.LongType(), True),
        T.StructField("date_id", T.IntegerType(), True),
        T.StructField("nmv", T.DecimalType(28, 4), True),
    ]
)


def totals_store(spark: SparkSession, root: str) -> SnapshotStore:
    """Where the stream keeps its day totals."""
    return SnapshotStore(spark, root, DAY_TOTALS, key_name="batch")


def current_metrics(totals: SnapshotStore, run: Run, config: SegmentationConfig) -> DataFrame:
    """The metrics of ``run`` from everything streamed so far."""
    return run_metrics(totals.history(), run, config)


def start_metrics_stream(
    stream: DataFrame,
    bridge: DataFrame,
    products: DataFrame,
    config: SegmentationConfig,
    totals: SnapshotStore,
    checkpoint: str,
    on_refresh: Callable[[int], None] | None = None,
    available_now: bool = True,
):
    """Start the stream; every batch adds its day totals to ``totals``.

    ``on_refresh(batch_id)`` runs after each batch, e.g. to score the segments
    again.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        lines = segmentation_lines(batch, products, config).where(is_valid_key("date_id"))
        lines = lines.select("customer_id", "order_id", "item_id", "date_id", "nmv")
        totals.write(totals_per_day(lines, bridge, config), batch_id)
        if on_refresh is not None:
            on_refresh(batch_id)

    writer = stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
