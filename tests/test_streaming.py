"""Streamed metrics and the streamed load equal their batch versions, also
across a restart from the recorded progress."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from rfmcat.config import FLAT
from rfmcat.operators.bridge import product_bridge
from rfmcat.plans import segmentation as seg
from rfmcat.sources.ingest import accepted_lines, read_accepted
from rfmcat.streaming.ingest import order_line_stream, start_ingest_streams
from rfmcat.streaming.metrics import current_metrics, start_metrics_stream, totals_store
from tests.test_golden import AS_OF, SALES, make_inputs

# Made-up rows for the test: two unreadable date keys and a late extra line of order 8.
EXTRA = [(1, 30, 1, 20250230, 5, 4), (2, 31, 1, None, 5, 4), (3, 8, 1, 20240530, 1, 4)]


def land(lines, folder, parts):
    ordered = lines.withColumn("_n", F.monotonically_increasing_id())
    for i in range(parts):
        ordered.where(F.col("_n") % parts == i).drop("_n").coalesce(1).write.mode("append").parquet(folder)


def test_streamed_metrics_equal_batch_after_restart(spark):
    lines, products, _ = make_inputs(spark, sales=SALES + EXTRA)
    work = tempfile.mkdtemp(prefix="rfmcat-stream-")
    run = seg.resolve_run(None, AS_OF, 750)
    bridge = product_bridge(products, FLAT.levels)
    store = totals_store(spark, f"{work}/day_totals")

    def consume():
        start_metrics_stream(
            order_line_stream(spark, f"{work}/landing", files_per_batch=1), bridge, products, FLAT, store, f"{work}/ckpt"
        ).awaitTermination()

    first, second = lines.randomSplit([0.5, 0.5], seed=3)
    land(first, f"{work}/landing", 2)
    consume()
    land(second, f"{work}/landing", 2)
    consume()

    batch = seg.customer_metrics(seg.segmentation_lines(lines, products, FLAT), bridge, [run], FLAT)
    cols = ["type_id", "category_id", "customer_id", "recency", "frequency", "monetary"]
    assert sorted(map(tuple, current_metrics(store, run, FLAT).select(cols).collect()), key=str) == sorted(
        map(tuple, batch.select(cols).collect()), key=str
    )


def test_streamed_lines_follow_the_date(spark):
    """A line dated tomorrow counts from tomorrow on, and one at the window's edge leaves it."""
    today = seg.resolve_run(None, AS_OF, 750)
    tomorrow = seg.resolve_run(None, AS_OF + dt.timedelta(days=1), 750)
    # Made-up sales for the test: a repeat customer, with orders at both ends of the window.
    sales = [(70, 900, 1, today.cutoff_key, 10, 4), (70, 901, 1, today.run_key, 20, 4), (70, 902, 1, tomorrow.run_key, 30, 4)]
    lines, products, _ = make_inputs(spark, sales=sales)
    work = tempfile.mkdtemp(prefix="rfmcat-stream-")
    totals = totals_store(spark, f"{work}/day_totals")
    land(lines, f"{work}/landing", 1)
    for _ in range(2):  # the second start finds nothing new
        start_metrics_stream(
            order_line_stream(spark, f"{work}/landing"), product_bridge(products, FLAT.levels), products, FLAT, totals, f"{work}/ckpt"
        ).awaitTermination()
    for run, spend in ((today, 30), (tomorrow, 50)):
        rows = current_metrics(totals, run, FLAT).where("customer_id = 70").collect()
        assert rows and all((r.recency, r.frequency, r.monetary) == (0, 2, spend) for r in rows)


def test_streamed_load_equals_batch_load(spark):
    lines, _, _ = make_inputs(spark, sales=SALES + EXTRA)
    work = tempfile.mkdtemp(prefix="rfmcat-ingest-")
    land(lines, f"{work}/landing", 3)
    for query in start_ingest_streams(order_line_stream(spark, f"{work}/landing"), f"{work}/tables"):
        query.awaitTermination()
    streamed = sorted(map(tuple, read_accepted(spark, f"{work}/tables/accepted").collect()), key=str)
    assert streamed == sorted(map(tuple, accepted_lines(lines).collect()), key=str)
    quarantine = spark.read.parquet(f"{work}/tables/quarantine").select("reason").collect()
    assert sorted(r.reason for r in quarantine) == ["invalid_date", "missing_date"]
