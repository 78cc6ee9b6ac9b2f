"""Continuous refresh of the flat segmentation from streamed order lines.

After every micro-batch the segmentation is computed anew from all day totals
streamed so far (cuts always over each category's whole current population,
never over one batch) and published as a complete replacement.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rfmcat.config import SegmentationConfig
from rfmcat.operators.lines import Run
from rfmcat.plans import segmentation as seg
from rfmcat.schemas import snapshot_schema
from rfmcat.sources.snapshots import SnapshotStore
from rfmcat.streaming.metrics import current_metrics, start_metrics_stream, totals_store


def start_segment_refresh(
    spark: SparkSession,
    stream: DataFrame,
    bridge: DataFrame,
    products: DataFrame,
    scores: seg.Scores,
    run_now: Callable[[], Run],
    previous: DataFrame | None,
    config: SegmentationConfig,
    workspace: str,
    available_now: bool = True,
):
    """Start the stream; returns (query, day-totals store, segments store).

    ``run_now`` gives the run to score for and is asked after every batch, so a
    stream that runs past midnight moves on to the new day.
    """
    base = workspace.rstrip("/")
    totals = totals_store(spark, f"{base}/day_totals")
    segments = SnapshotStore(spark, f"{base}/segments", snapshot_schema(config.flat), key_name="batch")

    def refresh(batch_id: int) -> None:
        run = run_now()
        scored = seg.score_metrics(current_metrics(totals, run, config), scores, [run], config)
        rows = seg.project_snapshot(seg.with_history(scored, previous, config), config)
        segments.write(rows, batch_id, config.file_rows)

    query = start_metrics_stream(stream, bridge, products, config, totals, f"{base}/checkpoint", refresh, available_now)
    return query, totals, segments
