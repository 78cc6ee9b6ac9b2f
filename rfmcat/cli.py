"""Command line: run the daily jobs against a persistent snapshot store, or
write any query's result as a Parquet table.

    python -m rfmcat daily-flat --tables /data/shop --store /warehouse/rfm_level1
    python -m rfmcat daily-hierarchy --tables /data/shop --store /warehouse/rfm_detail --as-of 2026-06-30
    python -m rfmcat replay-flat --tables /data/shop --store /warehouse/rfm_level1 --days 7
    python -m rfmcat night --tables /data/shop --warehouse /warehouse/rfm
    python -m rfmcat query segment_summary --tables /data/shop --out /warehouse/segment_summary
    python -m rfmcat stream-ingest --landing /landing/order_lines --target /warehouse/order_lines
    python -m rfmcat stream-flat --landing /landing/order_lines --tables /data/shop --workspace /warehouse/rfm_live

The daily jobs take their history from the store's newest complete snapshot
dated before the run, so a re-run of the same day is idempotent.  ``night`` loads new
order lines, scores all levels and publishes the dashboard table; after a stop, the
same command finishes the night.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from rfmcat.config import FLAT, HIERARCHY
from rfmcat.plans import campaigns, history, quality, reports, runs, segments
from rfmcat.plans.inputs import Inputs
from rfmcat.plans.nightly import Night
from rfmcat.streaming.ingest import order_line_stream, start_ingest_streams
from rfmcat.streaming.refresh import start_segment_refresh


def _query(name: str):
    for module in (segments, history, runs, reports, quality, campaigns):
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise SystemExit(f"unknown query {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rfmcat", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("daily-flat", "daily-hierarchy", "replay-flat", "replay-hierarchy"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True, help="folder of input tables, or catalog:<database>")
        p.add_argument("--store", required=True, help="snapshot store folder")
        p.add_argument("--as-of", type=dt.date.fromisoformat, help="run date (default: the calendar's day 0)")
        if name.startswith("replay"):
            p.add_argument("--days", type=int, default=7)
    night = sub.add_parser("night", help="load new order lines, score customers and publish the dashboard table")
    night.add_argument("--tables", required=True)
    night.add_argument("--warehouse", required=True, help="folder of the tables that the nights build up")
    night.add_argument("--as-of", type=dt.date.fromisoformat, help="the night's date (default: the calendar's day 0)")
    si = sub.add_parser("stream-ingest", help="load landed order-line files into the accepted table and quarantine")
    si.add_argument("--landing", required=True)
    si.add_argument("--target", required=True)
    si.add_argument("--once", action="store_true", help="process what has landed, then stop")
    sf = sub.add_parser("stream-flat", help="keep the flat segmentation current from landed order-line files")
    sf.add_argument("--landing", required=True)
    sf.add_argument("--tables", required=True)
    sf.add_argument("--workspace", required=True)
    sf.add_argument("--once", action="store_true", help="process what has landed, then stop")
    q = sub.add_parser("query")
    q.add_argument("name")
    q.add_argument("--tables", required=True)
    q.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"rfmcat-{args.command}").getOrCreate()
    if args.command == "query":
        _query(args.name)(spark, args.tables).write.mode("errorifexists").parquet(args.out)
        return
    if args.command == "stream-ingest":
        for query in start_ingest_streams(order_line_stream(spark, args.landing), args.target, args.once):
            query.awaitTermination()
        return
    if args.command == "stream-flat":
        inputs = Inputs.load(spark, args.tables)
        query, _, _ = start_segment_refresh(
            spark, order_line_stream(spark, args.landing), inputs.bridge(FLAT), inputs.products, inputs.scores,
            lambda: Inputs.load(spark, args.tables).run, inputs.tables.flat_previous, FLAT, args.workspace, args.once,
        )
        query.awaitTermination()
        return
    if args.command == "night":
        inputs = Inputs.load(spark, args.tables)
        Night(inputs, args.warehouse).run(args.as_of or inputs.today)
        return
    config = FLAT if args.command.endswith("flat") else HIERARCHY
    inputs = Inputs.load(spark, args.tables, args.as_of)
    store = runs.snapshot_store(spark, args.store, config)
    if args.command.startswith("daily"):
        rows = runs.run_snapshot(inputs, config, store).count()
        print(f"wrote {rows} rows for {inputs.run.run_key} to {args.store}")
    else:
        out = runs.replay(inputs, config, store, runs.daily_runs(inputs, args.days, inputs.run.run_date))
        print(f"stored {out.count()} rows for {args.days} days under {args.store}")


if __name__ == "__main__":
    main()
