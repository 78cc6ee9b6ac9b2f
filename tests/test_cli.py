"""The command line runs the daily job into a persistent store; a same-day
re-run replaces that day and the next day takes it as history."""

import tempfile

from rfmcat.cli import main
from rfmcat.config import FLAT
from rfmcat.plans.runs import snapshot_store
from rfmcat.schemas import DASHBOARD
from rfmcat.sources.snapshots import SnapshotStore
from tests.conftest import data_dir


def test_daily_flat_runs_twice_and_chains_history(spark):
    store_dir = tempfile.mkdtemp(prefix="rfmcat-cli-") + "/flat"
    tables = data_dir("sf0.001")
    main(["daily-flat", "--tables", tables, "--store", store_dir, "--as-of", "2026-06-29"])
    main(["daily-flat", "--tables", tables, "--store", store_dir])
    main(["daily-flat", "--tables", tables, "--store", store_dir])
    store = snapshot_store(spark, store_dir, FLAT)
    assert store.dates() == [20260629, 20260630]
    before = {(r.category_id, r.customer_id): r.segment_code for r in store.read(20260629).collect()}
    today = store.read(20260630).collect()
    assert today and all(r.prev_segment_code == before.get((r.category_id, r.customer_id)) for r in today)


def test_a_night_publishes_the_dashboard(spark):
    warehouse = tempfile.mkdtemp(prefix="rfmcat-cli-")
    main(["night", "--tables", data_dir("sf0.001"), "--warehouse", warehouse])
    published = SnapshotStore(spark, f"{warehouse}/dashboard", DASHBOARD)
    assert published.dates() == [20260630] and published.latest().count() > 0
