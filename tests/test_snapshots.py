"""Dated snapshot storage and the jobs that write it: first and second runs,
same-day re-runs, stopped writes, empty results and replays."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from rfmcat.config import FLAT
from rfmcat.plans import segmentation as seg
from rfmcat.schemas import FLAT_SNAPSHOT
from rfmcat.sources.snapshots import SnapshotStore
from tests.test_golden import AS_OF, FLAT_COLS, FLAT_EXPECTED, as_tuples, make_inputs


def store(spark):
    return SnapshotStore(spark, tempfile.mkdtemp(prefix="rfmcat-store-"), FLAT_SNAPSHOT)


def run_into(spark, st, as_of=AS_OF, lines=None):
    base_lines, prods, scores = make_inputs(spark)
    run = seg.resolve_run(None, as_of, 750)
    prev_key = st.latest_before(run.run_key)
    previous = None if prev_key is None else st.read(prev_key)
    rows = seg.rfm_flat(base_lines if lines is None else lines, prods, run, previous, scores)
    st.write(rows, run.run_key, FLAT.file_rows)
    return st.read(run.run_key)


def test_first_run_has_no_history_and_second_run_has_it(spark):
    st = store(spark)
    first = run_into(spark, st, AS_OF - dt.timedelta(days=1))
    assert all(r.prev_segment_code is None for r in first.collect())
    second = run_into(spark, st)
    assert as_tuples(second, FLAT_COLS) == FLAT_EXPECTED
    prev = {(r.category_id, r.customer_id): r.segment_code for r in first.collect()}
    for r in second.collect():
        assert r.prev_segment_code == prev.get((r.category_id, r.customer_id))
    assert st.dates() == [20240629, 20240630]


def test_same_day_rerun_is_idempotent_and_keeps_earlier_dates(spark):
    st = store(spark)
    run_into(spark, st, AS_OF - dt.timedelta(days=1))
    earlier = sorted(map(tuple, st.read(20240629).collect()))
    once = sorted(map(tuple, run_into(spark, st).collect()))
    twice = sorted(map(tuple, run_into(spark, st).collect()))
    assert once == twice
    assert sorted(map(tuple, st.read(20240629).collect())) == earlier
    assert st.history().count() == len(earlier) + len(once)


def test_uncommitted_output_is_ignored(spark):
    st = store(spark)
    rows = spark.createDataFrame([(20240630, 1, 1, 1, 2, None, 10, 10, 10, 111, None)], FLAT_SNAPSHOT)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        st.write(rows, 20240630)
    finally:
        conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    assert st.dates() == []
    assert st.read_previous(20240701).count() == 0
    out = run_into(spark, st)
    assert as_tuples(out, FLAT_COLS) == FLAT_EXPECTED


def test_empty_result_is_a_complete_empty_snapshot(spark):
    st = store(spark)
    lines, _, _ = make_inputs(spark)
    out = run_into(spark, st, lines=lines.where(F.lit(False)))
    assert out.count() == 0
    assert st.dates() == [20240630]
    assert out.columns == FLAT_SNAPSHOT.fieldNames()


def test_stopped_replay_resumes_from_the_last_complete_day(spark):
    from rfmcat.plans.runs import replay
    from tests.test_golden import make_inputs as fixture

    class FixtureInputs:
        def __init__(self):
            self.lines, self.products, self.scores = fixture(spark)

        def bridge(self, config):
            from rfmcat.operators.bridge import product_bridge
            return product_bridge(self.products, config.levels)

    runs = [seg.resolve_run(None, AS_OF - dt.timedelta(days=i), 750) for i in reversed(range(4))]
    whole = store(spark)
    all_at_once = sorted(map(tuple, replay(FixtureInputs(), FLAT, whole, runs).collect()))

    stopped = store(spark)
    replay(FixtureInputs(), FLAT, stopped, runs[:2])
    resumed = sorted(map(tuple, replay(FixtureInputs(), FLAT, stopped, runs).collect()))
    assert resumed == all_at_once
    assert stopped.dates() == [r.run_key for r in runs]
    with_prev = [r for r in all_at_once if r[0] != runs[0].run_key]
    assert with_prev and all(r[-1] is not None for r in with_prev if r[2] in (1, 3))


def test_replay_takes_history_from_a_day_stored_in_between(spark):
    from rfmcat.plans.runs import replay

    class FixtureInputs:
        lines, products, scores = make_inputs(spark)

        def bridge(self, config):
            from rfmcat.operators.bridge import product_bridge
            return product_bridge(self.products, config.levels)

    runs = [seg.resolve_run(None, AS_OF - dt.timedelta(days=i), 750) for i in reversed(range(3))]
    st = store(spark)
    # Made-up codes for the test: a stored day that no scoring would give.
    columns = [f.name for f in FLAT_SNAPSHOT.fields]
    scored = replay(FixtureInputs(), FLAT, store(spark), runs[1:2]).withColumn("segment_code", F.lit(999)).select(columns)
    st.write(scored, runs[1].run_key)
    last = replay(FixtureInputs(), FLAT, st, runs).where(F.col("date_id") == runs[2].run_key).collect()
    assert last and {r.prev_segment_code for r in last} <= {999, None} and any(r.prev_segment_code == 999 for r in last)
