"""Metrics of many run dates equal those of each run's own window, taken alone."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rfmcat.functions.dates import key_of
from rfmcat.operators.lines import Run, filter_lookback
from rfmcat.operators.metrics import group_metrics
from rfmcat.operators.run_dates import metrics_of_runs
from rfmcat.plans.runs import code_tenure

START = dt.date(2024, 1, 1)
SCHEMA = "type_id int, category_id int, customer_id bigint, order_id bigint, date_id int, nmv decimal(18,4), loaded_key int"


def rows_of(df):
    return sorted((tuple(r) for r in df.select("run_date", "type_id", "category_id", "customer_id", "recency", "frequency", "monetary").collect()), key=str)


def run(day, length):
    date = START + dt.timedelta(days=day)
    return Run(date, key_of(date - dt.timedelta(days=length)))


@pytest.fixture(scope="module")
def lines(spark):
    """Made-up lines: few customers and orders, so that orders have several days, with
    days apart by more than a window; NULL customers, orders, values and load days."""
    rng = random.Random(5)
    rows = []
    for _ in range(600):
        day = rng.randrange(0, 60)
        rows.append(
            (
                1,
                rng.choice([1, 2]),
                rng.choice([None, 1, 2, 3, 4, 5, 6, 7]),
                rng.choice([None, *range(40)]),
                key_of(START + dt.timedelta(days=day)),
                rng.choice([None, Decimal(rng.randrange(-500, 5000)) / 100]),
                rng.choice([None, key_of(START + dt.timedelta(days=day + rng.randrange(0, 30)))]),
            )
        )
    rows.append((1, 3, 9, 900, key_of(START), None, None))  # a single line without a value
    return spark.createDataFrame(rows, SCHEMA).cache()


# Daily runs, runs further apart than their windows are long, and a single one.
@pytest.mark.parametrize("runs", [[run(d, 9) for d in range(20, 40)], [run(d, 4) for d in (5, 20, 50)], [run(30, 10)]])
def test_each_run_equals_its_own_window(spark, lines, runs):
    alone = [group_metrics(filter_lookback(lines, r.cutoff_key, r.run_key), ["type_id", "category_id"], r.run_date) for r in runs]
    assert rows_of(metrics_of_runs(lines, runs)) == sorted((row for df in alone for row in rows_of(df)), key=str)

    future = [group_metrics(filter_lookback(lines, r.cutoff_key, None), ["type_id", "category_id"], r.run_date) for r in runs]
    assert rows_of(metrics_of_runs(lines, runs, exclude_future=False)) == sorted((row for df in future for row in rows_of(df)), key=str)


def test_lines_count_from_the_day_they_are_known(spark, lines):
    runs = [run(d, 12) for d in range(15, 45, 3)]
    alone = [
        group_metrics(filter_lookback(lines, r.cutoff_key, r.run_key).where(F.col("loaded_key") <= r.run_key), ["type_id", "category_id"], r.run_date)
        for r in runs
    ]
    assert rows_of(metrics_of_runs(lines, runs, known_key="loaded_key")) == sorted((row for df in alone for row in rows_of(df)), key=str)


def test_no_lines_and_runs_out_of_order(spark, lines):
    assert metrics_of_runs(lines.limit(0), [run(20, 5), run(21, 5)]).count() == 0
    for runs in ([], [run(21, 5), run(20, 5)], [run(20, 5), run(21, 9)]):
        with pytest.raises(ValueError):
            metrics_of_runs(lines, runs)


def test_tenure_counts_the_last_runs_with_the_code_of_the_last(spark):
    keys = list(range(1, 71))
    stays = {1: range(1, 71), 2: range(3, 71), 3: [*range(1, 60), *range(61, 71)], 4: range(1, 70), 5: [70]}
    rows = [(k, 1, customer, 555) for customer, runs in stays.items() for k in runs] + [(70, 1, None, 555), (69, 1, 5, 111)]
    tenure = code_tenure(spark.createDataFrame(rows, "date_id int, category_id int, customer_id long, segment_code int"), keys)
    assert {r.customer_id: r.tenure_days for r in tenure.collect()} == {1: 70, 2: 68, 3: 10, 5: 1}
    assert "Join" not in tenure._jdf.queryExecution().executedPlan().toString()
