"""The standing order-line table: stopped, repeated and competing loads, on rows made up for the test."""

import datetime as dt
import tempfile
from collections import Counter

import pytest

from rfmcat.schemas import ORDER_LINES
from rfmcat.sources.loads import ACCEPTED, Load, StandingLines

FIRST = dt.date(2026, 5, 31)


def line(order_id, date_id, loaded_at):
    return (1, order_id, 10, 10, date_id, None, 4, loaded_at)


@pytest.fixture
def lines(spark):
    utc = dt.timezone.utc
    rows = [
        line(1, 20260501, dt.datetime(2026, 5, 1, 12, tzinfo=utc)),
        line(1, 20260501, dt.datetime(2026, 5, 1, 12, tzinfo=utc)),
        line(2, 20250230, dt.datetime(2026, 5, 31, 23, 59, 59, tzinfo=utc)),
        line(3, 20260531, dt.datetime(2026, 6, 1, 0, 0, tzinfo=utc)),
        line(4, None, dt.datetime(2026, 6, 1, 9, tzinfo=utc)),
        line(5, 20240101, dt.datetime(2026, 6, 2, 9, tzinfo=utc)),
        line(6, 20260601, None),
    ]
    return spark.createDataFrame(rows, ORDER_LINES)


@pytest.fixture
def table(spark):
    return StandingLines(spark, tempfile.mkdtemp(prefix="rfmcat-lines-"))


def orders(df):
    return Counter((r.order_id, r.load_date.day) for r in df.collect())


def test_every_line_is_loaded_once(lines, table):
    days = [FIRST + dt.timedelta(days=n) for n in range(4)]
    loads = [table.load(lines, day) for day in days]
    assert [(load.accepted, load.quarantined) for load in loads] == [(3, 1), (1, 1), (1, 0), (0, 0)]
    assert orders(table.read()) == {(1, 31): 2, (6, 31): 1, (3, 1): 1, (5, 2): 1}
    assert {(r.order_id, r.reason) for r in table.quarantine().collect()} == {(2, "invalid_date"), (4, "missing_date")}
    assert orders(table.read(FIRST)) == {(1, 31): 2, (6, 31): 1}
    assert table.loads() == loads


def test_a_repeated_load_adds_nothing(lines, table):
    first = table.load(lines, FIRST)
    table.load(lines, dt.date(2026, 6, 1))
    before = orders(table.read())
    assert table.load(lines, FIRST) == first
    assert orders(table.read()) == before


def test_a_stopped_load_is_not_seen(lines, table, monkeypatch):
    table.load(lines, FIRST)

    def stop(load):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped:
        stopped.setattr(table, "_commit", stop)
        with pytest.raises(KeyboardInterrupt):
            table.load(lines, dt.date(2026, 6, 1))
    assert orders(table.read()) == {(1, 31): 2, (6, 31): 1}
    assert table.quarantine().count() == 1
    table.load(lines, dt.date(2026, 6, 1))
    assert orders(table.read()) == {(1, 31): 2, (6, 31): 1, (3, 1): 1}


def test_of_two_jobs_with_the_same_load_one_commits(lines, table):
    first = table.load(lines, FIRST)
    other = Load(first.load_date, "load_date=2026-05-31/attempt=other", first.loaded_to, 9, 9)
    assert table._commit(other) == first
    assert table.loads() == [first]


def test_nothing_loaded_yet(table):
    assert table.read().collect() == [] and table.quarantine().collect() == [] and table.loads() == []
    assert ACCEPTED not in table.read().columns
