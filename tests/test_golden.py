"""A hand-checked fixture run through both jobs, row by row.

The rows are made up for the test.  Run date 2024-06-30; without a calendar
the window starts 750 days earlier, on 20220611.  They cover the window and
activity boundaries, an order spanning two leaves, an unknown item, a wrong
status, NULL spend and an item with no category.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rfmcat.operators.scoring import Scores
from rfmcat.plans import segmentation as seg
from rfmcat.sources.tables import default_scores

AS_OF = dt.date(2024, 6, 30)

PRODUCTS = [(1, 1, 1, 1), (2, 1, 1, 2), (3, 1, 2, 3), (4, 2, 3, 4), (5, None, None, None)]

# customer, order, item, date key, spend, status
SALES = [
    (1, 1, 1, 20240630, 100, 4),
    (1, 2, 1, 20240521, 50, 4),
    (1, 2, 2, 20240521, 25, 4),
    (1, 3, 2, 20240322, 25, 4),
    (1, 4, 3, 20231213, 300, 4),
    (1, 23, 99, 20240629, 999, 4),
    (2, 5, 1, 20240531, 10, 4),
    (2, 6, 1, 20220611, 20, 4),
    (2, 7, 1, 20220610, 999, 4),
    (3, 8, 1, 20240530, 40, 4),
    (3, 9, 3, 20240501, 60, 4),
    (3, 10, 3, 20240430, 100, 4),
    (4, 11, 2, 20230627, 70, 4),
    (4, 12, 2, 20230527, 30, 4),
    (5, 13, 1, 20230626, 5, 4),
    (5, 14, 1, 20230625, 5, 4),
    (6, 15, 1, 20240625, 80, 4),
    (6, 15, 2, 20240625, 80, 4),
    (6, 16, 1, 20240624, 80, 3),
    (7, 17, 4, 20240401, None, 4),
    (7, 18, 4, 20240331, None, 4),
    (8, 19, 4, 20240302, 15, 4),
    (8, 20, 4, 20240301, 15, 4),
    (9, 21, 5, 20240629, 10, 4),
    (9, 22, 5, 20240628, 10, 4),
]

FLAT_EXPECTED = {
    (1, 1, 0, 4, 500, 10, 30, 30, 533),
    (1, 2, 30, 2, 30, 40, 10, 10, 211),
    (1, 3, 31, 3, 200, 50, 20, 20, 122),
    (1, 4, 369, 2, 100, 50, 10, 10, 111),
    (2, 7, 90, 2, None, 10, 10, 50, 515),
    (2, 8, 120, 2, 30, 50, 10, 10, 111),
}

HIERARCHY_EXPECTED = {
    (1, 1, 1, 0, 4, 500, 10, 30, 30, 533),
    (1, 1, 2, 30, 2, 30, 10, 10, 10, 511),
    (1, 1, 3, 31, 3, 200, 20, 20, 20, 422),
    (1, 1, 4, 369, 2, 100, 50, 10, 10, 111),
    (1, 2, 7, 90, 2, None, 30, 10, 50, 315),
    (1, 2, 8, 120, 2, 30, 40, 10, 10, 211),
    (2, 1, 1, 0, 3, 200, 10, 20, 20, 522),
    (2, 1, 2, 30, 2, 30, 10, 10, 10, 511),
    (2, 1, 4, 369, 2, 100, 50, 10, 10, 111),
    (2, 2, 3, 60, 2, 160, 20, 10, 10, 411),
    (2, 3, 7, 90, 2, None, 30, 10, 50, 315),
    (2, 3, 8, 120, 2, 30, 40, 10, 10, 211),
    (3, 1, 1, 0, 2, 150, 10, 10, 20, 512),
    (3, 1, 2, 30, 2, 30, 10, 10, 10, 511),
    (3, 2, 1, 40, 2, 50, 20, 10, 10, 411),
    (3, 2, 4, 369, 2, 100, 50, 10, 20, 112),
    (3, 3, 3, 60, 2, 160, 20, 10, 10, 411),
    (3, 4, 7, 90, 2, None, 30, 10, 50, 315),
    (3, 4, 8, 120, 2, 30, 40, 10, 10, 211),
}


def make_inputs(spark, sales=SALES, products=PRODUCTS):
    lines = spark.createDataFrame(
        [(c, o, i, i, d, None if v is None else Decimal(v), s, dt.datetime(2024, 7, 1)) for c, o, i, d, v, s in sales],
        "customer_id bigint, order_id bigint, item_id bigint, product_item_id bigint, date_id int, "
        "nmv decimal(18,4), order_status int, loaded_at timestamp",
    )
    prods = spark.createDataFrame(
        [(i, l1, f"L1 {l1}", l2, f"L2 {l2}", leaf, f"Leaf {leaf}") for i, l1, l2, leaf in products],
        "item_id bigint, level1_id int, level1_name string, level2_id int, level2_name string, leaf_id int, leaf_name string",
    )
    scores = Scores(default_scores(spark, "recency"), default_scores(spark, "frequency"), default_scores(spark, "monetary"))
    return lines, prods, scores


def as_tuples(df, cols):
    out = set()
    for r in df.select(*cols).collect():
        out.add(tuple(int(v) if isinstance(v, Decimal) else v for v in r))
    return out


FLAT_COLS = ["category_id", "customer_id", "recency", "frequency", "monetary", "recency_band", "frequency_band", "monetary_band", "segment_code"]


def test_flat_fixture(spark):
    lines, prods, scores = make_inputs(spark)
    run = seg.resolve_run(None, AS_OF, 750)
    assert run.cutoff_key == 20220611
    out = seg.rfm_flat(lines, prods, run, scores=scores)
    assert as_tuples(out, FLAT_COLS) == FLAT_EXPECTED
    assert {r.date_id for r in out.collect()} == {20240630}
    assert all(r.prev_segment_code is None for r in out.collect())


def test_hierarchy_fixture(spark):
    lines, prods, scores = make_inputs(spark)
    out = seg.rfm_hierarchy(lines, prods, seg.resolve_run(None, AS_OF, 750), scores=scores)
    assert as_tuples(out, ["type_id", *FLAT_COLS]) == HIERARCHY_EXPECTED


def test_previous_code_attaches_by_level_category_and_customer(spark):
    lines, prods, scores = make_inputs(spark)
    previous = spark.createDataFrame(
        [(20240629, 1, 1, 1, 311, 10, 10, 10), (20240629, 1, 1, 5, 222, 20, 20, 20)],
        "date_id int, type_id int, category_id int, customer_id bigint, segment_code int, recency_band int, frequency_band int, monetary_band int",
    )
    out = seg.rfm_hierarchy(lines, prods, seg.resolve_run(None, AS_OF, 750), previous=previous, scores=scores)
    with_code = {(r.type_id, r.category_id, r.customer_id): r.prev_segment_code for r in out.collect() if r.prev_segment_code}
    assert with_code == {(1, 1, 1): 311}
    assert not [r for r in out.collect() if r.customer_id == 5]


def test_unknown_catalogue_key_leaves_hierarchy_only(spark):
    lines, prods, scores = make_inputs(spark)
    lines = lines.withColumn("product_item_id", F.when(F.col("order_id") == 5, F.lit(99)).otherwise(F.col("product_item_id")))
    run = seg.resolve_run(None, AS_OF, 750)
    flat = as_tuples(seg.rfm_flat(lines, prods, run, scores=scores), FLAT_COLS)
    detail = seg.rfm_hierarchy(lines, prods, run, scores=scores)
    assert flat == FLAT_EXPECTED
    assert not [r for r in detail.collect() if r.customer_id == 2]


def test_repeated_catalogue_rows_do_not_inflate_spend(spark):
    products = PRODUCTS + [(1, 1, 1, 1)]
    lines, prods, scores = make_inputs(spark, products=products)
    prods = prods.withColumn("level1_name", F.when(F.col("item_id") == 1, F.upper("level1_name")).otherwise(F.col("level1_name")))
    out = seg.rfm_flat(lines, prods, seg.resolve_run(None, AS_OF, 750), scores=scores)
    assert as_tuples(out, FLAT_COLS) == FLAT_EXPECTED


def test_future_lines_are_left_out(spark):
    sales = SALES + [(2, 24, 1, 20240701, 10, 4)]
    lines, prods, scores = make_inputs(spark, sales=sales)
    out = seg.rfm_flat(lines, prods, seg.resolve_run(None, AS_OF, 750), scores=scores)
    assert as_tuples(out, FLAT_COLS) == FLAT_EXPECTED


def test_null_customer_is_scored_as_one_group(spark):
    sales = [(None if c == 2 else c, o, i, d, v, s) for c, o, i, d, v, s in SALES]
    lines, prods, scores = make_inputs(spark, sales=sales)
    out = seg.rfm_flat(lines, prods, seg.resolve_run(None, AS_OF, 750), scores=scores)
    assert (1, None, 30, 2, 30, 40, 10, 10, 211) in as_tuples(out, FLAT_COLS)


def test_missing_score_row_drops_the_customer(spark):
    lines, prods, scores = make_inputs(spark)
    scores = Scores(scores.recency, scores.frequency, scores.monetary.where(F.col("band_id") != 50))
    out = seg.rfm_flat(lines, prods, seg.resolve_run(None, AS_OF, 750), scores=scores)
    assert not [r for r in out.collect() if r.customer_id == 7]


@pytest.mark.parametrize("lags", [[], [750, 750]])
def test_calendar_must_have_exactly_one_cutoff_row(spark, lags):
    rows = [(20240630, dt.date(2024, 6, 30), 0)] + [(20220611 + i, dt.date(2022, 6, 11), lag) for i, lag in enumerate(lags)]
    calendar = spark.createDataFrame(rows, "date_id int, calendar_date date, day_lag int")
    with pytest.raises(ValueError):
        seg.lookback_cutoff(calendar, 750)
