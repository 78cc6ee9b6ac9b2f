"""Reports over runs, worked out by hand on small tables made up for the tests."""

import tempfile
from decimal import Decimal

from rfmcat.plans.quality import category_names
from rfmcat.plans.runs import changed_customers, code_stability, returning_customers
from rfmcat.schemas import TABLES

SCORED = "date_id int, category_id int, customer_id long, recency int, frequency long, monetary decimal(28,4), segment_code int"


def scored(spark, *rows):
    return spark.createDataFrame([(d, c, u, 1, 2, Decimal(m), code) for d, c, u, m, code in rows], SCORED)


def test_stability_counts_customers_who_dropped_out(spark):
    rows = scored(spark, (1, 5, 10, 1, 111), (1, 5, 11, 1, 222), (1, 5, 12, 1, 333), (1, 5, None, 1, 111), (2, 5, 10, 1, 111), (2, 5, 11, 1, 223), (2, 5, 13, 1, 111))
    assert [tuple(r) for r in code_stability(rows, [1, 2]).collect()] == [(2, 5, 3, 1, 1 / 3)]


def test_returning_customers_are_known_and_missed_a_run(spark):
    rows = scored(spark, (1, 5, 10, 1, 111), (3, 5, 10, 1, 112), (1, 5, None, 1, 111), (3, 5, None, 1, 111), (2, 5, 11, 1, 111), (3, 5, 11, 1, 111))
    assert [tuple(r) for r in returning_customers(rows, [1, 2, 3]).collect()] == [(3, 5, 10, 112, 1, 1)]


def test_changed_customers_differ_in_metrics_code_or_presence(spark):
    then = scored(spark, (1, 5, 10, 1, 111), (1, 5, 11, 1, 111), (1, 5, 12, 1, 111), (1, 6, 10, 1, 111))
    now = scored(spark, (1, 5, 10, 1, 111), (1, 5, 11, 2, 111), (1, 5, 12, 1, 112), (1, 6, 10, 1, 111), (1, 6, 13, 1, 111), (1, 6, None, 1, 111))
    # 10 same, 11 other spend, 12 other code, 13 only now.
    assert [tuple(r) for r in changed_customers(then, now).collect()] == [(1, 4, 2, 2, 3)]


def test_category_names_prefer_the_commonest_clean_spelling(spark):
    folder = tempfile.mkdtemp(prefix="rfmcat-names-")
    rows = [(1, 7, None, None, " Toys  and games‌ ", None, None), (2, 7, None, None, "Toys and games", None, None), (3, 7, None, None, "TOYS", None, None), (4, 8, None, None, " ‌", None, None), (5, 9, None, None, "b", None, None), (6, 9, None, None, "a", None, None)]
    columns = "item_id long, level1_id int, level2_id int, leaf_id int, level1_name string, level2_name string, leaf_name string"
    spark.createDataFrame(rows, columns).select(TABLES["product_dim"].fieldNames()).write.parquet(f"{folder}/product_dim.parquet")
    got = {tuple(r) for r in category_names(spark, folder).collect()}
    assert got == {(1, 7, "Toys and games"), (1, 8, None), (1, 9, "a")}
