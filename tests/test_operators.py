"""Named operators on small tables built here, including odd rows."""

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from rfmcat.operators.bridge import product_bridge, tag_level
from rfmcat.operators.history import attach_previous_code, migration_counts
from rfmcat.operators.metrics import frequency, monetary, recency
from rfmcat.operators.percentiles import discrete_percentiles
from rfmcat.plans.segments import union_levels
from rfmcat.sources.tables import read_calendar, read_sales, read_scores


def test_per_metric_aggregates(spark):
    lines = spark.createDataFrame(
        [(1, 10, 20240601, Decimal("5")), (1, 10, 20240610, None), (1, 11, 20240301, Decimal("2")), (2, None, 20240620, None)],
        "customer_id bigint, order_id bigint, date_id int, nmv decimal(18,4)",
    )
    as_of = dt.date(2024, 6, 30)
    r = {x.customer_id: x.recency for x in recency(lines, ["customer_id"], as_of).collect()}
    f = {x.customer_id: x.frequency for x in frequency(lines, ["customer_id"]).collect()}
    m = {x.customer_id: x.monetary for x in monetary(lines, ["customer_id"]).collect()}
    assert r == {1: 20, 2: 10}
    assert f == {1: 2, 2: 0}
    assert m == {1: Decimal("7"), 2: None}


def test_bridge_ignores_names_and_null_ids(spark):
    products = spark.createDataFrame(
        [(1, 1, "A", 2, "B", 3, "C"), (1, 1, "a ", 2, "b", 3, "c"), (2, None, None, 5, "x", None, None), (None, 1, "A", 1, "A", 1, "A")],
        "item_id bigint, level1_id int, level1_name string, level2_id int, level2_name string, leaf_id int, leaf_name string",
    )
    rows = sorted(tuple(r) for r in product_bridge(products, ((1, "level1_id"), (2, "level2_id"), (3, "leaf_id"))).collect())
    assert rows == [(1, 1, 1), (1, 2, 2), (1, 3, 3), (2, 2, 5)]


def test_tag_level_and_union_levels(spark):
    level = spark.createDataFrame([(7, 1, 5)], "leaf_id int, customer_id bigint, recency int")
    tagged = tag_level(level, "leaf_id", 3)
    assert tagged.columns == ["type_id", "details_id", "brand_id", "customer_id", "recency"]
    assert tuple(tagged.first()) == (3, 7, -1, 1, 5)
    assert union_levels(tagged, tagged).count() == 1


def test_previous_code_join_never_matches_null_customers(spark):
    current = spark.createDataFrame([(1, 1, 533), (1, None, 111)], "category_id int, customer_id bigint, segment_code int")
    previous = spark.createDataFrame(
        [(1, 1, 311), (1, 1, 311), (1, 1, 222), (1, None, 111)], "category_id int, customer_id bigint, segment_code int"
    )
    out = sorted(((r.customer_id, r.prev_segment_code) for r in attach_previous_code(current, previous).collect()), key=str)
    # A key stored with two codes gives two rows; repeats collapse; NULL customers never match.
    assert out == sorted([(None, None), (1, 222), (1, 311)], key=str)
    counts = {(r.prev_segment_code, r.segment_code): r.customers for r in migration_counts(attach_previous_code(current, previous), ["category_id"]).collect()}
    assert counts == {(311, 533): 1, (222, 533): 1, (None, 111): 1}


def test_discrete_percentiles_dispatch(spark):
    df = spark.range(1, 101).select(F.lit(1).alias("g"), F.col("id").cast("int").alias("v"))
    exact = discrete_percentiles(df, ["g"], "v", [Decimal("0.25")]).first().cut
    approx = discrete_percentiles(df, ["g"], "v", [Decimal("0.25")], method="approx").first().cut
    assert exact == 25 and abs(approx - 25) <= 1


def test_readers_map_columns_and_default_missing_ones(spark):
    path = tempfile.mkdtemp(prefix="rfmcat-sales-") + "/sales"
    spark.createDataFrame(
        [(5, 9, 3, 20240601, Decimal("1.5"), 4)], "CustomerID bigint, ID_Order bigint, ID_Item bigint, CartFinalizeDateId int, NMV decimal(18,4), orderStatus int"
    ).write.parquet(path)
    mapping = {"customer_id": "CustomerID", "order_id": "ID_Order", "item_id": "ID_Item", "date_id": "CartFinalizeDateId", "nmv": "NMV", "order_status": "orderStatus"}
    row = read_sales(spark, path, mapping).first()
    assert (row.customer_id, row.order_id, row.item_id, row.product_item_id, row.date_id, row.order_status) == (5, 9, 3, 3, 20240601, 4)
    calendar = read_calendar(spark, as_of=dt.date(2024, 6, 30))
    assert calendar.where("day_lag = 750").first().date_id == 20220611
    scores = read_scores(spark)
    assert sorted(tuple(r) for r in scores.recency.collect()) == [(10, 5), (20, 4), (30, 3), (40, 2), (50, 1)]
    assert sorted(tuple(r) for r in scores.monetary.collect()) == [(10, 1), (20, 2), (30, 3), (40, 4), (50, 5)]
