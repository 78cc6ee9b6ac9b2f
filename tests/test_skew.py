"""A customer holding a third of all lines, an order holding a large share of
them, and a single hot value in a category are aggregated exactly."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from rfmcat.operators.metrics import group_metrics
from rfmcat.operators.percentiles import exact_percentiles


def test_hot_customer_and_hot_order(spark):
    n = 30000
    lines = spark.range(n).select(
        F.lit(1).alias("type_id"),
        F.lit(1).alias("category_id"),
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") + 100).cast("long").alias("customer_id"),
        F.when(F.col("id") % 9 == 0, F.lit(1)).otherwise(F.col("id") % 500 + 2).cast("long").alias("order_id"),
        (F.lit(20240101) + F.col("id") % 28).cast("int").alias("date_id"),
        F.lit(Decimal("1.5")).cast("decimal(18,4)").alias("nmv"),
    ).repartition(16)
    out = group_metrics(lines, ["type_id", "category_id"], dt.date(2024, 2, 1)).where("customer_id = 7").first()
    ids = [i for i in range(n) if i % 3 == 0]
    orders = {1 if i % 9 == 0 else i % 500 + 2 for i in ids}
    assert out.frequency == len(orders)
    assert out.monetary == Decimal("1.5") * len(ids)
    assert out.recency == (dt.date(2024, 2, 1) - dt.date(2024, 1, 28)).days


def test_one_value_holding_most_rows(spark):
    df = spark.range(10000).select(
        F.lit(1).alias("g"), F.when(F.col("id") < 9000, F.lit(2)).otherwise(F.col("id")).cast("long").alias("v")
    )
    cuts = {r.p: r.cut for r in exact_percentiles(df, ["g"], "v", [Decimal("0.5"), Decimal("0.9"), Decimal("0.91")], slices=8).collect()}
    assert cuts[Decimal("0.5")] == 2 and cuts[Decimal("0.9")] == 2 and cuts[Decimal("0.91")] == 9099
