"""Lines are exchanged once by customer; large customers and the NULL customer stay apart."""

import datetime as dt

from pyspark.sql import functions as F

from rfmcat.config import HIERARCHY
from rfmcat.operators import customers
from rfmcat.operators.customers import large_customers, per_customer, spread_of
from rfmcat.operators.lines import Run
from rfmcat.operators.metrics import group_metrics
from rfmcat.plans.segmentation import customer_metrics
from tests.conftest import spark_rows

DAY = dt.date(2024, 2, 1)


def made_up_lines(spark):
    """Customer 7 has a third of the lines and some have no customer."""
    return spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 100 != 1, F.col("id") % 5003 + 100).cast("long").alias("customer_id"),
        (F.col("id") % 911).alias("order_id"),
        (F.col("id") % 40).alias("item_id"),
        (F.lit(20240101) + F.col("id") % 28).cast("int").alias("date_id"),
        (F.col("id") % 17).cast("decimal(18,4)").alias("nmv"),
    )


def test_metrics_are_those_of_all_lines_together(spark):
    lines = made_up_lines(spark).withColumn("category_id", F.col("item_id") % 4)
    assert large_customers(lines) == [7]
    assert spark_rows(per_customer(lines, lambda rows: group_metrics(rows, ["category_id"], DAY))) == spark_rows(
        group_metrics(lines, ["category_id"], DAY)
    )


def test_lines_are_exchanged_by_customer_before_they_are_repeated_per_level(spark):
    bridge = spark.range(40).select(F.col("id").alias("item_id"), F.explode(F.array(*map(F.lit, (1, 2, 3)))).alias("type_id"), F.lit(5).alias("category_id"))
    metrics = customer_metrics(made_up_lines(spark), bridge, [Run(DAY, 20240101)], HIERARCHY)
    plan = metrics._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    # One for most customers; two for the large ones, by order and then by customer.
    assert len(exchanges) == 3 and sum("hashpartitioning(customer_id" in line for line in exchanges) == 1


def test_more_lines_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(customers, "LINES_A_TASK", 100)
    lines = made_up_lines(spark).where("customer_id is not null")
    spread = spread_of(lines)
    assert spread.tasks == -(-lines.count() // 100)
    assert per_customer(lines, lambda rows: rows, spread).rdd.getNumPartitions() >= spread.tasks
