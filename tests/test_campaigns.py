"""Campaign response, backtest and forecast: hand-worked rows, equal totals, and quality."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rfmcat.plans import campaigns
from rfmcat.plans.campaigns import contacted_customers, forecast_quality, repurchase_forecast, segment_backtest
from rfmcat.plans.inputs import Inputs
from rfmcat.plans.segments import flat_scored
from rfmcat.schemas import CAMPAIGN_CONTACTS
from tests.conftest import data_dir


def test_contacts_count_once_and_messages_beat_held_back(spark):
    rows = [
        (1, 7, 1, 100, " SMS", 20260105),
        (1, 7, 1, 100, "sms ", 20260103),
        (2, 7, 1, 100, "none", 20260101),  # held back, but got a message
        (3, 7, 1, 101, "None ", 20260101),
        (4, 7, 1, 102, "  ", 20260102),
        (5, 7, 1, 102, "none", 20260102),  # a message through an unknown channel counts too
        (6, 7, 1, 103, "email", 20260230),  # not a day
        (7, 7, None, 104, "email", 20260102),
        (8, 8, 1, 100, "none", 20260101),
    ]
    found = contacted_customers(spark.createDataFrame(rows, CAMPAIGN_CONTACTS)).collect()
    assert {(r.campaign_id, r.customer_id, r.channel, r.date_id) for r in found} == {
        (7, 100, "sms", 20260103),
        (7, 101, "none", 20260101),
        (7, 102, None, 20260102),
        (8, 100, "none", 20260101),
    }
    assert len(found) == 4


def test_both_models_split_the_same_customers_and_spend(spark):
    found = segment_backtest(spark, data_dir("sf0.01"))
    totals = found.groupBy("category_id", "model").agg(*[F.sum(c).alias(c) for c in ("customers", "later_buyers", "later_spend")]).collect()
    models = [{r.category_id: r[2:] for r in totals if r.model == m} for m in ("category", "general")]
    assert models[0] == models[1] and len(models[0]) == 10
    assert sum(r[1] for r in models[0].values()) > 0


def test_later_purchases_equal_a_plain_count(spark):
    root = data_dir("sf0.001")
    inputs = Inputs.load(spark, root, dt.date(2026, 3, 31))
    members = {(r.category_id, r.customer_id) for r in flat_scored(inputs).collect() if r.customer_id is not None}
    category = {(r.item_id, r.level1_id) for r in inputs.products.collect()}
    real_days = {int(f"{dt.date(2026, 4, 1) + dt.timedelta(days=n):%Y%m%d}") for n in range(91)}
    bought, spend = set(), 0
    for line in inputs.lines.where("order_status = 4").collect():
        for item, level1 in category:
            if line.date_id in real_days and item == line.item_id and (level1, line.customer_id) in members:
                bought.add((level1, line.customer_id))
                spend += line.nmv or 0
    found = segment_backtest(spark, root).where("model = 'general'").agg(F.sum("later_buyers"), F.sum("later_spend")).first()
    assert tuple(found) == (len(bought), spend)


@pytest.fixture(scope="module")
def judged(spark):
    """The forecast of 90 days ago with its outcome, from the order lines themselves."""
    root = data_dir("sf0.1")
    then = dt.date(2026, 4, 1)
    inputs = Inputs.load(spark, root, then)
    bought = campaigns.category_purchases(inputs, then + dt.timedelta(days=1), dt.date(2026, 6, 30))
    outcome = bought.select("category_id", "customer_id", F.lit(1.0).alias("label")).distinct()
    scored = flat_scored(inputs).select("category_id", "customer_id", F.col("frequency").cast("double").alias("frequency"))
    forecast = repurchase_forecast(spark, root)
    assert forecast.where("date_id = 20260630").count() > 0
    judged = forecast.where("date_id = 20260401").join(scored, ["category_id", "customer_id"]).join(outcome, ["category_id", "customer_id"], "left").fillna(0.0, "label").cache()
    assert judged.count() == forecast.where("date_id = 20260401").count() == scored.where("customer_id is not null").count()
    return judged


def test_the_forecast_ranks_buyers_better_than_their_number_of_orders(judged):
    ranking, bias = forecast_quality(judged)
    by_orders, _ = forecast_quality(judged.withColumn("probability", F.col("frequency")))
    assert ranking >= by_orders and abs(bias) < 0.05


def test_quality_counts_ties_half(spark):
    rows = [(0.9, 1.0), (0.5, 1.0), (0.5, 0.0), (0.1, 0.0)]
    ranking, bias = forecast_quality(spark.createDataFrame(rows, "probability double, label double"))
    assert (ranking, bias) == (pytest.approx(3.5 / 4), pytest.approx(0.0))
