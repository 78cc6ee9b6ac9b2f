"""Do campaigns and segments work?  Purchases after a contact or a run date.

All three tables compare what was known on a day with the completed lines that
customers bought in a category afterwards.  These purchases are summed per category,
customer and day before any join, so even a reseller has few rows.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmcat.config import FLAT
from rfmcat.functions.dates import date_to_key, is_valid_key, key_of, key_to_date
from rfmcat.operators.bridge import attach_categories
from rfmcat.operators.lines import filter_lookback, filter_status
from rfmcat.plans import segmentation as seg
from rfmcat.plans.inputs import Inputs
from rfmcat.plans.runs import quarter_back
from rfmcat.plans.segments import flat_scored, general_scored
from rfmcat.runtime import materialize

log = logging.getLogger("rfmcat.campaigns")

#: Days after a contact in which a purchase counts as a response.
RESPONSE_DAYS = 30
#: Days after a run date in which a forecast purchase has to come.
FORECAST_DAYS = 90
#: Channel of customers who were chosen but got no message.
HELD_BACK = "none"


def category_purchases(inputs: Inputs, first: dt.date, last: dt.date) -> DataFrame:
    """Spend per top-level ``category_id``, ``customer_id`` and ``day`` of the
    completed lines from ``first`` to ``last``; repeated lines count each time."""
    lines = filter_lookback(filter_status(inputs.lines, FLAT.statuses), key_of(first), key_of(last))
    tagged = attach_categories(lines.select("customer_id", "item_id", "date_id", "nmv"), inputs.bridge(FLAT), FLAT.broadcast_rows, FLAT.type_ids)
    days = tagged.where(F.col("customer_id").isNotNull()).groupBy("category_id", "customer_id", "date_id").agg(F.sum("nmv").alias("spend"))
    return days.select("category_id", "customer_id", key_to_date("date_id").alias("day"), "spend")


# -- response -----------------------------------------------------------------------
def contacted_customers(contacts: DataFrame) -> DataFrame:
    """The first contact of each customer per campaign, category and channel.

    Channels are compared without white space and case; a blank one is NULL.
    Customers marked as held back who got a message anyway count as contacted only.
    Rows without a campaign, category, customer or real date are left out.
    """
    key = ["campaign_id", "category_id", "customer_id"]
    known = contacts.dropna(subset=key).where(is_valid_key("date_id"))
    channel = F.nullif(F.lower(F.regexp_replace("channel", r"(?U)^\s+|\s+$", "")), F.lit(""))
    held_back = F.coalesce(F.col("channel") == HELD_BACK, F.lit(False))
    first = known.withColumn("channel", channel).groupBy(*key, "channel").agg(F.min("date_id").alias("date_id"))
    reached = first.where(~held_back).select(*key).distinct()
    return first.where(~held_back).unionByName(first.where(held_back).join(reached, key, "left_anti"))


def campaign_response(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign, category and channel: the customers contacted, those who bought
    in the category within 30 days, their spend, and the share of buyers next to
    that of the customers held back."""
    inputs = Inputs.load(spark, root)
    today = inputs.today
    members = materialize(contacted_customers(inputs.tables.campaign_contacts).withColumn("day0", key_to_date("date_id")))
    first = members.agg(F.min("day0")).first()[0] or today
    purchases = category_purchases(inputs, first, today)
    bought = (
        members.join(purchases, ["category_id", "customer_id"])
        .where((F.col("day") >= F.col("day0")) & (F.col("day") < F.date_add("day0", RESPONSE_DAYS)))
        .groupBy("campaign_id", "category_id", "channel")
        .agg(F.count_distinct("customer_id").alias("buyers"), F.sum("spend").alias("spend"))
    )
    sizes = members.groupBy("campaign_id", "category_id", "channel").agg(F.count(F.lit(1)).alias("customers"))
    same = [sizes[c].eqNullSafe(bought[c]) for c in ("campaign_id", "category_id", "channel")]
    rates = sizes.join(bought, same[0] & same[1] & same[2], "left").select(
        *[sizes[c] for c in sizes.columns],
        F.coalesce("buyers", F.lit(0)).cast("long").alias("buyers"),
        F.coalesce("spend", F.lit(0)).cast("decimal(28,4)").alias("spend"),
    )
    rates = materialize(rates.withColumn("response_rate", F.col("buyers") / F.col("customers")))
    held_back = rates.where(F.col("channel") == HELD_BACK).select("campaign_id", "category_id", F.col("response_rate").alias("held_back_rate"))
    return rates.join(held_back, ["campaign_id", "category_id"], "left").select(*rates.columns, "held_back_rate")


# -- backtest -----------------------------------------------------------------------
def segment_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Later purchases of the customers that each segment code held three months ago.

    Every customer scored in a category counts under the category's own code (model
    ``category``) and under the code over all categories (``general``), so the two
    models split the same customers and spend.  The better one tells them apart.
    """
    today = Inputs.load(spark, root).today
    then = quarter_back(today)
    inputs = Inputs.load(spark, root, then)
    own = flat_scored(inputs).where(F.col("customer_id").isNotNull()).select("category_id", "customer_id", F.col("segment_code").alias("category"))
    general = general_scored(inputs).select("customer_id", F.col("segment_code").alias("general"))
    later = category_purchases(inputs, then + dt.timedelta(days=1), today).groupBy("category_id", "customer_id").agg(
        F.sum("spend").alias("spend"), F.lit(1).alias("bought")
    )
    members = own.join(general, "customer_id", "left").join(later, ["category_id", "customer_id"], "left")
    models = F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("segment_code")) for m in ("category", "general")])
    return members.select("category_id", "spend", "bought", F.inline(models)).groupBy("category_id", "model", "segment_code").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("bought").alias("later_buyers"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(28,4)").alias("later_spend"),
    )


# -- forecast -----------------------------------------------------------------------
_FEATURES = ["recent", "often", "value", "pace", "habit"]


def _features(scored: DataFrame) -> DataFrame:
    """What the forecast knows of a customer in a category: time since the last
    order, orders and spend, each on a log scale, and how they go together."""
    recent, often = F.log1p("recency"), F.log1p("frequency")
    value = F.log1p(F.greatest(F.coalesce(F.col("monetary").cast("double"), F.lit(0.0)), F.lit(0.0)))
    columns = [recent, often, value, F.col("recency") * F.col("frequency") / FLAT.lookback_days, recent * often]
    return VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        scored.withColumns({name: column.cast("double") for name, column in zip(_FEATURES, columns, strict=True)})
    )


def forecast_quality(forecast: DataFrame) -> tuple[float, float]:
    """How often a buyer (``label`` 1) has the higher ``probability`` of a pair with a
    non-buyer, ties counting half, and mean probability minus the share of buyers."""
    ranked = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label", numBins=0)
    return ranked.evaluate(forecast), forecast.agg(F.avg("probability") - F.avg("label")).first()[0]


def repurchase_forecast(spark: SparkSession, root: str, history: int = 3) -> DataFrame:
    """Probability that each customer scored in a category buys there again within 90
    days: of today's customers, and of those 90 days ago, whose outcome is known.

    Run dates lie 90 days apart.  The forecast of each is a logistic regression on
    the customers and outcomes of up to ``history`` run dates before it, so no line
    dated after a run date has a part in its forecast.  The quality of the earlier
    forecast is logged.
    """
    inputs = Inputs.load(spark, root)
    today = inputs.today
    dates = [today - dt.timedelta(days=FORECAST_DAYS * back) for back in range(history + 1)]
    runs = inputs.runs_for(dates[::-1])
    scored = seg.scored_segments(inputs.lines, inputs.products, inputs.scores, runs, FLAT, inputs.bridge(FLAT)).where(F.col("customer_id").isNotNull())
    purchases = category_purchases(inputs, dates[-1] + dt.timedelta(days=1), today)
    spans = F.floor((F.datediff(F.lit(today), "day")) / FORECAST_DAYS).cast("int") + 1
    outcomes = purchases.select("category_id", "customer_id", F.date_sub(F.lit(today), spans * FORECAST_DAYS).alias("run_date"), F.lit(1.0).alias("label")).distinct()
    known = _features(scored.join(outcomes, ["run_date", "category_id", "customer_id"], "left").fillna(0.0, "label"))
    known = materialize(known.select("run_date", "category_id", "customer_id", "features", "label"))

    forecasts = []
    for date in dates[:2]:
        past = known.where(F.col("run_date") < F.lit(date))
        model = LogisticRegression(maxIter=50, regParam=1e-4).fit(past)
        chance = vector_to_array("probability")[1]
        forecasts.append(model.transform(known.where(F.col("run_date") == F.lit(date))).withColumn("probability", chance))
    ranking, bias = forecast_quality(forecasts[1])
    log.info("forecast of %s: a buyer ranks higher in %.3f of pairs; mean probability is off by %+.3f", dates[1], ranking, bias)
    return forecasts[1].unionByName(forecasts[0]).select(date_to_key(F.col("run_date")).alias("date_id"), "category_id", "customer_id", "probability")
