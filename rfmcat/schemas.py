"""Explicit schemas of the input tables and of the snapshots the jobs write."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
MONEY_SUM = T.DecimalType(28, 4)
MONEY_TOTAL = T.DecimalType(38, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ORDER_LINE_FIELDS = (
    ("customer_id", T.LongType()),
    ("order_id", T.LongType()),
    ("item_id", T.LongType()),
    ("product_item_id", T.LongType()),
    ("date_id", T.IntegerType()),
    ("nmv", MONEY),
    ("order_status", T.IntegerType()),
    ("loaded_at", T.TimestampType()),
)
ORDER_LINES = _schema(*ORDER_LINE_FIELDS)
ORDER_LINE_COLUMNS = [name for name, _ in ORDER_LINE_FIELDS]

PRODUCT_DIM = _schema(
    ("item_id", T.LongType()),
    ("level1_id", T.IntegerType()),
    ("level1_name", T.StringType()),
    ("level2_id", T.IntegerType()),
    ("level2_name", T.StringType()),
    ("leaf_id", T.IntegerType()),
    ("leaf_name", T.StringType()),
)

CALENDAR_DIM = _schema(
    ("date_id", T.IntegerType()),
    ("calendar_date", T.DateType()),
    ("day_lag", T.IntegerType()),
)

SCORES = _schema(("band_id", T.IntegerType()), ("score", T.IntegerType()))

METRIC_FIELDS = (
    ("recency", T.IntegerType()),
    ("frequency", T.LongType()),
    ("monetary", MONEY_SUM),
)
BAND_FIELDS = (
    ("recency_band", T.IntegerType()),
    ("frequency_band", T.IntegerType()),
    ("monetary_band", T.IntegerType()),
)

DASHBOARD = _schema(
    ("date_id", T.IntegerType()),
    ("type_id", T.IntegerType()),
    ("category_id", T.IntegerType()),
    ("category_name", T.StringType()),
    ("segment_code", T.IntegerType()),
    ("customers", T.LongType()),
    ("new_customers", T.LongType()),
    ("moved_customers", T.LongType()),
    ("orders", T.LongType()),
    ("spend", MONEY_TOTAL),
)

FLAT_SNAPSHOT = _schema(
    ("date_id", T.IntegerType()),
    ("category_id", T.IntegerType()),
    ("customer_id", T.LongType()),
    *METRIC_FIELDS,
    *BAND_FIELDS,
    ("segment_code", T.IntegerType()),
    ("prev_segment_code", T.IntegerType()),
)

DETAIL_SNAPSHOT = _schema(
    ("date_id", T.IntegerType()),
    ("type_id", T.IntegerType()),
    ("category_id", T.IntegerType()),
    ("customer_id", T.LongType()),
    *METRIC_FIELDS,
    *BAND_FIELDS,
    ("segment_code", T.IntegerType()),
    ("prev_segment_code", T.IntegerType()),
    ("prev_recency_band", T.IntegerType()),
    ("prev_frequency_band", T.IntegerType()),
    ("prev_monetary_band", T.IntegerType()),
)

CAMPAIGN_CONTACTS = _schema(
    ("contact_id", T.LongType()),
    ("campaign_id", T.LongType()),
    ("category_id", T.IntegerType()),
    ("customer_id", T.LongType()),
    ("channel", T.StringType()),
    ("date_id", T.IntegerType()),
)

# Input tables by name, as stored in a table folder or a catalog database.
TABLES = {
    "campaign_contacts": CAMPAIGN_CONTACTS,
    "order_lines": ORDER_LINES,
    "product_dim": PRODUCT_DIM,
    "calendar_dim": CALENDAR_DIM,
    "recency_scores": SCORES,
    "frequency_scores": SCORES,
    "monetary_scores": SCORES,
    "rfm_level1_prev": FLAT_SNAPSHOT,
    "rfm_detail_prev": DETAIL_SNAPSHOT,
}


def snapshot_schema(flat: bool) -> T.StructType:
    return FLAT_SNAPSHOT if flat else DETAIL_SNAPSHOT
