"""Reference SQL (DuckDB dialect) for the single-date jobs of :mod:`rfmcat.plans.runs`."""

from rfmcat.plans.history_sql import _SNAPSHOTS

_FLAT_COLUMNS = (
    "CAST((SELECT run_key FROM params) AS INTEGER) AS date_id, category_id, customer_id, recency, frequency, monetary, "
    "recency_band, frequency_band, monetary_band, segment_code"
)
_DETAIL_COLUMNS = (
    "CAST((SELECT run_key FROM params) AS INTEGER) AS date_id, CAST(type_id AS INTEGER) AS type_id, category_id, customer_id, "
    "recency, frequency, monetary, recency_band, frequency_band, monetary_band, segment_code"
)

RFM_FLAT_SNAPSHOT = _SNAPSHOTS + f"SELECT {_FLAT_COLUMNS}, prev_segment_code FROM flat_snapshot"

RFM_FLAT_FIRST_RUN = _SNAPSHOTS + f"SELECT {_FLAT_COLUMNS}, CAST(NULL AS INTEGER) AS prev_segment_code FROM flat_scored"

RFM_HIERARCHY_SNAPSHOT = _SNAPSHOTS + (
    f"SELECT {_DETAIL_COLUMNS}, prev_segment_code, prev_recency_band, prev_frequency_band, prev_monetary_band "
    "FROM detail_snapshot"
)

RFM_HIERARCHY_FIRST_RUN = _SNAPSHOTS + (
    f"SELECT {_DETAIL_COLUMNS}, CAST(NULL AS INTEGER) AS prev_segment_code, CAST(NULL AS INTEGER) AS prev_recency_band, "
    "CAST(NULL AS INTEGER) AS prev_frequency_band, CAST(NULL AS INTEGER) AS prev_monetary_band FROM detail_scored"
)

SEGMENT_HISTORY_UPSERT = _SNAPSHOTS + (
    "SELECT * FROM rfm_level1_prev WHERE date_id <> (SELECT run_key FROM params) "
    f"UNION ALL SELECT {_FLAT_COLUMNS}, prev_segment_code FROM flat_snapshot"
)
