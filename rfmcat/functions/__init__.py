"""Column expressions used by the operators: date keys, bands and segment codes."""

from rfmcat.functions.bands import band_by_bounds
from rfmcat.functions.codes import segment_code
from rfmcat.functions.dates import (
    date_of,
    date_to_key,
    days_between,
    is_valid_key,
    key_of,
    key_to_date,
    run_date,
    utc_day_number,
)

__all__ = [
    "band_by_bounds",
    "date_of",
    "date_to_key",
    "days_between",
    "is_valid_key",
    "key_of",
    "key_to_date",
    "run_date",
    "segment_code",
    "utc_day_number",
]
