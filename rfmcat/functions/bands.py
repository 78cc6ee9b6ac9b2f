"""Banding expressions: map a metric onto band ids 10..50.

Bounds are inclusive and the first bound not exceeded wins, so equal cuts
leave bands empty.  A NULL value, or NULL bounds, fall through to the last
band (50).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rfmcat.config import BAND_IDS


def band_by_bounds(value: Column, bounds: Sequence[Column | int], band_ids: Sequence[int] = BAND_IDS) -> Column:
    """``band_ids[i]`` for the first ``bounds[i]`` with value <= bound, else the last id."""
    if len(band_ids) != len(bounds) + 1:
        raise ValueError("need one more band id than bounds")
    expr = None
    for bound, band in zip(bounds, band_ids):
        b = bound if isinstance(bound, Column) else F.lit(bound)
        expr = F.when(value <= b, F.lit(band)) if expr is None else expr.when(value <= b, F.lit(band))
    return expr.otherwise(F.lit(band_ids[-1])).cast("int")
