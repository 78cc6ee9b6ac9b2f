"""Settings of a segmentation run.

Both jobs share one plan over the key ``(run_date, type_id, category_id,
customer_id)``.  They differ only in these settings, so the flat job and the
hierarchical job are two presets of :class:`SegmentationConfig`.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from decimal import Decimal

# Percentile cuts of the uneven "quintiles": recency is cut low, because a low
# recency is good; frequency and monetary are cut high.
RECENCY_PERCENTILES = (Decimal("0.02"), Decimal("0.13"), Decimal("0.25"), Decimal("0.50"))
VALUE_PERCENTILES = (Decimal("0.50"), Decimal("0.75"), Decimal("0.87"), Decimal("0.98"))

# Fixed, inclusive recency limits in days of the hierarchical job.
RECENCY_DAY_LIMITS = (30, 60, 90, 120)

# Band ids given to the first, second, ... cut not exceeded; the last is the fallback.
BAND_IDS = (10, 20, 30, 40, 50)

# Category levels: (type_id, product_dim column holding that level's id).
LEVEL1 = ((1, "level1_id"),)
ALL_LEVELS = ((1, "level1_id"), (2, "level2_id"), (3, "leaf_id"))


@dataclass(frozen=True)
class SegmentationConfig:
    """What one segmentation run computes.

    levels            category levels scored, as (type_id, product column)
    statuses          order statuses that count as completed
    lookback_days     length of the input window, the cutoff day included
    min_orders        fewest distinct orders of a scored customer
    max_recency       most days since the last order of a scored customer
    recency_rule      "quantile" (cuts per category) or "fixed" (day limits)
    require_known_product  keep only lines whose catalogue key is in the catalogue
    history_bands     attach the previous bands as well as the previous code
    exclude_future    leave out lines dated after the run date
    percentile_method "exact" (distributed discrete percentiles) or "approx"
    approx_accuracy   accuracy of the approximate percentile sketch
    file_rows         most rows in one snapshot file
    broadcast_rows    most rows of a lookup side that is broadcast
    """

    levels: tuple[tuple[int, str], ...] = LEVEL1
    statuses: tuple[int, ...] = (4,)
    lookback_days: int = 750
    min_orders: int = 2
    max_recency: int = 369
    recency_rule: str = "quantile"
    recency_percentiles: tuple[Decimal, ...] = RECENCY_PERCENTILES
    recency_limits: tuple[int, ...] = RECENCY_DAY_LIMITS
    frequency_percentiles: tuple[Decimal, ...] = VALUE_PERCENTILES
    monetary_percentiles: tuple[Decimal, ...] = VALUE_PERCENTILES
    require_known_product: bool = False
    history_bands: bool = False
    exclude_future: bool = True
    percentile_method: str = "exact"
    approx_accuracy: int = 10000
    file_rows: int = 4_000_000
    broadcast_rows: int = 2_000_000

    @property
    def type_ids(self) -> tuple[int, ...]:
        return tuple(t for t, _ in self.levels)

    @property
    def flat(self) -> bool:
        """A flat run scores top-level categories only and has no type_id column."""
        return self.type_ids == (1,)

    def with_(self, **changes) -> SegmentationConfig:
        return replace(self, **changes)


FLAT = SegmentationConfig()
HIERARCHY = SegmentationConfig(
    levels=ALL_LEVELS,
    recency_rule="fixed",
    require_known_product=True,
    history_bands=True,
)
