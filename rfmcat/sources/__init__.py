"""Sources and sinks: input tables, dated snapshots and the order-line loader."""

from rfmcat.sources.snapshots import SnapshotStore
from rfmcat.sources.tables import TableSet, calendar_today, default_calendar, default_scores

__all__ = ["SnapshotStore", "TableSet", "calendar_today", "default_calendar", "default_scores"]
