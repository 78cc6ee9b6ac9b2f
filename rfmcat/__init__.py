"""Per-category customer segmentation (recency, frequency, monetary) on Spark."""

from rfmcat.config import FLAT, HIERARCHY, SegmentationConfig

__all__ = ["FLAT", "HIERARCHY", "SegmentationConfig"]
