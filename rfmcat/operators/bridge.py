"""The item-to-category bridge and the join that tags lines with categories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmcat.runtime import bounded_broadcast


def product_bridge(products: DataFrame, levels: Sequence[tuple[int, str]]) -> DataFrame:
    """One row per distinct (item_id, type_id, category_id).

    Each level's id column is unpivoted into ``category_id`` tagged with its
    ``type_id``.  Names are ignored, so catalogue rows repeated with other
    spellings cannot multiply a line's spend; NULL ids contribute nothing.
    """
    stacked = F.array(
        *[F.struct(F.lit(t).cast("int").alias("type_id"), F.col(c).cast("int").alias("category_id")) for t, c in levels]
    )
    return (
        products.select("item_id", F.inline(stacked))
        .where(F.col("item_id").isNotNull() & F.col("category_id").isNotNull())
        .distinct()
    )


def attach_categories(lines: DataFrame, bridge: DataFrame, broadcast_rows: int, type_ids: Sequence[int] | None = None) -> DataFrame:
    """Inner join of lines to the bridge on ``item_id``: one row per line and category.

    Lines of unknown items drop out.  The bridge is broadcast only when its
    row count is within ``broadcast_rows``; beyond that the join shuffles and
    adaptive execution splits skewed (popular) items.
    """
    side = bridge if type_ids is None else bridge.where(F.col("type_id").isin(list(type_ids)))
    return lines.join(bounded_broadcast(side, broadcast_rows), "item_id", "inner")


def tag_level(df: DataFrame, category_col: str, type_id: int | Column) -> DataFrame:
    """Give one level's rows the common key: ``category_col`` becomes
    ``details_id``, with the level's ``type_id`` (a number or a column) and the constant brand marker -1."""
    rest = [c for c in df.columns if c not in (category_col, "type_id")]
    return df.select(
        F.lit(type_id).cast("int").alias("type_id"),
        F.col(category_col).alias("details_id"),
        F.lit(-1).cast("int").alias("brand_id"),
        *rest,
    )
