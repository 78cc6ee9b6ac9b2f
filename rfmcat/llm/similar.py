"""Shared steps of the similarity joins: sketch texts, bucket them, verify pairs.

Texts with the same shingle set are one node, named by a 64-bit hash of the
set, so copies are never compared.  Shingle sets are rebuilt only for nodes
that share a bucket with another one, and every link is decided on whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmcat.llm.shingles import WordHashes, long_lists, minhash_bands, shingles, texts_of, together
from rfmcat.runtime import bounded_broadcast, materialize

#: Rows up to which a table of ids (tens of bytes each) is sent to every executor.
BROADCAST_IDS = 500_000


def _sketches(width: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            ids = batch.column(0)
            texts = texts_of(batch.column(1))
            empty = []
            def sets():
                for i, text in enumerate(texts):
                    values = np.unique(shingles(text, width, hashes))
                    if len(values):
                        yield i, values
                    else:
                        empty.append(i)
            for at, arrays in together(sets()):
                sizes = np.array([len(a) for a in arrays], np.int64)
                starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
                nodes = np.add.reduceat(np.concatenate(arrays), starts)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(at)), pa.array(sizes), pa.array(nodes.view(np.int64)), long_lists(minhash_bands(arrays, bands, rows))],
                    ["id", "n_shingles", "node", "bands"],
                )
            if empty:
                none = pa.nulls(len(empty), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(empty)), pa.array(np.zeros(len(empty), np.int64)), none, pa.nulls(len(empty), pa.list_(pa.int64()))],
                    ["id", "n_shingles", "node", "bands"],
                )

    return run


def _token_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = ((None, np.unique(shingles(t, width, hashes))) for t in texts_of(batch.column(0)))
            for _, arrays in together((tag, a) for tag, a in sets if len(a)):
                offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
                values = np.concatenate(arrays)
                nodes = np.add.reduceat(values, offsets[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes.view(np.int64)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))],
                    ["node", "tokens"],
                )

    return run


def _linked(a: Column, b: Column, percent: int) -> Column:
    """Whether two token sets reach the similarity, in whole numbers."""
    common = F.size(F.array_intersect(a, b))
    return common * 100 >= (F.size(a) + F.size(b) - common) * percent


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The links among candidate pairs ``a``, ``b``."""
    left = sets.select(F.col("node").alias("a"), F.col("tokens").alias("tokens_a"))
    right = sets.select(F.col("node").alias("b"), F.col("tokens").alias("tokens_b"))
    return pairs.join(left, "a").join(right, "b").where(_linked(F.col("tokens_a"), F.col("tokens_b"), percent)).select("a", "b")


def sketch(texts: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """``id``, ``n_shingles``, ``node``, ``bands`` of every row of ``texts``
    (``id`` of any type, ``text``); texts without words have no node."""
    schema = f"id {texts.schema['id'].dataType.simpleString()}, n_shingles long, node long, bands array<long>"
    return materialize(texts.select("id", "text").mapInArrow(_sketches(width, bands, rows), schema))


def bucketed(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``band``, ``node`` for every node that shares a band with another, and the
    smallest id of every node."""
    first = sketches.where("node is not null").groupBy("node").agg(F.min("id").alias("id"))
    banded = (
        sketches.select("id", "node", "bands")
        .join(first, ["id", "node"])
        .select("node", F.explode("bands").alias("band"))
    )
    shared = banded.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    return materialize(banded.join(shared.select("band"), "band", "left_semi").distinct()), first


def token_sets(texts: DataFrame, members: DataFrame, first: DataFrame, width: int) -> DataFrame:
    """``node``, ``tokens`` (distinct shingles) for the nodes of ``members``."""
    wanted = materialize(members.select("node").distinct().join(first, "node").select("id"))
    return materialize(
        texts.join(bounded_broadcast(wanted, BROADCAST_IDS), "id", "left_semi")
        .select("text")
        .mapInArrow(_token_sets(width), "node long, tokens array<long>")
        .dropDuplicates(["node"])
    )


def may_link(partner: Column, percent: int) -> Column:
    """Whether the node of a row (``size``, ``lone``) can reach the similarity to
    a node of at least ``partner`` tokens: sets of x and y tokens need
    s / (1 + s) * (x + y) tokens in common."""
    smallest = F.greatest(partner, F.ceil(F.col("size") * percent / 100))
    return (F.col("size") - F.col("lone")) * (100 + percent) >= (F.col("size") + smallest) * percent


def open_members(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``band``, ``node``, ``center`` for the nodes that can be linked at all, with
    the node's number of tokens in ``size`` and of those that no other has in ``lone``.

    A node shares at most those of its tokens that some other node has too.  If
    these are too few for a link to even the smallest node of its bands, it has
    none and is never compared.  This keeps large families of half-similar texts from
    being compared pair by pair.  A band's center is the node with the fewest
    tokens of its own, which is the likeliest to be similar to all others.
    """
    lone = (
        sets.select("node", F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.min("node").alias("node"), F.count(F.lit(1)).alias("nodes"))
        .where("nodes = 1")
        .groupBy("node")
        .agg(F.count(F.lit(1)).alias("lone"))
    )
    sizes = sets.select("node", F.size("tokens").alias("size"))
    sized = members.select("band", "node").join(sizes, "node")
    smallest = sized.groupBy("band").agg(F.min("size").alias("least"))
    partner = sized.join(smallest, "band").groupBy("node", "size").agg(F.min("least").alias("least"))
    linkable = (
        partner.join(lone, "node", "left")
        .withColumn("lone", F.coalesce("lone", F.lit(0)))
        .where(may_link(F.col("least"), percent))
        .select("node", "size", "lone")
    )
    placed = materialize(members.select("band", "node").join(linkable, "node"))
    centers = (
        placed.groupBy("band")
        .agg(F.min(F.struct("lone", "node")).alias("first"), F.max(F.struct("lone", "node")).alias("last"))
        .where("first < last")
        .select("band", F.col("first.node").alias("center"))
    )
    return materialize(placed.join(centers, "band").select("band", "node", "center", "size", "lone"))


def star_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Verified links of each node to the centers of its bands."""
    near = members.where("node <> center").select(F.least("node", "center").alias("a"), F.greatest("node", "center").alias("b"))
    return materialize(verified(near.distinct(), sets, percent))
