"""Uniform random sharding with exact shard sizes.

A uniform shuffle of N rows sends a random number of each partition's rows to
each shard.  These numbers form a communication matrix whose rows sum to the
partition sizes and whose columns sum to the shard sizes; its cells follow the
hypergeometric law.  Each task draws the row of the matrix for its own
partition, by halving the range of partitions until one is left, so the matrix
is never held anywhere.  It then deals its rows in random order, the rows are
exchanged, and every shard is put in random order again.

Partitions and the places of their rows are stored with the rows before anything is
dealt, so the result doesn't depend on how the stored rows are read again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rfmcat.runtime import bounded_broadcast, materialize

#: Rows of a shard that are put in order together, about.
BUCKET_ROWS = 2_000
#: Buckets up to which their offsets are sent to every executor.
BROADCAST_BUCKETS = 1_000_000

_ROW_BITS = 33


def hypergeometric(rng: np.random.Generator, marked: int, total: int, drawn: int) -> int:
    """How many of ``drawn`` rows are among the ``marked`` ones of ``total``.

    Inverts the distribution within 12 standard deviations of its mean, which
    holds all of it but less than 1e-30.  There is no limit on the sizes.
    """
    low, high = max(0, drawn - (total - marked)), min(marked, drawn)
    if low == high:
        return low
    share = marked / total
    mean, spread = drawn * share, (drawn * share * (1 - share)) ** 0.5
    first, last = max(low, int(mean - 12 * spread) - 12), min(high, int(mean + 12 * spread) + 12)
    k = np.arange(first, last, dtype=np.float64)
    steps = np.log((marked - k) * (drawn - k)) - np.log((k + 1) * (total - marked - drawn + k + 1))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    reached = np.cumsum(np.exp(logs - logs.max()))
    return first + min(int(np.searchsorted(reached, rng.random() * reached[-1], side="right")), last - first)


def shard_sizes(total: int, shards: int) -> np.ndarray:
    """Rows of each shard: at most one apart."""
    return total // shards + (np.arange(shards) < total % shards).astype(np.int64)


def matrix_row(before: np.ndarray, shards: int, partition: int, seed: int) -> np.ndarray:
    """Rows that ``partition`` sends to each shard.

    ``before`` has the number of rows before each partition, and the total last.
    """
    low, high = 0, len(before) - 1
    left = shard_sizes(int(before[-1]), shards)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        total, drawn = int(left.sum()), int(before[middle] - before[low])
        lower = np.zeros_like(left)
        for shard, size in enumerate(left.tolist()):
            lower[shard] = hypergeometric(rng, size, total, drawn)
            total, drawn = total - size, drawn - int(lower[shard])
        if partition < middle:
            left, high = lower, middle
        else:
            left, low = left - lower, middle
    return left


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (int, from 0) and ``slot`` (long, gapless from 0 in each
    shard); shard sizes are at most one apart.

    Every assignment of rows to places is equally likely.  NULLs and repeated
    rows are rows like all others; with fewer rows than shards some shards stay
    empty.  Input columns named ``shard`` or ``slot`` are replaced; all other names
    are allowed.  An empty table gives no rows.
    """
    place = F.monotonically_increasing_id()  # partition and row number, in 31 and 33 bits
    kept = [F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")]
    stored = materialize(rows.select(F.struct(*kept).alias("row"), place.alias("place")))
    part = F.shiftright("place", _ROW_BITS)
    counted = sorted(tuple(r) for r in stored.groupBy(part).count().collect())
    numbers = {p: i for i, (p, _) in enumerate(counted)}
    before = np.cumsum([0, *(n for _, n in counted)])

    def dealt(partition: int) -> np.ndarray:
        sent = matrix_row(before, shards, numbers[partition], seed)
        return np.random.default_rng([seed, partition]).permutation(np.repeat(np.arange(shards, dtype=np.int32), sent))

    @F.pandas_udf("int")
    def shard(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        latest, places_of_latest = -1, np.empty(0, np.int32)
        for batch in batches:
            parts, at = batch.to_numpy() >> _ROW_BITS, batch.to_numpy() & ((1 << _ROW_BITS) - 1)
            out = np.empty(len(batch), np.int32)
            for partition in np.unique(parts).tolist():
                if partition != latest:  # the rows of a partition are stored together
                    latest, places_of_latest = partition, dealt(partition)
                mine = parts == partition
                out[mine] = places_of_latest[at[mine]]
            yield pd.Series(out)

    # Hashes put each shard in random order.  Their first bits cut it into buckets of even
    # size, whose offsets are known before the rows are exchanged, which is done once.
    bits = max(0, int(before[-1]) // (shards * BUCKET_ROWS)).bit_length()
    order = F.xxhash64(F.lit(seed), "place")
    bucket = F.shiftrightunsigned(order, 64 - bits) if bits else F.lit(0).cast("long")
    placed = stored.withColumns({"shard": shard("place"), "order": order, "bucket": bucket})
    sizes = materialize(placed.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("size")))
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "bucket", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"))
    inside = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("order", "place"))
    slots = placed.withColumn("inside", inside).join(bounded_broadcast(offsets, BROADCAST_BUCKETS), ["shard", "bucket"])
    return slots.select("row.*", "shard", (F.col("offset") + F.col("inside") - 1).alias("slot"))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write each shard to a folder of its own, in the order of its slots within each file."""
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
