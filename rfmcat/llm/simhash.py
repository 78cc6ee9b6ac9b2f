"""Near duplicates by SimHash fingerprints, found around anchor points.

Two fingerprints are linked when at most four of their 64 bits differ.  The bits
are cut into three parts, so linked fingerprints differ in at most one bit of
some part.  The anchors of a part are the words of a linear code that covers it
with radius 1: every value has a home anchor at most one bit away.  A value one
bit from another is then at most two bits from the other's home, so each
fingerprint visits all anchors within two bits (covering radius plus threshold)
and is compared, on all 64 bits, with those at home there.  No link is missed.

Documents with one fingerprint are one node.  Anchors with very many visitors are
split into cells, each of which compares one block of visitors with one block
of residents, and a cell reports a spanning set of its links instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmcat.llm.components import components
from rfmcat.llm.shingles import texts_of
from rfmcat.runtime import bounded_broadcast, materialize

#: Bits that may differ between linked fingerprints.
THRESHOLD = 4
#: First bit and width of each part; one more part than half the threshold.
PARTS = ((0, 22), (22, 21), (43, 21))
SEED = 42
#: Shingles whose bits are counted together.
COUNTED_TOGETHER = 1 << 16
#: Visitors or residents of an anchor that one cell compares.
CELL = 4096
#: Pairs compared at once; bounds a task's memory.
PAIRS_TOGETHER = 1 << 22
#: Split anchors up to which their sizes are sent to every executor.
BROADCAST_ANCHORS = 500_000


def fingerprint(text: bytes | None, width: int = 4) -> int:
    """SimHash of the text's ``width``-word shingles, repeats included.

    A-Z count as lower case; fewer words are one shingle; no words give zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    span = min(width, len(words))
    n = len(words) - span + 1
    cuts = zip(starts[:n].tolist(), (ends[span - 1 :] - 1).tolist(), strict=True)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, COUNTED_TOGETHER):
        part = min(COUNTED_TOGETHER, n - at)
        h = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for _, (a, b) in zip(range(part), cuts)), "<u8", part)
        ones += np.unpackbits(h.view(np.uint8).reshape(part, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def _syndromes(bits: int) -> np.ndarray:
    """Check pattern (1 to 15) of every bit; all patterns occur, so the radius is 1."""
    return np.arange(bits, dtype=np.uint64) % np.uint64(15) + np.uint64(1)


def _moves(bits: int, reach: int) -> list[np.ndarray]:
    """For each syndrome, the flips of up to ``reach`` bits that lead to a code word."""
    columns = _syndromes(bits).tolist()
    found: list[list[int]] = [[] for _ in range(16)]
    for size in range(reach + 1):
        for flipped in combinations(range(bits), size):
            syndrome = 0
            for bit in flipped:
                syndrome ^= columns[bit]
            found[syndrome].append(sum(1 << bit for bit in flipped))
    return [np.array(x, np.uint64) for x in found]


def anchors(prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Anchors, index of the fingerprint, and whether it is at home there."""
    for number, (low, bits) in enumerate(PARTS):
        value = (prints >> np.uint64(low)) & np.uint64((1 << bits) - 1)
        syndrome = np.zeros(len(prints), np.uint64)
        for bit, column in enumerate(_syndromes(bits)):
            syndrome ^= ((value >> np.uint64(bit)) & np.uint64(1)) * column
        tag = np.uint64(number << 32)
        visits = _moves(bits, 2)
        for s in range(16):
            at = np.flatnonzero(syndrome == s)
            home = np.uint64(1 << (s - 1) if s else 0)
            yield (value[at] ^ home) | tag, at, True
            yield ((value[at, None] ^ visits[s]) | tag).reshape(-1), np.repeat(at, len(visits[s])), False


def _fingerprints(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, width) for t in texts_of(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "print"])

    return run


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        for anchor, at, home in anchors(prints.view(np.uint64)):
            columns = [pa.array(anchor.view(np.int64)), pa.array(prints[at]), pa.array(np.full(len(at), home))]
            yield pa.RecordBatch.from_arrays(columns, ["anchor", "print", "home"])


def spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from every node to the smallest one that the given links connect it to."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        for end in (left, right):
            np.minimum.at(new, label[end], low)
            np.minimum.at(new, end, low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    moved = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[moved], nodes[label[moved]]


def _near(residents: np.ndarray, visitors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked pairs of one cell, in batches."""
    step = max(1, PAIRS_TOGETHER // max(1, len(visitors)))
    for at in range(0, len(residents), step):
        some = residents[at : at + step]
        i, j = np.nonzero(np.bitwise_count(some[:, None] ^ visitors) <= THRESHOLD)
        other = some[i] != visitors[j]
        yield some[i][other], visitors[j][other]


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within the cells of a partition sorted by anchor, cell and residents first."""
    residents: list[np.ndarray] = []
    current = None
    for batch in batches:
        anchor, cell, prints, home = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
        prints = prints.view(np.uint64)
        bounds = np.flatnonzero((np.diff(anchor) != 0) | (np.diff(cell) != 0) | (np.diff(home.astype(np.int8)) != 0)) + 1
        found_a, found_b = [], []
        for low, high in zip([0, *bounds.tolist()], [*bounds.tolist(), len(anchor)], strict=True):
            if low == high:
                continue
            key = (anchor[low], cell[low])
            if key != current:
                current, residents = key, []
            if home[low]:
                residents.append(prints[low:high])
                continue
            if not residents:
                continue
            if len(residents) > 1:
                residents = [np.concatenate(residents)]
            for a, b in _near(residents[0], prints[low:high]):
                if len(a):
                    a, b = spanning(a, b)
                    found_a.append(a)
                    found_b.append(b)
        if found_a:
            a, b = spanning(np.concatenate(found_a), np.concatenate(found_b))
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """``a``, ``b``: links that connect all distinct fingerprints (column ``print``)
    which a chain of links connects."""
    placed = prints.mapInArrow(_placed, "anchor long, print long, home boolean")
    residents = F.count_if("home")
    sizes = (
        placed.groupBy("anchor")
        .agg(residents.alias("residents"), (F.count(F.lit(1)) - residents).alias("visitors"))
        .where((F.col("residents") > 0) & (F.greatest("residents", "visitors") > CELL))
        .select("anchor", *[F.ceil(F.col(c) / CELL).cast("int").alias(c) for c in ("residents", "visitors")])
    )
    blocks = {c: F.coalesce(c, F.lit(1)) for c in ("residents", "visitors")}
    own = {c: F.pmod(F.xxhash64("print"), n).cast("int") for c, n in blocks.items()}
    cells = F.when(
        F.col("home"), F.transform(F.sequence(F.lit(0), blocks["visitors"] - 1), lambda j: own["residents"] * blocks["visitors"] + j)
    ).otherwise(F.transform(F.sequence(F.lit(0), blocks["residents"] - 1), lambda i: i * blocks["visitors"] + own["visitors"]))
    celled = placed.join(bounded_broadcast(materialize(sizes), BROADCAST_ANCHORS), "anchor", "left")
    return (
        celled.select("anchor", F.explode(cells).alias("cell"), "print", "home")
        .repartition("anchor", "cell")
        .sortWithinPartitions("anchor", "cell", F.desc("home"))
        .mapInArrow(_compared, "a long, b long")
    )


def simhash_components(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` for every row of ``documents``.

    The component id is the smallest document id that links reach.  Texts without
    words (NULL, empty, white space) have fingerprint zero and are linked like any
    other.  Repeated rows and ids are kept as they come; rows with a NULL id take
    part, but a component has a NULL id only if all of its documents have.  Other
    columns are ignored.  An empty table gives no rows.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    prints = materialize(texts.mapInArrow(_fingerprints(width), "id long, print long"))
    nodes = materialize(prints.groupBy("print").agg(F.min("id").alias("low")))
    roots = components(fingerprint_links(nodes.select("print")))
    rooted = nodes.join(roots, F.col("print") == F.col("node"), "left").select("print", "low", F.coalesce("root", "print").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    named = rooted.join(lowest, "root").select("print", "component_id")
    return prints.join(named, "print").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
