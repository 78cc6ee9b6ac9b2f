"""Exact deduplication of texts by recipes of content-defined chunks.

Each text, without its ASCII white space, is cut where a rolling hash of the
last bytes says so.  Equal passages are therefore cut alike wherever they stand.
A chunk is named by a 64-bit identifier; a strong digest checks that equal
identifiers mean equal contents, and chunks that fail the check are told apart.
Documents are equal when their ordered lists of identifiers are.  Only
identifiers and digests are shuffled; texts never leave the task that reads them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmcat.llm.shingles import mix, texts_of
from rfmcat.runtime import materialize

WHITE_SPACE = b" \t\n\r\x0b\x0c"
#: Chunks are about this many bytes long (a power of two), and no longer than eight times that.
CHUNK_BYTES = 2048

_GEAR = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


def chunk_ends(data: bytes, average: int = CHUNK_BYTES) -> list[int]:
    """End offsets of the chunks of ``data``; the last one is its length.

    A cut depends on the 16 bytes before it alone.
    """
    if len(data) <= 16:
        return [len(data)]
    h = _GEAR[np.frombuffer(data, np.uint8)]
    for shift, factor in ((1, 0x9E3779B1), (2, 0x85EBCA6B), (4, 0xC2B2AE35), (8, 0x27D4EB2F)):
        h = h[shift:] + h[:-shift] * np.uint32(factor)
    cuts = np.flatnonzero((h >> np.uint32(8)) % np.uint32(average) == 0) + 16
    ends, start = [], 0
    for cut in [*cuts.tolist(), len(data)]:
        while cut - start > 8 * average:
            start += 8 * average
            ends.append(start)
        if cut > start:
            start = cut
            ends.append(cut)
    return ends


def _recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths, digests, names, checks = [], [], [], []
        for text in texts_of(batch.column(1)):
            text = text or b""
            data = text.translate(None, WHITE_SPACE)
            ends = chunk_ends(data)
            chunks = [data[a:b] for a, b in zip([0, *ends], ends)]
            lengths.append(len(text.decode()))
            digests.append(hashlib.sha256(data).hexdigest())
            names.append([xxhash.xxh3_64_intdigest(c) - (1 << 63) for c in chunks])
            checks.append([int.from_bytes(hashlib.blake2b(c, digest_size=8).digest(), signed=True) for c in chunks])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(lengths, pa.int64()),
                pa.array(digests, pa.string()),
                pa.array(names, pa.list_(pa.int64())),
                pa.array(checks, pa.list_(pa.int64())),
            ],
            ["id", "n_chars", "text_sha256", "recipe", "checks"],
        )


def exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``documents``: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept``, ``text_sha256``.

    Texts are equal when they are identical after deleting ASCII white space;
    NULL counts as empty.  Of equal texts the one with the most characters as
    written stays, and of those the smallest id; of rows repeating that id too,
    each is marked as kept.  An empty table gives no rows.
    """
    recipes = materialize(
        documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
            _recipes, "id long, n_chars long, text_sha256 string, recipe array<long>, checks array<long>"
        )
    )
    chunks = recipes.select(F.explode(F.arrays_zip(F.col("recipe").alias("name"), F.col("checks").alias("check"))).alias("c"))
    clashing = (
        chunks.select("c.name", "c.check")
        .groupBy("name")
        .agg(F.min("check").alias("low"), F.max("check").alias("high"))
        .where("low <> high")
        .limit(1)
    )
    # Equal names with different contents are not expected in practice; if there are any, the digests join the recipe.
    recipe = F.col("checks") if clashing.count() else F.array().cast("array<long>")
    recipes = recipes.withColumn("proof", recipe).drop("checks")
    stays = F.min(F.struct((-F.col("n_chars")).alias("longest"), F.col("id")))
    groups = recipes.groupBy("recipe", "proof").agg(stays.alias("stays"), F.count(F.lit(1)).alias("group_size"))
    return recipes.join(groups, ["recipe", "proof"]).select(
        F.col("id").alias("doc_id"),
        F.col("stays.id").alias("keep_id"),
        "group_size",
        F.col("id").eqNullSafe(F.col("stays.id")).alias("kept"),
        "text_sha256",
    )
