"""Repeated passages across documents, found paragraph by paragraph.

Paragraphs (lines) with enough words get MinHash bands.  With b bands of r
values, paragraphs of similarity s meet with probability 1 - (1 - s**r)**b; the
default 25 bands of 3 find all but one in ten million pairs at 0.8.  Colliding
paragraphs are compared on their whole shingle sets: first with the most central
one of their bands, then with those that this left in other clusters.  All but the
first paragraph of a cluster are marked for removal.

Passages inside longer lines or across line breaks are found by equal windows of
``WINDOW`` words.  Which windows of a text are looked at depends on their words
alone, and of any ``STARTS`` neighbouring ones at least one is, so texts that share
``WINDOW + STARTS - 1`` words in a row have such a window in common.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rfmcat.llm.components import components
from rfmcat.llm.jaccard_join import matrix_links
from rfmcat.llm.shingles import WordHashes, mix, texts_of
from rfmcat.llm.similar import bucketed, open_members, sketch, star_links, token_sets
from rfmcat.runtime import materialize

WINDOW = 40
STARTS = 11

_BASE = 0x9E3779B97F4A7C15
_BACK = np.uint64(pow(_BASE, -1, 2**64))
_WORD = re.compile(r"[^ \t\n\r\f\x0B]+")


def repeated_paragraphs(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = 50,
    width: int = 5,
    percent: int = 80,
    bands: int = 25,
    rows: int = 3,
) -> DataFrame:
    """One row per paragraph to remove: ``doc_id``, ``paragraph`` (line number
    from 0), ``n_shingles``, ``keep_doc_id``, ``keep_paragraph``.

    Of each cluster the paragraph with the smallest (document id, line) stays.
    Shorter paragraphs, NULL and empty texts are left alone.  A document that
    repeats itself loses its later copies too; of rows that repeat an id with
    the same text, none is a copy of the other.  Other columns are ignored.
    """
    lines = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.posexplode(F.split(text_col, "\n")))
    texts = lines.where(F.size(F.split(F.trim("col"), r"[ \t\r\f\x0B]+")) >= min_words).select(
        F.struct("doc_id", F.col("pos").alias("paragraph")).alias("id"), F.col("col").alias("text")
    )
    sketches = sketch(texts, width, bands, rows)
    members, first = bucketed(sketches)
    sets = token_sets(texts, members, first, width)
    members = open_members(members, sets, percent)
    links = star_links(members, sets, percent)
    links = links.unionByName(matrix_links(members, components(links), sets, percent))

    placed = (
        sketches.select("id", "n_shingles", "node")
        .join(components(links), "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    stays = placed.groupBy("root").agg(F.min("id").alias("keep"), F.max("id").alias("last")).where("keep <> last")
    return (
        placed.join(stays, "root")
        .where("id <> keep")
        .select("id.doc_id", "id.paragraph", "n_shingles", F.col("keep.doc_id").alias("keep_doc_id"), F.col("keep.paragraph").alias("keep_paragraph"))
    )


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = pick(values[:-step], values[step:])
        size += step
    return values


def window_starts(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words of the windows looked at, and a hash of each window; ``words``
    has the hashes of at least ``WINDOW + STARTS - 1`` words."""
    def powers(base: int | np.uint64) -> np.ndarray:
        out = np.full(len(words), base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers(_BASE), dtype=np.uint64)])
    hashes = mix((sums[WINDOW:] - sums[:-WINDOW]) * powers(_BACK)[: len(words) - WINDOW + 1])
    # A window is looked at if it has the smallest hash of some STARTS neighbours.
    edge = np.zeros(STARTS - 1, np.uint64)
    smallest = np.concatenate([edge, _sliding(np.minimum, hashes, STARTS), edge])
    at = np.flatnonzero(_sliding(np.maximum, smallest, STARTS) == hashes)
    return at, hashes[at]


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        rows, starts, keys = [], [], []
        for row, text in enumerate(texts_of(batch.column(1))):
            words = (text or b"").lower().split()
            if len(words) >= WINDOW + STARTS - 1:
                at, found = window_starts(np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)))
                rows.append(np.full(len(at), row))
                starts.append(at)
                keys.append(found)
        if rows:
            ids = batch.column(0).take(pa.array(np.concatenate(rows)))
            columns = [pa.array(np.concatenate(keys).view(np.int64)), ids, pa.array(np.concatenate(starts).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["window", "doc_id", "word"])


def repeated_runs(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per passage to remove, wherever it lies in its text: ``doc_id``,
    ``first_word`` (from 0), ``n_words``, ``keep_doc_id``, ``keep_word``.

    Every run of 50 equal words or more is found, case and white space aside, and
    some of 40 to 49.  A passage is made of whole windows, so up to 10 repeated
    words may be left at either end.  Of equal windows the one with the smallest
    (document id, word) stays; the first window of a passage names what is kept.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    windows = materialize(texts.mapInArrow(_windows, "window long, doc_id long, word int"))
    place = F.struct("doc_id", "word")
    first = materialize(
        windows.groupBy("window").agg(F.min(place).alias("keep"), F.max(place).alias("last")).where("keep <> last").select("window", "keep")
    )
    # A window that overlaps the one that stays is part of it, as in one word said over and over.
    apart = (F.col("doc_id") != F.col("keep.doc_id")) | (F.col("word") >= F.col("keep.word") + WINDOW)
    copies = windows.join(first, "window").where(apart).select("doc_id", "word", "keep")
    along = Window.partitionBy("doc_id").orderBy("word")
    begins = F.coalesce(F.col("word") > F.lag("word").over(along) + WINDOW, F.lit(True))
    return (
        copies.withColumn("begins", begins.cast("int"))
        .withColumn("passage", F.sum("begins").over(along))
        .groupBy("doc_id", "passage")
        .agg(F.min(F.struct("word", "keep")).alias("first"), F.max("word").alias("last"))
        .select(
            "doc_id",
            F.col("first.word").alias("first_word"),
            (F.col("last") + WINDOW - F.col("first.word")).alias("n_words"),
            F.col("first.keep.doc_id").alias("keep_doc_id"),
            F.col("first.keep.word").alias("keep_word"),
        )
    )


def _cut(text: str | None, runs: list) -> str | None:
    spans = [m.span() for m in _WORD.finditer(text or "")]
    for first, size in sorted(runs, reverse=True):
        if first + size <= len(spans):
            begin, end = spans[first][0], spans[first + size - 1][1]
            text = text[:begin] + "\n" * text.count("\n", begin, end) + text[end:]
    return text


def without_runs(documents: DataFrame, removed: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` without the passages named in ``removed``.  Line breaks stay, so
    that lines keep their numbers for ``without_paragraphs``."""
    runs = removed.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set(F.struct("first_word", "n_words")).alias("_runs"))
    cut = F.udf(_cut, "string")(F.col(text_col), F.coalesce("_runs", F.array().cast(runs.schema["_runs"].dataType)))
    return (
        documents.join(runs, F.col(id_col) == F.col("_doc"), "left")
        .withColumn(text_col, F.when(F.col("_doc").isNull(), F.col(text_col)).otherwise(cut))
        .drop("_doc", "_runs")
    )


def without_paragraphs(documents: DataFrame, removed: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` with the lines named in ``removed`` taken out of their texts."""
    lines = removed.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("paragraph").alias("_lines"))
    kept = F.array_join(F.filter(F.split(text_col, "\n"), lambda line, i: ~F.array_contains("_lines", i)), "\n")
    return (
        documents.join(lines, F.col(id_col) == F.col("_doc"), "left")
        .withColumn(text_col, F.when(F.col("_doc").isNull(), F.col(text_col)).otherwise(kept))
        .drop("_doc", "_lines")
    )
