"""Benchmark items inside long documents, by MinHash containment search.

MinHash of a whole document says little about a short passage in it, so only
the items are sketched.  Items are partitioned by size, and an item's sketch is
its smallest shingle hashes.  If a document holds a share t of an item's n
shingles, it misses at most (1 - t) n of them, so a sketch one longer than that
always has a hash in common with the document.  Documents that share a hash with
a sketch are then checked on the item's whole shingle set.  Items too short for a
shingle are looked up as they are.

Everything runs as DataFrame expressions inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmcat.runtime import bounded_broadcast, materialize

#: Rows up to which item hashes or document ids (about 30 bytes each) are sent to every executor.
BROADCAST_ROWS = 500_000


def _words() -> Column:
    """The text's words: runs of letters and digits in any case."""
    return F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), "")


def _shingle_rows(texts: DataFrame, width: int, *columns: str) -> DataFrame:
    """``columns``, ``size`` (the text's number of shingles) and ``shingle``: a row
    with the hash of every run of ``width`` words.

    The runs are unfolded before they are hashed, so that hashing is compiled
    code and not a function called for each array element.
    """
    split = texts.where("text is not null").select(*columns, _words().alias("words"))
    size = F.greatest(F.size("words") - width + 1, F.lit(0))
    names = [f"w{i}" for i in range(width)]
    runs = F.arrays_zip(*[F.slice("words", i + 1, size).alias(name) for i, name in enumerate(names)])
    return split.select(*columns, size.alias("size"), F.inline(runs)).select(*columns, "size", F.xxhash64(*names).alias("shingle"))


def _missed(size: Column, percent: int) -> Column:
    """Shingles that a text may lack and still reach the containment."""
    return F.floor(size * (100 - percent) / 100).cast("int")


def _with_short_items(texts: DataFrame, items: DataFrame, shortest: int, width: int) -> list[DataFrame]:
    """Documents that hold a whole item of ``shortest`` to ``width`` - 1 words: a
    table for each length that occurs, none if no item is that short."""
    length = F.size(_words())
    lengths = items.where("text is not null").select(length.alias("n")).where(F.col("n").between(shortest, width - 1)).distinct()
    tables = []
    for n in sorted(row.n for row in lengths.collect()):
        # A text of n words has one run of n words.
        whole = _shingle_rows(items, n, "item_id", "item_key").where("size = 1").select("item_id", "item_key", "shingle")
        found = _shingle_rows(texts, n, "doc_id", "doc_key").join(bounded_broadcast(whole, BROADCAST_ROWS), "shingle")
        tables.append(found.select("doc_id", "doc_key", "item_id", "item_key").distinct())
    return tables


def contaminated_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    percent: int = 80,
    shortest: int = 3,
) -> DataFrame:
    """``doc_id``, ``item_id``, ``n_shingles`` (of the item), ``n_found``,
    ``containment`` for every document that holds at least ``percent`` of an
    item's distinct ``width``-word shingles.

    Case, punctuation and spacing do not matter.  An item of fewer than ``width``
    words counts as one shingle and must be held whole; those of fewer than
    ``shortest`` words occur in any text and match nothing, and neither do NULL and
    empty texts.  Rows that repeat an id with the same text count once; with another
    text each counts.  Other columns are ignored; an empty table on either side gives
    no rows.
    """
    keyed = benchmark.select("item_id", "text", F.xxhash64("text").alias("item_key")).distinct()
    items = (
        _shingle_rows(keyed, width, "item_id", "item_key")
        .groupBy("item_id", "item_key")
        .agg(F.array_sort(F.collect_set("shingle")).alias("shingles"))
    )
    items = materialize(items.withColumn("n", F.size("shingles")))
    # Items of a size class (up to the next power of two) have sketches of one length.
    largest = F.pow(F.lit(2), F.floor(F.log2("n")) + 1)
    sketches = items.select("n", F.explode(F.slice("shingles", 1, _missed(largest, percent) + 1)).alias("shingle"))
    sketches = sketches.groupBy("shingle").agg(F.min("n").alias("smallest"))

    texts = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).withColumn("doc_key", F.xxhash64("text"))
    found = _shingle_rows(texts, width, "doc_id", "doc_key")
    possible = F.col("size") >= F.col("smallest") - _missed(F.col("smallest"), percent)
    candidates = materialize(
        found.join(bounded_broadcast(sketches, BROADCAST_ROWS), "shingle").where(possible).select("doc_id", "doc_key").distinct()
    )

    again = texts.join(
        bounded_broadcast(candidates.select("doc_key").distinct(), BROADCAST_ROWS), "doc_key", "left_semi"
    )
    whole = items.select("item_id", "item_key", "n", F.explode("shingles").alias("shingle"))
    held = (
        _shingle_rows(again, width, "doc_id", "doc_key")
        .join(bounded_broadcast(whole, BROADCAST_ROWS), "shingle")
        .select("doc_id", "doc_key", "item_id", "item_key", "n", "shingle")
        .distinct()
        .groupBy("doc_id", "doc_key", "item_id", "item_key", "n")
        .agg(F.count(F.lit(1)).alias("n_found"))
        .where(F.col("n_found") >= F.col("n") - _missed(F.col("n"), percent))
    )
    out = held.select(
        "doc_id", "item_id", F.col("n").cast("long").alias("n_shingles"), "n_found", (F.col("n_found") / F.col("n")).alias("containment")
    )
    one = F.lit(1).cast("long")
    for short in _with_short_items(texts, keyed, shortest, width):
        out = out.unionByName(short.select("doc_id", "item_id", one.alias("n_shingles"), one.alias("n_found"), F.lit(1.0).alias("containment")))
    return out
