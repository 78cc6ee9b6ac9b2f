"""How much the sources of a language differ in their words.

Sources often repeat the same texts, so identical texts of a language are collapsed
first and carry the number of copies in each source.  Each text is then cut into
terms once, and its counts are added up with these weights.  A source's share of a
term is a whole number of billionths, so all results are exact.

Pairs of sources are compared sparsely.  Terms that neither source has all give the
same value, and so do terms that one source has equally often and the other lacks.
Only terms that both have are joined.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rfmcat.llm.shingles import texts_of
from rfmcat.runtime import bounded_broadcast, materialize

#: Documents of a language that a term must be in.
LEAST_DOCUMENTS = 3
#: Parts into which the shares of a source are divided.
UNIT = 1_000_000_000
#: Terms reported for each source.
TERMS = 200
#: Counts that a task gathers before it passes them on.
GATHERED = 1_000_000
#: Pairs of shares compared at once; bounds a task's memory.
PAIRS_TOGETHER = 1 << 20
#: Sources up to which their totals are sent to every executor.
BROADCAST_SOURCES = 100_000

#: Terms are runs of A-Z, a-z and bytes beyond ASCII; A-Z count as lower case.
_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weighted occurrences and documents of each term, summed within the task."""
    gathered: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def passed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (counts, documents) in gathered.items():
            columns = [pa.array([x] * len(counts)) for x in (lang, source)]
            terms = pa.array(list(counts), pa.binary()).cast(pa.string())
            numbers = [pa.array(list(x), pa.int64()) for x in (counts.values(), map(documents.__getitem__, counts))]
            yield pa.RecordBatch.from_arrays([*columns, terms, *numbers], ["lang", "source", "term", "count", "documents"])
        gathered.clear()

    held = 0
    for batch in batches:
        for lang, text, copies in zip(batch.column(0).to_pylist(), texts_of(batch.column(1)), batch.column(2).to_pylist(), strict=True):
            terms = text.translate(_LETTERS).split()
            for copy in copies if terms else ():
                counts, documents = gathered[lang, copy["source"]]
                held -= len(counts)
                if copy["n"] == 1:
                    counts.update(terms)
                    documents.update(set(terms))
                else:
                    for term, count in Counter(terms).items():
                        counts[term] += count * copy["n"]
                        documents[term] += copy["n"]
                held += len(counts)
                if held >= GATHERED:
                    yield from passed_on()
                    held = 0
    yield from passed_on()


def _shared_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For terms that several sources have, the value of each pair of them beyond
    what the two shares are worth where the other source lacks the term."""
    def excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) * (p - q) // q

    for batch in batches:
        held = batch.column(1)
        sizes = held.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        source, p, p0 = map(held.flatten().field, ("source", "p", "p0"))
        source = pc.dictionary_encode(source)
        lang = pc.dictionary_encode(batch.column(0))
        codes, n = source.indices.to_numpy(zero_copy_only=False).astype(np.int64), len(source.dictionary)
        langs = np.repeat(lang.indices.to_numpy(zero_copy_only=False).astype(np.int64), sizes)
        p, p0 = p.to_numpy(zero_copy_only=False), p0.to_numpy(zero_copy_only=False)
        firsts, partners = np.repeat(np.cumsum(sizes) - sizes, sizes), np.repeat(sizes, sizes)
        cuts = np.searchsorted(np.cumsum(partners), np.arange(0, partners.sum(), PAIRS_TOGETHER), side="right")
        for low, high in zip(cuts, [*cuts[1:], len(partners)], strict=True):
            if low == high:
                continue
            some = partners[low:high]
            i = np.repeat(np.arange(low, high), some)
            j = np.repeat(firsts[low:high] - np.cumsum(some) + some, some) + np.arange(len(i))
            i, j = i[i != j], j[i != j]
            values = excess(p[i], p[j]) - excess(p[i], p0[j]) - excess(p0[i], p[j]) + excess(p0[i], p0[j])
            keys, at = np.unique((langs[i] * n + codes[i]) * n + codes[j], return_inverse=True)
            sums = np.zeros(len(keys), np.int64)
            np.add.at(sums, at, values)
            names = [lang.dictionary.take(pa.array(keys // n // n)), source.dictionary.take(pa.array(keys // n % n)), source.dictionary.take(pa.array(keys % n))]
            yield pa.RecordBatch.from_arrays([*names, pa.array(sums)], ["lang", "source", "item", "shared"])


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 + the smoothed share of a term in billionths, rounded down."""
    part = F.lit(UNIT).cast("decimal(10,0)") * (count + 1).cast("decimal(20,0)")
    return 1 + F.call_function("div", part, (total + terms).cast("decimal(20,0)"))


def _excess(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def source_divergence(documents: DataFrame, least: int = LEAST_DOCUMENTS, terms: int = TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    ``documents`` has ``text``, ``lang``, ``source``; NULLs count as empty strings,
    and every row is a document of its own.  Terms are runs of letters, with A-Z as
    lower case; those in at least ``least`` documents of a language count.

    Part ``pair`` ranks, for each source, all others of its language by how far
    the source's terms are from theirs, and part ``term`` the ``terms`` terms that
    set it most apart from its language.  With the shares p of the source and q of
    the other, the value is (p - q)² / q rounded down, summed over the terms in
    part ``pair``.  Ties are ranked by ``item``.  A source without terms has pairs
    only; the only source of a language has terms only.  Other columns are ignored.
    An empty table gives no rows.
    """
    plain = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    plain = plain.withColumn("digest", F.sha2(F.col("text").cast("binary"), 256))
    copies = plain.groupBy("lang", "digest", "source").agg(F.count(F.lit(1)).alias("n"))
    copies = copies.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "n")).alias("copies"))
    texts = plain.groupBy("lang", "digest").agg(F.any_value("text").alias("text")).join(copies, ["lang", "digest"])
    found = texts.select("lang", "text", "copies").mapInArrow(
        _term_counts, "lang string, source string, term string, count long, documents long"
    )
    sums = [F.sum(c).alias(c) for c in ("count", "documents")]
    counted = found.repartition("lang", "term").groupBy("lang", "term", "source").agg(*sums)
    everywhere = Window.partitionBy("lang", "term")
    whole = counted.withColumns({"everywhere": F.sum("count").over(everywhere), "documents": F.sum("documents").over(everywhere)})
    kept = materialize(whole.where(F.col("documents") >= least).drop("documents"))

    own = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"), F.count(F.lit(1)).alias("held"))
    langs = kept.groupBy("lang").agg(F.sum("count").alias("lang_total"), F.count_distinct("term").alias("terms"))
    none = {c: 0 for c in ("total", "held", "lang_total", "terms")}
    groups = materialize(plain.select("lang", "source").distinct().join(own, ["lang", "source"], "left").join(langs, "lang", "left").fillna(none))
    kept = kept.join(bounded_broadcast(groups, BROADCAST_SOURCES), ["lang", "source"])
    return _pairs(kept, groups).unionByName(_telling_terms(kept, groups, terms))


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def _telling_terms(kept: DataFrame, groups: DataFrame, most: int) -> DataFrame:
    p = _share(F.col("count"), F.col("total"), F.col("terms"))
    q = _share(F.col("everywhere"), F.col("lang_total"), F.col("terms"))
    shares = kept.select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
    return _ranked(shares.where("p > q").withColumn("value", _excess(F.col("p"), F.col("q"))), "term").where(F.col("rank") <= most)


def _pairs(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """Every ordered pair of sources, from the terms that either or both of them have."""
    absent = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms")))
    sources = groups.select("lang", "source", "held", "terms", absent.alias("absent"))
    other = sources.select("lang", F.col("source").alias("item"), F.col("held").alias("item_held"), F.col("absent").alias("item_absent"))
    pairs = sources.join(other, "lang").where("source <> item")

    # Terms that only one side has: as many values as the side has different counts.
    share = _share(F.col("count"), F.col("total"), F.col("terms"))
    present = kept.groupBy("lang", "source", share.alias("share")).agg(F.count(F.lit(1)).alias("times"))
    lone = (
        present.join(sources.select("lang", F.col("source").alias("item"), "absent"), "lang")
        .where("source <> item")
        .groupBy("lang", "source", "item")
        .agg(
            F.sum(F.col("times") * _excess(F.col("share"), F.col("absent"))).alias("ahead"),
            F.sum(F.col("times") * _excess(F.col("absent"), F.col("share"))).alias("behind"),
        )
    )

    # Terms of both: their value replaces those counted for either side alone.
    sides = F.collect_list(F.struct("source", share.alias("p"), absent.alias("p0"))).alias("sides")
    both = (
        kept.groupBy("lang", "term")
        .agg(sides)
        .where(F.size("sides") > 1)
        .select("lang", "sides")
        .mapInArrow(_shared_terms, "lang string, source string, item string, shared long")
        .groupBy("lang", "source", "item")
        .agg(F.sum("shared").alias("shared"))
    )
    back = lone.select("lang", F.col("source").alias("item"), F.col("item").alias("source"), "behind")
    neither = (F.col("terms") - F.col("held") - F.col("item_held")) * _excess(F.col("absent"), F.col("item_absent"))
    value = sum((F.coalesce(c, F.lit(0)) for c in (neither, F.col("ahead"), F.col("behind"), F.col("shared"))), F.lit(0))
    key = ["lang", "source", "item"]
    joined = pairs.join(lone.select(*key, "ahead"), key, "left").join(back, key, "left").join(both, key, "left")
    return _ranked(joined.select(*key, value.cast("long").alias("value")), "pair")
