"""Source divergence against dense arithmetic over all terms, on rows made up for the test."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from rfmcat.llm import source_divergence as module
from rfmcat.llm.source_divergence import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, count long"


def plain_divergence(rows, terms=200):
    documents, groups = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = Counter(re.findall("[a-z\x80-\U0010ffff]+", low))
        documents[lang or ""].update(words.keys())
        groups[lang or "", source or ""] += words
    out = []
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= 3]
        own = {s: c for (of, s), c in groups.items() if of == lang}

        def shares(counts, kept=kept):
            total = sum(counts[t] for t in kept)
            return [1 + 10**9 * (counts[t] + 1) // (total + len(kept)) for t in kept]

        whole = shares(sum(own.values(), Counter()))
        for source, counts in own.items():
            p = shares(counts)
            pairs = [(-sum((a - b) ** 2 // b for a, b in zip(p, shares(c), strict=True)), s.encode()) for s, c in own.items() if s != source]
            telling = [(-((a - b) ** 2 // b), t.encode()) for a, b, t in zip(p, whole, kept, strict=True) if counts[t] and a > b]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(telling)[:terms])):
                out += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return Counter(out)


def made_up_rows():
    """Texts that sources repeat, NULLs, texts without letters, a source and a language of one document."""
    rng = random.Random(8)
    texts = [" ".join(rng.choice(["Ab", "ab", "été", "ÉTÉ", "c", "d'e", "x1y", "Zz", "q", "𝒳"]) for _ in range(rng.randint(1, 40))) for _ in range(25)]
    texts += [None, "", "12 34 !?", "word " * 60_000]
    rows = [(i, rng.choice(texts), rng.choice(["en", "fr", None]), rng.choice(["a", "b", "c", "B", None]), "t", 1) for i in range(150)]
    return [*rows, *rows[:20], (1, "12", "en", "without letters", "t", 1), (None, "alone", "xx", "a", None, None), (3, "ab", "yy", "a", None, None)]


def test_equals_dense_arithmetic(spark):
    rows = made_up_rows()
    found = source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert Counter(map(tuple, found)) == plain_divergence(rows)


def test_fewer_terms(spark):
    rows = made_up_rows()
    found = source_divergence(spark.createDataFrame(rows, SCHEMA), terms=2).collect()
    assert Counter(map(tuple, found)) == plain_divergence(rows, terms=2)


def test_small_batches_change_no_sum(monkeypatch):
    texts = [["en", "a b a", [{"source": "s", "n": 2}, {"source": "t", "n": 1}]], ["en", "b c", [{"source": "s", "n": 1}]], ["fr", "a", [{"source": "s", "n": 1}]]]
    batch = pa.RecordBatch.from_pylist([dict(zip(("lang", "text", "copies"), t, strict=True)) for t in texts])
    shares = [{"lang": "en", "sides": [{"source": s, "p": p, "p0": 2} for s, p in sides]} for sides in ([("a", 9), ("b", 5), ("c", 70)], [("b", 4), ("a", 8)])]
    sides = pa.RecordBatch.from_pylist(shares)

    def totals(function, given, keys, numbers):
        out = Counter()
        for found in function(iter([given, given])):
            for row in found.to_pylist():
                for n in numbers:
                    out[(n, *(row[k] for k in keys))] += row[n]
        return out

    def both():
        return [
            totals(module._term_counts, batch, ("lang", "source", "term"), ("count", "documents")),
            totals(module._shared_terms, sides, ("lang", "source", "item"), ("shared",)),
        ]

    whole = both()
    assert whole[0]["count", "en", "s", "a"] == 8 and whole[0]["documents", "en", "s", "b"] == 6
    monkeypatch.setattr(module, "GATHERED", 2)
    monkeypatch.setattr(module, "PAIRS_TOGETHER", 2)
    assert both() == whole


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
