"""Large families of half-similar texts, made up for the test: no link is lost, and
few pairs are compared."""

import random
from collections import Counter

import pytest

from rfmcat.llm import jaccard_join
from rfmcat.llm.jaccard_join import common_centers, ngram_components


def family(size, words, edits, seed):
    """Copies of one text, each with some words replaced at places of its own."""
    rng = random.Random(seed)
    original = [f"w{i}" for i in range(words)]
    for _ in range(size):
        copy = list(original)
        for _ in range(rng.choice(edits)):
            copy[rng.randrange(words)] = f"x{rng.randrange(60)}"
        yield " ".join(copy)


def plain_roots(texts, width, percent):
    sets = [{tuple(w[i : i + width]) for i in range(len(w) - width + 1)} for w in map(str.split, texts)]
    label = list(range(len(texts)))

    def find(i):
        while label[i] != i:
            i = label[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                low, high = sorted((find(i), find(j)))
                label[high] = low
    return Counter((i, find(i)) for i in range(len(texts)))


@pytest.mark.parametrize("edits", [(1, 2, 3, 4), (2, 3), (5, 6, 7)])
def test_families_keep_their_links(spark, monkeypatch, edits):
    texts = list(family(500, 150, edits, 4))
    compared = []
    verified = jaccard_join.verified

    def counting(pairs, sets, percent):
        compared.append(pairs.count())
        return verified(pairs, sets, percent)

    monkeypatch.setattr(jaccard_join, "verified", counting)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = ngram_components(table, width=3, percent=90, rows=4)
    assert Counter((r.doc_id, r.component_id) for r in found.collect()) == plain_roots(texts, 3, 90)
    assert sum(compared) < len(texts) ** 2 / 10


def test_linked_centers_stand_behind_one(spark):
    """A node in buckets with several centers of one family is set against one of them only."""
    rows = [(1, 10, 10, 2, 10), (1, 20, 10, 5, 20), (2, 11, 11, 1, 10), (2, 20, 11, 5, 20), (2, 21, 11, 5, 10), (3, 30, 30, 0, 30), (3, 20, 30, 5, 20)]
    found = common_centers(spark.createDataFrame(rows, "band long, node long, center long, lone long, root long"))
    assert sorted(map(tuple, found.collect())) == [
        (10, 11, False), (11, 11, False), (20, 11, True), (20, 30, True), (21, 11, False), (30, 30, False)
    ]
