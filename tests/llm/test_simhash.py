"""SimHash components against a comparison of all pairs, on rows made up for the test."""

import random

import numpy as np
import pytest
import xxhash

from rfmcat.llm import simhash
from rfmcat.llm.simhash import anchors, fingerprint, simhash_components, spanning

SCHEMA = "doc_id long, text string, print string"


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in words.replace("\v", " ").replace("\f", " ").replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(rows):
    prints = [plain_fingerprint(text) for _, text, _ in rows]
    label = list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for i in range(len(rows)):
            for j in range(len(rows)):
                if (prints[i] ^ prints[j]).bit_count() <= 4 and label[j] < label[i]:
                    label[i], changed = label[j], True
    ids = {}
    for (doc_id, _, _), root in zip(rows, label, strict=True):
        if doc_id is not None:
            ids[root] = min(doc_id, ids.get(root, doc_id))
    return sorted((repr(d), f"{p:016x}", repr(ids.get(root))) for (d, _, _), p, root in zip(rows, prints, label, strict=True))


def made_up_rows():
    """Families of edited copies, odd texts, repeated rows and ids, and an extra column."""
    rng = random.Random(3)
    texts = []
    for _ in range(8):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randint(40, 200))]
        for _ in range(8):
            edited = list(words)
            for _ in range(rng.randrange(3)):
                edited[rng.randrange(len(edited))] = f"x{rng.randrange(999)}"
            texts.append(" ".join(edited))
    texts += [None, "", " \n\t", "one", "One  two\x0bthree", "é — ü ß Ä", "a b c d", "A\tb c\nd", " ".join(f"v{i % 977}" for i in range(70_000))]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return [*rows, rows[3], (5, "another text under a repeated id", None), (None, "a text without an id", None), (None, texts[0], None)]


def test_components_equal_a_comparison_of_all_pairs(spark):
    rows = made_up_rows()
    found = simhash_components(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted((repr(r.doc_id), r.fingerprint, repr(r.component_id)) for r in found) == plain_components(rows)


def test_split_anchors_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL", 2)
    rows = made_up_rows()
    found = simhash_components(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((repr(r.doc_id), r.fingerprint, repr(r.component_id)) for r in found) == plain_components(rows)


def test_empty_table(spark):
    assert simhash_components(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("flipped", [0, 1, 2, 3, 4])
def test_linked_fingerprints_meet_at_an_anchor(flipped):
    rng = random.Random(flipped)
    for _ in range(200):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), flipped):
            b ^= 1 << bit
        both = np.array([a, b], np.uint64)
        homes, visits = set(), set()
        for anchor, at, home in anchors(both):
            if home:
                homes |= {int(x) for x, i in zip(anchor, at, strict=True) if i == 0}
            else:
                visits |= {int(x) for x, i in zip(anchor, at, strict=True) if i == 1}
        assert homes & visits


def test_spanning_links_keep_components():
    a, b = np.array([5, 9, 7, 20], np.uint64), np.array([9, 7, 3, 21], np.uint64)
    nodes, roots = spanning(a, b)
    assert dict(zip(nodes.tolist(), roots.tolist(), strict=True)) == {5: 3, 7: 3, 9: 3, 21: 20}


def test_long_texts_are_counted_in_parts(monkeypatch):
    text = " ".join(f"w{i % 50}" for i in range(300))
    monkeypatch.setattr(simhash, "COUNTED_TOGETHER", 7)
    assert fingerprint(text.encode()) == plain_fingerprint(text)
