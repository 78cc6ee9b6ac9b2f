"""Corpus operators against plain versions, on small tables made up for the tests.

The rows include NULL, empty and very long texts, copies, repeated rows, repeated
ids and an extra column.
"""

import gzip
import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rfmcat.llm import pieces as pieces_module
from rfmcat.llm import queries, sharding
from rfmcat.llm.chat import format_conversations
from rfmcat.llm.components import components
from rfmcat.llm.decontamination import contaminated_documents
from rfmcat.llm.exact_dedup import chunk_ends, exact_duplicates
from rfmcat.llm.jaccard_join import ngram_components
from rfmcat.llm.language_id import LanguageModel, fit_languages, identify_languages
from rfmcat.llm.paragraph_dedup import repeated_paragraphs, repeated_runs, without_paragraphs, without_runs
from rfmcat.llm.pieces import PieceTransducer, decode_pieces, encode_texts
from rfmcat.llm.sharding import hypergeometric, matrix_row, shard_sizes, shuffle_into_shards
from rfmcat.llm.warc import derived_records, parse_record, plain_text, readable
from rfmcat.runtime import materialize

DOCUMENTS = "doc_id long, text string, lang string, node string"
MODEL_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sentence(rng, words, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: originals, edited copies, and odd rows."""
    rng = random.Random(5)
    out = []
    for family in range(12):
        words = sentence(rng, rng.randint(30, 160)).split()
        for _ in range(6):
            edited = list(words)
            for _ in range(rng.randint(0, 4)):
                edited[rng.randrange(len(edited))] = f"x{rng.randrange(9999)}"
            out.append((len(out), " ".join(edited), "en", "a"))
    odd = [None, "", " \n\t", "one", "one two", "ONE  two", "é — ü", sentence(rng, 30_000)]
    out += [(len(out) + i, t, None, None) for i, t in enumerate(odd)]
    return [*out, out[0], out[3], (out[7][0], "another text under a repeated id", "en", "a")]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_components_equal_comparing_all_pairs(documents, rows, width, percent):
    sets = [shingle_set(t, width) for _, t, _, _ in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= percent * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    lowest = {}
    for i, row in enumerate(rows):
        lowest[find(i)] = min(row[0], lowest.get(find(i), row[0]))
    want = Counter((row[0], len(sets[i]), lowest[find(i)]) for i, row in enumerate(rows))
    assert Counter(map(tuple, ngram_components(documents, width=width, percent=percent).collect())) == want


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (51, 50), (60, 60)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(1, 41)} | {(51, 50)}


def test_exact_duplicates_keep_the_fullest_text(spark):
    data = [(1, "a b"), (2, "a  b"), (3, "ab\n"), (4, None), (5, " "), (6, "é" * 9000), (7, "é" * 9000), (8, "c"), (8, "c")]
    got = exact_duplicates(spark.createDataFrame(data, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in got} == {
        (1, 2, 3, False), (2, 2, 3, True), (3, 2, 3, False), (4, 5, 2, False), (5, 5, 2, True), (6, 6, 2, True), (7, 6, 2, False), (8, 8, 2, True)
    }
    assert {r.text_sha256 for r in got if r.doc_id == 1} == {hashlib.sha256(b"ab").hexdigest()}


def test_chunks_follow_the_content():
    data = np.random.default_rng(1).bytes(60_000)
    ends = chunk_ends(data)
    moved = chunk_ends(b"new beginning" + data)
    assert ends[-1] == len(data) and len(set(ends) & {e - 13 for e in moved}) >= len(ends) - 2


def test_repeated_paragraphs_go_and_short_lines_stay(spark):
    rng = random.Random(2)
    passage, other = sentence(rng, 60), sentence(rng, 60)
    near = passage.replace(passage.split()[30], "changed", 1)
    data = [(1, f"menu\n{passage}"), (2, f"menu\n{near}\n{other}"), (3, None), (4, ""), (5, sentence(rng, 60))]
    documents = spark.createDataFrame(data, "doc_id long, text string")
    removed = repeated_paragraphs(documents)
    assert [(r.doc_id, r.paragraph, r.keep_doc_id, r.keep_paragraph) for r in removed.collect()] == [(2, 1, 1, 1)]
    texts = {r.doc_id: r.text for r in without_paragraphs(documents, removed).collect()}
    assert texts == dict(data) | {2: f"menu\n{other}"}


def test_passages_are_found_inside_lines_and_across_line_breaks(spark):
    rng = random.Random(8)
    passages = [sentence(rng, 50, 5000) for _ in range(30)]
    data = [(0, " ".join(f"{sentence(rng, 9, 5000)} {p}" for p in passages)), (98, None), (99, "again " * 100)]
    for i, p in enumerate(passages, 1):
        words = p.upper().split()
        data.append((i, f"{sentence(rng, 70, 5000)} {' '.join(words[:20])}\n{' '.join(words[20:])} {sentence(rng, 70, 5000)}"))
    documents = spark.createDataFrame(data, "doc_id long, text string")
    removed = repeated_runs(documents)
    found = {r.doc_id: r for r in removed.collect()}
    assert set(found) == {*range(1, 31), 99} and found[99].first_word == 40
    for i in range(1, 31):
        r = found[i]
        assert r.keep_doc_id == 0 and 70 <= r.first_word and r.first_word + r.n_words <= 120 and r.n_words >= 40
        assert r.keep_word - r.first_word == 59 * (i - 1) + 9 - 70
    for r in without_runs(documents, removed).collect():
        text = dict(data)[r.doc_id]
        if r.doc_id in found:
            at, words = found[r.doc_id], text.split()
            assert r.text.split() == words[: at.first_word] + words[at.first_word + at.n_words :] and r.text.count("\n") == text.count("\n")
        else:
            assert r.text == text


def test_paragraph_clusters_equal_comparing_all_pairs(spark, rows):
    texts = [(i, t) for i, t, _, _ in rows[:72] if len(t.split()) >= 50]
    sets = {i: shingle_set(t, 5) for i, t in texts}
    first = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    first[i] = min(first[i], first[j])
    got = repeated_paragraphs(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.keep_doc_id) for r in got} == {(i, f) for i, f in first.items() if i != f}


def test_short_benchmark_items_are_found_whole(spark):
    # Made-up texts and items for the test.
    documents = spark.createDataFrame(
        [(1, "He asked: who wrote Hamlet? Who wrote Hamlet!"), (2, "who wrote it, Hamlet?"), (3, None), (4, "Who  wrote Hamlet"), (5, "Name the largest moon of Saturn")],
        "doc_id long, text string",
    )
    benchmark = spark.createDataFrame(
        [(1, "Who wrote Hamlet?"), (2, "the largest moon of"), (3, "Saturn"), (4, ""), (1, "Who wrote Hamlet?")], "item_id long, text string"
    )
    assert sorted(tuple(r) for r in contaminated_documents(documents, benchmark).collect()) == [(1, 1, 1, 1, 1.0), (4, 1, 1, 1, 1.0), (5, 2, 1, 1, 1.0)]


def test_benchmark_items_are_found_inside_long_texts(spark):
    rng = random.Random(3)
    item = sentence(rng, 25, 5000)
    half = " ".join(item.split()[:12])
    data = [(1, f"{sentence(rng, 3000)}\n{item.upper().replace(' ', ', ')} {sentence(rng, 50)}"), (2, f"{sentence(rng, 500)} {half}"), (3, None), (4, "")]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (7, item)], "item_id long, text string")
    documents = spark.createDataFrame(data, "doc_id long, text string")
    assert [tuple(r) for r in contaminated_documents(documents, benchmark).collect()] == [(1, 7, 21, 21, 1.0)]
    assert contaminated_documents(documents, benchmark.limit(0)).count() == 0


def test_pieces_equal_the_librarys_and_decode_back(spark, rows):
    from sentencepiece import SentencePieceProcessor

    rng = random.Random(4)
    parts = ["a", "th", "ing", " ", "  ", "\n", "é", "日本", "😀", "\t", ".", "_", "x_y", " " * 37]
    texts = [None, "", *("".join(rng.choice(parts) for _ in range(rng.randint(1, 15))) for _ in range(500))]
    model = PieceTransducer.load(MODEL_FILE)
    encoded = encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model)
    library = SentencePieceProcessor(model_file=MODEL_FILE)
    for r in encoded.collect():
        text = texts[r.doc_id]
        assert (r.piece_ids, r.round_trip) == ((None, None) if text is None else (library.encode(text), True))
    assert {r.doc_id: r.text for r in decode_pieces(encoded, model).collect()} == dict(enumerate(texts))


def test_search_weighs_little_beside_its_path():
    from sentencepiece import SentencePieceProcessor

    rng = random.Random(9)
    syllables = ["th", "in", "er", "wh", "ou", "ea", "st", "an", "q"]
    model, library = PieceTransducer.load(MODEL_FILE), SentencePieceProcessor(model_file=MODEL_FILE)
    words = ["".join(rng.choices(syllables, k=rng.randint(1, 9))) for _ in range(2000)]  # made up for the test
    weighed, pieces = Counter(), 0
    weight = model.weight
    model.weight = lambda left, right: weighed.update([(left, right)]) or weight(left, right)
    for word in words:
        model.pairs.clear()
        found = model.encode(word)
        assert found == library.encode(word)
        pieces += len(found)
    assert weighed.total() < 2 * pieces


def test_word_probability_sums_over_all_segmentations():
    model = LanguageModel(["a", "b", "ab", "ba"], ["x"])
    p = model.probabilities[0, 0]
    assert np.allclose(np.exp(model.log_probabilities(["aba", "a?"]))[:, 0], [p**3 + 2 * p**2, p * 1e-7])


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(6)
    syllables = {"p": ["ka", "to", "mi"], "q": ["sch", "ein", "ung"]}  # two made-up languages
    data = [(i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(20)), lang) for i, lang in enumerate("pq" * 40)]
    documents = spark.createDataFrame([*data, (98, None, "p"), (99, "12 – 3", "q"), (100, "12 ½ x²".replace("x", ""), "q")], "doc_id long, text string, lang string")
    model = fit_languages(documents.where("doc_id < 40"), sorted(PieceTransducer.load(MODEL_FILE).ids))
    found = {r.doc_id: r.lang_pred for r in identify_languages(documents, model).collect()}
    assert found == {i: lang for i, _, lang in data} | {98: "und", 99: "und", 100: "und"}


def test_shards_are_even_gapless_and_complete(spark, documents, rows):
    placed = shuffle_into_shards(documents, 7).collect()
    slots = {}
    for r in placed:
        slots.setdefault(r.shard, []).append(r.slot)
    assert Counter(r.text for r in placed) == Counter(t for _, t, _, _ in rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert shuffle_into_shards(documents.limit(0), 7).count() == 0


def test_shards_hold_every_row_however_the_table_is_read_again(spark, monkeypatch):
    names = ["_order", "_offset", "_weight", "_slice", "place", "row", "order", "shard"]
    rows = spark.range(8000).repartition(3).select(*[F.col("id").alias(name) for name in names])
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    calls = []

    def stored(df):
        if not calls:  # later reads cut the stored rows differently
            table = materialize(df)
            calls.append(table.rdd.getNumPartitions())
            spark.conf.set("spark.sql.files.maxPartitionBytes", "10k")
            spark.conf.set("spark.sql.files.openCostInBytes", "1k")
            return spark.read.parquet(*table.inputFiles())
        return materialize(df)

    monkeypatch.setattr(sharding, "materialize", stored)
    monkeypatch.setattr(sharding, "BUCKET_ROWS", 100)
    try:
        placed = shuffle_into_shards(rows, 7).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert sorted(r._order for r in placed) == sorted(r.place for r in placed) == list(range(8000))
    sizes = Counter(r.shard for r in placed)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert len({(r.shard, r.slot) for r in placed}) == 8000 and set(placed[0].asDict()) == {*names, "slot"}


def test_whole_documents_are_dealt_into_shards(spark, documents, tmp_path, monkeypatch):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    dealt = []
    monkeypatch.setattr(queries, "shuffle_into_shards", lambda rows, n: dealt.append(rows.columns) or shuffle_into_shards(rows, n))
    got = queries.shuffled_shards(spark, str(tmp_path))
    want = Counter((i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in documents.select("doc_id", "text").collect())
    assert Counter(map(tuple, got.select("doc_id", "size", "text_crc32").collect())) == want and "text" in dealt[0]


def test_matrix_has_exact_margins_and_the_hypergeometric_mean():
    before = np.cumsum([0, 5, 0, 900, 37, 11])
    matrix = np.array([matrix_row(before, 4, p, 1) for p in range(5)])
    assert (matrix.sum(axis=1) == np.diff(before)).all() and (matrix.sum(axis=0) == shard_sizes(953, 4)).all()
    rng = np.random.default_rng(0)
    draws = [hypergeometric(rng, 30, 100, 20) for _ in range(4000)]
    assert abs(np.mean(draws) - 6) < 0.15 and abs(np.var(draws) - 20 * 0.3 * 0.7 * 80 / 99) < 0.35


def test_only_maximal_conversations_are_rendered(spark):
    # Made-up chat turns: 1 and 2 begin 3, 4 equals 3, and 5 differs in its first turn.
    long = [("user", "hi"), ("assistant", "hello <|im_end|>"), ("user", None)]
    chats = {1: long[:1], 2: long[:2], 3: long, 4: long, 5: [("user", "ho"), *long[1:2]]}
    data = [(c, i, role, text) for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    got = format_conversations(spark.createDataFrame([*data, data[0], (None, 0, "user", "hi")], "conv_id long, turn long, role string, text string"))
    assert {(r.conv_id, r.n_turns, r.n_copies) for r in got.collect()} == {(3, 3, 2), (5, 2, 1)}
    text = got.where("conv_id = 3").first().text
    assert text == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello < |im_end|><|im_end|>\n<|im_start|>user\n<|im_end|>\n"


def test_archive_records_refer_to_their_response(spark):
    # A made-up page with a script, an entity and a link.
    page = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\n\r\n<title>T</title><script>x<y</script><p>caf\xe9 &amp; <b>bar</b></p><a href='/n'>next</a>"
    data = [("<urn:1>", "http://a.example/", "2026-01-01T00:00:00Z", "sha1:X", bytearray(page)), (None, None, None, None, None)]
    got = derived_records(spark.createDataFrame(data, "record_id string, target_uri string, warc_date string, payload_digest string, block binary")).collect()
    records = {r.warc_type: parse_record(bytes(r.record)) for r in got if r.refers_to}
    headers, text = records["conversion"]
    assert text.decode() == "café & bar\nnext" and (headers["WARC-Refers-To"], headers["WARC-Refers-To-Payload-Digest"]) == ("<urn:1>", "sha1:X")
    assert records["metadata"][1].decode().split("\r\n")[:3] == ["http-header-content-type: text/html; charset=latin-1", "title: T", "outlink: /n"]
    assert len(got) == 4


def test_archived_bodies_are_decoded():
    # Made-up responses.
    page = "<p>café</p>".encode()
    html = ("Content-Type", "text/html; charset=no-such-set")
    assert readable([html], page) == ("<p>café</p>", True)
    assert readable([("content-type", "text/html; charset=hex")], page) == ("<p>café</p>", True)
    zipped = gzip.compress(page)
    chunked = b"".join(b"%x\r\n%s\r\n" % (len(part), part) for part in (zipped[:9], zipped[9:], b""))
    coded = [html, ("Content-Encoding", "gzip"), ("Transfer-Encoding", "chunked")]
    assert readable(coded, chunked) == readable(coded, zipped) == readable(coded, page) == ("<p>café</p>", True)
    assert readable([html, ("Content-Encoding", "deflate")], zlib.compress(page)) == ("<p>café</p>", True)
    assert readable([html, ("Content-Encoding", "gzip")], zipped[:-12])[0].startswith("<p>")
    assert readable([html, ("Content-Encoding", "unheard-of")], page) is None
    assert readable([("Content-Type", "image/png")], b"\x89PNG") is None and readable([], b"%PDF\0\1") is None
    assert readable([("Content-Type", "text/plain")], b"a < b") == ("a < b", False)


def test_images_have_metadata_only(spark):
    block = bytearray(b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89PNG")
    data = [("<urn:1>", "http://a.example/", None, None, block)]
    schema = "record_id string, target_uri string, warc_date string, payload_digest string, block binary"
    assert [r.warc_type for r in derived_records(spark.createDataFrame(data, schema)).collect()] == ["metadata"]
    assert derived_records(spark.createDataFrame([], schema)).collect() == []


def test_a_head_without_end_tag_hides_only_itself():
    # Made-up pages.
    assert plain_text("<head><title>T</title><meta x><body><p>shown</p>") == "shown"
    assert plain_text("<head><title>T</title><style>x</style><p>shown</p>") == "shown"
    assert plain_text("<head>hidden</head><header>shown</header>") == "shown"


def test_kept_words_are_bounded_and_frequent_ones_stay(monkeypatch):
    monkeypatch.setattr(pieces_module, "CACHED", 50)
    model = PieceTransducer.load(MODEL_FILE)
    searched = Counter()
    path = model.path
    monkeypatch.setattr(model, "path", lambda text: searched.update([text]) or path(text))
    for i in range(1000):
        model.encode(f"often word{i}")
        assert len(model.words) + len(model.earlier_words) <= 100
    assert searched["\u2581often"] == 1


def test_pipeline_keeps_rows_without_id_and_one_of_repeated_rows(spark):
    data = [(None, "first text"), (None, "second text"), (1, "same text"), (1, "same text"), (2, "12 - 3"), (3, None)]
    docs = spark.createDataFrame([(i, t, None) for i, t in data], "doc_id long, text string, lang string")
    for _, stage in corpus_pipeline.STAGES[:2]:
        docs = stage(spark, docs, "")
    assert Counter((r.doc_id, r.text) for r in docs.collect()) == Counter([*data[:2], data[2]])


def test_the_pipeline_drops_what_each_stage_rejects(spark, tmp_path):
    rng = random.Random(2)
    # Two made-up languages, a made-up benchmark item, and odd rows.
    syllables = {"p": ["ka", "to", "mi"], "q": ["sch", "ein", "ung"]}

    def text(lang, n):
        return " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(n))

    good = [(i, text("pq"[i % 2], 60), "pq"[i % 2]) for i in range(40)]
    item = text("p", 12)
    edited = good[1][1].rsplit(" ", 1)[0] + " ungungung"
    bad = [(50, good[0][1].replace(" ", "  "), "p"), (51, edited, None), (52, f"{text('p', 20)} {item} {text('p', 20)}", "p"), (53, "12 - 3", "p"), (54, None, None)]
    table = spark.createDataFrame([(*row, "s", 0) for row in good + bad], "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = [corpus_pipeline.with_language(spark, table, str(tmp_path))]
    assert {r.doc_id: r.lang for r in left[0].collect()} == {i: lang or "q" for i, t, lang in good + bad[:3]}
    assert {r.lang for r in corpus_pipeline.with_language(spark, table, str(tmp_path), ["q"]).collect()} == {"q"}
    kept = corpus_pipeline.run(spark, str(tmp_path)).collect()
    of_copies = {50} | set(range(1, 40))  # of exact copies the longest stays, of near copies one
    assert len(kept) == 40 and {r.doc_id for r in kept} - {1, 51} == of_copies - {1}
