"""Language identification with piece probabilities summed over segmentations.

Every language has one probability for each piece of a fixed public vocabulary.
A word can be cut into pieces in many ways; its probability in a language is the
sum over all of them, found by the forward algorithm.  The probabilities are
fitted with expectation maximisation on word counts of a bounded sample.  A
text's score is the sum over its words, so each distinct word is scored once
for each task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmcat.llm.pieces import SPACE

#: Longer words are scored in stretches of this many characters.
WORD_CHARS = 32
#: Probability, in every language, of a character that is no piece.
UNKNOWN = 1e-7
UNDETERMINED = "und"
#: Words of all documents scored together; bounds a task's memory.
WORDS_TOGETHER = 4_000_000

_BASE = np.uint64(0x100000001B3)
_WORD = re.compile(r"[^\W\d_]+")


def _spans(words: np.ndarray, keys: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For words of one length: start, end, the rows whose stretch is a piece, and the pieces."""
    codes = np.ascontiguousarray(words).view(np.uint32).reshape(len(words), -1).astype(np.uint64) + np.uint64(1)
    for start in range(codes.shape[1]):
        h = np.zeros(len(words), np.uint64)
        for end in range(start + 1, min(codes.shape[1], start + 16) + 1):
            h = h * _BASE + codes[:, end - 1]
            at = np.minimum(np.searchsorted(keys, h), len(keys) - 1)
            rows = np.flatnonzero(keys[at] == h)
            if end == start + 1:
                other = np.setdiff1d(np.arange(len(words)), rows, assume_unique=True)
                if len(other):
                    yield start, end, other, np.full(len(other), len(keys))
            if len(rows):
                yield start, end, rows, at[rows]


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indexes and words (as fixed-width arrays) for each word length."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    cuts = np.flatnonzero(np.diff(lengths[order])) + 1
    for at in np.split(order, cuts) if len(words) else ():
        yield at, np.array([words[i] for i in at], f"U{lengths[at[0]]}")


class LanguageModel:
    """Piece probabilities of each language, and the forward algorithm over them."""

    def __init__(self, pieces: list[str], languages: list[str]):
        hashes = []
        for piece in pieces:
            h = 0
            for char in piece:
                h = (h * int(_BASE) + ord(char) + 1) % (1 << 64)
            hashes.append(h)
        self.keys = np.unique(np.array(hashes, np.uint64))
        self.languages = languages
        self.probabilities = np.full((len(self.keys) + 1, len(languages)), 1.0 / max(1, len(self.keys)))
        self.probabilities[-1] = UNKNOWN

    def _forward(self, words: np.ndarray, spans: list) -> np.ndarray:
        sums = np.zeros((words.dtype.itemsize // 4 + 1, len(words), len(self.languages)))
        sums[0] = 1
        for start, end, rows, pieces in spans:
            sums[end, rows] += sums[start, rows] * self.probabilities[pieces]
        return sums

    def log_probabilities(self, words: list[str]) -> np.ndarray:
        """Log probability of each word (a row) in each language (a column)."""
        out = np.empty((len(words), len(self.languages)))
        for at, same in _by_length(words):
            out[at] = np.log(self._forward(same, list(_spans(same, self.keys)))[-1])
        return out

    def fit(self, words: list[str], counts: np.ndarray, rounds: int = 5) -> LanguageModel:
        """Expectation maximisation; ``counts`` has a row a word, a column a language."""
        groups = [(same, counts[at], list(_spans(same, self.keys))) for at, same in _by_length(words)]
        for _ in range(rounds):
            expected = np.zeros_like(self.probabilities)
            for same, weights, spans in groups:
                before = self._forward(same, spans)
                after = np.zeros_like(before)
                after[-1] = weights / before[-1]
                for start, end, rows, pieces in reversed(spans):
                    flow = self.probabilities[pieces] * after[end, rows]
                    for k in range(flow.shape[1]):
                        expected[:, k] += np.bincount(pieces, before[start, rows, k] * flow[:, k], len(expected))
                    after[start, rows] += flow
            known = expected[:-1] + 0.1
            self.probabilities[:-1] = known / known.sum(axis=0)
        return self


def stretches(text: str) -> Iterator[str]:
    """Words of a text in lower case, with U+2581 where a word begins."""
    for word in _WORD.findall(text.lower()):
        if not word.isalpha():  # numerals such as ½ and ² are no letters
            yield from (part for letters in "".join(c if c.isalpha() else " " for c in word).split() for part in stretches(letters))
            continue
        word = SPACE + word
        if len(word) <= WORD_CHARS:
            yield word
        else:
            yield from (word[i : i + WORD_CHARS] for i in range(0, len(word), WORD_CHARS))


def fit_languages(
    labelled: DataFrame,
    pieces: list[str],
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample_documents: int = 1500,
    sample_words: int = 60_000,
) -> LanguageModel:
    """Learn from about ``sample_documents`` documents of every language, chosen
    by a hash of their id, and the ``sample_words`` most frequent (language,
    word) pairs of these.  Rows without text or language are passed over; without
    any labelled row the model knows no language.
    """
    labelled = labelled.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    ).where("text is not null and lang is not null")
    sizes = labelled.groupBy("lang").count().collect()
    if not sizes:
        return LanguageModel(pieces, [])
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], min(1.0, sample_documents / r["count"]))])
    chosen = labelled.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word")
    rows = (
        chosen.select("lang", words)
        .groupBy("lang", "word")
        .count()
        .orderBy(F.desc("count"), "lang", "word")
        .limit(sample_words)
        .collect()
    )
    languages = sorted({r["lang"] for r in sizes})
    index: dict[str, int] = {}
    cells = [(index.setdefault(s, len(index)), languages.index(r["lang"]), r["count"]) for r in rows for s in stretches(r["word"])]
    counts = np.zeros((len(index), len(languages)))
    for word, language, count in cells:
        counts[word, language] += count
    return LanguageModel(pieces, languages).fit(list(index), counts)


class _Index(dict):
    """Numbers words in order of appearance."""

    def __missing__(self, word: str) -> int:
        value = self[word] = len(self)
        return value


def identify_languages(documents: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` for every row of ``documents``.

    The score is the probability of the predicted language among all learned
    ones.  Texts that are NULL or have no letter, and all texts if no language
    was learned, get ``und`` and 0.  Of equally likely languages the first by
    name is taken.  Repeated rows stay; other columns are ignored.  An empty table
    gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _Index()
        scored = np.empty((0, len(model.languages)))
        for batch in batches:
            texts = batch.column(1).to_pylist()
            at = 0
            while at < len(texts):
                first, ids, total = at, [], 0
                while at < len(texts) and total < WORDS_TOGETHER:
                    found = list(map(index.__getitem__, stretches(texts[at] or "")))
                    ids.append(np.array(found, np.int32))
                    total += len(found)
                    at += 1
                new = list(index)[len(scored) :]
                scored = np.concatenate([scored, model.log_probabilities(new)])
                languages, scores = [], []
                for own in ids:
                    if not len(own) or not model.languages:
                        languages.append(UNDETERMINED)
                        scores.append(0.0)
                        continue
                    sums = scored[own].sum(axis=0)
                    best = int(sums.argmax())
                    languages.append(model.languages[best])
                    scores.append(1 / float(np.exp(sums - sums[best]).sum()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, at - first), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                    ["doc_id", "lang_pred", "score"],
                )
                if len(index) >= WORDS_TOGETHER:
                    index, scored = _Index(), scored[:0]

    return documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, "doc_id long, lang_pred string, score double"
    )
