"""SentencePiece encoding and decoding as a weighted finite-state search.

The transducer has three parts, compiled once from a byte-pair model file:

* the normaliser: one space before the text, every space written as U+2581;
* the pieces: an arc for each stretch of text that is a piece of the model, and
  256 byte arcs for characters the model does not know;
* the merge order: two neighbouring pieces weigh nothing if the model's merges
  leave the boundary between them alone, and infinity if they would close it.

Composed with an input, the shortest path in the tropical semiring (weights add
along a path, the smallest path wins) is the one path of finite weight.  It is
the segmentation that the model's merges produce.  No merge crosses from a word
into the space after it, so each distinct word is searched once per task.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmcat.llm.shingles import texts_of

SPACE = "▁"
#: Distinct words after which a task forgets those that it has not met for as long, and piece pairs that it keeps.
CACHED = 200_000
NEVER = float("inf")
#: ASCII punctuation but the underscore, as a regular-expression class.
MARKS = r"!-/:-@\[-^`{-~"
#: Finds a character beyond ASCII and Latin letters, or an underscore, which joins letters to marks.
NOT_PLAIN = re.compile(rf"[^\n -^`-~À-ɏ{SPACE}]")
#: Models of this Python worker by name, so that its later tasks find words searched before.
_KEPT: dict[str, PieceTransducer] = {}


class PieceTransducer:
    """Pieces of a byte-pair model with byte fallback, in order of their merges."""

    def __init__(self, ids: dict[str, int], byte_ids: list[int], rank: dict[str, float]):
        self.ids, self.byte_ids, self.rank = ids, byte_ids, rank
        self.longest = max(map(len, ids), default=1)
        self.parts: dict[str, tuple[str, str]] = {}
        self.name = hashlib.sha256(repr((ids, byte_ids, rank)).encode()).hexdigest()
        # No piece reaches beyond these stretches.  In plain Latin text, marks are apart from letters if no piece joins them.
        words = rf"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n"
        joined = any(re.search(rf"[{MARKS}][^{MARKS}{SPACE}]|[^{MARKS}{SPACE}][{MARKS}]", p) for p in ids if not NOT_PLAIN.search(p))
        apart = rf"{SPACE}*[^{MARKS}{SPACE}\n]+|{SPACE}*[{MARKS}]+|{SPACE}+|\n"
        self.stretches = re.compile(words)
        self.plain_stretches = re.compile(words if joined else apart)
        self.words: dict[str, tuple[int, ...]] = {}
        self.earlier_words: dict[str, tuple[int, ...]] = {}
        self.pairs: dict[tuple[str, str], float] = {}
        runs = [p for p in ids if len(p) > 1 and not p.strip(SPACE)]
        self.runs = set(runs)
        # The pieces that merges can make, by their characters: each node leads on by a character, and to its own piece by "".
        self.begins: dict = {p: {"": p} for p in ids if len(p) == 1}
        for piece in sorted((p for p in ids if len(p) > 1 and p not in self.runs), key=rank.__getitem__):
            path = self.path(piece)
            if path and len(path) == 2:
                self.parts[piece] = (path[0], path[1])
                node = self.begins
                for character in piece:
                    node = node.setdefault(character, {})
                node[""] = piece
            self.pairs.clear()  # the new piece may join two that were apart

    def __getstate__(self) -> dict:
        return self.__dict__ | {"words": {}, "earlier_words": {}, "pairs": {}}

    def kept(self) -> PieceTransducer:
        """This model, or its equal that an earlier task of the same worker used."""
        return _KEPT.setdefault(self.name, self)

    @classmethod
    def load(cls, model_file: str) -> PieceTransducer:
        """Compile the model in ``model_file`` (a local path on the machine that calls)."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        every = range(model.vocab_size())
        plain = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        ids = {model.id_to_piece(i): i for i in plain}
        return cls(ids, [i for i in every if model.is_byte(i)], {model.id_to_piece(i): -model.get_score(i) for i in plain})

    def _edge(self, piece: str, side: int) -> Iterator[tuple[str, float]]:
        """The pieces that stood at one end of ``piece`` while it was merged, each
        with the rank of the merge that ended it."""
        ended = NEVER
        while True:
            yield piece, ended
            if piece not in self.parts:
                return
            ended = self.rank[piece]
            piece = self.parts[piece][side]

    def weight(self, left: str, right: str) -> float:
        """0 if the merges keep ``left`` and ``right`` apart, else infinity."""
        if len(self.pairs) >= CACHED:
            self.pairs.clear()
        found = self.pairs[left, right] = NEVER if left and self._joined(left, right) else 0.0
        return found

    def _joined(self, left: str, right: str) -> bool:
        parts, rank = self.parts, self.rank
        ends = list(self._edge(right, 0))
        for x, x_ended in self._edge(left, 1):
            for y, y_ended in ends:
                # Of equal merges the leftmost comes first.
                if x + y in parts and rank[x + y] < x_ended and rank[x + y] <= y_ended:
                    return True
        return False

    def path(self, text: str) -> list[str] | None:
        """Shortest path through ``text``; none if a character of it is no piece.

        Only one path of finite weight leads to each place.  So the search goes on with
        the longest piece that fits, and a place from which it had to turn back is
        not visited again.
        """
        out: list[str] = []
        before, at, size = "", 0, len(text)
        pairs, weight, begins = self.pairs.get, self.weight, self.begins
        choices: list[list[str]] = []
        left: set[int] = set()
        while at < size:
            if len(choices) == len(out):
                node, own = begins, []
                for character in text[at : at + self.longest]:
                    node = node.get(character)
                    if node is None:
                        break
                    if "" in node:
                        own.append(node[""])
                choices.append(own)
            while own:
                piece = own.pop()
                known = pairs((before, piece))
                if (weight(before, piece) if known is None else known) == 0 and at + len(piece) not in left:
                    out.append(piece)
                    at += len(piece)
                    before = piece
                    break
            else:
                if not out:
                    return None
                left.add(at)
                choices.pop()
                own = choices[-1]
                at -= len(out.pop())
                before = out[-1] if out else ""
        return out

    def _space_run(self, length: int) -> list[str]:
        """Merges of a run of spaces: all weigh the same, so the leftmost comes first."""
        run = [SPACE] * min(length, 4 * self.longest)
        rest = length - len(run)
        at = 0
        while at + 1 < len(run):
            if run[at] + run[at + 1] in self.runs:
                run[at : at + 2] = [run[at] + run[at + 1]]
                at = 0
            else:
                at += 1
            if rest and len(run) < 2 * self.longest:
                more = min(rest, 2 * self.longest)
                run += [SPACE] * more
                rest -= more
        return run

    def word(self, word: str) -> tuple[int, ...]:
        """Piece ids of one word with the spaces before it."""
        found = self.words.get(word)
        if found is None:
            if len(self.words) >= CACHED:
                self.words, self.earlier_words = {}, self.words
            found = self.earlier_words.get(word)
            if found is not None:
                self.words[word] = found
                return found
            core = word.lstrip(SPACE)
            spaces = len(word) - len(core)
            if spaces and core:
                core = SPACE + core
                spaces -= 1
            pieces: list[str | int] | None = self.path(core)
            if pieces is None:
                pieces = []
                for known, stretch in self._stretches(core):
                    pieces += self.path(stretch) if known else [self.byte_ids[b] for b in stretch.encode()]
            if pieces and pieces[0] == SPACE:
                pieces, spaces = pieces[1:], spaces + 1
            if spaces:
                pieces = [*self._space_run(spaces), *pieces]
            found = tuple([self.ids.get(p, p) for p in pieces])
            self.words[word] = found
        return found

    def _stretches(self, text: str) -> Iterator[tuple[bool, str]]:
        start = 0
        for end in range(1, len(text) + 1):
            if end == len(text) or (text[end] in self.ids) != (text[start] in self.ids):
                yield text[start] in self.ids, text[start:end]
                start = end

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        text = SPACE + text.replace(" ", SPACE)
        words = (self.stretches if NOT_PLAIN.search(text) else self.plain_stretches).findall(text)
        known, out = self.words.get, []
        for word in words:
            out += known(word) or self.word(word)
        return out

    def spelled(self) -> list[bytes]:
        """What each id writes when decoded; ids without text write nothing."""
        out = [b""] * (1 + max([*self.ids.values(), *self.byte_ids], default=0))
        for piece, i in self.ids.items():
            out[i] = piece.replace(SPACE, " ").encode()
        for value, i in enumerate(self.byte_ids):
            out[i] = bytes([value])
        return out


def decode(ids: list[int], spelled: list[bytes]) -> bytes:
    """The UTF-8 text of ``ids``, without the space that encoding puts first."""
    return b"".join(map(spelled.__getitem__, ids))[1:]


def encode_texts(
    documents: DataFrame, model: PieceTransducer, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``piece_ids``, ``n_pieces``, ``round_trip`` for every row.

    ``round_trip`` says whether decoding the ids gives the text back, which fails
    only for texts that hold U+2581 itself.  An empty text has no pieces; a NULL
    text has NULL in all three columns.  Repeated rows stay; other columns are
    ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, spelled = model.kept().encode, model.spelled()
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids, sizes, same = [], [], []
                for text in texts_of(part.column(1)):
                    own = None if text is None else encode(text.decode())
                    same.append(None if text is None else decode(own, spelled) == text)
                    sizes.append(None if text is None else len(own))
                    ids.append(None if text is None else np.array(own, np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(sizes, pa.int32()), pa.array(same, pa.bool_())],
                    ["doc_id", "piece_ids", "n_pieces", "round_trip"],
                )

    return documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, "doc_id long, piece_ids array<int>, n_pieces int, round_trip boolean"
    )


def decode_pieces(encoded: DataFrame, model: PieceTransducer) -> DataFrame:
    """``doc_id``, ``text`` from ``piece_ids``; NULL ids give a NULL text, and
    bytes that are not valid UTF-8 become U+FFFD."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = model.spelled()
        for batch in batches:
            texts = [None if i is None else decode(i, spelled).decode(errors="replace") for i in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "piece_ids").mapInArrow(run, "doc_id long, text string")
