"""Cheapest repair of damaged conversations, found by branch and bound.

A sound conversation has an optional system turn and then pairs of a user and an
assistant turn.  Turns can be kept, given another role, deleted or inserted.  A
depth-first search with an explicit stack tries the edits of one turn after the
other.  It drops a branch if the cost so far plus the least cost of the turns left
exceeds the best repair known, or if another branch reached the same point more
cheaply; what remains when the stack is empty is proved to be the cheapest.

Turns stream through the tasks in the order of their conversations.  Conversations
longer than ``SEGMENT`` turns are searched in segments: for every state in which a
segment can end, its best repair is kept, so memory doesn't grow with the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Costs of the edits; an undeleted turn that breaks off costs TRUNCATED more.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Turns that one search covers.
SEGMENT = 64
#: Rows of output gathered in a batch.
BATCH = 4096

_SPACE = " \t\n\v\f\r"
#: States between turns: nothing yet, after the system turn, after a user turn, after a pair.
EMPTY, OPENED, ASKED, ANSWERED = range(4)
_SOUND_ENDS = (EMPTY, ANSWERED)
_LEGAL = {"su", "ua", "au"}


class Turn(NamedTuple):
    role: str
    text: str
    fault: str

    @property
    def least(self) -> int:
        return {"blank": DELETE, "duplicate": DELETE, "truncated": min(DELETE, TRUNCATED)}.get(self.fault, 0)


class Repair(NamedTuple):
    """Edits up to some point, with a running hash of the repaired turns."""

    cost: int
    audit: str
    digest: object


def fault_of(text: str, seen: bool) -> str:
    """The first fault of a turn: ``blank``, ``duplicate``, ``truncated`` or none."""
    said = text.rstrip(_SPACE)
    if not said:
        return "blank"
    if seen:
        return "duplicate"
    return "" if said[-1] in ".!?" else "truncated"


def _next(state: int) -> int:
    """State after a turn of the role that is due."""
    return ANSWERED if state == ASKED else ASKED


def _kept(state: int, role: str) -> int | None:
    """State after a turn with its own role, if the role may stand here."""
    if role[:1] == "s":
        return OPENED if state == EMPTY else None
    return _next(state) if role[:1] == ("a" if state == ASKED else "u") else None


def _branches(turn: Turn | None, state: int) -> Iterator[tuple[int, str, int, int]]:
    """Cost, initial, turns used and next state of every edit that is possible."""
    yield INSERT, "I", 0, _next(state)
    if turn is None:
        return
    yield DELETE, "D", 1, state
    if turn.fault in ("blank", "duplicate"):
        return
    more = TRUNCATED if turn.fault else 0
    yield REROLE + more, "R", 1, _next(state)
    if (after := _kept(state, turn.role)) is not None:
        yield more, "K", 1, after


def cheapest_edits(turns: list[Turn], starts: dict[int, tuple[int, str]], ends: Iterable[int], last: bool) -> tuple[int, str] | None:
    """Least (cost, audit) from any of ``starts`` to any of ``ends``, ties by audit.

    ``starts`` has the cost and a one-letter mark of each state in which the turns
    can begin; the audit begins with that mark.  Turns can be inserted behind the
    last one only if no other segment follows (``last``).
    """
    left = [0] * (len(turns) + 1)
    for i in range(len(turns) - 1, -1, -1):
        left[i] = left[i + 1] + turns[i].least
    reached: list[dict[int, tuple[int, str]]] = [{} for _ in left]
    reached[0].update(starts)
    stack = [(cost, audit, 0, state) for state, (cost, audit) in sorted(starts.items(), key=lambda x: x[1], reverse=True)]
    best: tuple[int, str] | None = None
    while stack:
        cost, audit, i, state = stack.pop()
        if reached[i][state] != (cost, audit):  # a better way here was found since
            continue
        if best and (cost + left[i], audit) > (best[0], best[1][: len(audit)]):
            continue
        if i == len(turns):
            if state in ends and (best is None or (cost, audit) < best):
                best = cost, audit
            if not last:
                continue
        ways = []
        for price, initial, used, after in _branches(turns[i] if i < len(turns) else None, state):
            way = (cost + price, audit + initial)
            known = reached[i + used].get(after)
            if known is None or way < known:
                reached[i + used][after] = way
                ways.append((*way, i + used, after))
        stack.extend(sorted(ways, key=lambda w: (w[0] + left[w[2]], w[1]), reverse=True))
    return best


def repaired(turns: Iterable[Turn], audit: str, state: int = EMPTY) -> Iterator[tuple[str, str, str]]:
    """Edit, role and text of each turn that the edits of ``audit`` leave or insert."""
    source = iter(turns)
    for edit in audit:
        turn = None if edit == "I" else next(source)
        if edit == "D":
            continue
        due = "assistant" if state == ASKED else "user"
        if edit == "K":
            state = _kept(state, turn.role)
            yield edit, turn.role, turn.text
        else:
            state = _next(state)
            yield edit, due, turn.text if turn else ""


class _Conversation:
    """Counts and best repairs of one conversation while its turns pass by."""

    def __init__(self, conv_id: object) -> None:
        self.conv_id = conv_id
        self.turns: list[Turn] = []
        self.counts = dict.fromkeys(["turns", "blank", "duplicate", "truncated", "illegal"], 0)
        self.numbers, self.first, self.latest, self.role = 0, None, None, None
        self.frontier = {EMPTY: Repair(0, "", hashlib.sha256())}

    def add(self, number: int | None, role: str, text: str, seen: bool) -> None:
        if len(self.turns) == SEGMENT:
            self._advance([(state,) for state in range(4)], last=False)
        turn = Turn(role, text, fault_of(text, seen))
        self.turns.append(turn)
        self.counts["turns"] += 1
        if turn.fault:
            self.counts[turn.fault] += 1
        if self.role is not None and self.role + role[:1] not in _LEGAL:
            self.counts["illegal"] += 1
        self.role = role[:1]
        if number is not None and number != self.latest:
            self.first = number if self.first is None else self.first
            self.numbers, self.latest = self.numbers + 1, number

    def _advance(self, goals: list[tuple[int, ...]], last: bool) -> None:
        """Carry the best repairs on over the turns gathered so far."""
        order = sorted(self.frontier, key=lambda state: self.frontier[state].audit)
        starts = {state: (self.frontier[state].cost, str(mark)) for mark, state in enumerate(order)}
        frontier = {}
        for goal in goals:
            if found := cheapest_edits(self.turns, starts, goal, last):
                cost, audit = found
                begun = order[int(audit[0])]
                before, audit = self.frontier[begun], audit[1:]
                digest, apart = before.digest.copy(), begun != EMPTY
                for _, role, text in repaired(self.turns, audit, begun):
                    digest.update(("\n" * apart + f"{role}:{text}").encode("utf-8", "surrogatepass"))
                    apart = True
                frontier[goal[-1]] = Repair(cost, before.audit + audit, digest)
        self.frontier, self.turns = frontier, []

    def result(self) -> tuple:
        self._advance([_SOUND_ENDS], last=True)
        (best,) = self.frontier.values()
        gaps = 0 if self.first is None else self.latest - self.first + 1 - self.numbers
        return (self.conv_id, *self.counts.values(), gaps, best.cost, best.audit, best.digest.hexdigest())


_RESULT = "turns long, blank long, duplicate long, truncated long, illegal long, gaps long, cost long, audit string, repaired_sha256 string"


def _in_order(conversations: DataFrame) -> DataFrame:
    """Turns without NULL roles and texts, and whether a turn's words were said before."""
    turns = conversations.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    )
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    return turns.withColumn("seen", F.row_number().over(same) > 1)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation: one row per ``conv_id``.

    ``conversations`` has ``conv_id``, ``turn``, ``role``, ``text``.  Turns are taken
    by number, NULL first, then by role and text.  The result counts ``turns``,
    those at fault (``blank``, ``duplicate``, ``truncated``; the first fault counts),
    ``illegal`` neighbours and ``gaps`` in the numbers.  ``audit`` has the initials
    of the edits (Keep, Rerole, Delete, Insert), of equally cheap ones the first in
    ASCII order, ``cost`` their cost, and ``repaired_sha256`` the hash of the
    repaired ``role:text`` lines.

    NULL roles and texts are empty.  Repeated rows are duplicates.  Turns with a
    NULL ``conv_id`` form one conversation.  Other columns are ignored.  An empty
    table gives no rows.
    """
    key = conversations.schema["conv_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished() -> Iterator[tuple]:
            current = None
            for batch in batches:
                for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                    if current is None or current.conv_id != conv_id:
                        if current:
                            yield current.result()
                        current = _Conversation(conv_id)
                    current.add(*turn)
            if current:
                yield current.result()

        yield from _batches(finished(), schema)

    names = ["conv_id", *(field.split()[0] for field in _RESULT.split(", "))]
    schema = pa.schema([("conv_id", _arrow(key)), *((n, pa.string() if n in ("audit", "repaired_sha256") else pa.int64()) for n in names[1:])])
    ordered = _in_order(conversations).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", "seen")
    return ordered.mapInArrow(run, f"conv_id {key.simpleString()}, {_RESULT}")


def repaired_turns(conversations: DataFrame, repairs: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (from 1), ``edit``, ``role``, ``text``: the turns of the
    repaired conversations.

    ``repairs`` is what ``repair_conversations`` returned for the same turns.
    Conversations whose turns are all deleted have no rows.
    """
    key = conversations.schema["conv_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))

        def applied() -> Iterator[tuple]:
            for conv_id, audit, *_ in rows:  # the row with the edits comes first
                turns = (Turn(role, text, "") for _, _, _, role, text in rows)
                edits = audit.rstrip("D")
                for place, turn in enumerate(repaired(turns, edits), 1):
                    yield (conv_id, place, *turn)
                for _ in range(len(audit) - len(edits)):
                    next(rows)

        yield from _batches(applied(), schema)

    schema = pa.schema([("conv_id", _arrow(key)), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
    nothing = F.lit(None)
    edits = repairs.select("conv_id", "audit", nothing.cast("long").alias("turn"), nothing.cast("string").alias("role"), nothing.cast("string").alias("text"))
    turns = _in_order(conversations).select("conv_id", nothing.cast("string").alias("audit"), "turn", "role", "text")
    together = edits.unionByName(turns).repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").asc_nulls_last(), "turn", "role", "text")
    return together.mapInArrow(run, f"conv_id {key.simpleString()}, place long, edit string, role string, text string")


def _arrow(kind: object) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of bounded length."""
    gathered: list[tuple] = []
    for row in rows:
        gathered.append(row)
        if len(gathered) == BATCH:
            yield _batch(gathered, schema)
            gathered = []
    if gathered:
        yield _batch(gathered, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
