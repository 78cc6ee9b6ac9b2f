"""Conversation repair against trying out every edit, on chats made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rfmcat.llm import conversation_repair
from rfmcat.llm.conversation_repair import repair_conversations, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
SPACE = " \t\n\v\f\r"


def all_repairs(turns, state="", cost=0, audit="", inserted=0):
    """Every way to edit the turns, with at most two insertions in a row."""
    if inserted < 2:
        due = "a" if state.endswith("u") else "u"
        yield from all_repairs(turns, state + due, cost + 3, audit + "I", inserted + 1)
    if not turns:
        if state.removeprefix("s") or not state:
            if not state.endswith("u"):
                yield cost, audit
        return
    (role, _, fault), rest = turns[0], turns[1:]
    yield from all_repairs(rest, state, cost + 4, audit + "D")
    if fault in ("", "truncated"):
        more = 3 if fault else 0
        due = "a" if state.endswith("u") else "u"
        yield from all_repairs(rest, state + due, cost + 3 + more, audit + "R")
        if role[:1] == due or (role[:1] == "s" and not state):
            yield from all_repairs(rest, state + role[:1], cost + more, audit + "K")


def with_faults(turns):
    seen, out = set(), []
    for _, role, text in turns:
        said = text.strip(SPACE)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "" if said[-1] in ".!?" else "truncated"
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def plain_repair(rows):
    """The expected result row of one conversation."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    turns = with_faults(rows)
    cost, audit = min(all_repairs(turns))
    left, lines, due = iter(turns), [], "user"
    for edit in audit:
        role, text = (None, "") if edit == "I" else next(left)[:2]
        if edit != "D":
            lines.append(f"{role if edit == 'K' else due}:{text}")
            if not lines[-1].startswith("s"):
                due = "assistant" if due == "user" else "user"
    numbers = {t for t, _, _ in rows if t is not None}
    initials = [r[:1] for r, _, _ in turns]
    return {
        "turns": len(rows),
        **{k: sum(f == k for _, _, f in turns) for k in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "cost": cost,
        "audit": audit,
        "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    }


@pytest.fixture(scope="module")
def rows():
    """Short chats with every kind of damage, NULLs, repeated and shuffled rows."""
    rng = random.Random(11)
    out = []
    for conv_id in range(150):
        for turn in range(rng.randrange(1, 6)):
            role = rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None, ""])
            text = rng.choice(["Hello.", "Why?", "It breaks off", " \n", None, "Ça va !", "Done.\t", f"No {turn}."])
            out += [(conv_id, rng.choice([turn, turn, turn * 2, None]), role, text, "x")] * rng.choice([1, 1, 1, 2])
    out += [(None, 0, "user", "Whose turn is it?", None), (900, 0, "user", "long " * 50_000, None)]
    rng.shuffle(out)
    return out


def test_repairs_are_the_cheapest(spark, rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        conversations[conv_id].append((turn, role, text))
    found = {r.conv_id: r.asDict() for r in repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert found == {conv_id: {"conv_id": conv_id} | plain_repair(turns) for conv_id, turns in conversations.items()}


def test_segments_change_nothing(rows, monkeypatch):
    turns = [conversation_repair.Turn(r or "", t or "", conversation_repair.fault_of(t or "", False)) for _, _, r, t, _ in rows[:60]]

    def streamed():
        conversation = conversation_repair._Conversation(1)
        for number, turn in enumerate(turns):
            conversation.add(number, turn.role, turn.text, False)
        return conversation.result()

    once = streamed()
    for segment in (1, 2, 7):
        monkeypatch.setattr(conversation_repair, "SEGMENT", segment)
        assert streamed() == once


def test_repaired_turns_are_those_of_the_hash(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    repairs = repair_conversations(table)
    lines = defaultdict(list)
    for r in repaired_turns(table, repairs).orderBy("conv_id", "place").collect():
        assert r.place == len(lines[r.conv_id]) + 1
        lines[r.conv_id].append(f"{r.role}:{r.text}")
    for r in repairs.collect():
        assert hashlib.sha256("\n".join(lines[r.conv_id]).encode()).hexdigest() == r.repaired_sha256


def test_a_very_long_conversation(spark):
    turns = spark.range(20_000).select(
        F.lit(1).alias("conv_id"),
        F.col("id").alias("turn"),
        F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.concat(F.lit("Turn "), "id", F.when(F.col("id") % 1000 == 999, "").otherwise(".")).alias("text"),
    )
    (r,) = repair_conversations(turns).collect()
    assert (r.turns, r.truncated, r.cost, r.audit) == (20_000, 20, 60, "K" * 20_000)


def test_no_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair_conversations(empty).collect() == []
    assert repaired_turns(empty, repair_conversations(empty)).collect() == []
