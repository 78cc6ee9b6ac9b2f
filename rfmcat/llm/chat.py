"""Chat transcripts for training, without logged beginnings of longer chats.

Chat services often log a conversation again after every turn.  A rolling hash
over the turns names each beginning of a conversation, so a conversation is a
beginning of another one exactly if its last hash is among the other's earlier
ones.  An anti-join keeps the conversations that are not, and these are
rendered.  Everything runs as DataFrame expressions, and no step needs all turns
of a conversation in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rfmcat.operators.positions import SLICE, UPTO, running_positions

#: Turns rendered into one row; longer conversations take several rows.
TURNS_PER_ROW = 1000
OPENING, CLOSING = "<|im_start|>", "<|im_end|>"


def render_turn(role: Column, text: Column) -> Column:
    """One turn in ChatML.  Marks that a text or role holds itself are broken with
    a space, so that they cannot open or close a turn."""
    def plain(c: Column) -> Column:
        return F.replace(F.coalesce(c, F.lit("")), F.lit("<|im_"), F.lit("< |im_"))

    return F.concat(F.lit(OPENING), plain(role), F.lit("\n"), plain(text), F.lit(f"{CLOSING}\n"))


def _rolling_hashes(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``upto`` and the hash of the turns up to there, in two halves."""
    said = [F.xxhash64(F.lit(half), UPTO, F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))) for half in (1, 2)]
    own = turns.select("conv_id", SLICE, F.col(UPTO).alias("upto"), said[0].alias("a"), said[1].alias("b"))
    sums = own.groupBy("conv_id", SLICE).agg(F.bit_xor("a").alias("a0"), F.bit_xor("b").alias("b0"))
    earlier = Window.partitionBy("conv_id").orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("conv_id", SLICE, *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(c) for c in ("a0", "b0")])
    inside = Window.partitionBy("conv_id", SLICE).orderBy("upto").rowsBetween(Window.unboundedPreceding, 0)
    return own.join(offsets, ["conv_id", SLICE]).select(
        "conv_id", "upto", *[F.bit_xor(c).over(inside).bitwiseXOR(F.col(f"{c}0")).alias(c) for c in ("a", "b")]
    )


def format_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``part``, ``n_turns``, ``n_copies``, ``text`` of every maximal
    conversation.

    ``conversations`` has ``conv_id``, ``turn``, ``role``, ``text``; turns are
    ordered by number, then role and text, NULL first.  Exact repeats of a turn
    count once.  A conversation that is a proper beginning of another is left
    out; of equal ones the smallest id stays, and ``n_copies`` counts them.  NULL
    roles and texts are empty; turns without a conversation id belong to none
    and are left out.  ``part`` numbers the rows of conversations of more than
    1000 turns, from 0.  Other columns are ignored.
    """
    turns = conversations.select("conv_id", "turn", "role", "text").where("conv_id is not null").distinct()
    turns, totals, _ = running_positions(turns, ["conv_id"], ["turn", "role", "text"])
    hashes = _rolling_hashes(turns).join(totals, "conv_id")
    whole = hashes.where(F.col("upto") == F.col("_total")).select("conv_id", "upto", "a", "b")
    begun = hashes.where(F.col("upto") < F.col("_total")).select("upto", "a", "b").distinct()
    maximal = (
        whole.groupBy("upto", "a", "b")
        .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_copies"))
        .join(begun, ["upto", "a", "b"], "left_anti")
        .select("conv_id", "n_copies")
    )
    part = F.floor((F.col(UPTO) - 1) / TURNS_PER_ROW).cast("int")
    pieces = F.array_sort(F.collect_list(F.struct(F.col(UPTO).alias("at"), render_turn(F.col("role"), F.col("text")).alias("said"))))
    return (
        turns.join(maximal, "conv_id")
        .groupBy("conv_id", part.alias("part"), "n_copies")
        .agg(pieces.alias("pieces"))
        .select("conv_id", "part", F.size("pieces").alias("n_turns"), "n_copies", F.array_join("pieces.said", "").alias("text"))
    )
