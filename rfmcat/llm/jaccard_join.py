"""Components of documents whose word n-gram sets overlap by a given share.

Comparing all documents is out of the question, so the join works on groups:

1. Documents with the same shingle set become one node.
2. MinHash bands put similar nodes into common buckets.  Nodes with too many
   tokens that no other node has cannot be linked and go no further.  The others
   are checked against the most central node of their buckets, and the nodes
   linked so far form groups of similar documents.
3. Where buckets still hold several groups, a token-group matrix keeps each
   group's token union, in blocks of bounded size.  Centers that are linked to each
   other stand behind one of them, so that a node of a large family is not set against
   each of its buckets' centers.  A node finds the groups that it
   may be linked to by the rarest tokens in which it differs from the center.  The
   union of a block must then hold the required share of the node's own tokens; only
   the blocks that pass this bound are opened, and their members that differ from
   the center in the same token are compared exactly.

Links are always decided on whole shingle sets.  A pair at the threshold itself
shares no bucket with probability (1 - s**rows)**bands: under 1e-9 for 0.9 with
the default bands, under 1e-6 for 0.8 with ``rows=3``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rfmcat.llm.components import components
from rfmcat.llm.similar import bucketed, open_members, sketch, star_links, token_sets, verified
from rfmcat.runtime import materialize

#: Members whose token union shares one row of the matrix.
BLOCK_MEMBERS = 32


def common_centers(placed: DataFrame) -> DataFrame:
    """``node``, ``center``, ``apart`` for rows of ``band``, ``node``, ``center``, ``lone``
    and ``root``: of centers with the same root, the most central stands for all.

    Nodes that shared a center still share one.  ``apart`` tells whether the node has
    another root than its center, so that the two may not have been compared yet.
    """
    centers = placed.where("node = center").select("center", "lone", "root").distinct()
    first = centers.groupBy("root").agg(F.min(F.struct("lone", "center"))["center"].alias("first"))
    shared = centers.join(first, "root").select("center", "first", F.col("root").alias("center_root"))
    return placed.join(shared, "center").select("node", F.col("first").alias("center"), (F.col("root") != F.col("center_root")).alias("apart")).distinct()


def rare_differences(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``center``, ``token``, ``node``, ``apart`` and ``asks``: the rarest tokens that each
    node has and its center lacks, or the other way round.

    Two nodes differ in exactly those tokens that only one of them has in its
    difference from the center.  Sets of similarity s differ in at most
    d = (1 - s) / s * x tokens, where x is the size of either.  Unless both are linked
    to the center, their differences from it must therefore have a token in common,
    one of the d / 2 + 1 rarest of the smaller difference and the d + 1 rarest of
    the larger.  ``apart`` is the size of the difference, and ``asks`` marks tokens
    that count for the larger one only.  What a whole family shares is in none.
    """
    center = sets.select(F.col("node").alias("center"), F.col("tokens").alias("central"))
    apart = F.concat(F.array_except("tokens", "central"), F.array_except("central", "tokens"))
    differences = (
        placed.where("node <> center").select("node", "center").distinct().join(sets, "node").join(center, "center")
        .select("center", "node", F.size("tokens").alias("size"), apart.alias("tokens"))
        .select("center", "node", "size", F.size("tokens").alias("apart"), F.explode("tokens").alias("token"))
    )
    # Tokens of one difference alone are the rarest, so they need no row to be counted in the rank.
    shared = differences.groupBy("center", "token").agg(F.count(F.lit(1)).alias("nodes")).where("nodes > 1")
    own = Window.partitionBy("center", "node")
    rank = F.col("apart") - F.count(F.lit(1)).over(own) + F.row_number().over(own.orderBy("nodes", "token"))
    most = F.col("size") * (100 - percent) / percent
    return (
        differences.join(shared, ["center", "token"])
        .withColumn("rank", rank)
        .where(F.col("rank") <= most + 1)
        .select("center", "token", "node", "apart", (F.col("rank") > most / 2 + 1).alias("asks"))
    )


def matrix_links(members: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that join groups which share buckets with other groups.

    ``members`` has the nodes of each ``band`` that can be linked and its ``center``,
    ``groups`` the root of every node linked so far.
    """
    def rooted(nodes: DataFrame, groups: DataFrame) -> DataFrame:
        return nodes.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))

    placed = rooted(members.select("band", "node", "center", "lone"), groups)
    mixed = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("band")
    placed = materialize(common_centers(placed.join(mixed, "band")))
    rare = materialize(rare_differences(placed, sets, percent))

    # Nodes are first compared with their center, and with the nearest of those that differ from it in the same place.
    nearest = rare.groupBy("center", "token").agg(F.min(F.struct("apart", "node"))["node"].alias("nearest"))
    pairs = rare.join(nearest, ["center", "token"]).where("node <> nearest").select("node", "nearest")
    pairs = pairs.unionByName(placed.where("apart").select("node", F.col("center").alias("nearest")))
    alike = materialize(verified(pairs.select(F.least("node", "nearest").alias("a"), F.greatest("node", "nearest").alias("b")).distinct(), sets, percent))
    groups = components(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(alike))

    nodes = rooted(rare.select("node").distinct(), groups)
    counts = nodes.groupBy("root").agg(F.count(F.lit(1)).alias("members"))
    block = F.pmod(F.xxhash64("node"), F.ceil(F.col("members") / BLOCK_MEMBERS).cast("long"))
    nodes = materialize(nodes.join(counts, "root").select("node", "root", block.alias("block")))

    # The matrix is entered by the rare differences of each group's nodes.
    rare = rare.join(nodes, "node")
    entered = rare.where(~F.col("asks")).select(
        "center", "token", F.col("node").alias("member"), F.col("root").alias("group"), F.col("block").alias("group_block"), F.col("apart").alias("least")
    )
    other = (F.col("root") != F.col("group")) & (F.col("least") <= F.col("apart"))
    asked = materialize(
        rare.join(entered, ["center", "token"]).where(other).select("node", "group", F.col("group_block").alias("block"), "member").distinct()
    )
    union = (
        nodes.withColumnRenamed("root", "group")
        .join(asked.select("group", "block").distinct(), ["group", "block"])
        .join(sets, "node")
        .select("group", "block", F.explode("tokens").alias("token"))
        .groupBy("group", "block")
        .agg(F.collect_set("token").alias("union"))
    )
    bound = F.size(F.array_intersect("tokens", "union")) * 100 >= F.size("tokens") * percent
    opened = asked.select("node", "group", "block").distinct().join(sets, "node").join(union, ["group", "block"]).where(bound)
    pairs = asked.join(opened.select("node", "group", "block"), ["node", "group", "block"])
    return alike.unionByName(verified(pairs.select(F.col("node").alias("a"), F.col("member").alias("b")), sets, percent))


def ngram_components(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    percent: int = 80,
    bands: int = 20,
    rows: int = 3,
) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` for every row of ``documents``.

    Two documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100; the component id is the
    smallest id reachable by links.  Texts without words (NULL, empty, white
    space) have no shingles and form components of their own.  Repeated rows
    and repeated ids are kept as they come.  Other columns are ignored.  An
    empty table gives no rows.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = sketch(texts, width, bands, rows)
    members, first = bucketed(sketches)
    sets = token_sets(texts, members, first, width)
    members = open_members(members, sets, percent)
    links = star_links(members, sets, percent)
    more = matrix_links(members, components(links), sets, percent)
    roots = components(links.unionByName(more))

    placed = sketches.select("id", "n_shingles", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = placed.where("root is not null").groupBy("root").agg(F.min("id").alias("lowest"))
    return placed.join(lowest, "root", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", F.coalesce("lowest", "id").alias("component_id")
    )
