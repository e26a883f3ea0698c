"""The tree of openings that conversations share, with what each branch would save.

Conversations that begin with the same turns need these turns processed only
once. Every distinct sequence of first turns is a node; its parent is the
sequence without the last turn. To total a measure over all subtrees at once,
however deep or lopsided the tree, it is walked around its outline (an Euler
tour): one arc enters each node and one leaves it. The tour is a linked list,
so ``list_totals`` gives every arc the running totals up to it, and a node's
subtree holds the difference between leaving and entering it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.list_ranking import SHORT_LIST, list_totals
from tidemark.llm.tables import stored
from tidemark.plans.prefix import running_count, running_max, running_sum, with_running
from tidemark.session import ship_package

#: Ids are joined to text in runs of this many at most (as a power of two) before a node's digest is taken.
RUN_BITS = 16


def _openings(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Every conversation's openings: conv_id, depth, the opening's identity (a, b), its parent's, and ``chars`` of the last text.

    An opening is identified by two sums of 64-bit hashes of its turns with
    their places, so an opening's parent is found by subtraction.
    """
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("bigint"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    placed = with_running(rows, ["conv_id"], ["turn", "role", "text"], [running_count("depth")])
    whole = lambda *of: F.xxhash64(*of).cast("decimal(20,0)")
    steps = stored(placed.select("conv_id", "depth", whole("depth", "role", "text").alias("x"), whole("text", "role", "depth").alias("y"),
                                 F.length("text").cast("bigint").alias("chars")), "turns")
    summed = with_running(steps, ["conv_id"], "depth", [running_sum("a", F.col("x")), running_sum("b", F.col("y"))])
    wide = lambda of, name: of.cast("decimal(38,0)").alias(name)
    below = summed.select("conv_id", "depth", wide(F.col("a"), "a"), wide(F.col("b"), "b"), wide(F.col("a") - F.col("x"), "up_a"),
                          wide(F.col("b") - F.col("y"), "up_b"), "chars")
    ids = steps.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("bigint")))
    none = F.lit(None).cast("decimal(38,0)")
    root = ids.distinct().select("conv_id", F.lit(0).cast("bigint").alias("depth"), wide(F.lit(0), "a"), wide(F.lit(0), "b"),
                                 none.alias("up_a"), none.alias("up_b"), F.lit(0).cast("bigint").alias("chars"))
    return stored(root.unionByName(below), "openings")


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's joined ids, whose runs follow each other."""
    node, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": digest.hexdigest()}])

    for batch in batches:
        for key, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if key == node:
                digest.update(b"," + ids.encode())
                continue
            if node is not None:
                yield row()
            node, digest = key, hashlib.sha256(ids.encode())
    if node is not None:
        yield row()


def _key(conv_id: str, depth: Column) -> Column:
    """A node's name; null where there is no such node."""
    return F.concat(F.col(conv_id).cast("string"), F.lit(":"), depth.cast("string"))


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, short: int = SHORT_LIST) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by number, those without one first, ties by role and
    text; repeated rows are turns of their own; a null role or text is an empty
    one; rows without conv_id are left out, and other columns are ignored. The
    ids in ``conversations`` count as conversations even where they have no
    turns. No conversations give no rows.

    A node is named by its smallest conversation and its depth (the root's is
    0). ``parent_conv_id`` names its parent, ``n_convs`` counts the conversations
    that begin with it, ``n_children`` the nodes below it, ``n_leaves`` the childless
    nodes of its subtree, and ``saved_chars`` totals over its subtree the characters
    of each node's last text that repeat. ``ends_sha256`` is the digest of the ids,
    ascending and joined by commas, of conversations that end there.
    """
    ship_package(turns.sparkSession)
    openings = _openings(turns, conversations)
    found = stored(openings.groupBy("depth", "a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("up_a").alias("up_a"), F.min("up_b").alias("up_b"),
        F.max("chars").alias("chars")), "nodes")
    parents = found.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"),
                           F.col("conv_id").alias("parent_conv_id"))
    nodes = found.join(parents, ["depth", "up_a", "up_b"], "left").select(
        _key("conv_id", F.col("depth")).alias("node"), _key("parent_conv_id", F.col("depth") - 1).alias("parent"),
        "conv_id", "depth", "parent_conv_id", "n_convs", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    # The sibling before a node is the largest smaller id, which stays right where a parent's children are split over tasks.
    placed = stored(with_running(stored(nodes, "nodes"), ["parent"], "conv_id", [running_max("sibling", F.col("conv_id"), exclusive=True)]),
                    "nodes")
    families = placed.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"), F.max("conv_id").alias("last_child"))
    tree = stored(placed.join(families, "node", "left").withColumn("leaf", F.col("n_children").isNull().cast("bigint")), "tree")

    arc = lambda node, sign: F.concat(node, F.lit(sign))
    enter = tree.select(arc(F.col("node"), "<").alias("item"), F.coalesce(
        arc(_key("sibling", F.col("depth")), ">"), arc(F.col("parent"), "<")).alias("before"), "leaf", "saved")
    leave = tree.select(arc(F.col("node"), ">").alias("item"), F.coalesce(
        arc(_key("last_child", F.col("depth") + 1), ">"), arc(F.col("node"), "<")).alias("before"),
        F.lit(0).cast("bigint").alias("leaf"), F.lit(0).cast("bigint").alias("saved"))
    totals = list_totals(enter.union(leave), ["leaf", "saved"], short)
    inside = totals.groupBy(F.expr("substr(item, 1, length(item) - 1)").alias("node")).agg(
        (F.max("leaf") - F.min("leaf")).alias("more_leaves"), (F.max("saved") - F.min("saved")).alias("more_saved"))
    return tree.join(inside, "node").join(_ends(openings, found), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        (F.col("leaf") + F.col("more_leaves")).alias("n_leaves"), (F.col("saved") + F.col("more_saved")).alias("saved_chars"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def _ends(openings: DataFrame, found: DataFrame) -> DataFrame:
    """Per node where conversations end, the digest of their ids; ids are joined in runs, so tasks see few rows a node."""
    last = openings.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("end")).select("conv_id", "end.*")
    runs = last.groupBy("depth", "a", "b", F.shiftright("conv_id", RUN_BITS).alias("run")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    named = runs.join(found.select("depth", "a", "b", _key("conv_id", F.col("depth")).alias("node")), ["depth", "a", "b"])
    ordered = named.select("node", "run", "ids").repartition("node").sortWithinPartitions("node", "run")
    return ordered.mapInArrow(_digests, "node string, ends_sha256 string")
