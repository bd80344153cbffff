"""The trie of all conversations' beginnings, with totals over each subtree.

A node is a distinct sequence of first turns. Its name is a hash of that sequence, so one grouping finds all nodes.
Totals over subtrees follow van Emde Boas recursion: the trie is cut at half its depth into an upper trie
and the lower tries that hang from it, each of those again at half its depth, and so on. Tries of one
height are worked on side by side, from single nodes up: lower tries are grafted onto the upper one of
equal height, and the nodes on the way to a cut gain the totals of what hangs there. A trie of depth d takes log2(d)
steps, each of which moves at most half as many rows as there are nodes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LARGE_SHARE = 1000  # nodes with more than this part of all nodes as children are few enough to broadcast


def _root() -> Column:
    """The name of the beginning without turns."""
    return F.struct(F.lit(0).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("b"))


def _turn_hash(salt: int) -> Column:
    return F.xxhash64(F.lit(salt), "depth", "role", "text")


def _beginnings(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """conv_id, depth, name, parent (a name), n_bytes of the last text, and is_end for all beginnings."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    said = turns.filter("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # a hash depends on the turn's depth, so the XOR of all so far depends on the order of turns
    name = F.struct(F.bit_xor(_turn_hash(1)).over(so_far).alias("a"), F.bit_xor(_turn_hash(2)).over(so_far).alias("b"))
    spoken = (said.withColumn("depth", F.row_number().over(order)).withColumn("name", name)
              .select("conv_id", "depth", "name", F.coalesce(F.lag("name").over(order), _root()).alias("parent"),
                      F.octet_length("text").cast("bigint").alias("n_bytes"), F.lead("depth").over(order).isNull().alias("is_end"))
              .checkpoint())
    started = spoken.filter("depth = 1").select("conv_id", F.lit(False).alias("is_end"))
    if conversations is not None:
        silent = conversations.select("conv_id").filter("conv_id is not null").distinct().join(started, "conv_id", "left_anti")
        started = started.unionByName(silent.withColumn("is_end", F.lit(True)))
    roots = started.select("conv_id", F.lit(0).alias("depth"), _root().alias("name"), F.lit(None).cast("struct<a: bigint, b: bigint>").alias("parent"),
                           F.lit(0).cast("bigint").alias("n_bytes"), "is_end")
    return spoken.unionByName(roots)


def _with_totals(nodes: DataFrame, beginnings: DataFrame) -> DataFrame:
    """nodes with n_leaves and saved_bytes summed over their subtrees instead of their own."""
    depth = nodes.agg(F.max("depth")).first()[0] or 0
    height = 1
    while height <= depth:
        # lower tries of this height hang from the last level of upper ones
        lower = nodes.filter(F.col("depth") % (2 * height) == height)
        hanging = lower.groupBy("parent").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("cut"),
                                              F.sum("n_leaves").alias("more_leaves"), F.sum("saved_bytes").alias("more_saved"))
        # any conversation through the cut passes all nodes between the upper trie's root and the cut
        passed = hanging.withColumn("depth", F.explode(F.sequence(F.col("cut") - height, F.col("cut") - 1)))
        gained = (passed.join(beginnings.select("conv_id", "depth", "name"), ["conv_id", "depth"])
                  .groupBy("name").agg(F.sum("more_leaves").alias("more_leaves"), F.sum("more_saved").alias("more_saved")))
        nodes = nodes.join(gained, "name", "left").withColumns({
            "n_leaves": F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0)),
            "saved_bytes": F.col("saved_bytes") + F.coalesce("more_saved", F.lit(0))}).drop("more_leaves", "more_saved").checkpoint()
        height *= 2
    return nodes


def _with_parents(nodes: DataFrame) -> DataFrame:
    """nodes with parent_conv_id; the children of a node with very many don't meet in one task."""
    large = F.col("n_children") * LARGE_SHARE > nodes.count()
    parents = nodes.filter("n_children > 0").select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"), large.alias("large"))
    # fewer than LARGE_SHARE nodes have that many children
    few = F.broadcast(parents.filter("large").drop("large"))
    return (nodes.join(few, "parent")
            .unionByName(nodes.join(few, "parent", "left_anti").join(parents.filter("not large").drop("large"), "parent", "left")))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in turns: conv_id, turn, role, text.

    Columns: conv_id, the smallest of the conversations that begin so; depth, the number of turns; parent_conv_id; n_convs;
    n_children; n_leaves, the number of beginnings below (or here) that nothing continues; saved_bytes, the bytes of text below
    (and here) that needn't be stored or processed again because conversations share them; ends, the sorted ids of
    the conversations that end here.

    Turns stand in the order of turn (NULL first), then role and text; repeated rows are turns of their own. A NULL role or
    text counts as empty. Rows without a conv_id are left out. `conversations` (conv_id) may name conversations
    without turns; they belong to the root. Without any conversation there is no row. Other columns are ignored.
    The ids in `ends` must fit in memory for each single node.
    """
    beginnings = _beginnings(turns, conversations)
    ends = F.array_sort(F.collect_list(F.when(F.col("is_end"), F.col("conv_id"))))
    found = beginnings.groupBy("name").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.count("*").alias("n_convs"), F.first("n_bytes").alias("n_bytes"), ends.alias("ends")).checkpoint()
    children = found.groupBy(F.col("parent").alias("name")).agg(F.count("*").alias("n_children"))
    nodes = (found.drop("ends").join(children, "name", "left").fillna(0, ["n_children"])
             .withColumns({"n_leaves": (F.col("n_children") == 0).cast("bigint"), "saved_bytes": (F.col("n_convs") - 1) * F.col("n_bytes")})
             .checkpoint())
    return (_with_parents(_with_totals(nodes, beginnings)).join(found.select("name", "ends"), "name")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends"))
