"""Render logged conversations as chat text, once each.

A chat service logs the whole conversation so far at every turn, so most logged conversations are
beginnings of longer ones. Every beginning of every conversation gets a hash; a conversation whose
full hash is a proper beginning of another is dropped by an anti-join before anything is rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _turn_hash(salt: int) -> Column:
    """Depends on place, role and text; tells a NULL from any string."""
    said = [c for name in ("role", "text") for c in (F.col(name).isNull(), F.col(name))]
    return F.xxhash64(F.lit(salt), F.col("place"), *said)


def _numbered(turns: DataFrame) -> DataFrame:
    """Turns with their place from 1 and the two hashes of the conversation up to there."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    this = F.struct("turn", "role", "text")
    fresh = (turns.select("conv_id", "turn", "role", "text").filter(F.col("conv_id").isNotNull())
             .withColumn("before", F.lag(this).over(order))
             .filter(~F.coalesce(F.col("before").eqNullSafe(this), F.lit(False))))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # hashes carry the turn's place, so their XOR depends on the order of turns
    return (fresh.withColumn("place", F.row_number().over(order))
            .withColumn("is_last", F.lead("place").over(order).isNull())
            .withColumn("hash_a", F.bit_xor(_turn_hash(1)).over(so_far))
            .withColumn("hash_b", F.bit_xor(_turn_hash(2)).over(so_far)))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, n_turns and n_copies of the conversations that no longer one begins with.

    Of equal conversations the smallest conv_id stays; n_copies counts them.
    """
    numbered = _numbered(turns)
    whole = (numbered.filter("is_last").groupBy("hash_a", "hash_b", F.col("place").alias("n_turns"))
             .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")))
    beginnings = numbered.filter("not is_last").select("hash_a", "hash_b").distinct()
    return whole.join(beginnings, ["hash_a", "hash_b"], "left_anti").select("conv_id", "n_turns", "n_copies")


def render_conversations(turns: DataFrame) -> DataFrame:
    """One row per maximal conversation: conv_id, n_turns, n_copies, chat.

    turns: conv_id, turn, role, text; other columns are ignored. Turns stand in the order of turn
    (NULL first), then role and text. An exactly repeated row counts once. A NULL role is rendered
    as `user` and a NULL text as an empty one, but neither equals those when conversations are
    compared. Rows without a conv_id belong to no conversation and are left out.
    """
    said = F.concat(F.lit(OPEN), F.coalesce("role", F.lit("user")), F.lit("\n"),
                    F.coalesce("text", F.lit("")), F.lit(CLOSE + "\n"))
    return (_numbered(turns).select("conv_id", "place", said.alias("said"))
            .join(maximal_conversations(turns), "conv_id")
            .groupBy("conv_id", "n_turns", "n_copies")
            .agg(F.array_sort(F.collect_list(F.struct("place", "said"))).alias("parts"))
            .select("conv_id", "n_turns", "n_copies",
                    F.array_join(F.col("parts.said"), "").alias("chat")))
