"""Profiles of landed data: skew, distinct counts, file quality, hash quality.

All of these are aggregations with map-side partial combine, so a hot
key (one account may hold a large share of the rows) is collapsed in
each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadwright.functions.columns import region_of
from loadwright.functions.hashing import hash_text
from loadwright.sources.variant import strict_json

ROWS_PER_TASK = 500_000  # of a table whose values are counted by hashing, which bounds the memory of a task


def total_rows(df: DataFrame) -> int:
    return int(df.agg(F.count(F.lit(1)).alias("n")).first()["n"])


def key_counts(df: DataFrame, key: str) -> DataFrame:
    return (df.filter(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("rows")))


def heavy_keys_top(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` keys with most rows (ties: ascending key), rank, rows and share of all rows."""
    n = total_rows(df)
    top = key_counts(df, key).orderBy(F.col("rows").desc(), F.col(key).asc()).limit(k)
    # the window runs over at most k rows
    rank = F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col(key).asc()))
    share = (F.col("rows") / F.lit(n)) if n else F.lit(None).cast("double")
    return top.select(rank.cast("int").alias("rank"), key, "rows", share.cast("double").alias("share"))


def heavy_keys_above(df: DataFrame, key: str, fraction: float = 0.01) -> DataFrame:
    """Every key holding at least ``fraction`` of all rows, with its row count."""
    n = total_rows(df)
    return key_counts(df, key).filter(F.col("rows") >= F.lit(fraction * n)).select(
        key, F.col("rows").alias("est_rows"))


def approx_distinct_by(df: DataFrame, group: str, key: str, rsd: float = 0.01) -> DataFrame:
    """Per group: HyperLogLog++ estimate of distinct non-NULL keys, and exact rows."""
    return df.groupBy(group).agg(
        F.approx_count_distinct(key, rsd).cast("bigint").alias("accounts"),
        F.count(F.lit(1)).alias("rows"))


def region_totals(df: DataFrame, nation_col: str = "nation_key", currency_col: str = "currency",
                  amount_col: str = "amount") -> DataFrame:
    return df.groupBy(region_of(nation_col).alias("region"), F.col(currency_col).alias("currency")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(amount_col).cast("decimal(38,2)").alias("amount"))


def file_quality(df: DataFrame, file_col: str = "src_file") -> DataFrame:
    """Per file: rows, distinct rows (NULLs equal), NULL keys, unreadable payloads, bad nation keys."""
    cols = [f"`{c}`" for c in df.columns]
    per_row = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    bad_payload = ~F.coalesce(F.schema_of_variant(strict_json(F.col("payload"))).startswith("OBJECT"), F.lit(False))
    bad_nation = F.col("nation_key").isNull() | ~F.col("nation_key").between(0, 24)
    return per_row.groupBy(file_col).agg(
        F.sum(n).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.sum(F.when(F.col("txn_id").isNull(), n).otherwise(0)).cast("bigint").alias("null_txn_id"),
        F.sum(F.when(F.col("account_no").isNull(), n).otherwise(0)).cast("bigint").alias("null_account_no"),
        F.sum(F.when(bad_payload, n).otherwise(0)).cast("bigint").alias("bad_payload"),
        F.sum(F.when(bad_nation, n).otherwise(0)).cast("bigint").alias("bad_nation_key"))


def hash_collisions(df: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct pairs, distinct separator-free texts and distinct safe texts of (a, b).

    Tasks are as many as the rows need, so that what one of them holds doesn't grow with the table.
    """
    tasks = total_rows(df) // ROWS_PER_TASK + 1
    pairs = df.select(a, b).repartition(tasks, a, b).distinct()
    # each pair gives one text of either encoding, so the pairs are counted along with their plain texts
    texts = pairs.select(F.explode(F.array(
        F.struct(F.lit(True).alias("plain"), hash_text(pairs, [a, b], "plain").alias("text")),
        F.struct(F.lit(False).alias("plain"), hash_text(pairs, [a, b], "safe").alias("text")))).alias("_t")).select("_t.*")
    counted = texts.repartition(2 * tasks, "plain", "text").groupBy("plain", "text").agg(F.count(F.lit(1)).alias("pairs"))
    return counted.agg(
        F.coalesce(F.sum(F.when(F.col("plain"), F.col("pairs"))), F.lit(0)).alias("distinct_pairs"),
        F.count_if(F.col("plain") & F.col("text").isNotNull()).alias("plain_texts"),
        F.count_if(~F.col("plain")).alias("safe_texts"))
