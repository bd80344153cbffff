"""Dense surrogate keys, numbered after a table's largest key.

A global ``row_number()`` over an unpartitioned window would pull every
new row into one task. Instead the new rows are range-partitioned on the
ordering columns and sorted within each partition; each row records its
partition and position (``monotonically_increasing_id`` packs both), and
the result is checkpointed so that the sampled range bounds cannot change
between the two passes. The per-partition counts -- one small row per
partition -- give each partition its starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwright.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def max_key(df: DataFrame, key: str) -> int:
    """Largest value of ``key`` in ``df``, 0 for an empty table."""
    return int(df.agg(F.coalesce(F.max(key), F.lit(0)).alias("m")).first()["m"])


def order_columns(columns: Sequence[str]) -> list[Column]:
    """Ascending, NULL first, by code point (Spark compares UTF-8 bytes)."""
    return [F.col(c).asc_nulls_first() for c in columns]


def assign_dense_keys(rows: DataFrame, order_by: Sequence[str], start_after: int,
                      name: str) -> DataFrame:
    """Number ``rows`` ``start_after + 1, + 2, ...`` in ``order_by`` order, densely."""
    checkpoint_root(rows.sparkSession)
    order = order_columns(order_by)
    ranged = (rows.repartitionByRange(*order)
              .sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftrightunsigned(F.col("_mid"), 33)
    counts = ranged.groupBy(part.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    # one row per partition: bounded by the partition count, safe to broadcast
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = (ranged.withColumn("_pid", part)
                .join(F.broadcast(offsets), "_pid")
                .withColumn(name, (F.lit(start_after) + F.col("_offset")
                                   + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1).cast("bigint")))
    return numbered.drop("_pid", "_offset", "_mid")
