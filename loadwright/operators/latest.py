"""One row per key: the latest by a full ordering."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def has_key(keys: Sequence[str]) -> Column:
    """Rows whose key columns are all set."""
    return reduce(Column.__and__, [F.col(f"`{k}`").isNotNull() for k in keys])


def latest_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], columns: Sequence[str]) -> DataFrame:
    """``keys`` and ``columns`` of each key's row that is greatest in ``order``; rows without a key are left out.

    All columns come from that one row, a NULL included. NULL orders first and text by code point. Rows
    that tie in ``order`` are told apart by ``columns``, so the result doesn't depend on the order of rows. The
    greatest row is found within each task before anything is shuffled, so a key with very many rows costs no more than others.
    """
    rank = [F.col(f"`{c}`") if isinstance(c, str) else c for c in order]
    row = F.struct(*[c.alias(f"_{i}") for i, c in enumerate(rank)], F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_row"))
    best = df.filter(has_key(keys)).groupBy(*keys).agg(F.max(row).alias("_best"))
    return best.select(*keys, *[F.col(f"_best._row.`{c}`").alias(c) for c in columns])
