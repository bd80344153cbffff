"""Preparing a load's batch: tracked columns, repeats and conflicting keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.context import ControlColumns

STRATEGIES = ("ALL", "EXCEPT", "ONLY")


def select_tracked(target_columns: Sequence[str], keys: Sequence[str], strategy: str = "ALL",
                   columns: Sequence[str] | None = None,
                   controls: ControlColumns = ControlColumns()) -> list[str]:
    """Which target columns trigger a new version.

    ``ALL`` is every non-key, non-control column in table order; ``EXCEPT``
    removes ``columns`` from that; ``ONLY`` is ``columns`` in the order
    given. Unknown names, and ``ONLY`` without columns, are errors.
    """
    strategy = strategy.upper()
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown tracking strategy {strategy!r}")
    if not keys:
        raise ValueError("key columns are required")
    skip = set(keys) | controls.all()
    every = [c for c in target_columns if c not in skip]
    columns = list(columns or [])
    unknown = [c for c in columns if c not in every]
    if unknown:
        raise ValueError(f"unknown or untrackable columns: {unknown}")
    if strategy == "ALL":
        return every
    if strategy == "EXCEPT":
        return [c for c in every if c not in set(columns)]
    if not columns:
        raise ValueError("ONLY needs at least one column")
    return columns


def null_safe_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition: every key equal, NULL matching NULL."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def all_equal(pairs: Sequence[tuple[Column, Column]]) -> Column:
    """NULL-safe equality of every pair (true when there are none)."""
    if not pairs:
        return F.lit(True)
    return reduce(lambda a, b: a & b, [x.eqNullSafe(y) for x, y in pairs])


@dataclass
class PreparedBatch:
    """A batch with exact repeats collapsed and conflicting keys split off.

    ``grouped`` has one row per key value (NULL is a value) with the batch
    columns and ``_rejected``: true when the key carried several distinct
    rows. ``accepted`` and ``rejected`` are views of it.
    """

    grouped: DataFrame
    keys: list[str]
    columns: list[str]

    @property
    def accepted(self) -> DataFrame:
        return self.grouped.filter(~F.col("_rejected")).select(*self.columns)

    @property
    def rejected(self) -> DataFrame:
        return self.grouped.filter(F.col("_rejected")).select(*self.keys)


def prepare_batch(batch: DataFrame, keys: Sequence[str]) -> PreparedBatch:
    """Collapse exact repeats and reject keys with several distinct rows.

    One aggregation per key: the smallest and largest value tuple are
    equal exactly when every row of the key is the same.
    """
    keys = list(keys)
    missing = [k for k in keys if k not in batch.columns]
    if missing:
        raise ValueError(f"key columns missing from the batch: {missing}")
    values = [c for c in batch.columns if c not in keys]
    if not values:
        grouped = batch.groupBy(*keys).agg(F.lit(False).alias("_rejected"))
        return PreparedBatch(grouped, keys, keys)
    tup = F.struct(*[F.col(f"`{c}`") for c in values])
    g = batch.groupBy(*keys).agg(F.min(tup).alias("_lo"), F.max(tup).alias("_hi"))
    grouped = g.select(*keys, *[F.col("_lo")[c].alias(c) for c in values],
                       (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("_rejected"))
    return PreparedBatch(grouped, keys, list(batch.columns))
