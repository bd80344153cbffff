"""Type 1 tables: current state only, replaced in full, by date or by key.

Each function returns the next state as one lazy plan (filters, an
anti-join and a union; no sort), tagged with ``_action`` so that the
write also yields the load's counts: ``deleted`` rows leave the table,
``inserted`` rows enter it, ``kept`` rows stay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.operators.batch import null_safe_match
from loadwright.operators.scd2 import ACTION, INSERTED, KEPT

DELETED = "deleted"


def delete_snapshot(target: DataFrame, date_col: str, odate) -> DataFrame:
    """Rows whose date is not ``odate``; NULL dates survive."""
    return target.filter(~F.col(f"`{date_col}`").eqNullSafe(F.lit(odate).cast("date")))


def delete_by_key(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key occurs in no batch row, NULL matching NULL."""
    b = batch.select(*keys).distinct()
    return target.join(b, null_safe_match(target, b, keys), "left_anti")


def off_date_rows(batch: DataFrame, date_col: str, odate) -> DataFrame:
    """Batch rows dated other than ``odate`` (NULL included)."""
    return batch.filter(~F.col(f"`{date_col}`").eqNullSafe(F.lit(odate).cast("date")))


def _tag(df: DataFrame, action: str) -> DataFrame:
    return df.withColumn(ACTION, F.lit(action))


def full_refresh(target: DataFrame, model: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Next state (the model) and the rows removed (all of the target)."""
    return _tag(model, INSERTED), _tag(target, DELETED)


def snapshot_refresh(target: DataFrame, batch: DataFrame, date_col: str, odate) -> tuple[DataFrame, DataFrame]:
    """Next state: other dates and undated rows, then the batch; plus the rows removed."""
    keep = delete_snapshot(target, date_col, odate)
    gone = target.filter(F.col(f"`{date_col}`").eqNullSafe(F.lit(odate).cast("date")))
    return _tag(keep, KEPT).unionByName(_tag(batch, INSERTED)), _tag(gone, DELETED)


def keyed_upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Next state: rows of keys not in the batch, then every batch row; plus the rows removed."""
    b = batch.select(*keys).distinct()
    keep = target.join(b, null_safe_match(target, b, keys), "left_anti")
    gone = target.join(b, null_safe_match(target, b, keys), "left_semi")
    return _tag(keep, KEPT).unionByName(_tag(batch, INSERTED)), _tag(gone, DELETED)
