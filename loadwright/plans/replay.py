"""Replaying daily loads in business-date order, each on the previous result.

Every daily load publishes a table version, so each day starts from
data on disk rather than from an ever longer lineage, and a rerun of the
last day changes nothing. Type 1 snapshot days touch disjoint dates, so
their replay collapses into a single pass (see :func:`replay_snapshots`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.context import ControlColumns, RunContext
from loadwright.functions.hashing import row_hash
from loadwright.operators import scd2
from loadwright.operators.audit import PASSED_DESC, SUCCESS
from loadwright.operators.batch import prepare_batch, select_tracked
from loadwright.plans.loads import AuditLog, scd2_load, scd3_load
from loadwright.sources.tables import ParquetTable


def day_context(day: dt.date, prefix: str) -> RunContext:
    return RunContext.for_date(day, f"{prefix}-{day.isoformat()}")


def _day_batch(extract: DataFrame, day: dt.date, columns: Sequence[str]) -> DataFrame:
    return extract.filter(F.col("extract_date") == F.lit(day).cast("date")).select(*columns)


def replay_scd2(target: ParquetTable, extract: DataFrame, days: Sequence[dt.date], keys: Sequence[str],
                audit_table: ParquetTable, model_name: str, columns: Sequence[str] | None = None,
                quarantine: ParquetTable | None = None, summarize: bool = False, **options):
    """Apply each day's extract as a Type 2 load (DELTA unless ``options`` say otherwise).

    Optionally returns per-day change summaries.
    """
    controls = set(ControlColumns().scd2())
    columns = list(columns) if columns is not None else [
        c for c in target.schema.fieldNames() if c not in controls]
    summaries = []
    for day in days:
        ctx = day_context(day, model_name)
        batch = _day_batch(extract, day, columns)
        if summarize:
            before = target.version().number
            tracked = select_tracked(target.schema.fieldNames(), keys, "ALL")
            summaries.append((day, scd2.change_summary(target.read(before), prepare_batch(batch, keys),
                                                       keys, tracked)))
        scd2_load(target, batch, keys, ctx, AuditLog(audit_table, model_name, ctx), quarantine=quarantine, **options)
    return summaries if summarize else None


def replay_scd3(target: ParquetTable, extract: DataFrame, days: Sequence[dt.date], keys: Sequence[str],
                history: Mapping[str, Sequence[str]], depth: int, columns: Sequence[str],
                hash_columns: Sequence[str], audit_table: ParquetTable, model_name: str,
                quarantine: ParquetTable | None = None) -> None:
    for day in days:
        ctx = day_context(day, model_name)
        scd3_load(target, _day_batch(extract, day, columns), keys, history, depth, hash_columns, ctx,
                  AuditLog(audit_table, model_name, ctx), quarantine=quarantine)


def replay_snapshots(target: ParquetTable, landing: DataFrame, date_col: str, first: dt.date,
                     last: dt.date, columns: Sequence[str], audit_table: ParquetTable,
                     model_name: str, hash_col: str = "hash_key",
                     recorded_col: str = "etl_recorded_ts") -> None:
    """Daily Type 1 snapshot loads for ``first``..``last``, applied in one pass.

    Day ``d`` replaces exactly the rows dated ``d`` with the landed rows
    dated ``d``, stamped at ``d`` 00:00. The days touch disjoint dates, so
    applying them in order equals keeping the rows dated outside the
    range (or undated) and adding every landed row dated inside it. One
    write publishes the result, split by date; one grouped count yields
    every day's deleted and inserted rows for its audit row.
    """
    current = target.read()
    d = F.col(f"`{date_col}`")
    in_range = d.between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    kept = current.filter(~F.coalesce(in_range, F.lit(False)))
    batch = landing.select(*columns).filter(in_range)
    stamped = batch.withColumns({hash_col: row_hash(batch, list(columns)),
                                 recorded_col: d.cast("timestamp_ntz")})
    nxt = kept.unionByName(target.conform(stamped))
    deleted = {r[0]: int(r[1]) for r in current.filter(in_range).groupBy(d).count().collect()}
    inserted = {r[0]: int(r[1]) for r in batch.groupBy(d).count().collect()}
    # written split by date, so later daily loads replace one date's folders only
    folders = target.stage_split(target.conform(nxt), date_col, cluster=True)
    target.publish_split(date_col, folders, {"operation": "scd1_snapshot_replay",
                                             "first": first.isoformat(), "last": last.isoformat()})
    day = first
    while day <= last:
        ctx = day_context(day, model_name)
        AuditLog(audit_table, model_name, ctx).record(
            SUCCESS, {"inserted": inserted.get(day, 0), "deleted": deleted.get(day, 0)}, PASSED_DESC, "P")
        day += dt.timedelta(days=1)
