"""Type 2 tables rebuilt from archived extracts, and loads taken back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from loadwright.context import ControlColumns, RunContext, timestamp_literal
from loadwright.operators import checks
from loadwright.operators.audit import SUCCESS
from loadwright.operators.batch import null_safe_match, prepare_batch, select_tracked
from loadwright.operators.keys import max_key
from loadwright.operators.scd2_build import keep_surrogate_keys, number_versions, version_runs
from loadwright.operators.scd2_repair import CHANGED, KEPT, REMOVED, repaired_versions
from loadwright.plans.loads import AuditLog, LoadOutcome, abort, audited, stored_model
from loadwright.session import checkpoint_root
from loadwright.sources.tables import ParquetTable


@audited
def scd2_build_load(target: ParquetTable, extracts: DataFrame, date_col: str, keys: Sequence[str], ctx: RunContext,
                    audit: AuditLog | None = None, quarantine: ParquetTable | None = None,
                    controls: ControlColumns = ControlColumns()) -> LoadOutcome:
    """Fill an empty Type 2 table from all its archived full extracts in one pass.

    The result is that of a FULL load for each date in order. Rows of keys that conflict on a date go to
    ``quarantine`` with that date as ``odate``. The load aborts if the table has rows, or if the last extract isn't what
    its active versions say.
    """
    if not target.read().isEmpty():
        abort(audit, "target_empty", "the table has rows; load it instead of building it")
    return _build(target, extracts, None, date_col, keys, ctx, audit, quarantine, controls)


@audited
def scd2_late_load(target: ParquetTable, extracts: DataFrame, late: DataFrame, date_col: str, keys: Sequence[str],
                   ctx: RunContext, audit: AuditLog | None = None, quarantine: ParquetTable | None = None,
                   controls: ControlColumns = ControlColumns()) -> LoadOutcome:
    """Fit ``late``, a full extract of one date, into a table built from the ``extracts`` of other dates.

    The versions become those that all extracts in date order give. Surrogate keys in use survive. Loading the late
    extract again, or one that ``extracts`` already holds, changes nothing.
    """
    dates = late.select(date_col).distinct()
    others = extracts.join(dates, date_col, "left_anti").select(*late.columns)
    return _build(target, others.unionByName(late), dates, date_col, keys, ctx, audit, quarantine, controls)


def _build(target: ParquetTable, extracts: DataFrame, new_dates: DataFrame | None, date_col: str, keys: Sequence[str],
           ctx: RunContext, audit: AuditLog | None, quarantine: ParquetTable | None, controls: ControlColumns) -> LoadOutcome:
    checkpoint_root(target.spark)
    columns = [c for c in target.schema.fieldNames() if c not in controls.scd2()]
    missing = [c for c in (date_col, *columns) if c not in extracts.columns]
    if missing:
        abort(audit, "schema_drift", f"target columns missing from the extracts: {missing}")
    tracked = select_tracked(target.schema.fieldNames(), keys, controls=controls)
    versions, rejected = version_runs(extracts, date_col, keys, columns, tracked, controls)
    known = target.read()
    before = known.count()
    versions = keep_surrogate_keys(versions, known, keys, controls) if before else number_versions(versions, keys, 0, controls)
    inserted = Observation("versions")
    folders = target.stage_split(target.conform(versions), controls.active, observe=(inserted, [F.count(F.lit(1)).alias("n")]))
    largest = max_key(target.read_staged([p for ps in folders.values() for p in ps]), controls.surrogate_key)
    counts = {"inserted": int(inserted.get["n"] or 0) - before, "updated": 0, "deleted": 0}

    last = extracts.agg(F.max(date_col)).first()[0]
    latest = prepare_batch(extracts.filter(F.col(date_col) == F.lit(last)).select(*columns), keys)
    active = target.read_staged(folders.get("Y", []))
    known = active.join(latest.rejected, null_safe_match(active, latest.rejected, keys), "left_anti")
    gap = checks.reconcile_both_ways(latest.accepted, known, columns).first()
    if gap["missing_in_target"] or gap["missing_in_source"]:
        abort(audit, "reconcile_active", f"{gap.asDict()}", (target, [p for ps in folders.values() for p in ps]))
    if quarantine is not None:
        ids = [date_col, *keys]
        if new_dates is not None:
            rejected = rejected.join(new_dates, date_col, "left_semi")
        rows = extracts.select(date_col, *columns)
        rows = rows.join(rejected, null_safe_match(rows, rejected, ids), "left_semi").distinct()
        quarantine.append(rows.withColumns({"odate": F.col(date_col), "invocation_id": F.lit(ctx.invocation_id)}),
                          {"operation": "quarantine", "invocation_id": ctx.invocation_id})
    version = target.publish_split(controls.active, folders, {
        "operation": "scd2_build", "invocation_id": ctx.invocation_id, "counts": counts, "max_key": largest,
        "loaded": [last.isoformat()] if last else []})
    if audit is not None:
        audit.success(counts)
    return LoadOutcome(SUCCESS, counts, version.number, [("post", "reconcile_active", 0)])


@audited
def scd2_undo_load(target: ParquetTable, ctx: RunContext, audit: AuditLog | None = None,
                   controls: ControlColumns = ControlColumns()) -> LoadOutcome:
    """Take back the latest Type 2 load, the one at ``ctx.as_of``: its versions go, and those it closed are active again.

    Any earlier load is refused, as later ones build on it. Folders of versions that the load didn't touch are kept as they
    are. Surrogate keys go on from the largest one left, so applying the same load again gives the same table.
    """
    meta = target.version().meta
    if meta.get("type6"):
        raise ValueError("a Type 6 table also holds derived values; replay it instead")
    at = timestamp_literal(ctx.as_of)
    opened, closed = F.col(controls.valid_from), F.col(controls.valid_to)
    loaded = meta.get("loaded", [])
    if loaded and loaded[-1] != ctx.odate.isoformat():
        abort(audit, "latest_load", f"the latest load is that of {loaded[-1]}")
    if not target.read().filter((opened > at) | (closed > at)).isEmpty():
        abort(audit, "latest_load", f"versions changed after {ctx.as_of}")

    split = target.split()
    if split is not None and split[0] == controls.active:
        folders = split[1]
        touched = _folders_with(target, [p for ps in folders.values() for p in ps], opened.eqNullSafe(at) | closed.eqNullSafe(at))
    else:  # such a table is written anew, split by the active flag
        folders, touched = {}, target.version().paths
    rows = target.read_staged(touched)
    n = rows.agg(F.count_if(opened.eqNullSafe(at)).alias("removed"),
                 F.count_if(closed.eqNullSafe(at) & ~opened.eqNullSafe(at)).alias("reopened")).first()
    counts = {"inserted": 0, "updated": int(n["reopened"]), "deleted": int(n["removed"])}
    kept = rows.filter(~opened.eqNullSafe(at)).withColumns({
        controls.active: F.when(closed.eqNullSafe(at), "Y").otherwise(F.col(controls.active)),
        controls.valid_to: F.when(~closed.eqNullSafe(at), closed)})
    written = target.stage_split(kept, controls.active)
    left = {value: [p for p in paths if p not in touched] for value, paths in folders.items()}
    nxt = {value: left.get(value, []) + written.get(value, []) for value in {*left, *written}}
    paths = [p for ps in nxt.values() for p in ps]
    version = target.publish_split(controls.active, nxt, {
        "operation": "scd2_undo", "invocation_id": ctx.invocation_id, "odate": ctx.odate.isoformat(), "counts": counts,
        "max_key": max_key(target.read_staged(paths), controls.surrogate_key), "loaded": loaded[:-1]})
    if audit is not None:
        audit.success(counts)
    return LoadOutcome(SUCCESS, counts, version.number)


@audited
def scd2_repair_load(target: ParquetTable, keys: Sequence[str], ctx: RunContext, audit: AuditLog | None = None,
                     quarantine: ParquetTable | None = None, controls: ControlColumns = ControlColumns()) -> LoadOutcome:
    """Repair the history of a Type 2 table by its dates; removed versions go to ``quarantine``.

    See :func:`repaired_versions`. The load aborts if the repaired history still breaks a rule.
    """
    if target.version().meta.get("type6"):
        raise ValueError("a Type 6 table also holds derived values; replay it instead")
    with stored_model(repaired_versions(target.read(), keys, controls), "repair") as rows:
        n = rows.agg(F.count_if(F.col("_repair") == CHANGED).alias("updated"), F.count_if(F.col("_repair") == REMOVED).alias("deleted"),
                     F.max(controls.surrogate_key).alias("largest")).first()
        counts = {"inserted": 0, "updated": int(n["updated"]), "deleted": int(n["deleted"])}
        folders = target.stage_split(rows.filter(F.col("_repair").isin(KEPT, CHANGED)).drop("_repair"), controls.active)
        paths = [p for ps in folders.values() for p in ps]
        broken = checks.scd2_history_integrity(target.read_staged(paths), keys).count()
        if broken:
            abort(audit, "scd2_history_integrity", f"{broken} findings", (target, paths))
        if quarantine is not None:
            removed = rows.filter(F.col("_repair") == REMOVED).drop("_repair")
            quarantine.append(removed.withColumns({"odate": F.lit(ctx.odate).cast("date"), "invocation_id": F.lit(ctx.invocation_id)}),
                              {"operation": "quarantine", "invocation_id": ctx.invocation_id})
        version = target.publish_split(controls.active, folders, {
            "operation": "scd2_repair", "invocation_id": ctx.invocation_id, "counts": counts, "max_key": int(n["largest"] or 0)})
    if audit is not None:
        audit.success(counts)
    return LoadOutcome(SUCCESS, counts, version.number, [("post", "scd2_history_integrity", 0)])


def _folders_with(target: ParquetTable, folders: Sequence[str], wanted) -> list[str]:
    """The folders that hold a row for which ``wanted`` is true."""
    parts = [target.read_staged(p).filter(wanted).select(F.lit(p).alias("folder")).limit(1) for p in folders]
    if not parts:
        return []
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return [r["folder"] for r in found.collect()]
