"""Loads: a transform wrapped with checks, a staged write, a publish and an audit row.

Every load follows the same outline:

1. validate arguments and run the pre-load checks (columns exist, no
   schema drift, a full load's batch is not empty);
2. compute the next state as one lazy plan and write it once to a new,
   not yet visible folder of the target, counting inserted, updated and
   deleted rows on the way (``DataFrame.observe``);
3. run the post-load checks against the staged data;
4. publish the staged folder as the table's next version;
5. append the audit row: ``SUCCESS``/``P``/``ALL CONTROLS PASSED`` with
   the counts, or ``ABORTED``/``F``/reason with zero counts.

A failed check raises :class:`LoadAborted` after step 5, and the target
keeps its previous version: checks run before anything becomes visible. A load that
fails in any other way leaves an ``ABORTED`` row, too, and raises the error it met.
"""

from __future__ import annotations

import contextlib
import functools
import inspect
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from loadwright.context import ControlColumns, RunContext, utc_now
from loadwright.functions.hashing import row_hash, stamp_rows
from loadwright.operators import checks, scd1, scd2, scd3, scd6
from loadwright.operators.audit import ABORTED, AUDIT_SCHEMA, DUPLICATES_DESC, PASSED_DESC, SUCCESS, audit_row
from loadwright.operators.batch import null_safe_match, select_tracked
from loadwright.operators.keys import max_key
from loadwright.session import checkpoint_root, new_work_dir
from loadwright.sources.tables import HadoopFiles, ParquetTable


class LoadAborted(RuntimeError):
    """A check failed; the target is unchanged and an ABORTED audit row was written.

    ``report`` holds the failing keys, if the check names them.
    """

    def __init__(self, check: str, detail: str = "", report: DataFrame | None = None):
        super().__init__(f"{check}: {detail}" if detail else check)
        self.check, self.report = check, report


@dataclass
class LoadOutcome:
    status: str
    counts: dict[str, int]
    version: int | None = None
    checks: list[tuple[str, str, int]] = field(default_factory=list)
    report: DataFrame | None = None


class AuditLog:
    """Appends one audit row per load to an audit table."""

    def __init__(self, table: ParquetTable, model_name: str, ctx: RunContext):
        self.table, self.model_name, self.ctx = table, model_name, ctx
        self.recorded = False

    def record(self, status: str, counts: Mapping[str, int], description: str, flag: str) -> None:
        self.recorded = True
        known = self.table.version().meta.get("max_audit_sk")
        row = audit_row(self.table.read(), self.ctx, self.model_name, status, dict(counts),
                        description, flag, utc_now(), None if known is None else int(known))
        obs = Observation("audit_key")
        path = self.table.stage(self.table.conform(row).observe(obs, F.max("audit_sk").alias("k")))
        # the log's largest key travels with its version, so the next row needs no scan
        self.table.publish([path], "append", {"operation": "audit", "model": self.model_name,
                                              "invocation_id": self.ctx.invocation_id,
                                              "max_audit_sk": int(obs.get["k"])})

    def success(self, counts: Mapping[str, int]) -> None:
        self.record(SUCCESS, counts, PASSED_DESC, "P")

    def aborted(self, reason: str) -> None:
        self.record(ABORTED, {}, reason, "F")


def record_successes(table: ParquetTable, model_name: str, runs: Sequence[tuple[RunContext, Mapping[str, int]]],
                     stream: str, batch_id: int) -> None:
    """Append the audit rows of a stream's micro-batches up to ``batch_id`` at once, in order."""
    largest = table.version().meta.get("max_audit_sk")
    if largest is None:
        largest = table.read().agg(F.max("audit_sk")).first()[0] or 0
    rows = [(int(largest) + i, ctx.odate, ctx.invocation_id, model_name, SUCCESS, ctx.start_time(), ctx.start_time(),
             int(counts.get("inserted", 0)), int(counts.get("updated", 0)), int(counts.get("deleted", 0)), PASSED_DESC, "P")
            for i, (ctx, counts) in enumerate(runs, 1)]
    path = table.stage(table.conform(table.spark.createDataFrame(rows, AUDIT_SCHEMA)))
    table.publish_stream_batch([path], "append", stream, batch_id, {
        "operation": "audit", "model": model_name, "invocation_id": runs[-1][0].invocation_id, "max_audit_sk": rows[-1][0]})


def audited(load: Callable[..., LoadOutcome]) -> Callable[..., LoadOutcome]:
    """`load`, which also leaves an ABORTED audit row when it fails outside its checks."""
    parameters = inspect.signature(load)

    @functools.wraps(load)
    def run(*args, **kwargs) -> LoadOutcome:
        audit = parameters.bind(*args, **kwargs).arguments.get("audit")
        if audit is None:
            return load(*args, **kwargs)
        audit.recorded = False
        try:
            return load(*args, **kwargs)
        except Exception as error:
            if not audit.recorded:
                audit.aborted(f"{type(error).__name__}: {str(error).splitlines()[0] if str(error) else ''}")
            raise
    return run


def abort(audit: AuditLog | None, check: str, detail: str = "",
          staged: tuple[ParquetTable, str | list[str]] | None = None, description: str | None = None,
          report: DataFrame | None = None) -> None:
    if staged is not None:
        # staged folders were written by this load and are not part of any version
        table, paths = staged
        for path in [paths] if isinstance(paths, str) else paths:
            HadoopFiles(table.spark, path).delete(path, True)
    if audit is not None:
        audit.aborted(description or (f"{check}: {detail}" if detail else check))
    raise LoadAborted(check, detail, report)


def _require_unique(found: DataFrame, check: str, audit: AuditLog | None,
                    staged: tuple[ParquetTable, str | list[str]]) -> DataFrame:
    """The empty report of repeated keys, or an aborted load that carries them."""
    checkpoint_root(found.sparkSession)
    report = found.checkpoint()  # the staged rows that it counts go when the load aborts
    repeated = report.count()
    if repeated:
        abort(audit, check, f"{repeated} repeated keys", staged, DUPLICATES_DESC, report)
    return report


def _stage_counted(table: ParquetTable, tagged: DataFrame, metrics) -> tuple[str, dict[str, int]]:
    obs = Observation("load_counts")
    path = table.stage(tagged.observe(obs, *metrics))
    got = obs.get
    return path, {k: int(v or 0) for k, v in got.items()}


def _require_columns(names: Sequence[str], available: Sequence[str], what: str,
                     audit: AuditLog | None) -> None:
    have = {c.lower() for c in available}
    missing = [n for n in names if n.lower() not in have]
    if missing:
        abort(audit, "key_columns_exist", f"{what} lacks {missing}")


# ---- Type 2 -------------------------------------------------------------

@audited
def scd2_load(target: ParquetTable, batch: DataFrame, keys: Sequence[str], ctx: RunContext,
              audit: AuditLog | None = None, strategy: str = "ALL",
              value_cols: Sequence[str] | None = None, full: bool = False, force: bool = False,
              quarantine: ParquetTable | None = None, duplicate_check: bool = False,
              controls: ControlColumns = ControlColumns(),
              stream_date: tuple[str, int, str] | None = None,
              type6_columns: Sequence[str] | None = None) -> LoadOutcome:
    """Type 2 load (DELTA by default, FULL with ``full=True``).

    ``stream_date`` is the stream, micro-batch and date that the load
    applies, recorded with the version it publishes.

    The table is kept split by the active flag: a load reads and rewrites
    only the active versions, and the folders of closed versions are
    reused as they are (closed versions never change again). The largest
    surrogate key is recorded with each version, so numbering new
    versions needs no scan of the history.

    Rejected keys are written to ``quarantine`` before the new version becomes visible, so a
    failed quarantine leaves the target as it was. ``type6_columns`` makes the table one of Type 6;
    it stays one, and every later load refreshes the derived columns of the keys it touches.
    """
    type6 = list(type6_columns or target.version().meta.get("type6", []))
    controls = replace(controls, derived=tuple(scd6.derived_columns(type6)))
    split = target.split()
    # closed versions carry derived columns, so a Type 6 load reads and rewrites them, too
    split_ok = split is not None and split[0] == controls.active and not type6
    full_table = target.read()
    fresh = any(c not in full_table.columns for c in controls.derived)
    full_table = scd6.with_derived_columns(full_table, type6)
    current = target.read_values(["Y"]) if split_ok else full_table
    tracked = select_tracked(current.columns, keys, strategy, value_cols, controls)
    _require_columns(keys, current.columns, "target", audit)
    _require_columns(keys, batch.columns, "batch", audit)
    drift = checks.drift_findings(batch.schema, current.schema, "model_in_target")
    if drift:
        abort(audit, "schema_drift", f"model columns missing from target: {drift}")
    if full and not force and batch.isEmpty():
        abort(audit, "source_not_empty", "empty batch for a full load")

    known_max = target.version().meta.get("max_key")
    start_after = int(known_max) if known_max is not None else max_key(full_table, controls.surrogate_key)
    plan = scd2.scd2_next_state(current, batch, keys, tracked, ctx.as_of, full, controls,
                                start_after=start_after)
    try:
        # a Type 6 load reads its next state twice: for the keys it touches, and for their versions
        next_state = plan.next_state.checkpoint() if type6 else plan.next_state
        if fresh:
            next_state = scd6.with_current_and_previous(next_state.drop(*controls.derived), keys, type6, controls)
        elif type6:
            next_state = scd6.refresh_touched(next_state, keys, type6, controls)
        obs = Observation("load_counts")
        written = target.stage_split(next_state.select(*full_table.columns, scd2.ACTION), controls.active,
                                     observe=(obs, scd2.action_metrics()))
        counts = {k: int(v or 0) for k, v in obs.get.items()}
        new_paths = [p for ps in written.values() for p in ps]
        staged = target.read_staged(written.get("Y", []), full_table.schema)
        active = staged
        accepted = plan.batch.accepted
        hash_cols = list(keys) + tracked
        found: list[tuple[str, str, int]] = []
        if full:
            rejected = plan.batch.rejected
            active_ok = active.join(rejected, null_safe_match(active, rejected, keys), "left_anti")
            # identical active versions that were already there are left alone by the load;
            # the check compares distinct versions, duplicates are the duplicate-key check's
            r = checks.reconcile_both_ways(accepted, active_ok.select(*hash_cols).distinct(), hash_cols).first()
            found.append(("post", "reconcile_active", int(r["missing_in_target"]) + int(r["missing_in_source"])))
        else:
            r = checks.reconcile_contained(accepted, active, hash_cols).first()
            found.append(("post", "reconcile_contained", int(r["missing"])))
        for phase, name, v in found:
            if v:
                abort(audit, name, f"{v} violations", (target, new_paths))
        report = None
        if duplicate_check:
            report = _require_unique(checks.duplicate_active_keys(staged, keys, controls), "duplicate_active_keys",
                                     audit, (target, new_paths))
            found.append(("post", "duplicate_active_keys", 0))
        folders = {val: list(ps) for val, ps in written.items()}
        if split_ok:
            for val, ps in split[1].items():
                if val != "Y":
                    folders[val] = ps + folders.get(val, [])
        meta = {"operation": "scd2", "full": full, "invocation_id": ctx.invocation_id,
                "odate": ctx.odate.isoformat(), "counts": counts,
                "max_key": start_after + counts["inserted"]}
        if stream_date is not None:
            stream, batch_id, day = stream_date
            meta["stream_dates"] = {**target.version().meta.get("stream_dates", {}),
                                    stream: {"batch": batch_id, "date": day}}
        if type6:
            meta["type6"] = type6
        meta["loaded"] = [*target.version().meta.get("loaded", []), ctx.odate.isoformat()]
        if quarantine is not None:
            quarantine_keys(quarantine, batch, plan.batch.rejected, keys, ctx)
        version = target.publish_split(controls.active, folders, meta, full_table.schema)
    finally:
        plan.release()
    if audit is not None:
        audit.success(counts)
    return LoadOutcome(SUCCESS, counts, version.number, found, report)


def quarantine_keys(table: ParquetTable, batch: DataFrame, rejected_keys: DataFrame, keys: Sequence[str],
                    ctx: RunContext) -> None:
    """Append the batch's distinct rows of the rejected keys, with the run's date and id."""
    if rejected_keys.isEmpty():
        return
    # key columns renamed: the rejected keys are derived from the same batch
    rk = rejected_keys.select(*[F.col(k).alias(f"_rk_{k}") for k in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_rk_{k}"))
        cond = c if cond is None else cond & c
    rows = batch.join(rk, cond, "left_semi").distinct()
    rows = rows.withColumns({"odate": F.lit(ctx.odate).cast("date"),
                             "invocation_id": F.lit(ctx.invocation_id)})
    table.append(rows, {"operation": "quarantine", "invocation_id": ctx.invocation_id})


# ---- Type 3 -------------------------------------------------------------

@audited
def scd3_load(target: ParquetTable, batch: DataFrame, keys: Sequence[str],
              history: Mapping[str, Sequence[str]], depth: int, hash_columns: Sequence[str],
              ctx: RunContext, audit: AuditLog | None = None, add_missing_history: bool = False,
              quarantine: ParquetTable | None = None, surrogate_key: str = "account_sk",
              effective_date: str = "update_date", hash_key: str = "hash_key",
              duplicate_check: bool = False) -> LoadOutcome:
    """Type 3 load: shift changed columns into history, add new keys.

    Rejected keys are written to ``quarantine`` before the new version becomes visible.
    """
    scd3.validate_history(history, depth)
    current = target.read()
    if add_missing_history:
        current = scd3.add_history_columns(current, history)
    _require_columns(keys, current.columns, "target", audit)
    needed = [c for cur, names in history.items() for c in (cur, *names)]
    _require_columns(needed, current.columns, "target", audit)
    drift = checks.drift_findings(batch.schema, current.schema, "model_in_target")
    if drift:
        abort(audit, "schema_drift", f"model columns missing from target: {drift}")
    plan = scd3.scd3_next_state(current, batch, keys, history, ctx.odate, hash_columns,
                                surrogate_key, effective_date, hash_key)
    path, counts = _stage_counted(target, plan.next_state, scd3.scd3_metrics())
    staged = target.read_staged(path, current.schema)
    cols = list(keys) + list(history.keys())
    missing = int(checks.reconcile_contained(plan.batch.accepted.select(*cols), staged.select(*cols), cols)
                  .first()["missing"])
    if missing:
        abort(audit, "reconcile_contained", f"{missing} batch rows not in target", (target, path))
    report = None
    if duplicate_check:
        report = _require_unique(checks.duplicate_keys(staged, keys), "duplicate_keys", audit, (target, path))
    if quarantine is not None:
        quarantine_keys(quarantine, batch, plan.batch.rejected, keys, ctx)
    version = target.publish([path], "overwrite", {"operation": "scd3", "invocation_id": ctx.invocation_id,
                                                   "odate": ctx.odate.isoformat(), "counts": counts},
                             schema=current.schema)
    if audit is not None:
        audit.success(counts)
    return LoadOutcome(SUCCESS, counts, version.number, [("post", "reconcile_contained", 0)], report)


# ---- Type 6 -------------------------------------------------------------

def scd6_load(target: ParquetTable, batch: DataFrame, keys: Sequence[str], type6_columns: Sequence[str],
              ctx: RunContext, audit: AuditLog | None = None, **options) -> LoadOutcome:
    """Type 2 load (with its options), then current and previous values of ``type6_columns`` on every version."""
    return scd2_load(target, batch, keys, ctx, audit, type6_columns=type6_columns, **options)


# ---- Type 1 -------------------------------------------------------------

@audited
def scd1_load(target: ParquetTable, model: DataFrame, ctx: RunContext, audit: AuditLog | None = None,
              full_refresh: bool = False, snapshot: bool = True, keys: Sequence[str] | None = None,
              date_col: str | None = None, allow_other_dates: bool = False) -> LoadOutcome:
    """Type 1 load. Full refresh wins over snapshot, which wins over keyed."""
    current = target.read()
    drift = checks.drift_findings(current.schema, model.schema, "target_in_model")
    if drift:
        abort(audit, "schema_drift", f"target columns missing from model: {drift}")
    model = target.conform(model)
    before = current.count()
    if full_refresh:
        mode = "full"
        nxt, _ = scd1.full_refresh(current, model)
    elif snapshot:
        if not date_col:
            raise ValueError("a snapshot load needs date_col")
        if not allow_other_dates:
            off = scd1.off_date_rows(model, date_col, ctx.odate)
            if not off.isEmpty():
                abort(audit, "off_date_rows", f"batch rows dated other than {ctx.odate}")
        split = target.split()
        if split is not None and split[0] == date_col:
            return _snapshot_by_folders(target, model, ctx, audit, date_col, split[1])
        mode = "snapshot"
        nxt, _ = scd1.snapshot_refresh(current, model, date_col, ctx.odate)
        # the first snapshot load rewrites the table split by date; later ones touch one date
        return _publish_type1_split(target, nxt, before, ctx, audit, date_col, mode)
    else:
        mode = "keyed"
        if not keys:
            raise ValueError("a keyed load needs key columns")
        _require_columns(keys, current.columns, "target", audit)
        nxt, _ = scd1.keyed_upsert(current, model, keys)
    path, got = _stage_counted(target, nxt, _type1_metrics())
    counts = {"inserted": got["inserted"], "updated": 0, "deleted": before - got["kept"]}
    version = target.publish([path], "overwrite", {"operation": f"scd1_{mode}", "counts": counts,
                                                   "invocation_id": ctx.invocation_id,
                                                   "odate": ctx.odate.isoformat()})
    if audit is not None:
        audit.success(counts)
    return LoadOutcome(SUCCESS, counts, version.number)


def _type1_metrics() -> list:
    return [F.count_if(F.col(scd2.ACTION) == scd2.INSERTED).alias("inserted"),
            F.count_if(F.col(scd2.ACTION) == scd2.KEPT).alias("kept")]


def _publish_type1_split(target: ParquetTable, nxt: DataFrame, before: int, ctx: RunContext,
                         audit: AuditLog | None, date_col: str, mode: str) -> LoadOutcome:
    obs = Observation("load_counts")
    folders = target.stage_split(nxt, date_col, cluster=True, observe=(obs, _type1_metrics()))
    got = obs.get
    counts = {"inserted": int(got["inserted"] or 0), "updated": 0, "deleted": before - int(got["kept"] or 0)}
    version = target.publish_split(date_col, folders, {"operation": f"scd1_{mode}", "counts": counts,
                                                       "invocation_id": ctx.invocation_id,
                                                       "odate": ctx.odate.isoformat()})
    if audit is not None:
        audit.success(counts)
    return LoadOutcome(SUCCESS, counts, version.number)


def _snapshot_by_folders(target: ParquetTable, model: DataFrame, ctx: RunContext, audit: AuditLog | None,
                         date_col: str, folders: dict[str, list[str]]) -> LoadOutcome:
    """Replace the run date's folders only; every other date's folders are reused."""
    day = ctx.odate.isoformat()
    deleted = target.read_values([day]).count()
    obs = Observation("load_counts")
    written = target.stage_split(model.withColumn(scd2.ACTION, F.lit(scd2.INSERTED)), date_col,
                                 observe=(obs, [F.count(F.lit(1)).alias("inserted")]))
    nxt = {val: list(ps) for val, ps in folders.items() if val != day}
    for val, ps in written.items():
        nxt[val] = nxt.get(val, []) + ps
    counts = {"inserted": int(obs.get["inserted"] or 0), "updated": 0, "deleted": deleted}
    version = target.publish_split(date_col, nxt, {"operation": "scd1_snapshot", "counts": counts,
                                                   "invocation_id": ctx.invocation_id, "odate": day})
    if audit is not None:
        audit.success(counts)
    return LoadOutcome(SUCCESS, counts, version.number)


# ---- staging and integration -------------------------------------------

@audited
def stage_to_stage(target: ParquetTable, model: DataFrame, ctx: RunContext, audit: AuditLog | None = None,
                   duplicate_keys: Sequence[str] | None = None) -> LoadOutcome:
    """Replace a staging table with the model projected to its columns, then reconcile."""
    if not target.exists():
        abort(audit, "target_exists", target.root)
    current_schema = target.schema
    drift = checks.drift_findings(model.schema, current_schema, "target_in_model")
    if drift:
        abort(audit, "schema_drift", f"target columns missing from model: {drift}")
    projected = target.conform(model)
    path, counts = _stage_counted(target, projected, [F.count(F.lit(1)).alias("inserted")])
    staged = target.read_staged(path)
    cols = current_schema.fieldNames()
    mism = int(checks.reconcile_contents(projected, staged, cols).first()["mismatches"])
    if mism:
        abort(audit, "reconcile_contents", f"{mism} mismatches", (target, path))
    if duplicate_keys:
        _require_unique(checks.duplicate_keys(staged, duplicate_keys), "duplicate_keys", audit, (target, path))
    version = target.publish([path], "overwrite", {"operation": "stage_to_stage",
                                                   "invocation_id": ctx.invocation_id})
    counts = {"inserted": counts["inserted"], "updated": 0, "deleted": 0}
    if audit is not None:
        audit.success(counts)
    return LoadOutcome(SUCCESS, counts, version.number)


@audited
def stage_to_integration(target: ParquetTable, model: DataFrame, ctx: RunContext,
                         audit: AuditLog | None = None, duplicate_keys: Sequence[str] | None = None,
                         hash_col: str = "hash_key", recorded_col: str = "etl_recorded_ts") -> LoadOutcome:
    """Replace the integration table with the model, stamped with row hash and load time."""
    if not target.exists():
        abort(audit, "target_exists", target.root)
    business = [c for c in target.schema.fieldNames() if c not in (hash_col, recorded_col)]
    drift = [c for c in business if c not in model.columns]
    if drift:
        abort(audit, "schema_drift", f"target columns missing from model: {drift}")
    stamped = stamp_rows(model.select(*business), ctx.as_of, hash_col, recorded_col)
    path, counts = _stage_counted(target, target.conform(stamped), [F.count(F.lit(1)).alias("inserted")])
    staged = target.read_staged(path)
    expected = model.select(*business)
    expected = expected.select(row_hash(expected, business).alias(hash_col))
    mism = int(checks.reconcile_stored_hashes(expected, staged, hash_col).first()["mismatches"])
    if mism:
        abort(audit, "reconcile_stored_hashes", f"{mism} mismatches", (target, path))
    if duplicate_keys:
        _require_unique(checks.duplicate_keys(staged, duplicate_keys), "duplicate_keys", audit, (target, path))
    version = target.publish([path], "overwrite", {"operation": "stage_to_integration",
                                                   "invocation_id": ctx.invocation_id})
    counts = {"inserted": counts["inserted"], "updated": 0, "deleted": 0}
    if audit is not None:
        audit.success(counts)
    return LoadOutcome(SUCCESS, counts, version.number)


# ---- shared models ----------------------------------------------------------

def stage_query(df: DataFrame, purpose: str = "model", path: str | None = None) -> DataFrame:
    """Evaluate a model once and return it read back from Parquet.

    A load reads its model several times (guard, transform, checks). An
    expensive model is written once to a fresh folder under the session's
    checkpoint directory, which also cuts its lineage; later steps share
    the written rows.
    """
    path = path or new_work_dir(df.sparkSession, f"stage-{purpose}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextlib.contextmanager
def stored_model(df: DataFrame, purpose: str = "model") -> Iterator[DataFrame]:
    """:func:`stage_query` for one ``with`` block: the stored rows are removed afterwards.

    The load, its checks and its counts inside the block all read the same rows, so a source that
    changes meanwhile can't make them disagree. The rows go after a failure, too.
    """
    path = new_work_dir(df.sparkSession, f"stage-{purpose}")
    try:
        yield stage_query(df, purpose, path)
    finally:
        HadoopFiles(df.sparkSession, path).delete(path, True)


# ---- plain appends and purges ------------------------------------------

def append_rows(target: ParquetTable, batch: DataFrame, columns: Sequence[str]) -> int:
    """Append ``columns`` of ``batch`` by name, cast to the target's types; NULL elsewhere.

    A listed column missing on either side, or a value that does not fit
    its target type, fails the append and nothing becomes visible.
    """
    schema = target.schema
    names = schema.fieldNames()
    missing = [c for c in columns if c not in names or c not in batch.columns]
    if missing:
        raise ValueError(f"listed columns missing: {missing}")
    listed = set(columns)
    rows = batch.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) if f.name in listed
                         else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    path, got = _stage_counted(target, rows, [F.count(F.lit(1)).alias("appended")])
    target.publish([path], "append", {"operation": "append_rows", "rows": got["appended"]})
    return got["appended"]


def purge_table(target: ParquetTable) -> None:
    """Remove all rows, keeping the schema."""
    target.truncate()
