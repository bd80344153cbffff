"""Loads of transactions: the current row of each, and facts with surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from loadwright.context import ControlColumns, RunContext
from loadwright.operators.audit import SUCCESS
from loadwright.operators.latest import has_key, latest_rows
from loadwright.operators.lookup import version_lookup
from loadwright.plans.loads import AuditLog, LoadOutcome, abort, audited, stage_to_integration, stored_model
from loadwright.sources.tables import ParquetTable


@audited
def latest_load(target: ParquetTable, landed: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                ctx: RunContext, audit: AuditLog | None = None, quarantine: ParquetTable | None = None) -> LoadOutcome:
    """Replace an integration table with the latest landed row of each key.

    Rows that lack a key go to ``quarantine`` instead. The target is checked for repeated keys and
    its stored hashes are reconciled before it becomes visible.
    """
    business = [c for c in target.schema.fieldNames() if c in landed.columns and c not in keys]
    with stored_model(latest_rows(landed, keys, order, business), "latest") as model:
        if quarantine is not None:
            rejected = landed.filter(~has_key(keys)).withColumns(
                {"odate": F.lit(ctx.odate).cast("date"), "invocation_id": F.lit(ctx.invocation_id)})
            quarantine.append(rejected, {"operation": "quarantine", "invocation_id": ctx.invocation_id})
        return stage_to_integration(target, model, ctx, audit, duplicate_keys=keys)


@audited
def fact_load(target: ParquetTable, rows: DataFrame, dimension: DataFrame, key: str, time: str, identity: Sequence[str],
              ctx: RunContext, audit: AuditLog | None = None, controls: ControlColumns = ControlColumns()) -> LoadOutcome:
    """Replace a fact table with ``rows`` that carry the surrogate key of their dimension version at ``time``.

    ``identity`` tells the rows apart. A fact without a version keeps a NULL surrogate key. The load
    aborts if the lookup lost or multiplied a row.
    """
    found = version_lookup(rows, dimension, key, time, controls.surrogate_key, controls.surrogate_key, controls.valid_from,
                           controls.valid_to, identity=list(identity))
    written = Observation("fact_rows")
    path = target.stage(target.conform(found).observe(written, F.count(F.lit(1)).alias("n")))
    inserted, expected = int(written.get["n"]), rows.count()
    if inserted != expected:
        abort(audit, "fact_rows", f"{inserted} facts from {expected} rows", (target, path))
    version = target.publish([path], "overwrite", {"operation": "fact_load", "invocation_id": ctx.invocation_id})
    counts = {"inserted": inserted, "updated": 0, "deleted": 0}
    if audit is not None:
        audit.success(counts)
    return LoadOutcome(SUCCESS, counts, version.number)
