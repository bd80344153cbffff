"""The validation report of a Type 2 load: every pre- and post-load check as a row.

Rows are ``(phase, check, violations, flag)``; the flag is ``P`` when
there are no violations. Count checks are one-row aggregates unioned
together, so the report runs as one small job per check over the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.context import ControlColumns
from loadwright.operators import checks, scd2
from loadwright.operators.batch import prepare_batch, select_tracked


def scd2_validation_report(spark: SparkSession, target: DataFrame | None, batch: DataFrame | None,
                           keys: Sequence[str], loaded: DataFrame | None, strategy: str = "ALL",
                           value_cols: Sequence[str] | None = None,
                           controls: ControlColumns = ControlColumns()) -> DataFrame:
    """Pre-checks on ``target`` and ``batch``; post-checks on ``loaded`` (the table after the load).

    A missing source or target (``None``) is reported by its existence
    check, and the checks that need it count as one violation each. So do checks that need a
    missing key column, and post-checks of a load that failed (``loaded`` is ``None``).
    """
    source_missing, target_missing = int(batch is None), int(target is None)
    parts = [checks.one_check(spark, "pre", "source_exists", source_missing),
             checks.one_check(spark, "pre", "target_exists", target_missing)]
    if batch is None or target is None:
        for phase, name in (("pre", "key_columns_exist"), ("pre", "schema_drift"), ("pre", "source_not_empty"),
                            ("pre", "batch_duplicate_keys"), ("post", "reconcile_contained"),
                            ("post", "duplicate_active_keys")):
            parts.append(checks.one_check(spark, phase, name, 1))
        return checks.report(spark, parts)
    have = {c.lower() for c in target.columns} & {c.lower() for c in batch.columns}
    parts.append(checks.one_check(spark, "pre", "key_columns_exist",
                                  sum(1 for k in keys if k.lower() not in have)))
    parts.append(checks.one_check(spark, "pre", "schema_drift",
                                  len(checks.drift_findings(batch.schema, target.schema, "model_in_target"))))
    parts.append(checks.one_check(spark, "pre", "source_not_empty", 1 if batch.isEmpty() else 0))
    keyed = all(k in batch.columns and k in target.columns for k in keys)
    prepared = prepare_batch(batch, keys) if keyed else None
    parts.append(checks.one_check(spark, "pre", "batch_duplicate_keys", prepared.rejected if prepared else 1))
    if loaded is None or prepared is None:
        parts.append(checks.one_check(spark, "post", "reconcile_contained", 1))
        parts.append(checks.one_check(spark, "post", "duplicate_active_keys", 1))
        return checks.report(spark, parts)
    tracked = select_tracked(target.columns, keys, strategy, value_cols, controls)
    contained = checks.reconcile_contained(prepared.accepted, loaded.filter(scd2.is_active(controls)),
                                           list(keys) + tracked)
    parts.append(contained.select(F.lit("post").alias("phase"), F.lit("reconcile_contained").alias("check"),
                                  F.col("missing").alias("violations")))
    parts.append(checks.one_check(spark, "post", "duplicate_active_keys",
                                  checks.duplicate_active_keys(loaded, keys, controls)))
    return checks.report(spark, parts)
