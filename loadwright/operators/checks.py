"""Data checks run before and after loads.

Count-based checks are one-row aggregates, so any number of them can be
unioned into a validation report. Hash reconciliation compares how often
each hash occurs on each side (a repeated row counts), after a
map-side-combined ``groupBy(hash).count()`` per side: only one row per
distinct hash crosses the network, whatever the table size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadwright.context import ControlColumns
from loadwright.functions.hashing import row_hash


def _hash_counts(df: DataFrame, hash_col: str) -> DataFrame:
    return df.groupBy(F.col(f"`{hash_col}`").alias("_h")).agg(F.count(F.lit(1)).alias("_n"))


def hash_count_differences(source: DataFrame, target: DataFrame, hash_col: str = "hash_key",
                           target_hash_col: str | None = None) -> DataFrame:
    """Per hash value (NULL is one value): source and target row counts."""
    s = _hash_counts(source, hash_col).alias("s")
    t = _hash_counts(target, target_hash_col or hash_col).alias("t")
    j = s.join(t, F.col("s._h").eqNullSafe(F.col("t._h")), "full_outer")
    return j.select(F.coalesce(F.col("s._n"), F.lit(0)).alias("source_rows"),
                    F.coalesce(F.col("t._n"), F.lit(0)).alias("target_rows"))


def reconcile_stored_hashes(source: DataFrame, target: DataFrame, hash_col: str = "hash_key") -> DataFrame:
    """One row: the sum over hash values of |source count - target count|."""
    d = hash_count_differences(source, target, hash_col)
    return d.agg(F.coalesce(F.sum(F.abs(F.col("source_rows") - F.col("target_rows"))), F.lit(0))
                 .cast("bigint").alias("mismatches"))


def reconcile_contents(source: DataFrame, target: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """As :func:`reconcile_stored_hashes`, hashing both sides on the fly."""
    cols = list(columns) if columns is not None else list(source.columns)
    s = source.select(row_hash(source, cols).alias("_rh"))
    t = target.select(row_hash(target, cols).alias("_rh"))
    return reconcile_stored_hashes(s, t, "_rh")


def reconcile_both_ways(source: DataFrame, target: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: source rows missing in the target and target rows missing in the source."""
    s = source.select(row_hash(source, columns).alias("_rh"))
    t = target.select(row_hash(target, columns).alias("_rh"))
    d = hash_count_differences(s, t, "_rh")
    gap = F.col("source_rows") - F.col("target_rows")
    return d.agg(
        F.coalesce(F.sum(F.greatest(gap, F.lit(0))), F.lit(0)).cast("bigint").alias("missing_in_target"),
        F.coalesce(F.sum(F.greatest(-gap, F.lit(0))), F.lit(0)).cast("bigint").alias("missing_in_source"))


def reconcile_contained(source: DataFrame, target: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: source rows whose hash over ``columns`` no target row has."""
    s = source.select(row_hash(source, columns).alias("_rh"))
    t = target.select(row_hash(target, columns).alias("_rh"))
    return s.join(t, "_rh", "left_anti").agg(F.count(F.lit(1)).cast("bigint").alias("missing"))


def orphan_count(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str) -> DataFrame:
    """One row: child rows whose value equals no parent value (a NULL child is an orphan).

    Child rows are counted per value first (combined map-side), so a value
    holding a large share of the rows never reaches one join task whole.
    """
    c = child.groupBy(F.col(f"`{child_col}`").alias("_c")).agg(F.count(F.lit(1)).alias("_n"))
    p = parent.select(F.col(f"`{parent_col}`").alias("_p")).distinct()
    return c.join(p, F.col("_c") == F.col("_p"), "left_anti").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphans"))


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "rows") -> DataFrame:
    """Key values held by more than one row, with their counts (NULL is a value)."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .filter(F.col(count_name) > 1))


def duplicate_active_keys(dim: DataFrame, keys: Sequence[str],
                          controls: ControlColumns = ControlColumns()) -> DataFrame:
    active = dim.filter(F.col(controls.active) == F.lit("Y"))
    return duplicate_keys(active, keys, "active_rows")


def row_counts(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: its name and row count."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- schema checks (driver-side metadata, returned as small tables) -------

def key_columns_exist(spark: SparkSession, schema: T.StructType, names: Sequence[str]) -> DataFrame:
    """Per configured name: its position and whether a column matches, ignoring case only."""
    present = {f.name.lower() for f in schema.fields}
    rows = [(i + 1, n, n.lower() in present) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "position int, column_name string, present boolean")


def schema_drift(spark: SparkSession, model: T.StructType, target: T.StructType,
                 control_columns: Sequence[str] = ()) -> DataFrame:
    """Columns present on one side only (names compare ignoring case, not spaces)."""
    m = {f.name.lower(): f.name for f in model.fields}
    controls = {c.lower() for c in control_columns}
    t = {f.name.lower(): f.name for f in target.fields}
    rows = [(name, "target") for low, name in m.items() if low not in t]
    rows += [(name, "model") for low, name in t.items() if low not in m and low not in controls]
    return spark.createDataFrame(rows, "column_name string, missing_from string")


def drift_findings(model: T.StructType, target: T.StructType, direction: str,
                   control_columns: Sequence[str] = ()) -> list[str]:
    """Names that make a load abort: ``model_in_target`` (SCD) or ``target_in_model`` (staging)."""
    m = {f.name.lower() for f in model.fields}
    t = {f.name.lower() for f in target.fields}
    controls = {c.lower() for c in control_columns}
    if direction == "model_in_target":
        return [f.name for f in model.fields if f.name.lower() not in t]
    return [f.name for f in target.fields if f.name.lower() not in m and f.name.lower() not in controls]


# ---- history integrity ------------------------------------------------------

def scd2_history_integrity(dim: DataFrame, keys: Sequence[str],
                           controls: ControlColumns = ControlColumns()) -> DataFrame:
    """Per key and broken rule, the number of violations (only counts above 0).

    Overlapping version pairs are counted with a sweep over start and end
    events per key instead of pairing versions, so a key with many
    versions costs a sort, not a square.
    """
    keys = list(keys)
    vf, vt, act = F.col(controls.valid_from), F.col(controls.valid_to), F.col(controls.active)
    per_row = dim.groupBy(*keys).agg(
        F.greatest(F.count_if(act == "Y") - 1, F.lit(0)).alias("multiple_active"),
        F.count_if((act == "N") & vt.isNull()).alias("open_closed_row"),
        F.count_if((act == "Y") & vt.isNotNull()).alias("closed_active_row"),
        F.count_if(vt.isNotNull() & (vt <= vf)).alias("empty_range"))
    # a non-empty range [from, to) starts (+1) and ends (-1); ends sort first at equal times
    ranges = dim.filter(vt.isNull() | (vt > vf)).select(*keys, vf.alias("_from"), vt.alias("_to"))
    starts = ranges.select(*keys, F.col("_from").alias("_at"), F.lit(1).alias("_kind"), F.lit(1).alias("_d"))
    ends = ranges.filter(F.col("_to").isNotNull()).select(
        *keys, F.col("_to").alias("_at"), F.lit(0).alias("_kind"), F.lit(-1).alias("_d"))
    ev = starts.unionByName(ends)
    w = (Window.partitionBy(*[F.col(f"`{k}`") for k in keys]).orderBy("_at", "_kind")
         .rowsBetween(Window.unboundedPreceding, -1))
    ev = ev.withColumn("_open", F.coalesce(F.sum("_d").over(w), F.lit(0)))
    overlaps = ev.filter(F.col("_kind") == 1).groupBy(*keys).agg(F.sum("_open").alias("overlap"))
    j = per_row.join(overlaps, null_safe_keys(per_row, overlaps, keys), "left").select(
        *[per_row[k] for k in keys], "multiple_active", F.coalesce(overlaps["overlap"], F.lit(0)).alias("overlap"),
        "open_closed_row", "closed_active_row", "empty_range")
    rules = ["multiple_active", "overlap", "open_closed_row", "closed_active_row", "empty_range"]
    stacked = j.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("violations")) for r in rules])).alias("_r"))
    return stacked.select(*keys, "_r.rule", "_r.violations").filter(F.col("violations") > 0)


def null_safe_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    from loadwright.operators.batch import null_safe_match
    return null_safe_match(left, right, keys)


# ---- validation report ------------------------------------------------------

def check_row(phase: str, check: str, violations: Column | int) -> Column:
    v = violations if isinstance(violations, Column) else F.lit(violations)
    return F.struct(F.lit(phase).alias("phase"), F.lit(check).alias("check"), v.cast("bigint").alias("violations"))


def report(spark: SparkSession, parts: Sequence[DataFrame]) -> DataFrame:
    """Union one-row check results (phase, check, violations) and add the flag."""
    schema = "phase string, check string, violations bigint"
    out = spark.createDataFrame([], schema)
    for p in parts:
        out = out.unionByName(p)
    return out.withColumn("flag", F.when(F.col("violations") == 0, F.lit("P")).otherwise(F.lit("F")))


def one_check(spark: SparkSession, phase: str, check: str, counted: DataFrame | int) -> DataFrame:
    """A check row from a count-like one-column DataFrame, a DataFrame to count, or a number."""
    if isinstance(counted, int):
        return spark.createDataFrame([(phase, check, counted)], "phase string, check string, violations bigint")
    agg = counted.agg(F.count(F.lit(1)).alias("v"))
    return agg.select(F.lit(phase).alias("phase"), F.lit(check).alias("check"), F.col("v").cast("bigint").alias("violations"))
