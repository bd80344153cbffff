"""Type 2 slowly changing dimensions: versions with validity ranges.

The next state of a Type 2 table is computed in one plan. Closed
versions never change, so they pass straight through. Every active
version meets its key's batch row in a left join (the batch holds one
row per key, so the join never multiplies rows, and a hot key's share of
the active side can be split by adaptive execution). Keys where some
active version already equals the batch row are found by an aggregation
combined map-side, and the remaining batch rows become new versions.
Each output row is tagged with ``_action`` so that one write yields both
the next state and the load's counts.

=============  ==========  ================  ================  ==========
Active row     Batch row   Tracked values    DELTA / FULL      Counted as
=============  ==========  ================  ================  ==========
yes            yes         equal             keep              nothing
yes            yes         differ            close, insert     update+insert
no             yes         --                insert            insert
yes            no          --                keep / close      delete (FULL)
=============  ==========  ================  ================  ==========

Rejected keys (several distinct batch rows) are left untouched.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.context import ControlColumns, timestamp_literal
from loadwright.functions.hashing import row_hash
from loadwright.operators.batch import PreparedBatch, all_equal, null_safe_match, prepare_batch
from loadwright.operators.keys import assign_dense_keys, max_key

ACTION = "_action"
HISTORY = "history"
KEPT = "kept"
CLOSED_CHANGE = "closed_change"
CLOSED_ABSENT = "closed_absent"
INSERTED = "inserted"


def is_active(controls: ControlColumns = ControlColumns()) -> Column:
    """Active versions (a plain comparison, so the filter reaches the Parquet scan)."""
    return F.col(controls.active) == F.lit("Y")


def is_closed(controls: ControlColumns = ControlColumns()) -> Column:
    """Every version that is not active, a NULL flag included."""
    return (F.col(controls.active) != F.lit("Y")) | F.col(controls.active).isNull()


def business_columns(target: DataFrame, controls: ControlColumns = ControlColumns()) -> list[str]:
    skip = set(controls.scd2())
    return [c for c in target.columns if c not in skip]


def conform_batch(batch: DataFrame, target: DataFrame) -> DataFrame:
    """Cast batch columns to the target's types (every batch column must exist there)."""
    types = {f.name: f.dataType for f in target.schema.fields}
    extra = [c for c in batch.columns if c not in types]
    if extra:
        raise ValueError(f"batch columns missing from the target: {extra}")
    return batch.select([F.col(f"`{c}`").cast(types[c]).alias(c) for c in batch.columns])


def close_rows(df: DataFrame, as_of, controls: ControlColumns = ControlColumns()) -> DataFrame:
    return df.withColumns({controls.active: F.lit("N"),
                           controls.valid_to: timestamp_literal(as_of)})


# ---- single-purpose operators ---------------------------------------------

def expire_changed(target: DataFrame, batch: PreparedBatch, keys: Sequence[str],
                   tracked: Sequence[str], as_of,
                   controls: ControlColumns = ControlColumns()) -> DataFrame:
    """Active versions whose key is in the batch and whose tracked values differ, closed."""
    a = target.filter(is_active(controls)).alias("a")
    b = batch.accepted.alias("b")
    changed = ~all_equal([(F.col(f"a.`{c}`"), F.col(f"b.`{c}`")) for c in tracked])
    joined = a.join(b, null_safe_match(a, b, keys), "inner").filter(changed).select("a.*")
    return close_rows(joined, as_of, controls)


def expire_missing(target: DataFrame, batch: PreparedBatch, keys: Sequence[str], as_of,
                   controls: ControlColumns = ControlColumns()) -> DataFrame:
    """Active versions whose key is neither a batch key nor a rejected key, closed."""
    a = target.filter(is_active(controls))
    seen = batch.grouped.select(*keys)
    gone = a.join(seen, null_safe_match(a, seen, keys), "left_anti")
    return close_rows(gone, as_of, controls)


def absent_rows(target: DataFrame, batch: PreparedBatch, keys: Sequence[str],
                tracked: Sequence[str], controls: ControlColumns = ControlColumns()) -> DataFrame:
    """Batch rows that no active version equals on key and tracked values."""
    a = target.filter(is_active(controls))
    b = batch.accepted
    cond = null_safe_match(b, a, list(keys) + list(tracked))
    return b.join(a, cond, "left_anti")


# ---- the whole load ---------------------------------------------------------

@dataclass
class Scd2Plan:
    next_state: DataFrame
    batch: PreparedBatch
    tracked: list[str]
    _cached: DataFrame

    def release(self) -> None:
        self._cached.unpersist()


def scd2_next_state(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                    tracked: Sequence[str], as_of, full: bool = False,
                    controls: ControlColumns = ControlColumns(),
                    prepared: PreparedBatch | None = None, cache: bool = True,
                    start_after: int | None = None) -> Scd2Plan:
    """Next state of a Type 2 table after loading ``batch``, rows tagged with ``_action``.

    ``full`` also closes active versions whose key the batch lacks. New
    versions get surrogate keys after the table's largest, in key order
    (NULL first), the whole-row hash over the business columns, ``Y``
    and a validity range opening at ``as_of``. With ``cache`` the
    joined rows are persisted, as a load reads them twice (new keys, then
    the write); call :meth:`Scd2Plan.release` afterwards. ``start_after`` is
    the table's largest surrogate key when the caller knows it (for
    instance when ``target`` holds only the active versions).
    """
    keys, tracked = list(keys), list(tracked)
    cols = target.columns
    batch = conform_batch(batch, target)
    prepared = prepared or prepare_batch(batch, keys)
    if start_after is None:
        start_after = max_key(target, controls.surrogate_key)

    history = target.filter(is_closed(controls)).withColumn(ACTION, F.lit(HISTORY))
    # each active version meets its key's batch row (at most one per key): a left join on the
    # key, so adaptive execution can split a hot key's partition of the active side
    a = target.filter(is_active(controls)).alias("a")
    b = prepared.grouped.withColumn("_b", F.lit(True)).alias("b")
    joined = a.join(b, null_safe_match(a, b, keys), "left")
    usable = F.col("b._b").isNotNull() & ~F.col("b._rejected")
    same = all_equal([(F.col(f"a.`{c}`"), F.col(f"b.`{c}`")) for c in tracked])
    joined = joined.select(*[F.col(f"a.`{c}`").alias(c) for c in cols],
                           F.col("b._b").isNotNull().alias("_matched"), usable.alias("_usable"),
                           (usable & same).alias("_eq"))
    if cache:
        joined = joined.persist(StorageLevel.MEMORY_AND_DISK)

    act = (F.when(F.col("_usable") & ~F.col("_eq"), F.lit(CLOSED_CHANGE))
           .when(~F.col("_matched") & F.lit(full), F.lit(CLOSED_ABSENT))
           .otherwise(F.lit(KEPT)))
    current = joined.withColumn(ACTION, act)
    closing = F.col(ACTION) != F.lit(KEPT)
    current = current.withColumns({
        controls.active: F.when(closing, F.lit("N")).otherwise(F.col(controls.active)),
        controls.valid_to: F.when(closing, timestamp_literal(as_of))
        .otherwise(F.col(controls.valid_to)),
    })

    # keys where some active version already equals the batch row (combined map-side)
    settled = joined.filter(F.col("_eq")).groupBy(*[F.col(f"`{k}`").alias(f"_sk_{k}") for k in keys]).count()
    accepted = prepared.grouped.filter(~F.col("_rejected"))
    cond = None
    for k in keys:
        c = accepted[k].eqNullSafe(settled[f"_sk_{k}"])
        cond = c if cond is None else cond & c
    new_rows = accepted.join(settled, cond, "left_anti").select(*prepared.columns)
    numbered = assign_dense_keys(new_rows, keys, start_after, controls.surrogate_key)
    types = {f.name: f.dataType for f in target.schema.fields}
    biz = business_columns(target, controls)
    filled = numbered.select(
        *[F.col(f"`{c}`") if c in numbered.columns else F.lit(None).cast(types[c]).alias(c)
          for c in cols if c not in (controls.hash_key, controls.active, controls.valid_from,
                                     controls.valid_to)])
    inserted = filled.withColumns({
        controls.hash_key: row_hash(filled, biz),
        controls.active: F.lit("Y"),
        controls.valid_from: timestamp_literal(as_of),
        controls.valid_to: timestamp_literal(None),
        ACTION: F.lit(INSERTED),
    })
    out = [F.col(f"`{c}`").cast(types[c]).alias(c) for c in cols] + [F.col(ACTION)]
    next_state = history.select(*out).unionByName(current.select(*out)).unionByName(inserted.select(*out))
    return Scd2Plan(next_state, prepared, tracked, joined)


def count_actions(tagged: DataFrame) -> dict[str, int]:
    """Inserted, updated and deleted counts of a tagged next state."""
    row = tagged.agg(
        F.count_if(F.col(ACTION) == INSERTED).alias("inserted"),
        F.count_if(F.col(ACTION) == CLOSED_CHANGE).alias("updated"),
        F.count_if(F.col(ACTION) == CLOSED_ABSENT).alias("deleted")).first()
    return {k: int(row[k]) for k in ("inserted", "updated", "deleted")}


def action_metrics() -> list[Column]:
    """Aggregates for ``DataFrame.observe`` over a tagged next state."""
    return [F.count_if(F.col(ACTION) == INSERTED).alias("inserted"),
            F.count_if(F.col(ACTION) == CLOSED_CHANGE).alias("updated"),
            F.count_if(F.col(ACTION) == CLOSED_ABSENT).alias("deleted")]


def change_summary(target: DataFrame, batch: PreparedBatch, keys: Sequence[str],
                   tracked: Sequence[str], controls: ControlColumns = ControlColumns()) -> DataFrame:
    """One row: batch keys that are new, changed or unchanged, active keys absent, rejected keys."""
    keys = list(keys)
    a = (target.filter(is_active(controls)).select(*keys, *tracked)
         .withColumn("_a", F.lit(True)).alias("a"))
    b = batch.accepted.select(*keys, *tracked).alias("b")
    same = all_equal([(F.col(f"a.`{c}`"), F.col(f"b.`{c}`")) for c in tracked])
    j = b.join(a, null_safe_match(b, a, keys), "left").select(
        *[F.col(f"b.`{k}`").alias(k) for k in keys],
        F.col("a._a").isNotNull().alias("_has"), (F.col("a._a").isNotNull() & same).alias("_eq"))
    per_key = j.groupBy(*keys).agg(F.max("_has").alias("_has"), F.max("_eq").alias("_eq"))
    kinds = per_key.agg(
        F.count_if(~F.col("_has")).alias("new_keys"),
        F.count_if(F.col("_has") & ~F.col("_eq")).alias("changed_keys"),
        F.count_if(F.col("_eq")).alias("unchanged_keys"))
    active_keys = target.filter(is_active(controls)).select(*keys).distinct()
    seen = batch.grouped.select(*keys)
    absent = active_keys.join(seen, null_safe_match(active_keys, seen, keys), "left_anti").agg(
        F.count(F.lit(1)).alias("absent_keys"))
    rejected = batch.grouped.agg(F.count_if(F.col("_rejected")).alias("rejected_keys"))
    names = ["new_keys", "changed_keys", "unchanged_keys", "absent_keys", "rejected_keys"]
    return one_row(kinds, absent, rejected, names=names)


def one_row(*parts: DataFrame, names: Sequence[str]) -> DataFrame:
    """Combine one-row count tables into one row, columns in ``names`` order."""
    long = None
    for p in parts:
        stacked = p.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("metric"), F.col(c).cast("bigint").alias("value"))
            for c in p.columns])).alias("_m")).select("_m.*")
        long = stacked if long is None else long.unionByName(stacked)
    wide = long.groupBy().pivot("metric", list(names)).agg(F.first("value"))
    return wide.select(*[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])
