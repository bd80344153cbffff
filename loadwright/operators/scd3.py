"""Type 3 dimensions: one row per key, prior values kept in sibling columns.

History lists run oldest first: on a change ``h1`` takes ``h2`` and so
on, the newest history column takes the old current value and the
current column takes the batch value. Each tracked column shifts on its
own; the effective date and the row hash are refreshed when any column
shifted. Target rows meet their key's batch row in a NULL-safe left join,
with a presence marker so that a NULL key still shows a match; new keys
come from an anti-join. Spark can broadcast or skew-split both.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadwright.functions.hashing import row_hash
from loadwright.operators.batch import PreparedBatch, null_safe_match, prepare_batch
from loadwright.operators.keys import assign_dense_keys, max_key
from loadwright.operators.scd2 import ACTION, INSERTED, KEPT

CHANGED = "changed"


def validate_history(history: Mapping[str, Sequence[str]], depth: int,
                     columns: Sequence[str] | None = None) -> None:
    """Each tracked column has exactly ``depth`` history names, all present if checked."""
    if not history:
        raise ValueError("no tracked columns")
    for current, names in history.items():
        if len(names) != depth:
            raise ValueError(f"history of {current!r} has {len(names)} columns, expected {depth}")
    if columns is not None:
        needed = [c for cur, names in history.items() for c in (cur, *names)]
        missing = [c for c in needed if c not in columns]
        if missing:
            raise ValueError(f"current or history columns missing: {missing}")


def add_history_columns(target: DataFrame, history: Mapping[str, Sequence[str]]) -> DataFrame:
    """Append missing history columns, typed like their current column, NULL everywhere."""
    types = {f.name: f.dataType for f in target.schema.fields}
    adds = {}
    for current, names in history.items():
        if current not in types:
            raise ValueError(f"tracked column {current!r} missing from the target")
        for n in names:
            if n not in types and n not in adds:
                adds[n] = F.lit(None).cast(types[current])
    return target.withColumns(adds) if adds else target


def _joined(target: DataFrame, batch: PreparedBatch, keys: Sequence[str]) -> DataFrame:
    t = target.withColumn("_t", F.lit(True)).alias("t")
    b = batch.accepted.withColumn("_b", F.lit(True)).alias("b")
    return t.join(b, null_safe_match(t, b, keys), "left")


def _changed(current: str) -> Column:
    return F.coalesce(F.col("t._t"), F.lit(False)) & F.coalesce(F.col("b._b"), F.lit(False)) & \
        ~F.col(f"t.`{current}`").eqNullSafe(F.col(f"b.`{current}`"))


def change_flags(target: DataFrame, batch: PreparedBatch, keys: Sequence[str],
                 tracked: Sequence[str]) -> DataFrame:
    """Per batch row: its key, tracked values and ``<col>_ind`` Y/N for a change."""
    t = target.select(*keys, *tracked).withColumn("_t", F.lit(True)).alias("t")
    b = batch.accepted.select(*keys, *tracked).alias("b")
    j = b.join(t, null_safe_match(b, t, keys), "left")
    out = [F.col(f"b.`{k}`").alias(k) for k in keys]
    for c in tracked:
        differs = F.col("t._t").isNotNull() & ~F.col(f"t.`{c}`").eqNullSafe(F.col(f"b.`{c}`"))
        out += [F.col(f"b.`{c}`").alias(c),
                F.when(differs, F.lit("Y")).otherwise(F.lit("N")).alias(f"{c}_ind")]
    return j.select(*out)


@dataclass
class Scd3Plan:
    next_state: DataFrame
    batch: PreparedBatch


def scd3_next_state(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                    history: Mapping[str, Sequence[str]], odate, hash_columns: Sequence[str],
                    surrogate_key: str = "account_sk", effective_date: str = "update_date",
                    hash_key: str = "hash_key", prepared: PreparedBatch | None = None,
                    matched_only: bool = False) -> Scd3Plan:
    """Next state of a Type 3 table after loading ``batch``, rows tagged with ``_action``.

    With ``matched_only`` only target rows whose key is in the batch are
    returned (after their shift), without new keys.
    """
    keys = list(keys)
    cols = target.columns
    types = {f.name: f.dataType for f in target.schema.fields}
    extra = [c for c in batch.columns if c not in types]
    if extra:
        raise ValueError(f"batch columns missing from the target: {extra}")
    batch = batch.select([F.col(f"`{c}`").cast(types[c]).alias(c) for c in batch.columns])
    prepared = prepared or prepare_batch(batch, keys)
    j = _joined(target, prepared, keys)

    b_present = F.coalesce(F.col("b._b"), F.lit(False))
    shifted: dict[str, Column] = {}
    any_change = F.lit(False)
    for current, names in history.items():
        ch = _changed(current)
        any_change = any_change | ch
        chain = list(names) + [current]
        for i, name in enumerate(names):
            shifted[name] = F.when(ch, F.col(f"t.`{chain[i + 1]}`")).otherwise(F.col(f"t.`{name}`"))
        shifted[current] = F.when(ch, F.col(f"b.`{current}`")).otherwise(F.col(f"t.`{current}`"))

    existing = j.filter(b_present) if matched_only else j
    existing = existing.withColumn("_any", any_change)
    kept = existing.select(
        *[shifted[c].alias(c) if c in shifted else F.col(f"t.`{c}`").alias(c) for c in cols],
        F.col("_any"))
    kept = kept.withColumns({
        effective_date: F.when(F.col("_any"), F.lit(odate).cast(types[effective_date]))
        .otherwise(F.col(effective_date)),
    })
    kept = kept.withColumn(hash_key, F.when(F.col("_any"), row_hash(kept, hash_columns))
                           .otherwise(F.col(hash_key)))
    kept = kept.withColumn(ACTION, F.when(F.col("_any"), F.lit(CHANGED)).otherwise(F.lit(KEPT)))
    kept = kept.drop("_any")
    if matched_only:
        return Scd3Plan(kept, prepared)

    new_rows = absent_rows_scd3(target, prepared, keys).select(*prepared.columns)
    numbered = assign_dense_keys(new_rows, keys, max_key(target, surrogate_key), surrogate_key)
    filled = numbered.select(*[F.col(f"`{c}`") if c in numbered.columns
                               else F.lit(None).cast(types[c]).alias(c) for c in cols])
    filled = filled.withColumn(effective_date, F.lit(odate).cast(types[effective_date]))
    filled = filled.withColumn(hash_key, row_hash(filled, hash_columns)).withColumn(ACTION, F.lit(INSERTED))
    out = [F.col(f"`{c}`").cast(types[c]).alias(c) for c in cols] + [F.col(ACTION)]
    return Scd3Plan(kept.select(*out).unionByName(filled.select(*out)), prepared)


def absent_rows_scd3(target: DataFrame, batch: PreparedBatch, keys: Sequence[str]) -> DataFrame:
    """Batch rows whose key matches no target row at all."""
    b = batch.accepted
    t = target.select(*keys)
    return b.join(t, null_safe_match(b, t, keys), "left_anti")


def scd3_metrics() -> list[Column]:
    return [F.count_if(F.col(ACTION) == INSERTED).alias("inserted"),
            F.count_if(F.col(ACTION) == CHANGED).alias("updated"),
            F.lit(0).cast(T.LongType()).alias("deleted")]
