"""Point-in-time surrogate key lookup of facts against a Type 2 dimension.

Each fact row gets the surrogate key of the version of its key that was
valid at the fact's time: ``valid_from <= ts < valid_to`` (a NULL end is
open). Where dirty history offers several versions, the greatest
``valid_from`` wins, then the greatest surrogate key.

The lookup is an equi-join on the key with a range condition. The
dimension side is broadcast only when its row count is below a checked
bound. Otherwise both sides are shuffled on the key, and keys holding a
large share of the fact rows are salted: their fact rows are spread over
``salts`` buckets and their (few) versions copied into each bucket, so
no single task receives a hot key's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest dimension (versions) sent whole to every task.
BROADCAST_MAX_ROWS = 2_000_000


def hot_keys(facts: DataFrame, key: str, fraction: float) -> DataFrame:
    """Keys holding at least ``fraction`` of the fact rows (at most 1/fraction keys)."""
    n = facts.count()
    counts = facts.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.filter(F.col("_n") >= F.lit(max(1.0, fraction * n))).select(key)


def version_lookup(facts: DataFrame, dim: DataFrame, key: str, ts_col: str,
                   out_col: str = "account_sk", sk_col: str = "account_sk",
                   valid_from: str = "valid_from_ts", valid_to: str = "valid_to_ts",
                   identity: list[str] | None = None, salts: int = 32,
                   hot_fraction: float = 0.01,
                   broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``facts`` with ``out_col``: the surrogate key valid at ``ts_col`` (NULL if none).

    ``identity`` names fact columns that tell rows apart well enough to
    pick one version per row (equal rows pick the same version).
    """
    identity = identity or facts.columns
    versions = dim.select(F.col(key).alias("_k"), F.col(valid_from).alias("_vf"),
                          F.col(valid_to).alias("_vt"), F.col(sk_col).alias("_sk"))
    small = versions.count() <= broadcast_max_rows
    if small:
        f = facts.withColumn("_salt", F.lit(0))
        v = F.broadcast(versions.withColumn("_salt", F.lit(0)))
    else:
        hot = hot_keys(facts, key, hot_fraction).withColumn("_hot", F.lit(True))
        # at most 1/hot_fraction rows: safe to broadcast
        f = facts.join(F.broadcast(hot), key, "left")
        spread = (F.abs(F.xxhash64(*[F.col(f"`{c}`") for c in identity])) % salts).cast("int")
        f = f.withColumn("_salt", F.when(F.col("_hot"), spread).otherwise(F.lit(0))).drop("_hot")
        hv = versions.join(F.broadcast(hot.withColumnRenamed(key, "_k")), "_k", "left")
        v = hv.withColumn("_salt", F.explode(
            F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
        )).drop("_hot")
    dirty = overlapping_keys(versions)
    n_dirty = dirty.count()
    if n_dirty and n_dirty <= broadcast_max_rows:
        # only facts of keys with overlapping versions can match twice; mark them
        f = f.join(F.broadcast(dirty.select(F.col("_k").alias(key), F.lit(True).alias("_dirty"))), key, "left")
    elif n_dirty:
        f = f.withColumn("_dirty", F.lit(True))
    ts = F.col(f"`{ts_col}`")
    v = v.withColumnRenamed("_salt", "_vsalt")
    cond = ((F.col(key) == F.col("_k")) & (F.col("_salt") == F.col("_vsalt"))
            & (F.col("_vf") <= ts) & (F.col("_vt").isNull() | (ts < F.col("_vt"))))
    j = f.join(v, cond, "left")
    out = [*facts.columns, F.col("_sk").alias(out_col)]
    if not n_dirty:
        # every fact row matches at most one version
        return j.select(*out)
    clean = j.filter(F.col("_dirty").isNull()).select(*out)
    # several matching versions: keep the best per fact row (only facts of dirty keys shuffle here)
    messy = j.filter(F.col("_dirty").isNotNull())
    per_row = Window.partitionBy(*[F.col(f"`{c}`") for c in identity])
    matched = F.when(F.col("_sk").isNotNull(), F.struct(F.col("_vf"), F.col("_sk")))
    messy = messy.withColumn("_best", F.max(matched).over(per_row))
    chosen = messy.filter(F.col("_best").isNull()
                          | ((F.col("_vf") == F.col("_best._vf")) & (F.col("_sk") == F.col("_best._sk"))))
    return clean.unionByName(chosen.select(*out))


def overlapping_keys(versions: DataFrame) -> DataFrame:
    """Keys with two versions whose ranges intersect (columns _k, _vf, _vt, _sk)."""
    live = versions.filter(F.col("_vt").isNull() | (F.col("_vt") > F.col("_vf")))
    w = Window.partitionBy("_k").orderBy("_vf", "_sk")
    # sorted by start, a range overlaps an earlier one exactly when an earlier one ends after its start
    latest_end = F.max(F.coalesce(F.col("_vt"), F.lit("9999-12-31").cast("timestamp_ntz"))).over(
        w.rowsBetween(Window.unboundedPreceding, -1))
    hit = live.withColumn("_prev_end", latest_end).filter(F.col("_prev_end") > F.col("_vf"))
    return hit.select("_k").distinct()
