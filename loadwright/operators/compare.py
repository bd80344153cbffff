"""What differs between two states of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.operators.batch import null_safe_match

ADDED, DROPPED, CHANGED = "ADDED", "DROPPED", "CHANGED"


def changed_rows(old: DataFrame, new: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per key that differs: ``change`` and, for keys on both sides, the names of the differing columns.

    Both sides hold one row per key. NULL equals NULL and differs from any value. Keys whose
    ``columns`` are all equal are left out.
    """
    o = old.select(*keys, *columns).withColumn("_old", F.lit(True))
    n = new.select(*keys, *columns).withColumn("_new", F.lit(True))
    joined = o.join(n, null_safe_match(o, n, keys), "full_outer")
    both = o["_old"].isNotNull() & n["_new"].isNotNull()
    differing = F.array_compact(F.array(F.lit(None).cast("string"), *[F.when(both & ~o[c].eqNullSafe(n[c]), F.lit(c)) for c in columns]))
    change = F.when(o["_old"].isNull(), ADDED).when(n["_new"].isNull(), DROPPED).when(F.size("changed_columns") > 0, CHANGED)
    return (joined.select(*[F.when(o["_old"].isNull(), n[k]).otherwise(o[k]).alias(k) for k in keys],
                          differing.alias("changed_columns"), o["_old"], n["_new"])
            .select(*keys, change.alias("change"), "changed_columns").filter("change is not null"))
