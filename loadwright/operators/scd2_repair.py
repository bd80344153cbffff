"""Repair of a Type 2 history whose versions overlap, and its totals by day."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwright.context import ControlColumns
from loadwright.functions.hashing import row_hash
from loadwright.operators.scd2 import business_columns

KEPT, CHANGED, REMOVED = "kept", "changed", "removed"


def repaired_versions(versions: DataFrame, keys: Sequence[str], controls: ControlColumns = ControlColumns()) -> DataFrame:
    """All versions, each tagged in ``_repair``: removed as it was, kept, or changed.

    Dates decide. Versions with an empty range go. Then each ends where its key's next one starts, if not before, and those left
    with an empty range go, too. The active flag follows from the end, and the hash is computed anew.
    """
    start, end = F.col(controls.valid_from), F.col(controls.valid_to)
    empty = F.coalesce(end <= start, F.lit(False))
    # empty versions stand in a window of their own, where they can't cut others short
    following = F.lead(start).over(Window.partitionBy(*keys, "_empty").orderBy(start, controls.surrogate_key))
    ended = versions.withColumn("_empty", empty).withColumn("_end", F.least(end, following))
    gone = F.col("_empty") | F.coalesce(F.col("_end") <= start, F.lit(False))
    flag = F.when(F.col("_end").isNull(), "Y").otherwise("N")
    fresh = row_hash(versions, business_columns(versions, controls))
    same = (end.eqNullSafe(F.col("_end")) & F.col(controls.active).eqNullSafe(flag) & F.col(controls.hash_key).eqNullSafe(fresh))
    tagged = ended.withColumn("_repair", F.when(gone, REMOVED).when(same, KEPT).otherwise(CHANGED))
    changed = F.col("_repair") == CHANGED
    new = {controls.hash_key: fresh, controls.active: flag, controls.valid_to: F.col("_end")}
    return tagged.select(*[F.when(changed, new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(f"`{c}`")
                           for c in versions.columns], "_repair")


def _next_midnight(time: Column) -> Column:
    """The date of the first midnight that isn't before ``time``."""
    day = F.to_date(time)
    return F.date_add(day, F.when(day.cast("timestamp_ntz") < time, 1).otherwise(0))


def totals_by_day(versions: DataFrame, key: str, group: str, amount: str, last: dt.date,
                  controls: ControlColumns = ControlColumns()) -> DataFrame:
    """Per day up to ``last`` and ``group``: the number of keys valid at midnight, and the sum of their ``amount``.

    Of several versions of a key, the one that started last counts, then the one with the greatest surrogate key. Only
    days on which something changes are worked on; the days between are filled in at the end, when one row per
    group is left.
    """
    after_last = F.date_add(F.lit(last).cast("date"), 1)
    days = versions.select(
        F.col(key).alias("_key"), _next_midnight(F.col(controls.valid_from)).alias("_from"),
        F.least(_next_midnight(F.col(controls.valid_to)), after_last).alias("_until"),
        F.struct(controls.valid_from, controls.surrogate_key, F.col(group).alias("group"), F.col(amount).alias("amount")).alias("_version"),
    ).filter("_from < _until")
    # between two such days, the same version of a key counts
    marks = days.select("_key", F.explode(F.array("_from", "_until")).alias("_day")).distinct()
    spans = marks.withColumn("_next", F.lead("_day").over(Window.partitionBy("_key").orderBy("_day"))).filter("_next is not null")
    d, s = days.alias("d"), spans.alias("s")
    here = F.col("d._key").eqNullSafe(F.col("s._key")) & (F.col("d._from") <= F.col("s._day")) & (F.col("s._day") < F.col("d._until"))
    counted = s.join(d, here).groupBy("s._key", "s._day", "s._next").agg(F.max("d._version").alias("_version"))
    steps = counted.select("_version.group", "_version.amount", F.explode(F.array(
        F.struct(F.col("_day").alias("day"), F.lit(1).alias("sign")), F.struct(F.col("_next").alias("day"), F.lit(-1).alias("sign")))).alias("step"))
    sign = F.col("step.sign")
    changes = steps.groupBy("group", F.col("step.day").alias("day")).agg(
        F.sum(sign).alias("keys"), F.sum(F.when(F.col("amount").isNotNull(), sign)).alias("known"),
        F.sum(F.col("amount") * sign).alias("amount"))
    by_group = Window.partitionBy("group").orderBy("day")
    so_far = by_group.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = changes.select("group", "day", F.lead("day").over(by_group).alias("next"), F.sum("keys").over(so_far).alias("keys"),
                          F.sum("known").over(so_far).alias("known"), F.sum("amount").over(so_far).alias("amount"))
    return (held.filter("keys > 0").withColumn("day", F.explode(F.sequence("day", F.date_sub("next", 1))))
            .select("day", F.col("group").alias(group), "keys", F.when(F.col("known") > 0, F.col("amount")).alias(amount)))
