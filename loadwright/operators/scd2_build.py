"""Type 2 versions straight from a history of full extracts, without loading day by day.

Per key and date there is a row, or several that conflict (rejected: the date doesn't count for that key), or none (the key is
absent). A version is a longest run of dates with equal values, no absence in between. Dates are numbered, and so
are each key's rows: the difference of the two numbers stays the same exactly as long as the key is never absent, which makes
runs plain groups. Everything happens within a key's few rows, one per date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadwright.context import ControlColumns
from loadwright.functions.hashing import row_hash
from loadwright.operators.batch import all_equal, prepare_batch
from loadwright.operators.keys import assign_dense_keys, max_key


def version_runs(extracts: DataFrame, date_col: str, keys: Sequence[str], columns: Sequence[str],
                 tracked: Sequence[str], controls: ControlColumns = ControlColumns()) -> tuple[DataFrame, DataFrame]:
    """The versions without surrogate keys (``columns`` and control columns), and the rejected (date, keys).

    ``columns`` are the business columns, keys included. A version opens on its first date, and closes on the first later date on
    which the key counts and differs, or is absent. Rows without a date are left out.
    """
    extracts = extracts.filter(F.col(date_col).isNotNull())
    days = [r[0] for r in extracts.select(date_col).distinct().orderBy(date_col).collect()]
    # one small row per extract date
    numbers = extracts.sparkSession.createDataFrame(list(enumerate(days)), f"_day int, {date_col} date")
    grouped = prepare_batch(extracts.select(date_col, *columns), [date_col, *keys]).grouped
    rows = grouped.join(F.broadcast(numbers), date_col)
    by_key = Window.partitionBy(*keys).orderBy("_day")
    rows = rows.withColumn("_stay", F.col("_day") - F.row_number().over(by_key))
    stay = Window.partitionBy(*keys, "_stay")
    rows = rows.withColumn("_gone", F.max("_day").over(stay) + 1)
    # within a stay, dates between two counted rows were all rejected
    counted = rows.filter(~F.col("_rejected"))
    in_stay = stay.orderBy("_day")
    values = F.struct(*[F.col(f"`{c}`") for c in tracked])
    opened = counted.withColumn("_opens", ~F.lag(values).over(in_stay).eqNullSafe(values)).filter("_opens")
    closed = F.coalesce(F.lead("_day").over(in_stay), F.col("_gone"))
    midnights = F.array(*[F.lit(d.isoformat()).cast("timestamp_ntz") for d in days])
    ended = F.get(midnights, closed)
    versions = opened.select(
        *columns, row_hash(opened, list(columns)).alias(controls.hash_key), ended.alias(controls.valid_to),
        F.col(date_col).cast("timestamp_ntz").alias(controls.valid_from))
    versions = versions.withColumn(controls.active, F.when(F.col(controls.valid_to).isNull(), "Y").otherwise("N"))
    return versions, grouped.filter("_rejected").select(date_col, *keys)


def number_versions(versions: DataFrame, keys: Sequence[str], start_after: int = 0,
                    controls: ControlColumns = ControlColumns()) -> DataFrame:
    """``versions`` with surrogate keys after ``start_after``, by opening time and key, NULL first."""
    return assign_dense_keys(versions, [controls.valid_from, *keys], start_after, controls.surrogate_key)


def keep_surrogate_keys(versions: DataFrame, known: DataFrame, keys: Sequence[str],
                        controls: ControlColumns = ControlColumns()) -> DataFrame:
    """Versions computed anew, with the surrogate keys that ``known`` ones have in use.

    A version takes the key of the known version that opened within its validity. The others are numbered after the largest
    known key.
    """
    used = known.select(*[F.col(f"`{k}`").alias(f"_k_{k}") for k in keys], F.col(controls.valid_from).alias("_opened"),
                        controls.surrogate_key)
    within = ((F.col(controls.valid_from) <= F.col("_opened"))
              & (F.col(controls.valid_to).isNull() | (F.col("_opened") < F.col(controls.valid_to))))
    same = all_equal([(F.col(f"`{k}`"), F.col(f"_k_{k}")) for k in keys])
    matched = versions.join(used, same & within, "left").select(*versions.columns, controls.surrogate_key).checkpoint()
    new = matched.filter(F.col(controls.surrogate_key).isNull()).drop(controls.surrogate_key)
    return (matched.filter(F.col(controls.surrogate_key).isNotNull())
            .unionByName(number_versions(new, keys, max_key(known, controls.surrogate_key), controls)))
