"""Type 6: Type 2 versions that also carry current and previous values.

For each tracked column ``c`` every version gets ``current_<c>``, the
value on the key's latest version (greatest start, then greatest
surrogate key), and ``previous_<c>``, the value on the version just
before it, NULL on the first. One window per key, ordered by start and
surrogate key, computes both; a dimension holds only a few versions per
key, so the window groups stay small. A load refreshes the keys that it touched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadwright.context import ControlColumns
from loadwright.operators.batch import all_equal
from loadwright.operators.scd2 import ACTION, HISTORY, KEPT


def derived_columns(tracked: Sequence[str]) -> list[str]:
    return [f"{p}_{c}" for c in tracked for p in ("current", "previous")]


def with_derived_columns(versions: DataFrame, tracked: Sequence[str]) -> DataFrame:
    """``versions`` with those derived columns that it lacks, NULL for now."""
    types = {f.name: f.dataType for f in versions.schema.fields}
    return versions.withColumns({name: F.lit(None).cast(types[name.split("_", 1)[1]])
                                 for name in derived_columns(tracked) if name not in types})


def refresh_touched(tagged: DataFrame, keys: Sequence[str], tracked: Sequence[str],
                    controls: ControlColumns = ControlColumns()) -> DataFrame:
    """A load's next state with the derived columns computed again for the keys that it touched.

    ``tagged`` carries each row's ``_action``. Keys whose versions all stay as they were keep their
    derived values, so only touched keys meet in windows.
    """
    # key columns renamed: the touched keys are derived from the same rows
    touched = (tagged.filter(~F.col(ACTION).isin(HISTORY, KEPT)).select(*[F.col(f"`{k}`").alias(f"_t_{k}") for k in keys])
               .distinct().withColumn("_touched", F.lit(True)))
    same = all_equal([(F.col(f"`{k}`"), F.col(f"_t_{k}")) for k in keys])
    marked = tagged.join(touched, same, "left").select(*tagged.columns, "_touched")
    again = marked.filter("_touched").drop("_touched", *derived_columns(tracked))
    return (marked.filter("_touched is null").drop("_touched")
            .unionByName(with_current_and_previous(again, keys, tracked, controls)))


def with_current_and_previous(versions: DataFrame, keys: Sequence[str], tracked: Sequence[str],
                              controls: ControlColumns = ControlColumns()) -> DataFrame:
    order = [F.col(controls.valid_from).asc(), F.col(controls.surrogate_key).asc()]
    by_key = Window.partitionBy(*[F.col(f"`{k}`") for k in keys]).orderBy(*order)
    whole = by_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    adds = {}
    for c in tracked:
        adds[f"current_{c}"] = F.last(F.col(f"`{c}`")).over(whole)
        adds[f"previous_{c}"] = F.lag(F.col(f"`{c}`")).over(by_key)
    cols = list(versions.columns)
    for c in tracked:
        cols += [f"current_{c}", f"previous_{c}"]
    return versions.withColumns(adds).select(*cols)
