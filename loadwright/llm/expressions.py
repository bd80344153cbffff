"""Column expressions shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is computed once, not again wherever a lambda function refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def halving_steps(values: Column) -> Column:
    """Powers of two from the size of `values` down to 1, for `in_sorted`; none for an empty array."""
    largest = F.floor(F.log2(F.size(values))).cast("int")
    return F.when(F.size(values) > 0, F.transform(F.sequence(largest, F.lit(0)), lambda k: F.pow(F.lit(2), k).cast("int"))).otherwise(F.array().cast("array<int>"))


def in_sorted(values: Column, steps: Column, value: Column) -> Column:
    """Whether the sorted array `values` holds `value`, by binary search in its `halving_steps`."""
    up_to = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(values, at + step - 1) <= value, at + step).otherwise(at))
    return with_value(up_to, lambda at: F.coalesce(F.get(values, at - 1) == value, F.lit(False)))
