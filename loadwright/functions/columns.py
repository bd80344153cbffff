"""Scalar column helpers: time zones and region buckets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Nation-key ranges and their region labels, inclusive, first match wins.
# The ranges overlap at 7 and the last label is spelt as the loaders
# have always written it; both are visible output and kept.
REGION_RANGES: tuple[tuple[int, int, str], ...] = (
    (0, 7, "NORTH AMERICA"),
    (8, 13, "SOUTH AMERICA"),
    (14, 18, "ASIA"),
    (19, 21, "EUROPE"),
    (22, 25, "ASIA PACFIC"),
)
UNKNOWN_REGION = "UNKNOWN"


def region_of(c: Column | str, ranges: Sequence[tuple[int, int, str]] = REGION_RANGES,
              default: str = UNKNOWN_REGION) -> Column:
    """Bucket a nation key into a region label; NULL and out-of-range give ``default``."""
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for lo, hi, label in ranges:
        cond = c.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def to_zone(c: Column | str, zone: str, source_zone: str = "UTC") -> Column:
    """Wall-clock time in ``zone`` of a plain timestamp recorded in ``source_zone``.

    Daylight-saving changes are honoured; the result is a plain
    (zone-less) timestamp and NULL stays NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.convert_timezone(F.lit(source_zone), F.lit(zone), c.cast("timestamp_ntz"))
