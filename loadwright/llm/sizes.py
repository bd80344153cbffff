"""Plans that follow the number of rows: broadcast joins and the number of tasks."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 24 * 1024 * 1024
ROWS_PER_TASK = 100_000


def broadcast_if_small(side: DataFrame, row_bytes: int, limit: int = BROADCAST_BYTES) -> DataFrame:
    """`side` marked for broadcasting if its rows, at `row_bytes` each, stay within `limit`.

    Beyond the limit the frame is returned as it is, and Spark joins by a shuffle. The result of
    the join is the same either way. `side` is counted, so pass one that is cheap to evaluate.
    """
    return F.broadcast(side) if side.count() * row_bytes <= limit else side


def settled(df: DataFrame) -> DataFrame:
    """`df` written to the checkpoint folder, to be read by as many tasks as its rows need.

    Steps that repeat over a small table would otherwise leave a file for each pair of
    partitions, time and again. A table with more rows than its partitions need tasks is read as it was written.
    """
    written = df.checkpoint()
    return written.coalesce(max(1, math.ceil(written.count() / ROWS_PER_TASK)))
