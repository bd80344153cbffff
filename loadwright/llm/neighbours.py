"""Approximate nearest neighbours by inner product, over shifted space-filling curves.

Vectors are projected at random to a few dimensions, shifted, and ordered along a Hilbert curve, several
times with other projections and shifts. Spark range-partitions each ordering by the curve's key. Each
query is compared exactly with the vectors in the window around its place, and the best of all
orderings are merged. Two near vectors that one curve separates are close on another.

The larger the table, the smaller the share of it in a window, so the number of curves grows with the
row count to the power 2/3. On random directions, the hardest case, that holds recall at about 0.96.
So that length counts as it does in the inner product, a shorter vector gets one more component, which
brings it to the common length; a query has none there, and so lies closer to long vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CURVES, DIMENSIONS, BITS = 12, 6, 10
WINDOW = 2000
FULL_ROWS = 50_000  # up to here CURVES are enough
NEIGHBOURS = 20
_COPY = ["copy_a", "copy_b"]
_FOUND = "query_id long, vec_id long, score double"


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place along the Hilbert curve of each row of cell numbers below 2**bits.

    The cells' bits are turned into those of the curve from the coarsest level down: each level's
    quadrant decides how the finer ones are mirrored or swapped.
    """
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            swap = np.where(x[i] & bit, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(x[i] & bit, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for row in x:
            key = (key << 1) | ((row >> level) & 1)
    return key


def _usable(vector: Column) -> Column:
    """Not NULL, not all zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def curves_for(n_rows: int) -> int:
    """Curves for `n_rows` places on each, of vectors and queries."""
    return max(CURVES, math.ceil(CURVES * (n_rows / FULL_ROWS) ** (2 / 3)))


def _keyed(vectors: DataFrame, n_dimensions: int, n_curves: int, common_length: float) -> DataFrame:
    """Each vector once per curve, with its key there, and each query once more, at its own place."""
    rng = np.random.default_rng(7)
    projections = rng.normal(size=(n_curves, n_dimensions + 1, DIMENSIONS))
    shifts = rng.uniform(0, 0.5, size=(n_curves, DIMENSIONS))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            matrix, queries = _matrix(batch.column("vector")), batch.column("is_query")
            length = np.linalg.norm(matrix, axis=1, keepdims=True)
            share = np.minimum(length / common_length, 1)
            held = np.hstack([matrix / length * share, np.sqrt(1 - share**2)])
            asked = np.hstack([matrix / length, np.zeros_like(length)])[queries.to_numpy(zero_copy_only=False)]
            unit = np.vstack([held, asked])
            rows = pa.Table.from_batches([batch, batch.filter(queries)]).combine_chunks()
            is_query = pa.array(np.arange(len(unit)) >= len(held))
            for curve in range(n_curves):
                # a unit vector's projections have a standard deviation of one on a random axis
                spread = np.clip(unit @ projections[curve] / 8 + 0.5, 0, 1) / 2 + shifts[curve]
                keys = hilbert_keys(np.minimum(spread * 2**BITS, 2**BITS - 1).astype(np.int64))
                yield from pa.table({"curve": pa.array(np.full(len(keys), curve, np.int32)), "key": pa.array(keys), "vec_id": rows["vec_id"],
                                     "is_query": is_query, "vector": rows["vector"]}).to_batches()

    return vectors.mapInArrow(place, "curve int, key long, vec_id long, is_query boolean, vector array<double>")


def best(query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best of each query: largest score, ties to the smaller vec_id, each vec_id once."""
    order = np.lexsort((vec_ids, -scores, query_ids))
    q, v = query_ids[order], vec_ids[order]
    order = order[np.concatenate([[True], (np.diff(q) != 0) | (np.diff(v) != 0)])[:len(order)]]
    q = query_ids[order]
    first = np.searchsorted(q, q)
    return order[np.arange(len(q)) - first < k]


def nearest(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """query_id, rank, vec_id and score of the `k` nearest vectors found for each query.

    vectors: vec_id, embedding; other columns are ignored. `is_query` is a condition on them. Nearness
    is the inner product in double precision; ties go to the smaller vec_id. A query is no neighbour of
    itself. Vectors that are NULL, all zero, or hold a NULL or non-finite component, and rows without a
    vec_id, take no part; nor do those of another length than most. Of rows that repeat a vec_id one counts.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.coalesce(is_query, F.lit(False)).alias("is_query"),
                          F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.filter(F.col("vec_id").isNotNull() & _usable(F.col("vector")))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    # a few vectors of extreme length don't set the common one
    most = (rows.groupBy(F.size("vector").alias("n"))
            .agg(F.count("*").alias("rows"), F.count_if("is_query").alias("queries"), F.percentile_approx(length, 0.99).alias("length"))
            .orderBy(F.desc("rows"), "n").first())
    n_dimensions, n_rows, common_length = (most["n"], most["rows"] + most["queries"], most["length"]) if most else (1, 0, 1.0)
    n_curves = curves_for(n_rows)
    rows = (rows.filter(F.size("vector") == n_dimensions).dropDuplicates(["vec_id"])
            .withColumns({"copy_a": F.xxhash64(F.lit(1), "vector"), "copy_b": F.xxhash64(F.lit(2), "vector")}).checkpoint())
    # equal vectors are searched once; of their ids, no result needs more than the k + 1 smallest
    members = _smallest_ids(rows.select(*_COPY, "vec_id"), k + 1)
    distinct = (rows.groupBy(*_COPY).agg(F.max("is_query").alias("is_query"), F.first("vector").alias("vector"))
                .join(members, _COPY).checkpoint())

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, curve = None, None
        for part in (p for batch in batches for p in _parts(batch)):
            last, curve = curve, part.column("curve")[0].as_py()
            yield from _in_window([before, part] if before is not None and last == curve else [part], k)
            before = part

    n_partitions = max(1, n_rows * n_curves // (8 * WINDOW))
    near = (_keyed(distinct.select(F.col("ids")[0].alias("vec_id"), "is_query", "vector"), n_dimensions, n_curves, common_length)
            .repartitionByRange(n_partitions, "curve", "key", "vec_id").sortWithinPartitions("curve", "key", "vec_id", "is_query")
            .select("curve", "vec_id", "is_query", "vector").mapInArrow(compare, _FOUND))
    own = distinct.filter("is_query").select(
        F.col("ids")[0].alias("query_id"), F.col("ids")[0].alias("vec_id"),
        F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x).alias("score"))
    found = near.unionByName(own).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    found = (found.join(distinct.select(F.col("ids")[0].alias("vec_id"), "ids"), "vec_id")
             .select("query_id", "score", F.explode("ids").alias("vec_id")))
    ranked = found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(
        F.struct((-F.col("score")).alias("order"), "vec_id", "score"))), 1, k + 1).alias("near"))
    asked = rows.filter("is_query").select(*_COPY, F.col("vec_id").alias("asked"))
    hits = (asked.join(distinct.select(*_COPY, F.col("ids")[0].alias("query_id")), _COPY).join(ranked, "query_id")
            .select("asked", F.slice(F.filter("near", lambda hit: hit["vec_id"] != F.col("asked")), 1, k).alias("near")))
    return hits.select(F.col("asked").alias("query_id"), F.posexplode("near").alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", "hit.score")


def _smallest_ids(copies: DataFrame, n: int) -> DataFrame:
    """copy_a, copy_b and ids, the `n` smallest vec_ids of each copy in ascending order.

    Each batch keeps its own `n` smallest first, so that a vector with countless copies stays small.
    """
    def least(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.sort_values("vec_id").groupby(_COPY, sort=False).head(n)
    few = copies.mapInPandas(least, copies.schema)
    return few.groupBy(*_COPY).agg(F.slice(F.array_sort(F.collect_list("vec_id")), 1, n).alias("ids"))


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of at most WINDOW rows of one curve."""
    ends = np.append(np.flatnonzero(np.diff(batch.column("curve").to_numpy())) + 1, batch.num_rows)
    start = 0
    for end in ends.tolist():
        for at in range(start, end, WINDOW):
            yield batch.slice(at, min(WINDOW, end - at))
        start = end


def _in_window(parts: list[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The best of each query among the rows of two neighbouring parts, of which the last is new."""
    table = pa.Table.from_batches(parts).combine_chunks()
    ids, is_query = table["vec_id"].to_numpy(), table["is_query"].to_numpy()
    asked, held = ids[is_query], ids[~is_query]
    if not len(asked) or not len(held):
        return
    matrix = _matrix(table["vector"].chunk(0) if table["vector"].num_chunks else table["vector"])
    scores = matrix[is_query] @ matrix[~is_query].T
    scores[asked[:, None] == held] = -np.inf
    # all that reach the k-th best score, so that ties are there to be ordered
    place = max(0, len(held) - k)
    least = np.partition(scores, place, axis=1)[:, place]
    q, v = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    keep = best(asked[q], held[v], scores[q, v], k)
    yield pa.RecordBatch.from_arrays([pa.array(asked[q][keep]), pa.array(held[v][keep]), pa.array(scores[q, v][keep])],
                                     names=["query_id", "vec_id", "score"])
