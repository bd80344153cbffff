"""Arrow helpers shared by the operators that work on text in Python tasks."""

from __future__ import annotations

import contextlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_BYTES = 2 * 1024 * 1024  # of text worked on at a time, which bounds the memory of a Python task


@contextlib.contextmanager
def small_batches(spark: SparkSession, limit: int = 4 * BATCH_BYTES) -> Iterator[None]:
    """Within the block, actions hand Python tasks at most about `limit` bytes at a time, where Spark's default is 64 MB."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(limit))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def bounded(batches: Iterable[pa.RecordBatch], column: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose `column` holds about `limit` bytes, or one row if longer."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        groups = (np.cumsum(sizes, dtype=np.int64) - 1) // limit
        for part in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(groups)) + 1):
            if len(part):
                yield batch.slice(part[0], len(part))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words between ASCII white space, unchanged, of all texts, and where each text's words start.

    The second array has one more entry than there are texts. A NULL text has no words.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, offsets = lists.values, lists.offsets.to_numpy()
    there = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(there.to_numpy(zero_copy_only=False), dtype=np.int64)])
    return words.filter(there), before[offsets]


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, equal in all tasks and runs."""
    coded = words.dictionary_encode()
    distinct = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    return distinct[coded.indices.to_numpy()] if len(distinct) else np.zeros(0, np.uint64)


def mixed(values: np.ndarray, seed: int) -> np.ndarray:
    """Another well-spread 64-bit hash of 64-bit values for each seed."""
    x = values ^ np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """For each place, the hash of the `length` words from there on; the last ones are cut short.

    Doubles the hashed length at each step, so its cost grows with the logarithm of `length`.
    """
    out = np.zeros(len(words), np.uint64)
    power, size, done = words.copy(), 1, 0
    while size <= length:
        if length & size:
            out = out * np.uint64(0x9E3779B97F4A7C15) + _shifted(power, done)
            out = mixed(out, size)
            done += size
        power = mixed(power * np.uint64(0xC2B2AE3D27D4EB4F) + _shifted(power, size), size + 1)
        size *= 2
    return out


def _shifted(values: np.ndarray, by: int) -> np.ndarray:
    out = np.zeros_like(values)
    out[: max(0, len(values) - by)] = values[by:]
    return out
