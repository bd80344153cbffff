"""Remove passages of 50 words and more that an earlier document holds, too.

Every window of 50 words has an anchor: the smallest hash among the shorter word sequences in it. Equal
windows have equal anchors, and neighbouring windows mostly share theirs, so a document falls into
runs of windows with one anchor. Only runs are compared at first. A run that an earlier document holds
in full goes as a whole. Where documents share an anchor but not the run, at the edges of a common
passage, the windows themselves are compared. Copies thus cost one row per run, and each comparison is a
minimum per key, which Spark combines before the shuffle, however many documents share a passage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.llm.arrow_text import bounded, mixed, split_words, window_hashes, word_hashes
from loadwright.llm.sizes import BROADCAST_BYTES
from loadwright.plans.loads import stage_query

WINDOW, ANCHOR = 50, 20
_RUN = "doc_id long, text_hash long, anchor long, run long, start int, n int"


def _windows(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Of every full window: its text, its first word's place in it, its hash and its anchor."""
    words, starts = split_words(texts)
    hashes = word_hashes(words)
    counts = np.maximum(np.diff(starts) - WINDOW + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = starts[text] + place
    least, size = mixed(window_hashes(hashes, ANCHOR), 7), 1
    while size < WINDOW - ANCHOR + 1:  # the minimum over ever more places, up to those in a window
        step = min(size, WINDOW - ANCHOR + 1 - size)
        least[:max(len(least) - step, 0)] = np.minimum(least[:max(len(least) - step, 0)], least[step:])
        size += step
    return text, place, window_hashes(hashes, WINDOW)[at], least[at]


def _runs(docs: DataFrame) -> DataFrame:
    """The runs of windows of each document: anchor, hash of all its windows, first window, windows."""
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            text, place, window, anchor = _windows(batch.column("text"))
            if not len(text):
                continue
            first = np.flatnonzero(np.concatenate([[True], (np.diff(text) != 0) | (np.diff(anchor) != 0)]))
            n = np.diff(np.append(first, len(text)))
            within = (np.arange(len(text)) - np.repeat(first, n)).astype(np.uint64)
            run = np.add.reduceat(mixed(window + within * np.uint64(0x9E3779B97F4A7C15), 8), first)
            rows = pa.array(text[first])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(rows), batch.column("text_hash").take(rows), pa.array(anchor[first].view(np.int64)),
                 pa.array(run.view(np.int64)), pa.array(place[first].astype(np.int32)), pa.array(n.astype(np.int32))],
                names=["doc_id", "text_hash", "anchor", "run", "start", "n"])
    return docs.mapInArrow(find, _RUN)


def _by_document(spans: DataFrame) -> DataFrame:
    """spans (doc_id, text_hash, start, n) as a list per document."""
    return (spans.select("doc_id", "text_hash", F.struct("start", "n").alias("span"))
            .groupBy("doc_id", "text_hash").agg(F.collect_list("span").alias("spans")))


def _covered(spans: pa.Array, sizes: np.ndarray, extra: int) -> np.ndarray:
    """For all places of all rows (`sizes` each), whether one of the row's spans, `extra` longer, covers it."""
    before = np.concatenate([[0], np.cumsum(sizes)])
    row = pc.list_parent_indices(spans).to_numpy()
    flat = spans.flatten()
    start = before[row] + flat.field("start").to_numpy()
    change = np.zeros(before[-1] + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + flat.field("n").to_numpy() + extra, -1)
    return np.cumsum(change[:-1]) > 0


def _repeated_windows(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Those windows in the given spans that start in a document with a smaller doc_id, too."""
    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            text, place, window, _ = _windows(batch.column("text"))
            held = _covered(batch.column("spans"), np.bincount(text, minlength=batch.num_rows), 0)
            rows = pa.array(text[held])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(rows), batch.column("text_hash").take(rows),
                 pa.array(window[held].view(np.int64)), pa.array(place[held].astype(np.int32))],
                names=["doc_id", "text_hash", "window", "start"])
    edges = _by_document(spans)
    edges = F.broadcast(edges) if spans.count() * 24 <= BROADCAST_BYTES else edges
    windows = stage_query(docs.join(edges, ["doc_id", "text_hash"]).select("doc_id", "text_hash", "text", "spans")
                          .mapInArrow(hashed, "doc_id long, text_hash long, window long, start int"), "windows")
    first = (windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
             .filter("first < last").select("window", "first"))
    return windows.join(first, "window").filter("first < doc_id").select("doc_id", "text_hash", "start", F.lit(1).alias("n"))


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text for each row of docs: doc_id, text.

    Words are what stands between ASCII white space, unchanged. A word goes if a window of 50 words
    over it also starts in a document with a smaller doc_id; what is kept is joined by single
    spaces. Documents under 50 words, and rows without a doc_id, keep everything; a NULL text has no
    words. Rows that share a doc_id are never earlier than each other. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    known = docs.filter("doc_id is not null")
    runs = stage_query(_runs(known), "runs")
    firsts = runs.groupBy("anchor", "run").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    shared = (firsts.groupBy("anchor").agg(F.min("first").alias("anchor_first"), F.max("last").alias("anchor_last"),
                                           F.count("*").alias("n_runs"))
              .filter("anchor_first < anchor_last").drop("anchor_last"))
    judged = stage_query(runs.join(firsts.join(shared, "anchor").drop("last"), ["anchor", "run"])
                         .select("doc_id", "text_hash", "start", "n", "first", "n_runs"), "judged-runs")
    whole = judged.filter("first < doc_id").select("doc_id", "text_hash", "start", "n")
    # the first document with a run stands for all that hold it
    edges = judged.filter("first = doc_id and n_runs > 1").select("doc_id", "text_hash", "start", "n")
    repeated = whole.unionByName(_repeated_windows(known, edges))

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            words, starts = split_words(batch.column("text"))
            kept = ~_covered(batch.column("spans"), np.diff(starts), WINDOW - 1)
            ends = np.concatenate([[0], np.cumsum(kept)])[starts]
            lists = pa.ListArray.from_arrays(ends.astype(np.int32), words.filter(pa.array(kept)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(starts)), pa.array(np.diff(starts) - np.diff(ends)), pc.binary_join(lists, " ")],
                names=["doc_id", "n_words", "n_removed", "kept_text"])

    return (docs.join(_by_document(repeated), ["doc_id", "text_hash"], "left").select("doc_id", "text", "spans")
            .mapInArrow(keep, "doc_id long, n_words long, n_removed long, kept_text string"))
