"""Group documents that are copies of each other but for small edits.

Order MinHash: a text is a sequence of shingles (five words, labelled with how often they occurred
before). Each sketch takes the shingles with the two smallest hashes and keeps their order in
the text, so that texts agree on it if they are close in edits, not only in vocabulary. Texts that agree
on both sketches of a band are candidates, and an alignment of their shingles in a band around the
diagonal decides. Links join into classes.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwright.llm.arrow_text import bounded, mixed, small_batches, split_words, window_hashes, word_hashes
from loadwright.llm.components import connected_components
from loadwright.llm.sizes import broadcast_if_small, settled

WORDS = 5
SIMILARITY = 0.8
BANDS, PER_BAND = 10, 2
FIRST_CENTRES, MORE_CENTRES = 32, 16
SIZE_STEP = 1.02
_TEXT = ["text_a", "text_b"]


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Labelled shingle hashes of all texts, and where each text's start (one more entry than texts).

    A text of fewer than five words is one shingle; one without words has none.
    """
    words, starts = split_words(texts)
    hashes = word_hashes(pc.utf8_lower(words))
    sizes = np.diff(starts)
    counts = np.where(sizes == 0, 0, np.maximum(sizes - WORDS + 1, 1))
    text = np.repeat(np.arange(len(sizes)), counts)
    at = np.concatenate([[0], np.cumsum(counts)])
    place = starts[text] + np.arange(at[-1]) - at[text]
    found = window_hashes(hashes, WORDS)[place]
    for i in np.flatnonzero((sizes > 0) & (sizes < WORDS)):
        found[at[i]] = window_hashes(hashes[starts[i]:starts[i + 1]], int(sizes[i]))[0]
    # label repeats within a text by their number
    key = mixed(found ^ mixed(text.astype(np.uint64), 3), 4)
    order = np.argsort(key, kind="stable")
    new = np.concatenate([[True], np.diff(key[order]) != 0])[:len(order)]
    number = np.arange(len(order)) - np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    repeated = order[number > 0]
    found[repeated] = mixed(found[repeated], 5) + number[number > 0].astype(np.uint64)
    return found, at


def sketches(found: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A value for each text (with shingles) and band."""
    starts, sizes = at[:-1], np.diff(at)
    out = np.zeros((len(sizes), BANDS), np.uint64)
    for k in range(BANDS * PER_BAND):
        values = mixed(found, 100 + k)
        first = np.minimum.reduceat(values, starts)
        first_at = np.flatnonzero(values == np.repeat(first, sizes))
        first_at = first_at[np.searchsorted(first_at, starts)]
        values[first_at] = np.iinfo(np.uint64).max
        second = np.minimum.reduceat(values, starts)
        second_at = np.flatnonzero(values == np.repeat(second, sizes))
        second_at = second_at[np.searchsorted(second_at, starts)]
        ordered = np.where(first_at < second_at, mixed(first, 6) + second, mixed(second, 6) + first)
        out[:, k // PER_BAND] = mixed(out[:, k // PER_BAND] + ordered, k)
    return out


def aligned_share(a: np.ndarray, b: np.ndarray, similarity: float = SIMILARITY) -> float:
    """Shingles that a and b have in common in the same order, as a share of all their shingles.

    Pairs whose places differ by more than two texts of the wanted similarity can differ are not aligned.
    """
    band = (len(a) + len(b)) * (1 - similarity) + 1
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(in_a - in_b) <= band
    order = np.argsort(in_a[near])
    places = in_b[near][order]
    common = len(places)
    if common and (np.diff(places) < 0).any():
        ends: list[int] = []  # smallest last place of an increasing run, by its length
        for place in places.tolist():
            at = bisect_left(ends, place)
            ends[at:at + 1] = [place]
        common = len(ends)
    return common / max(len(a) + len(b) - common, 1)


def _sketched(docs: DataFrame) -> DataFrame:
    """doc_id, the text's hash and its bands; rows whose text has no words are left out."""
    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            found, at = shingles(batch.column("text"))
            there = np.diff(at) > 0
            if there.any():
                bands = sketches(found, np.append(at[:-1][there], at[-1]))
                held = batch.filter(pa.array(there))
                offsets = np.arange(0, bands.size + 1, BANDS, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [held.column(c) for c in ("doc_id", *_TEXT)] + [pa.ListArray.from_arrays(offsets, pa.array(bands.ravel().view(np.int64)))],
                    names=["doc_id", *_TEXT, "bands"])
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64(F.lit(1), "text").alias("text_a"),
                       F.xxhash64(F.lit(2), "text").alias("text_b"), "text").filter("doc_id is not null")
    return docs.mapInArrow(sketch, "doc_id long, text_a long, text_b long, bands array<long>")


def _listed(docs: DataFrame, some: DataFrame) -> DataFrame:
    """doc_id, text_a, the text's shingles and their `size`, and a `number` of its own for each text in some."""
    def list_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            found, at = shingles(batch.column("text"))
            lists = pa.ListArray.from_arrays(at.astype(np.int32), pa.array(found.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_a"), pa.array(np.diff(at).astype(np.int32)), lists],
                                             names=["doc_id", "text_a", "size", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64(F.lit(1), "text").alias("hash"), "text")
    held = texts.join(broadcast_if_small(some, 48), (F.col("id") == F.col("doc_id")) & (F.col("hash") == F.col("text_a")))
    with small_batches(docs.sparkSession):
        return (held.select("doc_id", "text_a", "text").mapInArrow(list_shingles, "doc_id long, text_a long, size int, shingles array<long>")
                .dropDuplicates(["doc_id", "text_a"]).withColumn("number", F.monotonically_increasing_id()).checkpoint())


def _verified(pairs: DataFrame, listed: DataFrame, similarity: float) -> DataFrame:
    """The pairs (doc, centre) of doc_ids whose texts are similar enough."""
    texts = listed.select(F.col("doc_id").alias("doc"), F.col("text_a").alias("doc_hash"), F.col("shingles").alias("a"))
    centres = listed.select(F.col("doc_id").alias("centre"), F.col("text_a").alias("centre_hash"), F.col("shingles").alias("b"))
    both = pairs.join(texts, ["doc", "doc_hash"]).join(centres, ["centre", "centre_hash"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = [aligned_share(a.values.to_numpy(), b.values.to_numpy(), similarity) >= similarity
                     for a, b in zip(batch.column("a"), batch.column("b"))]
            yield batch.select(["doc", "centre"]).filter(pa.array(close, pa.bool_()))

    with small_batches(listed.sparkSession):
        return settled(both.select("doc", "centre", "a", "b").mapInArrow(compare, "doc long, centre long"))


def _in_buckets(texts: DataFrame) -> DataFrame:
    """doc_id, text_a, `key` and `rarity` for each band that texts share: the smaller, the more texts share their bands."""
    bands = texts.select("doc_id", "text_a", F.posexplode("bands").alias("band", "value"))
    members = bands.select("doc_id", "text_a", F.xxhash64("band", "value").alias("key"))
    shared = members.withColumn("n", F.count("*").over(Window.partitionBy("key"))).filter("n > 1")
    return shared.withColumn("rarity", -F.sum("n").over(Window.partitionBy("doc_id"))).drop("n")


def _several_classes(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Members of buckets that hold several classes, with their `label` and `main`, that of the largest class there."""
    bucket = Window.partitionBy("key")
    labelled = members.join(labels, F.col("doc_id") == F.col("id"), "left").select(
        *members.columns, F.coalesce("component", "doc_id").alias("label"))
    mixed_up = labelled.withColumns({"least": F.min("label").over(bucket), "most": F.max("label").over(bucket)}).filter("least < most")
    counted = mixed_up.withColumn("n", F.count("*").over(Window.partitionBy("key", "label")))
    return settled(counted.withColumn("main", F.max(F.struct("n", "label")).over(bucket)["label"]).drop("least", "most", "n"))


def _rare_shingle_buckets(listed: DataFrame, some: DataFrame, similarity: float) -> DataFrame:
    """The texts in some, which has their rarity, in a bucket for each of their rarest shingles.

    Similar texts share most of their shingles. So whatever the order of shingles, two texts can only be similar if they
    share one of the first few of each, about a fifth. With the rarest first, texts that have
    only a common passage in common don't meet, and a text with many shingles of its own is in no bucket at all.
    `size` counts a text's shingles, and `before` those rarer than the bucket's.
    """
    held = listed.join(some, ["doc_id", "text_a"])
    rows = held.select("number", "size", F.explode("shingles").alias("key"))
    of_text = Window.partitionBy("number")
    ranked = rows.withColumn("n", F.count("*").over(Window.partitionBy("key"))).filter("n > 1").withColumns({
        "shared": F.count("*").over(of_text), "place": F.row_number().over(of_text.orderBy("n", "key"))})
    # shingles that no other text holds come first, and fill no bucket
    before = F.col("size") - F.col("shared") + F.col("place") - 1
    first = F.col("size") - F.ceil(F.col("size") * similarity - 1e-9) + 1
    dealt = ranked.withColumn("before", before).filter(F.col("before") < first).select("number", "before", "key")
    return dealt.join(held.drop("shingles"), "number").select("doc_id", "text_a", "rarity", "size", "before", "key")


def similar_links(docs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links (doc, centre) among distinct texts: doc_id, text_a, bands.

    Any two texts that share a band are compared, unless other links join them already or their shingles
    rule it out. First, each text of a bucket is compared with one centre, the text whose bands are the most common. Edits change
    bands, so among edited copies that is the original, or what comes closest to it, and most buckets are
    one class then. The texts of all others are dealt anew by their rarest shingles. There, texts outside the largest class of
    a bucket are compared with all texts of other classes: a few at first, as their links may spare the rest, and many
    more in each pass.
    """
    member = F.struct("rarity", "doc_id", "text_a")
    buckets = settled(_in_buckets(texts))
    listed = _listed(docs, buckets.select("doc_id", "text_a").distinct())
    met = buckets.select(member.alias("text"), F.min(member).over(Window.partitionBy("key")).alias("centre"))
    compared = settled(_pairs(met.filter("text.doc_id != centre.doc_id")))
    links = _verified(compared, listed, similarity)
    labels = _labels(links)
    left = _several_classes(buckets, labels)
    if left.isEmpty():
        return links
    left = _several_classes(_rare_shingle_buckets(listed, left.select("doc_id", "text_a", "rarity").distinct(), similarity), labels)
    member = F.struct("rarity", "doc_id", "text_a", "size", "before")
    n_centres = FIRST_CENTRES
    while not left.isEmpty():
        order = Window.partitionBy("key").orderBy("rarity", "doc_id", "text_a")
        others = settled(left.filter("label != main").withColumn("place", F.row_number().over(order)))
        centres = others.filter(F.col("place") <= n_centres).select("key", member.alias("centre"), F.col("label").alias("centre_label"))
        # if this bucket's shingle is the rarest that two texts have in common, they have none of the rarer ones in
        # common; and if it isn't, they meet in the bucket of the one that is
        most = F.least(F.col("size") - F.col("before"), F.col("centre.size") - F.col("centre.before"))
        possible = most >= similarity * (F.col("size") + F.col("centre.size") - most) - 1e-9
        # so only texts of certain sizes can match a centre
        n = F.col("centre.size")
        largest = (1 + 1 / similarity) * (n - F.col("centre.before")) - n + 1e-6
        reach = F.when(largest >= similarity * n, F.sequence(_size_class(similarity * n - 1e-6), _size_class(largest)))
        centres = centres.withColumn("size_class", F.explode(reach))
        met = left.join(centres, (left["key"] == centres["key"]) & (_size_class(F.col("size")) == F.col("size_class"))
                        & (F.col("label") != F.col("centre_label")) & possible)
        # the same way round in all buckets, so that no pair is compared twice
        met = met.select(member.alias("text"), "centre").select(F.greatest("text", "centre").alias("text"), F.least("text", "centre").alias("centre"))
        pairs = settled(_pairs(met).join(compared, ["doc", "doc_hash", "centre", "centre_hash"], "left_anti"))
        links = links.unionByName(_verified(pairs, listed, similarity))
        more = others.filter(F.col("place") > n_centres).drop("label", "main", "place")
        if more.isEmpty():
            break
        compared = compared.unionByName(pairs)
        left = _several_classes(left.filter("label = main").drop("label", "main").unionByName(more), _labels(links))
        n_centres *= MORE_CENTRES
    return links


def _labels(links: DataFrame) -> DataFrame:
    return connected_components(links.select(F.col("doc").alias("a"), F.col("centre").alias("b")))


def _size_class(size: Column) -> Column:
    return F.floor(F.log(F.greatest(size, F.lit(0.5))) / math.log(SIZE_STEP)).cast("int")


def _pairs(met: DataFrame) -> DataFrame:
    return met.select(F.col("text.doc_id").alias("doc"), F.col("text.text_a").alias("doc_hash"),
                      F.col("centre.doc_id").alias("centre"), F.col("centre.text_a").alias("centre_hash")).distinct()


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id and class_id, the smallest doc_id of the class, for each row of docs: doc_id, text.

    Other columns are ignored. Equal texts are in one class. A NULL text, and one without words, is a
    class of its own; a row without a doc_id has no class. Rows that share a doc_id link their classes.
    """
    with small_batches(docs.sparkSession):
        known = _sketched(docs).checkpoint()
    texts = known.groupBy(*_TEXT).agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"), F.first("bands").alias("bands")).checkpoint()
    links = similar_links(docs, texts.select("doc_id", "text_a", "bands"), similarity)
    classes = _labels(links)
    moved = (texts.select(*_TEXT, F.col("doc_id").alias("first"), "last").join(classes, F.col("first") == F.col("id"), "left")
             .filter("component is not null or last > first").select(*_TEXT, F.coalesce("component", "first").alias("component")).checkpoint())
    found = (known.select("doc_id", *_TEXT).join(broadcast_if_small(moved, 64), _TEXT)
             .groupBy("doc_id").agg(F.min("component").alias("class_id")).checkpoint())
    ids = docs.select("doc_id")
    return ids.join(broadcast_if_small(found, 48), "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
