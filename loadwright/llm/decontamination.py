"""Find benchmark passages in training documents, a few changed words notwithstanding.

Spaced seeds: two blocks of words with a gap between them, hashed together. A passage that may differ
in k words is cut into k + 2 blocks, so two of them are unchanged wherever the changes are, and a seed
for each distance between two blocks finds them. Seeds start at every word of documents and benchmark
items, which meet in a join on the hash. Around each hit, a piece of the item is then laid over the
document word by word, and the item counts as leaked if enough words agree.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.llm.expressions import with_value
from loadwright.llm.sizes import BROADCAST_BYTES, broadcast_if_small

MIN_WORDS = 8
PIECE = 32  # item words whose hits are checked together
PART = 32_768  # document words whose hits are checked together


def words_of(text: Column) -> Column:
    """Lower-cased runs of letters and digits; none for NULL or empty text."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def seed_shape(n_words: int, similarity: float, window: int) -> tuple[int, int]:
    """Words in a block, and the number of distances between two blocks, for items of `n_words`."""
    length = min(n_words, window)
    changed = length - math.ceil(similarity * length)
    return length // (changed + 2), changed + 1


def _seeds(texts: DataFrame, block: int, distances: int) -> DataFrame:
    """`texts` with `at` and `seed` for each seed of their `words`, which are dropped."""
    last = F.size("words") - 2 * block
    starts = texts.withColumn("at", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))))
    pairs = starts.withColumn("apart", F.explode(F.array(*(F.lit(block * (i + 1)) for i in range(distances)))))
    pairs = pairs.filter(F.col("at") + F.col("apart") + block <= F.size("words"))
    both = [F.get("words", start + i) for start in (F.col("at"), F.col("at") + F.col("apart")) for i in range(block)]
    return pairs.withColumn("seed", F.xxhash64("apart", *both)).drop("words", "apart")


def _pieces(items: DataFrame, window: int) -> DataFrame:
    """item_id, window_words, piece, piece_words: every PIECE words of each item, and `window` more on both sides.

    Each window of the item that holds a seed starting in the piece is in it as a whole. Places beyond the item's ends are NULL.
    """
    def around(piece: Column) -> Column:
        return F.transform(F.sequence(piece * PIECE - window, piece * PIECE + PIECE + window - 1), lambda i: F.get("item_words", i))
    pieces = F.transform(F.sequence(F.lit(0), F.floor((F.size("item_words") - 1) / PIECE).cast("int")), around)
    return items.select("item_id", F.least(F.size("item_words"), F.lit(window)).alias("window_words"),
                        F.posexplode(pieces).alias("piece", "piece_words"))


def _matched(doc_words: Column, piece_words: Column, start: Column, window: int) -> Column:
    """Most equal words in any `window` consecutive words of a piece laid over the document from `start` on."""
    equal = F.transform(piece_words, lambda w, i: F.when(F.get(doc_words, start + i) == w, 1).otherwise(0))
    # running sums, so that a window's count is a difference of two of them
    sums = F.aggregate(equal, F.array(F.lit(0)),
                       lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)))
    return with_value(sums, lambda sums: F.array_max(F.transform(
        sums, lambda s, i: s - F.get(sums, F.greatest(i - F.lit(window), F.lit(0))))))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8,
                    window: int = 20) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    docs: doc_id, text; benchmark: item_id, text; other columns are ignored. An item is leaked if,
    in some `window` consecutive words of it (the whole item, if shorter), a share of at least
    `similarity` equals the document's words at the same places. Items under eight words are too
    short to tell from chance and match nothing; so do NULL and empty texts. Repeated rows count
    once. Rows with a NULL doc_id are compared like any other.

    Returns doc_id, item_id, matched_words (in the best window), window_words, text_hash (xxhash64
    of the text, which tells rows with a repeated doc_id apart).
    """
    items = benchmark.select("item_id", words_of(F.col("text")).alias("item_words")).distinct()
    n_words = F.least(F.size("item_words"), F.lit(window))
    items = items.filter(F.size("item_words") >= MIN_WORDS)
    lengths = [row["n"] for row in items.select(n_words.alias("n")).distinct().collect()] or [MIN_WORDS]
    shapes = {n: seed_shape(n, similarity, window) for n in lengths}
    # through an array of one, so that no filter moves below the split and splits the texts again
    key = [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]
    doc_words = docs.select(*key, F.explode(F.array(words_of(F.col("text")))).alias("words"))
    found = []
    for block in sorted({block for block, _ in shapes.values()}):
        fitting = {n: distances for n, (size, distances) in shapes.items() if size == block}
        seeded = items.filter(n_words.isin(*fitting)).select("item_id", F.col("item_words").alias("words"))
        places = _seeds(seeded, block, max(fitting.values())).withColumnRenamed("at", "item_at")
        found.append(_seeds(doc_words, block, max(fitting.values())).join(broadcast_if_small(places, 64), "seed")
                     .select("doc_id", "text_hash", "item_id", (F.col("at") - F.col("item_at")).alias("shift"),
                             F.floor(F.col("item_at") / PIECE).cast("int").alias("piece"), F.floor(F.col("at") / PART).alias("part")))
    hits = reduce(DataFrame.unionByName, found).distinct()
    # hits are few next to the documents: kept once, then laid over the texts of their documents only
    hits = (hits.join(_pieces(items, window), ["item_id", "piece"])
            .groupBy("doc_id", "text_hash", "part")
            .agg(F.collect_list(F.struct("item_id", "window_words", "piece_words",
                                         (F.col("shift") + F.col("piece") * PIECE - window).alias("start"))).alias("hits"))
            .checkpoint())
    n_hits = hits.agg(F.sum(F.size("hits"))).first()[0] or 0
    texts = docs.select(*key, "text").alias("d")
    h = (F.broadcast(hits) if n_hits * 2048 <= BROADCAST_BYTES else hits).alias("h")
    laid = (texts.join(h, F.col("d.doc_id").eqNullSafe(F.col("h.doc_id"))
                       & (F.col("d.text_hash") == F.col("h.text_hash")))
            .select("d.doc_id", "d.text_hash", words_of(F.col("d.text")).alias("words"), "h.hits")
            .select("doc_id", "text_hash", F.explode(with_value(F.col("words"), lambda words: F.transform(
                "hits", lambda hit: F.struct(
                    hit["item_id"].alias("item_id"),
                    hit["window_words"].alias("window_words"),
                    _matched(words, hit["piece_words"], hit["start"], window).alias("matched_words"))))).alias("hit")))
    return (laid.select("doc_id", "text_hash", "hit.*")
            .filter(F.col("matched_words") >= F.lit(similarity) * F.col("window_words"))
            .groupBy("doc_id", "item_id", "text_hash")
            .agg(F.max("matched_words").alias("matched_words"), F.max("window_words").alias("window_words"))
            .select("doc_id", "item_id", "matched_words", "window_words", "text_hash"))
