"""Drop lines that many documents share, with an index that documents can enter and leave.

The exact state is a table of references: one row per distinct long line (by a 128-bit hash of its
key) and document. How many documents hold a line, and which is the last, follows from it, so taking
a document out is exact too. Cuckoo filters, in shards by hash, hold the lines that are frequent just
now. They can forget a line again, which a Bloom filter can't, and they spare the exact join the
great majority of lines.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.llm.expressions import halving_steps, in_sorted, with_value
from loadwright.llm.sizes import BROADCAST_BYTES, broadcast_if_small

MIN_CHARS = 40
MIN_DOCS = 5
SHARDS = 64
BUCKETS, SLOTS = 4096, 4
TABLE_BYTES = BUCKETS * SLOTS * 2
_KEY = ["line_a", "line_b"]
_SPACE = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends and with ASCII letters in lower case."""
    ascii_only = F.octet_length(line) == F.char_length(line)  # where lower() does the same, and faster
    return F.trim(F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, _UPPER, _UPPER.lower())), F.lit(_SPACE))


def _hashes(key: Column) -> tuple[Column, Column]:
    return F.xxhash64(F.lit(1), key).alias("line_a"), F.xxhash64(F.lit(2), key).alias("line_b")


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


class CuckooTables:
    """A cuckoo filter that starts another table when one is full.

    A 16-bit fingerprint lies in one of two buckets; either follows from the other and the
    fingerprint, so entries can move, and can be taken out, without their keys.
    """

    def __init__(self, data: bytes = b""):
        self.tables = np.frombuffer(data, np.uint16).reshape(-1, BUCKETS, SLOTS).copy()

    @staticmethod
    def places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = keys.astype(np.int64).view(np.uint64)
        prints = (keys >> np.uint64(48)).astype(np.int64) % 65535 + 1
        first = (keys % np.uint64(BUCKETS)).astype(np.int64)
        return prints, first, first ^ (prints * 0x5BD1 % BUCKETS)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        prints, first, second = self.places(keys)
        found = np.zeros(len(keys), bool)
        for table in self.tables:
            found |= (table[first] == prints[:, None]).any(1) | (table[second] == prints[:, None]).any(1)
        return found

    def insert(self, keys: np.ndarray) -> None:
        for mark, first, second in zip(*(x.tolist() for x in self.places(keys))):
            if not (len(self.tables) and self._put(self.tables[-1], mark, first, second)):
                self.tables = np.concatenate([self.tables, np.zeros((1, BUCKETS, SLOTS), np.uint16)])
                self._put(self.tables[-1], mark, first, second)

    @staticmethod
    def _put(table: np.ndarray, mark: int, first: int, second: int) -> bool:
        moved = []
        for step in range(100):
            for bucket in (first, second):
                free = np.flatnonzero(table[bucket] == 0)
                if len(free):
                    table[bucket, free[0]] = mark
                    return True
            slot = step % SLOTS
            moved.append((second, slot, int(table[second, slot])))
            table[second, slot], mark = mark, moved[-1][2]
            first = second = second ^ (mark * 0x5BD1 % BUCKETS)
        for bucket, slot, old in reversed(moved):  # full: as it was before
            table[bucket, slot] = old
        return False

    def remove(self, keys: np.ndarray) -> None:
        """Take out keys that are in the filter."""
        for mark, first, second in zip(*(x.tolist() for x in self.places(keys))):
            for table, bucket in ((t, b) for t in self.tables for b in (first, second)):
                at = np.flatnonzero(table[bucket] == mark)
                if len(at):
                    table[bucket, at[0]] = 0
                    break


def _changed_filter(held: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    tables = CuckooTables(b"".join(held["tables"]))
    tables.remove(changes.loc[~changes["frequent"], "line_b"].to_numpy())
    tables.insert(changes.loc[changes["frequent"], "line_b"].to_numpy())
    shard = (held if len(held) else changes)["shard"].iloc[0]
    return pd.DataFrame({"shard": [shard], "tables": [tables.tables.tobytes()]})


def references(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """line_a, line_b, doc_id: each long line of each document once. NULL doc_ids have none."""
    lines = (docs.filter(F.col("doc_id").isNotNull())
             .select("doc_id", F.explode(_lines(F.col("text"))).alias("line"))
             .filter(F.char_length(F.trim("line", F.lit(_SPACE))) >= min_chars))
    return lines.select(*_hashes(line_key(F.col("line"))), "doc_id").distinct()


@dataclass(frozen=True)
class LineIndex:
    """references: line_a, line_b, doc_id; filters: shard, tables, of the lines in `min_docs` documents."""

    references: DataFrame
    filters: DataFrame
    min_docs: int = MIN_DOCS
    min_chars: int = MIN_CHARS

    @staticmethod
    def build(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS) -> LineIndex:
        held = references(docs, min_chars).checkpoint()
        nothing = docs.sparkSession.createDataFrame([], "shard long, tables binary")
        index = LineIndex(held, nothing, min_docs, min_chars)
        return replace(index, filters=index._filters_after(index.frequent().select(*_KEY, F.lit(True).alias("frequent"))))

    def frequent(self) -> DataFrame:
        """line_a, line_b, last_doc of the lines found in `min_docs` documents or more."""
        return (self.references.groupBy(*_KEY).agg(F.count("*").alias("n"), F.max("doc_id").alias("last_doc"))
                .filter(F.col("n") >= self.min_docs).drop("n"))

    def _filters_after(self, changes: DataFrame) -> DataFrame:
        changes = changes.select(F.pmod("line_a", F.lit(SHARDS)).alias("shard"), "line_b", "frequent")
        return (self.filters.groupBy("shard").cogroup(changes.groupBy("shard"))
                .applyInPandas(_changed_filter, "shard long, tables binary").checkpoint())

    def _moved_to(self, references: DataFrame, touched: DataFrame) -> LineIndex:
        """The index with other references, of which only `touched` lines differ from before."""
        after = replace(self, references=references.checkpoint())
        touched = touched.select(*_KEY).distinct()
        was, now = (replace(x, references=x.references.join(touched, _KEY, "left_semi")).frequent() for x in (self, after))
        changes = (now.join(was, _KEY, "left_anti").select(*_KEY, F.lit(True).alias("frequent"))
                   .unionByName(was.join(now, _KEY, "left_anti").select(*_KEY, F.lit(False).alias("frequent"))))
        return replace(after, filters=self._filters_after(changes))

    def insert(self, docs: DataFrame) -> LineIndex:
        """The index with more documents; those already in it change nothing."""
        new = references(docs, self.min_chars).join(self.references, [*_KEY, "doc_id"], "left_anti").checkpoint()
        return self._moved_to(self.references.unionByName(new), new)

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """The index as if the documents in `doc_ids` (doc_id) had never been inserted."""
        ids = doc_ids.select("doc_id").distinct()
        return self._moved_to(self.references.join(ids, "doc_id", "left_anti").select(*_KEY, "doc_id"),
                              self.references.join(ids, "doc_id", "left_semi"))

    def _perhaps_frequent(self) -> DataFrame:
        """The references without most of those to rare lines, if the filters are small enough to send round."""
        n_bytes = self.filters.agg(F.sum(F.octet_length("tables"))).first()[0] or 0
        if n_bytes > BROADCAST_BYTES:
            return self.references
        filters = {row["shard"]: bytes(row["tables"]) for row in self.filters.toLocalIterator()}
        sent = self.references.sparkSession.sparkContext.broadcast(filters)

        def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tables = {shard: CuckooTables(data) for shard, data in sent.value.items()}
            for batch in batches:
                shards, keys = (batch.column(c).to_numpy() for c in _KEY)
                found, order = np.zeros(len(keys), bool), np.argsort(shards % SHARDS, kind="stable")
                for part in np.split(order, np.flatnonzero(np.diff((shards % SHARDS)[order])) + 1):
                    if len(part) and (table := tables.get(int(shards[part[0]] % SHARDS))):
                        found[part] = table.contains(keys[part])
                yield batch.filter(pa.array(found))

        return self.references.mapInArrow(probe, self.references.schema)

    def clean(self, docs: DataFrame) -> DataFrame:
        """docs with `kept_text`, `n_lines` and `n_dropped`.

        Every line in `min_docs` documents or more is dropped (all its repeats, too) except in the
        document with the largest doc_id that holds it. A NULL or empty text is one empty line, and
        a row without a doc_id keeps all its lines. Rows that share a doc_id count as one document.
        """
        drops = (self._perhaps_frequent().join(broadcast_if_small(self.frequent().checkpoint(), 48), _KEY)
                 .filter(F.col("doc_id") < F.col("last_doc"))
                 .select(F.col("doc_id").alias("in_doc"), "line_a").checkpoint())
        # among the lines of one document, half of the hash tells them apart
        by_doc = (drops.groupBy("in_doc").agg(F.sort_array(F.collect_list("line_a")).alias("drops"))
                  .withColumn("steps", halving_steps(F.col("drops"))))
        if drops.count() * 64 <= BROADCAST_BYTES:
            by_doc = F.broadcast(by_doc)

        def stays(line: Column) -> Column:
            return ~with_value(_hashes(line_key(line))[0], lambda line_a: in_sorted(F.col("drops"), F.col("steps"), line_a))
        # the document travels as one column, so its own columns can have any names
        new = ["n_lines", "n_dropped", "kept_text"]
        joined = (docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", "text")
                  .join(by_doc, F.col("doc_id") == F.col("in_doc"), "left"))
        kept = F.when(F.col("drops").isNotNull(), F.filter(_lines(F.col("text")), stays))
        return (joined.withColumn("n_lines", F.size(_lines(F.col("text"))).cast("long"))
                .withColumn("kept_lines", kept)
                .withColumn("n_dropped", F.coalesce(F.col("n_lines") - F.size("kept_lines"), F.lit(0)))
                .withColumn("kept_text", F.coalesce(F.array_join("kept_lines", "\n"), "text", F.lit("")))
                .select(*(F.col(f"doc.`{c}`") for c in docs.columns if c not in new), *new))
