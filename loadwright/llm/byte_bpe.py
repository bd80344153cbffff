"""Byte-level BPE encoding and decoding of texts of any length, by a tree of halves.

Encoded pieces of a text form a monoid. A long text is halved until the halves are short; each is
encoded alone, and neighbours are joined by encoding anew only a window around their boundary. The
window grows until both its ends lie where white space follows something else. The split pattern
starts a new match at such a place whatever surrounds it, so no token outside the window can change.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame

from loadwright.llm.arrow_text import bounded

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 8192
FIRST_WINDOW = 64
_BREAK = re.compile(r"\S(?=[ \n])")


class ByteBpe:
    """Encoder and decoder for the ranks in the text of a `.tiktoken` file.

    The encoder takes tens of MB and is built when first used, so a task that only decodes does without.
    """

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN):
        self._ranks, self._pattern = ranks, pattern
        table = self._table()
        tokens: list[bytes | None] = [None] * (max(table.values()) + 1)
        for token, rank in table.items():
            tokens[rank] = token
        self.tokens = pa.array(tokens, pa.binary())
        self.lengths = pc.fill_null(pc.binary_length(self.tokens), 0).to_numpy()

    def _table(self) -> dict[bytes, int]:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self._ranks.splitlines()) if token}

    @functools.cached_property
    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("ranks", pat_str=self._pattern, mergeable_ranks=self._table(), special_tokens={})

    def encode(self, text: str, leaf: int = LEAF_CHARS) -> np.ndarray:
        if len(text) <= leaf:
            return self.encoding.encode_to_numpy(text)
        middle = len(text) // 2
        left, right = text[:middle], text[middle:]
        return self.join(left, self.encode(left, leaf), right, self.encode(right, leaf))

    def join(self, left: str, left_ids: np.ndarray, right: str, right_ids: np.ndarray) -> np.ndarray:
        """Ids of left + right from those of both parts."""
        start, end, window = 0, len(right), FIRST_WINDOW
        while window < len(left):
            if found := [m.end() for m in _BREAK.finditer(left, len(left) - window)]:
                start = found[-1]
                break
            window *= 2
        if found_right := _BREAK.search(right):
            end = found_right.end()
        kept = self._tokens_of(left_ids[::-1], len(left[start:].encode()))
        again = self._tokens_of(right_ids, len(right[:end].encode()))
        return np.concatenate([left_ids[: len(left_ids) - kept],
                               self.encoding.encode_to_numpy(left[start:] + right[:end]), right_ids[again:]])

    def _tokens_of(self, ids: np.ndarray, n_bytes: int) -> int:
        """How many of the first tokens make up `n_bytes` bytes; they end exactly there."""
        n = min(len(ids), n_bytes)  # a token has a byte at least
        return int(np.searchsorted(np.cumsum(self.lengths[ids[:n]]), n_bytes)) + 1 if n_bytes else 0

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of each list of ids, joined in order."""
        pieces = self.tokens.take(ids.values.slice(ids.offsets[0].as_py(), ids.offsets[-1].as_py() - ids.offsets[0].as_py()))
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        return pc.binary_join(pa.ListArray.from_arrays(offsets, pieces), b"")


@functools.lru_cache(maxsize=2)
def _loaded(ranks: bytes) -> ByteBpe:
    return ByteBpe(ranks)


def encode_documents(docs: DataFrame, ranks_file: str) -> DataFrame:
    """doc_id and ids (array<int>) for each row of docs: doc_id, text; other columns are ignored.

    A NULL or empty text has an empty array. Repeated rows and NULL doc_ids are encoded like others.
    The rank file is read once, on the driver.
    """
    ranks = Path(ranks_file).read_bytes()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(ranks)
        for batch in bounded(batches, "text"):
            ids = [bpe.encode(text or "") for text in batch.column("text").to_pylist()]
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            flat = pa.array(np.concatenate(ids).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(offsets, flat)],
                                             names=["doc_id", "ids"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_documents(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """The rows of `encode_documents` with `decoded`, the bytes their ids stand for."""
    ranks = Path(ranks_file).read_bytes()

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(ranks)
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                yield pa.RecordBatch.from_arrays([*part.columns, bpe.decode(part.column("ids"))],
                                                 names=["doc_id", "ids", "decoded"])

    encoded = encoded.select("doc_id", "ids")
    return encoded.mapInArrow(
        decode, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded binary")
