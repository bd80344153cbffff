"""Token ids of documents in binary files that give quick access to single short documents.

Each document's ids (unsigned 32-bit, little-endian) are compressed alone with Zstandard and a
dictionary shared by all files, which makes up for how little a short document says about itself.
A file holds: magic, SHA-256 of the dictionary; the compressed documents; the index (doc_id, whether
it is there, offset, tokens); the index's place, the number of documents, magic.
"""

from __future__ import annotations

import functools
import hashlib
import struct
import uuid
from array import array
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from loadwright.llm.arrow_text import bounded, split_words

MAGIC = b"TOKIDS01"
TAIL = "<QQ8s"  # where the index is, documents, magic
TAIL_BYTES = struct.calcsize(TAIL)
INDEX = np.dtype([("doc_id", "<i8"), ("has_id", "u1"), ("offset", "<u8"), ("n_tokens", "<u8")])
DICTIONARY_BYTES = 64 * 1024
DICTIONARY_DOCS = 1000  # documents that the dictionary is trained on
KEPT_WORDS = 600_000  # words whose ids a Python worker remembers
ENCODED_BYTES = 16 * 1024 * 1024  # text encoded at once; the more, the more words repeat
_PLAIN = "^[a-zß-öø-ÿ]+[.,]?$"


class WordEncoder:
    """A tokenizer that never joins anything across white space, applied to each distinct word once.

    Lower-case Latin words, with one full stop or comma at most, go straight to the BPE model, since
    the tokenizer would only split off the sign; all others pass the whole tokenizer.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.signs = {sign: self.tokenizer.encode(sign, add_special_tokens=False).ids for sign in ".,"}
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = str.maketrans({c: as_bytes.pre_tokenize_str(c)[0][0] for c in map(chr, range(0xDF, 0x100))})
        self.known: dict[str, int] = {}
        self.ids, self.ends = array("I"), array("q", [0])

    def _learn(self, word: str, plain: bool) -> int:
        if plain:
            letters = word.rstrip(".,")
            as_bytes = letters if letters.isascii() else letters.translate(self.letters)
            self.ids.extend([t.id for t in self.tokenizer.model.tokenize(as_bytes)])
            if len(letters) < len(word):
                self.ids.extend(self.signs[word[-1]])
        else:
            self.ids.extend(self.tokenizer.encode(word, add_special_tokens=False).ids)
        self.ends.append(len(self.ids))
        self.known[word] = at = len(self.known)
        return at

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and where each text's ids start (one more entry than texts)."""
        words, starts = split_words(texts)
        coded = pc.ascii_lower(words).dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        places = np.fromiter((self.known.get(word, -1) for word in distinct), np.int64, len(distinct))
        new = np.flatnonzero(places < 0)
        plain = pc.match_substring_regex(coded.dictionary.take(pa.array(new)), _PLAIN).to_pylist()
        for i, p in zip(new.tolist(), plain):
            places[i] = self._learn(distinct[i], p)
        ends = np.array(self.ends, np.int32)
        at = places[coded.indices.to_numpy()]
        sizes = ends[at + 1] - ends[at]
        before = np.concatenate([[0], np.cumsum(sizes, dtype=np.int32)]).astype(np.int32)
        ids = np.array(self.ids)[np.repeat(ends[at] - before[:-1], sizes) + np.arange(before[-1], dtype=np.int32)]
        if len(self.known) > KEPT_WORDS:  # what this batch added goes again
            for i in new.tolist():
                del self.known[distinct[i]]
            del self.ends[len(self.known) + 1:]
            del self.ids[self.ends[-1]:]
        return ids, before[starts]


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def _open(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(folder if "://" in folder else Path(folder.removeprefix("file:")).absolute().as_uri())


def _with_end(ids: np.ndarray, starts: np.ndarray, end_id: int) -> list[bytes]:
    end = np.array([end_id], "<u4").tobytes()
    return [ids[a:b].astype("<u4").tobytes() + end for a, b in zip(starts[:-1], starts[1:])]


def train_dictionary(docs: DataFrame, tokenizer_json: str, end_id: int) -> bytes:
    """A dictionary from the ids of DICTIONARY_DOCS documents; empty if they are too few to train on."""
    texts = [r[0][:100_000] for r in docs.select("text").filter(F.length("text") > 0).limit(DICTIONARY_DOCS).toLocalIterator()]
    samples = _with_end(*_encoder(tokenizer_json).encode(pa.array(texts, pa.string())), end_id) if texts else []
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encode the texts, write them to files in a new `folder`, in ascending doc_id, and list the files.

    docs: doc_id, text; other columns are ignored. Every document ends with `end_id`; one with a NULL or
    empty text holds nothing else. NULL doc_ids come first; rows with equal doc_ids stand in the
    order of their texts. The list (file, first_doc, n_docs, n_tokens) is kept as Parquet in
    `folder`/files: a file that an interrupted task left behind isn't in it.
    """
    spark, tokenizer_json = docs.sparkSession, Path(tokenizer_file).read_text()
    dictionary = train_dictionary(docs, tokenizer_json, end_id)
    fs, path = _open(folder)
    fs.create_dir(path, recursive=True)
    with fs.open_output_stream(f"{path}/dictionary") as out:
        out.write(dictionary)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None,
                                          level=1, write_content_size=True)
        fs, path = _open(folder)
        name, out, at, index = f"{uuid.uuid4().hex}.tokens", None, 0, []
        for batch in bounded(batches, "text", ENCODED_BYTES):
            if out is None:
                out = fs.open_output_stream(f"{path}/{name}")
                at = out.write(MAGIC + hashlib.sha256(dictionary).digest())
            ids, starts = encoder.encode(batch.column("text"))
            doc_ids = batch.column("doc_id")
            part = np.zeros(batch.num_rows, INDEX)
            part["doc_id"] = pc.fill_null(doc_ids, 0).to_numpy()
            part["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
            part["n_tokens"] = np.diff(starts) + 1
            for i, raw in enumerate(_with_end(ids, starts, end_id)):
                part["offset"][i] = at
                at += out.write(packer.compress(raw))
            index.append(part)
        if out is not None:
            index = np.concatenate(index)
            out.write(index.tobytes() + struct.pack(TAIL, at, len(index), MAGIC))
            out.close()
            first = int(index["doc_id"][0]) if index["has_id"][0] else None
            yield pa.RecordBatch.from_pylist(
                [{"file": name, "first_doc": first, "n_docs": len(index), "n_tokens": int(index["n_tokens"].sum())}],
                pa.schema([("file", pa.string()), ("first_doc", pa.int64()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(write, "file string, first_doc long, n_docs long, n_tokens long")
     .write.parquet(f"{folder}/files"))
    return spark.read.parquet(f"{folder}/files")


def read_index(stream: pa.NativeFile) -> np.ndarray:
    """The index of an open file, found from its last bytes."""
    stream.seek(stream.size() - TAIL_BYTES)
    at, n, magic = struct.unpack(TAIL, stream.read(TAIL_BYTES))
    if magic != MAGIC:
        raise ValueError("not a token file, or an unfinished one")
    stream.seek(at)
    return np.frombuffer(stream.read(n * INDEX.itemsize), INDEX)


def read_document(stream: pa.NativeFile, index: np.ndarray, i: int, dictionary: bytes) -> np.ndarray:
    """The ids of the i-th document of an open file; reads nothing else."""
    at = int(index["offset"][i])
    end = int(index["offset"][i + 1]) if i + 1 < len(index) else stream.size() - TAIL_BYTES - len(index) * INDEX.itemsize
    stream.seek(at)
    packed = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return np.frombuffer(zstandard.ZstdDecompressor(dict_data=packed).decompress(stream.read(end - at)), "<u4")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in the files: doc_id, start, n_tokens, ids.

    start counts the ids of all documents before it; ids holds them as little-endian unsigned
    32-bit integers. A file written with another dictionary than the folder's is refused.
    """
    files = spark.read.parquet(f"{folder}/files")
    before = Window.orderBy(F.col("first_doc").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _open(folder)
        with fs.open_input_file(f"{path}/dictionary") as stream:
            dictionary = stream.read()
        unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        for batch in batches:
            for row in batch.to_pylist():
                with fs.open_input_file(f"{path}/{row['file']}") as stream:
                    if stream.read(len(MAGIC) + 32) != MAGIC + hashlib.sha256(dictionary).digest():
                        raise ValueError(f"{row['file']} needs another dictionary")
                    index = read_index(stream)
                    ends = np.append(index["offset"][1:], stream.size() - TAIL_BYTES - index.nbytes).astype(np.int64)
                    starts = row["start"] + np.cumsum(index["n_tokens"]) - index["n_tokens"]
                    for a in range(0, len(index), 512):
                        part, at = index[a:a + 512], int(index["offset"][a])
                        stream.seek(at)
                        packed = stream.read(int(ends[a:a + 512][-1]) - at)
                        raw = [unpacker.decompress(packed[int(b) - at:int(e) - at])
                               for b, e in zip(part["offset"], ends[a:a + 512])]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(part["doc_id"].copy(), mask=part["has_id"] == 0), pa.array(starts[a:a + 512].astype(np.int64)),
                             pa.array(part["n_tokens"].astype(np.int64)), pa.array(raw, pa.binary())],
                            names=["doc_id", "start", "n_tokens", "ids"])

    return (files.repartition(max(1, files.count()))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))
