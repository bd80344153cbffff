"""Tokenizers, files, archives, chat texts, neighbours and the pipeline."""

import base64
import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from loadwright.llm import byte_bpe, chat, neighbours, token_files, warc

TEXTS = ["", "Plain words, and more.", "it's  we'll\n\n  a\tb   ", "ÄÖÜ ß ñandú 12345 3.14 ###!!", "a" * 500, " " * 400, " x y \x1cz",
         "word " * 300, "\n x\n" * 90, "日本語のテキスト 한국어 " * 20, "<|endoftext|> is plain text", "İstanbul ΣΑΣ é é.", "don't.stop,now .,"]


def test_bpe_tree_equals_the_library(tokenizers_dir):
    ranks = open(os.path.join(tokenizers_dir, "byte_bpe_multi_50k.tiktoken"), "rb").read()
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    direct = tiktoken.Encoding("direct", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    bpe, rng = byte_bpe.ByteBpe(ranks), random.Random(4)
    mixed = ["".join(rng.choices(["ab", " ", "\n", "'s", "9", "ß", "!", "  ", "the", "\t", " "], k=200)) for _ in range(60)]
    for text in TEXTS + mixed:
        assert bpe.encode(text, leaf=16).tolist() == direct.encode_ordinary(text)


def test_bpe_round_trip(make_docs, tokenizers_dir):
    ranks = os.path.join(tokenizers_dir, "byte_bpe_multi_50k.tiktoken")
    docs = make_docs([*enumerate(TEXTS), (99, None), (None, "x"), (1, "again")])
    got = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, ranks), ranks).collect()
    assert sorted(bytes(r["decoded"]).decode() for r in got) == sorted([*TEXTS, "", "x", "again"])
    assert byte_bpe.encode_documents(make_docs([]), ranks).count() == 0


def test_token_files_equal_the_library(spark, make_docs, tokenizers_dir, work):
    file = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    docs = [*((i * 7 % 13, text) for i, text in enumerate(TEXTS)), (50, None), (None, "first of all")]
    token_files.write_token_files(make_docs(docs), work, file, 2)
    got = token_files.read_token_files(spark, work).orderBy("start").collect()
    start = 0
    for row, (i, text) in zip(got, sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0)), strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (i, start, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)


def test_a_single_document_can_be_read(spark, make_docs, tokenizers_dir, work):
    docs = [(i, f"document number {i} " * (i % 5)) for i in range(300)]
    files = token_files.write_token_files(make_docs(docs).coalesce(1), work, os.path.join(tokenizers_dir, "word_bpe_49k.json"), 2)
    fs, path = pyarrow.fs.LocalFileSystem(), work.removeprefix("file://")
    dictionary = open(f"{path}/dictionary", "rb").read()
    whole = {r["doc_id"]: bytes(r["ids"]) for r in token_files.read_token_files(spark, work).collect()}
    with fs.open_input_file(f"{path}/{files.first()['file']}") as stream:
        index = token_files.read_index(stream)
        for i in (0, len(index) // 2, len(index) - 1):
            assert token_files.read_document(stream, index, i, dictionary).tobytes() == whole[int(index["doc_id"][i])]


def test_token_files_of_an_empty_table(spark, make_docs, tokenizers_dir, work):
    token_files.write_token_files(make_docs([]), work, os.path.join(tokenizers_dir, "word_bpe_49k.json"), 2)
    assert token_files.read_token_files(spark, work).count() == 0


@pytest.fixture()
def archive(spark, work):
    page = "<p>" + "long enough to be shared " * 6 + "ß</p>"
    pages = [(3, "http://a/1", page), (2, "http://a/2", page), (5, None, page), (7, "http://b/\r\nx", "short"), (8, "http://b/2", "short"),
             (9, "http://c", None), (None, "http://d", page), (2, "http://a/2", page)]
    warc.register(spark)
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, payload string")
    warc.page_records(df).write.format("warc").mode("append").save(work)
    return spark.read.format("warc").load(work), pages, page


def test_warc_round_trip(archive):
    records, pages, page = archive
    got = sorted((tuple(r) for r in records.select(warc.page_of("record_id"), "record_type", warc.page_of("refers_to"), "payload_bytes",
                                                   "payload_digest").collect()), key=str)
    size, digest = len(page.encode()), hashlib.sha256(page.encode()).hexdigest()
    small = lambda text: (len(text), hashlib.sha256(text.encode()).hexdigest())
    assert got == sorted([(3, "revisit", 2, size, digest), (2, "response", None, size, digest), (2, "response", None, size, digest),
                          (5, "revisit", 2, size, digest), (None, "revisit", 2, size, digest), (7, "response", None, *small("short")),
                          (8, "response", None, *small("short")), (9, "response", None, *small(""))], key=str)
    stored = {bytes(r["payload"]).decode() for r in records.filter("record_type = 'response'").collect()}
    assert stored == {page, "short", ""}


def test_warc_appends_keep_earlier_records(spark, work):
    warc.register(spark)
    os.makedirs(work, exist_ok=True)
    with open(f"{work}/from elsewhere.warc", "wb") as out:
        out.write(warc.record_bytes("<urn:page:0>", "response", None, None, 1, None, b"x"))
    for i in (1, 2):
        pages = spark.createDataFrame([(i, "u", f"page {i}")], "page_id long, url string, html string")
        warc.page_records(pages).write.format("warc").mode("append").save(work)
    found = spark.read.format("warc").load(work).select(warc.page_of("record_id"))
    assert sorted(r[0] for r in found.collect()) == [0, 1, 2]


def test_warc_filters_reach_the_reader(archive):
    reader = warc.WarcReader({"path": "x"})
    rest = list(reader.pushFilters([warc.EqualTo(("record_type",), "revisit"), warc.EqualTo(("payload_bytes",), 3)]))
    assert reader.wanted == {"record_type": {"revisit"}} and [f.attribute for f in rest] == [("payload_bytes",)]
    assert archive[0].filter("record_type = 'revisit'").count() == 3


# The turns are made up for the test.
def test_only_maximal_conversations_are_rendered(spark):
    said = [("user", "hello"), ("assistant", "hi"), ("user", None), (None, "")]
    turns = [(c, i, *said[i]) for c, n in ((1, 1), (2, 3), (3, 4), (4, 4)) for i in range(n)]
    turns += [(5, 0, "user", "hello"), (5, 1, "assistant", "bye"), (5, 1, "assistant", "bye"), (None, 0, "user", "lost"), (6, 0, "assistant", "hello")]
    df = spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn long, role string, text string, place int")
    got = {r["conv_id"]: r for r in chat.render_conversations(df).collect()}
    assert {c: (r["n_turns"], r["n_copies"]) for c, r in got.items()} == {3: (4, 2), 5: (2, 1), 6: (1, 1)}
    assert got[5]["chat"] == "<|im_start|>user\nhello<|im_end|>\n<|im_start|>assistant\nbye<|im_end|>\n"
    assert chat.render_conversations(df.limit(0)).count() == 0


def test_neighbours_equal_a_full_search(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(400, 16)))]
    vectors[100:180] = [(i, vectors[100][1]) for i in range(100, 180)]
    odd = [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [None] * 16), (None, vectors[1][1]), (1080, [1.0]), (20, vectors[20][1])]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest(df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    matrix = np.array([v for _, v in vectors])
    assert sorted(got) == list(range(0, 400, 20))
    for query, found in got.items():
        scores = matrix @ matrix[query]
        scores[query] = -np.inf
        assert found == np.lexsort((np.arange(400), -np.round(scores, 9)))[:20].tolist()
    assert neighbours.nearest(df.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_hilbert_keys_step_to_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = neighbours.hilbert_keys(cells, 3)
    assert sorted(keys.tolist()) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_pipeline_keeps_clean_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    before = spark.read.parquet(f"{folder}/documents.parquet")
    done = corpus_pipeline.run(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    kept = done.join(labels, "doc_id")
    assert done.select("doc_id").distinct().count() == done.count() > 0.6 * before.count()
    assert kept.filter("toxic = 1").count() <= 0.1 * labels.filter("toxic = 1").count() + 1


def test_neighbours_are_found_in_a_large_table_of_unequal_lengths(spark, work):
    rng, n = np.random.default_rng(6), 100_000
    vectors = rng.normal(size=(n, 64))
    vectors *= rng.uniform(0.5, 1.5, size=(n, 1)) / np.linalg.norm(vectors, axis=1, keepdims=True)
    lists = pa.ListArray.from_arrays(np.arange(0, 64 * n + 1, 64, dtype=np.int32), vectors.ravel())
    os.makedirs(work, exist_ok=True)
    pq.write_table(pa.table({"vec_id": np.arange(n), "embedding": lists}), f"{work}/vectors.parquet", row_group_size=10_000)
    found = neighbours.nearest(spark.read.parquet(f"{work}/vectors.parquet"), F.col("vec_id") % 1000 == 0).collect()
    scores = vectors[::1000] @ vectors.T
    scores[np.arange(100), np.arange(0, n, 1000)] = -np.inf
    nearest = {(1000 * q, v) for q, row in enumerate(np.argsort(-scores, axis=1)[:, :20].tolist()) for v in row}
    assert len(nearest & {(r["query_id"], r["vec_id"]) for r in found}) >= 0.9 * len(nearest)
