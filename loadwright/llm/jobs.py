"""Jobs over a training corpus: each reads the tables of one folder and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.llm import (byte_bpe, chat, decontamination, licenses, line_dedup, near_duplicates, neighbours, passages,
                            token_files, toxicity, warc)
from loadwright.session import checkpoint_root, new_work_dir, ship_package

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def prepare(spark: SparkSession) -> None:
    """What the operators need of a session: a checkpoint folder, and this package on the executors."""
    checkpoint_root(spark)
    ship_package(spark)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the item and how much of it agrees."""
    return decontamination.benchmark_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")).drop("text_hash")


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the bytes they decode to."""
    return bpe_digests(read_table(spark, sf_dir, "documents"))


def bpe_digests(docs: DataFrame) -> DataFrame:
    ranks = _tokenizer(BYTE_RANKS)
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, ranks), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus to token files and report, per document, what they hold."""
    folder = new_work_dir(spark, "tokens")
    token_files.write_token_files(read_table(spark, sf_dir, "documents"), folder, _tokenizer(WORD_TOKENIZER), END_OF_DOCUMENT)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def chat_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each maximal logged conversation once, rendered for chat training."""
    return chat.render_conversations(read_table(spark, sf_dir, "conversations"))


def line_dedup_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without the lines that many documents share."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    cleaned = line_dedup.LineIndex.build(docs).clean(docs)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the pages as WARC records, equal payloads once, and report what the archives hold."""
    folder = new_work_dir(spark, "warc")
    pages = read_table(spark, sf_dir, "pages")
    warc.register(spark)
    warc.page_records(pages).write.format("warc").mode("append").save(folder)
    return spark.read.format("warc").load(folder).select(
        warc.page_of("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type", warc.page_of("refers_to").alias("refers_to"))


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document with the class of copies and near copies that it belongs to."""
    return near_duplicates.near_duplicate_classes(read_table(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the held-out quarter of the labels."""
    docs, labels = read_table(spark, sf_dir, "documents").select("doc_id", "text"), read_table(spark, sf_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = toxicity.train(docs, labels.filter(~held_out))
    return toxicity.score_documents(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def passage_dedup_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without the passages that an earlier one holds."""
    kept = passages.drop_repeated_passages(read_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The nearest vectors of every twentieth vector."""
    return neighbours.nearest(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that each document names or quotes, and where it names them."""
    found = licenses.scan_licenses(read_table(spark, sf_dir, "documents"))
    named = F.array_sort(F.array_distinct("places.label"))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places.start").alias("first_word"), F.array_max("places.start").alias("last_word"),
        F.array_join(named, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, "notices_found")), ",").alias("labels"), "score")
