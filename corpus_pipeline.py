"""Prepare a corpus for training: each stage works on the documents that the one before it kept.

    run(spark, folder)

reads `documents`, `labels` and `benchmark` from the folder. Every stage's result is written as Parquet
to the checkpoint folder and read again, so that a lost executor costs one stage at most. All stages
but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.llm import decontamination, jobs, line_dedup, near_duplicates, toxicity
from loadwright.llm.arrow_text import small_batches
from loadwright.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model fitted on the labelled ones among them doesn't take for toxic.

    A NULL or empty text is scored as one without n-grams; repeated rows are judged alike, and rows without a doc_id, too.
    """
    model = toxicity.train(docs, jobs.read_table(spark, sf_dir, "labels"))
    # the other columns travel in a struct, where none can clash with a score's name
    others = docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("doc"))
    clean = toxicity.score_documents(others, model).filter("predicted = 0")
    return clean.select(*[F.col("text") if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns])


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the long lines that many of them share; n_chars follows the text.

    A NULL or empty text stays as it is, and so does every row, repeated ones included.
    """
    jobs.prepare(spark)
    cleaned = line_dedup.LineIndex.build(docs).clean(docs)
    text = F.when(F.col("n_dropped") > 0, F.col("kept_text")).otherwise(F.col("text"))
    n_chars = F.when(F.col("n_dropped") > 0, F.char_length("kept_text").cast("long")).otherwise(F.col("n_chars"))
    return cleaned.withColumns({"text": text, "n_chars": n_chars}).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each class of near copies.

    A NULL text, or one without words, is no copy of any other. Rows without a doc_id stay. A row that is repeated
    under its own doc_id stays as often as it came.
    """
    jobs.prepare(spark)
    classes = near_duplicates.near_duplicate_classes(docs)
    copies = classes.filter("class_id < doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark; a NULL or empty text holds none, and repeated rows are judged alike."""
    leaks = decontamination.benchmark_leaks(docs, jobs.read_table(spark, sf_dir, "benchmark"))
    leaks = leaks.select("doc_id", "text_hash").distinct()
    same = F.col("d.doc_id").eqNullSafe(F.col("leak.doc_id")) & (F.xxhash64("d.text") == F.col("leak.text_hash"))
    return docs.alias("d").join(leaks.alias("leak"), same, "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and digests of the byte-level BPE ids, and of what they decode to, for each row.

    A NULL or empty text has no ids.
    """
    jobs.prepare(spark)
    return jobs.bpe_digests(docs)


STAGES = [("toxicity", drop_toxic), ("line dedup", drop_shared_lines), ("near duplicates", drop_near_duplicates),
          ("benchmark decontamination", drop_benchmark_leaks), ("byte-level BPE", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    folder = new_work_dir(spark, "corpus")
    docs = jobs.read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        with small_batches(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
