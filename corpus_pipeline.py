"""Prepares a corpus of documents for training a language model, stage by stage.

Each stage takes the documents that its predecessor kept, and all but the last return them with the same columns.  `run`
writes every stage's result to the shared folder and goes on from there, so a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import decontamination, ngram_join, packing, personal_data, quality
from shelfwise.session import scratch_path, small_batches, stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents whose letters and words are spread like those of a language and that don't repeat themselves."""
    return quality.judged(docs.select(F.struct("*").alias("document"), "text", "lang"), ["document"]).where("kept").select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the least doc_id, of every group that shares four fifths of its 5-word n-grams."""
    return ngram_join.one_of_each(docs, 5, 80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no item of the benchmark, whole or with few edits; items that any text may hold don't count."""
    found = decontamination.leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).where("not by_chance")
    with small_batches(spark):
        leaked = stored(found.select(F.col("doc_id").alias("leaked")).distinct(), "leaked")  # a few ids, so no text is shuffled to join them
    return docs.join(leaked, docs["doc_id"].eqNullSafe(F.col("leaked")), "left_anti")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with each piece of personal data replaced by its kind; `n_chars`, if there, follows the text."""
    found = personal_data.with_spans(docs.select(F.struct("*").alias("document"), "text"))
    found = found.select("document", personal_data.redacted(F.col("text"), F.col("spans")).alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*(new.get(name, F.col("document")[name]).alias(name) for name in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each piece of each document with its place in a training sequence."""
    return packing.packed_documents(spark, docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents in `sf_dir` through all stages."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), scratch_path(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
