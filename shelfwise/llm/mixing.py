"""Mixes the documents of several sources into a training corpus in which each source has its share of words.

Every document gets a random key, a hash of its identifier, and each source is sorted by it.  The mix takes a source from its start until
its budget is used up, cutting the last document, and starts again from the first one if the budget is larger than the source.

The sort is cut into ranges of keys, so that no task sorts a whole source: a running total within each range, and one over
the ranges' totals, add up to the number of words before each document.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.keys import number_rows
from shelfwise.llm.expressions import words_of
from shelfwise.session import scratch_path


def source_targets(sources: DataFrame, weights: tuple[int, ...], share: float, repeats: int) -> DataFrame:
    """`sources` (source, source_size) with `target`, the words that the mix takes of each.

    In the order of their names, a missing one last, sources have the `weights`, over and over again.  By weight they share `share`
    times the words of all sources.  None gives more than `repeats` times its own words; the others share what is left over.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    weighted = number_rows(sources, ["source"], "number", 0).withColumn("weight", weight).withColumn("most", F.col("source_size") * repeats)
    words = weighted.agg(F.sum("source_size")).first()[0] or 0
    each, before = 0.0, None  # words for each unit of weight
    while each != before:
        before, full = each, F.col("weight") * F.lit(each) > F.col("most")
        used, left = weighted.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        each = max(each, (words * share - (used or 0)) / left) if left else each
    return weighted.select("source", "source_size", F.least(F.col("weight") * F.lit(each), F.col("most").cast("double")).alias("target"))


def mixed(documents: DataFrame, size: Column, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, repeats: int = 2, seed: int = 0) -> DataFrame:
    """How many words of each document the mix takes.

    `documents` has doc_id, source and what `size`, a document's number of words, is made of; other columns are left out.  Returns (doc_id,
    size, source_size, target, taken, whole_times, part): a document is in the mix `whole_times` in full and once with its first `part` words.
    What is taken of a source adds up to its target, rounded.  The same documents and seed give the same mix.  A missing source is a
    source too, a missing doc_id a value like others; equal doc_ids stand side by side, by size.  No documents, or none with words, give an empty mix.
    """
    spark, folder = documents.sparkSession, scratch_path(documents.sparkSession, "mix")
    documents.select("doc_id", "source", F.coalesce(size, F.lit(0)).cast("long").alias("size")).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")
    # As many ranges as there are rows in each: both sorts then grow with the square root of the input.
    ranges = isqrt(sizes.count()) + 1
    key = F.xxhash64("doc_id", F.lit(seed))
    number = F.floor(F.shiftrightunsigned(key, 32) * ranges / F.lit(1 << 32)).alias("range")
    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("name")
    keyed = sizes.select(name, number, key.alias("key"), "doc_id", "size")

    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, repeats)
    earlier = Window.partitionBy("name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = keyed.groupBy("name", "range").agg(F.sum("size").alias("total")).withColumn("words_before", F.coalesce(F.sum("total").over(earlier), F.lit(0)))
    starts = totals.drop("total").join(targets.withColumn("name", name).drop("source"), "name")

    within = Window.partitionBy("name", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = keyed.withColumn("in_range", F.coalesce(F.sum("size").over(within), F.lit(0))).join(starts, ["name", "range"])
    budget = F.round("target").cast("long")
    times = F.when(F.col("source_size") > 0, F.expr("budget div source_size")).otherwise(0)
    rest = F.col("budget") - F.col("whole_times") * F.col("source_size")
    part = F.greatest(F.lit(0), F.least("size", rest - F.col("words_before") - F.col("in_range")))
    taken = F.col("whole_times") * F.col("size") + F.col("part")
    return placed.withColumn("budget", budget).withColumn("whole_times", times).withColumn("part", part).select("doc_id", "size", "source_size", "target", taken.alias("taken"), "whole_times", "part")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed by source: one and a half times their words, none more than twice."""
    return mixed(spark.read.parquet(f"{folder}/documents.parquet"), F.size(words_of(F.col("text"))))
