"""Writes the small tables that tests build, where a query expects them."""

from collections import Counter

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def save(spark, folder, name, rows, schema):
    """Write rows as `folder/name.parquet` and return the folder."""
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def save_texts(spark, folder, texts):
    """`texts` as documents that are numbered from 0."""
    return save(spark, folder, "documents", [(i, t, "en", "made", len(t or "")) for i, t in enumerate(texts)], DOCUMENTS)


def bag(frame, *columns):
    """The frame's rows with how often each occurs."""
    return Counter(tuple(row) for row in frame.select(*columns).collect())
