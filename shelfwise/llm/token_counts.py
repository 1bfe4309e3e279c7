"""Token counts of whole texts by byte-pair merging, without making the tokens.

A word starts as one symbol per byte, in a linked list.  A heap holds its adjacent pairs that the vocabulary can merge;
the pair with the lowest rank is merged until none is left.  The word's token count is its number of bytes minus the
merges, so no identifier is looked up.  A word of n bytes takes O(n log n), however long it is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.vocabulary import WORD, Remembered, byte_letters, parts, read_vocabulary, tokenizer_path


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols are left when every possible merge is done, lowest rank first and leftmost among equals."""
    size = len(symbols)
    after = list(range(1, size + 1))
    before = list(range(-1, size - 1))
    heap = [(ranks[pair], i, *pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapify(heap)
    left = size
    while heap:
        _, i, first, second = heappop(heap)
        j = after[i]
        if symbols[i] != first or j >= size or symbols[j] != second:
            continue  # one of the two has been merged since
        symbols[i], symbols[j] = first + second, ""
        left -= 1
        after[i] = k = after[j]
        if k < size:
            before[k] = i
            if (pair := (symbols[i], symbols[k])) in ranks:
                heappush(heap, (ranks[pair], i, *pair))
        if (h := before[i]) >= 0 and (pair := (symbols[h], symbols[i])) in ranks:
            heappush(heap, (ranks[pair], h, *pair))
    return left


class TokenCounter:
    """Counts the tokens of texts under one vocabulary file."""

    def __init__(self, path: str):
        self.ranks, specials = read_vocabulary(path)
        self.letters = byte_letters()
        self.special = re.compile("|".join(map(re.escape, sorted(specials, key=len, reverse=True)))) if specials else None
        self.words = Remembered(self._count_word)
        self.after_space = Remembered(lambda part: self._count_words(" " + part))

    def _count_word(self, word: str) -> int:
        return merged_length([self.letters[b] for b in word.encode()], self.ranks)

    def _count_words(self, text: str) -> int:
        return sum(self.words[m.group()] for m in WORD.finditer(text))

    def count(self, text: str | None) -> int:
        """The number of tokens; a special string counts as one."""
        if not text:
            return 0
        pieces = self.special.split(text) if self.special else [text]
        total = len(pieces) - 1
        for piece in pieces:
            for start, rest in parts(piece):
                total += self._count_words(start) + sum(map(self.after_space.__getitem__, rest))
        return total


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def with_token_count(texts: DataFrame, key: str, text: str, path: str) -> DataFrame:
    """(key, n_bytes, n_tokens) of each row of `texts`, for the vocabulary file at `path`, which every executor can read.

    A null text counts as an empty one, with 0 tokens; null and repeated keys are kept as they are.  Other columns are
    not carried, so their names can't clash.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(path)
        for batch in batches:
            counts = pa.array((tokens.count(t.as_py()) for t in batch.column(2)), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), counts], names=[key, "n_bytes", "n_tokens"])

    n_bytes = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    narrow = texts.select(F.col(key), n_bytes.alias("n_bytes"), F.col(text).alias("text"))
    kind = narrow.schema[0].dataType.simpleString()
    return narrow.mapInArrow(count, f"`{key}` {kind}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, sf_dir: str, path: str | None = None, limit: int = 1024) -> DataFrame:
    """Per document: its UTF-8 bytes, its tokens, and whether it has more tokens than a model's window of `limit`."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    counts = with_token_count(documents, "doc_id", "text", tokenizer_path(path))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
