"""Best-fit packing of tokenised documents into sequences of a fixed length.

Every document is tokenised once and cut into pieces that fit a sequence.  Packing is hierarchical: each task packs its
own pieces best-fit, longest first, and passes nearly full sequences on as finished.  The others become items of the next
round, which packs them in a fraction of the tasks, until one task is left.  What a task passes to the next round is
bounded, so the last task stays small at any size of the corpus.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm.vocabulary import WORD, Remembered, byte_letters, parts, read_vocabulary, tokenizer_path
from shelfwise.session import scratch_path, small_batches

END_OF_TEXT = bytes(4)
MEMBER = "struct<doc_id:{kind},piece:int,start:long,length:long,ids_crc32:long>"


#: Above these characters the two libraries may go by different versions of Unicode; longer texts may be too deep for the faster one.
HIGH = regex.compile("[^\0-\u30ff]")
LONGEST_FAST = 1 << 17


def fast_encoding(path: str, tokenizer: Tokenizer) -> tiktoken.Encoding | None:
    """The vocabulary for a library that is several times as fast; None if its identifiers don't follow its merges."""
    try:
        merges, specials = read_vocabulary(path)
    except ValueError:
        return None
    ids = tokenizer.get_vocab(with_added_tokens=True)
    if any(ids.get(a + b) != 256 + rank for (a, b), rank in merges.items()):
        return None
    byte = {letter: b for b, letter in enumerate(byte_letters())}
    return tiktoken.Encoding(path, pat_str=WORD.pattern, mergeable_ranks={bytes(byte[c] for c in token): i for token, i in ids.items() if token not in specials}, special_tokens={s: ids[s] for s in specials})


class Encoder:
    """The identifiers of texts as little-endian unsigned 32-bit numbers, with special strings handled as by default."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.fast = fast_encoding(path, self.tokenizer)
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values() if " " in t.content]
        self.after_space = Remembered(lambda part: self.whole(" " + part))

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self.fast and len(text) <= LONGEST_FAST and not HIGH.search(text):
            return self.fast.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
        if any(s in text for s in self.specials):
            return self.whole(text)
        return b"".join(
            x for start, rest in parts(text) for x in (self.whole(start) if start else b"", *map(self.after_space.__getitem__, rest))
        )


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def cut(total: int, size: int) -> Iterator[tuple[int, int]]:
    """(start, length) of the pieces of `total` tokens: all have `size` tokens but the first, which may have fewer."""
    start = 0
    while start < total:
        length = (total - start) % size or size
        yield start, length
        start += length


def token_pieces(documents: DataFrame, path: str, size: int) -> DataFrame:
    """One row per piece of each document's tokens, an end-of-text token 0 included.

    A null or empty text is one piece that holds the end token alone.  Repeated rows give pieces of their own.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(path)
        for batch in batches:
            found = []
            for row, text in enumerate(batch.column(1)):
                ids = tokens.encode(text.as_py()) + END_OF_TEXT
                found += [(row, k, start, n, zlib.crc32(memoryview(ids)[4 * start : 4 * (start + n)])) for k, (start, n) in enumerate(cut(len(ids) // 4, size))]
            rows, *columns = zip(*found) if found else [()] * 5
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
            own = batch.column(0).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([own, *map(pa.array, columns, kinds)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(pieces, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Put items into bins of `size`, longest first, each into the fullest bin that still has room: lists of item numbers."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit r is set while some bin has room for exactly r
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        length = lengths[i]
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, b = size, len(bins)
            bins.append([])
        bins[b].append(i)
        if left := room - length:
            with_room[left].append(b)
            rooms |= 1 << left
    return bins


def pack(spark: SparkSession, pieces: DataFrame, size: int, full: float = 0.995, items_per_task: int = 50_000, fan_in: int = 8, carried: int = 5_000) -> DataFrame:
    """(sequence_id, members): pieces of at most `size` tokens packed into few sequences of at most `size`.

    A round passes on as finished what is filled to the share `full`, and beyond the `carried` emptiest sequences of a
    task also the rest, so no piece is ever left out.  Each round is a table in the shared folder: a lost executor costs
    the tasks it ran, not the rounds before.
    """
    kind = pieces.schema["doc_id"].dataType.simpleString()
    member = MEMBER.format(kind=kind)
    base = scratch_path(spark, "packing")
    with small_batches(spark):
        pieces.write.parquet(f"{base}/pieces")
    item = F.struct("doc_id", "piece", "start", "length", "ids_crc32").cast(member)
    items = spark.read.parquet(f"{base}/pieces").select(F.array(item).alias("members"), F.col("length").alias("used"), F.lit(False).alias("finished"))
    tasks = max(1, ceil(items.count() / items_per_task))

    def packed(last: bool):
        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            frame = pd.concat([pd.DataFrame({"members": [], "used": []}), *frames], ignore_index=True)
            lengths = [int(x) for x in frame["used"]]
            bins = best_fit(lengths, size)
            used = [sum(lengths[i] for i in b) for b in bins]
            open_bins = sorted((b for b in range(len(bins)) if used[b] < full * size), key=used.__getitem__)
            carry = set() if last else set(open_bins[:carried])
            members = frame["members"]
            for at in range(0, len(bins), 10_000):
                some = range(at, min(at + 10_000, len(bins)))
                yield pd.DataFrame({"members": [[m for i in bins[b] for m in members[i]] for b in some], "used": [used[b] for b in some], "finished": [b not in carry for b in some]})

        return run

    rounds = 0
    while True:
        last = tasks == 1
        items.repartition(tasks).mapInPandas(packed(last), f"members array<{member}>, used long, finished boolean").write.parquet(f"{base}/round={rounds}")
        if last:
            break
        items = spark.read.parquet(f"{base}/round={rounds}").where("not finished")
        tasks, rounds = ceil(tasks / fan_in), rounds + 1
    finished = spark.read.option("basePath", base).parquet(*(f"{base}/round={r}" for r in range(rounds + 1))).where("finished")
    return finished.select(F.monotonically_increasing_id().alias("sequence_id"), "members")


def members_in_place(sequences: DataFrame) -> DataFrame:
    """One row per piece with its sequence and its offset there; pieces follow each other without gaps."""
    before = F.expr("aggregate(slice(members, 1, pos), 0L, (sum, m) -> sum + m.length)")
    placed = sequences.select("sequence_id", "members", F.posexplode("members").alias("pos", "m"))
    return placed.select("m.*", "sequence_id", before.alias("offset"))


def packed_documents(spark: SparkSession, documents: DataFrame, path: str | None = None, size: int = 2048) -> DataFrame:
    """Pack all `documents` (doc_id, text and any other columns, which are left out) into sequences of `size` tokens."""
    return members_in_place(pack(spark, token_pieces(documents, tokenizer_path(path), size), size))


def packed_training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence of at most 2048 tokens."""
    return packed_documents(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))
