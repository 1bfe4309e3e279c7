"""Finds benchmark items in documents, whole or with a few edits.

A document that holds an item with at most k edits holds at least one of any k + 1 pieces of the item unchanged.  So each
item is cut into one piece more than its error budget, all pieces are searched for at once, and only where one is found
Myers' bit-parallel algorithm computes the edit distance between the item and the text around it.  Short items must stand there
unchanged and as whole words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


class Item(NamedTuple):
    """A benchmark item: its identifier, its normalised text, the edits it may have, and whether it is short."""

    item_id: int | None
    text: str
    budget: int
    short: bool

    @property
    def by_chance(self) -> bool:
        """Whether texts that never saw the benchmark may well hold the item: it is short and has fewer than four words."""
        return self.short and self.text.count(" ") < 3


def normalised(text: str) -> str:
    """Lower case, with single spaces: what copying and reformatting change most often."""
    return " ".join(text.lower().split())


def pieces(item: Item) -> Iterator[tuple[int, str]]:
    """(start, piece): the item's text in one piece more than its budget, all about as long."""
    count, size = item.budget + 1, len(item.text)
    for k in range(count):
        start = size * k // count
        yield start, item.text[start : size * (k + 1) // count]


def whole_words(text: str, begin: int, end: int) -> bool:
    """Whether no word goes on across either end of text[begin:end]."""
    return not any(0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum() for at in (begin, end))


def least_distance(pattern: str, text: str) -> int:
    """The least edit distance between the pattern and any part of the text (Myers; one bit per pattern character)."""
    size = len(pattern)
    everywhere, last = (1 << size) - 1, 1 << (size - 1)
    places: dict[str, int] = defaultdict(int)
    for i, letter in enumerate(pattern):
        places[letter] |= 1 << i
    up, down, score, least = everywhere, 0, size, size
    for letter in text:
        same = places.get(letter, 0)
        diagonal = same | down
        level = (((same & up) + up) ^ up) | same
        rises = down | (~(level | up) & everywhere)
        falls = up & level
        if rises & last:
            score += 1
        elif falls & last:
            score -= 1
            least = min(least, score)
        rises, falls = rises << 1, falls << 1
        up = (falls | ~(diagonal | rises)) & everywhere
        down = rises & diagonal & everywhere
    return least


class Searcher:
    """Finds a block of items in texts."""

    def __init__(self, items: list[Item]):
        places = defaultdict(list)
        for item in items:
            for start, piece in pieces(item):
                places[piece].append((item, start))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, (len(piece), found))
        self.automaton.make_automaton()

    def find(self, text: str) -> dict[Item, int]:
        """The least distance of each item that the text holds within its budget."""
        text, found, tried = normalised(text), {}, set()
        for end, (length, places) in self.automaton.iter(text):
            for item, start in places:
                if item.short:
                    if whole_words(text, end + 1 - length, end + 1):
                        found[item] = 0
                    continue
                budget = item.budget
                begin = end + 1 - length - start  # where the item begins, give or take its budget
                spot = (item, begin // (budget + 1))
                if spot in tried or found.get(item) == 0:
                    continue
                tried.add(spot)
                begin = spot[1] * (budget + 1)
                around = text[max(0, begin - budget) : begin + len(item.text) + 2 * budget + 1]
                distance = least_distance(item.text, around)
                if distance <= min(budget, found.get(item, budget)):
                    found[item] = distance
        return found


def item_blocks(benchmark: DataFrame, budget: float, least_chars: int, block_chars: int) -> Iterator[list[Item]]:
    """The benchmark's items in blocks of bounded size; those of fewer than `least_chars` characters are short and may have no edits."""
    block, size = [], 0
    for item_id, text in benchmark.select("item_id", "text").where("text is not null").distinct().toLocalIterator():
        text = normalised(text)
        if text:
            short = len(text) < least_chars
            block.append(Item(item_id, text, 0 if short else int(budget * len(text)), short))
            size += len(text)
            if size >= block_chars:
                yield block
                block, size = [], 0
    if block:
        yield block


def leaks(documents: DataFrame, benchmark: DataFrame, budget: float = 0.08, least_chars: int = 20, block_chars: int = 4_000_000) -> DataFrame:
    """(doc_id, item_id, distance, by_chance): the items that each document holds with at most `budget` edits per character.

    Items of fewer than `least_chars` characters are found unchanged and as whole words only.  `by_chance` marks those of them
    that have fewer than four words: ordinary texts hold them too.

    The benchmark is a query set of any size.  It is searched for in blocks of `block_chars` characters, each against all
    documents, so that a task never holds more than one block.  Null and empty texts hold nothing and contribute no row;
    repeated documents each get their rows; other columns are not read.
    """
    key, item_key = documents.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {key}, item_id {item_key}, distance int, by_chance boolean"

    def search(block: list[Item]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            searcher = Searcher(block)
            for batch in batches:
                found = [(row, item.item_id, distance, item.by_chance) for row, text in enumerate(batch.column(1)) if text.is_valid for item, distance in searcher.find(text.as_py()).items()]
                rows, items, distances, chances = zip(*found) if found else ((), (), (), ())
                own = batch.column(0).take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays([own, pa.array(items, pa.int64() if item_key == "bigint" else None), pa.array(distances, pa.int32()), pa.array(chances, pa.bool_())], names=["doc_id", "item_id", "distance", "by_chance"])

        return documents.select("doc_id", "text").mapInArrow(run, schema)

    found = [search(block) for block in item_blocks(benchmark, budget, least_chars, block_chars)]
    return reduce(DataFrame.unionAll, found) if found else documents.sparkSession.createDataFrame([], schema)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its edit distance there."""
    return leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
