"""Joins documents whose sets of word n-grams are similar, exactly, and finds the groups they form.

The n-grams of a text are hashed into groups.  Two similar sets differ in fewer n-grams than there are groups, so at
least one group is equal in both: documents meet by the contents of a group, never by pairs.  Sets that may differ in so
much that the groups would be tiny meet by single n-grams instead: the rarest ones, more of them than can differ.  What is rare
is read from a table of fixed size that counts all n-grams of all texts, so passages that many texts quote don't bring them together.
The group counts of those that meet are points in a tree of bounding boxes.  Two sets can't share more than the sum of the lesser counts, which
rules out most pairs, box by box; the pairs that are left are verified on the whole sets.

A group of near copies isn't compared pair by pair.  Those that meet are first compared with a few of them only.  A further
pass then compares, within what meets, just the documents that aren't connected yet, and goes on with one link between any two components.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from math import ceil, exp

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.graph import components
from shelfwise.session import scratch_folder, short_lived_shuffles, small_batches, stored

COORDINATES = 256
LEAF = 16
#: In how many orders sets are taken as centres: copies of one text that aren't all similar to each other need several.
CENTRES = 4
#: From this similarity on, groups have enough n-grams to meet by.
LEAST_GROUPED = 86
WORDS_AT_ONCE = 1 << 16
#: Places of a table of counts, and of each part in which it is summed up.
PLACES, PART = 1 << 24, 1 << 18
BASE = 0x9E3779B97F4A7C15
LETTERS = np.random.default_rng(20).integers(0, 1 << 64, 256, np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=4)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of BASE and of its inverse, modulo 2 ** 64."""
    return tuple(np.cumprod(np.full(size, base, np.uint64)) for base in (BASE, pow(BASE, -1, 1 << 64)))


def shingles(text: str | None, size: int) -> np.ndarray:
    """The distinct hashes, in order, of every `size` words in a row, with A-Z in lower case.

    The longest come first: a hash begins with the n-gram's length.  Of n-grams that seem equally rare, long ones are rarer.
    A text with fewer words has one hash, of all of them; one without words has none.
    """
    words = (text or "").encode().lower().split()
    size = min(size, len(words))
    found = []
    for at in range(0, len(words) - size + 1 if words else 0, WORDS_AT_ONCE):
        some = words[at : at + WORDS_AT_ONCE + size - 1]
        letters = np.frombuffer(b" ".join(some), np.uint8)
        ends = np.cumsum(np.fromiter(map(len, some), np.int64, len(some)) + 1) - 1
        up, down = powers(1 << len(letters).bit_length())
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(LETTERS[letters] * up[: len(letters)])])
        starts = np.concatenate([np.zeros(1, np.int64), ends[:-1] + 1])[: len(some) - size + 1]
        ends = ends[size - 1 :]
        lengths = (ends - starts).astype(np.uint64)
        hashes = mixed((sums[ends] - sums[starts]) * down[starts] + lengths)
        found.append(hashes >> np.uint64(8) | (np.uint64(255) - np.minimum(lengths, np.uint64(255))) << np.uint64(56))
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)


def counted(rows: DataFrame, hashes_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> dict[int, bytes]:
    """How many sets of hashes fall on each of PLACES places, over all rows, as eight times the logarithm in a byte.

    The table has the same size for any input.  With more hashes than places, only the more frequent ones stand out.
    Its parts come compressed, and without those that are all zero; `unpacked` makes the table of them where it is used.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(PLACES, np.uint32)
        for batch in batches:
            for hashes in hashes_of(batch):
                counts[hashes & np.uint64(PLACES - 1)] += 1
        for part, some in enumerate(counts.reshape(-1, PART)):
            if some.any():
                packed = zlib.compress(some.astype(np.uint8 if some.max() < 256 else np.uint32), 1)
                yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([packed])], names=["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for part, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                some = zlib.decompress(packed)
                sums[part] = sums.get(part, np.zeros(PART, np.int64)) + np.frombuffer(some, np.uint8 if len(some) == PART else np.uint32)
        for part, some in sums.items():
            scaled = np.minimum(np.ceil(8 * np.log2(1 + some)), 255).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([zlib.compress(scaled.tobytes(), 1)])], names=["part", "counts"])

    schema = "part long, counts binary"
    return {row["part"]: bytes(row["counts"]) for row in rows.mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).toLocalIterator()}


def unpacked(parts: dict[int, bytes]) -> np.ndarray:
    """The table of `counted`, with one byte for each of PLACES places."""
    table = np.zeros((PLACES // PART, PART), np.uint8)
    for part, packed in parts.items():
        table[part] = np.frombuffer(zlib.decompress(packed), np.uint8)
    return table.ravel()


def ngram_counts(documents: DataFrame, size: int) -> dict[int, bytes]:
    """In how many texts the n-grams of each place are."""
    return counted(documents.select("text"), lambda batch: (shingles(text.as_py(), size) for text in batch.column(0)))


def in_any(ids: DataFrame) -> Callable[[Column], Column]:
    """A function that tells of a number whether it is in the one column of `ids`; it may say yes of a few others too.

    The table behind it has a fixed size, so rows can be told apart where they are.
    """
    hashes_of = lambda numbers: numbers.to_numpy().view(np.uint64)
    marks = ids.sparkSession.sparkContext.broadcast(counted(ids, lambda batch: [hashes_of(batch.column(0))]))

    @F.pandas_udf("boolean")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = unpacked(marks.value)
        for numbers in batches:
            yield pd.Series(table[hashes_of(numbers) & np.uint64(PLACES - 1)] > 0)

    return found


class Level:
    """Sets of `low` to `high` n-grams, and how many groups they are hashed into.

    Similar sets up to that size differ in at most `apart` n-grams.  Some groups are spare, so that a group that is equal
    in both also has an n-gram; a set with more empty groups than there are spare ones lists the empty groups too.
    """

    def __init__(self, number: int, low: int, high: int, percent: int):
        self.number, self.low, self.high = number, low, high
        apart = 2 * high * (100 - percent) // (100 + percent)
        self.spare = 2 + ceil(2 * apart * exp(-percent * low / 100 / (apart + 1)))
        self.groups = apart + 1 + self.spare if apart else 0


@lru_cache(maxsize=4)
def levels(percent: int) -> list[Level]:
    """Levels of growing size, up to two billion n-grams."""
    found, low = [], 1
    while low < 1 << 31:
        high = max(low, low * 3 // 2)
        found.append(Level(len(found), low, high, percent))
        low = high + 1
    return found


def meeting_keys(hashes: np.ndarray, percent: int, counts: np.ndarray | None = None) -> np.ndarray:
    """The contents of each group of a set as one number.  Any two similar sets that aren't equal have one in common.

    With `counts` of all n-grams, the keys are the set's rarest n-grams.
    """
    size, keys = len(hashes), []
    if counts is not None:
        order = np.argsort(counts[hashes & np.uint64(PLACES - 1)], kind="stable")
        return hashes[order[: size - -(-size * percent // 100) + 1]] if size else hashes
    hashes = np.sort(mixed(hashes))
    for level in levels(percent):
        if level.low * percent <= 100 * size and size <= level.high and level.groups and size:
            group = ((hashes >> np.uint64(32)) * np.uint64(level.groups)) >> np.uint64(32)
            first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
            place = group[first] + np.uint64(level.number << 48)
            keys.append(mixed(np.add.reduceat(mixed(hashes + np.uint64(1)), first) + mixed(place)))
            if level.groups - len(first) > level.spare:
                empty = np.setdiff1d(np.arange(level.groups, dtype=np.uint64), group[first])
                keys.append(mixed(mixed(empty + np.uint64(level.number << 48))))
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def lists(values: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """Arrays as one column of lists."""
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*values, np.zeros(0, np.int64)]).astype(kind.to_pandas_dtype(), copy=False)))


def described(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, set_id, keys, counts) of each document: its set, where it meets others, and its group counts.

    Equal sets have one set_id, empty ones have none.
    """
    known = documents.sparkSession.sparkContext.broadcast(ngram_counts(documents, size) if percent < LEAST_GROUPED else None)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = None if known.value is None else unpacked(known.value)
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.slice(at, 2000)
                sizes, ids, keys, counts = [], [], [], []
                for text in part.column(1):
                    hashes = shingles(text.as_py(), size)
                    sizes.append(len(hashes))
                    ids.append(set_id(hashes))
                    keys.append(meeting_keys(hashes, percent, table).view(np.int64))
                    counts.append(group_counts(hashes))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), lists(keys, pa.int64()), pa.array(counts, pa.binary())], names=["doc_id", "n_shingles", "set_id", "keys", "counts"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(describe, f"doc_id {kind}, n_shingles long, set_id long, keys array<long>, counts binary")


def set_id(hashes: np.ndarray) -> int | None:
    """One number for a set, none for an empty one."""
    return int(mixed(hashes * np.uint64(3) + np.uint64(len(hashes))).sum().view(np.int64)) if len(hashes) else None


def sets_of(documents: DataFrame, needed: DataFrame, size: int) -> DataFrame:
    """(set_id, shingles, marks), once each, of the documents whose doc_id is in `needed`, and maybe of a few others.

    The marks are the last 16 bits of each n-gram.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text.as_py(), size) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(map(set_id, sets), pa.int64()), lists([s.view(np.int64) for s in sets], pa.int64()), pa.array([s.astype(np.uint16).tobytes() for s in sets], pa.binary())], names=["set_id", "shingles", "marks"])

    wanted = in_any(needed.select(F.xxhash64("doc_id")))
    texts = documents.where(wanted(F.xxhash64("doc_id"))).select("text")
    return texts.mapInArrow(describe, "set_id long, shingles array<long>, marks binary").where("set_id is not null").dropDuplicates(["set_id"])


def group_counts(hashes: np.ndarray) -> bytes:
    """How many hashes fall into each of COORDINATES groups, in a byte each if none has more."""
    counts = np.bincount((hashes & np.uint64(COORDINATES - 1)).astype(np.int64), minlength=COORDINATES)
    return counts.astype(np.uint8 if counts.max() < 256 else np.uint32).tobytes()


def points_of(counts: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Group counts as the rows of a matrix."""
    rows = [np.frombuffer(c, np.uint8 if len(c) == COORDINATES else np.uint32) for c in counts.to_pylist()]
    return np.stack(rows).astype(np.int32) if rows else np.zeros((0, COORDINATES), np.int32)


def star(keys: np.ndarray, sets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, centre, set) once for each set of a key; the centre is the key's first set in one of CENTRES orders."""
    order = np.lexsort((mixed((sets ^ keys % CENTRES).view(np.uint64)), keys))
    keys, sets = keys[order], sets[order]
    new = np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]
    centres = sets[np.flatnonzero(new)][np.cumsum(new) - 1]
    fresh = new | np.concatenate([[True], sets[1:] != sets[:-1]])[: len(keys)]
    return keys[fresh], centres[fresh], sets[fresh]


def meetings(described_sets: DataFrame, percent: int) -> DataFrame:
    """(place, set_id, centre) of the sets that meet in a key, with one of them as the centre, without comparing any.

    Keys in which the same sets meet, as copies do in hundreds, are one place.  Sets that are alone in a key, or there only with
    such that can't be similar, are left out.  That is told by two things.  The sizes of similar sets are close.  And where
    keys are a set's rarest n-grams, the first that two similar sets share is among the first few, the leading ones, of the smaller set.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pa.array(np.sort(np.unique(batch.column(0).to_numpy(), return_index=True)[1])))
            ids, sizes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            lengths = batch.column(2).value_lengths().to_numpy().astype(np.int64)
            leading = sizes + 1 + -2 * percent * sizes // (100 + percent) if percent < LEAST_GROUPED else lengths
            at = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            sizes = 2 * np.repeat(sizes, lengths) + (at < np.repeat(leading, lengths))
            yield pa.RecordBatch.from_arrays([batch.column(2).flatten(), pa.array(np.repeat(ids, lengths)), pa.array(sizes)], names=["key", "set_id", "size"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [[column.to_numpy() for column in batch.columns] for batch in batches if len(batch)]
        if not rows:
            return
        keys, sets, sizes = (np.concatenate(column) for column in zip(*rows))
        order = np.argsort(keys)
        again = np.diff(keys[order]) == 0
        order = order[np.append(again, False) | np.concatenate([[False], again])]  # most keys are there only once
        if not len(order):
            return
        order = order[np.lexsort((sets[order], sizes[order], keys[order]))]
        order = order[np.concatenate([[True], (np.diff(keys[order]) != 0) | (np.diff(sets[order]) != 0)])]
        keys, sets, sizes, leading = keys[order], sets[order], sizes[order] >> 1, sizes[order] % 2 > 0
        here, new = np.arange(len(keys)), np.concatenate([[True], np.diff(keys) != 0])
        smaller = np.concatenate([[-1], np.maximum.accumulate(np.where(leading, here, -1))[:-1]])
        after_smaller = (smaller >= np.maximum.accumulate(np.where(new, here, 0))) & (100 * sizes[smaller] >= percent * sizes)
        before_larger = leading & ~np.append(new[1:], True) & (100 * sizes >= percent * np.append(sizes[1:], 0))
        near = after_smaller | before_larger
        keys, sets = keys[near], sets[near]
        if len(keys):
            first = np.flatnonzero(np.concatenate([[True], np.diff(keys) != 0]))
            places = np.add.reduceat(mixed(sets.view(np.uint64)), first).view(np.int64)
            place, centre, own = star(np.repeat(places, np.diff(np.append(first, len(keys)))), sets)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(own), pa.array(centre)], names=["place", "set_id", "centre"])

    known = described_sets.where("set_id is not null").select("set_id", "n_shingles", "keys")
    return known.mapInArrow(spread, "key long, set_id long, size long").repartition("key").mapInArrow(gather, "place long, set_id long, centre long").distinct()


def similar_sizes(inter: Column, a: Column, b: Column, percent: int) -> Column:
    return 100 * inter >= percent * (a + b - inter)


def unconnected_pairs(points: np.ndarray, sizes: np.ndarray, parts: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of different components whose points allow that they are similar, leaf by leaf of a tree of bounding boxes."""
    order = np.lexsort((points[:, 0], sizes))
    points, sizes, parts = points[order], sizes[order], parts[order]
    leaves = np.arange(0, len(order), LEAF)
    highest, least = np.maximum.reduceat(points, leaves), np.minimum.reduceat(sizes, leaves)
    for k, at in enumerate(leaves):
        shared = np.minimum(highest[k:], highest[k]).sum(axis=1)
        near = k + np.flatnonzero((100 + percent) * shared >= percent * (least[k:] + least[k]))
        others = (leaves[near][:, None] + np.arange(LEAF)).ravel()
        others = others[others < len(order)]
        for i in range(at, min(at + LEAF, len(order))):
            later = others[(others > i) & (parts[others] != parts[i])]
            shared = np.minimum(points[later], points[i]).sum(axis=1)
            later = later[(100 + percent) * shared >= percent * (sizes[later] + sizes[i])]
            yield np.full(len(later), order[i]), order[later]


def still_apart(met: DataFrame, parts: DataFrame) -> DataFrame:
    """(place, set_id, component) of the places in which sets of different components meet; `parts` has the components."""
    placed = met.join(parts.withColumnRenamed("node", "set_id"), "set_id", "left").select("place", "set_id", F.coalesce("component", "set_id").alias("component"))
    return placed.join(placed.groupBy("place").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y").select("place"), "place")


def maybe_linked(met: DataFrame, points: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """The set_id of each set that meets one of another component to which, by their group counts, it may be similar."""

    def search(table: pa.Table) -> pa.Table:
        ids, sizes, parts = (table.column(c).to_numpy() for c in ("set_id", "n_shingles", "component"))
        found = np.zeros(len(ids), bool)
        for a, b in unconnected_pairs(points_of(table.column("counts")), sizes, parts, percent):
            found[a] = found[b] = True
        return pa.table({"set_id": ids[found]})

    return still_apart(met, parts).join(points.drop("doc_id"), "set_id").groupBy("place").applyInArrow(search, "set_id long").distinct()


def links_between(marks: list[np.ndarray], parts: np.ndarray, percent: int, every: bool) -> Iterator[tuple[int, int]]:
    """Pairs of sets of different components that are similar if equal marks, 16 bits of each n-gram, mean equal n-grams.

    A pair connects its components, and no other pair of these is returned, unless `every` one is wanted.
    """
    sizes, parts, marked = np.array([len(m) for m in marks]), parts.copy(), np.zeros(1 << 16, bool)
    order = np.argsort(sizes, kind="stable")
    ends = np.searchsorted(sizes[order], 100 * sizes[order] // percent, "right")
    for at, i in enumerate(order):
        others = order[at + 1 : ends[at]]
        others = others[parts[others] != parts[i]]
        if len(others):
            marked[marks[i]] = True
            shared = np.add.reduceat(marked[np.concatenate([marks[j] for j in others])], np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
            marked[marks[i]] = False
            for j in others[(100 + percent) * shared >= percent * (sizes[others] + sizes[i])]:
                if every or parts[j] != parts[i]:
                    yield i, j
                if not every:
                    parts[parts == parts[j]] = parts[i]


def missed_links(met: DataFrame, sets: DataFrame, parts: DataFrame, percent: int, every: bool) -> DataFrame:
    """(a, b): pairs of sets that meet, belong to different components and are similar by their marks, as `links_between` has them."""

    def search(table: pa.Table) -> pa.Table:
        ids, marks = table.column("set_id").to_numpy(), [np.frombuffer(m, np.uint16) for m in table.column("marks").to_pylist()]
        found = np.array([*links_between(marks, table.column("component").to_numpy(), percent, every)], np.int64).reshape(-1, 2)
        pairs = np.sort(ids[found], axis=1)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    apart = still_apart(met.join(sets.select("set_id"), "set_id", "left_semi"), parts)
    return apart.join(sets.select("set_id", "marks"), "set_id").groupBy("place").applyInArrow(search, "a long, b long").distinct()


def possible(links: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """The links whose group counts allow that they are similar; far fewer whole sets are then moved to verify them."""

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = points_of(batch.column(2)), points_of(batch.column(3))
            near = (100 + percent) * np.minimum(a, b).sum(axis=1) >= percent * (a.sum(axis=1) + b.sum(axis=1))
            yield batch.select(["a", "b"]).filter(pa.array(near))

    side = lambda name: points.select(F.col("set_id").alias(name), F.col("counts").alias(f"{name}_counts"))
    both = links.join(side("a"), "a").join(side("b"), "b")
    return both.select("a", "b", "a_counts", "b_counts").mapInArrow(bound, "a long, b long")


def verified(links: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The links whose whole sets are similar."""
    sets = sets.join(links.select(F.explode(F.array("a", "b")).alias("set_id")), "set_id", "left_semi")
    side = lambda name: sets.select(F.col("set_id").alias(name), F.col("shingles").alias(f"{name}_set"))
    both = links.join(side("a"), "a").join(side("b"), "b")
    return both.where(similar_sizes(F.size(F.array_intersect("a_set", "b_set")), F.size("a_set"), F.size("b_set"), percent)).select("a", "b")


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of each row of `documents` (doc_id, text and any other columns, which are left out).

    Two texts link when their distinct `size`-word n-grams have a Jaccard similarity of `percent` or more.  A component is
    what links connect, named by its least doc_id.  A null or empty text has no n-grams and is alone.  Repeated rows stay and
    count as equal texts.  Sets are told apart by 64 bits: among ten billion different texts about three pairs are taken for equal.
    """
    spark = documents.sparkSession
    with scratch_folder(spark, "ngrams") as folder:

        def kept(table: DataFrame, name: str) -> DataFrame:
            table.write.parquet(f"{folder}/{name}")
            return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

        with small_batches(spark):
            rows = described(documents, size, percent)
            with short_lived_shuffles(spark):
                known = kept(rows, "described")
        with short_lived_shuffles(spark):
            met = kept(meetings(known, percent), "met")
            points = kept(known.drop("keys").join(met.select("set_id").distinct(), "set_id").dropDuplicates(["set_id"]), "points")
            # What may be similar to anything is found by counts alone, so only these texts are turned into sets again.
            links = met.where("set_id != centre").select(F.col("set_id").alias("a"), F.col("centre").alias("b")).distinct()
            close = kept(possible(links, points, percent), "close")
            ends = close.select(F.explode(F.array("a", "b")).alias("set_id"))
            tried = ends.unionByName(maybe_linked(met, points, components(close), percent)).distinct().checkpoint()
        needed = sets_of(documents, points.select("set_id", "doc_id").join(tried, "set_id"), size)
        with short_lived_shuffles(spark):
            with small_batches(spark):
                sets = kept(needed, "sets")
            near = verified(close, sets, percent).checkpoint()
            for every in (False, True):
                missed = kept(missed_links(met, sets, components(near), percent, every), f"missed_{every}")
                linked = verified(missed, sets, percent).checkpoint()
                near = near.unionByName(linked)
                # A pair that only seemed similar may have hidden others, so then all are compared.
                if linked.count() == missed.count():
                    break
            parts = components(near).withColumnRenamed("node", "set_id")
            placed = known.select("doc_id", "n_shingles", "set_id").join(parts, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
            first = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("first"))
            return stored(placed.join(first, "component", "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id")), "groups")


def one_of_each(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near duplicates: of each component the one with the least doc_id, once, with all its columns."""
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    ids = near_duplicates(documents, size, percent).groupBy(key.alias("key")).agg(F.bool_or(F.expr("doc_id <=> component_id")).alias("first"), F.count(F.lit(1)).alias("n")).checkpoint()
    # Only texts that may go, or whose doc_id is there twice, have to be moved.
    doubtful = in_any(ids.where("not first or n > 1").select(F.xxhash64("key")))(F.xxhash64(key))
    keyed = documents.where(doubtful).select(key.alias("key"), F.xxhash64("text").alias("same"), F.struct("*").alias("document"))
    rest = keyed.join(ids.where("first"), "key", "left_semi").dropDuplicates(["key", "same"]).select("document.*")
    return documents.where(~doubtful).union(rest)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The groups of documents that share nine tenths of their 3-word n-grams."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), 3, 90)
