import random
import re

import numpy as np
import pytest
from tables import bag, save_texts

from shelfwise.llm import ngram_join
from shelfwise.session import ensure_checkpoint_dir


def set_of(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def groups_of(texts, size, percent):
    """Compare every pair, and let each text take the least number that it is connected to."""
    sets, group = [set_of(t, size) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {(i, len(s), group[i]) for i, s in enumerate(sets)}


def made_up_texts(seed):
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abcdE") for _ in range(3))
    texts = [None, "", " \n", "One", "one", "one two", "ONE\ttwo", "é É", " "]
    for n in (4, 9, 10, 12, 21, 40, 90, 200, 400):
        base = [word() for _ in range(n)]
        for edits in range(12):
            copy = base[:]
            for _ in range(edits * n // 150):
                copy[draw.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
        texts += [" ".join(base), " ".join(base[: n * 9 // 10]), " ".join(base[n // 10 :])]
    return texts


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, tmp_path, size, percent):
    texts = made_up_texts(size)
    folder = save_texts(spark, tmp_path, texts)
    got = ngram_join.near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), size, percent)
    want = groups_of(texts, size, percent)
    assert len({w[2] for w in want}) < len(texts) - 30
    assert set(bag(got, "doc_id", "n_shingles", "component_id")) == want


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_always_meet(percent):
    draw = np.random.default_rng(3)
    counts = draw.integers(0, 5, ngram_join.PLACES, np.uint8) if percent < ngram_join.LEAST_GROUPED else None
    for _ in range(2000):
        n = int(draw.integers(5, 400))
        a = draw.integers(0, 1 << 64, n, np.uint64)
        lost = int(draw.integers(0, n))
        b = np.concatenate([a[lost // 20 :], draw.integers(0, 1 << 64, lost // 20, np.uint64)])
        a, b = np.unique(a), np.unique(b)
        shared = len(np.intersect1d(a, b))
        if lost // 20 and 100 * shared >= percent * (len(a) + len(b) - shared):
            assert len(np.intersect1d(ngram_join.meeting_keys(a, percent, counts), ngram_join.meeting_keys(b, percent, counts)))


def test_counts_of_few_texts_are_small_to_send(spark):
    texts = spark.createDataFrame([("one two three",), ("One two three four",), (None,)], "text string")
    parts = ngram_join.ngram_counts(texts, 3)
    assert sum(map(len, parts.values())) < 10_000
    table = ngram_join.unpacked(parts)
    assert len(table) == ngram_join.PLACES and sorted(table[table > 0]) == [8, 13]


def test_empty_table(spark, tmp_path):
    assert ngram_join.near_duplicate_documents(spark, save_texts(spark, tmp_path, [])).count() == 0


def test_one_of_each_keeps_whole_rows_once(spark):
    long = " ".join(f"word{i}" for i in range(60))
    rows = [(1, long, "x"), (2, long + " more", "y"), (3, None, "z"), (3, None, "z"), (None, "other words", "k"), (None, "", "key"), (4, long, "x")]
    got = ngram_join.one_of_each(spark.createDataFrame(rows, "doc_id long, text string, key string"))
    assert got.columns == ["doc_id", "text", "key"]
    assert bag(got, "doc_id", "text", "key") == bag(spark.createDataFrame([rows[0], rows[2], rows[4], rows[5]], got.schema), "doc_id", "text", "key")


def test_many_similar_sets_need_few_links():
    draw = np.random.default_rng(5)
    base = draw.integers(0, 1 << 16, 300).astype(np.uint16)
    marks = [np.concatenate([base[: 300 - i % 7], draw.integers(0, 1 << 16, i % 7).astype(np.uint16)]) for i in range(60)]
    marks.append(draw.integers(0, 1 << 16, 300).astype(np.uint16))
    few = [*ngram_join.links_between(marks, np.arange(61), 80, every=False)]
    assert len(few) == 59 and {i for pair in few for i in pair} == set(range(60))
    assert len([*ngram_join.links_between(marks, np.arange(61), 80, every=True)]) == 60 * 59 // 2


def test_working_files_are_deleted(spark):
    texts = spark.createDataFrame([(i, " ".join(f"word{j}" for j in range(i, 90))) for i in range(5)], "doc_id long, text string")
    folder = spark._jvm.org.apache.hadoop.fs.Path(ensure_checkpoint_dir(spark))
    names = lambda: {f.getPath().getName() for f in folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)}
    before = names()
    assert {row["component_id"] for row in ngram_join.near_duplicates(texts).collect()} == {0}
    assert not [name for name in names() - before if "ngrams" in name]
