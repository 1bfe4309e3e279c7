"""What a mix takes of each source and document, against a plain loop."""

import random

import pytest
from tables import DOCUMENTS, save

from shelfwise.llm import mixing


def targets_by_loop(sizes):
    """Share out words by weight, and share again what is above twice a source's size."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    targets, left = dict.fromkeys(names, 0.0), 1.5 * sum(sizes.values())
    while left > 1e-9:
        takers = [name for name in names if targets[name] < 2 * sizes[name]]
        total, rest = sum(weight[t] for t in takers), 0.0
        for name in takers:
            targets[name] += left * weight[name] / total
            rest += max(0.0, targets[name] - 2 * sizes[name])
            targets[name] = min(targets[name], 2 * sizes[name])
        left = rest
    return targets


def made_up(seed, count, names):
    draw = random.Random(seed)
    return [(i, draw.choice([None, "", " \n ", "a\tb", "one", "word " * draw.randrange(200)]), "en", names[min(int(draw.expovariate(0.7)), len(names) - 1)], 1) for i in range(count)]


@pytest.mark.parametrize(("seed", "count", "names"), [(1, 700, ["b", "é", None, "a", "Z", "c", "", "d"]), (2, 300, ["only"]), (3, 9, ["a", "b", "c", None])])
def test_sources_meet_their_targets(spark, tmp_path, seed, count, names):
    rows = made_up(seed, count, names)
    folder = save(spark, tmp_path, "documents", rows, DOCUMENTS)
    got = {r.doc_id: r for r in mixing.mixed_documents(spark, folder).collect()}
    assert sorted(got) == list(range(count))
    sizes, taken = {}, {}
    for doc_id, text, _, source, _ in rows:
        assert got[doc_id].size == len((text or "").split())
        assert 0 <= got[doc_id].taken == got[doc_id].whole_times * got[doc_id].size + got[doc_id].part <= 2 * got[doc_id].size
        sizes[source] = sizes.get(source, 0) + got[doc_id].size
        taken[source] = taken.get(source, 0) + got[doc_id].taken
    targets = targets_by_loop(sizes)
    for doc_id, _, _, source, _ in rows:
        assert got[doc_id].source_size == sizes[source]
        assert got[doc_id].target == pytest.approx(targets[source])
    assert all(abs(taken[s] - targets[s]) <= 0.5 + 1e-6 for s in sizes)
    # Within a source, at most one document is cut.
    assert all(sum(0 < got[r[0]].part < got[r[0]].size for r in rows if r[3] == s) <= 1 for s in sizes)
    again = {r.doc_id: r for r in mixing.mixed_documents(spark, save(spark, tmp_path / "again", "documents", rows[::-1], DOCUMENTS)).collect()}
    assert again == got


def test_odd_tables(spark, tmp_path):
    assert mixing.mixed_documents(spark, save(spark, tmp_path / "none", "documents", [], DOCUMENTS)).count() == 0
    wordless = [(1, None, "en", "a", 0), (2, " ", "en", None, 0)]
    assert [r.taken for r in mixing.mixed_documents(spark, save(spark, tmp_path / "wordless", "documents", wordless, DOCUMENTS)).collect()] == [0, 0]
    rows = [(None, "a b c", "en", "s", 1, 5), (7, "a b c", "en", "s", 1, 6), (7, "a b c", "en", "s", 1, 6), (7, "long " * 100_000, "en", "s", 1, 7)]
    clashing = spark.createDataFrame(rows, DOCUMENTS + ", range long")
    taken = [r.taken for r in mixing.mixed(clashing, mixing.F.size(mixing.words_of(mixing.F.col("text")))).collect()]
    assert len(taken) == 4 and sum(taken) == round(1.5 * 100_009)
