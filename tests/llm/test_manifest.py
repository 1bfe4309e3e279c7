"""The manifest against a plain loop over whole trees."""

import hashlib
import random

import pytest
from tables import DOCUMENTS, bag

from pyspark.sql import functions as F
from shelfwise.llm import manifest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(values):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes):
    """The root of a tree, and for each of its leaves the neighbours on the way up, as (node, stands left)."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            pair = range(place - place % 2, min(place - place % 2 + 2, len(nodes)))
            proofs[leaf].append([(nodes[x], x < place) for x in pair if x != place])
            at[leaf] = place // 2
        nodes = [h(*nodes[x : x + 2]) for x in range(0, len(nodes), 2)]
    return nodes[0], proofs


def by_loop(rows, changed):
    """What `document_proofs` returns of rows (doc_id, text, lang, source, n_chars), of which `changed` were received with another n_chars."""
    leaf = lambda r, more=0: leaf_of((r[0], r[3], r[2], r[4] + more if r[4] is not None else None, r[1]))
    parts = {}
    for row in rows:
        parts.setdefault(row[2], []).append(row)
    names = sorted(parts, key=lambda name: (name is not None, (name or "").encode()))
    trees = {}
    for name in names:
        parts[name].sort(key=lambda r: (r[0] is None, r[0] or 0, leaf(r)))
        trees[name] = climb([leaf(r) for r in parts[name]])
    root, above = climb([trees[name][0] for name in names])
    found = []
    for name, outer in zip(names, above):
        for row, inner in zip(parts[name], trees[name][1]):
            node = leaf(row, 1 if row[0] in changed else 0)
            for beside in inner + outer:
                node = h(*[n for n, left in beside if left], node, *[n for n, left in beside if not left])
            found.append((row[0], leaf(row), trees[name][0], root, h(*[n for beside in inner + outer for n, _ in beside]), node, node == root))
    return found


def made_up(count, langs):
    draw = random.Random(count)
    rows = [(i, draw.choice([None, "", "é text", f"text {i}"]), draw.choice(langs), draw.choice([None, "a", "b"]), draw.choice([None, i])) for i in range(count)]
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize(("rows", "levels"), [
    (made_up(1, ["en"]), 12),
    (made_up(5, ["en", None, "", "é", "z"]), 12),
    (made_up(150, ["en", "en", "en", None, "de"]), 2),
    (made_up(40, [str(i) for i in range(30)]), 1),
    (made_up(70, ["en"]), 12),
    (made_up(9, ["en"]) + [(3, "again", "en", "a", 1), (None, "x", "en", "a", None), (None, "x", "en", "a", None), (None, "w", "en", "a", None)], 1),
])
def test_proofs_equal_a_loop_over_whole_trees(spark, rows, levels):
    changed = set(range(0, len(rows), 3))
    count = F.when(F.col("doc_id").isin(*changed), F.col("n_chars") + 1).otherwise(F.col("n_chars")).alias("n_chars")
    documents = spark.createDataFrame(rows, DOCUMENTS).withColumn("received", F.struct("doc_id", "text", "lang", "source", count)).withColumn("path", F.lit("clash"))
    got = manifest.document_proofs(documents, levels)
    assert sorted(map(str, map(tuple, got.drop("path").collect()))) == sorted(map(str, by_loop(rows, changed)))


def test_no_documents(spark):
    documents = spark.createDataFrame([], DOCUMENTS)
    assert not bag(manifest.document_proofs(documents.withColumn("received", F.struct("*"))), "doc_id")
