import random

from tables import DOCUMENTS, save

import corpus_pipeline
from shelfwise.session import scratch_path


def prose(seed, n=120):
    """Made-up English with common words in their usual share."""
    draw = random.Random(seed)
    return " ".join(draw.choice(["the", "of", "and", "to", "in", "a", "cat", "house", "river", "morning", "stone", "winter", "letter", "walked"]) for _ in range(n)) + "."


def test_every_decision_takes_effect(spark, tmp_path):
    item = " ".join(f"quizword{i}" for i in range(12))
    texts = [prose(i) for i in range(40)]
    texts += [prose(3), prose(4) + " more", "#### $$$$ 1234 " * 80, prose(50) + " " + item, prose(51) + " mail me@made-up.example now", None, ""]
    clash = DOCUMENTS + ", spans string, words int, component_id long"
    rows = [(i, t, "en", "made", len(t or ""), "x", 1, None) for i, t in enumerate(texts)]
    folder = save(spark, tmp_path, "documents", rows + rows[7:8], clash)
    save(spark, tmp_path, "benchmark", [(1, item)], "item_id long, text string")
    docs, at = spark.read.parquet(f"{folder}/documents.parquet"), scratch_path(spark, "stages")
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{at}/{len(kept)}")
        columns, docs = docs.columns, spark.read.parquet(f"{at}/{len(kept)}")
        kept.append(sorted(r.doc_id for r in docs.collect()))
        assert name == "best-fit packing" or docs.columns == columns
        if name == "personal data":
            row = docs.where("doc_id = 44").first()
            assert row.text == prose(51) + " mail [email] now" and row.n_chars == len(row.text)
    clean = list(range(40))
    assert kept[0] == sorted([*clean, 7, 40, 41, 43, 44])
    assert kept[1] == [*clean, 43, 44]
    assert kept[2] == kept[3] == kept[4] == [*clean, 44]


def test_empty_table(spark, tmp_path):
    folder = save(spark, tmp_path, "documents", [], DOCUMENTS)
    save(spark, tmp_path, "benchmark", [], "item_id long, text string")
    assert corpus_pipeline.run(spark, folder).count() == 0
