import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tables import bag, save_texts
from tokenizers import Tokenizer

from shelfwise.llm import packing, token_counts
from shelfwise.llm.vocabulary import tokenizer_path
from shelfwise.session import BATCH_BYTES

TEXTS = [
    "The cat's  hat,\n\n it'll do 123 456.", "", None, " ", "  leading", "trailing  ", "tab\t x \u00a0y\u3000 z", "<|endoftext|>", "a<|endoftext|> b <|endoftext|>",
    "größer ñandú 漢字かな 🙂🙂", "\x00\x1c\x85\u2028 odd", "a" * 3000, "word " * 5000, "!?" * 900 + " 'S 's'", "\r\n\r\n \r\n",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path(None))


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_counts_equal_the_tokenizer(spark, tmp_path, tokenizer):
    counts = token_counts.document_token_counts(spark, save_texts(spark, tmp_path, TEXTS))
    want = {(i, len((t or "").encode()), len(ids_of(tokenizer, t)), len(ids_of(tokenizer, t)) > 1024) for i, t in enumerate(TEXTS)}
    assert set(bag(counts, "doc_id", "n_bytes", "n_tokens", "over_limit")) == want


def test_packing_loses_no_token(spark, tmp_path, tokenizer):
    texts = TEXTS + [f"note {i} " * (i % 700) for i in range(300)]
    rows = packing.packed_training_sequences(spark, save_texts(spark, tmp_path, texts)).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert len(pieces) == len(texts)
    total = 0
    for doc, own in pieces.items():
        ids, own = np.array(ids_of(tokenizer, texts[doc]) + [0], "<u4"), sorted(own, key=lambda r: r.piece)
        total += len(ids)
        assert [r.piece for r in own] == list(range(len(own)))
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))] and sum(r.length for r in own) == len(ids)
        assert all(r.length == 2048 for r in own[1:]) and own[0].length <= 2048
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own)
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))] and sum(r.length for r in own) <= 2048
    assert len(sequences) <= -(-total // 2048) + 1


def test_several_rounds_pack_as_well_as_one(spark):
    lengths = [(i, 0, 0, 1 + i * i % 97, 0) for i in range(2000)]
    frame = spark.createDataFrame(lengths, "doc_id long, piece int, start long, length long, ids_crc32 long")
    sequences = packing.pack(spark, frame, 100, items_per_task=100, fan_in=3).collect()
    assert sorted(m.doc_id for s in sequences for m in s.members) == list(range(2000))
    assert len(sequences) <= 1.05 * len(packing.best_fit([x[3] for x in lengths], 100))


def test_empty_table_packs_into_nothing(spark, tmp_path):
    folder = save_texts(spark, tmp_path, [])
    assert packing.packed_training_sequences(spark, folder).count() == 0
    assert token_counts.document_token_counts(spark, folder).count() == 0


def test_texts_reach_python_in_small_batches(spark):
    def one_piece(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (0, 0, 0, 1, batch.nbytes)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    texts = spark.range(0, 4000, 1, 1).select(F.expr("repeat('word ', 1000)").alias("text"))
    batches = texts.mapInArrow(one_piece, "doc_id long, piece long, start long, length long, ids_crc32 long")
    before = spark.conf.get(BATCH_BYTES)
    sizes = [m.ids_crc32 for row in packing.pack(spark, batches, 2048).collect() for m in row.members]
    assert sum(sizes) > 20_000_000 and max(sizes) < 3_000_000
    assert spark.conf.get(BATCH_BYTES) == before
