"""Sequence packing: ids as the tokenizer gives them, places without gaps or overlaps, hardly any room wasted."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm import sequence_packing

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
DICE = random.Random(5)
PARTS = ["Don't", "naïve", "é", "́", "ΣΑΣ", "İ", " ", "  ", "\n", "\t", " ", "\x1f", " ", "123", "...", "!?", "<|endoftext|>", "<|ENDOFTEXT|>", "中文", "\U0001F600", "don", "'t", "a", "Ab"]
# Made-up texts that mix scripts, white space and the names of special tokens.
TEXTS = [(k, "".join(DICE.choice(PARTS) for _ in range(DICE.randint(1, 30)))) for k in range(300)]
TEXTS += [(300, None), (300, None), (301, ""), (302, " \n"), (303, "word " * 9000), (None, "one two"), (304, "x" * 50_000)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash", 1) for i, t in TEXTS], "doc_id long, text string, ids string, length int")


def test_pieces_hold_the_ids_of_the_whole_text(docs):
    tokenizer = Tokenizer.from_file(PATH)
    found = {}
    for r in sequence_packing.cut_pieces(docs.where("doc_id is not null").distinct(), PATH).orderBy("doc_id", "piece").collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.length == len(ids) <= 4096 and r.start == len(found.get(r.doc_id, [])) == r.piece * 4096
        found.setdefault(r.doc_id, []).extend(ids)
    assert found == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in TEXTS if i is not None}


def test_sequences_are_full_and_hold_every_token_once(docs):
    pieces = sequence_packing.cut_pieces(docs, PATH, length=64)
    packed = sequence_packing.pack(pieces, length=64)
    rows = packed.collect()
    assert len(rows) == pieces.count()
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length, r.ids))
    texts = {r.sequence_id: r for r in sequence_packing.sequences(packed).collect()}
    for number, parts in by_sequence.items():
        parts.sort()
        assert [p[0] for p in parts] == np.cumsum([0, *(p[1] for p in parts)])[:-1].tolist()
        assert texts[number].length == sum(p[1] for p in parts) <= 64 and texts[number].ids == b"".join(p[2] for p in parts)
    assert len(by_sequence) <= 1.01 * -(-sum(r.length for r in rows) // 64) + 1


def test_few_open_sequences_still_take_every_piece(spark):
    sizes = [DICE.randint(1, 100) for _ in range(3000)]
    pieces = spark.createDataFrame([(k, s) for k, s in enumerate(sizes)], "id long, length long")
    packed = sequence_packing.pack(pieces, length=100, open_sequences=8, lot_tokens=20_000).groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end")).collect()
    assert sum(r.n for r in packed) == sum(sizes) and all(r.n == r.end <= 100 for r in packed)


def test_the_fullest_sequence_closes_first():
    open_ = sequence_packing.OpenSequences(10, 2)
    assert [open_.place(s) for s in (7, 6, 5, 3, 4, 5)] == [(0, 0), (1, 0), (2, 0), (1, 6), (2, 5), (3, 0)]


def test_nothing_to_pack(docs):
    assert sequence_packing.pack(sequence_packing.cut_pieces(docs.where("doc_id = -1"), PATH)).count() == 0
