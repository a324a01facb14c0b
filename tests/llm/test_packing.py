import os
import struct

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hangar.llm import packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def ids_of(texts):
    with open(FILE, encoding="utf-8") as f:
        ids, counts = packing.word_tokenizer(f.read()).encode(texts)
    return [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]


ODD = ["", " ", "Hello, WORLD's  they'LL\t12 345", "ΑΣ ΣΑΣ. İstanbul ß", "é é ́x", "日本   語", "<|endoftext|>",
       "It<|endoftext|>'s <|startoftext|><|endoftext|>\n<|EndOfText|> e<|endoftext|>\u0301 <|endoftext",
       "a b\u0085c", "x" * 3000, "!!!??? ...", "\n\n"]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.sampled_from("abthe THE'sSé \n.1ßΣ́漢"), max_size=50), max_size=4))
def test_ids_match_the_tokenizer_library(library, texts):
    texts = texts + ODD
    assert ids_of(texts) == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def slow_best_fit(lengths, capacity):
    room, placed = [], [None] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fits = [(r, b) for b, r in enumerate(room) if r >= lengths[i]]
        if not fits:
            room.append(capacity)
            fits = [(capacity, len(room) - 1)]
        placed[i] = min(fits)[0]
        room[min(fits)[1]] -= lengths[i]
    return placed, len(room)


@settings(max_examples=300, deadline=None)
@given(st.integers(1, 20).flatmap(lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c), max_size=60))))
def test_best_fit_takes_the_tightest_sequence(case):
    capacity, lengths = case
    sequence, offset = packing.best_fit(lengths, capacity)
    rooms, count = slow_best_fit(lengths, capacity)
    assert [capacity - o for o in offset] == rooms
    assert len(set(sequence)) == count


def check_layout(rows, capacity):
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values(), default=0) <= capacity
    return filled


def test_corpus_is_packed_whole(spark, data_dir, library):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").repartition(3)
    pieces = packing.token_pieces(docs, FILE, capacity=512)
    rows = packing.pack(pieces, docs.count(), capacity=512, group=400).collect()
    filled = check_layout(rows, 512)
    assert len(filled) <= 1.02 * sum(filled.values()) / 512 + 3
    ids = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        got = ids.setdefault(r.doc_id, [])
        assert r.start == len(got) == 512 * r.piece
        got.extend(struct.unpack(f"<{r.length}I", r.ids))
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert ids == {k: library.encode(t, add_special_tokens=False).ids + [1] for k, t in texts.items()}


def test_odd_rows(spark):
    rows = [(1, None, 0), (2, "", 0), (2, "", 0), (None, "a b c d e", 0), (4, "a b c", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    got = packing.pack(packing.token_pieces(docs, FILE, capacity=4).withColumn("extra", F.lit("x")), 5, capacity=4).collect()
    check_layout(got, 4)
    assert sorted((r.doc_id or 0, r.piece, r.length) for r in got) == [(0, 0, 4), (0, 1, 2), (1, 0, 1), (2, 0, 1), (2, 0, 1), (4, 0, 4)]
    assert packing.pack(packing.token_pieces(docs.limit(0), FILE), 0).count() == 0
