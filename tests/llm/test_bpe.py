import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from hangar.llm import bpe
from hangar.llm.units import UnitEncoder

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def table():
    return bpe.merge_table(bpe.read_ranks(RANKS))


@pytest.fixture(scope="module")
def reference(table):
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=table.ranks, special_tokens={})


def encode(table, texts):
    ids, counts = table.units.encode([bpe.text_units(t) for t in texts])
    cuts = counts.cumsum()[:-1]
    return [part.tolist() for part in np.split(ids, cuts)]


ODD = ["", " ", "  ", "a  b", "a \n b", "\n\n x", "aaaaaaaaaaa" * 50, "l'été d'Anna, it's  they'll", "x" * 5000,
       "naïve ß ΑΣ    z", "12 345\t6", " lead", "trail ", "<|endoftext|>", "日本語 テキスト", "é́ !?...  ---"]


def test_odd_texts_match_the_tokenizer_library(table, reference):
    assert encode(table, ODD) == [reference.encode_ordinary(t) for t in ODD]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.sampled_from("aabe thonr'sSé \n\t.1ß*漢"), max_size=60), min_size=1, max_size=5))
def test_any_texts_match_the_tokenizer_library(table, reference, texts):
    assert encode(table, texts) == [reference.encode_ordinary(t) for t in texts]


def test_a_small_memory_changes_no_ids(table, reference):
    small = UnitEncoder(table.encode_units, memory=6)
    for texts in (ODD, ["one two three", "two three four"], ["two", "five six seven eight nine ten", "three"], ODD):
        ids, counts = small.encode([bpe.text_units(t) for t in texts])
        assert [part.tolist() for part in np.split(ids, counts.cumsum()[:-1])] == [reference.encode_ordinary(t) for t in texts]


def test_corpus_round_trip(spark, data_dir, reference):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = bpe.decode_documents(bpe.encode_documents(docs, RANKS), RANKS).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.ids == reference.encode_ordinary(texts[r.doc_id])
        assert bytes(r.decoded).decode() == texts[r.doc_id]


def test_nulls_repeats_clashing_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None, "k"), (2, "", "k"), (3, "hi there", "k"), (3, "hi there", "k"), (None, "x", "k")],
                                 "doc_id long, text string, ids string")
    rows = bpe.decode_documents(bpe.encode_documents(docs, RANKS), RANKS)
    assert sorted(bytes(r.decoded) for r in rows.collect()) == [b"", b"", b"hi there", b"hi there", b"x"]
    assert bpe.encode_documents(docs.limit(0), RANKS).count() == 0
