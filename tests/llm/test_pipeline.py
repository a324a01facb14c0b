import pytest

import corpus_pipeline as pipeline

EXTRA = ["quality", "code", "before", "spans", "_spans"]


@pytest.fixture
def documents(spark):
    """Documents (doc_id, text) with columns that are called like the stages' own."""

    def make(rows):
        names = ", ".join(f"{name} string" for name in EXTRA)
        return spark.createDataFrame([(i, t, "en", "web", len(t or ""), *EXTRA) for i, t in rows],
                                     f"doc_id long, text string, lang string, source string, n_chars long, {names}")
    return make


def result(found, docs):
    assert found.columns == docs.columns
    rows = found.collect()
    assert all([getattr(r, c) if c[0] != "_" else r[c] for c in EXTRA] == EXTRA for r in rows)
    return sorted(((r.doc_id or 0, r.text) for r in rows), key=str)


WORDS = "the quick brown fox jumps over a lazy dog while seven grey geese watch from beside an old stone mill near town"


def test_one_of_near_copies_stays(spark, documents):
    docs = documents([(5, WORDS), (3, WORDS), (3, WORDS), (4, WORDS.replace("the ", "The ")), (7, "something else entirely is written here today"), (None, WORDS)])
    kept = result(pipeline.keep_one_of_near_copies(spark, docs, ""), docs)
    assert kept == sorted([(3, WORDS), (7, "something else entirely is written here today"), (0, WORDS)], key=str)


def test_ids_to_keep_never_pass_through_the_driver(spark, documents):
    kept = pipeline.keep_one_of_near_copies(spark, documents([(1, WORDS), (2, WORDS), (3, "another text")]), "")
    assert {r.doc_id for r in kept.collect()} == {1, 3}
    assert "Broadcast" not in kept._jdf.queryExecution().executedPlan().toString()


def test_repeated_passages_go_without_broken_characters(spark, documents):
    passage = "".join(chr(0x4E00 + 37 * i % 3000) for i in range(60))
    docs = documents([(1, "A � " + passage + " end"), (2, "B � ü" + passage + "ü more"), (3, None), (4, "")])
    kept = dict(result(pipeline.remove_repeated_passages(spark, docs, ""), docs))
    assert kept == {1: "A � " + passage + " end", 2: "B � üü more", 3: None, 4: ""}


def test_personal_data_is_replaced(spark, documents):
    docs = documents([(1, "write to ann.example@mail.test or call"), (2, None), (3, "nothing here")])  # an invented address
    kept = dict(result(pipeline.redact_personal_data(spark, docs, ""), docs))
    assert "ann.example" not in kept[1] and kept[1].startswith("write to [") and kept[2] is None and kept[3] == "nothing here"


def test_packed_sequences_have_no_gaps(spark, documents):
    docs = documents([(i, " ".join(["word"] * (i * 400))) for i in range(1, 15)] + [(20, None)])
    rows = pipeline.pack_sequences(spark, docs, "").collect()
    assert {r.doc_id for r in rows} == {*range(1, 15), 20}
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0) and len(r.ids) == 4 * r.length
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 4096


def test_whole_pipeline_keeps_good_documents(spark, data_dir):
    rows = pipeline.run(spark, f"{data_dir}/sf0.001").collect()
    good = {r.doc_id for r in spark.read.parquet(f"{data_dir}/sf0.001/labels.parquet").where("quality = 1").collect()}
    documents = {r.doc_id for r in rows}
    assert documents and len(documents & good) > 0.5 * len(good)
