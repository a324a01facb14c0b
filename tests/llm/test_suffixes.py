import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from hangar.llm import suffixes


def slow(rows, length):
    """Kept bytes, removed bytes and removed runs of each row, by looking at every string."""
    first = {}
    def order(k):
        return 2 ** 63 if k is None else k

    for key, data in rows:
        for s in range(len(data) - length + 1):
            w = data[s:s + length]
            first[w] = min(first.get(w, (order(key), s)), (order(key), s))
    found = []
    for key, data in rows:
        gone = np.zeros(len(data) + 1, bool)
        for s in range(len(data) - length + 1):
            if first[data[s:s + length]] < (order(key), s):
                gone[s:s + length] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        found.append((key, kept, len(data), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum())))
    return found


def check(spark, rows, length):
    docs = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, n_spans string")
    got = suffixes.without_repeats(docs, length).select("doc_id", "kept_data", "n_bytes", "n_removed", "n_spans").collect()
    want = slow([(k, (t or "").encode()) for k, t in rows], length)
    assert sorted(((r[0], bytes(r[1]), *r[2:]) for r in got), key=str) == sorted(want, key=str)
    return want


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.binary(max_size=6).map(lambda b: bytes(97 + x % 3 for x in b)), min_size=1, max_size=12).map(sorted), min_size=1, max_size=6))
def test_merged_runs_are_sorted_with_their_shared_prefixes(runs):
    merged = list(suffixes.merge_runs([suffixes.front_code(r) for r in runs]))
    strings = [m[2] for m in merged]
    assert strings == sorted(s for r in runs for s in r)
    assert all(runs[r][i] == s for r, i, s, _ in merged)
    assert [m[3] for m in merged][1:] == [suffixes.common_prefix(a, b, 0) for a, b in zip(strings, strings[1:])]


def test_repeats_in_copies_passages_and_periods(spark, monkeypatch):
    rnd = random.Random(5)
    words = ["the", "größe", "of", "and", "river", "stone", "a", "passage", "light"]

    def text(n):
        return " ".join(rnd.choice(words) + rnd.choice("abcdefgh") for _ in range(n))

    shared, base = text(40), text(120)
    rows = [(i, text(20) + shared[rnd.randrange(30):] + text(15)) for i in range(12)]
    rows += [(50 + i, base[i * 7:] + text(3)) for i in range(6)] + [(70, base), (70, base), (71, base), (None, base), (None, shared)]
    rows += [(80, "la " * 200), (81, "x" * 350), (82, "x" * 99), (83, None), (84, ""), (85, shared[:101]), (86, base[:150] + "!" + base[150:])]
    rows += [(90, text(50) + base[:300]), (90, base[5:290] + text(50))]
    rnd.shuffle(rows)
    assert sum(w[3] for w in check(spark, rows, 100)) > 5000
    monkeypatch.setattr(suffixes, "_BLOCK_BYTES", 150)
    check(spark, rows, 64)


def test_real_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    check(spark, [(r.doc_id, r.text) for r in docs.collect()], 100)
    assert suffixes.without_repeats(docs.limit(0)).count() == 0


def test_a_passage_of_many_documents_does_not_fill_one_bucket(spark):
    rnd = random.Random(3)

    def text(n):
        return "".join(rnd.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(n))

    shared = text(400)
    rows = [(i, text(rnd.randrange(150, 250)) + (shared if i % 3 == 0 else "") + text(200)) for i in range(900)]
    check(spark, rows, 100)
    docs = spark.createDataFrame(rows, "document long, text string").selectExpr("*", "document AS order").coalesce(2)
    load = {}
    for r in suffixes.sorted_runs(docs, 100).where("bucket >= 0").collect():
        load[r.bucket] = load.get(r.bucket, 0) + len(r.documents)
    assert 0 < max(load.values()) < 60  # 300 documents hold the passage
