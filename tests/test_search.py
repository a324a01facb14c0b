import math
import re
from collections import Counter

from hangar.operators import search
from hangar.plans import documents


def ranked(texts, phrase, best=10):
    """The best matches of a phrase, scored document by document."""
    found = {k: Counter(re.findall(r"[^\W_]+", (t or "").lower())) for k, t in texts.items()}
    mean = sum(sum(c.values()) for c in found.values()) / len(found)
    scores = {}
    for word in {*re.findall(r"[^\W_]+", phrase.lower())}:
        n = sum(word in c for c in found.values())
        for key, c in found.items():
            if word in c:
                part = math.log(1 + (len(found) - n + 0.5) / (n + 0.5)) * 2.2 * c[word] / (c[word] + 1.2 * (0.25 + 0.75 * sum(c.values()) / mean))
                scores[key] = scores.get(key, 0) + part
    order = sorted(((-round(s, 6), k) for k, s in scores.items()))[:best]
    return [(phrase, n, k, -s) for n, (s, k) in enumerate(order, 1)]


def same(got, want):
    got = sorted(tuple(r) for r in got)
    assert [r[:3] for r in got] == [r[:3] for r in sorted(want)]
    assert all(abs(a[3] - b[3]) < 2e-6 for a, b in zip(got, sorted(want)))


def test_small_texts_with_ties_accents_and_nulls(spark, tmp_path):
    texts = {"b": "Bird strike, BIRD!", "a": "bird_strike bird", "c": None, "d": "", "e": "Naïve façade 42 strikes", "f": "naive 42"}
    table = spark.createDataFrame(list(texts.items()), "file_name string, text string")
    search.write_index(table, str(tmp_path / "index"))
    phrases = ["strike strike BIRD", "naïve 42", "nothing such", "?!"]
    same(search.search(spark, str(tmp_path / "index"), phrases, best=2).collect(), [r for p in phrases for r in ranked(texts, p, 2)])
    search.write_index(table.limit(0), str(tmp_path / "empty"))
    assert search.search(spark, str(tmp_path / "empty"), phrases).count() == 0


def test_current_documents_match_a_plain_scan(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    texts = {r.file_name: r.pdf_body for r in documents.processed_catalog_upsert(spark, root).collect()}
    want = [r for phrase in documents.SEARCHED for r in ranked(texts, phrase)]
    assert want
    same(documents.document_search(spark, root).collect(), want)
