import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hangar.llm import personal

# The personal data and credentials in these tests are made up.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind, text):
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def slow_spans(text):
    found = [(m.start(), i, m.end()) for i, (kind, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text) if holds(kind, m[0])]
    return sorted(found)


def spans(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "i long, text string, spans string")
    nothing = personal.SpanClassifier(-1.0, {}, {})
    rows = personal.with_spans(docs, nothing).orderBy("i").collect()
    return [[tuple(s) for s in r.spans] for r in rows]


ODD = [None, "", "a.b@c.de_f@g.hi", "é 4111 1111 1111 1111 4111-1111-1111-1111", "1.2.3.4.5.6.7.8 256.1.1.1 00255.1.1.1", "x@y z@w.v.",
       "+1 (499) 555-6503. +12345678", "\U0001f600 call +49 30 1234567 or 10.0.0.1", "9" * 30000, "a" * 30000 + "@b.c", "4 " * 5000, "é@b.c @@a@b.c"]


def test_odd_texts(spark):
    assert spans(spark, ODD) == [slow_spans(t or "") for t in ODD]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(st.sampled_from("a1234567890.@+- ()_é"), max_size=40), min_size=40, max_size=80))
def test_any_text_matches_the_plain_patterns(spark, texts):
    assert spans(spark, texts) == [slow_spans(t) for t in texts]


def test_credentials_are_told_from_ordinary_words(spark):
    keys = [f"{i * 7919 % 65536:04x}a1b2c3d4e5f60718" for i in range(60)]
    texts = [f"the password={k} was" for k in keys] + [f"found AKIA{i:03d}BCDEFGHIJK2LM here" for i in range(30)]
    texts += [f"see holidaysnapshot{i} or chapterheading_{i} now" for i in range(80)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    model = personal.fit(docs)
    rows = personal.with_spans(docs, model).select("text", "spans", personal.redact(F.col("text"), F.col("spans")).alias("clean")).collect()
    for r in rows:
        if "holiday" in r.text:
            assert r.clean == r.text
        else:
            assert r.clean in ("the password=[CREDENTIAL] was", "found [CREDENTIAL] here")
    empty = personal.fit(docs.limit(0))
    assert personal.with_spans(docs.limit(0), empty).count() == 0


def test_redaction_joins_overlaps(spark):
    docs = spark.createDataFrame([("é +4111111111111111 a@b.c!",), ("none",), (None,)], "text string")
    got = personal.with_spans(docs, personal.SpanClassifier(-1.0, {}, {})).select(personal.redact(F.col("text"), F.col("spans")).alias("t"))
    assert [r.t for r in got.collect()] == ["é +[CARD] [EMAIL]!", "none", None]
