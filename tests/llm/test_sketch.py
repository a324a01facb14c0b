import pytest
from pyspark.sql import functions as F

from hangar.llm import sketch


def shingles(text, words=5):
    found = text.lower().split()
    return {tuple(found[i:i + words]) for i in range(max(len(found) - words + 1, min(len(found), 1)))}


def words(a, b):
    return " ".join(f"w{i}" for i in range(a, b))


PAIRS = [(words(0, 3000), words(750, 3750)), (words(0, 900), words(0, 900)), (words(0, 50), words(10, 50)), (words(0, 500), words(600, 900)),
         ("a b", "a b c"), ("", "a"), ("", None), ("A  b\nC d e", "a b c d e"), (words(0, 400), words(0, 4000))]


def test_estimates_are_close_to_the_exact_shares(spark):
    pairs = spark.createDataFrame([(i, a, b, "x") for i, (a, b) in enumerate(PAIRS)], "i int, a string, b string, sa string")
    got = sketch.with_sketches(pairs, {"sa": "a", "sb": "b"}).select(
        "i", sketch.resemblance(F.col("sa"), F.col("sb")).alias("both"), sketch.containment(F.col("sa"), F.col("sb")).alias("within"),
        sketch.distinct_shingles(F.col("sa")).alias("n"), (F.size("sa") <= sketch.K).alias("bounded"),
        (sketch.as_text(F.col("sa")) == sketch.as_text(F.col("sb"))).alias("same")).orderBy("i").collect()
    for r, (a, b) in zip(got, PAIRS):
        x, y = shingles(a), shingles(b or "")
        assert r.bounded and r.same == (x == y)
        assert r.both == pytest.approx(len(x & y) / len(x | y) if x | y else 1, abs=0.15)
        assert r.within == pytest.approx(len(x & y) / len(x) if x else 1, abs=0.3)
        assert r.n == pytest.approx(len(x), rel=0.3)


def test_sketches_of_parts_merge(spark):
    row = spark.createDataFrame([(words(0, 700), words(300, 1500))], "a string, b string").select(
        sketch.shingle_hashes(F.col("a")).alias("a"), sketch.shingle_hashes(F.col("b")).alias("b")).select(
        sketch.merge(sketch.bottom(F.col("a")), sketch.bottom(F.col("b"))).alias("merged"),
        sketch.bottom(F.concat("a", "b")).alias("whole")).first()
    assert row.merged == row.whole and len(row.whole) == sketch.K


def test_empty_table(spark):
    assert sketch.with_sketches(spark.createDataFrame([], "text string"), {"s": "text"}).count() == 0
