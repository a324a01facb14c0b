import zlib

from pyspark.sql import functions as F

from hangar.llm import quality


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").withColumnRenamed("quality", "label")
    held = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = quality.fit(docs, labels.where(~held))
    scored = quality.with_scores(docs, model, keep=["doc_id"])
    rows = scored.join(labels, "doc_id").collect()
    rows = [r for r in rows if zlib.crc32(str(r.doc_id).encode()) % 4 == 2]
    assert len(rows) > 500
    good = [r.score for r in rows if r.label == 1]
    bad = [r.score for r in rows if r.label == 0]
    assert sum(s >= 0.7 for s in good) / len(good) > 0.98
    assert sum(s < 0.7 for s in bad) / len(bad) > 0.95
    assert scored.count() == docs.count()


def test_odd_rows_and_missing_labels(spark):
    rows = [(1, "plain words here", 5), (2, "la la la la la la", 5), (3, None, 5), (4, "", 5), (1, "plain words here", 5), (None, "x", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None), (77, 1)], "doc_id long, label int")
    got = quality.with_scores(docs, quality.fit(docs, labels))
    assert got.columns == ["doc_id", "text", "score"]
    scores = {r.doc_id: r.score for r in got.collect()}
    assert len(scores) == 5 and scores[1] > 0.7 > scores[2] and 0 < scores[3] == scores[4] < 1
    none = quality.fit(docs, labels.limit(0))
    assert {r.score for r in quality.with_scores(docs, none).collect()} == {1.0}
    assert quality.with_scores(docs.limit(0), quality.fit(docs.limit(0), labels)).count() == 0
