import numpy as np
from pyspark.sql import functions as F

from hangar.llm import neighbours


def exact(ids, rows, query, count=5):
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit[ids.index(query)]
    return sorted(((-s, i) for i, s in zip(ids, near.tolist()) if i != query))[:count]


def test_recall_and_scores(spark, data_dir):
    vectors = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet")
    got = {}
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0")).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.id, r.score))
    all_rows = vectors.collect()
    ids, rows = [r.vec_id for r in all_rows], np.array([r.embedding for r in all_rows], float)
    assert set(got) == {i for i in ids if i % 50 == 0}
    hits = 0
    for query, found in got.items():
        want = exact(ids, rows, query)
        found.sort()
        assert [r for r, _, _ in found] == [1, 2, 3, 4, 5]
        hits += len({i for _, i in want} & {i for _, i, _ in found})
        a = rows[ids.index(query)]
        for _, i, score in found:
            b = rows[ids.index(i)]
            assert abs(score - a @ b / np.linalg.norm(a) / np.linalg.norm(b)) < 1e-12
    assert hits / (5 * len(got)) > 0.95


def test_copies_ties_and_unusable_vectors(spark):
    rows = [(i, [1.0, 0.0]) for i in range(1, 30)] + [(50, [1.0, 1.0]), (50, [1.0, 1.0]), (51, [2.0, 2.0]), (60, None), (61, [0.0, 0.0]),
                                                       (62, [float("nan"), 1.0]), (63, [None, 1.0]), (64, [float("inf"), 1.0]), (None, [1.0, 0.5])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("rank", F.lit("x"))
    got = {}
    for r in neighbours.nearest(vectors, vectors).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.id)
    assert set(got) == {*range(1, 30), 50, 51}
    assert got[2] == [1, 3, 4, 5, 6] and got[29] == [1, 2, 3, 4, 5]
    assert got[50] == [51, 1, 2, 3, 4] and got[51] == [50, 1, 2, 3, 4]
    assert neighbours.nearest(vectors.limit(0), vectors.limit(0)).count() == 0
    two = vectors.where("vec_id IN (1, 50)")
    assert [(r.query_id, r.id) for r in neighbours.nearest(two, two).orderBy("query_id").collect()] == [(1, 50), (50, 1)]


def test_small_distant_groups_are_connected(spark):
    rows = [(i, [1.0, 0.01 * i, 0.0]) for i in range(3)] + [(i, [-1.0, 0.0, 0.01 * i]) for i in range(3, 6)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in neighbours.nearest(vectors, vectors).collect():
        got.setdefault(r.query_id, set()).add(r.id)
    assert got == {i: {*range(6)} - {i} for i in range(6)}


def test_recall_over_many_leaves(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF", 40)
    rows = np.random.default_rng(2).standard_normal((4000, 24))
    vectors = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<float>")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 40 = 0")).collect()
    ids = [*range(len(rows))]
    want = {(q, i) for q in range(0, len(rows), 40) for _, i in exact(ids, rows, q)}
    recall = len(want & {(r.query_id, r.id) for r in found}) / len(want)
    assert recall > 0.95, recall


def test_crowd_around_one_vector_is_dealt_out(spark, monkeypatch):
    # Made-up graph: 300 vectors that all point to vector 0 only. They must find each other in several tasks.
    monkeypatch.setattr(neighbours, "_CROWD", 50)
    draw = np.random.default_rng(3)
    rows = [(i, draw.standard_normal(8).astype(np.float16).tobytes(), [0] if i else [], [-1.0] if i else [], [True] if i else []) for i in range(301)]
    plans = []
    merged = neighbours._merged
    monkeypatch.setattr(neighbours, "_merged", lambda rows: plans.append(rows) or merged(rows))
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        better = neighbours._descend(spark.createDataFrame(rows, neighbours._GRAPH)).collect()
        told = plans[0].where("packed IS NULL").select("node", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set(coalesce, before)
    assert sum(len(r.others) for r in better) > 10 * 300
    assert len({r.task for r in told}) > 1
