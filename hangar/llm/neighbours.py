"""Approximate nearest neighbours by cosine: a neighbour graph refined by joins, searched greedily.

Vectors are first put in leaves of a few random partitionings, where near ones are found exactly.
NN-descent then improves the graph: every vector sends itself to the vectors it points to, and those
that meet at a common neighbour are compared with each other, unless they met there before. A search
walks from a query's own place in the graph to the neighbours of the best vectors found so far. Equal
vectors are one node of the graph, so a vector that very many rows share costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hangar.session import checkpoint_root

#: Neighbours of a vector in the graph.
DEGREE = 32
#: Vectors in a leaf of a random partitioning, and number of partitionings.
LEAF, PARTITIONINGS = 4096, 12
#: The graph is refined until a round changes no more than this share of its edges.
SETTLED = 0.01
#: Vectors that a search keeps in view, and how often it looks at the neighbours of new ones.
BEAM, STEPS = 64, 3
#: Vectors compared at once where they meet, and the best of them that each is told of.
_MEETING, _PROPOSED = 96, 16
#: Visitors of a vector from which they are dealt out to several tasks.
_CROWD = 2048
_SIGNS = 20
_BLOCK = 256
_GRAPH = "node long, packed binary, others array<long>, scores array<float>, fresh array<boolean>"


def _unit(column: pa.Array) -> np.ndarray:
    """Vectors of equal size as rows of length 1."""
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _packed(column: pa.Array) -> np.ndarray:
    """Vectors stored as half-precision bytes."""
    joined = b"".join(column.to_pylist())
    return np.frombuffer(joined, np.float16).reshape(len(column), -1).astype(np.float32)


def _rows(node: np.ndarray, packed: pa.Array | None, counts: np.ndarray, other: np.ndarray, score: np.ndarray,
          fresh: np.ndarray) -> pa.RecordBatch:
    """Rows of the graph: the next ``counts`` entries of the last three arrays belong to each node."""
    ends = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
    lists = [pa.ListArray.from_arrays(ends, pa.array(v)) for v in (other, score.astype(np.float32), fresh)]
    packed = pa.nulls(len(node), pa.binary()) if packed is None else packed
    return pa.RecordBatch.from_arrays([pa.array(node), packed, *lists], ["node", "packed", "others", "scores", "fresh"])


def distinct_vectors(vectors: DataFrame, key: str, vector: str, copies: int) -> DataFrame:
    """(node, id, vector): the ``copies`` smallest ids of every usable vector; node is the smallest.

    Vectors that are null, zero, or hold a null or a non-finite number take no part, nor do null ids.
    """
    usable = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).where(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0))
    ranked = usable.distinct().withColumn("rank", F.row_number().over(Window.partitionBy("vector").orderBy("id")))
    few = ranked.where(F.col("rank") <= copies)  # Spark cuts groups to this size before it moves them
    return few.withColumn("node", F.min("id").over(Window.partitionBy("vector"))).select("node", "id", "vector")


def _leaves(nodes: DataFrame, count: int) -> DataFrame:
    """Exact neighbours within leaves: runs of vectors sorted by the sides of random planes they lie on."""

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _packed(batch.column(1))
            planes = np.random.default_rng(7).standard_normal((rows.shape[1], PARTITIONINGS * _SIGNS))
            bits = (rows @ planes > 0).reshape(len(rows), PARTITIONINGS, _SIGNS)
            codes = bits @ (1 << np.arange(_SIGNS)) + (np.arange(PARTITIONINGS) << _SIGNS)
            for one in codes.T:
                yield pa.RecordBatch.from_arrays([pa.array(one.astype(np.int64)), *batch.columns], ["code", "node", "packed"])

    def starts_of(codes: np.ndarray) -> list[int]:
        """Where leaves start: each has vectors of one partitioning only, so none twice."""
        edges = [*np.flatnonzero(np.diff(codes >> _SIGNS, prepend=-1)).tolist(), len(codes)]
        return [start for a, b in zip(edges, edges[1:]) for start in range(a, b, LEAF)]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for leaves in _cut(batches, lambda codes: starts_of(codes)[-1]):
            starts = starts_of(leaves.column(0).to_numpy())
            for start, end in zip(starts, [*starts[1:], len(leaves)]):
                part = leaves.slice(start, end - start)
                ids, rows = part.column(1).to_numpy(), _packed(part.column(2))
                once = part.column(0)[0].as_py() >> _SIGNS == 0  # each vector goes on with one of its leaves
                for first in range(0, len(ids), _BLOCK):
                    own = ids[first:first + _BLOCK]
                    near = rows[first:first + _BLOCK] @ rows.T
                    near[own[:, None] == ids] = -2
                    at = np.argpartition(-near, min(DEGREE, len(ids)) - 1, axis=1)[:, :DEGREE]
                    score = np.take_along_axis(near, at, 1)
                    kept = score > -2
                    yield _rows(own, part.column(2).slice(first, _BLOCK) if once else None, kept.sum(1), ids[at][kept], score[kept],
                                np.ones(kept.sum(), bool))

    coded = nodes.mapInArrow(sides, "code long, node long, packed binary")
    tasks = max(1, count * PARTITIONINGS // (2 * LEAF))
    return coded.repartitionByRange(tasks, "code", "node").sortWithinPartitions("code", "node").mapInArrow(compare, _GRAPH)


def _cut(batches: Iterator[pa.RecordBatch], end_of: Callable[[np.ndarray], int]) -> Iterator[pa.RecordBatch]:
    """Cut a stream of batches anew: ``end_of`` tells from the first column how many rows are complete."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if len(batch):
            joined = pa.concat_batches([*rest, batch])
            end = end_of(joined.column(0).to_numpy())
            if end:
                yield joined.slice(0, end)
            rest = [joined.slice(end)]
    if rest and len(rest[0]):
        yield rest[0]


def _merged(rows: DataFrame) -> DataFrame:
    """One row for each node with its best neighbours; those that an older row has are not fresh."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _cut(batches, lambda nodes: int(np.searchsorted(nodes, nodes[-1]))):
            whole = part.filter(part.column(1).is_valid())
            of = np.repeat(part.column(0).to_numpy(), part.column(2).value_lengths().fill_null(0).to_numpy())
            other, score, fresh = (part.column(i).flatten().to_numpy(zero_copy_only=False) for i in (2, 3, 4))
            order = np.lexsort((fresh, other, of))
            of, other, score, fresh = (v[order] for v in (of, other, score, fresh))
            first = np.ones(len(of), bool)
            first[1:] = (of[1:] != of[:-1]) | (other[1:] != other[:-1])
            of, other, score, fresh = (v[first] for v in (of, other, score, fresh))
            order = np.lexsort((other, -score, of))
            of, other, score, fresh = (v[order] for v in (of, other, score, fresh))
            best = np.arange(len(of)) - np.searchsorted(of, of) < DEGREE
            nodes = whole.column(0).to_numpy()
            counts = np.searchsorted(of[best], nodes, "right") - np.searchsorted(of[best], nodes)
            yield _rows(nodes, whole.column(1), counts, other[best], score[best], fresh[best])

    return rows.repartition("node").sortWithinPartitions("node").mapInArrow(merge, _GRAPH)


def _descend(graph: DataFrame) -> DataFrame:
    """A better graph, found by comparing vectors that point to the same one.

    A popular vector's visitors are compared in groups of ``_MEETING``, and by several tasks if they are a crowd.
    """
    sent = F.concat(F.arrays_zip(F.col("others").alias("centre"), F.col("fresh").alias("new")),
                    F.array(F.struct(F.col("node").alias("centre"), F.lit(False).alias("new"))))
    worst = F.when(F.size("scores") < DEGREE, F.lit(-2.0)).otherwise(F.array_min("scores")).cast("float").alias("worst")
    crowds = graph.select(F.explode("others").alias("centre")).groupBy("centre").agg(
        F.ceil(F.count("*") / _CROWD).alias("parts")).where("parts > 1")
    visits = graph.select(F.inline(sent), "node", worst, "packed").join(F.broadcast(crowds), "centre", "left")
    visits = visits.withColumn("part", F.coalesce(F.pmod(F.xxhash64("node"), "parts"), F.lit(0))).drop("parts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _cut(batches, lambda centres: int(np.searchsorted(centres, centres[-1]))):
            centres, new, ids, worst_of = (part.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            vectors = _packed(part.column(4))
            starts = np.flatnonzero(np.diff(centres, prepend=centres[0] - 1)).tolist()
            found = []
            for start, end in zip(starts, [*starts[1:], len(ids)]):
                for a in range(start, end, _MEETING):
                    b = min(a + _MEETING, end)
                    if b - a < 2 or not new[a:b].any():
                        continue
                    near = vectors[a:b] @ vectors[a:b].T
                    near[~(new[a:b, None] | new[a:b])] = -2
                    np.fill_diagonal(near, -2)
                    at = np.argpartition(-near, min(_PROPOSED, b - a) - 1, axis=1)[:, :_PROPOSED]
                    score = np.take_along_axis(near, at, 1)
                    better = score > worst_of[a:b, None]
                    found.append((ids[a:b], better.sum(1), ids[a:b][at][better], score[better]))
            if found:
                node, counts, other, score = (np.concatenate(f) for f in zip(*found))
                rows = _rows(node, None, counts, other, score, np.ones(len(other), bool))
                yield rows.filter(pa.array(counts > 0))

    met = visits.repartition("centre", "part").sortWithinPartitions("centre", "part", "node").mapInArrow(compare, _GRAPH)
    return _merged(graph.withColumn("fresh", F.transform("fresh", lambda _: F.lit(False))).unionAll(met))


def build_graph(nodes: DataFrame) -> DataFrame:
    """``nodes`` (node, packed) with up to ``DEGREE`` near neighbours each, best first, and their scores."""
    graph = _merged(_leaves(nodes, nodes.count())).checkpoint()
    while True:
        graph = _descend(graph).checkpoint()
        changed, edges = graph.agg(F.sum(F.size(F.filter("fresh", lambda f: f))), F.sum(F.size("others"))).first()
        if (changed or 0) <= SETTLED * (edges or 0):
            return graph


def search(starts: DataFrame, graph: DataFrame) -> DataFrame:
    """Greedy search for every node of ``starts``: (node, other) of the best vectors in view."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if len(b):
                near = (_packed(b.column(2)) * _packed(b.column(3))).sum(1)
                yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(near), b.column(4)], ["node", "other", "score", "onward"])

    known = graph.select(F.col("node").alias("other"), F.col("packed").alias("b"), F.col("others").alias("onward"))
    state = graph.join(starts.select("node").distinct(), "node", "left_semi").select(
        "node", "packed", F.array(F.struct(F.lit(1.0).cast("float").alias("score"), F.col("node").alias("other"))).alias("view"),
        F.array("node").alias("seen"), F.col("others").alias("next")).checkpoint()
    for _ in range(STEPS):
        visits = state.select("node", F.col("packed").alias("a"), F.explode("next").alias("other")).join(known, "other")
        visited = visits.select("node", "other", "a", "b", "onward").mapInArrow(
            score, "node long, other long, score float, onward array<long>").groupBy("node").agg(
            F.collect_list(F.struct("score", "other", "onward")).alias("found"))
        rows = state.join(visited, "node", "left").withColumn("found", F.coalesce("found", F.array()))
        view = F.concat("view", F.transform("found", lambda v: F.struct(v["score"].alias("score"), v["other"].alias("other"))))
        rows = rows.select("node", "packed", F.slice(F.sort_array(view, asc=False), 1, BEAM).alias("view"),
                           F.concat("seen", "next").alias("seen"),
                           F.slice(F.sort_array("found", asc=False), 1, BEAM).alias("found"))
        inside = F.filter("found", lambda v: v["score"] >= F.element_at("view", -1)["score"])
        onward = F.array_distinct(F.flatten(F.transform(inside, lambda v: v["onward"])))
        state = rows.select("node", "packed", "view", "seen", F.array_except(onward, "seen").alias("next")).checkpoint()
    return state.select("node", F.explode("view.other").alias("other"))


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank from 1, id, score) of the ``count`` nearest rows to each row of ``queries``.

    ``queries`` are rows of ``vectors``; a row is never its own neighbour, but other rows with its
    vector are. The score is the cosine of the original vectors in double precision; ties go to the
    smaller id. Unusable vectors (see :func:`distinct_vectors`) neither ask nor answer, and repeated
    rows count once. All vectors must have the same size.
    """
    checkpoint_root(vectors.sparkSession)
    members = distinct_vectors(vectors, key, vector, count + 1).checkpoint()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if len(b):
                packed = [row.tobytes() for row in _unit(b.column(1)).astype(np.float16)]
                yield pa.RecordBatch.from_arrays([b.column(0), pa.array(packed, pa.binary())], ["node", "packed"])

    originals = members.where("id = node").select("node", "vector")
    nodes = originals.mapInArrow(pack, "node long, packed binary").checkpoint()
    asked = queries.select(F.col(key).cast("long").alias("query_id"), F.col(vector).alias("vector")).distinct() \
        .join(originals, "vector").select("query_id", "node")
    found = search(asked, build_graph(nodes))

    def cosine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if len(b):
                score = (_unit(b.column(2)) * _unit(b.column(3))).sum(1)
                score = np.where(b.column(0).to_numpy() == b.column(1).to_numpy(), 1.0, score)
                yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(score)], ["node", "other", "score"])

    exact = found.join(originals.toDF("node", "a"), "node").join(originals.toDF("other", "b"), "other") \
        .select("node", "other", "a", "b").mapInArrow(cosine, "node long, other long, score double")
    order = [F.desc("score"), F.col("id")]
    rows = exact.join(members.select(F.col("node").alias("other"), "id"), "other")
    rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy("node").orderBy(*order))).where(F.col("rank") <= count + 1)
    rows = asked.join(rows.drop("rank"), "node").where("id != query_id")
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order))) \
        .where(F.col("rank") <= count).select("query_id", "rank", "id", "score")
