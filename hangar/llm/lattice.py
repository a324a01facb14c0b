"""Near copies among embeddings: vectors that share a cell of the E8 lattice are compared exactly.

A random turn spreads what two vectors differ in over all their numbers. Each eight of the turned
numbers are decoded to the closest point of the E8 lattice, whose cells are nearly round; every eight
are a table of their own. A vector is looked up in its own cell and in the neighbouring cells that it is
closest to, and what meets in any cell of any table is compared by cosine.

Near copies can crowd a cell with vectors that all link with each other. Vectors within half the
largest linked angle of one vector are such a bundle: they all link, so no pair of them is formed. Cells
hold bundles instead of vectors, and two bundles are linked or apart as a whole unless the angle between
them leaves it open; only then are their members compared, in blocks that yield counts instead of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangar.llm.components import connected_components
from hangar.llm.units import whole_groups
from hangar.session import checkpoint_root

#: Tables, neighbouring cells looked up in each, and the size of a cell (vectors have length 1, turned
#: numbers a mean square of 1). Of pairs with a cosine of exactly 0.9, over 99% share a cell.
TABLES, PROBES, WIDTH = 8, 2, 1.5
#: The same for finding bundles, where a cell is made of several lattice points at once.
BUNDLE_TABLES, BUNDLE_WIDTH = 12, 2.2
#: Bundles or vectors compared with each other in one block.
BLOCK = 2048
#: What half-precision numbers can change in a cosine, and double-precision ones in an angle.
_ROUGH, _EXACT = 0.002, 1e-7
_SLICE = 500


def _shortest_vectors() -> np.ndarray:
    """The 240 shortest lattice vectors: two ones of any sign, or eight halves with an even number of minus signs."""
    signs = np.array(np.meshgrid(*[[-1, 1]] * 8)).reshape(8, -1).T
    halves = signs[signs.prod(axis=1) > 0] / 2
    places = np.array([(i, j) for i in range(8) for j in range(i)])
    ones = np.zeros((4, len(places), 8))
    for n, (a, b) in enumerate(((1, 1), (1, -1), (-1, 1), (-1, -1))):
        ones[n, np.arange(len(places)), places[:, 0]] = a
        ones[n, np.arange(len(places)), places[:, 1]] = b
    return np.concatenate([ones.reshape(-1, 8), halves])


SHORTEST = _shortest_vectors()
_MIX = np.random.default_rng(3).integers(-2 ** 62, 2 ** 62, 8) * 2 + 1


def _even(rows: np.ndarray) -> np.ndarray:
    """The closest whole numbers with an even sum to each row."""
    near = np.rint(rows)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    off = rows[odd] - near[odd]
    worst = np.abs(off).argmax(axis=1)
    near[odd, worst] += np.where(off[np.arange(len(odd)), worst] < 0, -1, 1)
    return near


def lattice_points(rows: np.ndarray) -> np.ndarray:
    """The closest E8 lattice point to each row of eight numbers."""
    whole, halves = _even(rows), _even(rows - 0.5) + 0.5
    closer = ((rows - whole) ** 2).sum(axis=1) <= ((rows - halves) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, halves)


@lru_cache(maxsize=8)
def _turns(size: int, columns: int) -> np.ndarray:
    """Columns of random rotations, as many as are needed, scaled to turned numbers with a mean square of 1."""
    random = np.random.default_rng(5)
    turns = [np.linalg.qr(random.standard_normal((size, size)))[0] for _ in range(-(-columns // size))]
    return np.hstack(turns)[:, :columns] * math.sqrt(size)


def lattice_cells(rows: np.ndarray, tables: int, width: float, points: int = 1, probes: int = 0) -> np.ndarray:
    """The cells of each row: its own in every table, made of ``points`` lattice points, then neighbouring ones."""
    turned = (rows @ _turns(rows.shape[1], 8 * points * tables) / width).reshape(-1, 8)
    found = lattice_points(turned)[:, None]
    if probes:
        towards = (turned - found[:, 0]) @ SHORTEST.T
        found = np.concatenate([found, found + SHORTEST[np.argpartition(-towards, probes, axis=1)[:, :probes]]], axis=1)
    codes = ((found * 2).astype(np.int64) @ _MIX).reshape(len(rows), tables, points, 1 + probes)
    codes = (codes * _MIX[np.arange(points) % 8, None]).sum(axis=2) * 31 + np.arange(tables)[:, None]
    return codes.reshape(len(rows), -1)


def _unit(column: pa.Array) -> np.ndarray:
    """Vectors of equal size as rows of length 1."""
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _packed(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float16).reshape(len(column), -1).astype(np.float32)


def _batch(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [str(i) for i in range(len(columns))])


def is_usable(vector: Column) -> Column:
    """Whether a vector has a direction: it is not null or zero, and all its numbers are finite."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def _cells_of(tables: int, width: float, points: int, probes: int) -> Callable:
    """For rows (owner, vector): (cell, owner), each once in a batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for start in range(0, len(batch), _SLICE):
                part = batch.slice(start, _SLICE)
                cells = lattice_cells(_unit(part.column(1)), tables, width, points, probes)
                found.append(np.stack([cells.ravel(), np.repeat(part.column(0).to_numpy(), cells.shape[1])], axis=1))
            if found:
                yield _batch(*np.unique(np.concatenate(found), axis=0).T)

    return run


def cosines(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """(a, b, score) for ``pairs`` (a, b) of ``vectors`` (node, vector), in double precision."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if len(b):
                yield _batch(b.column(0).to_numpy(), b.column(1).to_numpy(), (_unit(b.column(2)) * _unit(b.column(3))).sum(axis=1))

    own = vectors.select("node", "vector")
    return pairs.join(own.toDF("a", "u"), "a").join(own.toDF("b", "v"), "b").select("a", "b", "u", "v").mapInArrow(
        run, "a long, b long, score double")


def _angle(score: Column) -> Column:
    return F.acos(F.least(score, F.lit(1.0)))


def bundled(nodes: DataFrame, largest: float) -> DataFrame:
    """Add (bundle, angle): a node within the angle ``largest``, that many others may share, and the angle to it.

    Nodes that find none are bundles of their own. Each looks only at the first node of its cells, so
    no cell is ever held in one place; cells get finer with the number of nodes, so that they hold few
    others than near copies.
    """
    points = max(2, math.ceil(math.log(nodes.count() + 1) / 6))
    cells = nodes.select("node", "vector").mapInArrow(_cells_of(BUNDLE_TABLES, BUNDLE_WIDTH, points, 0), "cell long, a long")
    first = cells.groupBy("cell").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1")
    met = cells.join(first, "cell").where("a != b").select("a", "b").distinct()
    near = cosines(met, nodes).withColumn("angle", _angle(F.col("score"))).where(F.col("angle") <= largest)
    best = near.groupBy("a").agg(F.min(F.struct("b", "angle")).alias("best")).withColumnRenamed("a", "node")
    return nodes.join(best, "node", "left").select(
        *nodes.columns, F.coalesce("best.b", "node").alias("bundle"), F.coalesce("best.angle", F.lit(0.0)).alias("angle"))


def bundles_in_reach(members: DataFrame, bundles: DataFrame, largest: float) -> DataFrame:
    """Pairs (a, b) of bundles with members in a common cell that may be within the angle ``largest``.

    Large cells are dealt into blocks, and every two blocks meet in a task of their own.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if len(b):
                packed = [row.tobytes() for row in _unit(b.column(2)).astype(np.float16)]
                yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(packed, pa.binary())], ["bundle", "radius", "packed"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, edges in whole_groups(batches, 3):
            low, high, own, bundle, radius = (part.column(i).to_numpy() for i in range(1, 6))
            vectors, found = _packed(part.column(6)), [np.zeros((2, 0), np.int64)]
            for start, end in zip(edges, edges[1:]):
                here = slice(start, end)
                reach = largest + (radius[here, None] + radius[here] if radius[here].any() else 0)
                near = vectors[here] @ vectors[here].T >= np.cos(np.minimum(reach, np.pi)) - _ROUGH
                if low[start] != high[start]:
                    near &= own[here, None] != own[here]
                found.append(bundle[start + np.array(np.nonzero(np.triu(near, 1)))])
            pairs = np.concatenate(found, axis=1)
            yield _batch(pairs.min(axis=0), pairs.max(axis=0))

    cells = members.select("bundle", "vector").mapInArrow(_cells_of(TABLES, WIDTH, 1, PROBES), "cell long, bundle long").distinct()
    shared = cells.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1")
    own = F.pmod(F.xxhash64("bundle"), F.col("blocks")).cast("int")
    dealt = cells.join(shared, "cell").select(
        "cell", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"), "bundle").select(
        "cell", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "bundle")
    rows = dealt.join(bundles.select("bundle", "radius", "vector").mapInArrow(pack, "bundle long, radius double, packed binary"), "bundle")
    columns = ["cell", "low", "high", "own", "bundle", "radius", "packed"]
    return rows.select(*columns).repartition("cell", "low", "high").sortWithinPartitions(*columns[:5]).mapInArrow(
        compare, "a long, b long").distinct()


def member_links(pairs: DataFrame, members: DataFrame, bundles: DataFrame, linked: float) -> DataFrame:
    """(a, b, node, links): how many members of the other bundle each member of a pair (a, b) links with.

    Members without a link are left out. Bundles are dealt into blocks, and every two blocks of a pair meet.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, edges in whole_groups(batches, 4):
            a, b = (part.column(i).to_numpy() for i in range(2))
            side, node, copies = (part.column(i).to_numpy() for i in range(4, 7))
            vectors = _unit(part.column(7))
            links = np.zeros(len(part), np.int64)
            for start, end in zip(edges, edges[1:]):
                cut = start + int(np.searchsorted(side[start:end], 1))
                near = vectors[start:cut] @ vectors[cut:end].T >= linked
                links[start:cut], links[cut:end] = near @ copies[cut:end], copies[start:cut] @ near
            yield _batch(a[links > 0], b[links > 0], node[links > 0], links[links > 0])

    blocks = bundles.select("bundle", F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks"))
    dealt = members.join(blocks, "bundle").select(
        "bundle", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block"), "node", "copies", "vector")
    met = pairs.join(blocks.toDF("a", "m"), "a").join(blocks.toDF("b", "n"), "b").select(
        "a", "b", F.explode(F.sequence(F.lit(0), F.col("m") - 1)).alias("i"), "n").select(
        "a", "b", "i", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("j"))
    columns = ["a", "b", "i", "j", "side", "node", "copies", "vector"]
    sides = [met.join(dealt.withColumnsRenamed({"bundle": of, "block": block}), [of, block]).withColumn("side", F.lit(side)).select(*columns)
             for side, (of, block) in enumerate((("a", "i"), ("b", "j")))]
    return sides[0].unionAll(sides[1]).repartition(*columns[:4]).sortWithinPartitions(*columns[:6]).mapInArrow(
        count, "a long, b long, node long, links long")


def linked_vectors(vectors: DataFrame, linked: float = 0.9, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(key, n_links, component_id) of every row: what has a cosine of ``linked`` or more with it.

    ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest key reachable over
    links, its own included. Every link is checked exactly; a few pairs just above the limit may not be
    found. Rows that repeat key and vector are one; a key with several vectors has a row for each. Vectors
    that are null, zero or hold a null or non-finite number link with nothing. Null keys link too, but never
    name a component. All usable vectors must have the same size. Other columns are left out.
    """
    checkpoint_root(vectors.sparkSession)
    largest = math.acos(linked)
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector")).distinct()
    nodes = rows.where(is_usable(F.col("vector"))).groupBy("vector").agg(
        F.min("id").alias("least"), F.count("*").alias("copies")).withColumn("node", F.monotonically_increasing_id()).checkpoint()
    members = bundled(nodes, largest / 2 - _EXACT).checkpoint()
    bundles = members.groupBy("bundle").agg(
        F.sum("copies").alias("weight"), F.max("angle").alias("radius"), F.count("*").alias("members"), F.min("least").alias("least"))
    bundles = bundles.join(nodes.select(F.col("node").alias("bundle"), "vector"), "bundle").checkpoint()

    facts = bundles.select("bundle", "radius", "weight", "members")
    pairs = cosines(bundles_in_reach(members, bundles, largest), bundles.withColumnRenamed("bundle", "node"))
    pairs = pairs.join(facts.toDF("a", "ra", "wa", "ma"), "a").join(facts.toDF("b", "rb", "wb", "mb"), "b")
    alone, angle, reach = (F.col("ma") == 1) & (F.col("mb") == 1), _angle(F.col("score")), F.col("ra") + F.col("rb")
    alone = alone & (reach == 0)
    pairs = pairs.select("a", "b", "wa", "wb", F.when(alone, F.col("score") >= linked).otherwise(angle + reach < largest - _EXACT).alias("whole"),
                         (~alone & (angle - reach <= largest + _EXACT)).alias("open")).where("whole OR open").checkpoint()
    whole = pairs.where("whole")
    single = member_links(pairs.where("NOT whole").select("a", "b"), members, bundles, linked).checkpoint()

    groups = connected_components(whole.select("a", "b").unionAll(single.select("a", "b").distinct())).toDF("bundle", "root")
    rooted = bundles.select("bundle", "least", "weight").join(groups, "bundle", "left").withColumn("root", F.coalesce("root", "bundle"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("bundle", "weight", "component_id")
    gained = whole.selectExpr("a AS bundle", "wb AS gained").unionAll(whole.selectExpr("b AS bundle", "wa AS gained")) \
        .groupBy("bundle").agg(F.sum("gained").alias("gained"))
    found = members.select("vector", "node", "bundle").join(named.join(gained, "bundle", "left"), "bundle").join(
        single.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
    counts = F.col("weight") - 1 + F.coalesce("gained", F.lit(0)) + F.coalesce("links", F.lit(0))
    return rows.join(found.select("vector", counts.alias("n_links"), "component_id"), "vector", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("n_links").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
