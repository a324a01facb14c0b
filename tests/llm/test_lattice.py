import numpy as np
import pytest

from hangar.llm import lattice


def exact(rows, linked):
    """{id: (links, smallest id reachable)} by comparing all pairs of {id: vector}."""
    ids = list(rows)
    unit = np.array([rows[i] for i in ids], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= linked
    np.fill_diagonal(near, False)
    least = np.array(ids)
    while True:
        new = np.minimum(least, np.where(near, least, max(ids)).min(axis=1))
        if (new == least).all():
            return {i: (int(n), int(c)) for i, n, c in zip(ids, near.sum(axis=1), least)}
        least = new


def found(spark, rows, linked=0.9):
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in rows.items()], "vec_id long, embedding array<double>")
    return {r.vec_id: (r.n_links, r.component_id) for r in lattice.linked_vectors(table, linked).collect()}


def turned(random, rows, cosine):
    """A vector at the given cosine to each row."""
    rows = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    side = random.standard_normal(rows.shape)
    side -= (side * rows).sum(axis=1, keepdims=True) * rows
    return cosine * rows + np.sqrt(1 - cosine ** 2) * side / np.linalg.norm(side, axis=1, keepdims=True)


def test_lattice_points_are_the_closest():
    random = np.random.default_rng(1)
    rows = random.standard_normal((200, 8)) * 2
    points = lattice.lattice_points(rows)
    assert ((points * 2) % 1 == 0).all() and (points.sum(axis=1) % 2 == 0).all()
    assert len(np.unique(lattice.SHORTEST, axis=0)) == 240 and np.allclose((lattice.SHORTEST ** 2).sum(axis=1), 2)
    own = ((rows - points) ** 2).sum(axis=1)
    others = ((rows[:, None] - points[:, None] - lattice.SHORTEST) ** 2).sum(axis=2)
    assert (own[:, None] <= others + 1e-9).all()


def test_cells_are_shared_at_the_limit():
    random = np.random.default_rng(2)
    rows = random.standard_normal((2000, 64))
    a, b = (lattice.lattice_cells(r, lattice.TABLES, lattice.WIDTH, probes=lattice.PROBES)
            for r in (rows / np.linalg.norm(rows, axis=1, keepdims=True), turned(random, rows, 0.9)))
    assert np.mean([bool({*x} & {*y}) for x, y in zip(a.tolist(), b.tolist())]) > 0.99


def test_links_and_components_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(lattice, "BLOCK", 50)
    random = np.random.default_rng(3)
    spread = random.standard_normal((300, 64))
    crowd = turned(random, np.repeat(spread[:1], 150, axis=0), 0.99)
    beside = turned(random, np.repeat(turned(random, spread[:1], 0.9), 60, axis=0), 0.985)  # some link with some of the crowd
    pairs = turned(random, spread[100:140], 0.93)
    chain = [spread[200]]
    for _ in range(10):
        chain.append(turned(random, chain[-1][None], 0.92)[0])
    vectors = np.concatenate([spread, crowd, beside, pairs, chain, spread[:1], spread[:1]])
    rows = dict(zip(random.permutation(len(vectors)).tolist(), vectors))
    want = exact(rows, 0.9)
    assert len({n for n, _ in want.values()}) > 20
    assert found(spark, rows) == want


@pytest.mark.parametrize("size", [1, 2, 3, 20])
def test_vectors_of_other_sizes(spark, size):
    random = np.random.default_rng(size)
    rows = dict(enumerate(random.standard_normal((60, size))))
    assert found(spark, rows, 0.95) == exact(rows, 0.95)


def test_unusable_vectors_repeats_and_null_keys(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [3.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]), (6, [None, 1.0]),
            (7, [float("inf"), 1.0]), (8, []), (9, [0.0, 1.0]), (None, [0.0, 2.0]), (None, [-1.0, 0.0])]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], "vec_id long, embedding array<float>, node string, bundle string")
    got = sorted(((r.vec_id or 0, r.n_links, r.component_id) for r in lattice.linked_vectors(table).collect()), key=str)
    assert got == sorted([(1, 1, 1), (2, 1, 1), *[(i, 0, i) for i in range(3, 9)], (9, 1, 9), (0, 1, 9), (0, 0, None)], key=str)
    assert lattice.linked_vectors(table.limit(0)).count() == 0
