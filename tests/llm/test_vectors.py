"""Vector searches and whitening against plain computations with Python's whole numbers."""

import math

import numpy as np

from solvelog.llm.top_scores import SortedLists, top_scores
from solvelog.llm.vectors import whole_vectors
from solvelog.llm.whitening import cross_products, whiten
from tests.helpers import scratch

VECTORS = "label string, vec_id long, embedding array<float>, x int"


def rows_with_odd_ones(count, dims, seed):
    rng = np.random.default_rng(seed)
    rows = [("a", k, rng.normal(0, 0.3, dims).astype(np.float32).tolist(), 1) for k in range(count)]
    for k in range(5, count, 7):
        rows[k] = ("copy", k, rows[5][2], None)
    bad = [None, [], [None] * dims, [math.nan] * dims, [math.inf] + [0.0] * (dims - 1), [0.5]]
    return rows, rows + [("odd", count + k, vector, 0) for k, vector in enumerate(bad)]


def test_top_scores_match_brute_force(spark):
    rows, table = rows_with_odd_ones(331, 9, 3)
    vectors = whole_vectors(spark.createDataFrame(table, VECTORS).repartition(3), 256)
    found = top_scores(vectors, vectors.where("id % 10 = 5"), scratch(), 4).collect()
    whole = {k: [math.floor(256 * c) for c in vector] for _, k, vector, _ in rows}
    expected = []
    for q in (k for k in whole if k % 10 == 5):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], x)), k) for k, x in whole.items() if k != q)[:4]
        expected += [(q, rank, k, -score) for rank, (score, k) in enumerate(scores, 1)]
    assert sorted(map(tuple, found)) == sorted(expected)
    few = vectors.where("id < 3")
    assert len(top_scores(few, few, scratch(), 5).collect()) == 6
    assert top_scores(vectors.where("false"), vectors, scratch()).count() == 0


def test_lists_stop_early_and_large_numbers_stay_exact():
    x = np.ones((4000, 3), np.int64)
    x[17], x[40] = 1 << 29, (1 << 29) - 1
    lists = SortedLists(np.arange(4000), x)
    query, vector, score = lists.best(np.array([-1]), np.array([[3, 2, 1 << 28]]), 2)
    assert vector.tolist() == [17, 40] and int(score[0]) == (1 << 29) * ((1 << 28) + 5)
    assert lists._read and max(lists._read) < 4000, "the lists weren't read to their ends"


def test_whitening_matches_exact_covariance(spark):
    rows, table = rows_with_odd_ones(200, 6, 4)
    table = [(label, k, vector and [*vector, 0.25], x) for label, k, vector, x in table]  # one constant dimension
    vectors = whole_vectors(spark.createDataFrame(table, VECTORS).repartition(3), 64).selectExpr(
        "id", "transform(x, c -> c + 1000000) as x"
    )
    found = whiten(vectors, 32).collect()
    whole = np.array([[math.floor(64 * c) + 1_000_000 for c in [*vector, 0.25]] for _, _, vector, _ in rows], object)
    n, sums = len(whole), whole.sum(0)
    assert len(found) == 6 * n and {row.n for row in found} == {n}
    deviation = ((n * whole - sums) ** 2).sum(1)
    assert all(int(row.deviation) == deviation[row.id] for row in found)
    values = np.zeros((n, 6))
    for row in found:
        values[row.id, row.component - 1] = row.whitened
    assert np.abs(values.T @ values / n - np.eye(6)).max() < 1e-9 and 0 <= found[0].identity_error < 1e-9
    centred = (whole - sums / n).astype(float)
    variances = np.linalg.eigvalsh(centred.T @ centred / n)[::-1]
    explained = {row.component: row.explained for row in found}
    assert np.allclose([explained[k + 1] for k in range(6)], variances[:6] / variances.sum())
    assert whiten(vectors.where("false")).count() == whiten(vectors.where("id = 1")).count() == 0


def test_bit_planes_are_exact():
    rng = np.random.default_rng(1)
    for low, high in ((-5, 9), (10**6 - 70, 10**6 + 70), (-(2**40), 2**40), (3, 4)):
        x = rng.integers(low, high, (203, 4))
        assert (cross_products(x) == x.T.astype(object) @ x.astype(object)).all()
