"""Both vector searches against brute force over small and odd vectors."""

import numpy as np
import pytest

from reelstats.llm.exact_search import exact_top_k, quantized, top_products
from reelstats.llm.projected_search import chi_square, nearest_by_product
from reelstats.session import read_table

SCHEMA = "vec_id long, embedding array<double>, score string"
ODD = [(1, [1.0, 0.0], "x"), (2, [1.0, 0.0], "x"), (3, [1.0, 0.0], "x"), (3, [1.0, 0.0], "x"), (4, None, None), (5, [float("nan"), 1.0], None),
       (6, [float("inf"), 1.0], None), (7, [None, 1.0], None), (8, [0.0, 0.0], "x"), (9, [0.5, 0.5], "x"), (10, [], "x"), (None, [1.0, 1.0], "x"), (11, [1.0, 2.0, 3.0], "x")]


def lists(rows):
    found = {}
    for r in sorted(rows.collect(), key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return found


def test_equal_and_unusable_vectors(spark):
    rows = spark.createDataFrame(ODD, SCHEMA)
    got = lists(nearest_by_product(rows, rows, 2))
    assert got == {1: [(2, 1.0), (3, 1.0)], 2: [(1, 1.0), (3, 1.0)], 3: [(1, 1.0), (2, 1.0)], 9: [(1, 0.5), (2, 0.5)]}
    whole = quantized(rows, 2)
    assert lists(exact_top_k(whole, whole, 2)) == {
        1: [(2, 4), (3, 4)], 2: [(1, 4), (3, 4)], 3: [(1, 4), (2, 4)], 8: [(1, 0), (2, 0)], 9: [(1, 2), (2, 2)]}


@pytest.mark.parametrize("search", [lambda x: nearest_by_product(x, x, 3), lambda x: exact_top_k(quantized(x, 256), quantized(x, 256), 3)])
def test_empty_table(spark, search):
    assert search(spark.createDataFrame([], SCHEMA)).collect() == []


def test_whole_table_against_brute_force(spark, sf001):
    table = read_table(spark, sf001, "embeddings")
    data = sorted((r.vec_id, r.embedding) for r in table.collect() if r.embedding)
    ids, matrix = np.array([x for x, _ in data]), np.array([x for _, x in data])
    whole = quantized(table, 256)
    exact, near = lists(exact_top_k(whole, whole.filter("id % 50 = 0"), 5)), lists(nearest_by_product(table, table.filter("vec_id % 20 = 0"), 20))
    found = 0
    for i in np.flatnonzero(ids % 10 == 0):
        others = np.arange(len(ids)) != i
        if ids[i] in exact:
            scores = (np.floor(matrix * 256) @ np.floor(matrix[i] * 256))[others].astype(int)
            assert exact[ids[i]] == sorted(zip(ids[others].tolist(), scores.tolist(), strict=True), key=lambda x: (-x[1], x[0]))[:5]
        if ids[i] in near:
            best = np.argsort(-(matrix @ matrix[i])[others])[:20]
            found += len({x for x, _ in near[ids[i]]} & set(ids[others][best].tolist()))
    assert found >= 0.9 * 20 * len(near)


def test_products_beyond_double_precision_are_exact():
    shard = np.array([[2**40, 1], [2**40, 2], [2**40, 2]])
    assert [x.tolist() for x in top_products(np.array([[2**20, 1]]), shard, 2)] == [[0, 0], [1, 2], [2**60 + 2, 2**60 + 2]]


def test_chi_square_at_known_quantiles():
    assert np.allclose(chi_square(np.array([0.0, 7.344, 15.507])), [0, 0.5, 0.95], atol=1e-3)
