"""Nearest neighbours against brute force, with odd rows."""

import numpy as np
import pytest

from billtrail.llm import nearest_vectors
from billtrail.llm.nearest_vectors import directions, error_bound, estimated_products, packed, search_embeddings

SCHEMA = "vec_id long, embedding array<float>, score string, cell int"


def by_hand(rows, k, every):
    """All distances in double precision; the nearest first, ties to the smaller id."""
    usable = {}
    for name, vector, *_ in rows:
        if name is None or vector is None or len(vector) != 24:
            continue
        if any(x is None or not np.isfinite(x) for x in vector) or not any(vector):
            continue
        usable[name] = min(usable.get(name, vector), vector)
    names = np.array(sorted(usable))
    matrix = np.array([usable[n] for n in names], np.float32).astype(np.float64)
    out = {}
    for i, name in enumerate(names):
        if name % every == 0:
            apart = np.sqrt(np.square(matrix - matrix[i]).sum(axis=1))
            order = [j for j in np.lexsort((names, apart)) if j != i][:k]
            out[int(name)] = [(int(names[j]), float(apart[j])) for j in order]
    return out


def found(table):
    out = {}
    for row in sorted(table.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(out[row.query_id])
    return out


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(3)
    spots = random.standard_normal((5, 24))
    vectors = [(spots[i % 5] * (i % 3) + random.standard_normal(24)).astype(np.float32).tolist() for i in range(1500)]
    vectors[300:700] = [vectors[0]] * 400  # a large group of equal vectors
    odd = [None, [0.0] * 24, [1.0] * 23 + [None], [float("nan")] * 24, [float("inf")] + [1.0] * 23, [1.0, 2.0], []]
    rows = [(i, vector, "x", 1) for i, vector in enumerate(vectors + odd)]
    return rows + [(None, vectors[1], "x", 1), rows[20], (40, vectors[900], "y", 2)]


@pytest.mark.parametrize("cell", [1 << 16, 64])
def test_neighbours_equal_brute_force(spark, rows, monkeypatch, cell):
    for name in ("CELL_VECTORS", "CELL_QUERIES"):
        monkeypatch.setattr(nearest_vectors, name, cell)
    expected = by_hand(rows, 10, 20)
    actual = found(nearest_vectors.nearest_vectors(spark.createDataFrame(rows, SCHEMA), "vec_id % 20 = 0"))
    assert actual.keys() == expected.keys()
    hits = sum(len(set(actual[q]) & set(expected[q])) for q in expected)
    assert hits >= 0.99 * 10 * len(expected)
    assert actual[0] == expected[0] == [(i, 0.0) for i in range(300, 310)]


def test_few_rows_and_none(spark, rows):
    few = spark.createDataFrame(rows[:4] + rows[1500:], SCHEMA)
    assert found(nearest_vectors.nearest_vectors(few, "vec_id = 0")) == by_hand(rows[:4] + rows[1500:], 10, 10**9)
    none = nearest_vectors.nearest_vectors(few.limit(0), "vec_id = 0")
    assert none.columns == ["query_id", "rank", "vec_id", "score"] and none.count() == 0


def test_error_bound_holds():
    random = np.random.default_rng(5)
    vectors, query = random.standard_normal((4000, 64)), random.standard_normal((1, 64))
    turned, length = directions(vectors, np.zeros(64))
    asked, of_query = directions(query, np.zeros(64))
    agreement = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])
    product = estimated_products(np.ascontiguousarray(packed(turned > 0).T), agreement, asked[0])
    true = vectors @ query[0] / length / of_query
    assert np.mean(np.abs(product - true) > error_bound(agreement, turned.shape[1])) < 0.01


def test_search_of_stored_embeddings(spark, small_dir):
    table = search_embeddings(spark, small_dir)
    assert table.dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "double")]
    stored = [tuple(r) for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()]
    vectors = {r[0]: np.array(r[1], float) for r in stored}
    for query, near in found(table).items():
        apart = sorted((np.linalg.norm(v - vectors[query]), name) for name, v in vectors.items() if name != query)
        assert len({name for _, name in apart[:10]} & {name for name, _ in near}) >= 9
