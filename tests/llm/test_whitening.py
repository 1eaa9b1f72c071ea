import numpy as np
import pytest

from reelcast.llm.whitening import leading_eigenvectors, whiten, whitened_embeddings

SCHEMA = "id long, vector array<float>, whitened int, n string"


def by_full_covariance(vectors, most=32):
    """(variances, whitened rows, deviations, total variance) from the whole covariance matrix."""
    x = np.floor(64 * np.asarray(vectors, dtype=np.float32).astype(float)).astype(int) + 1_000_000
    centred = x - x.mean(axis=0)
    values, turns = np.linalg.eigh(centred.T @ centred / len(x))
    values, turns = values[::-1][:most], turns[:, ::-1][:, :most]
    deviations = [sum(int(len(x) * v - s) ** 2 for v, s in zip(row, x.sum(axis=0))) for row in x]
    return values, centred @ turns / np.sqrt(values), deviations, np.trace(centred.T @ centred / len(x))


@pytest.mark.parametrize("dimensions, wanted", [(300, 7), (64, 32), (5, 9)])
def test_solver_against_dense_solution(dimensions, wanted):
    rng = np.random.default_rng(dimensions)
    half = rng.normal(size=(dimensions, 2 * dimensions)) * np.linspace(1, 3, dimensions)[:, None]
    whole, calls = half @ half.T / dimensions, []
    values, vectors = leading_eigenvectors(lambda x: calls.append(1) or whole @ x, dimensions, wanted)
    expected = np.linalg.eigvalsh(whole)[::-1][:wanted]
    assert np.allclose(values, expected, rtol=1e-13)
    assert np.linalg.norm(whole @ vectors - vectors * values, axis=0).max() < 1e-12 * expected[0]
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def test_equals_full_covariance(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) / 3).tolist()
    vectors += [vectors[0]] * 40
    odd = [(900, None), (901, []), (902, [None] * 12), (903, [float("nan")] * 12), (904, [float("-inf")] * 12), (905, [1.0] * 11)]
    rows = [(i if i != 5 else None, v) for i, v in enumerate(vectors)] + [(1, vectors[1])] + odd
    vectors.append(vectors[1])
    got = whiten(spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(4), 6).collect()
    values, whitened, deviations, total = by_full_covariance(vectors, 6)
    assert {r.n for r in got} == {len(vectors)} and len(got) == len(vectors) and max(r.identity_error for r in got) < 1e-10
    key = lambda i: (i is None, i or 0)
    order = sorted(range(len(vectors)), key=lambda j: key(rows[j][0] if j < len(vectors) - 1 else 1))
    got = sorted(got, key=lambda r: key(r.id))
    assert [r.deviation for r in got] == [deviations[i] for i in order]
    assert np.allclose(got[0].explained, values / total, rtol=1e-12)
    assert np.allclose(np.abs([r.whitened for r in got]), np.abs(whitened[order]), atol=1e-9)


def test_few_rows(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).collect() == []
    same = whiten(spark.createDataFrame([(i, [1.0, 2.0], 1, None) for i in range(3)], SCHEMA)).collect()
    assert [(r.id, r.n, r.deviation, r.whitened) for r in sorted(same)] == [(i, 3, 0, []) for i in range(3)]
    line = whiten(spark.createDataFrame([(i, [float(i), float(i)], 1, None) for i in range(3)], SCHEMA)).collect()
    assert np.allclose(np.abs([r.whitened for r in sorted(line)]), [[1.5 ** 0.5], [0], [1.5 ** 0.5]])


def test_given_embeddings(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.001/embeddings.parquet").orderBy("vec_id").collect()
    values, whitened, deviations, total = by_full_covariance([r.embedding for r in table])
    got = {(r.vec_id, r.component): r for r in whitened_embeddings(spark, f"{data_root}/sf0.001").collect()}
    assert len(got) == 32 * len(table)
    found = np.array([[got[r.vec_id, c].whitened for c in range(1, 33)] for r in table])
    signs = np.sign((found * whitened).sum(axis=0))
    assert np.allclose(found * signs, whitened, atol=1e-8)
    assert all(got[r.vec_id, 1].deviation == d for r, d in zip(table, deviations))
    assert np.allclose([got[table[0].vec_id, c].explained for c in range(1, 33)], values / total)
