import numpy as np
import pytest
from pyspark.sql import functions as F

from reelcast.llm.hard_negatives import mine_hard_negatives, scores_in_windows, spanning_tree

SCHEMA = "id long, vector array<float>, label int, anchor_id string, a int"


def brute_force(rows, positives=5, negatives=5, least=80):
    """(anchor, positive, rank, negative, both scores) by scoring all pairs. ``rows``: id -> (vector, label)."""
    whole = {i: np.floor(256 * np.asarray(v, dtype=np.float32).astype(float)).astype(int) for i, (v, _) in rows.items()}
    out = []
    for a in (i for i in rows if i % 10 == 0):
        scored = sorted((-int(whole[a] @ v), i) for i, v in whole.items() if i != a)
        for top, positive in [x for x in scored if rows[x[1]][1] == rows[a][1]][:positives]:
            fitting = [(i, -s) for s, i in scored if rows[i][1] != rows[a][1] and -least * top <= -100 * s <= -100 * top]
            out += [(a, positive, n, i, -top, s) for n, (i, s) in enumerate(fitting[:negatives], 1)]
    return sorted(out)


def test_spanning_tree_is_least():
    points = np.random.default_rng(1).normal(size=(60, 3))
    parent, edge, levels = spanning_tree(points)
    assert sorted(np.concatenate(levels)) == list(range(60)) and (parent >= 0).sum() == 59
    distance = np.linalg.norm(points[:, None] - points[None], axis=2)
    joined, total = {0}, 0.0
    while len(joined) < 60:
        d, new = min((distance[i, j], j) for i in joined for j in range(60) if j not in joined)
        joined.add(new)
        total += d
    assert edge.sum() == pytest.approx(total)
    assert all(edge[i] == pytest.approx(distance[i, parent[i]]) for i in range(60) if parent[i] >= 0)


def test_bounds_skip_rows_but_no_hit():
    rng = np.random.default_rng(2)
    anchors = np.floor(50 * (rng.normal(size=(1, 8)) + 0.02 * rng.normal(size=(40, 8))))
    rows = np.floor(50 * rng.normal(size=(500, 8)))
    scores = anchors @ rows.T
    low, high = np.quantile(scores, 0.9, axis=1), np.quantile(scores, 0.95, axis=1)
    found = [np.concatenate(x) for x in zip(*scores_in_windows(anchors, rows, lambda x, y: (low[x:y], high[x:y]), 16, 100))]
    expected = np.nonzero((scores >= low[:, None]) & (scores <= high[:, None]))
    assert sorted(zip(found[0], found[1])) == sorted(zip(*expected))


def test_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 6)) / 2
    vectors[50:120] = vectors[0]  # a large group of copies
    vectors[200:230] = 0
    rows = {i: (v.tolist(), int(rng.integers(3))) for i, v in enumerate(vectors)}
    odd = [(1000, None, 1), (1010, [], 1), (1020, [1.0] * 5 + [None], 1), (1030, [1.0] * 5 + [float("nan")], 1), (1040, [float("inf")] * 6, 2),
           (1050, [1.0] * 6, None), (None, [1.0] * 6, 1), (1060, [1.0] * 7, 1)]
    table = [(i, v, label, "x", 1) for i, (v, label) in rows.items()] + [(*r, None, None) for r in odd]
    repeated = table[:200:7]
    df = spark.createDataFrame(table + repeated, SCHEMA).repartition(5)
    expected = brute_force(rows)
    assert len(expected) > 500
    for block_rows in (1 << 16, 15):
        got = mine_hard_negatives(df, F.col("id") % 10 == 0, block_rows=block_rows)
        assert sorted(map(tuple, got.collect())) == expected


def test_without_rows_or_anchors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(none, F.col("id") % 10 == 0).collect() == []
    one = spark.createDataFrame([(1, [1.0], 1, None, None), (10, [1.0], 2, None, None)], SCHEMA)
    assert mine_hard_negatives(one, F.col("id") % 10 == 0).collect() == []
