"""Properties: exact top-k against brute force, reproducible splits, symmetric similarities."""

import math

import numpy as np
from reelcast.operators.blocks import top_k_dot_products


def _factors(spark, name, n, d, seed):
    rng = np.random.default_rng(seed)
    rows = [(int(i), [float(x) for x in rng.standard_normal(d)]) for i in range(n)]
    return spark.createDataFrame(rows, f"{name} bigint, features array<double>"), rows


def _brute(users, items, k, positive, seen):
    out = []
    for uid, u in users:
        scored = []
        for mid, m in items:
            if (uid, mid) in seen:
                continue
            s = float(np.dot(u, m))
            if positive and s <= 0:
                continue
            scored.append((-round(s, 9), mid, s))
        scored.sort()
        out += [(uid, rank + 1, mid) for rank, (_, mid, _) in enumerate(scored[:k])]
    return sorted(out)


def test_top_k_matches_brute_force_for_any_block_size(spark):
    users_df, users = _factors(spark, "uid", 40, 5, 1)
    items_df, items = _factors(spark, "mid", 70, 5, 2)
    seen = {(u, m) for u in range(40) for m in range(70) if (u * 7 + m * 3) % 5 == 0}
    seen_df = spark.createDataFrame(sorted(seen), "uid bigint, mid bigint")
    for block_rows in (8, 10_000):
        got = sorted((r["uid"], r["rank"], r["mid"]) for r in top_k_dot_products(
            users_df, items_df, 6, exclude=seen_df, block_rows=block_rows).collect())
        assert got == _brute(users, items, 6, False, seen)
        got = sorted((r["uid"], r["rank"], r["mid"]) for r in top_k_dot_products(
            users_df, items_df, 6, positive_only=True, block_rows=block_rows).collect())
        assert got == _brute(users, items, 6, True, set())


def test_factor_similarity_is_symmetric(spark, data_root):
    from reelcast.plans.offline import similar_movies_by_factors
    pairs = {(r["mid"], r["sim_mid"]): r["score"]
             for r in similar_movies_by_factors(spark, f"{data_root}/sf0.001").collect()}
    assert pairs
    assert all(pairs.get((b, a)) == s for (a, b), s in pairs.items())
    assert all(a != b and s > 0.6 for (a, b), s in pairs.items())


def test_dense_and_sparse_cosine_agree(spark):
    from reelcast.operators.blocks import cosine_pairs_dense, cosine_pairs_sparse
    rng = np.random.default_rng(5)
    dense = []
    for i in range(50):
        v = rng.standard_normal(6)
        v[rng.random(6) < 0.5] = 0.0
        dense.append((i, [float(x) for x in v]))
    dense_df = spark.createDataFrame(dense, "mid bigint, features array<double>")
    sparse_rows = [(str(i), [str(j) for j, x in enumerate(v) if x != 0.0], [x for x in v if x != 0.0])
                   for i, v in dense]
    sparse_df = spark.createDataFrame(sparse_rows, "id string, keys array<string>, weights array<double>")
    a = sorted((r["id"], r["other"], round(r["score"], 9))
               for r in cosine_pairs_dense(dense_df, 0.3, id_col="mid", block_rows=9).collect())
    b = sorted((int(r["id"]), int(r["other"]), round(r["score"], 9))
               for r in cosine_pairs_sparse(sparse_df, 0.3, block_rows=13).collect())
    assert a and a == b
