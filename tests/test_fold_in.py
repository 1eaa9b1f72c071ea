import random
from collections import defaultdict

import numpy as np
import pytest
from reelcast.plans import inputs, offline


def solved(ratings, factors, reg=0.01):
    """id -> vector by least squares on stacked rows."""
    rows = defaultdict(list)
    for own, other, score in ratings:
        if other in factors:
            rows[own].append((factors[other], score))
    out = {}
    for own, found in rows.items():
        v, y = np.array([f for f, _ in found]), np.array([s for _, s in found])
        n = v.shape[1]
        out[own] = np.linalg.lstsq(np.vstack([v, reg ** 0.5 * np.eye(n)]), np.concatenate([y, np.zeros(n)]), rcond=None)[0]
    return out


def test_new_users_get_lists(spark, data_root):
    small = f"{data_root}/sf0.001"
    tables = {n: {r[0]: r.features for r in getattr(inputs, n)(spark, small).collect()} for n in ("user_factors", "movie_factors")}
    users, movies = tables["user_factors"], tables["movie_factors"]
    rows = [(r.uid, r.mid, r.score) for t in (inputs.ratings(spark, small), inputs.events(spark, small)) for r in t.collect()]
    new_users = solved([r for r in rows if r[0] not in users], movies)
    new_movies = solved([(m, u, s) for u, m, s in rows if m not in movies], users)
    rated = sorted({m for _, m, _ in rows if m in movies or m in new_movies})
    matrix = np.array([movies[m] if m in movies else new_movies[m] for m in rated])
    got = defaultdict(list)
    for r in sorted(offline.recommend_for_new_users(spark, small).collect()):
        got[r.uid].append((r.mid, r.score))
    assert got.keys() <= new_users.keys()
    for uid, vector in new_users.items():
        scores = np.sort((matrix @ vector)[matrix @ vector > 0])[::-1][:20]
        assert np.allclose([s for _, s in got[uid]], scores, atol=1e-6)
