"""Jobs that train a model and judge or serve its lists, checked by structure and brute force."""

import math
from collections import Counter

from reelcast.plans import inputs, offline


def test_cutoff_equals_brute_force(spark):
    times = [5, 5, 90_000, 90_001, 90_001, 90_002, 300_000, 300_000, 400_000]
    ratings = spark.createDataFrame([(t,) for t in times], "timestamp bigint")
    for percent in (1, 22, 23, 50, 66, 67, 80, 100):
        want = next(t for t in sorted(times) if sum(x <= t for x in times) * 100 >= percent * len(times))
        assert offline.time_cutoff(ratings, percent) == want
    assert offline.time_cutoff(ratings.limit(0), 80) is None


def test_backtest_counts_later_movies(spark, data_root):
    small = f"{data_root}/sf0.001"
    rows = [tuple(r) for r in inputs.ratings(spark, small).select("uid", "mid", "timestamp").collect()]
    cutoff = sorted(t for *_, t in rows)[-(-len(rows) * 80 // 100) - 1]
    older = Counter(m for _, m, t in rows if t <= cutoff)
    popular = set(sorted(older, key=lambda m: (-older[m], m))[:20])
    known, later = {u for u, _, t in rows if t <= cutoff}, {}
    for u, m, t in rows:
        if t > cutoff and u in known:
            later.setdefault(u, set()).add(m)
    got = offline.backtest_offline_recommendations(spark, small).collect()
    assert {r.uid: (r.n_later, r.n_popular_hits) for r in got} == {u: (len(m), len(m & popular)) for u, m in later.items()}
    assert all(0 <= r.n_hits <= min(20, r.n_later) for r in got)
