"""How much work jobs put on a cluster: copies of vectors, shuffled pairs, files left by training."""

import time

import numpy as np
from pyspark.sql import functions as F

from reelcast.operators import blocks, genres, statistics


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_large_blocks_give_few_partial_lists(spark, monkeypatch):
    items = spark.range(40_000).select(F.col("id").alias("mid"), F.array(F.rand(1), F.rand(2)).alias("features"))
    users = items.limit(5).withColumnRenamed("mid", "uid")
    ranked = blocks.top_k_per_key
    partial = []
    monkeypatch.setattr(blocks, "top_k_per_key", lambda df, *args: partial.append(df.count()) or ranked(df, *args))
    assert blocks.top_k_dot_products(users, items, 3).count() == 15
    assert partial == [15]


def test_top_k_is_exact_for_ties_large_scores_and_exclusions(spark):
    rng = np.random.default_rng(3)
    items = [(m, [float(x) for x in rng.integers(0, 4, 2) * 1e9]) for m in range(700)]
    users = [(u, [float(u % 3), 1.0]) for u in range(7)]
    seen = [(u, m) for u in range(1, 7) for m in range(0, 700, u)]
    got = blocks.top_k_dot_products(spark.createDataFrame(users, "uid bigint, features array<double>"),
                                    spark.createDataFrame(items, "mid bigint, features array<double>"), 5, positive_only=True,
                                    exclude=spark.createDataFrame(seen, "uid bigint, mid bigint"))
    want = []
    for u, v in users:
        scored = [(-float(np.dot(v, w)), m) for m, w in items if (u, m) not in set(seen)]
        want += [(u, rank, m, -s) for rank, (s, m) in enumerate(sorted(x for x in scored if x[0] < 0)[:5], 1)]
    assert sorted(tuple(r) for r in got.collect()) == want


def test_single_precision_vectors_are_shuffled_as_they_are(spark):
    users, items = (spark.range(9).select(F.col("id").alias(key), F.array(F.col("id").cast("float"), F.lit(1.5).cast("float")).alias("features"))
                    for key in ("uid", "mid"))
    double = lambda df: df.withColumn("features", F.col("features").cast("array<double>"))
    found = blocks.top_k_dot_products(users, items, 3)
    assert "array<double>" not in _plan(found)
    assert sorted(found.collect()) == sorted(blocks.top_k_dot_products(double(users), double(items), 3).collect())


def test_labels_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(genres, "RATINGS_PER_TASK", 10)
    matches = spark.createDataFrame([("Drama", 7), ("War", 7), ("War", 8)], "genre string, mid bigint")
    ratings = spark.createDataFrame([(u, m, 3.0) for u in range(100) for m in (7, 8, 9)], "uid bigint, mid bigint, score double")
    found = genres.user_genre_affinity(matches, ratings)
    assert found.rdd.getNumPartitions() == 30
    assert sorted(tuple(r) for r in found.collect()) == sorted(row for u in range(100) for row in ((u, "Drama", 1, 3.0), (u, "War", 2, 3.0)))


def test_repeated_ratings_are_counted_after_one_shuffle(spark, monkeypatch):
    monkeypatch.setattr(blocks, "GROUPED_ROWS", 10)
    ratings = spark.createDataFrame([(u, m, s, t) for u in range(60) for m, s, t in ((7, 3.0, 5), (7, 3.0, 5), (7, 4.0, 9), (8, 3.0, 5))],
                                    "uid bigint, mid bigint, score double, timestamp bigint")
    found = statistics.duplicate_ratings_report(ratings)
    plan = _plan(found)
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")
    assert found.rdd.getNumPartitions() == 24
    assert sorted(tuple(r) for r in found.collect()) == [(u, 7, 3, 1, 2, 5, 9) for u in range(60)]
