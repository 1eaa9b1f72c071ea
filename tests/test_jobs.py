"""Jobs without reference SQL, checked against their stated rules on the small tables."""

import math

import pytest
from pyspark.sql import functions as F

from reelcast.plans import inputs, offline, statistics


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_approx_distinct_raters_within_bounds(spark, small):
    ratings = inputs.ratings(spark, small)
    exact = {r["mid"]: r["n"] for r in ratings.groupBy("mid").agg(F.countDistinct("uid").alias("n")).collect()}
    for r in statistics.approx_distinct_raters_per_movie(spark, small).collect():
        assert 1 <= r["approx_users"] <= r["n_ratings"]
        assert abs(r["approx_users"] - exact[r["mid"]]) <= 0.15 * exact[r["mid"]]
    monthly = statistics.approx_monthly_active_users(spark, small).collect()
    exact_m = {r["yearmonth"]: r["n"] for r in statistics.rating_yearmonth(spark, small)
               .groupBy("yearmonth").agg(F.countDistinct("uid").alias("n")).collect()}
    for r in monthly:
        assert abs(r["approx_users"] - exact_m[r["yearmonth"]]) <= 0.10 * exact_m[r["yearmonth"]]


def test_offline_lists_are_well_formed(spark, small):
    recs = offline.refresh_offline_recommendations(spark, small, seed=3).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r["uid"], []).append((r["rank"], r["score"], r["mid"]))
    assert by_user
    for entries in by_user.values():
        entries.sort()
        assert [e[0] for e in entries] == list(range(1, len(entries) + 1)) and len(entries) <= 20
        scores = [e[1] for e in entries]
        assert all(s > 0 for s in scores) and scores == sorted(scores, reverse=True)


def test_grid_reports_nine_settings_and_one_best(spark, small):
    rows = offline.evaluate_als_grid(spark, small).collect()
    assert sorted((r["rank"], r["reg"]) for r in rows) == sorted(
        (r, g) for r in (20, 50, 100) for g in (0.1, 0.01, 0.001))
    assert all(r["rmse"] > 0 and math.isfinite(r["rmse"]) for r in rows)
    best = [r for r in rows if r["best"]]
    assert len(best) == 1 and best[0]["rmse"] == min(r["rmse"] for r in rows)


def test_split_keeps_every_row_once(spark, small):
    split = offline.split_ratings(spark, small, seed=11)
    n = inputs.ratings(spark, small).count()
    assert split.count() == n
    share = split.filter("side = 'test'").count() / n
    assert abs(share - 0.2) <= 4 * math.sqrt(0.16 / n) + 0.001
