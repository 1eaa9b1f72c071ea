"""Ranking and profiling jobs over the catalog and the ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.operators import genres as G
from reelcast.operators import statistics as S
from reelcast.operators.ranking import nest_ranked, unnest_ranked
from reelcast.plans import inputs

# Size of the distinct-count sketches: 2^12 registers, about 1.6% standard
# error once a group is large; small groups are counted exactly by the
# sketch's coupon lists.
SKETCH_LG_K = 12


def movie_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.popularity(inputs.ratings(spark, data_dir))


def monthly_popularity(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    return S.monthly_popularity(inputs.ratings(spark, data_dir), tz)


def average_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.average_scores(inputs.ratings(spark, data_dir))


def catalog_with_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.catalog_with_scores(inputs.catalog(spark, data_dir),
                                 S.average_scores(inputs.ratings(spark, data_dir)))


def rating_yearmonth(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    return S.with_yearmonth(inputs.ratings(spark, data_dir), tz)


def monthly_average_scores(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    return S.monthly_average_scores(inputs.ratings(spark, data_dir), tz)


def top_movies_per_month(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    counts = S.monthly_popularity(inputs.ratings(spark, data_dir), sort=False)
    return S.top_movies_per_month(counts, k)


def match_genres(spark: SparkSession, data_dir: str, labels=G.GENRES) -> DataFrame:
    return G.match_genres(inputs.catalog(spark, data_dir), labels)


def top_movies_per_genre(spark: SparkSession, data_dir: str, labels=G.GENRES, k: int = 10) -> DataFrame:
    catalog = inputs.catalog(spark, data_dir)
    scored = S.catalog_with_scores(catalog, S.average_scores(inputs.ratings(spark, data_dir)))
    return G.top_items_per_genre(G.match_genres(catalog, labels), scored, k)


def refresh_statistics_tables(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Rewrite the four ranking tables and return the top 10 movies per genre."""
    catalog = inputs.catalog(spark, data_dir)
    ratings = inputs.ratings(spark, data_dir)
    inputs.store(S.popularity(ratings), spark, "movie_popularity")
    inputs.store(S.monthly_popularity(ratings, tz), spark, "monthly_popularity")
    means = inputs.store(S.average_scores(ratings), spark, "average_scores")
    scored = S.catalog_with_scores(catalog, means)
    top = G.top_items_per_genre(G.match_genres(catalog), scored, 10)
    nested = inputs.store(nest_ranked(top, "genre"), spark, "genre_top_movies")
    return unnest_ranked(nested, "genre")


def genre_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.genre_rating_summary(G.match_genres(inputs.catalog(spark, data_dir)),
                                  inputs.ratings(spark, data_dir))


def genre_monthly_trend(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    return G.genre_monthly_trend(G.match_genres(inputs.catalog(spark, data_dir)),
                                 S.with_known_month(inputs.ratings(spark, data_dir), tz))


def user_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.user_genre_affinity(G.match_genres(inputs.catalog(spark, data_dir)),
                                 inputs.ratings(spark, data_dir))


def catalog_genre_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.catalog_genre_inventory(G.match_genres(inputs.catalog(spark, data_dir)),
                                     inputs.ratings(spark, data_dir))


def user_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.user_rating_summary(inputs.ratings(spark, data_dir))


def latest_rating_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.latest_rating_per_pair(inputs.ratings(spark, data_dir))


def duplicate_ratings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.duplicate_ratings_report(inputs.ratings(spark, data_dir))


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over every input row, before quarantine."""
    from reelcast.sources.tables import read_input
    return S.score_distribution(read_input(spark, data_dir, "ratings"))


def _bounded_estimate(estimate: F.Column, n_rows: F.Column) -> F.Column:
    return F.least(F.greatest(estimate, F.lit(1)), n_rows).cast("bigint")


def _distinct_estimate(col: str, lg_k: int) -> F.Column:
    """HyperLogLog sketch estimate: mergeable partial aggregates of bounded size,
    exact for small groups."""
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)))


def approx_distinct_raters_per_movie(spark: SparkSession, data_dir: str,
                                     lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct raters per movie, with fixed memory per movie."""
    agg = inputs.ratings(spark, data_dir).groupBy("mid").agg(
        F.count(F.lit(1)).alias("n_ratings"), _distinct_estimate("uid", lg_k).alias("est"))
    return agg.select("mid", "n_ratings", _bounded_estimate(F.col("est"), F.col("n_ratings")).alias("approx_users"))


def approx_monthly_active_users(spark: SparkSession, data_dir: str, lg_k: int = SKETCH_LG_K,
                                tz: str = "UTC") -> DataFrame:
    """Estimated distinct rating users per calendar month."""
    agg = S.with_known_month(inputs.ratings(spark, data_dir), tz).groupBy("yearmonth").agg(
        F.count(F.lit(1)).alias("n_ratings"), _distinct_estimate("uid", lg_k).alias("est"))
    return agg.select("yearmonth", "n_ratings",
                      _bounded_estimate(F.col("est"), F.col("n_ratings")).alias("approx_users"))
