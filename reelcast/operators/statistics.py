"""Non-personalised rating statistics: popularity, monthly counts, means, profiles.

All aggregates here are decomposable (count, sum, min, max, max_by), so Spark
combines them map-side and a hot movie or user costs no more than any other
key after the partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.functions.time import yearmonth
from reelcast.operators.blocks import deal_out
from reelcast.operators.ranking import top_k_per_key

# The half-star scale of valid scores: 0.5, 1.0, ..., 5.0.
HALF_STARS = [x / 2 for x in range(1, 11)]


def with_yearmonth(ratings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Add ``yearmonth``, null for a time that no calendar shows."""
    return ratings.withColumn("yearmonth", yearmonth(F.col("timestamp"), tz))


def with_known_month(ratings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Ratings with their month, without those that have none."""
    return with_yearmonth(ratings, tz).filter(F.col("yearmonth").isNotNull())


def popularity(ratings: DataFrame) -> DataFrame:
    """Rating rows per movie."""
    return ratings.groupBy("mid").agg(F.count(F.lit(1)).alias("count"))


def monthly_popularity(ratings: DataFrame, tz: str = "UTC", sort: bool = True) -> DataFrame:
    """Rating rows per (yearmonth, mid) over all months, newest month first."""
    counts = with_known_month(ratings, tz).groupBy("yearmonth", "mid").agg(
        F.count(F.lit(1)).alias("count"))
    if sort:
        counts = counts.orderBy(F.desc("yearmonth"), F.desc("count"), F.asc("mid"))
    return counts


def average_scores(ratings: DataFrame) -> DataFrame:
    """Plain mean score per movie, every row counting."""
    return ratings.groupBy("mid").agg(F.avg("score").alias("avg"))


def catalog_with_scores(catalog: DataFrame, means: DataFrame) -> DataFrame:
    """Catalog rows of rated movies with their mean; unrated movies drop out."""
    return catalog.select("mid", "name", "genres").join(means, "mid", "inner")


def monthly_average_scores(ratings: DataFrame, tz: str = "UTC") -> DataFrame:
    return (with_known_month(ratings, tz).groupBy("yearmonth", "mid")
            .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("score").alias("avg_score")))


def top_movies_per_month(monthly_counts: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k_per_key(monthly_counts, ["yearmonth"], [F.desc("count"), F.asc("mid")], k)
    return ranked.select("yearmonth", "rank", "mid", "count")


def user_rating_summary(ratings: DataFrame) -> DataFrame:
    """Per user: rows, distinct movies, mean score, first and last rating time.

    Distinct movies are counted after a (uid, mid) pre-aggregation so the
    shuffle carries one row per pair, not per rating.
    """
    pairs = ratings.groupBy("uid", "mid").agg(
        F.count(F.lit(1)).alias("n"), F.sum("score").alias("s"),
        F.min("timestamp").alias("t0"), F.max("timestamp").alias("t1"))
    return pairs.groupBy("uid").agg(
        F.sum("n").alias("n_ratings"), F.count(F.lit(1)).alias("n_movies"),
        (F.sum("s") / F.sum("n")).alias("avg_score"),
        F.min("t0").alias("first_ts"), F.max("t1").alias("last_ts"))


def latest_rating_per_pair(ratings: DataFrame) -> DataFrame:
    """One current rating per (uid, mid): latest timestamp, then highest score."""
    newest = F.max(F.struct("timestamp", "score"))
    return (ratings.groupBy("uid", "mid")
            .agg(newest.alias("row"), F.count(F.lit(1)).alias("n_rows"))
            .select("uid", "mid", F.col("row.score").alias("score"),
                    F.col("row.timestamp").alias("timestamp"), "n_rows"))


def duplicate_ratings_report(ratings: DataFrame) -> DataFrame:
    """Pairs rated more than once, with how their repeated rows differ.

    A pair's rows come together once, before they are counted, since most pairs have a single one.
    """
    versions = deal_out(ratings, "uid", "mid").groupBy("uid", "mid", "score", "timestamp").agg(F.count(F.lit(1)).alias("n"))
    by_score = versions.groupBy("uid", "mid", "score").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_versions"),
        F.min("timestamp").alias("t0"), F.max("timestamp").alias("t1"))
    pairs = by_score.groupBy("uid", "mid").agg(
        F.sum("n").alias("n_rows"), F.sum("n_versions").alias("n_distinct"),
        F.count(F.lit(1)).alias("n_scores"),
        F.min("t0").alias("first_ts"), F.max("t1").alias("last_ts"))
    return (pairs.filter(F.col("n_rows") >= 2)
            .select("uid", "mid", F.col("n_rows").cast("bigint"),
                    (F.col("n_rows") - F.col("n_distinct")).cast("bigint").alias("n_exact"),
                    "n_scores", "first_ts", "last_ts"))


def score_distribution(ratings: DataFrame) -> DataFrame:
    """Rows and distinct users per score value (null its own value), flagged
    ``in_range`` when the score lies on the half-star scale."""
    per_user = ratings.groupBy("score", "uid").agg(F.count(F.lit(1)).alias("n"))
    dist = per_user.groupBy("score").agg(F.sum("n").alias("n_rows"),
                                         F.count("uid").alias("n_users"))
    in_range = F.coalesce(F.col("score").isin(*HALF_STARS), F.lit(False))
    return dist.select("score", F.col("n_rows").cast("bigint"), "n_users", in_range.alias("in_range"))
