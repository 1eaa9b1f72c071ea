"""Genre labels: substring matching of catalog genre strings and per-label rollups.

Labels are matched as case-insensitive substrings of the whole genre string,
so 'Music' matches 'Musical' and 'Science' matches 'Science Fiction' but not
'Sci-Fi'. The label list is a fixed, small literal table, so it is broadcast
and matched by a nested-loop join that streams the catalog once.

Rollups that count ratings under labels join them to each movie's list of labels
and spell the lists out where a user's ratings have come together. So a rating is shuffled
once for all its labels, the task that joins a heavily rated movie keeps no counts for
all its users, and a common label adds no skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcast.operators.blocks import block_count
from reelcast.operators.ranking import rounded_desc, top_k_per_key

# The default genre labels, as written.
GENRES = ["Action", "Adventure", "Animation", "Comedy", "Crime", "Documentary", "Drama",
          "Family", "Fantasy", "Foreign", "History", "Horror", "Music", "Mystery", "Romance",
          "Science", "Tv", "Thriller", "War", "Western"]

#: Ratings that a task counts by label and user, on average, and the fewest tasks for it.
RATINGS_PER_TASK = 500_000
LEAST_TASKS = 8


def label_table(spark: SparkSession, labels: Sequence[str] = GENRES) -> DataFrame:
    return spark.createDataFrame([(g,) for g in labels],
                                 T.StructType([T.StructField("genre", T.StringType(), False)]))


def match_genres(catalog: DataFrame, labels: Sequence[str] = GENRES) -> DataFrame:
    """(genre, mid) for every label that is a case-insensitive substring of genres."""
    spark = catalog.sparkSession
    lab = F.broadcast(label_table(spark, labels).withColumn("_needle", F.lower("genre")))
    movies = catalog.select("mid", F.lower("genres").alias("_hay")).filter(F.col("_hay") != "")
    return movies.join(lab, F.col("_hay").contains(F.col("_needle"))).select("genre", "mid")


def top_items_per_genre(matches: DataFrame, scored: DataFrame, k: int = 10) -> DataFrame:
    """Best mean score per label, ties to the lower mid; ranks 1..k."""
    joined = matches.join(scored.select("mid", F.col("avg").alias("score")), "mid")
    ranked = top_k_per_key(joined, ["genre"], [rounded_desc("score"), F.asc("mid")], k)
    return ranked.select("genre", "rank", "mid", "score")


def _per_label_user(matches: DataFrame, ratings: DataFrame, keys: list[str]) -> DataFrame:
    """Ratings joined to the labels and reduced per (keys, genre, uid).

    Ratings are dealt out by user before they are counted. Few of them share a label
    and a user within one movie, so counting them earlier would fill a task's
    memory without making them fewer. The number of tasks follows the number of ratings, so
    a task counts as many in a large table as in a small one. The join looks labels up in a
    hash table, so the many ratings of one movie are not sorted in memory.
    """
    tasks = block_count(ratings.count(), RATINGS_PER_TASK, LEAST_TASKS)
    labels = matches.groupBy("mid").agg(F.collect_list("genre").alias("labels"))
    labelled = ratings.select(*keys, "mid", "uid", "score").join(labels.hint("shuffle_hash"), "mid")
    return (labelled.repartition(tasks, "uid").select(*keys, "uid", "score", F.explode("labels").alias("genre"))
            .groupBy(*keys, "genre", "uid").agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("s")))


def genre_rating_summary(matches: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per label: rated movies, rating rows, distinct raters and mean score."""
    per_user = _per_label_user(matches, ratings, [])
    totals = per_user.groupBy("genre").agg(
        F.sum("n").cast("bigint").alias("n_ratings"), F.count(F.lit(1)).alias("n_users"),
        (F.sum("s") / F.sum("n")).alias("avg_score"))
    movies = (matches.join(ratings.select("mid").distinct(), "mid", "left_semi")
              .groupBy("genre").agg(F.count(F.lit(1)).alias("n_movies")))
    return totals.join(movies, "genre").select("genre", "n_movies", "n_ratings", "n_users", "avg_score")


def genre_monthly_trend(matches: DataFrame, ratings_ym: DataFrame) -> DataFrame:
    """Per (yearmonth, label): rating rows, distinct raters and mean score."""
    per_user = _per_label_user(matches, ratings_ym, ["yearmonth"])
    return per_user.groupBy("yearmonth", "genre").agg(
        F.sum("n").cast("bigint").alias("n_ratings"), F.count(F.lit(1)).alias("n_users"),
        (F.sum("s") / F.sum("n")).alias("avg_score"))


def user_genre_affinity(matches: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per (uid, label): rating rows and mean score (one shuffle, partial-aggregated)."""
    return (_per_label_user(matches, ratings, [])
            .select("uid", "genre", F.col("n").cast("bigint").alias("n_ratings"),
                    (F.col("s") / F.col("n")).alias("avg_score")))


def catalog_genre_inventory(matches: DataFrame, ratings: DataFrame,
                            labels: Sequence[str] = GENRES) -> DataFrame:
    """Per label (all of them): matching catalog movies and how many are rated."""
    rated = ratings.select("mid").distinct().withColumn("_rated", F.lit(1))
    counts = (matches.join(rated, "mid", "left").groupBy("genre")
              .agg(F.count(F.lit(1)).alias("n_movies"), F.count("_rated").alias("n_rated")))
    labels_df = F.broadcast(label_table(matches.sparkSession, labels))
    return labels_df.join(counts, "genre", "left").select(
        "genre", F.coalesce("n_movies", F.lit(0)).cast("bigint").alias("n_movies"),
        F.coalesce("n_rated", F.lit(0)).cast("bigint").alias("n_rated"))
