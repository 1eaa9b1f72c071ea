"""Offline collaborative filtering jobs: ALS training, factor scoring, similar movies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcast.operators import collaborative as C
from reelcast.operators.blocks import cosine_pairs_dense, top_k_dot_products
from reelcast.operators.fold_in import fold_in
from reelcast.operators.likes import NEIGHBOURS_K, current_likes, liked_together
from reelcast.operators.ranking import nest_ranked, top_k_per_key, unnest_ranked
from reelcast.plans import inputs
from reelcast.session import cut_lineage

USER_LIST_K = 20
SIMILARITY_THRESHOLD = 0.6


def similar_by_factors(factors: DataFrame, threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    """``(mid, rank, sim_mid, score)`` from ``(mid, features)``: cosine above the
    threshold, both directions, ranked by score then lower sim_mid, uncapped."""
    pairs = cosine_pairs_dense(factors, threshold, id_col="mid")
    pairs = pairs.select(F.col("id").alias("mid"), F.col("other").alias("sim_mid"), "score")
    ranked = top_k_per_key(pairs, ["mid"], [F.desc("score"), F.asc("sim_mid")], None)
    return ranked.select("mid", "rank", "sim_mid", "score")


def similar_movies_by_factors(spark: SparkSession, data_dir: str,
                              threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    return similar_by_factors(inputs.movie_factors(spark, data_dir), threshold)


def movies_liked_together(spark: SparkSession, data_dir: str, k: int = NEIGHBOURS_K) -> DataFrame:
    """For each movie, the ``k`` movies with the most similar sets of users who like them."""
    return liked_together(current_likes(inputs.ratings(spark, data_dir)), k)


def predict_ratings_from_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = inputs.ratings(spark, data_dir).select("uid", "mid").distinct()
    return C.predict_pairs(pairs, inputs.user_factors(spark, data_dir),
                           inputs.movie_factors(spark, data_dir))


def rmse_from_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.rmse_against_factors(inputs.ratings(spark, data_dir), inputs.user_factors(spark, data_dir),
                                  inputs.movie_factors(spark, data_dir))


def recommend_from_factors(spark: SparkSession, data_dir: str, k: int = USER_LIST_K) -> DataFrame:
    """Top ``k`` positive predictions per rating user over rated movies, seen ones included."""
    ratings = inputs.ratings(spark, data_dir)
    users = inputs.user_factors(spark, data_dir).join(
        ratings.select("uid").distinct(), "uid", "left_semi")
    movies = inputs.movie_factors(spark, data_dir).join(
        ratings.select("mid").distinct(), "mid", "left_semi")
    return top_k_dot_products(users, movies, k, positive_only=True)


def recommend_unseen_from_factors(spark: SparkSession, data_dir: str, k: int = USER_LIST_K) -> DataFrame:
    """Top ``k`` predictions per user with factors over movies they never rated."""
    users = inputs.user_factors(spark, data_dir)
    seen = inputs.ratings(spark, data_dir).select("uid", "mid").join(users, "uid", "left_semi")
    return top_k_dot_products(users, inputs.movie_factors(spark, data_dir), k, positive_only=False, exclude=seen)


def split_ratings(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    split = C.split_ratings(inputs.ratings(spark, data_dir), seed=seed)
    return split.select("uid", "mid", "score", "timestamp", "side")


def fit_als_factors(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    model = C.fit_als(inputs.ratings(spark, data_dir), seed=seed)
    return inputs.store(C.factor_table(model), spark, "als_factors")


def evaluate_als_grid(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Split once, fit the nine grid settings on the training side, score each on the test side."""
    split = cut_lineage(C.split_ratings(inputs.ratings(spark, data_dir), seed=seed))
    train = split.filter(F.col("side") == "train")
    test = split.filter(F.col("side") == "test")
    return C.evaluate_grid(train, test, seed=seed)


def _single(factors: DataFrame) -> DataFrame:
    """Factors that ALS learned, in the single precision it computes in: nothing is lost."""
    return factors.withColumn("features", F.col("features").cast("array<float>"))


def refresh_offline_recommendations(spark: SparkSession, data_dir: str, seed: int = 42,
                                    k: int = USER_LIST_K) -> DataFrame:
    """Train ALS on all ratings; store user top-``k`` lists and movie neighbour lists.

    The learned factors are written first, which cuts the lineage of the
    training job: both list jobs read the stored factors.
    """
    ratings = inputs.ratings(spark, data_dir)
    model = C.fit_als(ratings, seed=seed)
    factors = inputs.store(C.factor_table(model), spark, "als_factors", partition_by=["kind"])
    users = factors.filter(F.col("kind") == "user").select(F.col("id").alias("uid"), "features")
    movies = factors.filter(F.col("kind") == "movie").select(F.col("id").alias("mid"), "features")
    user_recs = top_k_dot_products(_single(users), _single(movies), k, positive_only=True)
    stored = inputs.store(nest_ranked(user_recs, "uid"), spark, "user_recs")
    inputs.store(nest_ranked(similar_by_factors(movies), "mid", item_col="sim_mid"), spark, "movie_recs")
    return unnest_ranked(stored, "uid")


def time_cutoff(ratings: DataFrame, percent: int) -> int | None:
    """The smallest timestamp up to which at least ``percent`` % of the rows lie; null without rows.

    Rows are counted by day, and by second within the one day that matters, so
    only a row per day or second is ever ordered.
    """
    def reaching(part: DataFrame, unit: int, before: int):
        counts = part.groupBy(F.floor(F.col("timestamp") / unit).alias("at")).agg(F.count(F.lit(1)).alias("n"))
        upto = counts.withColumn("upto", before + F.sum("n").over(Window.orderBy("at")))
        return upto.filter(F.col("upto") * 100 >= percent * total).orderBy("at").first()

    total = ratings.count()
    if not total:
        return None
    day = reaching(ratings, 86_400, 0)
    in_day = ratings.filter(F.floor(F.col("timestamp") / 86_400) == day["at"])
    return reaching(in_day, 1, day["upto"] - day["n"])["at"]


def backtest_offline_recommendations(spark: SparkSession, data_dir: str, seed: int = 42, k: int = USER_LIST_K,
                                     training_percent: int = 80) -> DataFrame:
    """Train on the older ratings, and count per user how many movies rated later their top-``k`` list had.

    ``n_popular_hits`` counts the same for one list of the ``k`` most rated
    movies, the baseline to beat. Only users with older and later ratings count.
    """
    ratings = inputs.ratings(spark, data_dir)
    cutoff = F.lit(time_cutoff(ratings, training_percent))
    older = cut_lineage(ratings.filter(F.col("timestamp") <= cutoff))
    later = ratings.filter(F.col("timestamp") > cutoff).select("uid", "mid").distinct()
    later = cut_lineage(later.join(older, "uid", "left_semi"))
    if later.isEmpty():
        return spark.createDataFrame([], "uid bigint, n_later bigint, n_hits bigint, n_popular_hits bigint")
    model = C.fit_als(older, seed=seed)
    users = C.user_factors(model).join(later, "uid", "left_semi")
    listed = top_k_dot_products(_single(users), _single(C.item_factors(model)), k, positive_only=True).select("uid", "mid", F.lit(1).alias("hit"))
    popular = (older.groupBy("mid").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "mid").limit(k)
               .select("mid", F.lit(1).alias("popular")))
    return (later.join(listed, ["uid", "mid"], "left").join(F.broadcast(popular), "mid", "left").groupBy("uid")
            .agg(F.count(F.lit(1)).alias("n_later"), F.count("hit").alias("n_hits"), F.count("popular").alias("n_popular_hits")))


def recommend_for_new_users(spark: SparkSession, data_dir: str, k: int = USER_LIST_K) -> DataFrame:
    """Top-``k`` lists for users who came after the stored model was trained, without a refit.

    File ratings and the log's events count. New users and movies get vectors from the stored ones of
    the other side. The new vectors are stored as ``new_user_factors`` and ``new_movie_factors``,
    and the lists, nested per user, as ``new_user_recs``.
    """
    events = inputs.events(spark, data_dir).select("uid", "mid", "score")
    ratings = cut_lineage(inputs.file_ratings(spark, data_dir).select("uid", "mid", "score").unionByName(events))
    users, movies = inputs.user_factors(spark, data_dir), inputs.movie_factors(spark, data_dir)
    new_users = inputs.store(fold_in(ratings.join(users, "uid", "left_anti"), movies, "uid", "mid"), spark, "new_user_factors")
    new_movies = inputs.store(fold_in(ratings.join(movies, "mid", "left_anti"), users, "mid", "uid"), spark, "new_movie_factors")
    rated = movies.join(ratings.select("mid").distinct(), "mid", "left_semi").unionByName(new_movies)
    lists = top_k_dot_products(new_users, rated, k, positive_only=True)
    return unnest_ranked(inputs.store(nest_ranked(lists, "uid"), spark, "new_user_recs"), "uid")
