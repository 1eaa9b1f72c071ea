"""Tag jobs: per-movie tag strings, usage summary and top tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcast.operators import tags as T
from reelcast.plans import inputs


def tags_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.tags_per_item(inputs.tags(spark, data_dir))


def tag_usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.tag_usage_summary(inputs.tags(spark, data_dir))


def movie_top_tags(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return T.top_tags_per_item(inputs.tags(spark, data_dir), k)
