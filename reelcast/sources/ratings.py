"""Explicit ratings as loaded: typed rows, with untypable rows quarantined.

Loading checks neither score range nor duplicates, so every complete row is a
valid rating and repeats all count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.functions.text import fields_of, parse_int32, parse_int64, parse_number
from reelcast.sources.tables import RATINGS, input_path

RATING_COLUMNS = ["uid", "mid", "score", "timestamp"]


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Ratings with their declared schema."""
    return spark.read.schema(RATINGS).parquet(path)


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Type ``uid,mid,score,timestamp`` lines (column ``value``); fields of malformed lines are null.

    Ids are decimal integers of 32 bits, the time one of 64 bits, and the score
    is a finite decimal number, exponent allowed. Later fields are ignored.
    """
    field = fields_of(lines, len(RATING_COLUMNS))
    return field.select("value", parse_int32(F.col("f1")).alias("uid"), parse_int32(F.col("f2")).alias("mid"),
                        parse_number(F.col("f3")).alias("score"), parse_int64(F.col("f4")).alias("timestamp"))


def _complete(df: DataFrame) -> F.Column:
    cond = F.lit(True)
    for c in RATING_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def valid_ratings(df: DataFrame) -> DataFrame:
    return df.filter(_complete(df))


def quarantined_ratings(df: DataFrame) -> DataFrame:
    return df.filter(~_complete(df)).select(*RATING_COLUMNS)


def load_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_ratings(read_ratings(spark, input_path(data_dir, "ratings")))
