"""Declared schemas of the input tables and plain table read/write helpers."""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MOVIE_LINES = T.StructType([T.StructField("value", T.StringType())])
RATINGS = T.StructType([
    T.StructField("uid", T.LongType()), T.StructField("mid", T.LongType()),
    T.StructField("score", T.DoubleType()), T.StructField("timestamp", T.LongType()),
])
TAGS = T.StructType([
    T.StructField("uid", T.LongType()), T.StructField("mid", T.LongType()),
    T.StructField("tag", T.StringType()), T.StructField("timestamp", T.LongType()),
])
APP_LOGS = T.StructType([
    T.StructField("log_offset", T.LongType()), T.StructField("logged_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])
USER_FACTORS = T.StructType([
    T.StructField("uid", T.LongType()), T.StructField("features", T.ArrayType(T.DoubleType())),
])
MOVIE_FACTORS = T.StructType([
    T.StructField("mid", T.LongType()), T.StructField("features", T.ArrayType(T.DoubleType())),
])

INPUT_SCHEMAS = {
    "movie_lines": MOVIE_LINES, "ratings": RATINGS, "tags": TAGS, "app_logs": APP_LOGS,
    "user_factors": USER_FACTORS, "movie_factors": MOVIE_FACTORS,
}


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))


def write_table(df: DataFrame, location: str, fmt: str = "parquet",
                partition_by: Sequence[str] | None = None,
                sort_within: Sequence[str] | None = None,
                options: dict[str, str] | None = None) -> None:
    """Replace the table at ``location`` with ``df``.

    ``sort_within`` lays rows out by key inside each file, so readers that
    filter on it can skip row groups.
    """
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode("overwrite").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(location)


def new_version(location: str) -> str:
    """A folder for a new version of the table at ``location``; later versions have greater names."""
    return f"{location}/version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def newest_version(spark: SparkSession, location: str) -> str:
    """The folder of the newest complete version of the table at ``location``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{location}/version-*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    if not found:
        raise FileNotFoundError(f"no complete version of {location}")
    return max(str(f.getPath().getParent()) for f in found)


def read_table(spark: SparkSession, location: str, fmt: str = "parquet",
               schema: T.StructType | None = None,
               options: dict[str, str] | None = None) -> DataFrame:
    """Full scan of a stored table, with a declared schema when one is given."""
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(location)
