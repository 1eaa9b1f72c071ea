"""The inputs every job starts from, read from a data folder of parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcast.session import store_root
from reelcast.sources.catalog import load_catalog
from reelcast.sources.logs import quarantined_events, rating_events
from reelcast.sources.ratings import RATING_COLUMNS, load_valid_ratings
from reelcast.sources.tables import new_version, newest_version, read_input, read_table, write_table
from reelcast.sources.tags import load_valid_tags
from reelcast.streaming.events import LIVE_RATINGS
from reelcast.streaming.versions import read_versions

#: Setting that names a rating table with live ratings, to be read instead of the data folder's.
LIVE_RATINGS_CONF = "reelcast.ratings.table"


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_catalog(spark, data_dir)


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings of the data folder, or of the table with live ratings that :data:`LIVE_RATINGS_CONF` names."""
    live = spark.conf.get(LIVE_RATINGS_CONF, None)
    if live:
        return read_versions(spark, live, schema=LIVE_RATINGS).select(*RATING_COLUMNS)
    return load_valid_ratings(spark, data_dir)


def file_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`ratings`, but without live ratings: for jobs that add the events of the log themselves."""
    live = spark.conf.get(LIVE_RATINGS_CONF, None)
    if live:
        stored = read_versions(spark, live, schema=LIVE_RATINGS)
        return stored.filter("log_offset is null").select(*RATING_COLUMNS)
    return load_valid_ratings(spark, data_dir)


def tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_valid_tags(spark, data_dir)


def app_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "app_logs")


def events(spark: SparkSession, data_dir: str, keep_logged_at: bool = False) -> DataFrame:
    return rating_events(app_logs(spark, data_dir), keep_logged_at)


def event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantined_events(app_logs(spark, data_dir))


def user_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "user_factors")


def movie_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "movie_factors")


def stored(spark: SparkSession, name: str, fmt: str = "parquet") -> DataFrame:
    """The newest complete version of stored table ``name``."""
    return read_table(spark, newest_version(spark, f"{store_root(spark)}/{name}"), fmt=fmt)


def store(df: DataFrame, spark: SparkSession, name: str, **kwargs) -> DataFrame:
    """Store ``df`` as the new version of table ``name`` and return the stored rows.

    A version counts once it is complete, so a failed refresh leaves the last
    one in force, and readers of an older version are not disturbed. Older
    versions stay until the store's owner removes them.
    """
    path = new_version(f"{store_root(spark)}/{name}")
    write_table(df, path, **kwargs)
    return read_table(spark, path, fmt=kwargs.get("fmt", "parquet"), schema=df.schema)
