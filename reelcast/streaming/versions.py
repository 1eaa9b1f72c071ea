"""Per-batch versions of a table: the upsert convention of the stream jobs.

Each micro-batch writes its rows into partition ``batch_id=N`` with dynamic
partition overwrite, so re-running a batch after a failure replaces exactly
what that batch wrote. Readers take, per key, the rows of the newest batch
that wrote the key. An empty result for a key is written as a row carrying an
empty value, so it replaces older rows too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "batch_id"


def write_version(df: DataFrame, location: str, batch_id: int) -> None:
    (df.withColumn(BATCH_COL, F.lit(int(batch_id)).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COL).parquet(location))


def _exists(spark: SparkSession, location: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path)


def read_versions(spark: SparkSession, location: str, before: int | None = None,
                  schema: str | None = None) -> DataFrame | None:
    """All versions written so far (only batches before ``before`` if given).

    With ``schema`` (the rows' DDL, without the batch column) a table that no
    batch has written to yet reads as empty instead of failing.
    """
    full = f"{schema}, {BATCH_COL} bigint" if schema else None
    if not _exists(spark, location):
        return spark.createDataFrame([], full) if full else None
    df = spark.read.schema(full).parquet(location) if full else spark.read.parquet(location)
    return df if before is None else df.filter(F.col(BATCH_COL) < before)


def latest(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of the newest version of each key (all rows of that version)."""
    newest = df.groupBy(*keys).agg(F.max(BATCH_COL).alias(BATCH_COL))
    return df.join(newest, [*keys, BATCH_COL]).drop(BATCH_COL)
