"""The stream jobs on stored tables: folders of files, restarts and odd times."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from reelcast.functions.text import unicode_lower
from reelcast.plans import inputs


@pytest.fixture(scope="module")
def as_folders(spark, data_root, tmp_path_factory):
    """The small tables with the log table as a folder of three files."""
    target = tmp_path_factory.mktemp("tables")
    for name in os.listdir(f"{data_root}/sf0.001"):
        if name != "app_logs.parquet":
            os.symlink(f"{data_root}/sf0.001/{name}", target / name)
    spark.read.parquet(f"{data_root}/sf0.001/app_logs.parquet").repartition(3).write.parquet(f"{target}/app_logs.parquet")
    return str(target)


def rows(df):
    rounded = [F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes]
    return sorted(map(repr, df.select(*rounded).collect()))


def test_a_failed_refresh_keeps_the_stored_table(spark):
    inputs.store(spark.range(5), spark, "refreshed")
    with pytest.raises(Exception, match="made to fail"):
        inputs.store(spark.range(3).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")), spark, "refreshed")
    assert inputs.stored(spark, "refreshed").count() == 5


def test_sigma_is_lowered_alike_everywhere(spark):
    lowered = spark.createDataFrame([("ΟΔΟΣ",), ("οδοσ",)], "tag string").select(unicode_lower(F.col("tag"))).distinct()
    assert [r[0] for r in lowered.collect()] == ["οδοσ"]
