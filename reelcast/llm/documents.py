"""Reading the text tables, and keys that identify a document row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Two 64-bit hashes that name a document row in shuffles instead of its text.
ROW_KEY = ["_row_id", "_row_text"]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def with_row_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Add :data:`ROW_KEY`, hashes of the id and of the text.

    Rows agree on the key only if they repeat the same id (or null) with the
    same text. Such repeated rows get the same result in every operator, so
    one key may stand for all of them.
    """
    return (docs.withColumn(ROW_KEY[0], F.xxhash64(F.col(id_col)))
            .withColumn(ROW_KEY[1], F.xxhash64(F.col(text_col))))


def split_bucket(doc_id: Column, buckets: int) -> Column:
    """The bucket of a document in a fixed split: crc32 of the id as text, modulo ``buckets``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % buckets


def once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once per row, however often it is used.

    Catalyst may copy an expression into each place that uses it, and inside a
    lambda function it is then computed per element. It does not copy generated
    columns.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def join_groups(rows: DataFrame, groups: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join rows with a table that was grouped by the same 64-bit key, such that a hot key can be split.

    Spark would reuse the partitioning of the grouping for the join, and then
    keeps all rows of a key in one task. With one more bit to join on, it shuffles
    both sides for the join alone, and adaptive execution may split what is skewed.
    """
    bit = F.col(key).bitwiseAND(1)
    return rows.withColumn("_bit", bit).join(groups.withColumn("_bit", bit), [key, "_bit"], how).drop("_bit")
