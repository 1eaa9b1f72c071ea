"""Bounded samples of labelled documents, from which the classifiers learn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``labels`` table: doc_id, quality and toxic, each 0 or 1."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")


def hash_bound(most_rows: int, rows: int) -> int:
    """The 64-bit hash below which ``most_rows`` of ``rows`` even hashes lie."""
    return (most_rows << 64) // rows - (1 << 63)


def in_sample(id_col: str, most_rows: int, rows: int) -> Column:
    """Whether a row belongs to an even sample of about ``most_rows`` of ``rows`` rows, by a hash of its id.

    All 64 bits of the hash count, so the share may be as small as it needs to be.
    """
    if rows <= most_rows:
        return F.lit(True)
    return F.xxhash64(id_col) < F.lit(hash_bound(most_rows, rows))


def training_sample(docs: DataFrame, labels: DataFrame, label_col: str, most_rows: int,
                    usable: Column | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts with their labels (columns ``text``, ``label``), about ``most_rows`` of them at most.

    The sample is spread evenly over the labelled ids by a hash of the id, so it
    does not depend on the order of rows. Only its ids are sent to the texts.
    ``usable`` tells which ids may be learned from. Rows without an id, text or
    label teach nothing; of contradicting labels the larger counts.
    """
    known = labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    known = known.filter(usable) if usable is not None else known
    known = known.filter(in_sample(id_col, most_rows, known.count()))
    known = known.groupBy(F.col(id_col).alias("_id")).agg(F.max(F.col(label_col).cast("int")).alias("label"))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).filter("text is not null")
    return texts.join(F.broadcast(known), "_id").select("text", "label")
