"""Embedding columns as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, vector_col: str) -> DataFrame:
    """The rows whose vector is not null or empty and has only finite entries, all of one length.

    Where lengths differ, the most frequent one counts, of equally frequent ones the greatest.
    """
    vector = F.col(vector_col)
    # Spark orders NaN above infinity, and both functions pass over nulls.
    finite = (F.array_min(vector) > float("-inf")) & (F.array_max(vector) < float("inf"))
    rows = rows.filter(finite & (F.size(F.array_compact(vector)) == F.size(vector)))
    length = rows.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.filter(F.size(vector) == length["length"]) if length else rows


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of doubles."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 0))
