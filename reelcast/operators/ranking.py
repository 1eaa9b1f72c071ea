"""Per-key ranking and the nested list form of ranked results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Scores are compared after rounding to this many decimals, so that values
# differing only by summation order rank the same everywhere.
SCORE_DECIMALS = 9


def rounded_desc(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, SCORE_DECIMALS).desc()


def top_k_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  k: int | None, rank_col: str = "rank") -> DataFrame:
    """Number rows 1.. within each key by ``order``; keep ranks up to ``k``.

    With a ``k`` the filter on ``row_number`` is planned as a window group
    limit, which keeps only the top rows of each key on the map side before
    the shuffle, so a key holding a large share of rows never reaches one
    task whole.
    """
    ranked = df.withColumn(rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return ranked if k is None else ranked.filter(F.col(rank_col) <= k)


def nest_ranked(df: DataFrame, key: str, item_col: str = "mid", score_col: str = "score",
                rank_col: str = "rank", list_col: str = "recs") -> DataFrame:
    """Long ranked rows to one ``array<struct<mid, score>>`` per key, best first."""
    entry = F.struct(F.col(rank_col).alias("r"), F.col(item_col).alias(item_col),
                     F.col(score_col).alias(score_col))
    nested = df.groupBy(key).agg(F.array_sort(F.collect_list(entry)).alias("_entries"))
    return nested.select(key, F.transform("_entries", lambda e: F.struct(
        e[item_col].alias(item_col), e[score_col].alias(score_col))).alias(list_col))


def unnest_ranked(df: DataFrame, key: str, list_col: str = "recs", item_col: str = "mid",
                  score_col: str = "score") -> DataFrame:
    """Nested lists back to long rows ``(key, rank, mid, score)``."""
    return df.select(key, F.posexplode(list_col).alias("pos", "e")).select(
        key, (F.col("pos") + 1).cast("int").alias("rank"), F.col(f"e.{item_col}").alias(item_col),
        F.col(f"e.{score_col}").alias(score_col))
