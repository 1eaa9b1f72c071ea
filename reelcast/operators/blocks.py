"""Blocked all-pairs vector work: cosine neighbours and top-k dot products.

Both problems need every vector compared with every other, which no equi-join
expresses without a cross product. Rows are hashed into blocks; each pair of
blocks becomes one co-group, whose NumPy matrix multiply scores the block pair
and emits only the rows that pass (a threshold, or a per-row top k). Every group
holds at most two blocks of ``block_rows`` vectors, whatever the table size, and
the blocks spread the quadratic work evenly over tasks. Cosine work scores each
unordered block pair once (the upper triangle) and mirrors the result.

Each vector is copied once per block of the other side, and each block gives
every row its own top k. So blocks are as large as a task's memory allows: dense vectors
cross to Python as Arrow arrays, and their scores are looked at a few rows at a time.
The number of blocks comes from a row count of the (small, factor-sized)
input, so block memory stays bounded as the table grows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcast.functions.vectors import l2_norm
from reelcast.operators.ranking import SCORE_DECIMALS, rounded_desc, top_k_per_key
from reelcast.session import cut_lineage

#: Rows of a block of sparse vectors, which are made dense in a task.
DEFAULT_BLOCK_ROWS = 8192
#: Rows of a block of dense vectors: 50 MB at rank 50.
DENSE_BLOCK_ROWS = 131_072
MIN_BLOCKS = 4
#: Blocks that a table of many rows is cut into at least, so that all cores have work.
SPREAD_BLOCKS = 8
#: Rows that a task groups, on average, where most groups are small.
GROUPED_ROWS = 500_000
# Rows of the left block multiplied at once inside a task, and scores held at once.
_CHUNK = 2048
_SCORES = 1 << 23


def block_count(n_rows: int, block_rows: int = DEFAULT_BLOCK_ROWS, min_blocks: int = MIN_BLOCKS) -> int:
    return max(min_blocks, math.ceil(n_rows / max(1, block_rows)))


def _dense_block_count(n_rows: int, block_rows: int, min_blocks: int) -> int:
    spread = min(SPREAD_BLOCKS, math.ceil(n_rows / DEFAULT_BLOCK_ROWS))
    return block_count(n_rows, block_rows, max(min_blocks, spread))


def block_of(col: Column | str, n_blocks: int) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.pmod(F.xxhash64(c), F.lit(n_blocks)).cast("int")


def deal_out(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows with equal ``keys`` in one task each, and about as many rows in a task however large the table is.

    For groupings in which most groups have a row or two. Spark would first group the rows of each
    input split, which takes the more memory the larger the splits are and makes hardly fewer of them.
    """
    return rows.repartition(block_count(rows.count(), GROUPED_ROWS, SPREAD_BLOCKS), *keys)


def normalised(vectors: DataFrame, id_col: str, features_col: str = "features") -> DataFrame:
    """Unit-length vectors; zero, NaN and infinite norms take no part."""
    norm = l2_norm(F.col(features_col).cast("array<double>"))
    with_norm = vectors.select(F.col(id_col).alias("id"),
                               F.col(features_col).cast("array<double>").alias("v"),
                               norm.alias("_norm"))
    finite = (F.col("_norm") > 0) & (F.col("_norm") < float("inf")) & ~F.isnan("_norm")
    return with_norm.filter(finite).select(
        "id", F.transform("v", lambda x: x / F.col("_norm")).alias("v"))


def _above(threshold: float, decimals: int, chunk: int, scores_at_once: int):
    """Build the function that finds the pairs of two matrices' rows with a product above ``threshold``.

    Like all functions here that run on the Python workers it is self-contained
    (imports inside, parameters bound here), so executors need nothing from this package to run it.
    """

    def pairs(lid, lv, rid, rv, diagonal):
        import numpy as np

        ids, others, scores = [], [], []
        step = max(1, min(chunk, scores_at_once // max(1, len(rv))))
        for start in range(0, len(lv), step):
            sims = lv[start:start + step] @ rv.T
            # Rounding, which decides, is left for the few that come near.
            li, ri = np.nonzero(sims > threshold - 10.0 ** -decimals)
            a, b, s = lid[start + li], rid[ri], np.round(sims[li, ri], decimals)
            keep = s > threshold
            if diagonal:
                keep &= a < b
            a, b, s = a[keep], b[keep], s[keep]
            ids += [a, b]
            others += [b, a]
            scores += [s, s]
        return np.concatenate(ids), np.concatenate(others), np.concatenate(scores)

    return pairs


def _sparse_pair_scorer(threshold: float, decimals: int):
    above = _above(threshold, decimals, _CHUNK, _SCORES)

    def score_block(key, lpdf, rpdf):
        import numpy as np
        import pandas as pd

        if lpdf.empty or rpdf.empty:
            return pd.DataFrame({"id": [], "other": [], "score": []})
        index = {}
        for keys in list(lpdf["keys"].to_numpy()) + list(rpdf["r_keys"].to_numpy()):
            for k in keys:
                index.setdefault(k, len(index))

        def matrix(keys_of_rows, weights_of_rows):
            mat = np.zeros((len(keys_of_rows), len(index)))
            for row, (keys, weights) in enumerate(zip(keys_of_rows.to_numpy(), weights_of_rows.to_numpy())):
                np.add.at(mat[row], [index[k] for k in keys], np.asarray(weights, dtype=np.float64))
            return mat

        found = above(lpdf["id"].to_numpy(), matrix(lpdf["keys"], lpdf["v"]),
                      rpdf["r_id"].to_numpy(), matrix(rpdf["r_keys"], rpdf["r_v"]), key[0] == key[1])
        return pd.DataFrame(dict(zip(("id", "other", "score"), found)))

    return score_block


def _dense_pair_scorer(threshold: float, decimals: int):
    above = _above(threshold, decimals, _CHUNK, _SCORES)

    def score_block(key, left, right):
        import pyarrow as pa

        if not left.num_rows or not right.num_rows:
            return pa.table({"id": left["id"][:0], "other": left["id"][:0], "score": pa.array([], pa.float64())})

        def matrix(column):
            return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)

        found = above(left["id"].to_numpy(), matrix(left["v"]), right["r_id"].to_numpy(), matrix(right["r_v"]),
                      key[0].as_py() == key[1].as_py())
        return pa.table(dict(zip(("id", "other", "score"), map(pa.array, found))))

    return score_block


def _triangle_pairs(unit: DataFrame, threshold: float, id_type: str, block_rows: int,
                    sparse: bool) -> DataFrame:
    """Score every unordered block pair once; each group holds two blocks.

    The vectors are checkpointed first (to the session's shared work folder):
    the row count that sizes the blocks and the pair job then read them once
    instead of recomputing their lineage, and a lost executor during the
    quadratic stage recomputes from the checkpoint, not from the raw input.
    """
    unit = cut_lineage(unit)
    n_blocks = block_count(unit.count(), block_rows) if sparse else _dense_block_count(unit.count(), block_rows, MIN_BLOCKS)
    cols = ["id", "keys", "v"] if sparse else ["id", "v"]
    blocked = unit.withColumn("b", block_of("id", n_blocks))
    left = blocked.select(F.col("b").alias("bi"),
                          F.explode(F.sequence(F.col("b"), F.lit(n_blocks - 1))).alias("bj"), *cols)
    # The right side gets its own column names: co-grouping two projections of
    # one DataFrame otherwise resolves both sides to the same attributes.
    right = blocked.select(F.explode(F.sequence(F.lit(0), F.col("b"))).alias("bi"),
                           F.col("b").alias("bj"), *[F.col(c).alias("r_" + c) for c in cols])
    groups = left.groupBy("bi", "bj").cogroup(right.groupBy("bi", "bj"))
    schema = f"id {id_type}, other {id_type}, score double"
    if sparse:
        return groups.applyInPandas(_sparse_pair_scorer(threshold, SCORE_DECIMALS), schema)
    return groups.applyInArrow(_dense_pair_scorer(threshold, SCORE_DECIMALS), schema)


def cosine_pairs_dense(vectors: DataFrame, threshold: float, id_col: str = "id",
                       features_col: str = "features", id_type: str = "bigint",
                       block_rows: int = DENSE_BLOCK_ROWS) -> DataFrame:
    """Ordered pairs ``(id, other, score)`` of different ids whose cosine,
    rounded to 9 decimals, is strictly above ``threshold``; both directions."""
    return _triangle_pairs(normalised(vectors, id_col, features_col), threshold, id_type,
                           block_rows, sparse=False)


def cosine_pairs_sparse(vectors: DataFrame, threshold: float, id_type: str = "string",
                        block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """As :func:`cosine_pairs_dense` for sparse vectors ``(id, keys, weights)``.

    Each block pair densifies over the features its vectors use, so the
    width of the product stays bounded by the block, not the vocabulary.
    """
    norm = F.sqrt(F.aggregate("weights", F.lit(0.0), lambda acc, x: acc + x * x))
    with_norm = vectors.select("id", "keys", "weights", norm.alias("_norm"))
    finite = (F.col("_norm") > 0) & (F.col("_norm") < float("inf")) & ~F.isnan("_norm")
    unit = with_norm.filter(finite).select(
        "id", "keys", F.transform("weights", lambda x: x / F.col("_norm")).alias("v"))
    return _triangle_pairs(unit, threshold, id_type, block_rows, sparse=True)


def _top_k_scorer(k: int, positive_only: bool, decimals: int, chunk: int, scores_at_once: int):
    """Build the self-contained per-block top-k function run on the Python workers."""

    def score_block(users, items):
        import numpy as np
        import pyarrow as pa

        def matrix(column):
            return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1).astype(np.float64, copy=False)

        out_u, out_m, out_s = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]
        n_items = items.num_rows
        if users.num_rows and n_items:
            items = items.sort_by("mid")
            uids, mids, uv, mv = users["uid"].to_numpy(), items["mid"].to_numpy(), matrix(users["v"]), matrix(items["v"])
            finite = np.isfinite(uv).all() and np.isfinite(mv).all()
            kk = min(k, n_items)
            # The k-th best of the maxima of so many parts of a row is a bar that its k best reach.
            parts = min(n_items, max(128, 4 * k))
            width = n_items // parts
            step = max(1, min(chunk, scores_at_once // n_items))
            for start in range(0, len(uv), step):
                raw = uv[start:start + step] @ mv.T
                if not finite:
                    raw[~np.isfinite(raw)] = -np.inf
                seen = users["seen"].slice(start, step).combine_chunks()
                if seen.null_count < len(seen):
                    of_row, wanted = seen.value_parent_indices().to_numpy(), seen.flatten().to_numpy()
                    at = np.minimum(np.searchsorted(mids, wanted), n_items - 1)
                    known = mids[at] == wanted
                    raw[of_row[known], at[known]] = -np.inf
                best = raw[:, :parts * width].reshape(len(raw), parts, width).max(axis=2)
                bar = np.partition(best, parts - kk, axis=1)[:, parts - kk] - 10.0 ** -decimals
                lowest = np.nextafter(0.0, 1.0) if positive_only else np.finfo(np.float64).min
                rows, cols = np.nonzero(raw >= np.maximum(bar, lowest)[:, None])
                scores = raw[rows, cols]
                order = np.lexsort((mids[cols], -np.round(scores, decimals), rows))
                rows, cols, scores = rows[order], cols[order], scores[order]
                keep = np.arange(len(rows)) - np.searchsorted(rows, rows, side="left") < kk
                out_u.append(uids[start + rows[keep]])
                out_m.append(mids[cols[keep]])
                out_s.append(scores[keep])
        return pa.table({"uid": np.concatenate(out_u), "mid": np.concatenate(out_m), "score": np.concatenate(out_s)})

    return score_block


def _as_shuffled(vectors: DataFrame, key: str) -> DataFrame:
    """``key`` and the vector ``v``. Single precision stays, as it takes half the room; tasks compute in double precision."""
    single = vectors.schema["features"].dataType.simpleString() == "array<float>"
    return vectors.select(key, F.col("features").cast("array<float>" if single else "array<double>").alias("v"))


def top_k_dot_products(users: DataFrame, items: DataFrame, k: int, positive_only: bool = False,
                       exclude: DataFrame | None = None,
                       block_rows: int = DENSE_BLOCK_ROWS) -> DataFrame:
    """Per user, the ``k`` items with the highest dot product of factors.

    Both factor sets are read twice, to size the blocks and to score, so store them first if
    they are costly. Blocks of items have up to twice ``block_rows`` rows: each further one takes another copy of
    all users and a list for each.

    ``users``: ``(uid, features)``; ``items``: ``(mid, features)``;
    ``exclude``: optional ``(uid, mid)`` pairs never to recommend. Scores are
    compared after rounding to 9 decimals, ties to the lower mid;
    ``positive_only`` keeps scores strictly above 0. Output ``(uid, rank, mid,
    score)`` with the unrounded dot product as score.

    Each (user block, item block) group keeps its own top ``k`` per user,
    after excluding that user's pairs inside the item block; the global top
    ``k`` is the top ``k`` of those, taken by a window group limit.
    """
    u, m = _as_shuffled(users, "uid"), _as_shuffled(items, "mid")
    nb_u = _dense_block_count(u.count(), block_rows, 1)
    nb_m = block_count(m.count(), 2 * block_rows, 1)
    u = u.withColumn("ub", block_of("uid", nb_u))
    m = m.withColumn("mb", block_of("mid", nb_m))
    if exclude is not None:
        # Each user's excluded movies, grouped by movie block, are attached to
        # the user before replication, so the replicated vectors cross only
        # the one shuffle of the block co-group.
        per_block = (exclude.select("uid", "mid").distinct()
                     .withColumn("mb", block_of("mid", nb_m))
                     .groupBy("uid", "mb").agg(F.collect_list("mid").alias("mids")))
        seen = per_block.groupBy("uid").agg(
            F.map_from_entries(F.collect_list(F.struct("mb", "mids"))).alias("seen_by_block"))
        u = u.join(seen, "uid", "left")
    else:
        u = u.withColumn("seen_by_block", F.lit(None).cast("map<int,array<bigint>>"))
    u_rep = (u.withColumn("mb", F.explode(F.sequence(F.lit(0), F.lit(nb_m - 1))))
             .withColumn("seen", F.element_at(F.col("seen_by_block"), F.col("mb"))))
    m_rep = m.withColumn("ub", F.explode(F.sequence(F.lit(0), F.lit(nb_u - 1))))
    u_rep = u_rep.select("ub", "mb", "uid", "v", "seen")
    m_rep = m_rep.select("ub", "mb", "mid", "v")

    scorer = _top_k_scorer(k, positive_only, SCORE_DECIMALS, _CHUNK, _SCORES)

    partial = (u_rep.groupBy("ub", "mb").cogroup(m_rep.groupBy("ub", "mb"))
               .applyInArrow(scorer, schema="uid bigint, mid bigint, score double"))
    ranked = top_k_per_key(partial, ["uid"], [rounded_desc("score"), F.asc("mid")], k)
    return ranked.select("uid", "rank", "mid", "score")
