"""Hard negatives: for an anchor and one of its positives, rows of other labels that score almost as high.

A score is the inner product with the anchor. Anchors are a stated set of rows, each
compared with all others. Blocks of anchors meet blocks of rows, and in each such group
a spanning tree of the anchors decides what to compute: if a row's score at
the parent anchor is known, its score at the child differs by the length
of the edge between them times the row's norm at most. Only rows whose bounds overlap
the window of scores that the child still looks for are scored there.

The same search runs twice. First its window is open above and rises with what an
anchor has found, which gives the positives. Then it is a band below the positives' scores.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcast.llm.vectors import matrix, usable_vectors
from reelcast.operators.ranking import top_k_per_key
from reelcast.session import cut_lineage

#: Rows, and anchors, of which a group holds a block each at most (on average).
BLOCK_ROWS = 1 << 16
#: Fewest blocks of rows, so that small tables are shared out too.
LEAST_BLOCKS = 12
#: Anchors in one spanning tree, and rows that are scored along it at a time.
TREE_ANCHORS, SLICE_ROWS = 1024, 4096
#: The products of entries are whole numbers, and exact as long as they stay below this.
EXACT = 2.0 ** 53


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """A least spanning tree: each point's parent (-1: the root), the edge to it, and the points by depth."""
    n = len(points)
    squares = np.einsum("ij,ij->i", points, points)
    parent, edge, depth = np.full(n, -1), np.full(n, np.inf), np.zeros(n, dtype=int)
    open_, at = np.ones(n, dtype=bool), 0
    for _ in range(n - 1):
        open_[at] = False
        distance = squares + squares[at] - 2 * (points @ points[at])
        nearer = open_ & (distance < edge)
        parent[nearer], edge[nearer] = at, distance[nearer]
        at = int(np.argmin(np.where(open_, edge, np.inf)))
        depth[at] = depth[parent[at]] + 1
    edge[parent < 0] = 0
    return parent, np.sqrt(np.maximum(edge, 0)), [np.flatnonzero(depth == d) for d in range(depth.max() + 1)]


def scores_in_windows(anchors: np.ndarray, rows: np.ndarray, windows: Callable[[int, int], tuple[np.ndarray, np.ndarray]],
                      tree_anchors: int = TREE_ANCHORS, slice_rows: int = SLICE_ROWS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of an anchor and a row whose score may lie in the anchor's window, with the score.

    ``windows(first, last)`` gives the current lower and upper ends for these anchors. It
    is asked again before each slice of rows, so it can follow what was found before.
    """
    norms = np.sqrt(np.einsum("ij,ij->i", rows, rows))
    for first in range(0, len(anchors), tree_anchors):
        own = anchors[first:first + tree_anchors]
        parent, edge, levels = spanning_tree(own)
        length = np.sqrt(np.einsum("ij,ij->i", own, own))
        for begin in range(0, len(rows), slice_rows):
            part, norm = rows[begin:begin + slice_rows], norms[begin:begin + slice_rows]
            low, high = windows(first, first + len(own))
            least, most = np.empty((len(own), len(part))), np.empty((len(own), len(part)))
            for level in levels:
                up, root = parent[level], parent[level[0]] < 0
                # Slightly wider than the bound, for rounding.
                reach = np.outer(length[level] if root else edge[level], norm) * (1 + 1e-9) + 1e-3
                least[level] = -reach if root else least[up] - reach
                most[level] = reach if root else most[up] + reach
                wanted = (most[level] >= low[level, None]) & (least[level] <= high[level, None])
                columns = np.flatnonzero(wanted.any(axis=0))
                if not len(columns):
                    continue
                scores = own[level] @ part[columns].T
                at = np.ix_(level, columns)
                least[at] = most[at] = scores
                i, j = np.nonzero((scores >= low[level, None]) & (scores <= high[level, None]))
                yield first + level[i], begin + columns[j], scores[i, j]


def _first(keys: list[np.ndarray], scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` rows with the highest scores (then the least ids) for each key."""
    order = np.lexsort((ids, -scores, *keys))
    new = np.ones(len(order), dtype=bool)
    if len(order):
        new[1:] = np.any([key[order][1:] != key[order][:-1] for key in keys], axis=0)
    begins = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return order[np.arange(len(order)) - begins < k]


class _Rows:
    """A block of rows by ascending id. Of rows that repeat an id, one counts, always the same."""

    def __init__(self, table: pa.Table, scale: int):
        ids, labels = table.column("id").to_numpy(), table.column("label").to_numpy()
        vectors = np.floor(scale * matrix(table.column("vector")))
        order = np.lexsort((*vectors.T[::-1], labels, ids)) if len(np.unique(ids)) < len(ids) else np.argsort(ids)
        order = order[np.concatenate([[True], np.diff(ids[order]) != 0])] if len(ids) else order
        self.ids, self.labels, self.vectors, self.order = ids[order], labels[order], vectors[order], order
        if len(ids) and (largest := np.abs(vectors).max()) ** 2 * vectors.shape[1] * 4 >= EXACT:
            raise ValueError(f"scores of entries as large as {largest:g} are not exact")


def _positives(anchors: pa.Table, rows: pa.Table, k: int, scale: int) -> pa.Table:
    """Each anchor's best rows of its own label within a block."""
    a, r = _Rows(anchors, scale), _Rows(rows, scale)
    found = [np.zeros(0, int), np.zeros(0, int), np.zeros(0)]
    bar = np.full(len(a.ids), -np.inf)
    for i, j, score in scores_in_windows(a.vectors, r.vectors, lambda x, y: (bar[x:y], np.full(y - x, np.inf))) if len(r.ids) else ():
        good = (a.labels[i] == r.labels[j]) & (a.ids[i] != r.ids[j])
        found = [np.concatenate(x) for x in zip(found, (i[good], j[good], score[good]), strict=True)]
        best = _first([found[0]], found[2], found[1], k)
        found = [x[best] for x in found]
        full = np.flatnonzero(np.bincount(found[0], minlength=len(bar)) == k)
        worst = np.full(len(bar), np.inf)
        np.minimum.at(worst, found[0], found[2])
        # Later rows have greater ids, so they must score higher to count.
        bar[full] = worst[full] + 0.5
    return pa.table({"anchor_id": a.ids[found[0]], "positive_id": r.ids[found[1]], "positive_score": found[2].astype(np.int64)})


def _negatives(anchors: pa.Table, rows: pa.Table, k: int, scale: int, least_percent: int) -> pa.Table:
    """For each anchor and positive, the best rows of other labels in the window within a block."""
    a, r = _Rows(anchors, scale), _Rows(rows, scale)
    lists = anchors.column("positives").take(pa.array(a.order)).to_pylist()
    width = max(map(len, lists), default=0)
    ids, tops = np.zeros((len(lists), width), np.int64), np.full((len(lists), width), -1.0)
    for n, positives in enumerate(lists):
        ids[n, :len(positives)] = [p["positive_id"] for p in positives]
        tops[n, :len(positives)] = [p["positive_score"] for p in positives]
    # Below 0 a window is empty, since its lower end is then above the upper one.
    bottoms = np.where(tops < 0, np.inf, tops)
    low, high = bottoms.min(axis=1, initial=np.inf) * least_percent / 100 - 0.5, tops.max(axis=1, initial=-1.0)
    out = [np.zeros(0, np.int64)] * 5
    for i, j, score in scores_in_windows(a.vectors, r.vectors, lambda x, y: (low[x:y], high[x:y])) if len(r.ids) else ():
        other = a.labels[i] != r.labels[j]
        i, j, score = i[other], j[other], score[other]
        for p in range(width):
            fits = np.flatnonzero((100 * score >= least_percent * tops[i, p]) & (score <= tops[i, p]))
            fits = fits[_first([i[fits]], score[fits], j[fits], k)]
            new = (a.ids[i[fits]], ids[i[fits], p], r.ids[j[fits]], tops[i[fits], p].astype(np.int64), score[fits].astype(np.int64))
            out = [np.concatenate(x) for x in zip(out, new, strict=True)]
        best = _first(out[:2], out[4], out[2], k)
        out = [x[best] for x in out]
    return pa.table(dict(zip(("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"), out, strict=True)))


def _search(anchors: DataFrame, rows: DataFrame, anchor_blocks: int, row_blocks: int, schema: str,
            search: Callable[[pa.Table, pa.Table], pa.Table]) -> DataFrame:
    """Run ``search`` on every block of anchors with every block of rows."""
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("a", block(anchor_blocks)).withColumn("r", every(row_blocks)).groupBy("a", "r")
    # The other side needs columns of its own, as both may come from one table.
    right = rows.select(*(F.col(c).alias(c) for c in rows.columns)).withColumn("r", block(row_blocks)).withColumn("a", every(anchor_blocks))
    return left.cogroup(right.groupBy("a", "r")).applyInArrow(lambda x, y: search(x, y), schema)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                        scale: int = 256, id_col: str = "id", vector_col: str = "vector", label_col: str = "label",
                        block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Hard negatives for the rows for which ``is_anchor`` holds, a condition on the columns of ``rows``.

    Entries are rounded down to whole numbers of ``1 / scale``, which makes scores exact.
    An anchor's positives are the other rows of its label with the highest scores. For each of them, the rows of other
    labels with the highest scores count that lie between ``least_percent`` % of the
    positive's score and the score itself. Of equal scores the lower id comes first.

    Rows without an id or label, or with a vector that is null, not finite or of unusual
    length, take no part. Of rows that repeat an id one counts. Other columns are ignored. Returns ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    own = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                      F.col(vector_col).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    own = usable_vectors(own.filter("id is not null and label is not null"), "vector")
    sizes = own.agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_anchor").alias("anchors")).first()
    anchor_blocks = max(1, math.ceil(sizes["anchors"] / block_rows))
    row_blocks = max(LEAST_BLOCKS, math.ceil(sizes["rows"] / block_rows))
    anchors, others = own.filter("is_anchor").drop("is_anchor"), own.drop("is_anchor")

    found = _search(anchors, others, anchor_blocks, row_blocks, "anchor_id long, positive_id long, positive_score long",
                    lambda a, r: _positives(a, r, positives, scale))
    best = cut_lineage(top_k_per_key(found, ["anchor_id"], [F.desc("positive_score"), F.asc("positive_id")], positives))
    lists = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    with_positives = anchors.join(lists, "id")
    found = _search(with_positives, others, anchor_blocks, row_blocks,
                    "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
                    lambda a, r: _negatives(a, r, negatives, scale, least_percent))
    best = top_k_per_key(found, ["anchor_id", "positive_id"], [F.desc("negative_score"), F.asc("negative_id")], negatives)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
