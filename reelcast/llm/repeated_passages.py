"""Removal of long passages that occur more than once in a corpus.

The corpus is read as a De Bruijn graph over words: every run of
``window_words`` words is an edge, and equal runs are the same edge. Writing an
edge per word would move the corpus several times over, so the graph is built
compacted:

1. Consecutive edges that share their least word k-mer (their *anchor*) form one
   *path*. The anchors depend on the words alone, so copies of a passage are cut
   into the same paths wherever they stand.
2. An anchor that occurs once has only edges that occur once. An anchor whose
   occurrences all lie on one path has no branch: the whole path repeats.
3. Only at anchors where different paths meet (where copies begin, end or
   differ) are single edges counted.
4. Source coordinates of all repeated edges go back to their documents, which
   drop the words that these edges cover.

So a word goes if and only if it lies in a run of ``window_words`` words that also
starts elsewhere in the corpus. Runs are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.llm.documents import ROW_KEY, join_groups, read_documents, with_row_key
from reelcast.llm.words import TextSlice, find_words, fold, hash_windows, hash_words, sliding_min, text_slices
from reelcast.session import cut_lineage

PATHS_SCHEMA = "_row_id long, _row_text long, start int, edges int, anchor long, path long, loops boolean"
EDGES_SCHEMA = "_row_id long, _row_text long, start int, edge long"


def _edges(part: TextSlice, window_words: int, anchor_words: int) -> tuple[np.ndarray, ...]:
    """For every edge of a slice: its first word, its row's first word, its row, anchor and hash."""
    words = find_words(part)
    hashes = hash_words(part, words)
    edges = hash_windows(hashes, window_words)
    anchors = sliding_min(hash_windows(hashes, anchor_words), window_words - anchor_words + 1)
    sizes = np.diff(words.rows)
    in_row = np.arange(len(edges)) + window_words <= np.repeat(words.rows[1:], sizes)[:len(edges)]
    at = np.flatnonzero(in_row)
    row = np.repeat(np.arange(len(sizes)), sizes)[at]
    return at, words.rows[row], row, anchors[at], edges[at]


def _path_starts(at: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Where a path begins among the edges: at another anchor or another row."""
    new = np.ones(len(at), dtype=bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (at[1:] != at[:-1] + 1)
    return np.flatnonzero(new)


def _looping(edges: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which paths pass the same edge twice, as in text that repeats itself at once."""
    loops = np.zeros(len(starts), dtype=bool)
    ordered = np.sort(edges)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if len(twice):
        at = np.flatnonzero(np.isin(edges, twice))
        path = np.searchsorted(starts, at, side="right") - 1
        order = np.lexsort((edges[at], path))
        path, edge = path[order], edges[at][order]
        loops[path[1:][(path[1:] == path[:-1]) & (edge[1:] == edge[:-1])]] = True
    return loops


def _paths_of(batches: Iterator[pa.RecordBatch], window_words: int, anchor_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_id, row_text = (batch.column(k).to_numpy() for k in ROW_KEY)
        for part in text_slices(batch.column("_text")):
            at, first, row, anchors, edges = _edges(part, window_words, anchor_words)
            if not len(at):
                continue
            starts = _path_starts(at, anchors)
            row, sizes = row[starts] + part.first_row, np.diff(starts, append=len(at))
            yield pa.RecordBatch.from_arrays([
                pa.array(row_id[row]), pa.array(row_text[row]),
                pa.array((at - first)[starts].astype(np.int32)), pa.array(sizes.astype(np.int32)),
                pa.array(anchors[starts].view(np.int64)), pa.array(fold(edges, starts).view(np.int64)),
                pa.array(_looping(edges, starts)),
            ], names=["_row_id", "_row_text", "start", "edges", "anchor", "path", "loops"])


class _Spans:
    """The spans (start, edges) of each row of a batch."""

    def __init__(self, column: pa.ListArray) -> None:
        self.bounds = column.offsets.to_numpy()
        self.starts, self.edges = (column.values.field(k).to_numpy() for k in ("start", "edges"))

    def cover(self, row: int, size: int, extra: int) -> np.ndarray:
        """Marks the first ``size`` places that the row's spans cover, each ``extra`` places longer."""
        own = slice(self.bounds[row], self.bounds[row + 1])
        steps = np.zeros(size + 1, dtype=np.int64)
        np.add.at(steps, self.starts[own], 1)
        np.add.at(steps, self.starts[own] + self.edges[own] + extra, -1)
        return np.cumsum(steps)[:size] > 0


def _edges_of(batches: Iterator[pa.RecordBatch], window_words: int, anchor_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_id, row_text = (batch.column(k).to_numpy() for k in ROW_KEY)
        spans = _Spans(batch.column("spans"))
        for part in text_slices(batch.column("_text")):
            at, first, row, _, edges = _edges(part, window_words, anchor_words)
            start, wanted = at - first, np.zeros(len(at), dtype=bool)
            bounds = np.searchsorted(row, np.arange(len(part.offsets)))
            for r, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                wanted[a:b] = spans.cover(part.first_row + r, b - a, 0)
            row = row[wanted] + part.first_row
            yield pa.RecordBatch.from_arrays([
                pa.array(row_id[row]), pa.array(row_text[row]), pa.array(start[wanted].astype(np.int32)),
                pa.array(edges[wanted].view(np.int64)),
            ], names=["_row_id", "_row_text", "start", "edge"])


def _kept(batches: Iterator[pa.RecordBatch], window_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, has_spans = batch.column("_text"), batch.column("spans").is_valid().to_numpy(zero_copy_only=False)
        spans = _Spans(batch.column("spans"))
        kept, n_words, n_removed = [], [], []
        for i in range(batch.num_rows):
            words = bytes(texts[i].as_buffer()).split() if texts[i].is_valid else []
            n_words.append(len(words))
            if has_spans[i]:
                gone = spans.cover(i, len(words), window_words - 1)
                words = [words[j] for j in np.flatnonzero(~gone)]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays([
            batch.column("_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
            pa.array(kept, pa.binary()).cast(pa.string()),
        ], names=["_id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window_words: int = 35, anchor_words: int = 10) -> DataFrame:
    """Drop every word that lies in a run of ``window_words`` words occurring more than once.

    Returns one row per input row: the id column, ``n_words``, ``n_removed``
    and ``kept_text``, the words that stay joined by one space. Runs count as
    repeated wherever else they start, in another document or the same one,
    and are judged on the input. Words are runs of anything but ASCII white
    space, compared unchanged.

    A null or empty text has no words and stays empty. Repeated rows are copies
    of each other, so all lose their runs of ``window_words`` words. Null ids are
    allowed. Other columns of ``docs`` are ignored. ``anchor_words`` only affects
    speed: more make fewer accidental anchors, fewer make longer paths.
    """
    if not 1 <= anchor_words <= window_words or window_words < 2:
        raise ValueError("anchor_words must lie between 1 and window_words, which must be 2 or more")
    id_type = docs.schema[id_col].dataType.simpleString()
    docs = with_row_key(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")), "_id", "_text")
    keyed = docs.select(*ROW_KEY, "_text")
    paths = keyed.mapInArrow(lambda it: _paths_of(it, window_words, anchor_words), PATHS_SCHEMA)
    anchors = (paths.groupBy("anchor")
               .agg(F.count(F.lit(1)).alias("copies"), F.max("loops").alias("loops"),
                    (F.min("path") != F.max("path")).alias("branches"))
               .filter("copies > 1 or loops")
               .select("anchor", (F.col("branches") | F.col("loops")).alias("unclear")))
    repeated = cut_lineage(join_groups(paths, anchors, "anchor").select(*ROW_KEY, "start", "edges", "unclear"))

    unclear = (repeated.filter("unclear").groupBy(*ROW_KEY)
               .agg(F.collect_set(F.struct("start", "edges")).alias("spans")))
    # Not stored: as part of one query with the last join, both read the same shuffle of the texts.
    edges = (docs.join(unclear, ROW_KEY).select("_id", "_text", *ROW_KEY, "spans")
             .mapInArrow(lambda it: _edges_of(it, window_words, anchor_words), EDGES_SCHEMA))
    twice = edges.groupBy("edge").count().filter("count > 1").drop("count")
    single = join_groups(edges, twice, "edge").select(*ROW_KEY, "start", F.lit(1).alias("edges"))

    spans = (repeated.filter("not unclear").select(*ROW_KEY, "start", "edges").unionByName(single)
             .groupBy(*ROW_KEY).agg(F.collect_set(F.struct("start", "edges")).alias("spans")))
    return (docs.join(spans, ROW_KEY, "left").select("_id", "_text", *ROW_KEY, "spans")
            .mapInArrow(lambda it: _kept(it, window_words),
                        f"_id {id_type}, n_words long, n_removed long, kept_text string")
            .withColumnRenamed("_id", id_col))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without passages of 35 words or more that occur elsewhere, as digests of what stays."""
    kept = remove_repeated_passages(read_documents(spark, data_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
