"""Near-duplicate documents by SimHash fingerprints and a self-join of binary tries.

A fingerprint's bits are a path in a binary trie. The join walks pairs of trie
nodes together, adds up the bits in which their paths differ, and gives a pair up
as soon as it differs in more bits than allowed. To share that walk out over a
cluster, the bits are cut into ``max_bits + 3`` blocks: two fingerprints within
``max_bits`` agree on at least three of them. So each fingerprint enters one trie
for every choice of three blocks, below the node that these blocks spell, and
only tries of fingerprints that share such a node are walked. Copies share one
fingerprint, which enters once however many documents have it, so what meets under
a node are different fingerprints that agree on half of their bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.llm.components import connected_components
from reelcast.llm.documents import ROW_KEY, read_documents, with_row_key
from reelcast.session import cut_lineage

BITS = 64
SHARED_BLOCKS = 3
#: Node pairs that one task holds at a time.
PAIRS_AT_ONCE = 500_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number.

    Each bit is the majority of that bit in the XXH64 hashes (seed 42) of all
    shingles of lower-cased words. Fewer words than a shingle form one shingle;
    without any word the fingerprint is zero.
    """
    words = text.lower().split()  # of bytes: changes only A-Z, and splits at ASCII white space
    if not words:
        return 0
    shingles = ([b" ".join(words)] if len(words) < shingle_words
                else map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False)))
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(s, 42) for s in shingles]), dtype=np.uint8).reshape(-1, 8)
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 255):  # so many ones fit into a byte
        ones += np.add.reduce(np.unpackbits(hashes[at:at + 255], axis=1), axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big", signed=True)


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [fingerprint(bytes(t.as_buffer()) if t.is_valid else b"", shingle_words) for t in batch.column("_text")]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("_id", *ROW_KEY)), pa.array(found, pa.int64())],
            names=["_id", *ROW_KEY, "fp"])


def _roots(parents: np.ndarray) -> np.ndarray:
    while True:
        above = parents[parents]
        if np.array_equal(above, parents):
            return parents
        parents = above


def _unite(parents: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets of a[i] and b[i], each set being named by its least member."""
    while True:
        roots_a, roots_b = parents[a], parents[b]
        apart = roots_a != roots_b
        if not apart.any():
            return parents
        a, b = a[apart], b[apart]
        np.minimum.at(parents, np.maximum(roots_a, roots_b)[apart], np.minimum(roots_a, roots_b)[apart])
        parents = _roots(parents)


def trie_self_join(nodes: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint, the place of the least one linked to it under the same node.

    Rows are distinct and ordered by node, then fingerprint, so that every trie
    node is a range of rows. The walk goes down bit by bit, for all pairs of
    ranges at once, and finishes one half first where there are too many.
    """
    parents = np.arange(len(prints))
    first = np.flatnonzero(np.diff(nodes, prepend=nodes[:1] - 1) != 0) if len(nodes) else np.zeros(0, np.int64)
    last = np.append(first[1:], len(nodes))
    crowd = last - first > 1
    todo = [(BITS, np.stack([first, last, first, last, np.zeros_like(first)])[:, crowd])]
    while todo:
        bit, pairs = todo.pop()
        if bit == 0:
            parents = _unite(parents, pairs[0], pairs[2])
            continue
        if pairs.shape[1] > PAIRS_AT_ONCE:
            half = pairs.shape[1] // 2
            todo += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
            continue
        bit -= 1
        a0, a2, b0, b2, differ = pairs
        a1, b1 = _split(prints, a0, a2, bit), _split(prints, b0, b2, bit)
        same = a0 == b0
        below = np.concatenate([
            np.stack([a0, a1, b0, b1, differ]), np.stack([a1, a2, b1, b2, differ]),
            np.stack([a0, a1, b1, b2, differ + 1]), np.stack([a1, a2, b0, b1, differ + 1])[:, ~same],
        ], axis=1)
        a0, a2, b0, b2, differ = below
        alone = (a0 == b0) & (a2 - a0 == 1)
        below = below[:, (a0 < a2) & (b0 < b2) & (differ <= max_bits) & ~alone]
        if below.shape[1]:
            todo.append((bit, below))
    return parents


def _split(prints: np.ndarray, start: np.ndarray, end: np.ndarray, bit: int) -> np.ndarray:
    """Where the given bit turns to one in each range, by binary search in all ranges together."""
    low, high = start.copy(), end.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        one = (prints[np.minimum(middle, len(prints) - 1)] >> np.uint64(bit)) & np.uint64(1) == 1
        high = np.where(open_ & one, middle, high)
        low = np.where(open_ & ~one, middle + 1, low)
    return low


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links enough to connect what belongs together under each node. Batches come ordered by node."""
    held_nodes, held_prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for batch in (*batches, None):
        if batch is not None:
            nodes = np.concatenate([held_nodes, batch.column("node").to_numpy()])
            prints = np.concatenate([held_prints, batch.column("fp").to_numpy().view(np.uint64)])
            whole = int(np.searchsorted(nodes, nodes[-1])) if len(nodes) else 0  # the last node may go on
            held_nodes, held_prints = nodes[whole:], prints[whole:]
            nodes, prints = nodes[:whole], prints[:whole]
        else:
            nodes, prints = held_nodes, held_prints
        order = np.lexsort((prints, nodes))
        nodes, prints = nodes[order], prints[order]
        if len(nodes):
            new = np.append(True, (nodes[1:] != nodes[:-1]) | (prints[1:] != prints[:-1]))
            nodes, prints = nodes[new], prints[new]
        parents = trie_self_join(nodes, prints, max_bits)
        linked = np.flatnonzero(parents != np.arange(len(parents)))
        yield pa.RecordBatch.from_arrays([pa.array(prints[x].view(np.int64)) for x in (linked, parents[linked])],
                                         names=["a", "b"])


def _block_masks(max_bits: int) -> list[int]:
    """The bits of every choice of blocks on which two close fingerprints can agree."""
    blocks = max_bits + SHARED_BLOCKS
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    signed = lambda mask: mask - (1 << BITS) if mask >> (BITS - 1) else mask
    return [signed(sum(chosen)) for chosen in combinations(parts, SHARED_BLOCKS)]


def link_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """The least fingerprint reachable from each linked one: ``node``, ``component``.

    ``prints`` has one column ``fp`` of distinct fingerprints. Two link if they
    differ in at most ``max_bits`` bits.
    """
    tries = F.explode(F.array(*(F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(mask)))
                                for i, mask in zip(count(), _block_masks(max_bits)))))
    links = (prints.select(tries.alias("node"), "fp").repartition("node").sortWithinPartitions("node")
             .mapInArrow(lambda it: _links(it, max_bits), "a long, b long"))
    return connected_components(links)


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_bits: int) -> DataFrame:
    """Per row: ``_id``, row key, ``fp`` and ``first``, the first (has no id, id, row key) of its component."""
    docs = with_row_key(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")), "_id", "_text")
    schema = f"_id {docs.schema['_id'].dataType.simpleString()}, _row_id long, _row_text long, fp long"
    docs = cut_lineage(docs.mapInArrow(lambda it: _fingerprints(it, shingle_words), schema))
    each = docs.groupBy("fp").agg(F.min(F.struct(F.col("_id").isNull().alias("none"), "_id", *ROW_KEY)).alias("first"))
    each = cut_lineage(each)
    linked = link_fingerprints(each.select("fp"), max_bits)
    each = each.join(linked, each.fp == linked.node, "left").select(
        "fp", F.coalesce("component", "fp").alias("component"), "first")
    component = each.groupBy("component").agg(F.min("first").alias("first"))
    return docs.join(each.drop("first").join(component, "component").drop("component"), "fp")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked, directly or through others.

    Returns one row per input row: the id column, ``fingerprint`` (16 hex
    digits) and ``component_id``, the least id in the row's group. Fingerprints
    link if they differ in at most ``max_bits`` bits.

    Null and empty texts have fingerprint zero and link like any other. Rows
    without an id take part; a group of such rows only has a null component_id.
    Repeated rows are all returned.
    """
    if not 0 <= max_bits <= 16:
        raise ValueError("max_bits must lie between 0 and 16")
    found = _grouped(docs, id_col, text_col, shingle_words, max_bits)
    return found.select(F.col("_id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                        F.col("first._id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep one row of each group of near duplicates, the one with the least id, with all its columns."""
    found = _grouped(docs, id_col, text_col, shingle_words, max_bits)
    first = found.select(*(F.col(f"first.{k}").alias(k) for k in ROW_KEY)).distinct()
    return (with_row_key(docs, id_col, text_col).join(first, ROW_KEY, "left_semi")
            .dropDuplicates(ROW_KEY).drop(*ROW_KEY))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and the groups of near duplicates they form."""
    return near_duplicate_groups(read_documents(spark, data_dir), shingle_words=3, max_bits=3)
