"""Document fingerprints that are Merkle trees over sections and paragraphs.

A text is cut into sections at blank lines, into paragraphs at line ends, and into
phrases of up to eight words within a paragraph. Each phrase is hashed, and each
paragraph, section and text is hashed from the hashes of its parts. The
fingerprint writes the tree out: ``root/section:paragraph.phrases,paragraph.phrases/section:...``.

So texts are equal if and only if their roots are. Where roots differ, following
the branches that differ leads to what was edited, and the phrases that two trees
share measure how alike the texts are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcast.llm.documents import ROW_KEY, once, read_documents, with_row_key
from reelcast.session import cut_lineage

#: A phrase ends after punctuation, at the paragraph's end or after eight words. Phrases joined give the paragraph.
PHRASE = r"(?:[^ ]* ){0,7}?[^ ]*(?:(?<=[.,;:!?]) |\z)|(?:[^ ]* ){8}"
#: Hex digits kept of the hashes below the root, which only compare parts of two texts.
PART_DIGITS = 8
#: The hash of the empty phrase that ends a paragraph. Every text has it, so it tells no likeness.
NO_PHRASE = hashlib.sha256(b"").hexdigest()[:PART_DIGITS]


def _hash(text: Column) -> Column:
    return F.sha2(text, 256)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column; null counts as empty."""
    def written(parts: Column, separator: str) -> Column:
        return F.array_join(F.transform(parts, lambda p: p["written"]), separator)

    def over(parts: Column) -> Column:
        """The hash over the hashes of some parts."""
        return _hash(F.array_join(F.transform(parts, lambda p: p["hash"]), ""))

    def node(parts: Column, end: str, separator: str) -> Column:
        return _with(parts, lambda p: _with(over(p), lambda top: F.struct(
            top.alias("hash"), F.concat(F.substring(top, 1, PART_DIGITS), F.lit(end), written(p, separator)).alias("written"))))

    def phrase(words: Column) -> Column:
        return _with(_hash(words), lambda h: F.struct(h.alias("hash"), F.substring(h, 1, PART_DIGITS).alias("written")))

    paragraph = lambda p: node(F.transform(F.regexp_extract_all(p, F.lit(PHRASE), F.lit(0)), phrase), ".", "")
    section = lambda s: node(F.transform(F.split(s, "\n"), paragraph), ":", ",")
    sections = F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n"), section)
    return _with(sections, lambda p: F.concat(over(p), F.lit("/"), written(p, "/")))


def _phrases(tree: Column) -> Column:
    """The different phrase hashes of a fingerprint."""
    leaves = F.array_join(F.regexp_extract_all(tree, F.lit(r"\.([0-9a-f]+)"), F.lit(1)), "")
    return F.array_remove(F.array_distinct(F.regexp_extract_all(leaves, F.lit(f".{{{PART_DIGITS}}}"), F.lit(0))), NO_PHRASE)


def likeness(one: Column, other: Column) -> Column:
    """How much two fingerprints share: 1 for equal texts alone, and 0 for texts without a common phrase.

    Between them it is the share of common phrases among all of both, the roots included, which differ.
    """
    shared = _with(F.struct(_phrases(one).alias("a"), _phrases(other).alias("b")), lambda t: 2 * F.size(
        F.array_intersect(t["a"], t["b"])) / (F.size(t["a"]) + F.size(t["b"]) + 2))
    return F.when(F.substring(one, 1, 64) == F.substring(other, 1, 64), 1.0).otherwise(shared)


def differing_paragraphs(one: Column, other: Column) -> Column:
    """The numbers, from 0 across all sections, of paragraphs of the first text that the second lacks."""
    paragraphs = lambda tree: F.regexp_extract_all(tree, F.lit(rf"([0-9a-f]{{{PART_DIGITS}}})\."), F.lit(1))
    return _with(F.struct(paragraphs(one).alias("a"), paragraphs(other).alias("b")), lambda t: F.filter(
        F.transform(t["a"], lambda p, i: F.when(~F.array_contains(t["b"], p), i)), lambda i: i.isNotNull()))


def next_rows(docs: DataFrame) -> DataFrame:
    """For each different row, its ``_id`` and row key and the key (``next_id``, ``next_text``) of the next by ``_id``.

    The last is followed by the first.

    Only ids and hashes are sorted, over all partitions. Within each, a window
    finds the next row, and a table with one row per partition leads from one to
    the next. Ties are ordered by hash, and rows without an id come first.
    """
    order = ["_id", *ROW_KEY]
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = cut_lineage(docs.select(*order).distinct().repartitionByRange(partitions, *order)
                       .withColumn("part", F.spark_partition_id()))
    key = F.struct(*ROW_KEY)
    firsts = rows.groupBy("part").agg(F.min(F.struct(*order)).alias("first"))
    follow = Window.orderBy("part")  # one row per partition
    firsts = firsts.select("part", F.coalesce(F.lead("first").over(follow), F.first("first").over(follow)).alias("after"))
    within = rows.withColumn("next", F.lead(key).over(Window.partitionBy("part").orderBy(*order)))
    after = F.coalesce("next", F.struct(*(F.col(f"after.{k}").alias(k) for k in ROW_KEY)))
    return within.join(firsts, "part").select(*order, after.alias("next")).select(
        *order, F.col(f"next.{ROW_KEY[0]}").alias("next_id"), F.col(f"next.{ROW_KEY[1]}").alias("next_text"))


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``fingerprint`` of every row; null texts count as empty."""
    return docs.select(F.col(id_col), fingerprint(F.col(text_col)).alias("fingerprint"))


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each text and an edited form of it, and measure how alike the fingerprints are.

    In the edited text, the last quarter of the characters is replaced by as many
    from the start of the next document by id, or by all of it. ``near_edited``
    compares the fingerprint with the edited text's, ``near_next`` with the next
    document's. Null texts count as empty. Rows that repeat id and text count as
    one document, and every row is returned.
    """
    docs = with_row_key(docs.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("_text")), "_id", "_text")
    # Both joins take the same columns of the texts, and so read one shuffle of them.
    texts = docs.select(*ROW_KEY, "_text")
    own = ["own_id", "own_text"]
    pairs = next_rows(docs).withColumnsRenamed(dict(zip(ROW_KEY, own, strict=True))).withColumnsRenamed(
        {"next_id": ROW_KEY[0], "next_text": ROW_KEY[1]})
    following = pairs.join(texts, ROW_KEY).select("_id", *own, F.col("_text").alias("following")).dropDuplicates(own)
    following = following.withColumnsRenamed(dict(zip(own, ROW_KEY, strict=True)))
    both = texts.join(following, ROW_KEY)
    n = F.length("_text")
    moved = F.floor(n / 4).cast("int")
    both = once(both, "edited", F.concat(F.substring("_text", F.lit(1), n - moved), F.substring("following", F.lit(1), moved)))
    both = once(both, "trees", F.struct(*(fingerprint(F.col(c)).alias(c) for c in ("_text", "edited", "following"))))
    own = F.col("trees._text")
    return both.select(F.col("_id").alias(id_col), n.cast("long").alias("n_chars"), _hash(F.col("edited")).alias("edited_sha256"),
                       own.alias("fingerprint"), F.col("trees.edited").alias("edited_fingerprint"),
                       likeness(own, F.col("trees.edited")).alias("near_edited"), likeness(own, F.col("trees.following")).alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how they react to an edit and to another text."""
    return compare_with_edits(read_documents(spark, data_dir))
