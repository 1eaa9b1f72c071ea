"""Finding benchmark texts in training documents, even where some words were changed.

Both sides are hashed with spaced seeds: fixed masks that look at five words and
ignore those between them, so that a changed word under a gap does no harm. Equal
hashes only propose an alignment of an item with a document. Around it, the words
themselves are compared.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.llm.documents import ROW_KEY, once, read_documents, with_row_key

#: Which words a seed looks at. Of 13 words in a row with 2 changed, or 20 with 4 changed, at least one
#: seed is always whole.
MASKS = ((0, 1, 2, 4, 5), (0, 2, 3, 4, 5))
SEED_SPAN = 6
#: An overlap counts from so many words on, or the whole item if it is shorter.
OVERLAP_WORDS = 13
SIMILARITY = 0.8
#: Up to so many seeds (some 50 MB) the benchmark is sent to all tasks, else both sides are shuffled.
BROADCAST_SEEDS = 1_000_000


def _word_codes(text: Column) -> Column:
    """Hashes of the lower-cased words of a text, in order."""
    words = F.split(F.btrim(F.lower(text), F.lit(" \t\n\x0b\x0c\r")), r"\s+")
    return F.when(F.length(text) > 0, F.transform(words, lambda w: F.xxhash64(w)))


def short_masks(words: int) -> list[tuple[int, ...]]:
    """Masks over a whole item of so few words, one of which stays whole whatever allowed words are changed.

    The words are dealt to groups, and each mask leaves out as many groups as words
    may be changed. There are as few groups as leave four words to look at.
    """
    changes = max(c for c in range(words) if (words - c) / words >= SIMILARITY)
    groups = next((g for g in range(changes + 1, words) if words - changes * math.ceil(words / g) >= 4), words)
    return [tuple(i for i in range(words) if i % groups not in out) for out in combinations(range(groups), changes)]


def _seeds(texts: DataFrame, item_words: int | None = None) -> DataFrame:
    """All seeds of each text, for long items or those of ``item_words``: its columns but ``codes``, ``place`` and ``seed``."""
    masks, span = (short_masks(item_words), item_words) if item_words else (MASKS, SEED_SPAN)
    first = 100 * (item_words or 0)  # seeds of different masks differ

    def at(i: Column) -> Column:
        return F.array(*(F.xxhash64(F.lit(m), *(F.get("codes", i + o) for o in mask)) for m, mask in enumerate(masks, first)))

    places = F.when(F.size("codes") >= span, F.sequence(F.lit(0), F.size("codes") - span))
    others = [c for c in texts.columns if c != "codes"]
    return (texts.select(*others, F.posexplode(F.transform(places, at)).alias("place", "seeds"))
            .select(*others, "place", F.explode("seeds").alias("seed")))


def find_benchmark_texts(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents that contain a benchmark item or a passage of one.

    A document contains an item if, side by side, 80 % of some 13 consecutive
    words agree (of all words, if the item is shorter). Words are compared in
    lower case, and may be changed but not added or left out within those 13.
    So items of fewer than five words have to agree in all of them.

    Returns one row per document and item: the id column, the item column,
    ``first_word`` (where the item's first word lies in the document, negative if
    cut off) and ``similarity``, the best share of agreeing words. Null and empty
    texts contain nothing; repeated documents and items are reported once.
    """
    docs = with_row_key(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")), "_id", "_text")
    items = once(benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("_text")), "codes",
                 _word_codes(F.col("_text"))).filter("codes is not null")
    items = items.select("item", "codes", F.xxhash64("item", "codes").alias("item_key")).distinct()
    sized = items.select("item_key", "codes", F.size("codes").alias("size"))
    short = sorted(r["size"] for r in sized.filter(F.col("size") < OVERLAP_WORDS).select("size").distinct().collect())
    item_seeds = reduce(DataFrame.unionByName, (_seeds(sized.filter(F.col("size") == n), n) for n in short),
                        _seeds(sized.filter(F.col("size") >= OVERLAP_WORDS))).withColumnRenamed("place", "item_place")
    if item_seeds.count() <= BROADCAST_SEEDS:
        item_seeds = F.broadcast(item_seeds)
    hit = F.struct("item_key", "size", (F.col("place") - F.col("item_place")).alias("shift"))
    coded = once(docs, "codes", _word_codes(F.col("_text"))).select(*ROW_KEY, "codes")
    hits = (reduce(DataFrame.unionByName, (_seeds(coded, n) for n in short), _seeds(coded))
            .join(item_seeds, "seed").groupBy(*ROW_KEY).agg(F.collect_set(hit).alias("hits")))

    # Cut out the words that lie beside each item, so that a text is taken apart once for all its hits.
    def beside(h: Column) -> Column:
        length = F.greatest(h["size"] + F.least(h["shift"], F.lit(0)), F.lit(0))
        return F.struct(h["item_key"].alias("item_key"), h["shift"].alias("shift"),
                        F.slice("codes", F.greatest(h["shift"], F.lit(0)) + 1, length).alias("beside"))

    pairs = once(docs.join(hits, ROW_KEY), "codes", _word_codes(F.col("_text")))
    pairs = pairs.select("_id", F.transform("hits", beside).alias("hits")).select("_id", F.inline("hits")).join(items, "item_key")
    own = F.slice("codes", F.greatest(-F.col("shift"), F.lit(0)) + 1, F.size("beside"))
    pairs = once(pairs, "equal", F.zip_with("beside", own, lambda a, b: F.when(a == b, 1).otherwise(0)))
    width = F.least(F.lit(OVERLAP_WORDS), F.size("codes"))
    windows = F.when(F.size("equal") >= width, F.sequence(F.lit(1), F.size("equal") - width + 1))
    agreeing = F.array_max(F.transform(windows, lambda i: F.aggregate(F.slice("equal", i, width), F.lit(0), lambda s, x: s + x)))
    return (pairs.withColumn("similarity", agreeing / width).filter(F.col("similarity") >= SIMILARITY)
            .groupBy("_id", "item").agg(F.max(F.struct("similarity", (-F.col("shift")).alias("back"))).alias("best"))
            .select(F.col("_id").alias(id_col), F.col("item").alias(item_col), (-F.col("best.back")).alias("first_word"), "best.similarity"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that contain no benchmark text, unchanged."""
    found = find_benchmark_texts(with_row_key(docs, id_col, text_col).withColumn("_key", F.struct(*ROW_KEY)), benchmark, "_key", text_col)
    found = found.select("_key.*").distinct()
    return with_row_key(docs, id_col, text_col).join(found, ROW_KEY, "left_anti").drop(*ROW_KEY)


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``benchmark`` table: item_id, text."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that contain benchmark texts, with the item and how much of it agrees."""
    return find_benchmark_texts(read_documents(spark, data_dir), read_benchmark(spark, data_dir))
