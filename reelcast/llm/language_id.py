"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams in order. A document is
given the language whose profile orders the document's own most frequent
n-grams most alike: the out-of-place distance adds up, over these n-grams, how
many ranks they lie apart, and the profile's length for one that it lacks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcast.llm.documents import read_documents, split_bucket
from reelcast.llm.labels import in_sample

PROFILE_LENGTH = 400
#: Profiles are learned from a sample of about so many labelled documents, evenly over all of them.
TRAINING_DOCUMENTS = 50_000
#: A guard for the profiles, which every task holds: labels beyond this are no languages.
MOST_LANGUAGES = 2_000
UNKNOWN = "und"
_CODE_BITS = np.uint64(21)  # of a code point


class Profiles(NamedTuple):
    languages: list[str]  # in alphabetical order
    grams: np.ndarray  # all n-grams of the profiles, ascending
    ranks: np.ndarray  # for each n-gram its rank in each language, or PROFILE_LENGTH


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def ranked_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's n-grams of 1 to 3 letters, most frequent first, and their counts.

    Letters are lower-cased. Anything else only separates words, and a word's
    edges count as a character. Equally frequent n-grams are ordered by code point.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = np.where(_is_letter()[codes], codes, 0).astype(np.uint64)
    codes = np.concatenate([[np.uint64(0)], codes, [np.uint64(0)]])
    codes = codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))]
    pairs = codes[:-1] << _CODE_BITS | codes[1:]
    triples = pairs[:-1] << _CODE_BITS | codes[2:]
    triples = triples[codes[1:-1] != 0]
    grams, counts = np.unique(np.concatenate([codes[codes != 0], pairs, triples]), return_counts=True)
    order = np.argsort(-counts, kind="stable")
    return grams[order], counts[order]


def identify(text: str | None, profiles: Profiles) -> tuple[str, float]:
    """The language of a text, and how well it fits: 1 for the profile's own order, 0 for nothing in common."""
    grams = ranked_grams(text)[0][:PROFILE_LENGTH] if text else np.zeros(0, np.uint64)
    if not len(profiles.languages) or not np.any(grams):
        return UNKNOWN, 0.0
    place = np.minimum(np.searchsorted(profiles.grams, grams), len(profiles.grams) - 1)
    known = profiles.grams[place] == grams
    apart = np.abs(profiles.ranks[place[known]] - np.flatnonzero(known)[:, None])
    apart[profiles.ranks[place[known]] == PROFILE_LENGTH] = PROFILE_LENGTH
    distance = apart.sum(axis=0) + PROFILE_LENGTH * np.count_nonzero(~known)
    best = int(np.argmin(distance))
    return profiles.languages[best], float(1 - distance[best] / (PROFILE_LENGTH * len(grams)))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts of each language, added up over a batch."""
    for batch in batches:
        found: dict[str, list] = {}
        for text, lang in zip(batch.column("_text").to_pylist(), batch.column("_lang").to_pylist(), strict=True):
            found.setdefault(lang, []).append(ranked_grams(text))
        for lang, parts in found.items():
            grams, place = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
            counts = np.bincount(place, weights=np.concatenate([n for _, n in parts]))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)),
                                              pa.array(counts.astype(np.int64))], names=["lang", "gram", "n"])


def learn_profiles(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                   training_documents: int = TRAINING_DOCUMENTS) -> Profiles:
    """Learn the profile of every language named in ``lang_col``.

    Rows without a text or language teach nothing. From larger tables a sample
    of about ``training_documents`` rows is used, chosen by a hash of the id.
    """
    labelled = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), F.col(lang_col).alias("_lang")) \
        .filter("_lang is not null")
    labelled = labelled.filter(in_sample("_id", training_documents, labelled.count()))
    counts = (labelled.filter("_text is not null").select("_text", "_lang")
              .mapInArrow(_count_grams, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order) - 1).filter(F.col("rank") < PROFILE_LENGTH)
    top = top.select("lang", "gram", "rank").limit(MOST_LANGUAGES * PROFILE_LENGTH + 1).toPandas()
    languages = sorted(top["lang"].unique())
    if len(top) > MOST_LANGUAGES * PROFILE_LENGTH:
        raise ValueError(f"{lang_col} names more than {MOST_LANGUAGES} languages")
    grams, place = np.unique(top["gram"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
    ranks = np.full((len(grams), len(languages)), PROFILE_LENGTH, dtype=np.int32)
    ranks[place, np.searchsorted(languages, top["lang"].to_numpy(str)) if len(top) else []] = top["rank"].to_numpy(np.int32)
    return Profiles(languages, grams, ranks)


def _identified(batches: Iterator[pa.RecordBatch], profiles: Profiles) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [identify(text, profiles) for text in batch.column("_text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("_id"), pa.array([x[0] for x in found], pa.string()),
                                          pa.array([x[1] for x in found], pa.float64())], names=["_id", "lang_pred", "score"])


def identify_languages(docs: DataFrame, profiles: Profiles, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict every row's language: the id column, ``lang_pred`` and ``score`` (0 to 1).

    A null text or one without letters is ``und`` with score 0, and so is any
    text if the profiles know no language. Languages equally near are taken in
    alphabetical order. Repeated rows and rows without an id are returned alike.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
            .mapInArrow(lambda it: _identified(it, profiles), f"_id {id_type}, lang_pred string, score double")
            .withColumnRenamed("_id", id_col))


def keep_identified(docs: DataFrame, profiles: Profiles, text_col: str = "text") -> DataFrame:
    """The rows whose text is in a language the profiles know, unchanged.

    Null texts, texts without letters and texts that have nothing in common with any profile go.
    Profiles without any language, as a corpus without language labels gives, are an
    error, since every row would go.
    """
    if not profiles.languages and not docs.isEmpty():
        raise ValueError("the profiles know no language; learn them from documents with language labels")

    def known(text: str | None) -> bool:
        language, score = identify(text, profiles)
        return language != UNKNOWN and score > 0

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_col)).to_pylist()
            yield batch.filter(pa.array([known(text) for text in texts], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents from profiles of four fifths of them."""
    docs = read_documents(spark, data_dir)
    held_out = split_bucket(F.col("doc_id"), 5) == 0
    found = identify_languages(docs, learn_profiles(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
