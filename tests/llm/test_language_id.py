import pytest
from pyspark.sql import functions as F

from reelcast.llm.language_id import document_languages, identify_languages, keep_identified, learn_profiles, ranked_grams

# Short made-up lessons in three languages.
LESSONS = {
    "en": "the cat and the dog went to the house with the children and they were there when the rain came",
    "de": "der hund und die katze gingen mit den kindern nach hause und sie waren da als der regen kam",
    "es": "el perro y el gato fueron a la casa con los niños y ellos estaban alli cuando llego la lluvia",
}


def decoded(gram):
    codes = [int(gram) >> shift & 0x1FFFFF for shift in (42, 21, 0)]
    return "".join(chr(c) if c else "_" for c in codes).lstrip("_")


def test_grams_are_ranked_by_count():
    grams, counts = ranked_grams("Ab, ab! b")
    found = dict(zip(map(decoded, grams), counts.tolist(), strict=True))
    assert found["b"] == 3 + 1 and counts[0] == max(counts)  # b itself, and b at the start of a word
    assert found["ab"] == 4 and found["ab_"] == 2


def test_predicts_lessons_and_odd_rows(documents):
    profiles = learn_profiles(documents([(i, text, lang) for i, (lang, text) in enumerate(LESSONS.items())] + [(9, None, "xx"), (8, "the", None)]))
    assert profiles.languages == sorted(LESSONS)
    rows = [(1, "the children were there"), (2, "die kinder waren da und der hund"), (3, "los niños y la casa"), (4, None),
            (5, ""), (6, "123 !?"), (None, "the house"), (1, "the children were there"), (7, "the rain " * 50_000), (8, "\U0001f600 漢字")]
    docs = documents(rows).withColumnRenamed("source", "score")
    got = {(r.doc_id, r.lang_pred) for r in identify_languages(docs, profiles).collect()}
    assert got == {(1, "en"), (2, "de"), (3, "es"), (4, "und"), (5, "und"), (6, "und"), (None, "en"), (7, "en"), (8, "de")}
    kept = keep_identified(docs, profiles)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 1, 2, 3, 7]  # no profile has a letter of row 8


def test_empty_table(documents):
    profiles = learn_profiles(documents([]))
    assert profiles.languages == []
    assert identify_languages(documents([(1, "text")]), profiles).first().lang_pred == "und"
    assert identify_languages(documents([]), profiles).count() == 0
    assert keep_identified(documents([]), profiles).count() == 0
    with pytest.raises(ValueError, match="no language"):
        keep_identified(documents([(1, "text")]), profiles)


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = document_languages(spark, folder)
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    right = found.join(truth, "doc_id").filter("held_out and lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    assert found.filter("score < 0 or score > 1").count() == 0
