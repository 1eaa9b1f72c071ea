import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from reelcast.llm.quality import MEASURES, document_quality, learn_quality, measure, score_quality, train_quality
from reelcast.llm.words import text_slices


def test_measures_of_small_texts():
    texts = pa.array(["Aa bb\nbb 12!", None, "", "x#", "é é é é"])
    rows = np.concatenate([measure(part) for part in text_slices(texts, slice_bytes=5)])
    got = [dict(zip(MEASURES, r.round(3).tolist(), strict=True)) for r in rows]
    assert got[0] == {"words": 2.322, "word_length": 2.25, "capitals": 0.111, "symbols": 0.111, "digits": 0.222, "different_words": 0.75,
                      "stuttering": 0.25, "words_per_line": 1.585, "marked_words": 0.25}
    assert set(got[1].values()) == set(got[2].values()) == {0}
    assert got[3]["marked_words"] == 1
    assert got[4]["different_words"] == 0.25 and got[4]["stuttering"] == 0.75


def test_learns_single_measures_and_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.random((4000, len(MEASURES)))
    alone, crossed = (x[:, 2] > 0.4), (x[:, 0] > 0.5) ^ (x[:, 5] > 0.5)
    for truth in (alone, crossed):
        model = train_quality(x[:3000], truth[:3000].astype(float))
        assert np.mean((model.score(x[3000:]) > 0.5) == truth[3000:]) > 0.93
    assert (0, 5) in model.pairs


def test_odd_rows(spark, documents):
    sample = [(f"Good text number {i} with some words.", 1) for i in range(80)] + [(f"BAD!! {i} BAD!! BAD!!", 0) for i in range(40)]
    model = learn_quality(spark.createDataFrame(sample, "text string, label int"))
    rows = [(1, "Some good text with other words."), (2, "BAD!! BAD!! 7"), (3, None), (4, ""), (None, "x"), (2, "BAD!! BAD!! 7"), (5, "long " * 200_000)]
    got = score_quality(documents(rows).withColumnRenamed("lang", "score"), model).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    scores = {r.doc_id: r.score for r in got}
    assert scores[1] > 0.8 > 0.2 > scores[2] and scores[3] == scores[4]
    empty = learn_quality(spark.createDataFrame([], "text string, label int"))
    assert score_quality(documents([(1, "text")]), empty).first().score == 0.5
    assert score_quality(documents([]), model).count() == 0


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = document_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").filter("held_out")
    right, good, bad = found.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.avg(F.when(F.col("quality") == 1, F.col("predicted"))),
                                 F.avg(F.when(F.col("quality") == 0, 1 - F.col("predicted")))).first()
    assert right > 0.95 and good > 0.95 and bad > 0.8
