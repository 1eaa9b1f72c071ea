import random

import numpy as np
from pyspark.sql import functions as F

from reelcast.llm.toxicity import (
    AIMED, BARE, DENIED, KINDS, REPORTED, THREATENED, Scorer, ToxicityModel, document_toxicity, learn_weights, score_toxicity, train_toxicity,
)


def kinds(text, insults=("fool ", "dolt")):
    found = Scorer(ToxicityModel(dict.fromkeys(insults, 5.0))).clauses(text)
    return {k: n / 5 for k, n in zip(KINDS, found, strict=True) if n}


def test_clauses_are_told_apart():
    assert kinds("You are a fool.") == {AIMED: 1}
    assert kinds("What a FOOL, you said.") == {BARE: 1}
    assert kinds("you are not a fool") == {DENIED: 1}
    assert kinds('He said: "you fool". Doltish!') == {REPORTED: 1, BARE: 1}
    assert kinds("I will kill you") == {THREATENED: 1}
    assert kinds("kill the process") == {}
    assert kinds("foolish undolted skill") == {}
    assert kinds("no, you fool") == {AIMED: 1}


def test_weights_follow_labels():
    clauses = np.array([[0, 1, 0, 0, 0], [0, 0, 0, 1, 0], [0, 0, 0, 0, 0]] * 50) * 5.0
    scorer = Scorer(ToxicityModel({}, learn_weights(clauses, np.array([1, 0, 0] * 50))))
    insult, denied, nothing = scorer.score(clauses[:3])
    assert insult > 0.9 and denied < 0.1 and nothing < 0.05


def test_learns_beginnings_and_scores_odd_rows(spark, documents):
    rng = random.Random(1)
    text = lambda *more: " ".join(rng.sample([f"{a}{b}{c}a" for a in "bdfg" for b in "aeiou" for c in "klmn"], 20) + list(more))
    # "zork" stands for an insult with changing endings; one toxic text is copied often.
    copy = text("zorkel", "copiedword")
    rows = [(text("zork" + rng.choice(["el", "in", "as"]), *text().split()), 1) for _ in range(60)] + [(copy, 1)] * 30 + [(text(), 0) for _ in range(300)]
    model = train_toxicity(spark.createDataFrame(rows, "text string, label int"))
    assert "zork" in model.insults and all(w.startswith("zork") for w in model.insults)
    odd = [(1, "a zorkon"), (2, None), (3, ""), (4, "fine"), (None, "Zorkel!"), (4, "fine"), (5, "word " * 100_000), (6, "zorkel" * 20_000)]
    got = {(r.doc_id, r.score >= 0.5) for r in score_toxicity(documents(odd).withColumnRenamed("lang", "score"), model).collect()}
    assert got == {(1, True), (2, False), (3, False), (4, False), (None, True), (5, False), (6, True)}
    empty = train_toxicity(spark.createDataFrame([], "text string, label int"))
    assert score_toxicity(documents([(1, "you fool")]), empty).first().score < 0.5
    assert score_toxicity(documents([]), model).count() == 0


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = document_toxicity(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").filter("held_out")
    right, caught = found.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")), F.avg(F.when(F.col("toxic") == 1, F.col("predicted")))).first()
    assert right > 0.97 and caught > 0.9
