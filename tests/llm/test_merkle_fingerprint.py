import hashlib

from pyspark.sql import functions as F

from reelcast.llm.merkle_fingerprint import compare_with_edits, differing_paragraphs, fingerprint, likeness


def brute_force(rows):
    """(id, length, digest of the edited text) for every row."""
    order = sorted({(i, t or "") for i, t in rows}, key=lambda r: (r[0] is not None, r[0] or 0))
    after = dict(zip(order, order[1:] + order[:1], strict=True))
    out = []
    for i, t in rows:
        t = t or ""
        k = len(t) // 4
        out.append((i, len(t), hashlib.sha256((t[:len(t) - k] + after[i, t][1][:k]).encode()).hexdigest()))
    return sorted(out, key=repr)


def test_edited_texts_equal_brute_force(documents):
    rows = [(i * 3, f"Text {i} é\U0001f600. " * (i % 7) + "end") for i in range(50)]
    rows += [(1, None), (2, ""), (None, "no id here"), (4, "row twice, row twice"), (4, "row twice, row twice"), (500, "x" * 100_000)]
    docs = documents(rows, partitions=5).withColumnRenamed("lang", "fingerprint")
    got = compare_with_edits(docs).collect()
    assert sorted(((r.doc_id, r.n_chars, r.edited_sha256) for r in got), key=repr) == brute_force(rows)
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)
    assert compare_with_edits(documents([(1, "alone. really alone")])).first().near_next == 1
    assert compare_with_edits(documents([])).count() == 0


def test_equal_fingerprints_mean_equal_texts(documents):
    texts = ["", " ", "\n", "\n\n", "\n\n\n", "a", "a ", " a", "a.", "a. b", "a.\nb", "a.\n\nb", "a b c d e f g h i", "a  b", "A", "aé", "a\tb"]
    prints = [r[0] for r in documents(list(enumerate(texts))).select(fingerprint(F.col("text"))).collect()]
    assert len(set(prints)) == len(texts)


def test_branches_locate_edits(spark):
    old = "First part, as it was.\nSecond paragraph here.\n\nA new section.\nIts end."
    new = old.replace("A new", "Another")
    trees = spark.createDataFrame([(old, new)], "old string, new string").select(fingerprint(F.col("old")).alias("a"), fingerprint(F.col("new")).alias("b"))
    row = trees.select(differing_paragraphs(F.col("a"), F.col("b")), likeness(F.col("a"), F.col("b")), likeness(F.col("a"), F.col("a"))).first()
    assert row[0] == [2] and 0.5 < row[1] < 1 and row[2] == 1


def test_likeness_is_0_without_common_phrases_and_1_for_equal_texts_only(spark):
    pairs = [("hello there", "quite other words", 0), ("", "\n", 0), ("", "", 1), ("One.\nTwo.", "Two.\nOne.", None), ("One. Two.", "One. Two.", 1)]
    rows = spark.createDataFrame([(i, a, b) for i, (a, b, _) in enumerate(pairs)], "i int, a string, b string")
    found = {r.i: r.x for r in rows.select("i", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("x")).collect()}
    assert all(found[i] == want for i, (_, _, want) in enumerate(pairs) if want is not None) and 0 < found[3] < 1
