import itertools
import random

from reelcast.llm import benchmark_overlap
from reelcast.llm.benchmark_overlap import MASKS, drop_contaminated, find_benchmark_texts


def test_masks_survive_the_allowed_changes():
    for length, changed in ((13, 2), (20, 4)):
        for places in itertools.combinations(range(length), changed):
            assert any(all(i + o not in places for o in mask) for mask in MASKS for i in range(length - mask[-1]))


def made_up(rng, n):
    return [f"w{rng.randrange(3000)}" for _ in range(n)]


def test_finds_planted_passages_only(spark, documents, monkeypatch):
    rng = random.Random(2)
    items = {i: made_up(rng, n) for i, n in enumerate((40, 25, 13, 8, 4, 30))}
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(90, None), (91, ""), (None, " ".join(made_up(rng, 20)))],
                                      "item_id long, text string")
    changed = list(items[1])
    changed[3] = changed[9] = changed[14] = changed[20] = "other"
    inside = lambda words: " ".join([*made_up(rng, 30), *words, *made_up(rng, 30)])
    rows = [(1, inside(items[0])), (2, inside(changed).upper()), (3, " ".join(items[2])), (4, inside(items[3])), (5, inside(items[0][10:26])),
            (6, inside(items[0][:9])), (7, inside(made_up(rng, 5000))), (8, None), (9, ""), (10, "w1"), (None, inside(items[5])),
            (11, " ".join(items[1][12:])), (12, inside(items[4])), (13, inside(items[0] + items[1])), (13, inside(items[5]))]
    docs = documents(rows).withColumnRenamed("source", "item_id")
    want = {(1, 0), (2, 1), (3, 2), (4, 3), (5, 0), (None, 5), (11, 1), (12, 4), (13, 0), (13, 1), (13, 5)}
    for most in (1_000_000, 0):
        monkeypatch.setattr(benchmark_overlap, "BROADCAST_SEEDS", most)
        found = find_benchmark_texts(docs.drop("item_id"), benchmark).collect()
        assert {(r.doc_id, r.item_id) for r in found} == want
    assert {r.first_word for r in found if r.doc_id in (1, 3, 5, 11)} == {30, 0, 20, -12}
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [6, 7, 8, 9, 10]


def test_short_items_are_found_with_all_allowed_changes(spark, documents):
    rng = random.Random(3)
    items = {n: [f"i{n}w{i}" for i in range(n)] for n in range(1, 13)}
    rows, want = [], set()
    for n, words in items.items():
        for changed in (c for k in range(4) for c in itertools.combinations(range(n), k)):
            rows.append((len(rows), " ".join([*made_up(rng, 3), *("other" if i in changed else w for i, w in enumerate(words)), "end"])))
            if (n - len(changed)) / n >= 0.8:
                want.add((rows[-1][0], n, 3))
    benchmark = spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id long, text string")
    assert {tuple(r)[:3] for r in find_benchmark_texts(documents(rows), benchmark).collect()} == want


def test_empty_tables(spark, documents):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_texts(documents([(1, "some text")]), nothing).count() == 0
    assert drop_contaminated(documents([(1, "some text")]), nothing).count() == 1
    assert find_benchmark_texts(documents([]), nothing).count() == 0
