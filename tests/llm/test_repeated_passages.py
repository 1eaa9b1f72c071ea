import random
import re
from collections import Counter

import pytest

from reelcast.llm.repeated_passages import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, size):
    words = [WORD.findall(text or "") for _, text in rows]
    runs = Counter(tuple(w[i:i + size]) for w in words for i in range(len(w) - size + 1))
    out = []
    for (doc_id, _), w in zip(rows, words, strict=True):
        gone = {j for i in range(len(w) - size + 1) if runs[tuple(w[i:i + size])] > 1 for j in range(i, i + size)}
        out.append((doc_id, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return sorted(out, key=repr)


def made_up_rows(seed, n_rows=60, vocabulary=9):
    """Random texts with shared, overlapping and self-repeating passages."""
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(vocabulary)}é"
    shared = [[word() for _ in range(rng.randrange(5, 60))] for _ in range(6)]
    rows = []
    for i in range(n_rows):
        words = []
        for _ in range(rng.randrange(0, 5)):
            passage = rng.choice(shared)
            a = rng.randrange(len(passage))
            words += passage[a:a + rng.randrange(1, 60)] if rng.random() < 0.6 else [word() for _ in range(30)]
        rows.append((i, "".join(w + rng.choice([" ", "\n", "\t ", "  "]) for w in words)))
    return rows


@pytest.mark.parametrize(("seed", "size", "anchor"), [(1, 8, 3), (2, 5, 5), (3, 12, 4), (4, 2, 1)])
def test_equals_brute_force(documents, seed, size, anchor):
    rows = made_up_rows(seed)
    got = remove_repeated_passages(documents(rows), window_words=size, anchor_words=anchor)
    assert sorted(map(tuple, got.collect()), key=repr) == brute_force(rows, size)


def test_odd_rows(documents):
    passage = " ".join(f"p{i}" for i in range(40))
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "short"), (5, passage + " tail"), (None, "head " + passage),
            (6, "same " * 50), (7, "twice " + passage[:90]), (8, "repeated row " * 30), (8, "repeated row " * 30),
            (9, "x" * 300_000), (10, " ".join(f"v{i}" for i in range(60_000)))]
    got = remove_repeated_passages(documents(rows).withColumnRenamed("source", "spans"))
    assert sorted(map(tuple, got.collect()), key=repr) == brute_force(rows, 35)


def test_empty_table(documents):
    assert remove_repeated_passages(documents([])).count() == 0
