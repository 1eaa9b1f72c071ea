import random
import re

import numpy as np
import pytest
import xxhash

from reelcast.llm import near_duplicates
from reelcast.llm.components import connected_components
from reelcast.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups, trie_self_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_fingerprint(text, size=3):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i:i + size]) for i in range(len(words) - size + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_force(prints, max_bits):
    """For each place, the least place reachable over links of few differing bits."""
    found = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if found[j] < found[i] and (a ^ b).bit_count() <= max_bits:
                    found[i], changed = found[j], True
    return found


def close_prints(rng, n, spread):
    """Fingerprints around a few centres, so that many are linked."""
    centres = [rng.getrandbits(64) for _ in range(4)]
    flip = lambda c: c ^ sum(1 << b for b in {rng.randrange(64) for _ in range(rng.randrange(spread))})
    return [flip(rng.choice(centres)) for _ in range(n)]


@pytest.mark.parametrize("pairs_at_once", [7, 500_000])
def test_trie_join_equals_brute_force(monkeypatch, pairs_at_once):
    monkeypatch.setattr(near_duplicates, "PAIRS_AT_ONCE", pairs_at_once)
    rng = random.Random(5)
    for max_bits in (0, 2, 3):
        groups = [sorted(set(close_prints(rng, n, 9))) for n in (1, 40, 2, 60)]
        nodes = np.repeat(np.arange(4), [len(g) for g in groups])
        got = trie_self_join(nodes, np.array(sum(groups, []), dtype=np.uint64), max_bits)
        at = np.cumsum([0, *(len(g) for g in groups)])
        assert got.tolist() == [at[i] + x for i, g in enumerate(groups) for x in brute_force(g, max_bits)]


def test_links_equal_brute_force(spark):
    prints = [p - (1 << 64) if p >> 63 else p for p in set(close_prints(random.Random(6), 150, 8))]
    prints.sort()
    linked = near_duplicates.link_fingerprints(spark.createDataFrame([(p,) for p in prints], "fp long"), 3)
    got = {r.node: r.component for r in linked.collect()}
    least = [prints[i] for i in brute_force([p % (1 << 64) for p in prints], 3)]
    assert [got.get(p, p) for p in prints] == least


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 200)] + [(7, 7)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "x long, y long")).collect()))
    assert got == {i: 10 for i in range(11, 61)} | {i: 100 for i in range(101, 200)}


def rows_with_copies():
    rng = random.Random(8)
    text = lambda n: " ".join(f"word{rng.randrange(500)}" for _ in range(n))
    base = text(400)
    rows = [(i, text(rng.randrange(1, 80))) for i in range(10, 40)]
    rows += [(50, base), (41, base.replace("word1 ", "other ", 1)), (42, base.upper()), (43, "\n" + base)]
    return rows + [(1, None), (2, ""), (3, "  \t"), (None, base), (60, rows[0][1]), (60, rows[0][1]), (61, "a b"),
                   (62, "A  B"), (63, "é È ß İ"), (64, "y" * 200_000), (65, "z " * 100_000)]


def test_groups_equal_brute_force(documents):
    rows = rows_with_copies()
    prints = [plain_fingerprint(t) for _, t in rows]
    linked = brute_force(prints, 3)
    least = {g: min((rows[i][0] for i in range(len(rows)) if linked[i] == g and rows[i][0] is not None), default=None)
             for g in set(linked)}
    want = sorted(((d, f"{p:016x}", least[g]) for (d, _), p, g in zip(rows, prints, linked, strict=True)), key=repr)
    got = near_duplicate_groups(documents(rows).withColumnRenamed("lang", "fp"))
    assert sorted(map(tuple, got.collect()), key=repr) == want


def test_one_row_of_each_group_stays(documents):
    rows = rows_with_copies()
    docs = documents(rows)
    groups = {r.component_id for r in near_duplicate_groups(docs).collect()}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(groups)


def test_rows_without_ids_and_empty_table(documents):
    docs = documents([(None, "one text of five words"), (None, "quite another text, also short"), (None, "one text of five words")])
    assert near_duplicate_groups(docs).where("component_id is null").count() == 3
    assert drop_near_duplicates(docs).count() == 2
    assert near_duplicate_groups(documents([])).count() == 0
