from reelcast.llm.preferences import format_preferences

SCHEMA = "pair_id long, side string, turn long, role string, text string, prompt string"


def rendered(pieces):
    return "".join(p.text for p in pieces)


def found(spark, conversations):
    """Formats made-up conversations given as {pair: (chosen turns, rejected turns)}."""
    rows = [(pair, side, i, role, text, "other column") for pair, sides in conversations.items()
            for side, turns in zip(("chosen", "rejected"), sides, strict=True) for i, (role, text) in enumerate(turns)]
    return {r.pair_id: r for r in format_preferences(spark.createDataFrame(rows[::-1], SCHEMA)).collect()}


def plain(turns):
    return "".join(f"<|{r}|>\n{(t or '').replace('<|', '< |')}<|end|>\n" for r, t in turns)


def test_shares_the_prompt_and_masks_completions(spark):
    ask, good, bad = ("user", "Which way?"), ("assistant", "Left, then right."), ("assistant", "No idea")
    more = ("user", "Thanks")
    pairs = {
        1: ([ask, good, more, good], [ask, good, more, bad]),
        2: ([ask, good, more], [ask, bad, more, good]),
        3: ([ask, good], [ask, good]),
        4: ([ask, good], [ask]),
        5: ([good], []),
        6: ([("user", None), ("system", "<|end|> tricked?")], [("user", None), bad]),
        7: ([("user", f"turn {i}") for i in range(3000)], [ask]),
        None: ([ask], [bad]),
    }
    got = found(spark, pairs)
    assert got.keys() == pairs.keys()
    for pair, (chosen, rejected) in pairs.items():
        same = next((i for i, (a, b) in enumerate(zip(chosen, rejected, strict=False)) if a != b), min(len(chosen), len(rejected)))
        row = got[pair]
        assert row.shared_turns == same and row.prompt == plain(chosen[:same])
        assert row.prompt + rendered(row.chosen) == plain(chosen)
        assert row.prompt + rendered(row.rejected) == plain(rejected)
    assert [(p.text, p.learned) for p in got[2].rejected] == [
        ("<|assistant|>\n", False), ("No idea<|end|>\n", True), ("<|user|>\n", False), ("Thanks<|end|>\n", False),
        ("<|assistant|>\n", False), ("Left, then right.<|end|>\n", True)]


def test_empty_table(spark):
    assert format_preferences(spark.createDataFrame([], SCHEMA)).count() == 0
