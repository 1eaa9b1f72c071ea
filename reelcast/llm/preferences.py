"""Chat formatting of preference pairs.

A preference pair is two conversations, one chosen over the other, that mostly
begin alike. What they share is rendered once as the prompt. Where they part, two
completions begin, each in pieces that tell what a model should learn: the
assistant's words, but not the marks around them or what others say.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHOSEN, REJECTED = "chosen", "rejected"
ASSISTANT = "assistant"


def _clean(text: Column) -> Column:
    """Text that cannot be taken for a mark of the format."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def _pieces(turn: Column) -> Column:
    """A turn as (text, learned) pieces: its opening mark, then what was said with the closing mark."""
    piece = lambda text, learned: F.struct(text.alias("text"), learned.alias("learned"))
    return F.array(piece(F.concat(F.lit("<|"), _clean(turn["role"]), F.lit("|>\n")), F.lit(False)),
                   piece(F.concat(_clean(turn["text"]), F.lit("<|end|>\n")), F.coalesce(turn["role"] == ASSISTANT, F.lit(False))))


def format_preferences(turns: DataFrame, pair_col: str = "pair_id", side_col: str = "side", turn_col: str = "turn",
                       role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Render preference pairs given as one row per turn, whose side is ``chosen`` or ``rejected``.

    Returns a row per pair: the pair column, ``shared_turns``, ``prompt``, the
    rendered turns that both conversations begin with, and ``chosen`` and
    ``rejected``, arrays of pieces (text, learned). The prompt followed by the
    texts of one side is that whole conversation.

    Turns are ordered by number, those without one first, then by role and text;
    repeated rows are repeated turns. Null texts are empty. If a conversation is
    missing or the other's beginning, its completion is empty. Turns without a
    pair form one pair; other sides and columns are ignored.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    of_side = lambda side: F.transform(F.array_sort(F.collect_list(F.when(F.col(side_col) == side, turn))),
                                       lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    pairs = (turns.filter(F.col(side_col).isin(CHOSEN, REJECTED)).groupBy(F.col(pair_col).alias("_pair"))
             .agg(of_side(CHOSEN).alias("a"), of_side(REJECTED).alias("b")))
    parted = F.array_position(F.zip_with("a", "b", lambda x, y: x.eqNullSafe(y)), False)  # unequal lengths part where one ends
    shared = F.when(parted > 0, parted - 1).otherwise(F.size("a")).cast("int")
    pairs = pairs.withColumn("shared_turns", shared)
    rest = lambda side: F.flatten(F.transform(F.slice(side, F.col("shared_turns") + 1, F.size(side)), _pieces))
    prompt = F.flatten(F.transform(F.slice("a", F.lit(1), F.col("shared_turns")), _pieces))
    return pairs.select(F.col("_pair").alias(pair_col), "shared_turns", F.array_join(F.transform(prompt, lambda p: p["text"]), "").alias("prompt"),
                        rest("a").alias(CHOSEN), rest("b").alias(REJECTED))
