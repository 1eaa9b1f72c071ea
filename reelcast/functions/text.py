"""String parsing helpers with the strict rules of the raw inputs.

Spark's ``trim`` removes only spaces and ``cast`` accepts padded numbers, so
the raw files' rules are spelled out here: trimming removes every character
with code point up to U+0020 at both ends, integers are plain decimal digits
with an optional sign, and numbers must be finite decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal integer: optional sign, ASCII digits.
_INTEGER = r"\A[+-]?[0-9]+\z"
# A decimal number: optional sign, digits with an optional fraction and exponent.
_NUMBER = r"\A[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

_INT32_MIN, _INT32_MAX = -(2 ** 31), 2 ** 31 - 1
_DOUBLE_MAX = 1.7976931348623157e308


# Every character with code point up to U+0020.
_CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))


def trim_control(col: Column) -> Column:
    """Remove characters with code point <= U+0020 from both ends (no regex)."""
    return F.btrim(col, F.lit(_CONTROL_AND_SPACE))


def parse_int64(col: Column) -> Column:
    """A decimal integer string as bigint; null when malformed or out of range."""
    return F.when(col.rlike(_INTEGER), col.try_cast("bigint"))


def parse_int32(col: Column) -> Column:
    """A decimal integer string fitting in 32 bits, as bigint; null otherwise."""
    value = parse_int64(col)
    return F.when(value.between(_INT32_MIN, _INT32_MAX), value)


def parse_number(col: Column) -> Column:
    """A finite decimal number string, exponent allowed, as double; null otherwise."""
    value = F.when(col.rlike(_NUMBER), col.try_cast("double"))
    return F.when(value.between(-_DOUBLE_MAX, _DOUBLE_MAX), value)


def fields_of(lines: DataFrame, n: int) -> DataFrame:
    """Split ``value`` on commas into ``f1`` to ``fn``, all null where there are fewer fields."""
    fields = F.split("value", ",", n + 1)
    return lines.select("value", *(F.when(F.size(fields) >= n, F.get(fields, i)).alias(f"f{i + 1}") for i in range(n)))


def unicode_lower(col: Column) -> Column:
    """Lower-case by the Unicode default mapping, one character at a time.

    For whole strings, Java turns a capital sigma at the end of a word into
    another letter than elsewhere, so it is mapped first.
    """
    return F.lower(F.translate(col, "\u03a3", "\u03c3"))


def search_terms(col: Column) -> Column:
    """The search terms of a text, repeats included: runs of letters, combining marks and numbers, lower-cased."""
    return F.regexp_extract_all(unicode_lower(col), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))
