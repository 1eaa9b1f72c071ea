"""Column expressions shared by the operators: all JVM-side, codegen-friendly."""

from reelcast.functions.text import (
    parse_int32, parse_int64, parse_number, trim_control, unicode_lower,
)

__all__ = [
     "parse_int32", "parse_int64",
    "parse_number", "trim_control", "unicode_lower",
]
