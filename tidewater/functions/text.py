"""Tokenizers and text formatting as column expressions (all JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate words in batch word counts: anything outside ASCII [a-z0-9_].
NON_WORD = "[^a-z0-9_]+"
# Java's \s: space, tab, newline, vertical tab, form feed, carriage return.
ASCII_WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"


def word_tokens(line: Column) -> Column:
    """Lower-case, split on runs of non-word characters, drop empty tokens."""
    return F.filter(F.split(F.lower(line), NON_WORD), lambda t: t != "")


def space_tokens(line: Column) -> Column:
    """Lower-case, split at every single space, drop empty tokens."""
    return F.filter(F.split(F.lower(line), " "), lambda t: t != "")


def jvm_whitespace_split(line: Column) -> Column:
    """Split at every single ASCII whitespace character as the JVM's ``String.split`` does.

    Trailing empty pieces are dropped, leading and inner ones kept; an empty
    line gives one empty piece, a line of only separators gives none.
    """
    pieces = F.split(line, ASCII_WHITESPACE)
    last = F.array_max(F.transform(pieces, lambda p, i: F.when(p != "", i).otherwise(F.lit(-1))))
    return F.when(line == "", F.array(F.lit(""))).otherwise(F.slice(pieces, 1, last + 1))


def tuple_text(*parts: Column) -> Column:
    """Render values as a tuple line ``(a,b)``."""
    return F.concat(F.lit("("), F.concat_ws(",", *[p.cast("string") for p in parts]), F.lit(")"))


def plain_decimal(x: Column) -> Column:
    """A double as decimal text without an exponent, always with a fractional part.

    The digits are those of the shortest text that reads back to the same
    double; where Spark prints an exponent, the point moves instead (1.0E7
    becomes 10000000.0, 1.5E-11 becomes 0.000000000015).
    """
    text = x.cast("string")
    sign = F.when(text.startswith("-"), "-").otherwise("")
    power = F.regexp_extract(text, r"E(-?\d+)$", 1).try_cast("int")
    whole, part = F.regexp_extract(text, r"(\d+)\.", 1), F.regexp_replace(F.regexp_extract(text, r"\.(\d+)", 1), "0+$", "")
    digits = F.concat(whole, part)
    large = F.concat(F.rpad(F.substring(digits, F.lit(1), power + 1), power + 1, "0"), F.lit("."), F.when(F.length(digits) > power + 1, F.substring(digits, power + 2, F.length(digits))).otherwise("0"))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.when(power.isNull(), text).otherwise(F.concat(sign, F.when(power < 0, small).otherwise(large)))
