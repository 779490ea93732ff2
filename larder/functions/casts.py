"""Typing of numeric and flag text: anything that does not parse becomes NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.text import trim_ws

#: Characters of integer text: sign and digits.  Within this set, Spark's cast
#: accepts exactly "optional sign, then digits" ("12.0" and "1e2" never pass).
INTEGER_CHARS = "+-0123456789"
#: Characters of decimal text.  Within this set, Spark's cast accepts exactly a
#: decimal number with optional sign, fraction and exponent; Java-only
#: spellings such as "1.5d", "0x1p3" or "inf" fall outside it.
DECIMAL_CHARS = "+-0123456789.eE"
#: Spellings of NaN and Infinity (compared lower-cased); Infinity may carry a sign.
NAN_WORDS = ("nan", "+nan", "-nan")
POSITIVE_INFINITY_WORDS = ("infinity", "+infinity")
NEGATIVE_INFINITY_WORDS = ("-infinity",)

#: Flag words after trimming and lower-casing.
TRUE_WORDS = ("1", "true", "yes")
FALSE_WORDS = ("0", "false", "no")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def only_chars(text: Column, chars: str) -> Column:
    """True when ``text`` is non-empty and uses only ``chars``; a character scan, no regex."""
    return (F.length(text) > 0) & (F.translate(text, chars, "") == "")


def parse_integer(c: Column | str, type_name: str = "int") -> Column:
    """Signed digits as ``int`` (or ``bigint``); out-of-range values give NULL."""
    t = trim_ws(c)
    return F.when(only_chars(t, INTEGER_CHARS), t.try_cast(type_name))


def parse_double(c: Column | str) -> Column:
    """Decimal text, NaN or Infinity as a double; other text ("1,5", "<0.1") is NULL."""
    t = trim_ws(c)
    word = F.lower(t)
    return (
        F.when(only_chars(t, DECIMAL_CHARS), t.try_cast("double"))
        .when(word.isin(*NAN_WORDS), F.lit(float("nan")))
        .when(word.isin(*POSITIVE_INFINITY_WORDS), F.lit(float("inf")))
        .when(word.isin(*NEGATIVE_INFINITY_WORDS), F.lit(float("-inf")))
    )


def parse_flag(c: Column | str) -> Column:
    """Three-valued flag: ``1/true/yes`` true, ``0/false/no`` false, else NULL."""
    t = F.lower(trim_ws(c))
    return F.when(t.isin(*TRUE_WORDS), F.lit(True)).when(t.isin(*FALSE_WORDS), F.lit(False))
