"""Text cleaning: white-space trimming, blanks, defaults, list items and grades."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space stripped by ``trim_ws``: the controls U+0009-U+000D and
#: U+001C-U+001F, every Unicode space separator except the no-break spaces
#: (U+00A0, U+2007, U+202F), and the line and paragraph separators.
WHITESPACE_CHARS = (
    "\t\n\u000b\f\r"
    "\u001c\u001d\u001e\u001f"
    " \u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2008\u2009\u200a"
    "\u2028\u2029\u205f\u3000"
)

#: Label for a missing brand, category or country.
UNKNOWN_LABEL = "Unknown"
#: Label for a missing grade.
UNKNOWN_GRADE = "UNKNOWN"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Strip leading and trailing white space (see ``WHITESPACE_CHARS``).

    ``btrim`` with an explicit character set stays a plain codegen'd string
    scan; no regular expression runs per value.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, or NULL when the value is NULL or empty after trimming."""
    return F.nullif(trim_ws(c), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or empty after trimming; never NULL."""
    return blank_to_null(c).isNull()


def first_non_blank(*cols: Column | str, default: str | None = None) -> Column:
    """First non-blank trimmed value of ``cols``, else ``default`` (may be None)."""
    parts = [blank_to_null(c) for c in cols]
    if default is not None:
        parts.append(F.lit(default))
    return F.coalesce(*parts) if len(parts) > 1 else parts[0]


def first_list_item(c: Column | str, sep: str = ",", default: str = UNKNOWN_LABEL) -> Column:
    """Trimmed text before the first ``sep`` of the trimmed value, else ``default``.

    ``"France , World"`` gives ``France``; ``",Spain"`` and blanks give the default.
    """
    head = F.split_part(trim_ws(c), F.lit(sep), F.lit(1))
    return F.coalesce(blank_to_null(head), F.lit(default))


def normalize_grade(c: Column | str) -> Column:
    """Upper-cased trimmed grade text, ``UNKNOWN`` when blank; no domain check."""
    return F.coalesce(F.upper(blank_to_null(c)), F.lit(UNKNOWN_GRADE))
