"""Shared pieces of the DuckDB reference SQL used to test the Spark plans.

The SQL states each rule a second, independent way: it is run by DuckDB over
the same record tables and compared with the Spark result in the tests.
"""

from __future__ import annotations

from larder.functions.text import WHITESPACE_CHARS

#: The trimmed white-space set as a DuckDB string expression.
WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE_CHARS) + ")"


def trim(expr: str) -> str:
    return f"trim({expr}, {WS})"


def blank_to_null(expr: str) -> str:
    return f"nullif({trim(expr)}, '')"


def parse_int(expr: str, type_name: str = "INTEGER") -> str:
    t = trim(expr)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS {type_name}) END)"


def parse_double(expr: str) -> str:
    t = trim(expr)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({t} AS DOUBLE) "
        f"WHEN regexp_full_match(lower({t}), '[+-]?nan') THEN 'NaN'::DOUBLE "
        f"WHEN regexp_full_match(lower({t}), '-infinity') THEN '-Infinity'::DOUBLE "
        f"WHEN regexp_full_match(lower({t}), '[+]?infinity') THEN 'Infinity'::DOUBLE END)"
    )


def parse_flag(expr: str) -> str:
    t = f"lower({trim(expr)})"
    return f"(CASE WHEN {t} IN ('1','true','yes') THEN true WHEN {t} IN ('0','false','no') THEN false END)"


_ISO = r"([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?"
_SPACED = r"([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?"
_EPOCH = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def parse_timestamp(expr: str) -> str:
    t = trim(expr)

    def wall(pattern: str) -> str:
        return (
            f"TRY_CAST(regexp_extract({t}, '{pattern}', 1) || ' ' || regexp_extract({t}, '{pattern}', 2)"
            f" || substr(regexp_extract({t}, '{pattern}', 3), 1, 4) AS TIMESTAMP)"
        )

    millis = f"round(TRY_CAST({t} AS DECIMAL(38,18)) * 1000)"
    epoch = (
        f"(CASE WHEN {millis} BETWEEN -62135596800000 AND 253402300799999 "
        f"THEN TIMESTAMP '1970-01-01 00:00:00' + to_milliseconds(CAST({millis} AS BIGINT)) END)"
    )
    return (
        f"coalesce(CASE WHEN regexp_full_match({t}, '{_ISO}') THEN {wall(_ISO)} END, "
        f"CASE WHEN regexp_full_match({t}, '{_EPOCH}') THEN {epoch} END, "
        f"CASE WHEN regexp_full_match({t}, '{_SPACED}') THEN {wall(_SPACED)} END)"
    )


def day_bucket(ts: str) -> str:
    return f"coalesce(CAST({ts} AS DATE), DATE '1970-01-01')"


def month_bucket(ts: str) -> str:
    return f"coalesce(CAST(date_trunc('month', {ts}) AS DATE), DATE '1970-01-01')"
