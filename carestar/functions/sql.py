"""The cleaning rules spelled as DuckDB SQL text, for reference queries used as tests.

Each function returns an SQL expression over a quoted column name and states the same
rule as the column function of the same name, written independently of Spark.
"""

from __future__ import annotations

from collections.abc import Iterable

from carestar.functions.parse import NUMBER_PATTERN
from carestar.functions.text import NULL_TOKENS, WHITESPACE

# The stored timestamp range (see parse.MIN_TIMESTAMP / MAX_TIMESTAMP).
TS_RANGE = "TIMESTAMP '1753-01-01 00:00:00' AND TIMESTAMP '2262-04-11 23:59:59.999999'"


def q(name: str) -> str:
    """A quoted identifier."""
    return '"' + name.replace('"', '""') + '"'


def lit(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def in_list(values: Iterable[str]) -> str:
    return "(" + ", ".join(lit(v) for v in values) + ")"


def ws() -> str:
    """The white-space set as an SQL string of chr() codes (keeps the text printable)."""
    return " || ".join(f"chr({ord(ch)})" for ch in WHITESPACE)


def null_tokens(expr: str) -> str:
    return f"(CASE WHEN {expr} IN {in_list(NULL_TOKENS)} THEN NULL ELSE {expr} END)"


def strip(expr: str) -> str:
    return f"trim({expr}, {ws()})"


def email_key(expr: str) -> str:
    return f"lower({strip(null_tokens(expr))})"


def person_key(expr: str, placeholders: Iterable[str] = ()) -> str:
    k = f"nullif({email_key(expr)}, '')"
    placeholders = tuple(placeholders)
    if placeholders:
        return f"(CASE WHEN {k} IN {in_list(placeholders)} THEN NULL ELSE {k} END)"
    return k


def number(expr: str) -> str:
    """decimal(38,18) of a plain number cell, else NULL."""
    s = strip(expr)
    return f"(CASE WHEN regexp_full_match({s}, {lit(NUMBER_PATTERN.strip('^$'))}) THEN try_cast({s} AS DECIMAL(38,18)) END)"


def is_number(expr: str) -> str:
    return f"coalesce(regexp_full_match({strip(expr)}, {lit(NUMBER_PATTERN.strip('^$'))}), false)"


def truncate_int(expr: str) -> str:
    return f"try_cast(trunc({number(expr)}) AS INTEGER)"


def int_exact(expr: str) -> str:
    v = number(expr)
    return f"(CASE WHEN {v} = floor({v}) THEN try_cast({v} AS INTEGER) END)"


def int_violation(expr: str) -> str:
    v = number(expr)
    return (f"coalesce({is_number(expr)} AND ({v} IS NULL OR {v} <> floor({v}) "
            f"OR try_cast({v} AS INTEGER) IS NULL), false)")


def timestamp(expr: str, pattern: str, fmt: str) -> str:
    """Strict parse: the whole cell matches ``pattern`` and ``fmt`` gives a real date in range."""
    t = f"try_strptime({expr}, {lit(fmt)})"
    return (f"(CASE WHEN regexp_full_match({expr}, {lit(pattern)}) AND {t} BETWEEN {TS_RANGE} "
            f"THEN {t} END)")


MDY_HMS = (r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2}", "%m/%d/%Y %H:%M:%S")
MDY = (r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y")
MDY_12H = (r"[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)", "%m/%d/%Y %I:%M:%S %p")


def boolean(expr: str, true_word: str, false_word: str, case_sensitive: bool = False) -> str:
    probe = expr if case_sensitive else f"lower({expr})"
    return f"(CASE WHEN {probe} = {lit(true_word)} THEN true WHEN {probe} = {lit(false_word)} THEN false END)"
