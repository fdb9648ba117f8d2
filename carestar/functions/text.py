"""Column functions for text cells: null tokens, stripping, keys, names and lists.

All functions take and return ``Column`` objects and compile to built-in Spark
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The standard missing-value tokens of CSV readers, matched against the whole cell,
# case-sensitively and without trimming.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Placeholder email that survey respondents give to stay anonymous.
PLACEHOLDER_EMAILS = ("none@none.com",)

# Unicode white space plus the file/group/record/unit separators U+001C-U+001F: the
# characters Python's str.strip removes, in code point order.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in(c: Column | str, values: Iterable[str]) -> Column:
    """``c IN (values)`` for text values.

    For a column name the test is stated as one SQL expression, which builds in a
    single call instead of one per value; the plan is the same either way.
    """
    values = tuple(values)
    if isinstance(c, str):
        quoted = "`" + c.replace("`", "``") + "`"
        return F.expr(f"{quoted} IN ({', '.join(_sql_string(v) for v in values)})")
    return c.isin(*values)


def null_tokens(c: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Null where the whole cell is a missing-value token."""
    return F.when(~is_in(c, tokens), _col(c))


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, never inner spaces.

    A character-set trim, not a regular expression: it runs on every key cell.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True for a cell that is empty after stripping (null stays null)."""
    return strip(c) == F.lit("")


def email_key(c: Column | str) -> Column:
    """Person key: null tokens to null, then stripped and lower-cased; blank stays ''."""
    return F.lower(strip(null_tokens(c)))


def org_key(c: Column | str) -> Column:
    """Organization key as stored: null tokens to null, then stripped, case kept."""
    return strip(null_tokens(c))


def match_key(c: Column | str) -> Column:
    """Case-insensitive matching form of an already stripped name."""
    return F.lower(_col(c))


def blank_to_null(c: Column | str) -> Column:
    """Null for a key that is null or empty."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def person_key(c: Column | str, placeholders: Iterable[str] = ()) -> Column:
    """Email key with blank and placeholder emails turned into no key."""
    k = blank_to_null(email_key(c))
    placeholders = tuple(placeholders)
    if placeholders:
        k = F.when(~k.isin(*placeholders), k)
    return k


def content_key(columns: Iterable[str]) -> Column:
    """SHA-256 of several cells together, the same only if every cell is; null differs from empty.

    It stands for long texts where records are compared, so that these needn't move between tasks.
    """
    # As JSON no cell can run into the next.
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))


def split_name(c: Column | str) -> tuple[Column, Column]:
    """(first, last) split at the first space; nothing trimmed; one word gives a null last."""
    parts = F.split(_col(c), " ", 2)
    return F.get(parts, 0), F.get(parts, 1)


def split_list(c: Column | str) -> Column:
    """Comma list to an array of stripped items; order, repeats and empty items kept.

    A null cell gives an empty array, never null.
    """
    c = _col(c)
    return F.when(c.isNull(), F.array().cast("array<string>")).otherwise(
        F.transform(F.split(c, ","), lambda item: strip(item))
    )


def normalize_header(c: Column | str) -> Column:
    """Header text to a column name: stripped, lower-cased, spaces to '_', no parentheses."""
    return F.regexp_replace(F.replace(F.lower(strip(c)), F.lit(" "), F.lit("_")), r"[()]", "")


def normalize_header_text(name: str) -> str:
    """The same rule for a header string already on the driver (header rows only)."""
    return name.strip().lower().replace(" ", "_").replace("(", "").replace(")", "")


def dedupe_headers(names: list[str]) -> list[str]:
    """Give repeated header names '.1', '.2', ... left to right; first keeps its text."""
    seen: dict[str, int] = {}
    taken = set(names)
    out = []
    for name in names:
        if name not in seen:
            seen[name] = 0
            out.append(name)
            continue
        k = seen[name]
        while True:
            k += 1
            candidate = f"{name}.{k}"
            if candidate not in taken:
                break
        seen[name] = k
        taken.add(candidate)
        out.append(candidate)
    return out
