"""Column functions checked against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal, InvalidOperation

from pyspark.sql import functions as F

from carestar.functions import parse as P
from carestar.functions import text as X

ODD_TEXT = [
    None, "", " ", "  a b  ", "\xa0x　", "\t\n y \x1c", "é ", "a​b", "NULL", "N/A",
    "n/a", "none@none.com", " None@None.com ", "Mixed.Case@Mail.ORG\t", "#N/A", "nan", "0",
]


def _one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")


def _values(df, expr):
    return [r[0] for r in df.orderBy("i").select(expr).collect()]


def test_strip_matches_python_strip(spark):
    df = _one_column(spark, ODD_TEXT)
    got = _values(df, X.strip("v"))
    assert got == [None if v is None else v.strip() for v in ODD_TEXT]


def test_null_tokens_whole_cell_and_case_sensitive(spark):
    df = _one_column(spark, ODD_TEXT)
    got = _values(df, X.null_tokens("v"))
    assert got == [None if v is None or v in X.NULL_TOKENS else v for v in ODD_TEXT]
    assert _values(df, X.null_tokens(F.col("v"))) == got


def test_email_and_person_keys(spark):
    df = _one_column(spark, ODD_TEXT)

    def email(v):
        return None if v is None or v in X.NULL_TOKENS else v.strip().lower()

    def person(v, placeholders=()):
        k = email(v)
        if k == "" or k in placeholders:
            return None
        return k

    assert _values(df, X.email_key("v")) == [email(v) for v in ODD_TEXT]
    assert _values(df, X.person_key("v")) == [person(v) for v in ODD_TEXT]
    assert _values(df, X.person_key("v", X.PLACEHOLDER_EMAILS)) == [
        person(v, X.PLACEHOLDER_EMAILS) for v in ODD_TEXT
    ]


def test_org_key_keeps_case(spark):
    df = _one_column(spark, ["  First Church ", "FIRST church", None, "NA"])
    assert _values(df, X.org_key("v")) == ["First Church", "FIRST church", None, None]


def test_split_name_at_first_space(spark):
    names = ["Ann Lee", "Ann", "Ann  Lee", "Mary Van Dyke", None, " lead", "ann lee"]
    df = _one_column(spark, names)
    first, last = X.split_name("v")
    got = [tuple(r) for r in df.orderBy("i").select(first, last).collect()]
    expected = []
    for n in names:
        if n is None:
            expected.append((None, None))
        else:
            parts = n.split(" ", 1)
            expected.append((parts[0], parts[1] if len(parts) > 1 else None))
    assert got == expected


def test_split_list_keeps_order_repeats_and_empty_items(spark):
    cells = ["a, b,,c,", "Acme,acme , ACME", None, "", " solo "]
    df = _one_column(spark, cells)
    got = _values(df, X.split_list("v"))
    expected = [[] if c is None else [item.strip() for item in c.split(",")] for c in cells]
    assert got == expected


def test_normalize_and_dedupe_headers(spark):
    raw = ["  Start Date ", "Duration (h)", "Email", "Email", "Email.1", "Email"]
    df = _one_column(spark, raw)
    assert _values(df, X.normalize_header("v")) == [X.normalize_header_text(h) for h in raw]
    assert X.normalize_header_text("Duration (h)") == "duration_h"
    assert X.dedupe_headers(["a", "a", "a.1", "a"]) == ["a", "a.2", "a.1", "a.3"]
    assert X.dedupe_headers(["q"] * 6) == ["q", "q.1", "q.2", "q.3", "q.4", "q.5"]


NUMBER_CELLS = [
    "0", "41.9", " 7 ", "1e2", "-3.5", "+2", ".5", "5.", "forty", "120/80", "180 lbs", "1,200",
    "NaN", "inf", "", None, "1e400", "99999999999999999999999",
]
_PLAIN = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _python_number(cell):
    if cell is None:
        return None
    s = cell.strip()
    if not _PLAIN.match(s):
        return None
    try:
        value = Decimal(s)
    except InvalidOperation:
        return None
    # decimal(38,18): at most 20 integer digits.
    if abs(value) >= Decimal(10) ** 20:
        return None
    return value.quantize(Decimal(1).scaleb(-18))


def test_to_number_reads_plain_numbers_only(spark):
    df = _one_column(spark, NUMBER_CELLS)
    got = _values(df, P.to_number("v"))
    assert got == [_python_number(c) for c in NUMBER_CELLS]
    flags = _values(df, P.is_number("v"))
    assert flags == [c is not None and bool(_PLAIN.match(c.strip())) for c in NUMBER_CELLS]


def test_whole_numbers_and_truncation(spark):
    cells = ["4", "4.0", " 3 ", "4.5", "high", "99", "-2.7", "2.7", "3000000000", None]
    df = _one_column(spark, cells)
    assert _values(df, P.to_int_exact("v")) == [4, 4, 3, None, None, 99, None, None, None, None]
    assert _values(df, P.int_violation("v")) == [False, False, False, True, False, False, True, True, True, False]
    assert _values(df, P.truncate_to_int("v")) == [4, 4, 3, 4, None, 99, -2, 2, None, None]


def test_to_decimal_rounds_half_up_and_nulls_overflow(spark):
    cells = ["1.005", "2.675", "99999999.995", "12345678.99", "-0.125"]
    df = _one_column(spark, cells)
    got = _values(df, P.to_decimal("v", 10, 2))
    assert got == [Decimal("1.01"), Decimal("2.68"), None, Decimal("12345678.99"), Decimal("-0.13")]


def _python_timestamp(cell, fmt, pattern):
    if cell is None or not re.match(pattern, cell):
        return None
    try:
        value = dt.datetime.strptime(cell, fmt)
    except ValueError:
        return None
    if not (dt.datetime(1753, 1, 1) <= value <= dt.datetime(2262, 4, 11, 23, 59, 59)):
        return None
    return value


def test_parse_timestamp_is_strict(spark):
    cells = [
        "1/5/2024 9:05:00", "12/31/2025 23:59:59", "2/30/2025 10:00:00", "2024-01-05 09:05:00",
        "1/5/2024", "1/5/2024 24:00:00", "1/5/0024 1:00:00", " 1/5/2024 9:05:00", None, "",
    ]
    df = _one_column(spark, cells)
    got = _values(df, P.parse_timestamp("v", P.MDY_HMS))
    pattern = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2}$"
    assert got == [_python_timestamp(c, "%m/%d/%Y %H:%M:%S", pattern) for c in cells]


def test_parse_date_month_first(spark):
    cells = ["1/5/2024", "2/30/2025", "2025-01-06", "last year", "Never", "1/5/0024", "12/1/1999", None]
    df = _one_column(spark, cells)
    got = _values(df, P.parse_date("v", P.MDY))
    pattern = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
    expected = [_python_timestamp(c, "%m/%d/%Y", pattern) for c in cells]
    assert got == [None if e is None else e.date() for e in expected]


def test_combine_date_time_twelve_hour_clock(spark):
    rows = [
        ("01/06/2025", "11:30:00 PM"), ("01/06/2025", "12:00:00 AM"), ("01/06/2025", "12:15:00 PM"),
        ("2025-01-06", "11:30:00 PM"), ("01/06/2025", None), ("01/06/2025", "13:00:00 PM"),
        ("1/6/2025", "01:00:00 AM"),
    ]
    df = spark.createDataFrame([(i, d, t) for i, (d, t) in enumerate(rows)], "i int, d string, t string")
    got = [r[0] for r in df.orderBy("i").select(P.combine_date_time("d", "t")).collect()]
    assert got == [
        dt.datetime(2025, 1, 6, 23, 30), dt.datetime(2025, 1, 6, 0, 0), dt.datetime(2025, 1, 6, 12, 15),
        None, None, None, None,
    ]


def test_boolean_vocabularies(spark):
    cells = ["Yes", "YES", " yes", "no", "maybe", "Not interested", "Approved", "unapproved", None]
    df = _one_column(spark, cells)
    assert _values(df, P.map_boolean("v")) == [True, True, None, False, None, None, None, None, None]
    assert _values(df, P.map_boolean("v", P.TRIAL_INTEREST)) == [None, None, None, None, True, False, None, None, None]
    assert _values(df, P.map_boolean("v", P.APPROVAL)) == [None, None, None, None, None, None, True, False, None]
    assert _values(df, P.map_boolean("v", ("Yes", "No"), case_sensitive=True)) == [
        True, None, None, None, None, None, None, None, None
    ]


def test_to_bit(spark):
    cells = ["1", "0", "Yes", "TRUE", "2", "unsure", "no", "0.0", None]
    df = _one_column(spark, cells)
    assert _values(df, P.to_bit("v")) == [True, False, True, True, True, None, False, False, None]
    assert _values(df, P.is_bit("v")) == [True, True, True, True, True, False, True, True, None]
