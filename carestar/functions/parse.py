"""Column functions that type text cells: numbers, dates, timestamps and flags.

Parsing is strict and time-zone independent: a regular expression pulls out the
fields and ``try_cast`` to a zoneless timestamp builds the value, so impossible dates give null
instead of an error, whatever the session's ANSI or time-zone settings.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from carestar.functions.text import _col, strip

# Plain decimal numbers: optional sign, digits with at most one point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# The range of timestamps the warehouse can store (DATETIME starts 1753, nanosecond
# timestamps end 2262-04-11).
MIN_TIMESTAMP = "1753-01-01 00:00:00"
MAX_TIMESTAMP = "2262-04-11 23:59:59.999999"

# Date and time layouts of the three exports.
MDY_HMS = "M/D/YYYY H:MM:SS"       # activity and survey submission timestamps
MDY = "M/D/YYYY"                   # activity dates, previous doctor visits
MDY_12H = "MM/DD/YYYY hh:mm:ss AM"  # timesheet date + time pairs
MMDDYYYY = "MM/DD/YYYY"            # timesheet dates alone

# Shape of each layout, and its fields in the order of a timestamp.
# \z: unlike $, it doesn't match before a final line break.
_LAYOUTS = {
    MDY_HMS: (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})\z", "$3-$1-$2 $4:$5:$6"),
    MDY: (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z", "$3-$1-$2"),
    MMDDYYYY: (r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$1-$2"),
    MDY_12H: (r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) (0[1-9]|1[0-2]):([0-9]{2}):([0-9]{2}) (AM|PM)\z", "$3-$1-$2 $4:$5:$6"),
}

# Flag vocabularies: (true word, false word), compared after lower-casing.
YES_NO = ("yes", "no")
APPROVAL = ("approved", "unapproved")
TRIAL_INTEREST = ("maybe", "not interested")


def number_text(c: Column | str) -> Column:
    """The stripped cell when it is a plain decimal number, else null."""
    # Most cells are plain numbers as they stand; only the others are worth the costlier strip.
    c = _col(c)
    s = strip(c)
    return F.when(c.rlike(NUMBER_PATTERN), c).when(s.rlike(NUMBER_PATTERN), s)


def to_number(c: Column | str) -> Column:
    """Exact decimal(38,18) of a plain number cell; junk, units, commas and NaN give null."""
    return number_text(c).try_cast("decimal(38,18)")


def is_number(c: Column | str) -> Column:
    """True when the cell reads as a plain number (even one too large to hold)."""
    return number_text(c).isNotNull()


def fits_decimal(value: Column, precision: int, scale: int) -> Column:
    """True when value rounded half up to ``scale`` places fits decimal(precision, scale)."""
    limit = 10 ** (precision - scale)
    return F.abs(F.round(value, scale)) < F.lit(limit)


def to_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Number cell rounded half up into decimal(precision, scale); overflow gives null."""
    return F.round(to_number(c), scale).try_cast(f"decimal({precision},{scale})")


def is_whole(value: Column) -> Column:
    return value == F.floor(value)


def to_int_exact(c: Column | str) -> Column:
    """Integer of a whole number cell ('4', '4.0', ' 3 '); fractions and overflow give null."""
    v = to_number(c)
    return F.when(is_whole(v), v.try_cast("int"))


def int_violation(c: Column | str) -> Column:
    """True when the cell reads as a number that is not whole or exceeds the int range."""
    txt = number_text(c)
    v = txt.try_cast("decimal(38,18)")
    return F.coalesce(
        txt.isNotNull() & (v.isNull() | ~is_whole(v) | v.try_cast("int").isNull()),
        F.lit(False),
    )


def truncate_to_int(c: Column | str) -> Column:
    """Number cell truncated toward zero to an int; junk and overflow give null."""
    v = to_number(c)
    truncated = F.when(v >= 0, F.floor(v)).otherwise(F.ceil(v))
    return truncated.try_cast("int")


def _in_range(ts: Column) -> Column:
    return F.when(
        (ts >= F.lit(MIN_TIMESTAMP).cast("timestamp_ntz"))
        & (ts <= F.lit(MAX_TIMESTAMP).cast("timestamp_ntz")),
        ts,
    )


def parse_timestamp(c: Column | str, layout: str = MDY_HMS) -> Column:
    """Strict text to timestamp_ntz in one of the export layouts; anything else is null.

    Impossible dates (2/30) and dates outside 1753-01-01 .. 2262-04-11 are null.
    """
    c = _col(c)
    # One match checks the shape and one replacement reorders the fields for the cast, which
    # rejects impossible values; one extraction per field would go through the text each time.
    pattern, iso = _LAYOUTS[layout]
    ts = F.when(c.rlike(pattern), F.regexp_replace(c, pattern, iso)).try_cast("timestamp_ntz")
    if layout == MDY_12H:
        noon = F.when(c.endswith("PM"), 12).otherwise(0) - F.when(F.substring(c, 12, 2) == F.lit("12"), 12).otherwise(0)
        ts = ts + F.make_dt_interval(hours=noon)
    return _in_range(ts)


def parse_date(c: Column | str, layout: str = MDY) -> Column:
    """Strict text to date (see parse_timestamp)."""
    return parse_timestamp(c, layout).cast("date")


def parse_failed(raw: Column | str, parsed: Column) -> Column:
    """True when a non-null cell did not parse."""
    return _col(raw).isNotNull() & parsed.isNull()


def combine_date_time(date: Column | str, time: Column | str, layout: str = MDY_12H) -> Column:
    """Join date and time cells with a space and parse strictly; a null part gives null."""
    return parse_timestamp(F.concat(_col(date), F.lit(" "), _col(time)), layout)


def map_boolean(c: Column | str, vocabulary: tuple[str, str] = YES_NO, case_sensitive: bool = False) -> Column:
    """True for the first word, false for the second, else null; no trimming."""
    c = _col(c)
    probe = c if case_sensitive else F.lower(c)
    true_word, false_word = vocabulary
    return F.when(probe == F.lit(true_word), F.lit(True)).when(probe == F.lit(false_word), F.lit(False))


def in_vocabulary(c: Column | str, words: Iterable[str]) -> Column:
    return F.lower(_col(c)).isin(*words)


def to_bit(c: Column | str) -> Column:
    """yes/true or a non-zero number to true, no/false or zero to false, else null."""
    c = _col(c)
    low = F.lower(c)
    v = to_number(c)
    return (
        F.when(low.isin("yes", "true"), F.lit(True))
        .when(low.isin("no", "false"), F.lit(False))
        .when(is_number(c), v.isNull() | (v != 0))
    )


def is_bit(c: Column | str) -> Column:
    """True when to_bit can read the cell."""
    c = _col(c)
    return F.lower(c).isin("yes", "no", "true", "false") | is_number(c)


def month_start(ts: Column) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(ts.cast("date"), "month")


def week_start(ts: Column) -> Column:
    """The Monday on or before a date or timestamp."""
    return F.date_trunc("week", ts).cast("date")


def wall_seconds(ts: Column) -> Column:
    """Seconds of a timestamp_ntz since 1970, whatever the session's time zone."""
    return F.datediff(ts, F.lit("1970-01-01")).cast("long") * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def wall_clock(value: dt.datetime | Column | None) -> Column:
    """A given time as timestamp_ntz, whatever the time zone of machine or session."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    return F.lit(None if value is None else value.isoformat(sep=" ")).cast("timestamp_ntz")
