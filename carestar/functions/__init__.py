"""Column -> Column building blocks for cleaning the clinic exports."""

from carestar.functions.parse import (
    APPROVAL,
    MDY,
    MDY_12H,
    MDY_HMS,
    TRIAL_INTEREST,
    YES_NO,
    combine_date_time,
    fits_decimal,
    int_violation,
    is_bit,
    is_number,
    map_boolean,
    month_start,
    number_text,
    parse_date,
    parse_failed,
    parse_timestamp,
    to_bit,
    to_decimal,
    to_int_exact,
    to_number,
    truncate_to_int,
    week_start,
)
from carestar.functions.text import (
    NULL_TOKENS,
    PLACEHOLDER_EMAILS,
    blank_to_null,
    dedupe_headers,
    email_key,
    match_key,
    normalize_header,
    normalize_header_text,
    null_tokens,
    org_key,
    person_key,
    split_list,
    split_name,
    strip,
)

__all__ = [
    "APPROVAL", "MDY", "MDY_12H", "MDY_HMS", "NULL_TOKENS", "PLACEHOLDER_EMAILS", "TRIAL_INTEREST",
    "YES_NO", "blank_to_null", "combine_date_time", "dedupe_headers", "email_key", "fits_decimal",
    "int_violation", "is_bit", "is_number", "map_boolean", "match_key", "month_start",
    "normalize_header", "normalize_header_text", "null_tokens", "number_text", "org_key",
    "parse_date", "parse_failed", "parse_timestamp", "person_key", "split_list", "split_name",
    "strip", "to_bit", "to_decimal", "to_int_exact", "to_number", "truncate_to_int", "week_start",
]
