"""Per-feed cleaning and validation, each one narrow projection over the raw export rows.

``clean_<feed>(raw)`` keeps ``record_no`` and ``export_id``, nulls the missing-value
tokens (and, for activity forms, the sentinel cells), adds the typed values the
warehouse stores, and adds ``violations``: an array of (column_name, rule) structs for
every blocking cell of the row. A row blocks its export when the array is non-empty.
Rules: 'unparseable', 'missing', 'overflow', 'too_long', 'not_whole', 'unmapped'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.functions import parse as P
from carestar.functions import text as X
from carestar.sources.feeds import ACTIVITY_COLUMNS, SURVEY_COLUMNS, TIMESHEET_COLUMNS

# Activity cells that mean "nothing recorded", matched against the whole cell.
ACTIVITY_SENTINELS = ("", "Not taken at this event", "0")

TIMESHEET_AMOUNTS = ("duration_decimal", "billable_rate_usd", "billable_amount_usd")
# Vital signs and the (precision, scale) the activity fact stores them with.
VITALS = {
    "systolic_blood_pressure": (5, 2),
    "diastolic_blood_pressure": (5, 2),
    "heart_rate": (5, 2),
    "weight": (6, 2),
}
# Text length limits of the activity fact and the profile dimension.
ACTIVITY_FACT_LIMITS = {"learning_outcome": 255, "program_enrollment": 100}
PROFILE_TEXT_LIMITS = {
    "first_name": 100, "last_name": 100, "race": 100, "gender": 50, "phone_number": 20, "zip_code": 10,
}
RATINGS = ("health_self_assessment", "stress_self_assessment", "mental_self_assessment", "physical_self_assessment")

VIOLATION_TYPE = "array<struct<column_name:string,rule:string>>"


def _violation(cond: Column, column: str, rule: str) -> Column:
    return F.when(cond, F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule")))


def _violations(*items: Column) -> Column:
    if not items:
        return F.array().cast(VIOLATION_TYPE)
    return F.filter(F.array(*items), lambda v: v.isNotNull()).cast(VIOLATION_TYPE)


def first_violation(*pairs: tuple[Column, str, str]) -> Column:
    """One struct for the first rule a cell breaks (a cell breaks at most one rule)."""
    out = None
    for cond, column, rule in pairs:
        value = F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"))
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return out


def _if_unread(cell: str, value: str, violation: Column) -> Column:
    """``violation`` of a cell whose typed value is missing; the others, nearly all, need no second parse."""
    return F.when(F.col(cell).isNotNull() & F.col(value).isNull(), violation)


def null_token_cells(raw: DataFrame, columns) -> list[Column]:
    return [X.null_tokens(c).alias(c) for c in columns]


def sentinel_cells(raw: DataFrame, columns) -> list[Column]:
    return [F.when(~X.is_in(c, ACTIVITY_SENTINELS), F.col(c)).alias(c) for c in columns]


def number_overflow(cell: Column, precision: int, scale: int) -> Column:
    """A number cell whose value, rounded to ``scale`` places, does not fit."""
    v = P.to_number(cell)
    return P.is_number(cell) & (v.isNull() | ~P.fits_decimal(v, precision, scale))


# ----------------------------------------------------------------------------- timesheet

def clean_timesheet(raw: DataFrame) -> DataFrame:
    """Typed time entries with their blocking cells.

    Blocking: a start or end date-time pair that is not 'MM/DD/YYYY hh:mm:ss AM|PM'
    (a null part blocks); an amount that is not a plain number or exceeds decimal(10,2).
    """
    base = raw.select("record_no", "export_id", *null_token_cells(raw, TIMESHEET_COLUMNS))
    start = P.combine_date_time("start_date", "start_time")
    end = P.combine_date_time("end_date", "end_time")

    def pair_violation(date: str, time: str, parsed: Column) -> Column:
        return first_violation(
            (F.col(date).isNull() | F.col(time).isNull(), date, "missing"),
            (parsed.isNull(), date, "unparseable"),
        )

    def amount_violation(c: str) -> Column:
        cell = F.col(c)
        return first_violation(
            (cell.isNotNull() & ~P.is_number(cell), c, "unparseable"),
            (number_overflow(cell, 10, 2), c, "overflow"),
        )

    typed = base.select(
        "*",
        start.alias("start_datetime"),
        end.alias("end_datetime"),
        *[P.to_decimal(c, 10, 2).alias(f"_{c}") for c in TIMESHEET_AMOUNTS],
    )
    return typed.withColumn(
        "violations",
        _violations(
            pair_violation("start_date", "start_time", F.col("start_datetime")),
            pair_violation("end_date", "end_time", F.col("end_datetime")),
            *[_if_unread(c, f"_{c}", amount_violation(c)) for c in TIMESHEET_AMOUNTS],
        ),
    )


def timesheet_fact_columns() -> list[Column]:
    """The clockify_main columns (without id) from a cleaned time entry."""
    return [
        F.col("project"), F.col("description"), F.col("task"), F.col("group"),
        P.map_boolean("billable").alias("billable"),
        P.map_boolean("invoiced").alias("invoiced"),
        *[F.col(f"_{c}").alias(c) for c in TIMESHEET_AMOUNTS],
        P.map_boolean("approval", P.APPROVAL).alias("approval"),
        F.coalesce(F.col("approved_by"), F.lit("Unknown")).alias("approved_by"),
        F.coalesce(F.col("people_engaged"), F.lit("Unknown")).alias("people_engaged"),
        F.col("start_datetime"), F.col("end_datetime"),
    ]


# ----------------------------------------------------------------------------- activity

def clean_activity(raw: DataFrame) -> DataFrame:
    """Typed activity records with their blocking cells.

    Null tokens and the sentinels '', 'Not taken at this event', '0' are null in every
    text column. Blocking: an unparseable non-null timestamp ('M/D/YYYY H:MM:SS') or
    date_of_activity ('M/D/YYYY'); a vital that overflows its decimal; learning_outcome
    over 255 or program_enrollment over 100 characters.
    """
    tokens = raw.select("record_no", "export_id", *null_token_cells(raw, ACTIVITY_COLUMNS))
    base = tokens.select("record_no", "export_id", *sentinel_cells(tokens, ACTIVITY_COLUMNS))
    typed = base.select(
        "*",
        P.parse_timestamp("timestamp", P.MDY_HMS).alias("_timestamp"),
        P.parse_date("date_of_activity", P.MDY).alias("_date_of_activity"),
        *[P.to_decimal(c, p, s).alias(f"_{c}") for c, (p, s) in VITALS.items()],
        P.truncate_to_int("age").alias("_age"),
        X.person_key("e_mail").alias("_email_key"),
        X.blank_to_null(X.strip("organization_affiliation")).alias("_org_name"),
    )
    return typed.withColumn(
        "violations",
        _violations(
            _violation(P.parse_failed("timestamp", F.col("_timestamp")), "timestamp", "unparseable"),
            _violation(P.parse_failed("date_of_activity", F.col("_date_of_activity")), "date_of_activity", "unparseable"),
            *[_if_unread(c, f"_{c}", _violation(number_overflow(F.col(c), p, s), c, "overflow")) for c, (p, s) in VITALS.items()],
            *[_violation(F.length(c) > n, c, "too_long") for c, n in ACTIVITY_FACT_LIMITS.items()],
        ),
    )


def activity_fact_columns(load_time: Column) -> list[Column]:
    """The mim columns (without keys) from a cleaned activity record."""
    return [
        F.col("_timestamp").alias("timestamp"),
        F.col("_date_of_activity").alias("date_of_activity"),
        *[F.col(f"_{c}").alias(c) for c in VITALS],
        F.col("topics_of_interest"), F.col("learning_outcome"),
        P.map_boolean("interested_in_continuing", ("Yes", "No"), case_sensitive=True).alias("interested_in_continuing"),
        F.col("program_enrollment"),
        load_time.cast("timestamp_ntz").alias("created_date"),
    ]


def activity_profile_rows(clean: DataFrame) -> DataFrame:
    """(key, record_no, attributes...) rows that enrich the profile dimension."""
    return clean.select(
        F.col("_email_key").alias("key"), "record_no", "export_id",
        "first_name", "last_name", "phone_number", F.col("_age").alias("age"),
        "gender", "race", "zip_code",
    )


# ----------------------------------------------------------------------------- survey

def clean_survey(raw: DataFrame) -> DataFrame:
    """Typed survey responses with their blocking cells.

    Blocking: timestamp null or not 'M/D/YYYY H:MM:SS'; survey_interest not yes/no after
    lower-casing; a rating that reads as a number but not a whole one (or beyond int);
    medical_needs_met other than yes/no/true/false (any case) or a number.
    """
    base = raw.select("record_no", "export_id", *null_token_cells(raw, SURVEY_COLUMNS))
    first, last = X.split_name("name")
    typed = base.select(
        "*",
        P.parse_timestamp("timestamp", P.MDY_HMS).alias("_timestamp"),
        P.parse_timestamp("date_previous_doctor_visit", P.MDY).alias("_date_previous_doctor_visit"),
        *[P.to_int_exact(c).alias(f"_{c}") for c in RATINGS],
        X.person_key("email_address", X.PLACEHOLDER_EMAILS).alias("_email_key"),
        first.alias("_first_name"),
        last.alias("_last_name"),
    )

    def rating_violation(c: str) -> Column:
        txt = P.number_text(c)
        v = P.to_number(c)
        return first_violation(
            (txt.isNotNull() & v.isNotNull() & ~P.is_whole(v), c, "not_whole"),
            (P.int_violation(c), c, "overflow"),
        )

    return typed.withColumn(
        "violations",
        _violations(
            first_violation(
                (F.col("timestamp").isNull(), "timestamp", "missing"),
                (F.col("_timestamp").isNull(), "timestamp", "unparseable"),
            ),
            first_violation(
                (F.col("survey_interest").isNull(), "survey_interest", "missing"),
                (~P.in_vocabulary("survey_interest", P.YES_NO), "survey_interest", "unmapped"),
            ),
            *[_if_unread(c, f"_{c}", rating_violation(c)) for c in RATINGS],
            _violation(F.col("medical_needs_met").isNotNull() & ~P.is_bit("medical_needs_met"), "medical_needs_met", "unmapped"),
        ),
    )


SURVEY_NARRATIVES = (
    "self_health_assessment_narrative", "stress_self_assessment_narrative",
    "mental_self_assessment_narrative", "physical_self_assessment_narrative",
)


def survey_fact_columns() -> list[Column]:
    """The client_satisfaction columns (without keys) from a cleaned response."""
    return [
        F.col("_timestamp").alias("timestamp"),
        F.col("_date_previous_doctor_visit").alias("date_previous_doctor_visit"),
        F.col("services_provided"),
        F.col("_health_self_assessment").alias("health_self_assessment"),
        F.col("self_health_assessment_narrative"),
        F.col("_stress_self_assessment").alias("stress_self_assessment"),
        F.col("stress_self_assessment_narrative"),
        F.col("_mental_self_assessment").alias("mental_self_assessment"),
        F.col("mental_self_assessment_narrative"),
        F.col("_physical_self_assessment").alias("physical_self_assessment"),
        F.col("physical_self_assessment_narrative"),
        F.col("overall_impression"),
        P.to_bit("medical_needs_met").alias("medical_needs_met"),
        P.map_boolean("provider_expectations").alias("provider_expectations"),
        F.col("medical_needs_met_narrative"),
        P.map_boolean("outreach_support").alias("outreach_support"),
        F.col("outreach_support_narrative"),
        F.col("grooming_program_member"),
        F.col("exercise_program_member"),
        P.map_boolean("clinical_trial_interest", P.TRIAL_INTEREST).alias("clinical_trial_interest"),
        P.map_boolean("survey_interest").alias("survey_interest"),
    ]


def survey_profile_rows(clean: DataFrame) -> DataFrame:
    """(key, record_no, first_name, last_name) rows that create minimal profiles."""
    return clean.select(
        F.col("_email_key").alias("key"), "record_no", "export_id",
        F.col("_first_name").alias("first_name"), F.col("_last_name").alias("last_name"),
    )


CLEANERS = {"timesheet": clean_timesheet, "activity": clean_activity, "survey": clean_survey}


def blocked_exports(clean: DataFrame) -> DataFrame:
    """Per export: records and whether any row blocks it (one small row per export)."""
    return clean.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.max(F.size("violations") > 0).alias("blocked"),
    )
