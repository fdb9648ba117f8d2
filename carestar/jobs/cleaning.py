"""Row-level cleaning jobs over the raw feeds: each takes (spark, data_dir).

Each job is one projection (or one aggregate) over a feed with the library's column
functions, so it runs as a single scan in whole-stage generated code.

Jobs that list offending cells unfold an array with ``explode_outer`` and drop the
empty rows above it: for a plain ``explode`` the optimizer infers a non-empty-array
filter and pushes it, with all the parsing it needs, below the repartition that
spreads a single-split scan, so the parsing would run twice and once in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.functions import parse as P
from carestar.functions import sql as S
from carestar.functions import text as X
from carestar.plans import cleaning as C
from carestar.sources.feeds import (
    ACTIVITY,
    ACTIVITY_COLUMNS,
    EXPORT_LOG,
    FEED_COLUMNS,
    FEED_TABLES,
    PRIOR_ORGANIZATIONS,
    PRIOR_PROFILES,
    SURVEY,
    TIMESHEET,
    read_export_log,
    read_feed,
    table_path,
)


def _feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return read_feed(spark, data_dir, feed)


def normalize_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity person and organization keys: emails stripped and lower-cased, names stripped."""
    a = _feed(spark, data_dir, ACTIVITY)
    return a.select("record_no", X.email_key("e_mail").alias("email_key"), X.org_key("organization_affiliation").alias("org_key"))


def blank_key_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity email keys with missing or all-white-space keys as null; rows kept."""
    a = _feed(spark, data_dir, ACTIVITY)
    return a.select("record_no", X.person_key("e_mail").alias("email_key"))


def placeholder_key_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey email keys with the anonymous placeholder treated as no key."""
    s = _feed(spark, data_dir, SURVEY)
    return s.select("record_no", X.person_key("email_address", X.PLACEHOLDER_EMAILS).alias("email_key"))


def split_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey full names split at the first space, untrimmed."""
    s = _feed(spark, data_dir, SURVEY)
    first, last = X.split_name(X.null_tokens("name"))
    return s.select("record_no", first.alias("first_name"), last.alias("last_name"))


def map_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey yes/no and maybe/not-interested answers as booleans, case-insensitively."""
    s = _feed(spark, data_dir, SURVEY)
    return s.select(
        "record_no",
        P.map_boolean("provider_expectations").alias("provider_expectations"),
        P.map_boolean("outreach_support").alias("outreach_support"),
        P.map_boolean("survey_interest").alias("survey_interest"),
        P.map_boolean("clinical_trial_interest", P.TRIAL_INTEREST).alias("clinical_trial_interest"),
    )


def map_boolean_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity continuation answer: exactly 'Yes' true, exactly 'No' false."""
    a = _feed(spark, data_dir, ACTIVITY)
    return a.select(
        "record_no",
        P.map_boolean("interested_in_continuing", ("Yes", "No"), case_sensitive=True).alias("interested_in_continuing"),
    )


def fill_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-entry approver and engagement with missing values as 'Unknown'."""
    t = _feed(spark, data_dir, TIMESHEET)
    return t.select(
        "record_no",
        F.coalesce(X.null_tokens("approved_by"), F.lit("Unknown")).alias("approved_by"),
        F.coalesce(X.null_tokens("people_engaged"), F.lit("Unknown")).alias("people_engaged"),
    )


def split_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-entry tag and organization cells as lists of stripped items."""
    t = _feed(spark, data_dir, TIMESHEET)
    return t.select(
        "record_no",
        X.split_list(X.null_tokens("tags")).alias("tags"),
        X.split_list(X.null_tokens("collaborated_entity")).alias("entities"),
    )


def sentinels_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity records with the 'nothing recorded' sentinel cells as null."""
    a = _feed(spark, data_dir, ACTIVITY)
    return a.select("record_no", "export_id", *C.sentinel_cells(a, ACTIVITY_COLUMNS))


PERSONAL_ACTIVITY_COLUMNS = (
    "first_name", "last_name", "e_mail", "phone_number", "age", "gender", "race", "zip_code",
    "organization_affiliation", "column_17", "birthdate",
)


def strip_personal_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity records without identity and demographic columns (vitals and text kept)."""
    a = _feed(spark, data_dir, ACTIVITY)
    return a.drop(*PERSONAL_ACTIVITY_COLUMNS, "export_id")


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity records that name an organization."""
    a = _feed(spark, data_dir, ACTIVITY)
    return a.where(X.null_tokens("organization_affiliation").isNotNull()).select("record_no", "organization_affiliation")


# Time-entry columns the warehouse never stores.
UNSTORED_TIMESHEET_COLUMNS = ("duration_h", "invoice_id", "email", "user", "type", "client")


def drop_columns_strict(df: DataFrame, columns) -> DataFrame:
    """Drop named columns, failing if any is absent (``DataFrame.drop`` ignores them)."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns to drop are missing: {missing}")
    return df.drop(*columns)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time entries without the six columns the warehouse never stores."""
    return drop_columns_strict(_feed(spark, data_dir, TIMESHEET), UNSTORED_TIMESHEET_COLUMNS)


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly parsed activity timestamp and date, with a violation flag."""
    a = _feed(spark, data_dir, ACTIVITY)
    ts_raw, d_raw = X.null_tokens("timestamp"), X.null_tokens("date_of_activity")
    ts, d = P.parse_timestamp(ts_raw, P.MDY_HMS), P.parse_date(d_raw, P.MDY)
    return a.select(
        "record_no", ts.alias("timestamp"), d.alias("date_of_activity"),
        (P.parse_failed(ts_raw, ts) | P.parse_failed(d_raw, d)).alias("violation"),
    )


def try_parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leniently parsed previous doctor visit: month-first dates, else null."""
    s = _feed(spark, data_dir, SURVEY)
    return s.select("record_no", P.parse_timestamp(X.null_tokens("date_previous_doctor_visit"), P.MDY).alias("date_previous_doctor_visit"))


def combine_date_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-entry start and end timestamps from date and time cells, strictly."""
    t = _feed(spark, data_dir, TIMESHEET)
    start = P.combine_date_time(X.null_tokens("start_date"), X.null_tokens("start_time"))
    end = P.combine_date_time(X.null_tokens("end_date"), X.null_tokens("end_time"))
    return t.select(
        "record_no", start.alias("start_datetime"), end.alias("end_datetime"),
        (start.isNull() | end.isNull()).alias("violation"),
    )


NUMBER_COLUMNS = ("age", "systolic_blood_pressure", "diastolic_blood_pressure", "heart_rate", "weight")


def to_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity age and vitals as exact decimals; junk is null."""
    a = _feed(spark, data_dir, ACTIVITY)
    return a.select("record_no", *[P.to_number(c).alias(c) for c in NUMBER_COLUMNS])


def to_nullable_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey self-ratings as nullable ints, flagging fractional or oversized answers."""
    s = _feed(spark, data_dir, SURVEY)
    return s.select(
        "record_no",
        *[P.to_int_exact(c).alias(c) for c in C.RATINGS],
        F.greatest(*[P.int_violation(c) for c in C.RATINGS]).alias("violation"),
    )


def truncate_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity age in whole years, truncated toward zero, after sentinel nulling."""
    a = _feed(spark, data_dir, ACTIVITY)
    age = F.when(~F.col("age").isin(*C.ACTIVITY_SENTINELS), F.col("age"))
    return a.select("record_no", P.truncate_to_int(age).alias("age"))


def csv_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed text column: cells that are null or a missing-value token."""
    out = None
    for feed in (TIMESHEET, ACTIVITY, SURVEY):
        df = _feed(spark, data_dir, feed)
        text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        counts = df.agg(*[F.count_if(X.null_tokens(c).isNull()).alias(c) for c in text_cols])
        long = counts.unpivot([], text_cols, "column_name", "null_cells").select(
            F.lit(FEED_TABLES[feed]).alias("table_name"), "column_name", F.col("null_cells").cast("long")
        )
        out = long if out is None else out.unionByName(long)
    return out


def column_profile_of(df: DataFrame) -> DataFrame:
    """Row count and, per column in order, its name, Spark SQL type and non-null cells."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"_nn_{i}") for i, c in enumerate(cols)])
    entries = F.array(*[
        F.struct(
            F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
            F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
            F.col(f"_nn_{i}").cast("long").alias("non_null"),
        )
        for i, c in enumerate(cols)
    ])
    return counts.select(F.explode(entries).alias("e"), F.col("_rows").cast("long").alias("rows")).select(
        "e.position", "e.column_name", "e.data_type", "e.non_null", "rows"
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survey feed's column profile."""
    return column_profile_of(_feed(spark, data_dir, SURVEY))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each raw table."""
    names = [FEED_TABLES[TIMESHEET], FEED_TABLES[ACTIVITY], FEED_TABLES[SURVEY], PRIOR_PROFILES, PRIOR_ORGANIZATIONS, EXPORT_LOG]
    out = None
    for n in names:
        one = spark.read.parquet(table_path(data_dir, n)).agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count")
        out = one if out is None else out.unionByName(one)
    return out


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned activity cells that break the warehouse's decimal or length limits."""
    a = _feed(spark, data_dir, ACTIVITY)
    tokens = a.select("record_no", *C.null_token_cells(a, ACTIVITY_COLUMNS))
    clean = tokens.select("record_no", *C.sentinel_cells(tokens, ACTIVITY_COLUMNS))
    problems = [
        C._violation(C.number_overflow(F.col(c), p, s), c, "overflow") for c, (p, s) in C.VITALS.items()
    ] + [
        C._violation(F.length(F.col(c)) > n, c, "too_long")
        for c, n in {**C.ACTIVITY_FACT_LIMITS, **C.PROFILE_TEXT_LIMITS}.items()
    ]
    return clean.select("record_no", F.explode_outer(C._violations(*problems)).alias("v")).where(
        F.col("v").isNotNull()).select(
        "record_no", F.col("v.column_name").alias("column_name"), F.col("v.rule").alias("problem")
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey responses missing a required timestamp or survey-interest answer."""
    s = _feed(spark, data_dir, SURVEY)
    ts = P.parse_timestamp(X.null_tokens("timestamp"), P.MDY_HMS)
    interest = P.map_boolean(X.null_tokens("survey_interest"))
    missing = F.array(
        F.when(ts.isNull(), F.lit("timestamp")),
        F.when(interest.isNull(), F.lit("survey_interest")),
    )
    return s.select("record_no", F.explode_outer(missing).alias("column_name")).where(F.col("column_name").isNotNull())


def load_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every blocking cell of the three feeds, with the rule it breaks."""
    out = None
    for feed in (TIMESHEET, ACTIVITY, SURVEY):
        clean = C.CLEANERS[feed](read_feed(spark, data_dir, feed, spread=True))
        v = clean.select(F.lit(feed).alias("feed"), "export_id", "record_no", F.explode_outer("violations").alias("v")).where(
            F.col("v").isNotNull()).select("feed", "export_id", "record_no", "v.column_name", "v.rule")
        out = v if out is None else out.unionByName(v)
    return out


def rejected_export_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rejected export: how many cells of which column break which rule."""
    files = read_export_log(spark, data_dir).select("export_id", "file_name")
    cells = load_violations(spark, data_dir).groupBy("feed", "export_id", "column_name", "rule").agg(
        F.count("*").alias("cells"))
    return cells.join(files, "export_id", "left").select(
        "feed", "export_id", "file_name", "column_name", "rule", "cells")


# ----------------------------------------------------------------------------- reference SQL
# DuckDB statements of what the jobs above return, over the raw tables by name. They
# restate each rule independently (see carestar.functions.sql) and serve as tests.

def _select(table: str, *exprs: str, where: str = "") -> str:
    sql = f"SELECT {', '.join(exprs)} FROM {table}"
    return f"{sql} WHERE {where}" if where else sql


_A, _S, _T = "activity_records", "survey_responses", "timesheet_entries"

NORMALIZED_KEYS_SQL = _select(
    _A, "record_no", f"{S.email_key(S.q('e_mail'))} AS email_key",
    f"{S.strip(S.null_tokens(S.q('organization_affiliation')))} AS org_key",
)

BLANK_KEYS_AS_NULL_SQL = _select(_A, "record_no", f"{S.person_key(S.q('e_mail'))} AS email_key")

PLACEHOLDER_KEYS_AS_NULL_SQL = _select(
    _S, "record_no", f"{S.person_key(S.q('email_address'), X.PLACEHOLDER_EMAILS)} AS email_key"
)

_NAME = S.null_tokens(S.q("name"))
SPLIT_NAMES_SQL = _select(
    _S, "record_no",
    f"CASE WHEN strpos({_NAME}, ' ') > 0 THEN substr({_NAME}, 1, strpos({_NAME}, ' ') - 1) ELSE {_NAME} END AS first_name",
    f"CASE WHEN strpos({_NAME}, ' ') > 0 THEN substr({_NAME}, strpos({_NAME}, ' ') + 1) END AS last_name",
)

SURVEY_BOOLEANS_SQL = _select(
    _S, "record_no",
    *[f"{S.boolean(S.q(c), 'yes', 'no')} AS {c}" for c in ("provider_expectations", "outreach_support", "survey_interest")],
    f"{S.boolean(S.q('clinical_trial_interest'), 'maybe', 'not interested')} AS clinical_trial_interest",
)

CONTINUATION_BOOLEAN_SQL = _select(
    _A, "record_no", f"{S.boolean(S.q('interested_in_continuing'), 'Yes', 'No', case_sensitive=True)} AS interested_in_continuing"
)

UNKNOWN_FILLED_SQL = _select(
    _T, "record_no",
    *[f"coalesce({S.null_tokens(S.q(c))}, 'Unknown') AS {c}" for c in ("approved_by", "people_engaged")],
)


def _list_sql(column: str) -> str:
    cell = S.null_tokens(S.q(column))
    return f"CASE WHEN {cell} IS NULL THEN []::VARCHAR[] ELSE list_transform(string_split({cell}, ','), lambda x: {S.strip('x')}) END"


SPLIT_LISTS_SQL = _select(_T, "record_no", f"{_list_sql('tags')} AS tags", f"{_list_sql('collaborated_entity')} AS entities")

SENTINELS_AS_NULL_SQL = _select(
    _A, "record_no", "export_id",
    *[f"CASE WHEN {S.q(c)} IN {S.in_list(C.ACTIVITY_SENTINELS)} THEN NULL ELSE {S.q(c)} END AS {S.q(c)}" for c in ACTIVITY_COLUMNS],
)

WITHOUT_PERSONAL_COLUMNS_SQL = _select(
    _A, "* EXCLUDE (" + ", ".join(S.q(c) for c in (*PERSONAL_ACTIVITY_COLUMNS, "export_id")) + ")"
)

RECORDS_WITH_ORGANIZATION_SQL = _select(
    _A, "record_no", "organization_affiliation", where=f"{S.null_tokens(S.q('organization_affiliation'))} IS NOT NULL"
)

STORED_TIMESHEET_COLUMNS_SQL = _select(_T, "* EXCLUDE (" + ", ".join(S.q(c) for c in UNSTORED_TIMESHEET_COLUMNS) + ")")


def _ts(column: str, layout) -> str:
    return S.timestamp(S.null_tokens(S.q(column)), *layout)


ACTIVITY_DATES_SQL = _select(
    _A, "record_no", f"{_ts('timestamp', S.MDY_HMS)} AS {S.q('timestamp')}",
    f"CAST({_ts('date_of_activity', S.MDY)} AS DATE) AS date_of_activity",
    f"({S.null_tokens(S.q('timestamp'))} IS NOT NULL AND {_ts('timestamp', S.MDY_HMS)} IS NULL) "
    f"OR ({S.null_tokens(S.q('date_of_activity'))} IS NOT NULL AND {_ts('date_of_activity', S.MDY)} IS NULL) AS violation",
)

PREVIOUS_VISIT_SQL = _select(_S, "record_no", f"{_ts('date_previous_doctor_visit', S.MDY)} AS date_previous_doctor_visit")


def _pair(date: str, time: str) -> str:
    joined = f"({S.null_tokens(S.q(date))} || ' ' || {S.null_tokens(S.q(time))})"
    return S.timestamp(joined, *S.MDY_12H)


ENTRY_TIMESTAMPS_SQL = _select(
    _T, "record_no", f"{_pair('start_date', 'start_time')} AS start_datetime",
    f"{_pair('end_date', 'end_time')} AS end_datetime",
    f"{_pair('start_date', 'start_time')} IS NULL OR {_pair('end_date', 'end_time')} IS NULL AS violation",
)

ACTIVITY_NUMBERS_SQL = _select(_A, "record_no", *[f"{S.number(S.q(c))} AS {c}" for c in NUMBER_COLUMNS])

RATINGS_SQL = _select(
    _S, "record_no", *[f"{S.int_exact(S.q(c))} AS {c}" for c in C.RATINGS],
    "greatest(" + ", ".join(S.int_violation(S.q(c)) for c in C.RATINGS) + ") AS violation",
)

TRUNCATED_AGE_SQL = _select(
    _A, "record_no",
    f"{S.truncate_int(f'(CASE WHEN age IN {S.in_list(C.ACTIVITY_SENTINELS)} THEN NULL ELSE age END)')} AS age",
)


def _null_token_counts(feed: str) -> str:
    table = FEED_TABLES[feed]
    parts = [
        f"SELECT {S.lit(table)} AS table_name, {S.lit(c)} AS column_name, "
        f"CAST(count(*) FILTER (WHERE {S.null_tokens(S.q(c))} IS NULL) AS BIGINT) AS null_cells FROM {table}"
        for c in FEED_COLUMNS[feed]
    ]
    return " UNION ALL ".join(parts)


NULL_TOKEN_COUNTS_SQL = " UNION ALL ".join(_null_token_counts(f) for f in (TIMESHEET, ACTIVITY, SURVEY))

SURVEY_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, {S.lit(c)} AS column_name, {S.lit(t)} AS data_type, "
    f"CAST(count({S.q(c)}) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS rows FROM {_S}"
    for i, (c, t) in enumerate([("record_no", "bigint"), ("export_id", "bigint")] + [(c, "string") for c in FEED_COLUMNS[SURVEY]])
)

TABLE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT {S.lit(t)} AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}"
    for t in (_T, _A, _S, PRIOR_PROFILES, PRIOR_ORGANIZATIONS, EXPORT_LOG)
)

_RESPONSE_TS = _ts("timestamp", S.MDY_HMS)
MISSING_REQUIRED_SQL = (
    f"SELECT record_no, 'timestamp' AS column_name FROM {_S} WHERE {_RESPONSE_TS} IS NULL "
    f"UNION ALL SELECT record_no, 'survey_interest' AS column_name FROM {_S} "
    f"WHERE {S.boolean(S.null_tokens(S.q('survey_interest')), 'yes', 'no')} IS NULL"
)

def _blocking_cells_sql() -> str:
    c = S.q

    def rows(feed: str, table: str, cells: str, rules: list[tuple[str, str]]) -> str:
        """One SELECT per (column, rule) case expression; null rules drop out."""
        parts = [
            f"SELECT {S.lit(feed)} AS feed, export_id, record_no, {S.lit(col)} AS column_name, rule "
            f"FROM (SELECT export_id, record_no, {expr} AS rule FROM (SELECT record_no, export_id, {cells} FROM {table})) "
            f"WHERE rule IS NOT NULL"
            for col, expr in rules
        ]
        return " UNION ALL ".join(parts)

    def tokens(columns) -> str:
        return ", ".join(f"{S.null_tokens(c(x))} AS {c(x)}" for x in columns)

    def pair(date: str, time: str) -> str:
        parsed = S.timestamp(f"({c(date)} || ' ' || {c(time)})", *S.MDY_12H)
        return (f"CASE WHEN {c(date)} IS NULL OR {c(time)} IS NULL THEN 'missing' "
                f"WHEN {parsed} IS NULL THEN 'unparseable' END")

    def amount(col: str) -> str:
        v = S.number(c(col))
        return (f"CASE WHEN {c(col)} IS NOT NULL AND NOT {S.is_number(c(col))} THEN 'unparseable' "
                f"WHEN {S.is_number(c(col))} AND ({v} IS NULL OR abs(round({v}, 2)) >= 100000000) THEN 'overflow' END")

    timesheet = rows(TIMESHEET, _T, tokens(FEED_COLUMNS[TIMESHEET]), [
        ("start_date", pair("start_date", "start_time")), ("end_date", pair("end_date", "end_time")),
        *[(a, amount(a)) for a in C.TIMESHEET_AMOUNTS],
    ])

    sentinel_cells = ", ".join(
        f"CASE WHEN {S.null_tokens(c(x))} IN {S.in_list(C.ACTIVITY_SENTINELS)} THEN NULL ELSE {S.null_tokens(c(x))} END AS {c(x)}"
        for x in FEED_COLUMNS[ACTIVITY]
    )

    def unparsed(col: str, layout) -> str:
        return f"CASE WHEN {c(col)} IS NOT NULL AND {S.timestamp(c(col), *layout)} IS NULL THEN 'unparseable' END"

    def vital(col: str, precision: int, scale: int) -> str:
        v = S.number(c(col))
        return (f"CASE WHEN {S.is_number(c(col))} AND ({v} IS NULL OR abs(round({v}, {scale})) >= {10 ** (precision - scale)}) "
                f"THEN 'overflow' END")

    activity = rows(ACTIVITY, _A, sentinel_cells, [
        ("timestamp", unparsed("timestamp", S.MDY_HMS)), ("date_of_activity", unparsed("date_of_activity", S.MDY)),
        *[(v, vital(v, p, sc)) for v, (p, sc) in C.VITALS.items()],
        *[(t, f"CASE WHEN length({c(t)}) > {n} THEN 'too_long' END") for t, n in C.ACTIVITY_FACT_LIMITS.items()],
    ])

    def rating(col: str) -> str:
        v = S.number(c(col))
        return (f"CASE WHEN {v} IS NOT NULL AND {v} <> floor({v}) THEN 'not_whole' "
                f"WHEN {S.int_violation(c(col))} THEN 'overflow' END")

    med = c("medical_needs_met")
    survey = rows(SURVEY, _S, tokens(FEED_COLUMNS[SURVEY]), [
        ("timestamp", f"CASE WHEN {c('timestamp')} IS NULL THEN 'missing' "
                      f"WHEN {S.timestamp(c('timestamp'), *S.MDY_HMS)} IS NULL THEN 'unparseable' END"),
        ("survey_interest", f"CASE WHEN {c('survey_interest')} IS NULL THEN 'missing' "
                            f"WHEN lower({c('survey_interest')}) NOT IN ('yes', 'no') THEN 'unmapped' END"),
        *[(r, rating(r)) for r in C.RATINGS],
        ("medical_needs_met", f"CASE WHEN {med} IS NOT NULL AND NOT (lower({med}) IN ('yes', 'no', 'true', 'false') "
                              f"OR {S.is_number(med)}) THEN 'unmapped' END"),
    ])
    return f"{timesheet} UNION ALL {activity} UNION ALL {survey}"


# Every blocking cell of the three feeds, with the rule it breaks.
BLOCKING_CELLS_SQL = _blocking_cells_sql()

REFERENCE_SQL = {
    "load_violations": BLOCKING_CELLS_SQL,
    "normalize_key": NORMALIZED_KEYS_SQL,
    "blank_key_to_null": BLANK_KEYS_AS_NULL_SQL,
    "placeholder_key_to_null": PLACEHOLDER_KEYS_AS_NULL_SQL,
    "split_name": SPLIT_NAMES_SQL,
    "map_boolean": SURVEY_BOOLEANS_SQL,
    "map_boolean_exact": CONTINUATION_BOOLEAN_SQL,
    "fill_unknown": UNKNOWN_FILLED_SQL,
    "split_list": SPLIT_LISTS_SQL,
    "sentinels_to_null": SENTINELS_AS_NULL_SQL,
    "strip_personal_columns": WITHOUT_PERSONAL_COLUMNS_SQL,
    "drop_null_rows": RECORDS_WITH_ORGANIZATION_SQL,
    "project_columns": STORED_TIMESHEET_COLUMNS_SQL,
    "parse_timestamp": ACTIVITY_DATES_SQL,
    "try_parse_timestamp": PREVIOUS_VISIT_SQL,
    "combine_date_time": ENTRY_TIMESTAMPS_SQL,
    "to_number": ACTIVITY_NUMBERS_SQL,
    "to_nullable_int": RATINGS_SQL,
    "truncate_to_int": TRUNCATED_AGE_SQL,
    "csv_null_tokens": NULL_TOKEN_COUNTS_SQL,
    "column_profile": SURVEY_COLUMN_PROFILE_SQL,
    "row_count": TABLE_ROWS_SQL,
    "check_not_null": MISSING_REQUIRED_SQL,
}
