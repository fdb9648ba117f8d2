"""Analysis jobs over the feeds and the loaded warehouse: each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.functions import parse as P
from carestar.functions import sql as S
from carestar.functions import text as X
from carestar.jobs.common import loaded_warehouse
from carestar.operators.graph import connected_components
from carestar.plans import analysis as A
from carestar.plans.cleaning import ACTIVITY_SENTINELS, activity_profile_rows, clean_activity, clean_survey
from carestar.session import stager
from carestar.sources.feeds import (
    ACTIVITY,
    FEED_COLUMNS,
    FEED_TABLES,
    SURVEY,
    TIMESHEET,
    read_export_log,
    read_feed,
    read_prior_profiles,
)


def duplicate_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed records that repeat an earlier record of the same feed."""
    out = None
    for feed in (TIMESHEET, ACTIVITY, SURVEY):
        d = A.duplicate_records(read_feed(spark, data_dir, feed), feed)
        out = d if out is None else out.unionByName(d)
    return out


def _event_dates(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    df = read_feed(spark, data_dir, feed)
    if feed == TIMESHEET:
        date = P.parse_date(X.null_tokens("start_date"), P.MMDDYYYY)
    elif feed == ACTIVITY:
        date = P.parse_date(X.null_tokens("date_of_activity"), P.MDY)
    else:
        date = P.parse_timestamp(X.null_tokens("timestamp"), P.MDY_HMS).cast("date")
    return df.select("record_no", "export_id", date.alias("event_date"))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that came in an export whose window starts after the record's date."""
    log = read_export_log(spark, data_dir)
    out = None
    for feed in (TIMESHEET, ACTIVITY, SURVEY):
        d = A.late_records(_event_dates(spark, data_dir, feed), log, feed)
        out = d if out is None else out.unionByName(d)
    return out


def phone_key(c) -> F.Column:
    """The digits of a phone cell, kept only when there are exactly ten."""
    digits = F.regexp_replace(c, r"[^0-9]", "")
    return F.when(F.length(digits) == 10, digits)


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Email keys grouped by phone numbers they share, directly or through others."""
    a = read_feed(spark, data_dir, ACTIVITY)
    rows = a.select(
        X.person_key("e_mail", X.PLACEHOLDER_EMAILS).alias("node"), phone_key(X.null_tokens("phone_number")).alias("hub"),
    ).where(F.col("node").isNotNull())
    edges = rows.where(F.col("hub").isNotNull())
    comps = connected_components(rows.select("node"), edges, stager(spark, "clusters"))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("email_key"), F.col("component").alias("cluster_id"), "cluster_size")


def _mdy_optional_time(c) -> F.Column:
    return F.coalesce(P.parse_timestamp(c, P.MDY_HMS), P.parse_timestamp(c, P.MDY)).cast("date")


def participant_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """(key, month) per survey response and activity form with a person key and a date."""
    s = read_feed(spark, data_dir, SURVEY).select(
        X.person_key("email_address", X.PLACEHOLDER_EMAILS).alias("key"),
        _mdy_optional_time(X.null_tokens("timestamp")).alias("d"))
    a = read_feed(spark, data_dir, ACTIVITY).select(
        X.person_key("e_mail", X.PLACEHOLDER_EMAILS).alias("key"),
        _mdy_optional_time(X.null_tokens("date_of_activity")).alias("d"))
    both = s.unionByName(a).where(F.col("key").isNotNull() & F.col("d").isNotNull())
    return both.select("key", P.month_start(F.col("d")).alias("month"))


def approx_distinct_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct people per month over survey and activity feeds (HyperLogLog++)."""
    return participant_months(spark, data_dir).groupBy("month").agg(
        F.approx_count_distinct("key", 0.01).cast("double").alias("participants"))


def approx_vitals_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of systolic pressure per activity month."""
    a = read_feed(spark, data_dir, ACTIVITY)
    sbp = F.when(~F.col("systolic_blood_pressure").isin(*ACTIVITY_SENTINELS), X.null_tokens("systolic_blood_pressure"))
    rows = a.select(
        P.month_start(P.parse_date(X.null_tokens("date_of_activity"), P.MDY)).alias("month"),
        P.to_number(sbp).cast("double").alias("v"),
    ).where(F.col("month").isNotNull() & F.col("v").isNotNull())
    q = F.percentile_approx("v", [0.5, 0.9], 10000)
    return rows.groupBy("month").agg(F.count(F.lit(1)).alias("readings"), q.alias("q")).select(
        "month", "readings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def participant_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person, an ordered timeline of survey responses and activities."""
    wh = loaded_warehouse(spark, data_dir)
    return A.participant_history(wh.table("client_satisfaction"), wh.table("mim"))


def vitals_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per participant, systolic change between first and last measured activity."""
    wh = loaded_warehouse(spark, data_dir)
    return A.vitals_change(wh.table("mim"))


def organization_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per organization: program activities and participants, staff entries and hours."""
    wh = loaded_warehouse(spark, data_dir)
    return A.organization_engagement(
        wh.table("organizations"), wh.table("mim"), wh.table("clockify_main"), wh.table("clockify_entities"))


def billing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly hours, billable hours and amounts, invoiced entries per project."""
    wh = loaded_warehouse(spark, data_dir, (TIMESHEET,))
    return A.billing_summary(wh.table("clockify_main"))


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries per unordered pair of different tags used together."""
    return A.tag_cooccurrence(read_feed(spark, data_dir, TIMESHEET))


def continuation_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per participant: activities, newest continuation answer and the modelled score."""
    from carestar.plans.propensity import continuation_propensity as score

    wh = loaded_warehouse(spark, data_dir, feeds=(ACTIVITY,))
    return score(wh.table("mim"), wh.table("profiles"))


def staff_hours_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours per staff member and month from the raw timesheet feed."""
    return A.staff_hours_by_month(read_feed(spark, data_dir, TIMESHEET))


def ratings_before_after_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each participant's self-ratings before and after they joined the activity program."""
    wh = loaded_warehouse(spark, data_dir, (ACTIVITY, SURVEY))
    return A.ratings_before_after_activity(wh.table("client_satisfaction"), wh.table("mim"))


def overlapping_time_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches in which a staff member logged several time entries at once."""
    return A.overlapping_entries(read_feed(spark, data_dir, TIMESHEET), stager(spark, "overlaps"))


def profile_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every earlier state of a person's profile, with the exports that changed it."""
    wh = loaded_warehouse(spark, data_dir, (ACTIVITY,))
    forms = activity_profile_rows(clean_activity(read_feed(spark, data_dir, ACTIVITY))).join(
        wh.loaded_exports(ACTIVITY), "export_id", "left_semi")
    return A.profile_versions(read_prior_profiles(spark, data_dir), forms, wh.table("profiles"))


def narrative_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How common each theme of the survey's free-text explanations is, per question and month."""
    from carestar.plans.themes import narrative_themes as themes

    return themes(clean_survey(read_feed(spark, data_dir, SURVEY)), stager(spark, "themes"))


# ----------------------------------------------------------------------------- reference SQL
# DuckDB statements of what some jobs above return, over the raw tables by name; tests.

def _cell_list(column: str) -> str:
    cell = S.null_tokens(S.q(column))
    return f"CASE WHEN {cell} IS NULL THEN []::VARCHAR[] ELSE list_transform(string_split({cell}, ','), lambda x: {S.strip('x')}) END"


_ENTRY_TAGS = (
    f"SELECT DISTINCT record_no, tag FROM (SELECT record_no, unnest({_cell_list('tags')}) AS tag "
    f"FROM timesheet_entries) WHERE tag <> ''"
)
TAG_PAIRS_SQL = (
    f"WITH d AS ({_ENTRY_TAGS}) SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS entries "
    f"FROM d a JOIN d b ON a.record_no = b.record_no AND a.tag < b.tag GROUP BY a.tag, b.tag"
)

_START_DATE = S.timestamp(S.null_tokens(S.q("start_date")), r"[0-9]{2}/[0-9]{2}/[0-9]{4}", "%m/%d/%Y")
STAFF_MONTH_HOURS_SQL = (
    f"SELECT staff_email, month, count(*) AS entries, CAST(sum(hours) AS DECIMAL(38,2)) AS hours FROM ("
    f"SELECT lower({S.strip(S.q('email'))}) AS staff_email, CAST(date_trunc('month', {_START_DATE}) AS DATE) AS month, "
    f"{S.number(S.null_tokens(S.q('duration_decimal')))} AS hours FROM timesheet_entries"
    f") WHERE month IS NOT NULL AND hours IS NOT NULL GROUP BY staff_email, month"
)


def _copies(table: str, feed: str, columns) -> str:
    content = ", ".join(S.q(c) for c in columns)
    return (
        f"SELECT {S.lit(feed)} AS feed, record_no, export_id, first_record_no FROM ("
        f"SELECT record_no, export_id, min(record_no) OVER (PARTITION BY {content}) AS first_record_no FROM {table}"
        f") WHERE record_no > first_record_no"
    )


REPEATED_RECORDS_SQL = " UNION ALL ".join(
    _copies(FEED_TABLES[f], f, FEED_COLUMNS[f]) for f in (TIMESHEET, ACTIVITY, SURVEY)
)

_EVENT_DATES = {
    TIMESHEET: f"CAST({_START_DATE} AS DATE)",
    ACTIVITY: f"CAST({S.timestamp(S.null_tokens(S.q('date_of_activity')), *S.MDY)} AS DATE)",
    SURVEY: f"CAST({S.timestamp(S.null_tokens(S.q('timestamp')), *S.MDY_HMS)} AS DATE)",
}
LATE_RECORDS_SQL = " UNION ALL ".join(
    f"SELECT {S.lit(f)} AS feed, e.record_no, e.export_id, e.event_date, "
    f"CAST(date_diff('day', e.event_date, x.period_start) AS INTEGER) AS days_late FROM "
    f"(SELECT record_no, export_id, {_EVENT_DATES[f]} AS event_date FROM {FEED_TABLES[f]}) e "
    f"JOIN export_log x ON e.export_id = x.export_id WHERE e.event_date < x.period_start"
    for f in (TIMESHEET, ACTIVITY, SURVEY)
)

def _billing_sql() -> str:
    from carestar.jobs.loading import TIMESHEET_FACT_SQL

    billable = "coalesce(billable, false)"
    return (
        f"SELECT project, CAST(date_trunc('month', start_datetime) AS DATE) AS month, count(*) AS entries, "
        f"CAST(coalesce(sum(duration_decimal), 0) AS DECIMAL(38,2)) AS hours, "
        f"CAST(coalesce(sum(duration_decimal) FILTER (WHERE {billable}), 0) AS DECIMAL(38,2)) AS billable_hours, "
        f"CAST(coalesce(sum(billable_amount_usd) FILTER (WHERE {billable}), 0) AS DECIMAL(38,2)) AS billed_amount, "
        f"CAST(count(*) FILTER (WHERE coalesce(invoiced, false)) AS BIGINT) AS invoiced_entries "
        f"FROM ({TIMESHEET_FACT_SQL}) GROUP BY project, month"
    )


# Per project and month of the loaded time entries: hours, billable hours and amounts.
BILLING_SQL = _billing_sql()


def _vitals_change_sql() -> str:
    from carestar.jobs.loading import ACTIVITY_FACT_SQL

    return (
        f"WITH m AS (SELECT profile_id, activity_id, date_of_activity, systolic_blood_pressure AS v "
        f"FROM ({ACTIVITY_FACT_SQL}) WHERE profile_id IS NOT NULL AND date_of_activity IS NOT NULL "
        f"AND systolic_blood_pressure IS NOT NULL), "
        f"r AS (SELECT *, row_number() OVER (PARTITION BY profile_id ORDER BY date_of_activity, activity_id) AS a, "
        f"row_number() OVER (PARTITION BY profile_id ORDER BY date_of_activity DESC, activity_id DESC) AS z FROM m) "
        f"SELECT profile_id, count(*) AS readings, min(date_of_activity) AS first_date, max(date_of_activity) AS last_date, "
        f"max(v) FILTER (WHERE a = 1) AS first_systolic, max(v) FILTER (WHERE z = 1) AS last_systolic, "
        f"CAST(max(v) FILTER (WHERE z = 1) - max(v) FILTER (WHERE a = 1) AS DECIMAL(6,2)) AS change "
        f"FROM r GROUP BY profile_id HAVING count(*) >= 2"
    )


def _history_sql() -> str:
    from carestar.jobs.loading import ACTIVITY_FACT_SQL, ENRICHED_PROFILES_SQL, SURVEY_LOAD_CTES

    return (
        f"WITH ep AS ({ENRICHED_PROFILES_SQL}), "
        f"sv AS (WITH {SURVEY_LOAD_CTES} SELECT k, record_no, {S.q('timestamp')} AS t FROM keyed), "
        f"fresh AS (SELECT k, min(record_no) AS first FROM sv WHERE k IS NOT NULL "
        f"AND k NOT IN (SELECT email FROM ep) GROUP BY k), "
        f"ids AS (SELECT email AS k, profile_id AS pid FROM ep UNION ALL SELECT k, "
        f"(SELECT max(profile_id) FROM ep) + row_number() OVER (ORDER BY first) FROM fresh), "
        f"events AS (SELECT ids.pid AS profile_id, 'survey' AS source, "
        f"row_number() OVER (ORDER BY sv.record_no) AS fact_id, "
        f"{S.timestamp(S.q('t'), *S.MDY_HMS)} AS event_time FROM sv LEFT JOIN ids ON ids.k = sv.k "
        f"UNION ALL SELECT profile_id, 'activity', activity_id, "
        f"coalesce(CAST(date_of_activity AS TIMESTAMP), {S.q('timestamp')}) FROM ({ACTIVITY_FACT_SQL})) "
        f"SELECT profile_id, source, CAST(fact_id AS BIGINT) AS fact_id, event_time, "
        f"CAST(row_number() OVER (PARTITION BY profile_id ORDER BY event_time NULLS LAST, source, fact_id) AS BIGINT) AS seq "
        f"FROM events WHERE profile_id IS NOT NULL"
    )


# Per participant with two or more measured activities: first and last systolic pressure.
VITALS_CHANGE_SQL = _vitals_change_sql()

# Per person after a full load: responses and activities numbered in time order.
HISTORY_SQL = _history_sql()

def _clusters_sql() -> str:
    digits = f"regexp_replace({S.null_tokens(S.q('phone_number'))}, '[^0-9]', '', 'g')"
    return (
        f"WITH RECURSIVE r AS (SELECT {S.person_key(S.q('e_mail'), X.PLACEHOLDER_EMAILS)} AS node, "
        f"CASE WHEN length({digits}) = 10 THEN {digits} END AS hub FROM activity_records), "
        f"nodes AS (SELECT DISTINCT node FROM r WHERE node IS NOT NULL), "
        f"links AS (SELECT DISTINCT a.node AS src, b.node AS dst FROM r a JOIN r b ON a.hub = b.hub "
        f"WHERE a.node IS NOT NULL AND b.node IS NOT NULL), "
        f"reach(node, root) AS (SELECT node, node FROM nodes UNION "
        f"SELECT l.dst, reach.root FROM reach JOIN links l ON l.src = reach.node), "
        f"comp AS (SELECT node, min(root) AS cluster_id FROM reach GROUP BY node) "
        f"SELECT node AS email_key, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM comp"
    )


# Emails linked directly or through others by a shared ten-digit phone number.
CLUSTERS_SQL = _clusters_sql()

def _overlaps_sql() -> str:
    content = ", ".join(S.q(c) for c in FEED_COLUMNS[TIMESHEET])
    start, end = (S.timestamp(f"{S.null_tokens(S.q(f'{side}_date'))} || ' ' || {S.null_tokens(S.q(f'{side}_time'))}", *S.MDY_12H)
                  for side in ("start", "end"))
    before = "OVER (PARTITION BY k ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        f"WITH d AS (SELECT DISTINCT {content} FROM timesheet_entries), "
        f"e AS (SELECT lower({S.strip(S.q('email'))}) AS k, {start} AS s, {end} AS t FROM d), "
        f"o AS (SELECT *, coalesce(s >= max(t) {before}, true) AS opens FROM e WHERE k IS NOT NULL AND s < t), "
        f"n AS (SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY k ORDER BY s, opens DESC "
        f"ROWS UNBOUNDED PRECEDING) AS stretch FROM o), "
        f"g AS (SELECT k, min(s) AS s, max(t) AS t, count(*) AS n, CAST(sum(date_diff('second', s, t)) AS BIGINT) AS logged "
        f"FROM n GROUP BY k, stretch) "
        f"SELECT k AS staff_email, s AS stretch_start, t AS stretch_end, n AS entries, logged / 3600 AS logged_hours, "
        f"(logged - date_diff('second', s, t)) / 3600 AS excess_hours FROM g WHERE n > 1"
    )


# Stretches of a staff member's time entries that overlap, directly or through others.
OVERLAPS_SQL = _overlaps_sql()

REFERENCE_SQL = {
    "overlapping_time_entries": OVERLAPS_SQL,
    "identity_clusters": CLUSTERS_SQL,
    "billing_summary": BILLING_SQL,
    "vitals_change": VITALS_CHANGE_SQL,
    "participant_history": HISTORY_SQL,
    "tag_cooccurrence": TAG_PAIRS_SQL,
    "staff_hours_by_month": STAFF_MONTH_HOURS_SQL,
    "duplicate_feed_records": REPEATED_RECORDS_SQL,
    "late_arrivals": LATE_RECORDS_SQL,
}
