"""Report jobs: each takes (spark, data_dir) and returns the report DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestar.jobs.common import loaded_warehouse
from carestar.functions import sql as S
from carestar.jobs.loading import (
    ACTIVITY_LOAD_CTES,
    ENRICHED_PROFILES_SQL,
    SURVEY_FACT_SQL,
    SURVEY_LOAD_CTES,
    TIMESHEET_LOAD_CTES,
)
from carestar.plans import reports as R
from carestar.sources.feeds import ACTIVITY, SURVEY, TIMESHEET


def _facts(spark: SparkSession, data_dir: str):
    wh = loaded_warehouse(spark, data_dir)
    return wh, wh.table("profiles"), wh.table("client_satisfaction"), wh.table("mim")


def cross_dataset_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person seen in either feed: email, names, responses and activities linked."""
    _, p, cs, m = _facts(spark, data_dir)
    return R.cross_dataset_participants(p, cs, m)


def grouped_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profile name group: distinct responses and activities, zeros included."""
    _, p, cs, m = _facts(spark, data_dir)
    return R.grouped_distinct_counts(p, cs, m)


def profile_fact_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat profile-to-both-facts left join."""
    _, p, cs, m = _facts(spark, data_dir)
    return R.profile_fact_join(p, cs, m)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the five main warehouse tables after a full load."""
    wh = loaded_warehouse(spark, data_dir)
    names = ("profiles", "organizations", "client_satisfaction", "mim", "clockify_main")
    return R.table_counts({n: wh.table(n) for n in names})


def linkage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked and anonymous responses of the loaded survey fact."""
    wh = loaded_warehouse(spark, data_dir, (SURVEY,))
    return R.linkage_counts(wh.table("client_satisfaction"))


def cross_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """People in the survey only, the activity program only, or both."""
    return R.cross_participation(cross_dataset_participants(spark, data_dir))


def satisfaction_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly answer distribution of the seven rated survey questions."""
    wh = loaded_warehouse(spark, data_dir, (SURVEY,))
    return R.satisfaction_trends(wh.table("client_satisfaction"))


def activity_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activities, participants and mean vitals per gender, race and age decade."""
    _, p, _, m = _facts(spark, data_dir)
    return R.activity_outcomes(m, p)


def workforce_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff hours per organization, project and task, split evenly over organizations.

    The timesheet load runs first in a full load, so its entries, links and organization
    keys are those of the full load, which the other reports read too.
    """
    wh = loaded_warehouse(spark, data_dir, (TIMESHEET,))
    return R.workforce_allocation(wh.table("clockify_main"), wh.table("clockify_entities"), wh.table("organizations"))


def weekly_hours_by_organization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly staff hours per partner organization over all accepted time entries."""
    wh = loaded_warehouse(spark, data_dir, (TIMESHEET,))
    return R.weekly_hours_by_organization(wh.table("clockify_main"), wh.table("clockify_entities"))


def program_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many participants of the activity program come back, by month of joining."""
    return R.program_retention(loaded_warehouse(spark, data_dir, (ACTIVITY,)).table("mim"))


def demographic_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """People, responses and activities by race, gender, age decade and zip code."""
    _, p, cs, m = _facts(spark, data_dir)
    return R.demographic_utilization(p, cs, m)


# ----------------------------------------------------------------------------- reference SQL
# DuckDB statements of what some reports return, built on the survey-load statement.

LINKAGE_COUNTS_SQL = (
    f"SELECT CAST(count(profile_id) AS BIGINT) AS linked_responses, "
    f"CAST(count(*) - count(profile_id) AS BIGINT) AS anonymous_responses FROM ({SURVEY_FACT_SQL})"
)

_ANSWERS = " UNION ALL ".join(
    f"SELECT month, {S.lit(q)} AS question, CAST({S.q(q)} AS VARCHAR) AS answer FROM f"
    for q in R.SATISFACTION_QUESTIONS
)
SATISFACTION_TRENDS_SQL = (
    f"WITH f AS (SELECT *, CAST(date_trunc('month', {S.q('timestamp')}) AS DATE) AS month FROM ({SURVEY_FACT_SQL})), "
    f"a AS ({_ANSWERS}), c AS (SELECT month, question, answer, count(*) AS responses FROM a "
    f"WHERE answer IS NOT NULL GROUP BY month, question, answer) "
    f"SELECT month, question, answer, responses, "
    f"responses / sum(responses) OVER (PARTITION BY month, question) AS share FROM c"
)

# Per person key after a full load: survey and activity rows, and the names the person
# dimension holds (the activity load enriches first; the survey adds unseen emails).
_FULL_LOAD_PEOPLE = (
    f"ep AS ({ENRICHED_PROFILES_SQL}), "
    f"sv AS (WITH {SURVEY_LOAD_CTES} SELECT k, record_no, fn, ln FROM keyed), "
    f"av AS (WITH {ACTIVITY_LOAD_CTES} SELECT k, org FROM accepted), "
    f"sc AS (SELECT k, count(*) AS n FROM sv WHERE k IS NOT NULL GROUP BY k), "
    f"ac AS (SELECT k, count(*) AS n FROM av WHERE k IS NOT NULL GROUP BY k), "
    f"sfirst AS (SELECT k, fn, ln FROM (SELECT k, fn, ln, row_number() OVER (PARTITION BY k ORDER BY record_no) AS rn "
    f"FROM sv WHERE k IS NOT NULL) WHERE rn = 1), "
    f"everyone AS (SELECT email, first_name, last_name FROM ep UNION ALL "
    f"SELECT k, fn, ln FROM sfirst WHERE k NOT IN (SELECT email FROM ep))"
)

PARTICIPANTS_SQL = (
    f"WITH {_FULL_LOAD_PEOPLE} SELECT e.email, e.first_name, e.last_name, "
    f"CAST(coalesce(sc.n, 0) AS BIGINT) AS satisfaction_surveys, CAST(coalesce(ac.n, 0) AS BIGINT) AS mim_activities "
    f"FROM everyone e LEFT JOIN sc ON sc.k = e.email LEFT JOIN ac ON ac.k = e.email "
    f"WHERE sc.n IS NOT NULL OR ac.n IS NOT NULL"
)

CROSS_PARTICIPATION_SQL = (
    f"WITH {_FULL_LOAD_PEOPLE}, p AS (SELECT sc.k IS NOT NULL AS s, ac.k IS NOT NULL AS a "
    f"FROM sc FULL JOIN ac ON sc.k = ac.k) "
    f"SELECT 'survey_only' AS segment, CAST(count(*) FILTER (WHERE s AND NOT a) AS BIGINT) AS people FROM p "
    f"UNION ALL SELECT 'activity_only', CAST(count(*) FILTER (WHERE a AND NOT s) AS BIGINT) FROM p "
    f"UNION ALL SELECT 'both', CAST(count(*) FILTER (WHERE s AND a) AS BIGINT) FROM p"
)

GROUPED_COUNTS_SQL = (
    f"WITH {_FULL_LOAD_PEOPLE} SELECT e.email, e.first_name, e.last_name, "
    f"CAST(coalesce(sum(sc.n), 0) AS BIGINT) AS surveys, CAST(coalesce(sum(ac.n), 0) AS BIGINT) AS activities "
    f"FROM everyone e LEFT JOIN sc ON sc.k = e.email LEFT JOIN ac ON ac.k = e.email "
    f"GROUP BY e.email, e.first_name, e.last_name"
)

_ENTRY_ORGS = (
    f"WITH {TIMESHEET_LOAD_CTES} SELECT name FROM (SELECT unnest(list_transform(string_split(collaborated_entity, ','), "
    f"lambda x: {S.strip('x')})) AS name FROM accepted WHERE collaborated_entity IS NOT NULL) WHERE name <> ''"
)
TABLE_COUNTS_SQL = (
    f"WITH {_FULL_LOAD_PEOPLE}, "
    f"stored AS (SELECT DISTINCT lower(org_name) AS m FROM prior_organizations), "
    f"partners AS (SELECT DISTINCT lower(name) AS m FROM ({_ENTRY_ORGS}) WHERE lower(name) NOT IN (SELECT m FROM stored)), "
    f"churches AS (SELECT DISTINCT lower(org) AS m FROM av WHERE org IS NOT NULL "
    f"AND lower(org) NOT IN (SELECT m FROM stored UNION ALL SELECT m FROM partners)) "
    f"SELECT 'profiles' AS table_name, CAST((SELECT count(*) FROM everyone) AS BIGINT) AS count "
    f"UNION ALL SELECT 'organizations', CAST((SELECT count(*) FROM prior_organizations) "
    f"+ (SELECT count(*) FROM partners) + (SELECT count(*) FROM churches) AS BIGINT) "
    f"UNION ALL SELECT 'client_satisfaction', CAST((SELECT count(*) FROM sv) AS BIGINT) "
    f"UNION ALL SELECT 'mim', CAST((SELECT count(*) FROM av) AS BIGINT) "
    f"UNION ALL SELECT 'clockify_main', CAST((WITH {TIMESHEET_LOAD_CTES} SELECT count(*) FROM accepted) AS BIGINT)"
)

_PER_PERSON = (
    f"pp AS (SELECT p.race, p.gender, CAST(CAST(floor(p.age / 10) * 10 AS INTEGER) AS VARCHAR) AS age_decade, "
    f"p.zip_code, coalesce(sc.n, 0) AS surveys, coalesce(ac.n, 0) AS activities FROM "
    f"(SELECT email, race, gender, age, zip_code FROM ep UNION ALL "
    f"SELECT k, NULL, NULL, NULL, NULL FROM sfirst WHERE k NOT IN (SELECT email FROM ep)) p "
    f"LEFT JOIN sc ON sc.k = p.email LEFT JOIN ac ON ac.k = p.email)"
)
DEMOGRAPHIC_UTILIZATION_SQL = f"WITH {_FULL_LOAD_PEOPLE}, {_PER_PERSON} " + " UNION ALL ".join(
    f"SELECT {S.lit(d)} AS dimension, CAST({d} AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS people, "
    f"CAST(sum(surveys) AS BIGINT) AS responses, CAST(sum(activities) AS BIGINT) AS activities FROM pp GROUP BY {d}"
    for d in ("race", "gender", "age_decade", "zip_code")
)

def _profile_fact_join_sql() -> str:
    from carestar.jobs.loading import ACTIVITY_FACT_SQL, FULL_LOAD_PROFILES_SQL

    return (
        f"WITH {_FULL_LOAD_PEOPLE}, fp AS ({FULL_LOAD_PROFILES_SQL}), "
        f"r AS (SELECT fp.profile_id, row_number() OVER (ORDER BY sv.record_no) AS response_id, sv.k FROM sv "
        f"LEFT JOIN fp ON fp.email = sv.k), "
        f"a AS (SELECT profile_id, activity_id FROM ({ACTIVITY_FACT_SQL}) WHERE profile_id IS NOT NULL) "
        f"SELECT fp.profile_id, CAST(r.response_id AS BIGINT) AS response_id, a.activity_id FROM fp "
        f"LEFT JOIN (SELECT * FROM r WHERE profile_id IS NOT NULL) r ON r.profile_id = fp.profile_id "
        f"LEFT JOIN a ON a.profile_id = fp.profile_id"
    )


# The flat profile-to-both-facts left join over the full load.
PROFILE_FACT_JOIN_SQL = _profile_fact_join_sql()

REFERENCE_SQL = {
    "profile_fact_join": PROFILE_FACT_JOIN_SQL,
    "demographic_utilization": DEMOGRAPHIC_UTILIZATION_SQL,
    "cross_dataset_participants": PARTICIPANTS_SQL,
    "cross_participation": CROSS_PARTICIPATION_SQL,
    "grouped_distinct_counts": GROUPED_COUNTS_SQL,
    "table_counts": TABLE_COUNTS_SQL,
    "linkage_counts": LINKAGE_COUNTS_SQL,
    "satisfaction_trends": SATISFACTION_TRENDS_SQL,
}


__all__ = [
    "cross_dataset_participants", "grouped_distinct_counts", "profile_fact_join", "table_counts",
    "linkage_counts", "cross_participation", "satisfaction_trends", "activity_outcomes",
    "workforce_allocation", "demographic_utilization",
]
