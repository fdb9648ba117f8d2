"""Jobs on participants' health: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.functions import sql as S
from carestar.jobs.common import loaded_warehouse
from carestar.jobs.loading import ACTIVITY_FACT_SQL, ENRICHED_PROFILES_SQL, SURVEY_LOAD_CTES
from carestar.plans import combinations as B
from carestar.plans import comparison as M
from carestar.plans import demographics as D
from carestar.plans import health as H
from carestar.session import stager
from carestar.sources.feeds import ACTIVITY, SURVEY


def vitals_at_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each survey response beside the person's last vital signs before it."""
    wh = loaded_warehouse(spark, data_dir, (ACTIVITY, SURVEY))
    return H.vitals_at_response(wh.table("client_satisfaction"), wh.table("mim"))


def activity_dropout_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long participants stay in the activity program, those still active allowed for."""
    return H.dropout_curve(loaded_warehouse(spark, data_dir, (ACTIVITY,)).table("mim"))


def blood_pressure_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whom clinic staff should call because their latest blood pressure is high."""
    wh = loaded_warehouse(spark, data_dir, (ACTIVITY,))
    return H.blood_pressure_follow_up(wh.table("mim"), wh.table("profiles"))


def _similar_people(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, stage = loaded_warehouse(spark, data_dir), stager(spark, "similar-people")
    rated = stage(M.rated_people(wh.table("profiles"), wh.table("client_satisfaction"), wh.table("mim")))
    return stage(M.add_nearest(stage(M.add_scores(rated))))


def participants_against_similar_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each participant's health rating with the most similar person who never took part.

    How far both groups differ before and after matching goes to the log; the table behind it
    is ``similar_people_balance``.
    """
    people = _similar_people(spark, data_dir)
    gap = lambda group: F.max(F.abs(F.col("participants") - F.col(group)))
    for row in M.matching_balance(people).groupBy("attribute").agg(gap("others").alias("before"), gap("matches").alias("after")).collect():
        logging.getLogger(__name__).info("Largest difference in %s: %s before matching, %s after", *row)
    return people.select("profile_id", "participant", "rating", "score", "match_profile_id")


def similar_people_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating, age, gender and race of participants, of all others and of their matches."""
    return M.matching_balance(_similar_people(spark, data_dir))


def services_and_topics_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Services received and topics of interest that often go together in the same people."""
    wh = loaded_warehouse(spark, data_dir)
    return B.frequent_combinations(stager(spark, "items")(B.people_items(wh.table("client_satisfaction"), wh.table("mim"))))


def publishable_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service use by demographic groups that are all large enough to be published."""
    wh = loaded_warehouse(spark, data_dir)
    return D.publishable_demographics(
        wh.table("profiles"), wh.table("client_satisfaction"), wh.table("mim"), stager(spark, "demographics"))


# ----------------------------------------------------------------------------- reference SQL
# DuckDB statements of what the jobs above return, over the raw tables by name; tests.

# Every response with the latest measurement of the same person up to its day.
VITALS_AT_RESPONSE_SQL = (
    f"WITH ep AS ({ENRICHED_PROFILES_SQL}), "
    f"sv AS (WITH {SURVEY_LOAD_CTES} SELECT k, record_no, {S.q('timestamp')} AS t FROM keyed), "
    f"fresh AS (SELECT k, min(record_no) AS first FROM sv WHERE k IS NOT NULL AND k NOT IN (SELECT email FROM ep) GROUP BY k), "
    f"ids AS (SELECT email AS k, profile_id FROM ep UNION ALL SELECT k, "
    f"(SELECT max(profile_id) FROM ep) + row_number() OVER (ORDER BY first) FROM fresh), "
    f"r AS (SELECT row_number() OVER (ORDER BY sv.record_no) AS response_id, ids.profile_id, "
    f"CAST({S.timestamp(S.q('t'), *S.MDY_HMS)} AS DATE) AS day FROM sv LEFT JOIN ids ON ids.k = sv.k), "
    f"m AS (SELECT * FROM ({ACTIVITY_FACT_SQL}) WHERE coalesce({', '.join(H.VITALS)}) IS NOT NULL), "
    f"best AS (SELECT r.response_id, max(row(m.date_of_activity, m.activity_id)) AS b FROM r JOIN m "
    f"ON m.profile_id = r.profile_id AND m.date_of_activity <= r.day GROUP BY r.response_id) "
    f"SELECT r.response_id, r.profile_id, m.activity_id, {', '.join(f'm.{v}' for v in H.VITALS)}, "
    f"CAST(date_diff('day', m.date_of_activity, r.day) AS INTEGER) AS days_before "
    f"FROM r LEFT JOIN best ON best.response_id = r.response_id LEFT JOIN m ON m.activity_id = b[2]"
)

# Participants whose latest reading is high, and the high readings since the last low one.
HIGH_PRESSURE_SQL = (
    f"WITH m AS (SELECT profile_id, date_of_activity AS d, activity_id AS a, systolic_blood_pressure AS s, "
    f"diastolic_blood_pressure AS t, s >= 140 OR t >= 90 AS high FROM ({ACTIVITY_FACT_SQL}) "
    f"WHERE profile_id IS NOT NULL AND d IS NOT NULL AND s IS NOT NULL AND t IS NOT NULL), "
    f"o AS (SELECT *, count_if(NOT high) OVER (PARTITION BY profile_id ORDER BY d DESC, a DESC ROWS UNBOUNDED PRECEDING) AS lows FROM m), "
    f"g AS (SELECT profile_id, max(d) AS last_date, arg_max(s, row(d, a)) AS systolic, arg_max(t, row(d, a)) AS diastolic, "
    f"count(*) AS high_in_a_row, min(d) AS high_since FROM o WHERE lows = 0 GROUP BY profile_id) "
    f"SELECT g.profile_id, email, first_name, last_name, phone_number, last_date, systolic, diastolic, high_in_a_row, high_since "
    f"FROM g JOIN ({ENRICHED_PROFILES_SQL}) p ON p.profile_id = g.profile_id WHERE email <> 'none@none.com'"
)

REFERENCE_SQL = {"vitals_at_response": VITALS_AT_RESPONSE_SQL, "blood_pressure_follow_up": HIGH_PRESSURE_SQL}
