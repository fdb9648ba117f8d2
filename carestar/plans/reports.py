"""Verification queries and analyses over the loaded warehouse.

Every report aggregates facts per key before joining them to a dimension, so joins
never fan out (a person with s responses and a activities contributes one row, not
s x a), and partial aggregation shrinks hot keys before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.functions.parse import month_start, week_start


def _count_by_profile(fact: DataFrame, name: str) -> DataFrame:
    return fact.where(F.col("profile_id").isNotNull()).groupBy("profile_id").agg(F.count(F.lit(1)).alias(name))


def per_profile_counts(profiles: DataFrame, responses: DataFrame, activities: DataFrame) -> DataFrame:
    """Every profile with its response and activity counts (zeros included)."""
    s = _count_by_profile(responses, "surveys")
    a = _count_by_profile(activities, "activities")
    return (
        profiles.join(s, "profile_id", "left")
        .join(a, "profile_id", "left")
        .withColumn("surveys", F.coalesce("surveys", F.lit(0)).cast("long"))
        .withColumn("activities", F.coalesce("activities", F.lit(0)).cast("long"))
    )


def cross_dataset_participants(profiles: DataFrame, responses: DataFrame, activities: DataFrame) -> DataFrame:
    """Per profile with any response or activity: email, names and both counts."""
    s = _count_by_profile(responses, "satisfaction_surveys")
    a = _count_by_profile(activities, "mim_activities")
    counts = s.join(a, "profile_id", "full")
    return profiles.join(counts, "profile_id").select(
        "email", "first_name", "last_name",
        F.coalesce("satisfaction_surveys", F.lit(0)).cast("long").alias("satisfaction_surveys"),
        F.coalesce("mim_activities", F.lit(0)).cast("long").alias("mim_activities"),
    )


def grouped_distinct_counts(profiles: DataFrame, responses: DataFrame, activities: DataFrame) -> DataFrame:
    """Per (email, first_name, last_name): distinct linked responses and activities, zeros kept.

    Emails are unique, so counting per profile before the join equals counting distinct
    fact ids over the fanned-out join.
    """
    s = responses.where(F.col("profile_id").isNotNull()).groupBy("profile_id").agg(
        F.count_distinct("response_id").alias("surveys"))
    a = activities.where(F.col("profile_id").isNotNull()).groupBy("profile_id").agg(
        F.count_distinct("activity_id").alias("activities"))
    per_profile = profiles.join(s, "profile_id", "left").join(a, "profile_id", "left")
    return per_profile.groupBy("email", "first_name", "last_name").agg(
        F.coalesce(F.sum("surveys"), F.lit(0)).cast("long").alias("surveys"),
        F.coalesce(F.sum("activities"), F.lit(0)).cast("long").alias("activities"),
    )


def profile_fact_join(profiles: DataFrame, responses: DataFrame, activities: DataFrame) -> DataFrame:
    """The flat profile x response x activity left join (max(s,1) x max(a,1) rows)."""
    r = responses.where(F.col("profile_id").isNotNull()).select("profile_id", "response_id")
    a = activities.where(F.col("profile_id").isNotNull()).select("profile_id", "activity_id")
    return profiles.select("profile_id").join(r, "profile_id", "left").join(a, "profile_id", "left")


def linkage_counts(responses: DataFrame) -> DataFrame:
    """One row: responses linked to a profile and anonymous ones."""
    return responses.agg(
        F.count_if(F.col("profile_id").isNotNull()).cast("long").alias("linked_responses"),
        F.count_if(F.col("profile_id").isNull()).cast("long").alias("anonymous_responses"),
    )


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Labelled row counts, stacked in the given order."""
    out = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).cast("long").alias("count")).select(F.lit(name).alias("table_name"), "count")
        out = one if out is None else out.unionByName(one)
    return out


def cross_participation(participants: DataFrame) -> DataFrame:
    """People per segment (survey_only, activity_only, both); zero counts kept."""
    seg = (
        F.when((F.col("satisfaction_surveys") > 0) & (F.col("mim_activities") > 0), F.lit("both"))
        .when(F.col("satisfaction_surveys") > 0, F.lit("survey_only"))
        .otherwise(F.lit("activity_only"))
    )
    agg = participants.agg(*[
        F.count_if(seg == F.lit(s)).cast("long").alias(s) for s in ("survey_only", "activity_only", "both")
    ])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("segment"), F.col(s).alias("people")) for s in ("survey_only", "activity_only", "both")
    ])).alias("r")).select("r.segment", "r.people")


SATISFACTION_QUESTIONS = (
    "health_self_assessment", "stress_self_assessment", "mental_self_assessment", "physical_self_assessment",
    "provider_expectations", "medical_needs_met", "outreach_support",
)


def satisfaction_trends(responses: DataFrame) -> DataFrame:
    """Per month, question and answer: responses and share of the month's answers."""
    long = responses.select(
        month_start(F.col("timestamp")).alias("month"),
        *[F.col(q).cast("string").alias(q) for q in SATISFACTION_QUESTIONS],
    ).unpivot("month", list(SATISFACTION_QUESTIONS), "question", "answer")
    counts = long.where(F.col("answer").isNotNull()).groupBy("month", "question", "answer").agg(
        F.count(F.lit(1)).alias("responses"))
    w = Window.partitionBy("month", "question")
    return counts.withColumn("share", F.col("responses") / F.sum("responses").over(w))


def age_decade(age) -> F.Column:
    return (F.floor(age / 10) * 10).cast("int")


def activity_outcomes(activities: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per gender, race and age decade: activities, distinct participants, mean vitals."""
    p = profiles.select("profile_id", "gender", "race", age_decade(F.col("age")).alias("age_decade"))
    joined = activities.join(p, "profile_id", "left")
    return joined.groupBy("gender", "race", "age_decade").agg(
        F.count(F.lit(1)).alias("activities"),
        F.count_distinct("profile_id").alias("participants"),
        F.avg(F.col("systolic_blood_pressure").cast("double")).alias("avg_systolic"),
        F.avg(F.col("diastolic_blood_pressure").cast("double")).alias("avg_diastolic"),
        F.avg(F.col("heart_rate").cast("double")).alias("avg_heart_rate"),
        F.avg(F.col("weight").cast("double")).alias("avg_weight"),
    )


def entry_shares(entries: DataFrame, links: DataFrame, *carried: str) -> DataFrame:
    """(entry id, org_id, share and ``carried`` entry columns): each entry's hours split evenly over its distinct orgs.

    Entries naming no organization get one row with a null org_id and the full hours.
    """
    distinct_links = links.select("row_id", "org_id").distinct()
    n = distinct_links.groupBy("row_id").agg(F.count(F.lit(1)).alias("_orgs"))
    per_org = distinct_links.join(n, "row_id")
    e = entries.select("id", "duration_decimal", *carried)
    linked = e.join(per_org, e["id"] == per_org["row_id"], "left")
    return linked.select(
        "id", "org_id", *carried,
        (F.col("duration_decimal").cast("double") / F.coalesce(F.col("_orgs"), F.lit(1))).alias("share"),
    )


def workforce_allocation(entries: DataFrame, links: DataFrame, orgs: DataFrame) -> DataFrame:
    """Hours per organization, project and task with even splits over organizations."""
    agg = entry_shares(entries, links, "project", "task").groupBy("org_id", "project", "task").agg(
        F.sum("share").alias("hours"), F.count_distinct("id").alias("entries"))
    names = orgs.select("org_id", "org_name")
    return agg.join(names, "org_id", "left").select("org_id", "org_name", "project", "task", "hours", "entries")


def demographic_utilization(profiles: DataFrame, responses: DataFrame, activities: DataFrame) -> DataFrame:
    """People, responses and activities by race, gender, age decade and zip code separately."""
    pc = per_profile_counts(profiles, responses, activities).select(
        "race", "gender", age_decade(F.col("age")).cast("string").alias("age_decade"), "zip_code",
        "surveys", "activities",
    )
    sets = pc.groupingSets(
        [["race"], ["gender"], ["age_decade"], ["zip_code"]], "race", "gender", "age_decade", "zip_code"
    ).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).cast("long").alias("people"),
        F.sum("surveys").cast("long").alias("responses"),
        F.sum("activities").cast("long").alias("activities"),
    )
    # grouping_id bits follow the column order race, gender, age_decade, zip_code.
    dim = (
        F.when(F.col("_gid") == 7, F.lit("race"))
        .when(F.col("_gid") == 11, F.lit("gender"))
        .when(F.col("_gid") == 13, F.lit("age_decade"))
        .when(F.col("_gid") == 14, F.lit("zip_code"))
    )
    value = F.coalesce(
        F.when(F.col("_gid") == 7, F.col("race")),
        F.when(F.col("_gid") == 11, F.col("gender")),
        F.when(F.col("_gid") == 13, F.col("age_decade")),
        F.when(F.col("_gid") == 14, F.col("zip_code")),
    )
    return sets.select(dim.alias("dimension"), value.alias("value"), "people", "responses", "activities")


def weekly_hours_by_organization(entries: DataFrame, links: DataFrame) -> DataFrame:
    """Hours per week (from Monday) and organization, with even splits over organizations."""
    shares = entry_shares(entries, links, "start_datetime")
    return shares.groupBy(week_start(F.col("start_datetime")).alias("week_start"), "org_id").agg(
        F.sum(F.coalesce("share", F.lit(0.0))).alias("hours"))


def program_retention(activities: DataFrame) -> DataFrame:
    """Per month of first activity: participants who are active so many months later."""
    months = activities.where("profile_id is not null and date_of_activity is not null").select(
        "profile_id", month_start(F.col("date_of_activity")).alias("month")).distinct()
    first = months.groupBy("profile_id").agg(F.min("month").alias("cohort_month"))
    later = F.months_between("month", "cohort_month").cast("int")
    active = months.join(first, "profile_id").groupBy("cohort_month", later.alias("months_since")).agg(
        F.count("*").alias("participants"))
    sizes = first.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    return active.join(sizes, "cohort_month").select("cohort_month", "months_since", "participants", "cohort_size")


def fact_overview(entries: DataFrame, activities: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per fact of the three feeds: its keys, time and free text."""
    none = F.lit(None).cast("long")
    return entries.select(
        F.lit("timesheet").alias("feed"), F.col("id").alias("fact_id"), none.alias("profile_id"),
        none.alias("organization_id"), F.col("start_datetime").alias("recorded_at"), F.col("description").alias("narrative"),
    ).union(activities.select(
        F.lit("activity"), "activity_id", "profile_id", "organization_id", "timestamp", "learning_outcome",
    )).union(responses.select(
        F.lit("survey"), "response_id", "profile_id", none, "timestamp", "medical_needs_met_narrative"))
