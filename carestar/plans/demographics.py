"""A demographic table of service use whose groups are too large to identify anyone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.operators.grouping import smallest_groups
from carestar.operators.keys import dense_ids
from carestar.plans.reports import per_profile_counts

LEAST_PEOPLE = 10  # in a group that may be published
ATTRIBUTES = ("age", "gender", "race", "zip_code")


def publishable_demographics(
    profiles: DataFrame, responses: DataFrame, activities: DataFrame, stage: Callable[[DataFrame], DataFrame],
    least_people: int = LEAST_PEOPLE,
) -> DataFrame:
    """One row per group of people with the ages, genders, races and zip codes in it, and their records.

    A missing value comes before all others. Every profile and all of its records are in exactly
    one group. ``stage`` writes a DataFrame to a shared folder and returns it read back.
    """
    cells = per_profile_counts(profiles, responses, activities).groupBy(*ATTRIBUTES).agg(
        F.count("*").alias("people"), F.sum("surveys").alias("responses"), F.sum("activities").alias("activities"),
        F.min("profile_id").alias("_first"))

    def smallest(c: str) -> Column:
        return F.when(~F.bool_or(F.col(c).isNull()), F.min(c))

    def distinct(c: str) -> Column:
        known = F.array_sort(F.collect_set(c))
        return F.when(F.bool_or(F.col(c).isNull()), F.array_prepend(known, F.lit(None).cast("string"))).otherwise(known)

    groups = smallest_groups(cells, ATTRIBUTES, "people", least_people, stage).groupBy("group").agg(
        smallest("age").alias("age_from"), F.max("age").alias("age_to"), distinct("gender").alias("genders"),
        distinct("race").alias("races"), smallest("zip_code").alias("zip_from"), F.max("zip_code").alias("zip_to"),
        *(F.sum(c).alias(c) for c in ("people", "responses", "activities")), F.min("_first").alias("_first"))
    return dense_ids(stage(groups), ["_first"], "group_no").select(
        F.col("group_no").cast("int").alias("group_no"), "age_from", "age_to", "genders", "races", "zip_from", "zip_to",
        "people", "responses", "activities")
