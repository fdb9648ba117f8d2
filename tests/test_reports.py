"""Reports with averages and hour shares, on small tables with written-out results."""

from __future__ import annotations

from decimal import Decimal

import pytest

from carestar.plans import analysis as A
from carestar.plans import reports as R


@pytest.fixture(scope="module")
def tables(spark):
    """Two people, three organizations and the hours spent with them; all made up for the test."""
    entries = [(1, "Outreach", "Visit", Decimal("3.00")), (2, "Outreach", "Visit", Decimal("1.00")), (3, None, None, None)]
    # Entry 1 names organization 10 twice; entry 2 names none.
    links = [(1, 10), (1, 10), (1, 11), (3, 10)]
    activities = [(1, 1, 10, Decimal("120.00"), None), (2, 1, 10, Decimal("130.00"), Decimal("70.00")), (3, None, 12, None, None)]
    return {
        "entries": spark.createDataFrame(entries, "id long, project string, task string, duration_decimal decimal(10,2)"),
        "links": spark.createDataFrame(links, "row_id long, org_id long"),
        "orgs": spark.createDataFrame([(10, "Food Bank"), (11, "Youth Club"), (12, "New Hope")], "org_id long, org_name string"),
        "profiles": spark.createDataFrame([(1, "F", None, 39), (2, "M", "Asian", 40)], "profile_id long, gender string, race string, age int"),
        "activities": spark.createDataFrame(
            activities, "activity_id long, profile_id long, organization_id long, systolic_blood_pressure decimal(5,2), "
                        "heart_rate decimal(5,2)").selectExpr(
            "*", "cast(null as decimal(5,2)) as diastolic_blood_pressure", "cast(null as decimal(6,2)) as weight"),
    }


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_workforce_allocation_splits_hours_over_distinct_organizations(tables):
    assert rows(R.workforce_allocation(tables["entries"], tables["links"], tables["orgs"])) == sorted([
        (10, "Food Bank", "Outreach", "Visit", 1.5, 1), (11, "Youth Club", "Outreach", "Visit", 1.5, 1),
        (None, None, "Outreach", "Visit", 1.0, 1), (10, "Food Bank", None, None, None, 1)], key=repr)


def test_activity_outcomes_keep_activities_without_a_person(tables):
    assert rows(R.activity_outcomes(tables["activities"], tables["profiles"])) == sorted([
        ("F", None, 30, 2, 1, 125.0, None, 70.0, None), (None, None, None, 1, 0, None, None, None, None)], key=repr)


def test_organization_engagement_lists_every_organization(tables):
    found = A.organization_engagement(tables["orgs"], tables["activities"], tables["entries"], tables["links"])
    assert rows(found) == [(10, "Food Bank", 2, 1, 2, 1.5), (11, "Youth Club", 0, 0, 1, 1.5), (12, "New Hope", 1, 0, 0, 0.0)]


def test_fact_overview_leaves_absent_keys_empty(spark):
    entries = spark.createDataFrame([(1, "a\nb")], "id long, description string").selectExpr(
        "*", "timestamp_ntz'2025-01-06 09:00:00' as start_datetime")
    activities = spark.createDataFrame([(1, 5, 7, None)], "activity_id long, profile_id long, organization_id long, learning_outcome string")
    responses = spark.createDataFrame([(1, None, " x ")], "response_id long, profile_id long, medical_needs_met_narrative string")
    activities, responses = (df.selectExpr("*", "cast(null as timestamp_ntz) as timestamp") for df in (activities, responses))
    found = R.fact_overview(entries, activities, responses).drop("recorded_at")
    assert rows(found) == [("activity", 1, 5, 7, None), ("survey", 1, None, None, " x "), ("timesheet", 1, None, None, "a\nb")]
