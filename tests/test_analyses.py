"""Approximate analyses against exact computations over the same rows."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from carestar.functions import parse as P
from carestar.functions import text as X
from carestar.jobs import analyses
from carestar.plans import analysis as A
from carestar.plans.cleaning import ACTIVITY_SENTINELS, RATINGS
from carestar.session import stager
from carestar.sources.feeds import ACTIVITY, read_feed


def test_approx_distinct_participants_close_to_exact(spark, small_dir):
    approx = {r.month: r.participants for r in analyses.approx_distinct_participants(spark, small_dir).collect()}
    exact = {
        r.month: r.n for r in analyses.participant_months(spark, small_dir).groupBy("month").agg(
            F.count_distinct("key").alias("n")).collect()
    }
    assert set(approx) == set(exact)
    for month, n in exact.items():
        # 1% relative standard deviation; allow five of them.
        assert abs(approx[month] - n) <= max(1.0, 0.05 * n), (month, approx[month], n)


def test_approx_vitals_quantiles_match_exact_ranks(spark, small_dir):
    got = {r.month: r for r in analyses.approx_vitals_quantiles(spark, small_dir).collect()}
    a = read_feed(spark, small_dir, ACTIVITY)
    sbp = F.when(~F.col("systolic_blood_pressure").isin(*ACTIVITY_SENTINELS), X.null_tokens("systolic_blood_pressure"))
    rows = a.select(
        P.month_start(P.parse_date(X.null_tokens("date_of_activity"), P.MDY)).alias("month"),
        P.to_number(sbp).cast("double").alias("v"),
    ).where(F.col("month").isNotNull() & F.col("v").isNotNull()).collect()
    by_month: dict = {}
    for r in rows:
        by_month.setdefault(r.month, []).append(r.v)
    assert set(got) == set(by_month)
    for month, values in by_month.items():
        values.sort()
        n = len(values)
        assert got[month].readings == n
        for q, value in ((0.5, got[month].p50), (0.9, got[month].p90)):
            # The smallest value with at least q of the readings at or below it.
            exact = values[max(0, math.ceil(q * n) - 1)]
            assert value == exact, (month, q, value, exact)


ATTRIBUTES = ("first_name", "last_name", "phone_number", "age", "gender", "race", "zip_code")
FORM = "key string, export_id long, record_no long, first_name string, last_name string, phone_number string, " \
       "age int, gender string, race string, zip_code string"


def test_profile_versions_equal_exports_applied_in_turn(spark):
    rng = random.Random(4)
    forms = [
        (rng.choice(["a@x.org", "b@x.org", "c@x.org", None]), i // 12, i, *[rng.choice([None, None, "Ann", "ann "]) for _ in range(3)],
         rng.choice([None, None, 40, 41]), *[rng.choice([None, None, None, "x"]) for _ in range(3)])
        for i in range(1, 120)]
    stored = [(1, "a@x.org", "Ann", None, None, 40, None, None, None), (2, "quiet@x.org", *[None] * 7)]
    people = "profile_id long, email string, " + FORM.split("record_no long, ")[1]
    ids = {"a@x.org": 1, "quiet@x.org": 2, "b@x.org": 3, "c@x.org": 4}
    found = A.profile_versions(
        spark.createDataFrame(stored, people), spark.createDataFrame(forms, FORM),
        spark.createDataFrame([(i, e) for e, i in ids.items()], "profile_id long, email string"))

    states = {row[0]: [(None, list(row[2:]))] for row in stored}
    for export in range(10):
        now = {}
        for key, _, _, *values in (f for f in forms if f[1] == export and f[0]):
            history = states.get(ids[key])
            state = now.setdefault(ids[key], list(history[-1][1]) if history else [None] * 7)
            state[:] = [new if new is not None else old for new, old in zip(values, state)]
        for person, state in now.items():
            history = states.setdefault(person, [])
            if not history or history[-1][1] != state:
                history.append((export, state))
    expected = {
        (person, i + 1, start, history[i + 1][0] if i + 1 < len(history) else None, *state)
        for person, history in states.items() for i, (start, state) in enumerate(history)}
    assert {tuple(r) for r in found.collect()} == expected
    assert found.count() == len(expected) > 20


def test_ratings_before_and_after_activity(spark):
    day = dt.date(2025, 3, 1)
    activities = spark.createDataFrame(
        [(1, day), (1, dt.date(2025, 5, 1)), (2, None), (3, day), (None, day)], "profile_id long, date_of_activity date")
    responses = spark.createDataFrame([
        (1, dt.datetime(2025, 3, 1, 23, 0), 2, 3, None, 99), (1, dt.datetime(2025, 2, 1), 3, None, None, 4),
        (1, dt.datetime(2025, 3, 2), 5, None, 4, 4), (2, dt.datetime(2025, 3, 2), 5, 5, 5, 5),
        (3, dt.datetime(2025, 3, 2), 5, 5, 5, 5), (None, dt.datetime(2025, 1, 2), 5, 5, 5, 5),
    ], "profile_id long, timestamp timestamp_ntz, " + ", ".join(f"{r} int" for r in RATINGS))
    rows = A.ratings_before_after_activity(responses, activities.union(activities)).collect()
    assert sorted(tuple(r) for r in rows) == [
        (1, "health_self_assessment", day, 2, 1, 2.5, 5.0), (1, "physical_self_assessment", day, 1, 1, 4.0, 4.0)]


def test_overlapping_entries_across_days_and_copies(spark, scratch_dir):
    def entry(n, email, start, end, project="p"):
        return (n, 1, email, project, *start.split(" ", 1), *end.split(" ", 1))

    rows = [
        # Two days and a half in one entry hold short ones of later days.
        entry(1, "Sam@x.org", "01/06/2025 09:00:00 AM", "01/08/2025 09:00:00 PM"),
        entry(2, " sam@x.org ", "01/07/2025 09:00:00 AM", "01/07/2025 10:00:00 AM"),
        entry(3, "sam@x.org", "01/08/2025 08:00:00 PM", "01/08/2025 10:00:00 PM"),
        entry(4, "sam@x.org", "01/08/2025 10:00:00 PM", "01/08/2025 11:00:00 PM"),  # only touches
        entry(5, "sam@x.org", "01/09/2025 10:00:00 AM", "01/09/2025 11:00:00 AM"),
        entry(6, "sam@x.org", "01/09/2025 10:00:00 AM", "01/09/2025 11:00:00 AM"),  # a copy
        entry(7, "kim@x.org", "01/09/2025 10:00:00 AM", "01/09/2025 11:00:00 AM"),
        entry(8, "kim@x.org", "01/09/2025 10:00:00 AM", "01/09/2025 11:00:00 AM", "other"),
        entry(9, "kim@x.org", "01/09/2025 10:00:00 AM", "01/09/2025 10:00:00 AM", "empty"),
        entry(10, "kim@x.org", "2025-01-09 10:00:00 AM", "01/09/2025 10:30:00 AM", "no date"),
    ]
    df = spark.createDataFrame(rows, "record_no long, export_id long, email string, project string, start_date string, "
                                     "start_time string, end_date string, end_time string")
    found = A.overlapping_entries(df, stager(spark, "overlaps")).collect()
    assert sorted(tuple(r) for r in found) == [
        ("kim@x.org", dt.datetime(2025, 1, 9, 10), dt.datetime(2025, 1, 9, 11), 2, 2.0, 1.0),
        ("sam@x.org", dt.datetime(2025, 1, 6, 9), dt.datetime(2025, 1, 8, 22), 3, 63.0, 2.0),
    ]


def test_copies_of_records_are_found_without_moving_their_texts(spark, shuffled_columns):
    rows = [(1, 1, "a", None), (2, 1, "a", ""), (3, 2, "a", None), (4, 2, None, "a"), (5, 3, "a", None), (6, 3, "a1:b", "c"), (7, 3, "a", "b1:c")]
    found = A.duplicate_records(spark.createDataFrame(rows, "record_no long, export_id long, description string, task string"), "timesheet")
    assert sorted(found.collect()) == [("timesheet", 3, 2, 1), ("timesheet", 5, 3, 1)]
    moved = shuffled_columns(found)
    assert "record_no" in moved and not moved & {"description", "task"}


def test_overlapping_entries_move_no_descriptions(spark, shuffled_columns):
    day = ("01/02/2024", "09:00:00 AM", "01/02/2024", "10:00:00 AM")
    rows = [(1, 1, "a@staff.example", *day, "visit"), (2, 1, "a@staff.example", *day, "call"), (3, 2, "a@staff.example", *day, "call")]
    df = spark.createDataFrame(
        rows, "record_no long, export_id long, email string, start_date string, start_time string, end_date string, end_time string, description string")
    staged = []
    found = A.overlapping_entries(df, lambda spans: staged.append(spans) or spans).collect()
    assert [(r.entries, r.excess_hours) for r in found] == [(2, 1.0)]
    moved = shuffled_columns(staged[0])
    assert "email" in moved and "description" not in moved
