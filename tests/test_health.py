"""Health reports against nested loops and a worked example. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from carestar.plans.health import blood_pressure_follow_up, dropout_curve, vitals_at_response

FORM = "activity_id long, profile_id long, date_of_activity date, systolic_blood_pressure decimal(5,2), " \
       "diastolic_blood_pressure decimal(5,2), heart_rate decimal(5,2), weight decimal(6,2)"
START = dt.date(2024, 1, 1)


@pytest.fixture(scope="module")
def forms():
    rng = random.Random(1)
    value = lambda low, high: rng.choice([None, Decimal(rng.randrange(low, high))])
    return [(i, rng.choice([None, 1, 1, 1, 2, 3, 4, 5]), rng.choice([None, *[START + dt.timedelta(rng.randrange(200))] * 9]),
             value(100, 170), value(60, 110), value(50, 99), value(50, 120)) for i in range(400)]


def test_last_vitals_equal_a_nested_loop(spark, forms):
    rng = random.Random(2)
    asked = [(i, rng.choice([None, 1, 1, 2, 3, 4, 5, 6]), dt.datetime(2023, 12, 20, 9) + dt.timedelta(rng.randrange(230))) for i in range(300)]
    want = set()
    for i, person, at in asked:
        known = [f for f in forms if person and f[1] == person and f[2] and f[2] <= at.date() and any(v is not None for v in f[3:])]
        last = max(known, key=lambda f: (f[2], f[0]), default=None)
        want.add((i, person, last[0], *last[3:], (at.date() - last[2]).days) if last else (i, person, *[None] * 6))
    found = vitals_at_response(
        spark.createDataFrame(asked, "response_id long, profile_id long, timestamp timestamp_ntz"), spark.createDataFrame(forms, FORM))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(asked) and set(rows) == want


def test_dropout_curve_of_a_worked_example(spark):
    """Stays of 0, 10, 10 and 30 days; one of 10 and the one of 30 are still active."""
    days = {1: [0], 2: [0, 4, 10], 3: [190, 200, 200], 4: [170, 200], 5: [None]}
    rows = [(p, None if d is None else START + dt.timedelta(d)) for p, ds in days.items() for d in ds] + [(None, START)]
    forms = spark.createDataFrame(rows, "profile_id long, date_of_activity date")
    curve = [tuple(r) for r in dropout_curve(forms).orderBy("days").collect()]
    assert curve == [(0, 4, 1, 0, 0.75), (10, 3, 1, 1, pytest.approx(0.5)), (30, 1, 0, 1, pytest.approx(0.5))]
    assert dropout_curve(forms.limit(0)).collect() == []


def test_high_readings_in_a_row_equal_counting_back(spark, forms):
    people = [(p, "none@none.com" if p == 5 else f"p{p}@mail.test", None, "L", "1") for p in range(1, 7)]
    want = set()
    for p, *contact in people[:4]:
        readings = sorted((f for f in forms if f[1] == p and None not in f[2:5]), key=lambda f: (f[2], f[0]), reverse=True)
        high = [f[3] >= 140 or f[4] >= 90 for f in readings]
        run = readings[: high.index(False) if False in high else len(high)]
        if run:
            want.add((p, *contact, run[0][2], run[0][3], run[0][4], len(run), run[-1][2]))
    found = blood_pressure_follow_up(spark.createDataFrame(forms, FORM), spark.createDataFrame(
        people, "profile_id long, email string, first_name string, last_name string, phone_number string"))
    assert want and {tuple(r) for r in found.collect()} == want
