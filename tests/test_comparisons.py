"""Similar people, new levels and combinations against brute force. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

import numpy as np
import pytest

from carestar.operators.levels import level_starts, weekly_levels
from carestar.plans.combinations import frequent_combinations, people_items
from carestar.plans.comparison import add_nearest, add_scores, matching_balance, rated_people

DAY = dt.datetime(2024, 3, 1, 12)


def test_ratings_count_after_the_first_activity(spark):
    profiles = spark.createDataFrame(
        [(1, 30, " Female", None), (2, 40, None, "White/Caucasian"), (3, None, "M", "White"), (4, 50, "M", "Black"), (5, 20, "M", "Black")],
        "profile_id long, age int, gender string, race string")
    days = [(1, -3, 1), (1, 0, 2), (1, 1, 4), (1, 2, 5), (1, 3, 9), (2, 0, 3), (2, 0, None), (3, 5, 5), (4, -1, 5), (None, 1, 1)]
    responses = spark.createDataFrame(
        [(p, DAY + dt.timedelta(d), r) for p, d, r in days], "profile_id long, timestamp timestamp_ntz, health_self_assessment int")
    activities = spark.createDataFrame(
        [(1, DAY.date()), (1, None), (1, DAY.date() + dt.timedelta(9)), (2, None), (4, DAY.date()), (None, DAY.date())],
        "profile_id long, date_of_activity date")
    found = {tuple(r) for r in rated_people(profiles, responses, activities).collect()}
    assert found == {(1, 30, "f", None, True, 4.5), (2, 40, None, "white", False, 3.0)}


def test_scores_fit_and_matches_are_the_nearest(spark):
    rng = random.Random(4)
    rows = []
    for i in range(1500):
        age, gender, race = rng.randrange(18, 90), rng.choice(["F", "M", None]), rng.choice(["White", "Black", "", None])
        joins = 0.1 + 0.4 * (age > 60) + 0.3 * (gender == "F")
        rows.append((i, age, gender, race, rng.random() < joins, rng.uniform(1, 5)))
    people = spark.createDataFrame(rows, "profile_id long, age int, gender string, race string, participant boolean, rating double")
    found = [r.asDict() for r in add_nearest(add_scores(people)).collect()]
    assert len(found) == len(rows)

    share = np.mean([r["participant"] for r in found])
    error = np.mean([(r["score"] - r["participant"]) ** 2 for r in found])
    assert abs(np.mean([r["score"] for r in found]) - share) < 0.01 and error < 0.95 * share * (1 - share)
    assert len({(r["age"], r["gender"], r["race"], r["score"]) for r in found}) == len({(r["age"], r["gender"], r["race"]) for r in found})

    others = [r for r in found if not r["participant"]]
    for r in found:
        best = min(others, key=lambda o: (abs(o["score"] - r["score"]), o["profile_id"]))["profile_id"] if r["participant"] else None
        assert r["match_profile_id"] == best

    matched = spark.createDataFrame([tuple(r.values()) for r in found], people.schema.simpleString()[7:-1] + ",score:double,match_profile_id:long")
    balance = {(r["attribute"], r["value"]): r for r in matching_balance(matched).collect()}
    by_id = {r["profile_id"]: r for r in found}
    matches = [by_id[r["match_profile_id"]] for r in found if r["participant"]]
    assert balance["age", None]["matches"] == pytest.approx(np.mean([m["age"] for m in matches]))
    assert balance["rating", None]["others"] == pytest.approx(np.mean([o["rating"] for o in others]))
    assert balance["gender", "F"]["matches"] == pytest.approx(np.mean([m["gender"] == "F" for m in matches]))
    gap = lambda group: abs(balance["age", None]["participants"] - balance["age", None][group])
    assert gap("matches") < gap("others") / 2


def test_nobody_and_only_participants(spark):
    schema = "profile_id long, age int, gender string, race string, participant boolean, rating double"
    assert add_nearest(add_scores(spark.createDataFrame([], schema))).collect() == []
    alike = spark.createDataFrame([(1, 30, "F", None, True, 2.0), (2, 50, None, None, True, 3.0)], schema)
    assert [(r["score"], r["match_profile_id"]) for r in add_nearest(add_scores(alike)).collect()] == [(1.0, None)] * 2


def cheapest(series: list[float]) -> list[int]:
    """The cheapest cutting by trying all of them."""
    n = len(series)
    if n < 8:
        return [0]
    cut = 3 * math.log(n) * np.mean(np.diff(series) ** 2) / 2
    tried = []
    for cuts in range(n // 4):
        for at in combinations(range(4, n - 3), cuts):
            ends = [0, *at, n]
            if min(np.diff(ends)) >= 4:
                tried.append((sum(np.var(series[a:b]) * (b - a) for a, b in zip(ends, ends[1:])) + cuts * cut, cuts, at))
    lowest = min(tried)[0]
    return [0, *min((c, at) for cost, c, at in tried if cost <= lowest * (1 + 1e-6) + 1e-9)[1]]


def test_new_levels_equal_trying_all_cuttings():
    rng = np.random.default_rng(5)
    cut = 0
    for case in range(60):
        levels = np.repeat(rng.integers(0, 12, 5), rng.integers(2, 7, 5)).astype(float)
        series = levels + rng.normal(0, rng.choice([0, 0.5, 2]), len(levels)) if case % 3 else np.round(levels / 6)
        found = level_starts(series)
        assert found == cheapest(list(series)), series
        cut += len(found) > 1
    assert cut > 15
    assert level_starts(np.full(300, 0.1)) == [0]


def test_weeks_without_hours_are_zero(spark):
    monday = dt.date(2024, 1, 1)
    rows = [(monday + dt.timedelta(7 * w), 1, 10.0 + w % 2) for w in range(10)] + [(monday + dt.timedelta(7 * 19), 2, 5.0), (monday, None, 1.0)]
    found = weekly_levels(spark.createDataFrame(rows, "week_start date, org_id long, hours double")).orderBy("org_id", "period_start").collect()
    assert [tuple(r) for r in found] == [
        (1, monday, monday + dt.timedelta(63), 10, 10.5), (1, monday + dt.timedelta(70), monday + dt.timedelta(133), 10, 0.0),
        (2, monday + dt.timedelta(133), monday + dt.timedelta(133), 1, 5.0)]
    assert weekly_levels(spark.createDataFrame([], "week_start date, org_id long, hours double")).collect() == []


def test_combinations_equal_counting_all_of_them(spark):
    rng = random.Random(6)
    cell = lambda names: rng.choice([None, "", ", ".join(rng.choices(names, k=4)), rng.choice(names) + " ,, " + rng.choice(names)])
    responses = [(rng.choice([None, *range(150)]), cell(["Labs", "labs", "Nutrition", "Dental"])) for _ in range(200)]
    activities = [(rng.choice([None, *range(150)]), cell(["Sleep", "Labs", "Smoking"])) for _ in range(200)]
    has: dict[int, set[str]] = {}
    for kind, rows in (("service", responses), ("topic", activities)):
        for person, names in rows:
            for name in (names or "").split(","):
                if person is not None and name.strip():
                    has.setdefault(person, set()).add(f"{kind}: {name.strip()}")
    names = sorted(set().union(*has.values()))
    want = {}
    for size in range(2, len(names) + 1):
        for items in combinations(names, size):
            people = sum(set(items) <= own for own in has.values())
            if people and people * 100 >= 2 * len(has):
                want[items] = (people, people / len(has))
    baskets = people_items(spark.createDataFrame(responses, "profile_id long, services_provided string"),
                           spark.createDataFrame(activities, "profile_id long, topics_of_interest string"))
    found = frequent_combinations(baskets).collect()
    assert len(found) == len(want) and {tuple(r["items"]): (r["people"], r["share"]) for r in found} == want
    assert frequent_combinations(baskets.limit(0)).collect() == []
