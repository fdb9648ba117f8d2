"""The publishable table keeps its promises on rows made up for the tests."""

from __future__ import annotations

import random

import pytest

from carestar.plans.demographics import publishable_demographics
from carestar.session import stager

PEOPLE = "profile_id long, age int, gender string, race string, zip_code string"
ORDER = lambda v: (v is not None, v)


def table(spark, people, answers=(), forms=()):
    facts = [spark.createDataFrame([(p,) for p in ids], "profile_id long") for ids in (answers, forms)]
    return [r.asDict() for r in publishable_demographics(spark.createDataFrame(people, PEOPLE), *facts, stager(spark, "groups")).collect()]


def inside(person, group) -> bool:
    _, age, gender, race, code = person
    between = lambda v, low, high: ORDER(low) <= ORDER(v) <= ORDER(high)
    return between(age, group["age_from"], group["age_to"]) and gender in group["genders"] and race in group["races"] and between(
        code, group["zip_from"], group["zip_to"])


@pytest.mark.parametrize("common", [0, 200])
def test_groups_are_large_separate_and_as_fine_as_possible(spark, common):
    rng = random.Random(common)
    people = [(i, rng.choice([None, -1, 5, *range(18, 90)]), rng.choice([None, "", "F", "M", "m"]), rng.choice(["White", "Black", None]),
               rng.choice([None, "9", "10001", "10002", "10003"])) for i in range(400)]
    people += [(1000 + i, 44, "F", "White", "10001") for i in range(common)]
    answers, forms = ([rng.choice([None, *range(400)]) for _ in range(n)] for n in (500, 300))
    groups = table(spark, people, answers, forms)
    assert sorted(g["group_no"] for g in groups) == list(range(1, len(groups) + 1)) and len(groups) > 15

    for person in people:
        assert sum(inside(person, g) for g in groups) == 1
    for g in groups:
        members = [p for p in people if inside(p, g)]
        ids = {p[0] for p in members}
        assert len(members) == g["people"] >= 10
        assert (g["responses"], g["activities"]) == (sum(a in ids for a in answers), sum(f in ids for f in forms))
        assert g["genders"] == sorted({p[2] for p in members}, key=ORDER) and g["races"] == sorted({p[3] for p in members}, key=ORDER)
        for column in range(1, 5):
            values = [ORDER(p[column]) for p in members]
            assert not any(10 <= sum(v <= last for v in values) <= len(values) - 10 for last in set(values))


def test_too_few_people_are_not_published(spark):
    alike = [(i, 30, "F", None, "1") for i in range(10)]
    assert table(spark, alike[:9]) == [] and table(spark, []) == []
    assert table(spark, alike) == [{"group_no": 1, "age_from": 30, "age_to": 30, "genders": ["F"], "races": [None], "zip_from": "1",
                                    "zip_to": "1", "people": 10, "responses": 0, "activities": 0}]
