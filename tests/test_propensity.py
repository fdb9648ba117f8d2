"""The continuation model, checked by held-out accuracy on participants built here."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from carestar.plans.propensity import fit_propensity, participant_features, score_propensity


def _participants(spark, n=400, seed=11):
    rng = random.Random(seed)
    acts, people = [], []
    aid = 0
    for pid in range(1, n + 1):
        visits = rng.randint(1, 12)
        keen = visits >= 6  # attendance drives the answer, with some noise
        if rng.random() < 0.1:
            keen = not keen
        for v in range(visits):
            aid += 1
            answer = keen if v == visits - 1 else rng.random() < 0.5
            if rng.random() < 0.05:
                answer = None
            sbp = None if rng.random() < 0.2 else rng.uniform(100, 160)
            acts.append((aid, pid, dt.date(2024, 1 + v % 12, 1 + v), sbp, rng.uniform(60, 90), None, rng.uniform(50, 110), answer))
        people.append((pid, rng.randint(18, 90) if rng.random() < 0.8 else None, rng.choice(["F", "M", None, " f "]), rng.choice(["A", "B", None])))
    a = spark.createDataFrame(acts, "activity_id long, profile_id long, date_of_activity date, systolic_blood_pressure double, "
                                    "diastolic_blood_pressure double, heart_rate double, weight double, interested_in_continuing boolean")
    p = spark.createDataFrame(people, "profile_id long, age int, gender string, race string")
    return a, p


def test_newest_answer_is_the_label(spark):
    a, p = _participants(spark, n=50)
    feats = participant_features(a, p).select("profile_id", "interested_in_continuing").collect()
    rows = a.collect()
    for r in feats:
        answered = sorted((x.activity_id, x.interested_in_continuing) for x in rows
                          if x.profile_id == r.profile_id and x.interested_in_continuing is not None)
        assert r.interested_in_continuing == (answered[-1][1] if answered else None)


def test_held_out_accuracy(spark):
    a, p = _participants(spark)
    feats = participant_features(a, p)
    train = feats.where(F.col("profile_id") % 4 != 0)
    held = feats.where(F.col("profile_id") % 4 == 0)
    model = fit_propensity(train)
    scored = score_propensity(model, held).where(F.col("interested_in_continuing").isNotNull()).collect()
    hits = sum((r.score >= 0.5) == r.interested_in_continuing for r in scored)
    majority = max(sum(r.interested_in_continuing for r in scored), sum(not r.interested_in_continuing for r in scored))
    assert len(scored) > 50
    assert hits / len(scored) >= 0.8
    assert hits > majority
    assert all(0.0 <= r.score <= 1.0 for r in scored)
