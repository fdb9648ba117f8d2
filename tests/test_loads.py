"""All-or-nothing export loads over a small data folder built here.

The people, emails and organizations below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from carestar.jobs.cleaning import conform_types
from carestar.jobs.loading import all_or_nothing_load, orphan_counts
from carestar.plans.erasure import erase_and_count, erase_people, people_counts
from carestar.plans.loads import load_activity, load_feeds, new_warehouse
from carestar.plans.warehouse import TABLES
from carestar.sources.feeds import (
    EXPORT_LOG_SCHEMA,
    FEED_COLUMNS,
    FEED_TABLES,
    ORGANIZATION_SCHEMA,
    PROFILE_SCHEMA,
    feed_schema,
)

LOAD_TIME = dt.datetime(2026, 1, 1)


def _feed_rows(feed, rows):
    out = []
    for record_no, export_id, cells in rows:
        out.append((record_no, export_id, *[cells.get(c) for c in FEED_COLUMNS[feed]]))
    return out


def _entry(**cells):
    base = {
        "project": "Outreach", "description": "visit", "task": "Visit", "user": "Sam", "email": "sam@x.org",
        "tags": "Health, Food", "billable": "Yes", "invoiced": "no", "start_date": "01/06/2025",
        "start_time": "09:00:00 AM", "end_date": "01/06/2025", "end_time": "10:30:00 AM",
        "duration_h": "01:30:00", "duration_decimal": "1.5", "billable_rate_usd": "20",
        "billable_amount_usd": "30", "approval": "Approved", "collaborated_entity": "Food Bank, Youth Club",
    }
    base.update(cells)
    return base


def _form(**cells):
    base = {
        "timestamp": "1/6/2025 9:05:00", "date_of_activity": "1/6/2025", "first_name": "Ann",
        "last_name": "Lee", "e_mail": "ann@x.org", "age": "41.9", "gender": "F",
        "organization_affiliation": "First Church", "systolic_blood_pressure": "120",
        "diastolic_blood_pressure": "80", "interested_in_continuing": "Yes",
    }
    base.update(cells)
    return base


def _response(**cells):
    base = {
        "timestamp": "1/7/2025 10:00:00", "email_address": "cy@x.org", "name": "Cy Day",
        "health_self_assessment": "4", "survey_interest": "Yes", "clinical_trial_interest": "Maybe",
    }
    base.update(cells)
    return base


@pytest.fixture()
def data_dir(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "data")
    feeds = {
        "timesheet": [
            (1, 10, _entry()),
            (2, 10, _entry(tags="food,, HEALTH ", collaborated_entity="youth club")),
            (3, 11, _entry(start_date="2025-01-06")),  # blocks export 11
            (4, 11, _entry()),
            (5, 12, _entry(collaborated_entity=None, tags=None, approved_by=None)),
        ],
        "activity": [
            (1, 20, _form()),
            (2, 20, _form(e_mail=" ANN@x.org\t", last_name="Smith", age="Not taken at this event", race="Asian")),
            (3, 20, _form(e_mail="none@none.com", organization_affiliation="first church ")),
            (4, 21, _form(date_of_activity="2/30/2025")),  # blocks export 21
            (5, 22, _form(e_mail="bo@x.org", first_name="Bo", organization_affiliation="New Hope")),
        ],
        "survey": [
            (1, 30, _response()),
            (2, 30, _response(email_address=" None@None.com ")),
            (3, 30, _response(email_address="ann@x.org", name="Annie Lee")),
            (4, 31, _response(timestamp=None)),  # blocks export 31
        ],
    }
    for feed, rows in feeds.items():
        spark.createDataFrame(_feed_rows(feed, rows), feed_schema(feed)).write.parquet(
            os.path.join(folder, f"{FEED_TABLES[feed]}.parquet"))
    spark.createDataFrame(
        [(1, "Ann", "Lee", "ann@x.org", None, 40, None, None, None, None, None)], PROFILE_SCHEMA
    ).write.parquet(os.path.join(folder, "prior_profiles.parquet"))
    spark.createDataFrame(
        [(1, "First Church", "Church", "Active", None), (2, "Food Bank", "Community Partner", "Active", None)],
        ORGANIZATION_SCHEMA,
    ).write.parquet(os.path.join(folder, "prior_organizations.parquet"))
    day, at = dt.date(2025, 1, 1), dt.datetime(2025, 2, 1)
    log = [(e, f, f"{f}_{e}.csv", day, day, at, None, None) for f, ids in
           (("timesheet", (10, 11, 12)), ("activity", (20, 21, 22)), ("survey", (30, 31))) for e in ids]
    spark.createDataFrame(log, EXPORT_LOG_SCHEMA).write.parquet(os.path.join(folder, "export_log.parquet"))
    return folder


def test_full_load_accepts_or_rejects_whole_exports(spark, data_dir, scratch_dir):
    wh = new_warehouse(spark, data_dir, os.path.join(scratch_dir, "wh"))
    load_feeds(wh, data_dir, load_time=LOAD_TIME)

    status = {r.export_id: (r.status, r.fact_rows) for r in wh.commits().where(F.col("export_id").isNotNull()).collect()}
    assert status == {
        10: ("loaded", 2), 11: ("rejected", 0), 12: ("loaded", 1),
        20: ("loaded", 3), 21: ("rejected", 0), 22: ("loaded", 1),
        30: ("loaded", 3), 31: ("rejected", 0),
    }

    main = {r.record_no: r for r in wh.table_with_load_id("clockify_main").collect()}
    assert sorted((r.id, k) for k, r in main.items()) == [(1, 1), (2, 2), (3, 5)]
    assert main[1].start_datetime == dt.datetime(2025, 1, 6, 9, 0)
    assert main[5].approved_by == "Unknown" and main[5].billable is True and main[1].approval is True

    tags = sorted((r.row_id, r.tag) for r in wh.table("clockify_tags").collect())
    assert tags == [(1, "Food"), (1, "Health"), (2, ""), (2, "HEALTH"), (2, "food")]

    orgs = {r.org_id: (r.org_name, r.org_type) for r in wh.table("organizations").collect()}
    assert orgs == {
        1: ("First Church", "Church"), 2: ("Food Bank", "Community Partner"),
        3: ("Youth Club", "Community Partner"), 4: ("New Hope", "Church"),
    }
    links = sorted((r.row_id, r.org_id) for r in wh.table("clockify_entities").collect())
    assert links == [(1, 2), (1, 3), (2, 3)]

    profiles = {r.email: r for r in wh.table("profiles").collect()}
    # In activity forms the placeholder email is an ordinary key; surveys keep it anonymous.
    assert set(profiles) == {"ann@x.org", "none@none.com", "bo@x.org", "cy@x.org"}
    ann = profiles["ann@x.org"]
    assert (ann.profile_id, ann.last_name, ann.age, ann.race) == (1, "Smith", 41, "Asian")
    assert [profiles[e].profile_id for e in ("none@none.com", "bo@x.org", "cy@x.org")] == [2, 3, 4]
    # The survey never changes a stored profile's names.
    assert ann.first_name == "Ann"

    mim = sorted((r.activity_id, r.profile_id, r.organization_id) for r in wh.table("mim").collect())
    assert mim == [(1, 1, 1), (2, 1, 1), (3, 2, 1), (4, 3, 4)]
    responses = sorted((r.response_id, r.profile_id) for r in wh.table("client_satisfaction").collect())
    assert responses == [(1, 4), (2, None), (3, 1)]

    rejected = sorted((r.export_id, r.record_no, r.column_name, r.rule) for r in wh.rejections().collect())
    assert rejected == [
        (11, 3, "start_date", "unparseable"), (21, 4, "date_of_activity", "unparseable"),
        (31, 4, "timestamp", "missing"),
    ]
    orphans = orphan_counts({t: wh.table(t) for t in TABLES})
    assert all(r.orphans == 0 for r in orphans.collect())


def test_rerun_repeats_nothing(spark, data_dir, scratch_dir):
    wh = new_warehouse(spark, data_dir, os.path.join(scratch_dir, "wh"))
    load_feeds(wh, data_dir, load_time=LOAD_TIME)
    before = {t: wh.table(t).count() for t in TABLES}
    commits = wh.commits().count()
    load_feeds(wh, data_dir, load_time=LOAD_TIME)
    assert {t: wh.table(t).count() for t in TABLES} == before
    # Each rerun feed commits an empty batch (no export rows).
    assert wh.commits().where(F.col("export_id").isNotNull()).count() == commits - 1


def test_uncommitted_batch_is_invisible(spark, data_dir, scratch_dir):
    wh = new_warehouse(spark, data_dir, os.path.join(scratch_dir, "wh"))
    # Files written without a commit record, as an attempt that died midway leaves them.
    stray = wh.table_with_load_id("mim").limit(0).unionByName(
        spark.createDataFrame([(99,)], "activity_id long"), allowMissingColumns=True)
    wh.append("mim", stray, wh.new_batch())
    assert wh.table("mim").count() == 0


def test_each_export_adds_to_all_its_tables_or_to_none(spark, data_dir):
    found = {(r.export_id, r.table_name): r.rows_added for r in all_or_nothing_load(spark, data_dir).collect()}
    assert set(found) == {(e, t) for e in (10, 11, 12, 20, 21, 22, 30, 31) for t in TABLES}
    assert {k: n for k, n in found.items() if n} == {
        (10, "clockify_main"): 2, (10, "clockify_tags"): 5, (10, "clockify_entities"): 3, (10, "organizations"): 1,
        (12, "clockify_main"): 1,
        (20, "mim"): 3, (20, "profiles"): 1, (22, "mim"): 1, (22, "profiles"): 1, (22, "organizations"): 1,
        (30, "client_satisfaction"): 3, (30, "profiles"): 1,
    }


def test_orphans_are_counted(spark, data_dir, scratch_dir):
    wh = new_warehouse(spark, data_dir, os.path.join(scratch_dir, "wh"))
    load_feeds(wh, data_dir, load_time=LOAD_TIME)
    tables = {t: wh.table(t) for t in TABLES}
    tables["profiles"] = tables["profiles"].where("email <> 'ann@x.org'")
    assert sorted(r.orphans for r in orphan_counts(tables).collect()) == [0, 0, 0, 0, 1, 2]


def test_cells_beyond_the_declared_types_are_listed(spark, scratch_dir):
    rows = [
        (1, 1, _form(systolic_blood_pressure="999.99", weight="9999.99", learning_outcome="x" * 255, zip_code="1234567890")),
        (2, 1, _form(systolic_blood_pressure="999.995", weight="-10000", heart_rate="1e3", learning_outcome="x" * 256)),
        (3, 2, _form(zip_code="12345678901", gender="g" * 51, heart_rate="fast")),
    ]
    spark.createDataFrame(_feed_rows("activity", rows), feed_schema("activity")).write.parquet(
        os.path.join(scratch_dir, f"{FEED_TABLES['activity']}.parquet"))
    assert sorted(tuple(r) for r in conform_types(spark, scratch_dir).collect()) == [
        (2, "heart_rate", "overflow"), (2, "learning_outcome", "too_long"), (2, "systolic_blood_pressure", "overflow"),
        (2, "weight", "overflow"), (3, "gender", "too_long"), (3, "zip_code", "too_long")]


def _requests(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "profile_id long")


def test_erased_people_stay_countable_and_do_not_come_back(spark, data_dir, scratch_dir):
    wh = new_warehouse(spark, data_dir, os.path.join(scratch_dir, "wh"))
    load_feeds(wh, data_dir, load_time=LOAD_TIME)
    ids = {r.email: r.profile_id for r in wh.table("profiles").collect()}
    last = max(ids.values())
    gone = {e for e, i in ids.items() if i in (ids["ann@x.org"], last)}
    others = {t: wh.table(t).collect() for t in ("organizations", "clockify_main")}
    facts = {t: wh.table(t).collect() for t in ("mim", "client_satisfaction")}

    requests = _requests(spark, ids["ann@x.org"], last, last, None, 999)
    counts = {r.table_name: tuple(r)[1:] for r in erase_and_count(wh, requests).collect()}
    lost = {t: sum(r.profile_id in (ids["ann@x.org"], last) for r in rows) for t, rows in facts.items()}
    unnamed = {t: sum(r.profile_id is None for r in rows) for t, rows in facts.items()}
    assert counts == {"profiles": (len(ids), len(ids) - 2, 0, 0)} | {
        t: (len(rows), len(rows), unnamed[t], unnamed[t] + lost[t]) for t, rows in facts.items()}
    assert lost["mim"] and others == {t: wh.table(t).collect() for t in others}
    # No earlier snapshot holds them either, and this warehouse wrote all the old files itself.
    assert not gone & {r.email for r in wh.history("profiles").collect()} and wh.superseded_folders() == []

    before = sorted(map(tuple, people_counts(wh).collect()))
    assert erase_people(wh, requests) == [] and sorted(map(tuple, people_counts(wh).collect())) == before

    forms = [(90, 29, _form(learning_outcome="mine")), (91, 29, _form(e_mail="new@x.org", learning_outcome="kept"))]
    load_activity(wh, spark.createDataFrame(_feed_rows("activity", forms), feed_schema("activity")), load_time=LOAD_TIME)
    profiles = {r.email: r.profile_id for r in wh.table("profiles").collect()}
    assert set(profiles) == set(ids) - gone | {"new@x.org"} and profiles["new@x.org"] == last + 1
    added = {r.record_no: (r.profile_id, r.learning_outcome) for r in wh.table_with_load_id("mim").where("load_id = 29").collect()}
    assert added == {90: (None, None), 91: (last + 1, "kept")}


def test_an_erasure_without_its_commit_changes_nothing(spark, data_dir, scratch_dir, monkeypatch):
    wh = new_warehouse(spark, data_dir, os.path.join(scratch_dir, "wh"))
    load_feeds(wh, data_dir, ("activity",), load_time=LOAD_TIME)
    before = sorted(map(tuple, people_counts(wh).collect()))
    with monkeypatch.context() as stopped:
        stopped.setattr(wh, "commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            erase_people(wh, _requests(spark, 1))
    assert sorted(map(tuple, people_counts(wh).collect())) == before
    # Another process finds files that it didn't write; it names them and leaves them alone.
    later = type(wh)(spark, wh.root)
    left = erase_people(later, _requests(spark, 1))
    assert left and all(os.path.isdir(folder) for folder in left)
    assert 1 not in {r.profile_id for r in later.table("profiles").collect()}


def test_long_texts_are_written_once_before_the_facts(spark, data_dir, scratch_dir, monkeypatch):
    wh = new_warehouse(spark, data_dir, os.path.join(scratch_dir, "wh"))
    stage, staged = wh.stage, []
    monkeypatch.setattr(wh, "stage", lambda df, name, token: staged.extend(df.columns) or stage(df, name, token))
    load_feeds(wh, data_dir, ("activity", "survey"), load_time=LOAD_TIME)
    for text in ("learning_outcome", "topics_of_interest", "medical_needs_met_narrative", "overall_impression"):
        assert staged.count(text) == 1
