"""Operators checked against brute-force versions over small rows built here.

The names, emails and organizations below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

import pytest

from carestar.operators.dimensions import enrich_profiles, resolve_organizations, resolve_profiles
from carestar.operators.dimensions import attach_profile
from carestar.operators.graph import connected_components
from carestar.operators.keys import attach_ids, dense_ids
from carestar.session import stager
from carestar.sources.feeds import ORGANIZATION_SCHEMA, PROFILE_SCHEMA

LOAD_TIME = dt.datetime(2026, 1, 1)


def test_dense_ids_match_a_global_numbering(spark):
    rng = random.Random(7)
    keys = rng.sample(range(1, 10_000), 500)
    df = spark.createDataFrame([(k, k % 3) for k in keys], "k long, sub int").repartition(5)
    # Small buckets so the numbering spans many buckets and their offsets.
    got = dense_ids(df, ["k", "sub"], "id", base=40, bucket_size=37).select("k", "id").collect()
    expected = {k: 40 + i + 1 for i, k in enumerate(sorted(keys))}
    assert {r.k: r.id for r in got} == expected


@pytest.mark.parametrize("in_order", [True, False])
def test_attached_ids_are_those_given_row_by_row(spark, in_order):
    rng = random.Random(3)
    rows = [n for n in range(6_000) if not 2_500 < n < 2_900]  # a gap as a rejected export leaves it
    numbers = list(range(101, 101 + len(rows)))
    if not in_order:
        rng.shuffle(numbers)
    ids = dict(zip(rows, numbers))
    stage = stager(spark, "ids")
    df = stage(spark.createDataFrame([(n, f"text {n}") for n in rows], "n long, text string"))
    given = stage(spark.createDataFrame(list(ids.items()), "n long, id long"))
    got = attach_ids(df, given, "n", "id", stage)
    assert got.columns == ["n", "text", "id"]
    assert sorted(got.collect()) == [(n, f"text {n}", ids[n]) for n in rows]


def test_rows_in_order_get_their_ids_without_moving(spark, shuffled_columns):
    stage = stager(spark, "ids")
    df = stage(spark.range(50_000).select(F.col("id").alias("n"), F.concat(F.lit("text "), "id").alias("text")))
    given = stage(df.select("n", (F.col("n") + 7).alias("id")))
    got = attach_ids(df, given, "n", "id", stage)
    assert got.where("id = n + 7").count() == 50_000
    assert "text" not in shuffled_columns(got)


def test_dense_ids_empty_input(spark):
    df = spark.createDataFrame([], "k long")
    assert dense_ids(df, ["k"], "id").count() == 0


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_hub = {}
    for node, hub in pairs:
        by_hub.setdefault(hub, []).append(node)
    for members in by_hub.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(120)]
    pairs = [(rng.choice(nodes), f"h{rng.randrange(70)}") for _ in range(150)]
    # One hub shared by many nodes (a household phone) and a long chain.
    pairs += [(n, "hot") for n in nodes[:30]]
    pairs += [(nodes[i], f"chain{i}") for i in range(60, 100)] + [(nodes[i + 1], f"chain{i}") for i in range(60, 99)]
    node_df = spark.createDataFrame([(n,) for n in nodes], "node string")
    edge_df = spark.createDataFrame(pairs, "node string, hub string")
    got = connected_components(node_df, edge_df, stager(spark, "components-test"))
    assert {r.node: r.component for r in got.collect()} == _union_find(pairs, nodes)


def _orgs(spark, rows):
    return spark.createDataFrame(rows, ORGANIZATION_SCHEMA)


def test_resolve_organizations_adds_unseen_names_in_first_seen_order(spark):
    stored = _orgs(spark, [(5, "First Church", "Church", "Active", None), (9, "Food Bank", None, "Inactive", None)])
    names = spark.createDataFrame(
        [
            ("food bank", 1, 0), ("Youth Club", 2, 1), ("youth club", 1, 3), ("", 1, 1),
            (None, 3, 0), ("Senior Center", 2, 0), ("FIRST CHURCH", 4, 0),
        ],
        "name string, record_no long, position int",
    )
    out = resolve_organizations(stored, names, "Community Partner", F.lit(LOAD_TIME))
    rows = {r.org_id: (r.org_name, r.org_type, r.org_status, r.created_date) for r in out.collect()}
    assert rows == {
        5: ("First Church", "Church", "Active", None),
        9: ("Food Bank", None, "Inactive", None),
        10: ("youth club", "Community Partner", "Active", LOAD_TIME),
        11: ("Senior Center", "Community Partner", "Active", LOAD_TIME),
    }


def _profiles(spark, rows):
    return spark.createDataFrame(rows, PROFILE_SCHEMA)


def test_resolve_profiles_never_changes_stored_rows(spark):
    stored = _profiles(spark, [(3, "Ann", None, "ann@x.org", None, None, None, None, None, None, None)])
    rows = spark.createDataFrame(
        [
            ("ann@x.org", 1, "Annie", "Lee"), ("bo@x.org", 5, "Bo", None), ("bo@x.org", 2, None, "Ray"),
            (None, 0, "Nobody", None), ("cy@x.org", 3, "Cy", "Day"),
        ],
        "key string, record_no long, first_name string, last_name string",
    )
    out = resolve_profiles(stored, rows, F.lit(LOAD_TIME))
    got = {r.email: (r.profile_id, r.first_name, r.last_name, r.created_date) for r in out.collect()}
    assert got == {
        "ann@x.org": (3, "Ann", None, None),
        "bo@x.org": (4, None, "Ray", LOAD_TIME),
        "cy@x.org": (5, "Cy", "Day", LOAD_TIME),
    }


def test_enrich_profiles_newest_non_null_value_wins(spark):
    stored = _profiles(spark, [(7, "Ann", "Lee", "ann@x.org", "555", 40, None, None, "01234", None, None)])
    schema = (
        "key string, record_no long, first_name string, last_name string, phone_number string, "
        "age int, gender string, race string, zip_code string"
    )
    rows = spark.createDataFrame(
        [
            ("ann@x.org", 10, None, "Smith", None, 41, "F", None, None),
            ("ann@x.org", 12, None, None, None, None, None, "Asian", None),
            ("ann@x.org", 11, "Anne", "Jones", None, None, None, None, None),
            ("new@x.org", 20, "Neo", None, None, None, None, None, None),
            ("new@x.org", 15, "Old", "Name", None, 30, None, None, None),
            ("zed@x.org", 14, None, None, None, None, None, None, None),
            (None, 1, "Ghost", None, None, None, None, None, None),
        ],
        schema,
    )
    out = enrich_profiles(stored, rows, F.lit(LOAD_TIME))
    got = {r.email: r for r in out.collect()}
    assert set(got) == {"ann@x.org", "new@x.org", "zed@x.org"}
    ann = got["ann@x.org"]
    assert (ann.profile_id, ann.first_name, ann.last_name, ann.phone_number, ann.age, ann.gender, ann.race, ann.zip_code) == (
        7, "Anne", "Jones", "555", 41, "F", "Asian", "01234")
    assert ann.created_date is None
    # Unseen keys are numbered by their first record: zed (14) before new (15).
    assert got["zed@x.org"].profile_id == 8
    new = got["new@x.org"]
    assert (new.profile_id, new.first_name, new.last_name, new.age, new.created_date) == (9, "Neo", "Name", 30, LOAD_TIME)


@pytest.mark.parametrize("length", [71, 1000])
def test_long_chain_is_one_component(spark, length):
    names = [f"{length - i:05d}" for i in range(length)]
    nodes = spark.createDataFrame([(n,) for n in names], "node string")
    edges = spark.createDataFrame(
        [(n, i + side) for i, n in enumerate(names) for side in (0, 1)], "node string, hub long")
    got = connected_components(nodes, edges, stager(spark, "chain-test")).collect()
    assert len(got) == length and {r["component"] for r in got} == {min(names)}


def test_rows_without_a_key_get_no_id(spark):
    profiles = spark.createDataFrame([(7, "a@x.org")], "profile_id long, email string")
    rows = spark.createDataFrame([(1, "a@x.org"), (2, None), (3, "b@x.org")], "n int, key string")
    assert {r["n"]: r["profile_id"] for r in attach_profile(rows, "key", profiles).collect()} == {1: 7, 2: None, 3: None}
