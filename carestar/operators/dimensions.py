"""Dimension maintenance: organizations and profiles, with order-dependent merge rules.

Every rule is a per-key aggregate (partially aggregated before the shuffle, so a hot
key costs one row per map task), a join against the stored dimension, and dense ids
for the new keys. Stored rows keep their ids; new ids continue above the stored maximum
in order of each key's first appearance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.operators.keys import dense_ids

PROFILE_ATTRIBUTES = ("first_name", "last_name", "phone_number", "age", "gender", "race", "zip_code")
PROFILE_COLUMNS = ("profile_id", "email") + PROFILE_ATTRIBUTES
ORGANIZATION_COLUMNS = ("org_id", "org_name", "org_type", "org_status")

COMMUNITY_PARTNER = "Community Partner"
CHURCH = "Church"
ACTIVE = "Active"


def max_key(df: DataFrame, key: str) -> Column:
    """The largest stored key as a literal (0 for an empty table); one scalar to the driver."""
    value = df.agg(F.max(key)).first()[0]
    return F.lit(int(value or 0)).cast("long")


def organization_lookup(orgs: DataFrame) -> DataFrame:
    """(_match, org_id): one id per case-insensitive name, the smallest if names collide."""
    return orgs.groupBy(F.lower("org_name").alias("_match")).agg(F.min("org_id").alias("org_id"))


def profile_lookup(profiles: DataFrame) -> DataFrame:
    """(_key, profile_id): one id per stored email, the smallest if emails repeat."""
    return profiles.groupBy(F.col("email").alias("_key")).agg(F.min("profile_id").alias("profile_id"))


def resolve_organizations(
    orgs: DataFrame,
    names: DataFrame,
    org_type: str,
    load_time: Column,
    order: Sequence[str] = ("record_no", "position"),
    extra: Sequence[str] = (),
) -> DataFrame:
    """Add unseen organization names to ``orgs``; stored rows never change.

    ``names`` holds a stripped ``name`` and the ``order`` columns giving first-seen
    order. Names match case-insensitively; a new row takes the first spelling seen, the
    given type, status Active and ``load_time`` as created_date. ``extra`` columns of
    ``names`` (such as the load id) are carried from the first occurrence.
    """
    named = names.where(F.col("name").isNotNull() & (F.col("name") != F.lit("")))
    carried = [F.col(c) for c in (*order, "name", *extra)]
    first = named.groupBy(F.lower("name").alias("_match")).agg(
        F.min(F.struct(*carried)).alias("_first")
    )
    new = first.join(organization_lookup(orgs), "_match", "left_anti").select(
        *[F.col(f"_first.{c}").alias(c) for c in (*order, "name", *extra)]
    )
    numbered = dense_ids(new, list(order), "org_id", base=max_key(orgs, "org_id"))
    added = numbered.select(
        "org_id",
        F.col("name").alias("org_name"),
        F.lit(org_type).alias("org_type"),
        F.lit(ACTIVE).alias("org_status"),
        load_time.cast("timestamp_ntz").alias("created_date"),
        *extra,
    )
    stored = orgs.select(*orgs.columns, *[F.lit(None).cast(added.schema[c].dataType).alias(c) for c in extra if c not in orgs.columns])
    return stored.unionByName(added)


def _attach(df: DataFrame, key: Column, lookup: DataFrame, match: str, id_col: str) -> DataFrame:
    """Left join on a key; rows without one, often many, aren't shuffled into one task."""
    found = df.where(key.isNotNull()).join(lookup, key == lookup[match], "left").drop(match)
    none = df.where(key.isNull()).withColumn(id_col, F.lit(None).cast(lookup.schema[id_col].dataType))
    return found.unionByName(none)


def attach_organization(df: DataFrame, name_col: str, orgs: DataFrame, id_col: str = "organization_id") -> DataFrame:
    """Add the org_id of each row's stripped name, matched case-insensitively; null if none."""
    lookup = organization_lookup(orgs).withColumnRenamed("org_id", id_col)
    return _attach(df, F.lower(df[name_col]), lookup, "_match", id_col)


def attach_profile(df: DataFrame, key_col: str, profiles: DataFrame, id_col: str = "profile_id") -> DataFrame:
    """Add the profile_id of each row's email key; a null key gives a null id."""
    lookup = profile_lookup(profiles).withColumnRenamed("profile_id", id_col)
    return _attach(df, df[key_col], lookup, "_key", id_col)


def resolve_profiles(
    profiles: DataFrame,
    rows: DataFrame,
    load_time: Column,
    extra: Sequence[str] = (),
    last_id: int = 0,
) -> DataFrame:
    """Add a minimal profile for each unseen key; stored profiles never change.

    New ids come after the stored ones and after ``last_id``.

    ``rows`` holds ``key``, ``record_no``, ``first_name``, ``last_name``. Names come
    from the key's first row by record_no, nulls included.
    """
    keyed = rows.where(F.col("key").isNotNull())
    first = keyed.groupBy("key").agg(
        F.min(F.struct("record_no", "first_name", "last_name", *extra)).alias("_first")
    )
    new = first.join(profile_lookup(profiles), first["key"] == F.col("_key"), "left_anti").select(
        F.col("key").alias("email"),
        *[F.col(f"_first.{c}").alias(c) for c in ("record_no", "first_name", "last_name", *extra)],
    )
    numbered = dense_ids(new, ["record_no"], "profile_id", base=F.greatest(max_key(profiles, "profile_id"), F.lit(last_id)))
    ts = load_time.cast("timestamp_ntz")
    added = numbered.select(
        "profile_id", "first_name", "last_name", "email",
        *[F.lit(None).cast(profiles.schema[c].dataType).alias(c) for c in ("phone_number", "age", "gender", "race", "zip_code")],
        ts.alias("created_date"), ts.alias("updated_date"), *extra,
    )
    stored = profiles.select(*profiles.columns, *[F.lit(None).cast(added.schema[c].dataType).alias(c) for c in extra if c not in profiles.columns])
    return stored.unionByName(added)


def enrich_profiles(
    profiles: DataFrame,
    rows: DataFrame,
    load_time: Column,
    extra: Sequence[str] = (),
    last_id: int = 0,
) -> DataFrame:
    """Upsert profiles: per key and attribute, the last non-null value by record_no wins.

    New ids come after the stored ones and after ``last_id``.

    ``rows`` holds ``key``, ``record_no`` and the seven profile attributes (``age`` an
    int). Stored ids, emails and audit dates never change; unseen keys become profiles
    numbered in order of their first record_no.
    """
    return merge_attributes(profiles, latest_attributes(rows, extra), load_time, extra, last_id)


def latest_attributes(rows: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Per key the last non-null value of each attribute, and where the key comes first."""
    keyed = rows.where(F.col("key").isNotNull())
    latest = [
        F.max_by(F.col(a), F.when(F.col(a).isNotNull(), F.col("record_no"))).alias(f"_new_{a}")
        for a in PROFILE_ATTRIBUTES
    ]
    firsts = [F.min_by(F.col(c), F.col("record_no")).alias(c) for c in extra]
    return keyed.groupBy("key").agg(F.min("record_no").alias("_first_ord"), *latest, *firsts)


def merge_attributes(
    profiles: DataFrame,
    per_key: DataFrame,
    load_time: Column,
    extra: Sequence[str] = (),
    last_id: int = 0,
) -> DataFrame:
    """Second half of ``enrich_profiles``: reads ``latest_attributes`` three times, so keep them."""
    lookup = profile_lookup(profiles)
    matched = per_key.join(lookup, per_key["key"] == lookup["_key"], "left")

    # Stored profiles: overwrite attributes that have a newer non-null value.
    updates = matched.where(F.col("profile_id").isNotNull()).select(
        "profile_id", *[F.col(f"_new_{a}") for a in PROFILE_ATTRIBUTES]
    )
    stored = profiles.join(updates, "profile_id", "left").select(
        "profile_id",
        *[F.coalesce(F.col(f"_new_{a}"), profiles[a]).alias(a) for a in PROFILE_ATTRIBUTES],
        "email", "created_date", "updated_date",
        *[(profiles[c] if c in profiles.columns else F.lit(None)).alias(c) for c in extra],
    )

    # Unseen keys: new profiles in order of first appearance.
    new = matched.where(F.col("profile_id").isNull()).drop("profile_id", "_key")
    numbered = dense_ids(new, ["_first_ord"], "profile_id", base=F.greatest(max_key(profiles, "profile_id"), F.lit(last_id)))
    ts = load_time.cast("timestamp_ntz")
    added = numbered.select(
        "profile_id",
        *[F.col(f"_new_{a}").alias(a) for a in PROFILE_ATTRIBUTES],
        F.col("key").alias("email"), ts.alias("created_date"), ts.alias("updated_date"),
        *extra,
    )
    return stored.unionByName(added.select(*stored.columns))
