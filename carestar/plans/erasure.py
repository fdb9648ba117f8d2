"""Erasing people from the warehouse while their responses and activities stay countable.

An erasure writes the tables on people anew, every earlier snapshot included, and becomes
visible with one commit record, so all of them change together or not at all. What stays
of an erased person is their id and a digest of their email, which keep later loads from
creating the profile again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.plans.warehouse import PEOPLE_TABLES, Warehouse

# What people wrote about themselves.
FREE_TEXT = (
    "self_health_assessment_narrative", "stress_self_assessment_narrative", "mental_self_assessment_narrative",
    "physical_self_assessment_narrative", "medical_needs_met_narrative", "outreach_support_narrative", "learning_outcome")


def _without_texts(rows: DataFrame, key: str) -> DataFrame:
    """Rows marked ``_erased`` lose ``key`` and their free text."""
    lost = [key, *(c for c in FREE_TEXT if c in rows.columns)]
    return rows.withColumns({c: F.when(F.col("_erased").isNull(), F.col(c)) for c in lost}).drop("_erased")


def _marked(rows: DataFrame, key, erased: DataFrame) -> DataFrame:
    """Rows with ``_erased`` set where ``key`` is in the one column of ``erased``.

    Rows without a key don't take part in the join, or they would all meet in one task.
    """
    marks = erased.toDF("_mark").distinct().withColumn("_erased", F.lit(True))
    keyed = rows.withColumn("_mark", key)
    found = keyed.where("_mark is not null").join(marks, "_mark", "left").drop("_mark")
    return found.unionByName(keyed.where("_mark is null").drop("_mark").withColumn("_erased", F.lit(None).cast("boolean")))


def without_erased(wh: Warehouse, rows: DataFrame) -> DataFrame:
    """Cleaned feed rows in which erased people are anonymous."""
    erased = wh.erased_people()
    if erased is None:
        return rows
    return _without_texts(_marked(rows, F.sha2("_email_key", 256), erased.select("email_digest")), "_email_key")


def last_erased_id(wh: Warehouse) -> int:
    """The largest id of an erased profile, so that no one else gets it; 0 without any."""
    erased = wh.erased_people()
    return 0 if erased is None else erased.agg(F.max("profile_id")).first()[0] or 0


def erase_people(wh: Warehouse, requests: DataFrame) -> list[str]:
    """Erase the profiles named by ``profile_id`` in ``requests``; unknown, missing and repeated ids are ignored.

    Their profiles go, from earlier snapshots too. Their responses and activities lose the
    profile id and all free text. Files with the old rows are removed if ``wh`` wrote them; the
    others are no longer read, and their folders are returned for the warehouse's owner to remove.
    """
    token = wh.new_batch()
    gone = wh.table("profiles").join(requests.select("profile_id").distinct(), "profile_id", "left_semi")
    gone = wh.stage(gone.select("profile_id", F.sha2("email", 256).alias("email_digest")), "gone", token)
    many = gone.count()
    if many:
        earlier = wh.erased_people()
        (gone if earlier is None else gone.unionByName(earlier)).write.parquet(wh.erasure_path(token, "erased"))
        for table in PEOPLE_TABLES:
            rows = _marked(wh.history(table), F.col("profile_id"), gone.select("profile_id"))
            rows = rows.where("_erased is null").drop("_erased") if table == "profiles" else _without_texts(rows, "profile_id")
            rows.write.partitionBy("batch").parquet(wh.erasure_path(token, table))
        outcome = wh.spark.createDataFrame(
            [(None, "erasure", "erased", many, 0)], "export_id bigint, feed string, status string, records bigint, fact_rows bigint")
        wh.commit(outcome, token)
    wh.drop_staging(token)
    return wh.drop_superseded()


def people_counts(wh: Warehouse) -> DataFrame:
    """(table_name, rows, anonymous) of the tables on people; anonymous rows have no profile id."""
    counts = [wh.table(t).agg(F.count("*").alias("rows"), F.count_if(F.col("profile_id").isNull()).alias("anonymous")).select(
        F.lit(t).alias("table_name"), "rows", "anonymous") for t in PEOPLE_TABLES]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def erase_and_count(wh: Warehouse, requests: DataFrame) -> DataFrame:
    """Erase people and report each table's rows and anonymous rows before and after."""
    before = wh.spark.createDataFrame(people_counts(wh).collect(), "table_name string, rows_before bigint, anonymous_before bigint")
    erase_people(wh, requests)
    return before.join(people_counts(wh), "table_name").select(
        "table_name", "rows_before", F.col("rows").alias("rows_after"), "anonymous_before", F.col("anonymous").alias("anonymous_after"))
