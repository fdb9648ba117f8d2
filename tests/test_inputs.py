"""Changed, incomplete and badly formed inputs. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from carestar.functions import parse as P
from carestar.jobs import cleaning, loading, reports
from carestar.plans import reports as R


@pytest.fixture()
def own_tables(small_dir, tmp_path):
    """A copy of the sample tables that a test may change."""
    for name in os.listdir(small_dir):
        shutil.copyfile(os.path.join(small_dir, name), tmp_path / name)
    return tmp_path


def test_a_replaced_feed_is_loaded_anew(spark, own_tables):
    before = reports.linkage_counts(spark, str(own_tables)).collect()
    path = str(own_tables / "survey_responses.parquet")
    rows = spark.read.parquet(path)
    more = rows.union(rows.withColumn("record_no", F.col("record_no") + 10_000_000)).toPandas()
    more.to_parquet(path)
    assert reports.linkage_counts(spark, str(own_tables)).collect() != before


def test_a_missing_column_fails(spark, own_tables):
    path = str(own_tables / "timesheet_entries.parquet")
    spark.read.parquet(path).drop("client").toPandas().to_parquet(path)
    with pytest.raises(ValueError, match="client"):
        cleaning.project_columns(spark, str(own_tables))


def test_stored_names_are_stripped_for_lookup(spark, own_tables):
    expected = sorted(loading.table_lookup(spark, str(own_tables)).collect())
    path = str(own_tables / "prior_organizations.parquet")
    padded = spark.read.parquet(path).withColumn("org_name", F.concat(F.lit("  "), "org_name", F.lit(" "))).toPandas()
    padded.to_parquet(path, coerce_timestamps="us")
    assert expected and sorted(loading.table_lookup(spark, str(own_tables)).collect()) == expected


@pytest.mark.parametrize("layout, text", [
    (P.MDY_HMS, "1/6/2025 9:05:00"), (P.MDY, "1/6/2025"), (P.MMDDYYYY, "01/06/2025"), (P.MDY_12H, "01/06/2025 11:30:00 PM")])
def test_a_final_line_break_is_not_a_date(spark, layout, text):
    rows = spark.createDataFrame([(text,), (text + "\n",)], "cell string")
    good, bad = (r[0] for r in rows.select(P.parse_timestamp("cell", layout)).collect())
    assert good is not None and bad is None


def test_load_time_ignores_the_machine_time_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/Chicago")
    time.tzset()
    try:
        shown = spark.range(1).select(P.wall_clock(dt.datetime(2026, 1, 1)).cast("string")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert shown == "2026-01-01 00:00:00"


def test_rejected_export_report_adds_up(spark, small_dir):
    cells = cleaning.rejected_export_report(spark, small_dir)
    assert cells.agg(F.sum("cells")).first()[0] == cleaning.load_violations(spark, small_dir).count()


def test_weekly_hours_split_evenly(spark):
    entries = spark.createDataFrame(
        [(1, 3.0, dt.datetime(2025, 1, 8)), (2, None, dt.datetime(2025, 1, 5)), (3, 1.0, dt.datetime(2025, 1, 6))],
        "id long, duration_decimal double, start_datetime timestamp_ntz")
    links = spark.createDataFrame([(1, 10), (1, 11), (1, 10)], "row_id long, org_id long")
    got = {(str(r[0]), r[1]): r[2] for r in R.weekly_hours_by_organization(entries, links).collect()}
    assert got == {("2025-01-06", 10): 1.5, ("2025-01-06", 11): 1.5, ("2025-01-06", None): 1.0, ("2024-12-30", None): 0.0}


def test_retention_by_cohort(spark):
    rows = [(1, "2025-01-31"), (1, "2025-01-02"), (1, "2025-03-01"), (2, "2025-01-05"), (3, "2025-02-01"), (None, "2025-02-01")]
    activities = spark.createDataFrame(rows, "profile_id long, date_of_activity string").withColumn(
        "date_of_activity", F.col("date_of_activity").cast("date"))
    got = {(str(r[0])[:7], *r[1:]) for r in R.program_retention(activities).collect()}
    assert got == {("2025-01", 0, 2, 2), ("2025-01", 2, 1, 2), ("2025-02", 0, 1, 1)}
