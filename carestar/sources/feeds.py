"""The three raw feeds and the stored tables: declared schemas and readers.

Feeds are read with a declared all-text schema (plus the ``record_no`` file-order
number and the ``export_id`` of the export file), never with schema inference: inference
costs a scan and silently changes values such as zip codes with leading zeros.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from carestar.session import compile_generated_code

TIMESHEET = "timesheet"
ACTIVITY = "activity"
SURVEY = "survey"
FEEDS = (TIMESHEET, ACTIVITY, SURVEY)

# Table names of the raw feeds and the stored dimensions in a data folder.
FEED_TABLES = {
    TIMESHEET: "timesheet_entries",
    ACTIVITY: "activity_records",
    SURVEY: "survey_responses",
}
PRIOR_PROFILES = "prior_profiles"
PRIOR_ORGANIZATIONS = "prior_organizations"
EXPORT_LOG = "export_log"

# Export columns of each feed, as normalized header names, in file order.
TIMESHEET_COLUMNS = (
    "project", "client", "description", "task", "user", "group", "email", "tags", "type",
    "billable", "invoiced", "invoice_id", "start_date", "start_time", "end_date", "end_time",
    "duration_h", "duration_decimal", "billable_rate_usd", "billable_amount_usd", "approval",
    "approved_by", "collaborated_entity", "people_engaged",
)
ACTIVITY_COLUMNS = (
    "timestamp", "date_of_activity", "first_name", "last_name", "e_mail", "phone_number", "age",
    "gender", "race", "zip_code", "organization_affiliation", "systolic_blood_pressure",
    "diastolic_blood_pressure", "heart_rate", "weight", "topics_of_interest", "column_17",
    "learning_outcome", "interested_in_continuing", "program_enrollment", "birthdate",
)
SURVEY_COLUMNS = (
    "timestamp", "email_address", "name", "column_1", "date_previous_doctor_visit",
    "services_provided", "health_self_assessment", "self_health_assessment_narrative",
    "stress_self_assessment", "stress_self_assessment_narrative", "mental_self_assessment",
    "mental_self_assessment_narrative", "physical_self_assessment",
    "physical_self_assessment_narrative", "overall_impression", "provider_expectations",
    "provider_expectations_narrative", "medical_needs_met", "medical_needs_met_narrative",
    "outreach_support", "outreach_support_narrative", "grooming_program_member",
    "exercise_program_member", "clinical_trial_interest", "survey_interest",
)
FEED_COLUMNS = {TIMESHEET: TIMESHEET_COLUMNS, ACTIVITY: ACTIVITY_COLUMNS, SURVEY: SURVEY_COLUMNS}


def feed_schema(feed: str) -> T.StructType:
    """record_no, export_id and every export column as nullable text."""
    fields = [T.StructField("record_no", T.LongType(), False), T.StructField("export_id", T.LongType(), False)]
    fields += [T.StructField(c, T.StringType(), True) for c in FEED_COLUMNS[feed]]
    return T.StructType(fields)


PROFILE_SCHEMA = T.StructType([
    T.StructField("profile_id", T.LongType(), False),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType(), False),
    T.StructField("phone_number", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("race", T.StringType()),
    T.StructField("zip_code", T.StringType()),
    T.StructField("created_date", T.TimestampNTZType()),
    T.StructField("updated_date", T.TimestampNTZType()),
])

ORGANIZATION_SCHEMA = T.StructType([
    T.StructField("org_id", T.LongType(), False),
    T.StructField("org_name", T.StringType(), False),
    T.StructField("org_type", T.StringType()),
    T.StructField("org_status", T.StringType()),
    T.StructField("created_date", T.TimestampNTZType()),
])

EXPORT_LOG_SCHEMA = T.StructType([
    T.StructField("export_id", T.LongType(), False),
    T.StructField("feed", T.StringType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("period_start", T.DateType(), False),
    T.StructField("period_end", T.DateType(), False),
    T.StructField("exported_at", T.TimestampNTZType(), False),
    T.StructField("load_status", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])


def table_path(data_dir: str, table: str) -> str:
    return os.path.join(data_dir, f"{table}.parquet")


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    # Stored timestamps are wall-clock values; read them as such whatever the file says.
    df = spark.read.parquet(path)
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_feed(spark: SparkSession, data_dir: str, feed: str, spread: bool = False) -> DataFrame:
    """One raw feed with its declared all-text schema.

    Fails if the feed lacks a declared column; columns beyond those are ignored. Rows stay in
    the tasks that scan them. With ``spread``, a feed that comes as fewer file splits than the
    cluster has task slots is dealt out over all slots first, which pays off before heavy
    parsing such as a load's.
    """
    compile_generated_code(spark)
    path = table_path(data_dir, FEED_TABLES[feed])
    schema = feed_schema(feed)
    missing = [c for c in schema.names if c not in spark.read.parquet(path).columns]
    if missing:
        raise ValueError(f"{FEED_TABLES[feed]} lacks the columns {', '.join(missing)}")
    rows = spark.read.schema(schema).parquet(path)
    slots = spark.sparkContext.defaultParallelism
    return rows.repartition(slots) if spread and rows.rdd.getNumPartitions() < slots else rows


def read_prior_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, table_path(data_dir, PRIOR_PROFILES), PROFILE_SCHEMA)


def read_prior_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, table_path(data_dir, PRIOR_ORGANIZATIONS), ORGANIZATION_SCHEMA)


def read_export_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, table_path(data_dir, EXPORT_LOG), EXPORT_LOG_SCHEMA)
