"""Parquet warehouse with all-or-nothing loads.

Parquet has no transactions, so a load is made visible by a commit record written
after all of its files:

    <root>/<fact or bridge>/batch=<token>/...   appended rows, tagged with load_id
    <root>/<dimension>/batch=<token>/...        whole snapshot of the dimension
    <root>/_rejections/batch=<token>/...        blocking cells of rejected exports
    <root>/_commits/batch=<token>/...           one row per export of the batch
    <root>/_people/<token>/<table>/batch=...    tables on people since the latest erasure

Each load attempt writes under a fresh batch token, so a retried or abandoned attempt
never mixes with a committed one. Readers keep only rows whose batch has a commit, and
a dimension is its latest committed snapshot. One writer at a time is assumed.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar.sources.feeds import ORGANIZATION_SCHEMA, PROFILE_SCHEMA

FACTS = ("clockify_main", "clockify_tags", "clockify_entities", "mim", "client_satisfaction")
DIMENSIONS = ("profiles", "organizations")
# Tables that hold people's data; an erasure rewrites them together.
PEOPLE_TABLES = ("profiles", "client_satisfaction", "mim")
TABLES = ("profiles", "organizations", "client_satisfaction", "mim", "clockify_main", "clockify_tags", "clockify_entities")

# Stored schemas of the seven warehouse tables. Bookkeeping columns: load_id tags the
# export that added a row, record_no the export record a fact row came from.
BOOKKEEPING = ("load_id", "record_no")
TABLE_DDL = {
    "profiles": "profile_id bigint, first_name string, last_name string, email string, phone_number string, "
                "age int, gender string, race string, zip_code string, created_date timestamp_ntz, "
                "updated_date timestamp_ntz, load_id bigint",
    "organizations": "org_id bigint, org_name string, org_type string, org_status string, "
                     "created_date timestamp_ntz, load_id bigint",
    "client_satisfaction": "response_id bigint, profile_id bigint, timestamp timestamp_ntz, "
                           "date_previous_doctor_visit timestamp_ntz, services_provided string, "
                           "health_self_assessment int, self_health_assessment_narrative string, "
                           "stress_self_assessment int, stress_self_assessment_narrative string, "
                           "mental_self_assessment int, mental_self_assessment_narrative string, "
                           "physical_self_assessment int, physical_self_assessment_narrative string, "
                           "overall_impression string, medical_needs_met boolean, provider_expectations boolean, "
                           "medical_needs_met_narrative string, outreach_support boolean, "
                           "outreach_support_narrative string, grooming_program_member string, "
                           "exercise_program_member string, clinical_trial_interest boolean, "
                           "survey_interest boolean, load_id bigint, record_no bigint",
    "mim": "activity_id bigint, profile_id bigint, organization_id bigint, timestamp timestamp_ntz, "
           "date_of_activity date, systolic_blood_pressure decimal(5,2), diastolic_blood_pressure decimal(5,2), "
           "heart_rate decimal(5,2), weight decimal(6,2), topics_of_interest string, learning_outcome string, "
           "interested_in_continuing boolean, program_enrollment string, created_date timestamp_ntz, load_id bigint, "
           "record_no bigint",
    "clockify_main": "id bigint, project string, description string, task string, group string, billable boolean, "
                     "invoiced boolean, duration_decimal decimal(10,2), billable_rate_usd decimal(10,2), "
                     "billable_amount_usd decimal(10,2), approval boolean, approved_by string, "
                     "people_engaged string, start_datetime timestamp_ntz, end_datetime timestamp_ntz, load_id bigint, "
                     "record_no bigint",
    "clockify_tags": "row_id bigint, tag string, load_id bigint",
    "clockify_entities": "row_id bigint, org_id bigint, load_id bigint",
}
COMMIT_DDL = (
    "export_id bigint, feed string, status string, records bigint, fact_rows bigint, "
    "seq bigint, committed_at timestamp_ntz"
)
ERASED_DDL = "profile_id bigint, email_digest string"
REJECTION_DDL = "feed string, export_id bigint, record_no bigint, column_name string, rule string"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


class Warehouse:
    """The seven-table star schema under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._written: set[str] = set()  # batch folders that this object wrote

    # ------------------------------------------------------------------ setup

    @classmethod
    def create(cls, spark: SparkSession, root: str, profiles: DataFrame, organizations: DataFrame) -> "Warehouse":
        """Start a warehouse from stored dimensions (commit 0; facts empty)."""
        wh = cls(spark, root)
        if _exists(spark, wh.path("_commits")):
            return wh
        token = wh.new_batch()
        wh.write_dimension("profiles", _with_load_id(profiles, PROFILE_SCHEMA), token)
        wh.write_dimension("organizations", _with_load_id(organizations, ORGANIZATION_SCHEMA), token)
        marker = spark.createDataFrame(
            [(None, "init", "created", 0, 0)],
            "export_id bigint, feed string, status string, records bigint, fact_rows bigint",
        )
        wh.commit(marker, token, seq=0)
        return wh

    def path(self, table: str) -> str:
        erasure = self.latest_erasure() if table in PEOPLE_TABLES else None
        return self.erasure_path(erasure, table) if erasure else os.path.join(self.root, table)

    def erasure_path(self, token: str, table: str) -> str:
        return os.path.join(self.root, "_people", token, table)

    def latest_erasure(self) -> str | None:
        """Token of the newest committed erasure; a listing alone tells if there was none."""
        if not _exists(self.spark, os.path.join(self.root, "_people")):
            return None
        newest = self.commits().where("status = 'erased'").orderBy(F.desc("seq")).select("batch").first()
        return newest[0] if newest else None

    def erased_people(self) -> DataFrame | None:
        """(profile_id, email_digest) of everyone erased so far, or None."""
        token = self.latest_erasure()
        return self.spark.read.schema(ERASED_DDL).parquet(self.erasure_path(token, "erased")) if token else None

    @staticmethod
    def new_batch() -> str:
        return uuid.uuid4().hex

    # ------------------------------------------------------------------ reads

    def history(self, table: str) -> DataFrame:
        """Every committed batch of a table with its token, earlier snapshots of a dimension included."""
        return self._read_partitioned(table, TABLE_DDL[table]).join(self.committed_batches(), "batch", "left_semi")

    def _read_partitioned(self, table: str, ddl: str) -> DataFrame:
        path = self.path(table)
        if not _exists(self.spark, path):
            return self.spark.createDataFrame([], f"{ddl}, batch string")
        schema = T.StructType.fromDDL(f"{ddl}, batch string")
        return self.spark.read.schema(schema).parquet(path)

    def commits(self) -> DataFrame:
        """Every committed export record, one row per export and commit."""
        return self._read_partitioned("_commits", COMMIT_DDL)

    def committed_batches(self) -> DataFrame:
        return self.commits().select("batch").distinct()

    def table(self, name: str) -> DataFrame:
        """A warehouse table as readers see it: committed rows only, without bookkeeping."""
        df = self.table_with_load_id(name)
        return df.drop(*BOOKKEEPING)

    def table_with_load_id(self, name: str) -> DataFrame:
        if name in DIMENSIONS:
            return self._dimension(name)
        rows = self._read_partitioned(name, TABLE_DDL[name])
        return rows.join(self.committed_batches(), "batch", "left_semi").drop("batch")

    def latest_seq(self) -> int:
        value = self.commits().agg(F.max("seq")).first()[0]
        return -1 if value is None else int(value)

    def _dimension(self, name: str) -> DataFrame:
        # The newest committed batch that wrote this dimension (one scalar).
        written = self._batches_on_disk(name)
        latest = None
        if written:
            latest = (
                self.commits().where(F.col("batch").isin(*written))
                .orderBy(F.desc("seq")).select("batch").first()
            )
        schema = T.StructType.fromDDL(TABLE_DDL[name])
        if latest is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(os.path.join(self.path(name), f"batch={latest[0]}"))

    def _folders(self, path: str) -> list[str]:
        """Names in a folder (a directory listing, no data scan)."""
        if not _exists(self.spark, path):
            return []
        hpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [st.getPath().getName() for st in fs.listStatus(hpath)]

    def _batches_on_disk(self, table: str) -> list[str]:
        """Batch tokens of a table's folders."""
        return [n.split("=", 1)[1] for n in self._folders(self.path(table)) if n.startswith("batch=")]

    def superseded_folders(self) -> list[str]:
        """Batch folders of people's tables that no reader uses since the latest erasure."""
        latest = self.latest_erasure()
        if latest is None:
            return []
        roots = [self.root, *(os.path.join(self.root, "_people", t) for t in self._folders(os.path.join(self.root, "_people")) if t != latest)]
        tables = [os.path.join(root, table) for root in roots for table in PEOPLE_TABLES]
        return [os.path.join(table, name) for table in tables for name in self._folders(table) if name.startswith("batch=")]

    def drop_superseded(self) -> list[str]:
        """Remove the superseded folders that this object wrote; return the others, for their owner to remove."""
        left = []
        for folder in self.superseded_folders():
            if folder in self._written:
                self._remove(folder)
            else:
                left.append(folder)
        return left

    def _remove(self, path: str) -> None:
        hpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(hpath):
            fs.delete(hpath, True)

    def loaded_exports(self, feed: str | None = None) -> DataFrame:
        """Exports that a load has accepted."""
        c = self.commits().where(F.col("status") == F.lit("loaded"))
        if feed is not None:
            c = c.where(F.col("feed") == F.lit(feed))
        return c.select("export_id").distinct()

    def max_id(self, table: str, column: str) -> Column:
        value = self.table_with_load_id(table).agg(F.max(column)).first()[0]
        return F.lit(int(value or 0)).cast("long")

    # ------------------------------------------------------------------ writes

    def append(self, table: str, df: DataFrame, token: str) -> None:
        cols = [f.name for f in T.StructType.fromDDL(TABLE_DDL[table]).fields]
        target = os.path.join(self.path(table), f"batch={token}")
        df.select(*cols).write.mode("overwrite").parquet(target)
        self._written.add(target)

    def write_dimension(self, name: str, df: DataFrame, token: str) -> DataFrame:
        """Write a whole snapshot under the batch and return it read back (lineage cut)."""
        schema = T.StructType.fromDDL(TABLE_DDL[name])
        target = os.path.join(self.path(name), f"batch={token}")
        df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.mode("overwrite").parquet(target)
        self._written.add(target)
        return self.spark.read.schema(schema).parquet(target)

    def stage(self, df: DataFrame, name: str, token: str) -> DataFrame:
        """Write an intermediate table of a load attempt and read it back (cuts lineage)."""
        target = os.path.join(self.path("_staging"), token, name)
        df.write.mode("overwrite").parquet(target)
        return self.spark.read.schema(df.schema).parquet(target)

    def drop_staging(self, token: str) -> None:
        """Remove the intermediate tables this load attempt wrote."""
        self._remove(os.path.join(self.path("_staging"), token))

    def write_rejections(self, df: DataFrame, token: str) -> None:
        df.select(*[f.name for f in T.StructType.fromDDL(REJECTION_DDL).fields]).write.mode("overwrite").parquet(
            os.path.join(self.path("_rejections"), f"batch={token}")
        )

    def rejections(self) -> DataFrame:
        rows = self._read_partitioned("_rejections", REJECTION_DDL)
        return rows.join(self.committed_batches(), "batch", "left_semi").drop("batch")

    def commit(self, outcomes: DataFrame, token: str, seq: int | None = None, committed_at: Column | None = None) -> None:
        """Record the batch's export outcomes; this write is what publishes the batch."""
        if seq is None:
            seq = self.latest_seq() + 1
        at = committed_at if committed_at is not None else F.localtimestamp()
        cols = [f.name for f in T.StructType.fromDDL(COMMIT_DDL).fields]
        (
            outcomes.withColumn("seq", F.lit(seq).cast("long"))
            .withColumn("committed_at", at.cast("timestamp_ntz"))
            .select(*cols)
            .coalesce(1)
            .write.mode("overwrite")
            .parquet(os.path.join(self.path("_commits"), f"batch={token}"))
        )


def _with_load_id(df: DataFrame, schema: T.StructType) -> DataFrame:
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    return df.select(*cols, F.lit(None).cast("long").alias("load_id"))
