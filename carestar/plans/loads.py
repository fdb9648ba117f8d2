"""Export loads: each export of a feed is accepted or rejected whole.

One Spark plan handles every pending export of a feed at once: rows are validated in
one projection, a small per-export verdict decides which exports are accepted, and the
accepted rows flow through key resolution and the writes together. Because file order
(``record_no``) increases with ``export_id``, this equals loading the exports one after
another in export order, without a driver loop over exports. The batch becomes visible
only when its commit record is written, after every table file (see ``warehouse``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.functions import split_list
from carestar.functions.parse import wall_clock
from carestar.operators.dimensions import (
    CHURCH,
    COMMUNITY_PARTNER,
    attach_organization,
    attach_profile,
    latest_attributes,
    merge_attributes,
    resolve_organizations,
    resolve_profiles,
)
from carestar.operators.keys import attach_ids, dense_ids
from carestar.plans import cleaning as C
from carestar.plans.erasure import last_erased_id, without_erased
from carestar.plans.warehouse import Warehouse
from carestar.session import stager
from carestar.sources.csv import read_export_files
from carestar.sources.feeds import (
    ACTIVITY,
    FEED_COLUMNS,
    SURVEY,
    TIMESHEET,
    read_feed,
    read_prior_organizations,
    read_prior_profiles,
)

FACT_OF_FEED = {TIMESHEET: "clockify_main", ACTIVITY: "mim", SURVEY: "client_satisfaction"}
FACT_ID = {TIMESHEET: "id", ACTIVITY: "activity_id", SURVEY: "response_id"}


@dataclass
class LoadResult:
    """Outcome of one feed load: per export, status and fact rows added."""

    token: str
    outcomes: DataFrame  # export_id, feed, status, records, fact_rows


def _fixed_time(spark: SparkSession, load_time) -> Column:
    """One timestamp for every row of a load, taken once when none is given."""
    if load_time is None:
        load_time = dt.datetime.now().replace(microsecond=0)
    return wall_clock(load_time)


def _pending(wh: Warehouse, clean: DataFrame, feed: str, exports: DataFrame | None, token: str) -> DataFrame:
    """Cleaned rows of exports not loaded yet (and, if given, in ``exports``).

    A rejected export is tried again, since its file may have been corrected.

    Staged once as a written table: the verdict, the accepted rows and the rejection
    report all read it, instead of re-running the cleaning three times. ``_row`` tells its
    rows apart, whatever their numbers.
    """
    rows = clean.join(wh.loaded_exports(feed), "export_id", "left_anti")
    if exports is not None:
        rows = rows.join(exports.select("export_id"), "export_id", "left_semi")
    return wh.stage(rows.withColumn("_row", F.monotonically_increasing_id()), "clean", token)


def _verdict(rows: DataFrame, feed: str) -> DataFrame:
    """Per export: records, blocked flag and status (one row per export)."""
    return C.blocked_exports(rows).withColumn(
        "status", F.when(F.col("blocked"), F.lit("rejected")).otherwise(F.lit("loaded"))
    ).withColumn("feed", F.lit(feed))


def _with_verdict(rows: DataFrame, verdict: DataFrame, blocked: bool) -> DataFrame:
    """Rows of the blocked or of the accepted exports; the verdict, a row per export, goes to the rows."""
    exports = verdict.where(F.col("blocked") == F.lit(blocked)).select("export_id")
    return rows.join(F.broadcast(exports), "export_id", "left_semi")


def _accepted(rows: DataFrame, verdict: DataFrame) -> DataFrame:
    return _with_verdict(rows, verdict, blocked=False)


def _with_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` with the ids worked out for each ``_row``.

    Ids are worked out without the long texts of a record, which move between tasks only here.
    The ids are hashed, so that the records needn't be sorted.
    """
    return rows.join(ids.hint("shuffle_hash"), "_row").withColumnRenamed("export_id", "load_id")


def _rejections(rows: DataFrame, verdict: DataFrame, feed: str) -> DataFrame:
    bad = _with_verdict(rows.where(F.size("violations") > 0), verdict, blocked=True)
    return bad.select(
        F.lit(feed).alias("feed"), "export_id", "record_no", F.explode("violations").alias("v")
    ).select("feed", "export_id", "record_no", "v.column_name", "v.rule")


def _outcomes(verdict: DataFrame) -> DataFrame:
    return verdict.select(
        "export_id", "feed", "status", "records",
        F.when(F.col("blocked"), F.lit(0)).otherwise(F.col("records")).cast("long").alias("fact_rows"),
    )


def _finish(wh: Warehouse, token: str, rows: DataFrame, verdict: DataFrame, feed: str) -> LoadResult:
    # An export that is rejected again is on record already.
    known = wh.commits().where((F.col("feed") == F.lit(feed)) & (F.col("status") == F.lit("rejected")))
    known = known.select("export_id").distinct().withColumn("_known", F.lit(True))
    verdict = verdict.join(known, "export_id", "left").where(
        ~(F.col("blocked") & F.coalesce("_known", F.lit(False)))).drop("_known")
    wh.write_rejections(_rejections(rows, verdict, feed), token)
    outcomes = _outcomes(verdict)
    wh.commit(outcomes, token)
    wh.drop_staging(token)
    return LoadResult(token, wh.commits().where(F.col("batch") == F.lit(token)).drop("batch", "seq", "committed_at"))


def load_timesheet(wh: Warehouse, raw: DataFrame, load_time=None, exports: DataFrame | None = None) -> LoadResult:
    """Time entries to clockify_main, both bridges and new 'Community Partner' organizations."""
    spark = wh.spark
    ts = _fixed_time(spark, load_time)
    token = wh.new_batch()
    clean = C.clean_timesheet(raw).select(
        "record_no", "export_id", "violations", "tags", "collaborated_entity", *C.timesheet_fact_columns())
    rows = _pending(wh, clean, TIMESHEET, exports, token)
    verdict = _verdict(rows, TIMESHEET)
    accepted = _accepted(rows, verdict).drop("violations").where("record_no is not null")
    ids = wh.stage(dense_ids(
        accepted.select("_row", "record_no"), ["record_no"], "id", base=wh.max_id("clockify_main", "id")), "ids", token)
    numbered = attach_ids(accepted, ids, "_row", "id", lambda df, name: wh.stage(df, name, token))
    wh.append("clockify_main", numbered.withColumnRenamed("export_id", "load_id"), token)

    staged = wh.stage(numbered.select(
        "id", "record_no", "export_id", split_list("tags").alias("tags"),
        split_list("collaborated_entity").alias("collaborated_entity")), "staged", token)
    tags = staged.select(F.col("id").alias("row_id"), F.col("export_id").alias("load_id"), F.explode("tags").alias("tag"))
    wh.append("clockify_tags", tags, token)

    items = staged.select(
        F.col("id").alias("row_id"), "record_no", F.col("export_id").alias("load_id"),
        F.posexplode("collaborated_entity").alias("position", "name"),
    ).where(F.col("name") != F.lit(""))
    orgs = resolve_organizations(
        wh.table_with_load_id("organizations"), items, COMMUNITY_PARTNER, ts, extra=["load_id"]
    )
    orgs = wh.write_dimension("organizations", orgs, token)
    entities = attach_organization(items, "name", orgs, "org_id").select("row_id", "org_id", "load_id")
    wh.append("clockify_entities", entities, token)
    return _finish(wh, token, rows, verdict, TIMESHEET)


def load_activity(wh: Warehouse, raw: DataFrame, load_time=None, exports: DataFrame | None = None) -> LoadResult:
    """Activity forms to mim, enriching profiles and adding 'Church' organizations."""
    spark = wh.spark
    ts = _fixed_time(spark, load_time)
    token = wh.new_batch()
    attributes = ("first_name", "last_name", "phone_number", "_age", "gender", "race", "zip_code")
    clean = C.clean_activity(raw).select(
        "record_no", "export_id", "violations", "_email_key", "_org_name", *attributes, *C.activity_fact_columns(ts))
    rows = _pending(wh, clean, ACTIVITY, exports, token)
    verdict = _verdict(rows, ACTIVITY)
    accepted = without_erased(wh, _accepted(rows, verdict))
    staged = dense_ids(
        accepted.select("_row", "record_no", "export_id", "_email_key", "_org_name", *attributes),
        ["record_no"], "activity_id", base=wh.max_id("mim", "activity_id"),
    )
    staged = wh.stage(staged, "staged", token)

    names = staged.select(
        F.col("_org_name").alias("name"), "record_no", F.lit(0).alias("position"),
        F.col("export_id").alias("load_id"),
    )
    orgs = resolve_organizations(wh.table_with_load_id("organizations"), names, CHURCH, ts, extra=["load_id"])
    orgs = wh.write_dimension("organizations", orgs, token)

    people = staged.select(
        F.col("_email_key").alias("key"), "record_no", F.col("export_id").alias("load_id"),
        "first_name", "last_name", "phone_number", F.col("_age").alias("age"), "gender", "race", "zip_code",
    )
    latest = wh.stage(latest_attributes(people, extra=["load_id"]), "people", token)
    profiles = merge_attributes(wh.table_with_load_id("profiles"), latest, ts, extra=["load_id"], last_id=last_erased_id(wh))
    profiles = wh.write_dimension("profiles", profiles, token)

    ids = attach_organization(attach_profile(staged, "_email_key", profiles), "_org_name", orgs)
    wh.append("mim", _with_ids(accepted, ids.select("_row", "activity_id", "profile_id", "organization_id")), token)
    return _finish(wh, token, rows, verdict, ACTIVITY)


def load_survey(wh: Warehouse, raw: DataFrame, load_time=None, exports: DataFrame | None = None) -> LoadResult:
    """Survey responses to client_satisfaction, adding minimal profiles for unseen emails."""
    spark = wh.spark
    ts = _fixed_time(spark, load_time)
    token = wh.new_batch()
    clean = C.clean_survey(raw).select(
        "record_no", "export_id", "violations", "_email_key", "_first_name", "_last_name", *C.survey_fact_columns())
    rows = _pending(wh, clean, SURVEY, exports, token)
    verdict = _verdict(rows, SURVEY)
    accepted = without_erased(wh, _accepted(rows, verdict))
    staged = dense_ids(
        accepted.select("_row", "record_no", "export_id", "_email_key", "_first_name", "_last_name"),
        ["record_no"], "response_id", base=wh.max_id("client_satisfaction", "response_id"),
    )
    staged = wh.stage(staged, "staged", token)

    people = staged.select(
        F.col("_email_key").alias("key"), "record_no", F.col("export_id").alias("load_id"),
        F.col("_first_name").alias("first_name"), F.col("_last_name").alias("last_name"),
    )
    profiles = resolve_profiles(wh.table_with_load_id("profiles"), people, ts, extra=["load_id"], last_id=last_erased_id(wh))
    profiles = wh.write_dimension("profiles", profiles, token)

    ids = attach_profile(staged, "_email_key", profiles).select("_row", "response_id", "profile_id")
    wh.append("client_satisfaction", _with_ids(accepted, ids), token)
    return _finish(wh, token, rows, verdict, SURVEY)


LOADERS = {TIMESHEET: load_timesheet, ACTIVITY: load_activity, SURVEY: load_survey}
FEED_ORDER = (TIMESHEET, ACTIVITY, SURVEY)


def new_warehouse(spark: SparkSession, data_dir: str, root: str) -> Warehouse:
    """A warehouse at ``root`` seeded with the stored dimensions of ``data_dir``."""
    return Warehouse.create(
        spark, root, read_prior_profiles(spark, data_dir), read_prior_organizations(spark, data_dir)
    )


def load_feeds(
    wh: Warehouse,
    data_dir: str,
    feeds=FEED_ORDER,
    load_time=None,
    exports: DataFrame | None = None,
) -> list[LoadResult]:
    """Load the given feeds in order over shared dimensions; each feed commits separately."""
    results = []
    for feed in feeds:
        raw = read_feed(wh.spark, data_dir, feed, spread=True)
        results.append(LOADERS[feed](wh, raw, load_time=load_time, exports=exports))
    return results


def load_csv_feeds(
    wh: Warehouse,
    folders: Mapping[str, str],
    renames: Mapping[str, Mapping[str, str]] | None = None,
    load_time=None,
) -> list[LoadResult]:
    """Load feeds from the CSV files of their exports, in order over shared dimensions.

    ``folders`` names each feed's folder and ``renames`` its header names that differ from
    the columns (see ``read_export_files``). Exports loaded earlier are skipped. New ones
    must have higher ids, because records are numbered in the order of exports.
    """
    results = []
    for feed in FEED_ORDER:
        if feed in folders:
            raw = read_export_files(
                wh.spark, folders[feed], FEED_COLUMNS[feed], stager(wh.spark, f"{feed}-csv"), (renames or {}).get(feed))
            results.append(LOADERS[feed](wh, raw, load_time=load_time))
    return results
