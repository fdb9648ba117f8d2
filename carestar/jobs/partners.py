"""Jobs on partner organizations: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.functions import text as X
from carestar.jobs.reports import weekly_hours_by_organization
from carestar.operators.levels import weekly_levels
from carestar.operators.names import merge_names, name_key
from carestar.session import stager
from carestar.sources.feeds import ACTIVITY, TIMESHEET, read_feed, read_prior_organizations


def organization_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(feed, record_no, name_key) for every organization that a feed record names."""
    entries = read_feed(spark, data_dir, TIMESHEET).select(
        F.lit(TIMESHEET).alias("feed"), "record_no", F.explode(X.split_list(X.null_tokens("collaborated_entity"))).alias("name"))
    forms = read_feed(spark, data_dir, ACTIVITY).select(
        F.lit(ACTIVITY).alias("feed"), "record_no", X.null_tokens("organization_affiliation").alias("name"))
    return entries.unionByName(forms).select("feed", "record_no", name_key("name").alias("name_key")).where("name_key is not null")


def merge_mentioned_organizations(mentions: DataFrame, stored: DataFrame) -> DataFrame:
    """Every organization name with its mentions and the spelling that it is merged into."""
    known = stored.select(name_key(X.null_tokens("org_name")).alias("name"), F.lit(0).alias("_n"), F.lit(True).alias("_stored"))
    named = mentions.select(F.col("name_key").alias("name"), F.lit(1).alias("_n"), F.lit(False).alias("_stored"))
    names = known.unionByName(named).where("name is not null").groupBy("name").agg(
        F.sum("_n").alias("mentions"), F.max("_stored").alias("stored"))
    return merge_names(names, stager(mentions.sparkSession, "names")).select(
        F.col("name").alias("name_key"), "mentions", "merged_name")


def merge_organization_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spelling that each organization name of the feeds and the dimension is merged into."""
    return merge_mentioned_organizations(organization_mentions(spark, data_dir), read_prior_organizations(spark, data_dir))


def organization_hours_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the weekly staff hours spent with each organization moved to a new level."""
    return weekly_levels(weekly_hours_by_organization(spark, data_dir))
