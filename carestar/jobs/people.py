"""Jobs on the people behind the exports: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.functions import parse as P
from carestar.functions import text as X
from carestar.jobs.analyses import phone_key
from carestar.operators.linkage import match_people
from carestar.session import stager
from carestar.sources.feeds import ACTIVITY, SURVEY, read_feed


def person_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Email key, name and known attributes of everyone in activity forms and survey responses."""
    lowered = lambda c: F.lower(X.strip(X.null_tokens(c)))
    digits = F.regexp_replace(F.split(X.null_tokens("zip_code"), "[-+ ]")[0], "[^0-9]", "")
    forms = read_feed(spark, data_dir, ACTIVITY).select(
        "record_no", X.person_key("e_mail", X.PLACEHOLDER_EMAILS).alias("key"),
        F.concat_ws(" ", X.null_tokens("first_name"), X.null_tokens("last_name")).alias("name"),
        phone_key(X.null_tokens("phone_number")).alias("phone"),
        F.when(digits.cast("int") > 0, F.lpad(digits, 5, "0")).alias("zip"), P.to_number(X.null_tokens("age")).alias("age"),
        F.substring(lowered("gender"), 1, 1).alias("gender"), F.split(lowered("race"), "[^a-z]+")[0].alias("race"),
        lowered("birthdate").alias("birthdate"))
    responses = read_feed(spark, data_dir, SURVEY).select(
        "record_no", X.person_key("email_address", X.PLACEHOLDER_EMAILS).alias("key"), X.null_tokens("name").alias("name"))
    return forms.unionByName(responses, allowMissingColumns=True)


def people_behind_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each email key with the smallest key of the same person, across both programs."""
    return match_people(person_rows(spark, data_dir), stager(spark, "people")).toDF("email_key", "person_id")
