"""Reports on participants' health: vital signs beside survey answers, follow-up and drop-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.functions.text import PLACEHOLDER_EMAILS

VITALS = ("systolic_blood_pressure", "diastolic_blood_pressure", "heart_rate", "weight")
HIGH_SYSTOLIC, HIGH_DIASTOLIC = 140, 90  # a reading is high from either value on
ACTIVE_DAYS = 90  # participants without an activity for longer have dropped out


def vitals_at_response(responses: DataFrame, activities: DataFrame) -> DataFrame:
    """Every response with the person's last measurement up to its day, however old.

    Responses and measurements are put in time order per person and month. What earlier
    months leave comes from a table with one row per person and month, so a person with very
    many records is spread over many tasks. Anonymous responses take no part in this.
    """
    measured = activities.where(F.coalesce(*VITALS).isNotNull() & F.col("date_of_activity").isNotNull()).select(
        "profile_id", F.col("date_of_activity").alias("_day"),
        F.struct(F.col("date_of_activity").alias("day"), "activity_id", *VITALS).alias("_measured"), F.lit(None).cast("long").alias("response_id"))
    asked = responses.select("profile_id", F.to_date("timestamp").alias("_day"), "response_id")
    events = measured.unionByName(asked, allowMissingColumns=True).where("profile_id is not null").withColumn(
        "_month", F.coalesce(F.year("_day") * 12 + F.month("_day"), F.lit(0)))

    in_month = Window.partitionBy("profile_id", "_month").orderBy("_day", F.col("response_id").isNotNull(), "_measured").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("profile_id").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    months = events.groupBy("profile_id", "_month").agg(F.max("_measured").alias("_latest")).select(
        "profile_id", "_month", F.last("_latest", ignorenulls=True).over(earlier).alias("_before"))
    known = events.withColumn("_last", F.last("_measured", ignorenulls=True).over(in_month)).where("response_id is not null").join(
        months, ["profile_id", "_month"]).select("response_id", "profile_id", "_day", F.coalesce("_last", "_before").alias("_last"))
    anonymous = asked.where("profile_id is null").select("response_id", "profile_id", "_day")
    return known.unionByName(anonymous, allowMissingColumns=True).select(
        "response_id", "profile_id", "_last.activity_id", *(f"_last.{v}" for v in VITALS),
        F.datediff("_day", "_last.day").alias("days_before"))


def dropout_curve(activities: DataFrame, active_days: int = ACTIVE_DAYS) -> DataFrame:
    """Share of participants who stay in the program longer than a number of days.

    The product-limit estimate: people who are still active count as at risk up to their stay
    so far, and as nothing afterwards. One row per distinct stay, so the running product goes
    over at most as many rows as the program has days.
    """
    dated = activities.where("profile_id is not null and date_of_activity is not null")
    latest = dated.agg(F.max("date_of_activity")).first()[0]
    stays = dated.groupBy("profile_id").agg(
        F.datediff(F.max("date_of_activity"), F.min("date_of_activity")).alias("days"),
        (F.datediff(F.lit(latest).cast("date"), F.max("date_of_activity")) > active_days).alias("_out"))
    counts = stays.groupBy("days").agg(F.count_if("_out").alias("dropped_out"), F.count_if(~F.col("_out")).alias("still_active"))
    longer = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shorter = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = counts.withColumn("at_risk", F.sum(F.col("dropped_out") + F.col("still_active")).over(longer))
    return at_risk.select("days", "at_risk", "dropped_out", "still_active", F.product(
        1 - F.col("dropped_out") / F.col("at_risk")).over(shorter).alias("share_remaining"))


def blood_pressure_follow_up(activities: DataFrame, profiles: DataFrame) -> DataFrame:
    """Participants whose latest reading is high, with contact details and since when it is.

    The profile that stands for unknown people is left out before anything is counted. Each
    person's latest low reading is found first; the high ones after it are those in a row.
    """
    people = profiles.where(~F.col("email").isin(*PLACEHOLDER_EMAILS)).select("profile_id", "email", "first_name", "last_name", "phone_number")
    systolic, diastolic = F.col("systolic_blood_pressure"), F.col("diastolic_blood_pressure")
    readings = activities.where(systolic.isNotNull() & diastolic.isNotNull() & F.col("date_of_activity").isNotNull()).join(
        people.select("profile_id"), "profile_id").select(
        "profile_id", F.struct("date_of_activity", "activity_id", systolic.alias("systolic"), diastolic.alias("diastolic")).alias("_r"),
        ((systolic >= HIGH_SYSTOLIC) | (diastolic >= HIGH_DIASTOLIC)).alias("_high"))
    low = readings.where("not _high").groupBy("profile_id").agg(F.max("_r").alias("_low"))
    found = readings.where("_high").join(low, "profile_id", "left").where("_low is null or _r > _low").groupBy("profile_id").agg(
        F.max("_r").alias("_last"), F.count("*").alias("high_in_a_row"), F.min("_r.date_of_activity").alias("high_since"))
    return found.join(people, "profile_id").select(
        "profile_id", "email", "first_name", "last_name", "phone_number", F.col("_last.date_of_activity").alias("last_date"),
        "_last.systolic", "_last.diastolic", "high_in_a_row", "high_since")
