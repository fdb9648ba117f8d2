"""Health ratings of activity participants beside those of similar people who never took part.

Similar is who would have joined with about the same probability, judged by age, gender and
race. A logistic regression learns that probability from everyone compared.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.functions.text import strip

# Scores are multiples of 1 / SCORE_STEPS. Their differences are then exact, so ties are true
# ties, and the table of distinct scores has at most this many rows and one, whatever the data.
SCORE_STEPS = 1 << 16
FEATURES = 1 << 12  # slots that genders, races and ages by decade are hashed to


def rated_people(profiles: DataFrame, responses: DataFrame, activities: DataFrame) -> DataFrame:
    """People of known age with their mean health rating and whether they are participants.

    Of participants only responses after the day of their first activity count. Genders are
    reduced to their initial and races to their first word in lower case, because the programs
    write them differently, which would tell participants from others.
    """
    joined = activities.where("profile_id is not null").groupBy("profile_id").agg(
        F.min("date_of_activity").alias("_joined")).where("_joined is not null")
    answers = responses.where(F.col("profile_id").isNotNull() & F.col("health_self_assessment").between(1, 5)).groupBy(
        "profile_id", F.to_date("timestamp").alias("_day")).agg(
        F.sum("health_self_assessment").alias("_sum"), F.count("*").alias("_n"))
    ratings = answers.join(joined, "profile_id", "left").where("_joined is null or _day > _joined").groupBy("profile_id").agg(
        F.max("_joined").isNotNull().alias("participant"), (F.sum("_sum") / F.sum("_n")).alias("rating"))
    return profiles.where("age is not null").select(
        "profile_id", "age", F.substring(F.lower(strip("gender")), 1, 1).alias("gender"),
        F.regexp_extract(F.lower(strip("race")), r"^\w*", 0).alias("race")).join(ratings, "profile_id")


def add_scores(people: DataFrame) -> DataFrame:
    """``people`` with ``score``, the learned probability of being a participant.

    A missing gender or race counts as a value of its own. ``people`` is read several times.
    """
    if people.isEmpty():
        return people.withColumn("score", F.lit(None).cast("double"))
    known = people.select("*", F.col("age").cast("double").alias("_age"), F.floor(F.col("age") / 10).cast("string").alias("_decade"),
                          F.col("participant").cast("double").alias("_label"))
    model = Pipeline(stages=[
        FeatureHasher(inputCols=["_age", "_decade", "gender", "race"], outputCol="_features", numFeatures=FEATURES),
        LogisticRegression(featuresCol="_features", labelCol="_label", probabilityCol="_probability", regParam=1e-4),
    ]).fit(known)
    return model.transform(known).select(
        *people.columns, (F.round(vector_to_array("_probability")[1] * SCORE_STEPS) / SCORE_STEPS).alias("score"))


def add_nearest(people: DataFrame) -> DataFrame:
    """``people`` with ``match_profile_id``, for participants the other person of nearest score.

    Of equally near people the smallest id is taken; one person may match several. Everyone of
    a score is reduced to one row first, so the search goes over the distinct scores alone.
    """
    scores = people.groupBy("score").agg(F.min(F.when(~F.col("participant"), F.col("profile_id"))).alias("_who"))
    other = F.when(F.col("_who").isNotNull(), F.struct("score", "_who"))
    up, down = Window.orderBy("score"), Window.orderBy(F.desc("score"))
    sides = scores.select("score", F.last(other, ignorenulls=True).over(up).alias("_below"),
                          F.last(other, ignorenulls=True).over(down).alias("_above"))
    below, above = (F.when(F.col(side).isNotNull(), F.struct(
        F.abs(F.col("score") - F.col(side)["score"]).alias("far"), F.col(side)["_who"].alias("who"))) for side in ("_below", "_above"))
    nearest = sides.select("score", F.least(below, above)["who"].alias("_nearest"))
    return people.join(F.broadcast(nearest), "score", "left").select(
        *people.columns, F.when(F.col("participant"), F.col("_nearest")).alias("match_profile_id"))


def matching_balance(people: DataFrame) -> DataFrame:
    """How alike participants and others are, before and after matching.

    One row per ``attribute`` and ``value``: the mean rating and mean age, and the share of each
    gender and race, among ``participants``, all ``others`` and the participants' ``matches``.
    """
    chosen = people.where("match_profile_id is not null").groupBy(F.col("match_profile_id").alias("profile_id")).agg(
        F.count("*").alias("_times"))
    weighed = people.join(chosen, "profile_id", "left").select(
        "age", "gender", "race", "rating", F.col("participant").cast("int").alias("participants"),
        (~F.col("participant")).cast("int").alias("others"), F.coalesce("_times", F.lit(0)).alias("matches"))
    groups = ("participants", "others", "matches")
    totals = weighed.agg(*(F.sum(g).alias(f"_{g}") for g in groups))

    def means(c: str) -> DataFrame:
        return weighed.agg(*(F.try_divide(F.sum(F.col(c) * F.col(g)), F.sum(g)).cast("double").alias(g) for g in groups)).select(
            F.lit(c).alias("attribute"), F.lit(None).cast("string").alias("value"), *groups)

    def shares(c: str) -> DataFrame:
        counts = weighed.groupBy(F.col(c).alias("value")).agg(*(F.sum(g).alias(g) for g in groups))
        return counts.join(F.broadcast(totals)).select(
            F.lit(c).alias("attribute"), "value", *(F.try_divide(F.col(g).cast("double"), F.col(f"_{g}")).alias(g) for g in groups))

    return means("rating").union(means("age")).union(shares("gender")).union(shares("race"))
