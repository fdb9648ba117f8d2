"""Continuation propensity: how likely a participant is to continue the activity program.

Features per participant come from the activity fact and the person dimension: mean
vitals, age, gender, race and attendance (activities, distinct months, days between the
first and last activity). The label is the participant's newest answer to the
continuation question. A logistic regression (Spark ML, trained in parallel over the
partitions) learns from the participants who answered and scores everyone.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VITAL_FEATURES = ("systolic_blood_pressure", "diastolic_blood_pressure", "heart_rate", "weight")
NUMERIC_FEATURES = (*[f"mean_{v}" for v in VITAL_FEATURES], "age", "activities", "active_months", "tenure_days")
CATEGORICAL_FEATURES = ("gender", "race")


def participant_features(activities: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per participant with an activity: features and the newest continuation answer.

    Every feature is a per-participant partial aggregate, so a participant with many
    activities costs one row per map task before the shuffle.
    """
    acts = activities.where(F.col("profile_id").isNotNull())
    per = acts.groupBy("profile_id").agg(
        *[F.avg(F.col(v).cast("double")).alias(f"mean_{v}") for v in VITAL_FEATURES],
        F.count(F.lit(1)).cast("double").alias("activities"),
        F.count_distinct(F.trunc("date_of_activity", "month")).cast("double").alias("active_months"),
        F.datediff(F.max("date_of_activity"), F.min("date_of_activity")).cast("double").alias("tenure_days"),
        F.max_by(
            F.col("interested_in_continuing"),
            F.when(F.col("interested_in_continuing").isNotNull(), F.col("activity_id")),
        ).alias("interested_in_continuing"),
    )
    people = profiles.select(
        "profile_id", F.col("age").cast("double").alias("age"),
        *[F.coalesce(F.lower(F.trim(c)), F.lit("unknown")).alias(c) for c in CATEGORICAL_FEATURES],
    )
    # A missing number becomes 0 plus a missing flag, which the model weighs on its own;
    # unlike mean imputation this is defined even when a feature is missing everywhere.
    return per.join(people, "profile_id", "left").select(
        "profile_id", *NUMERIC_FEATURES,
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(f"{c}_filled") for c in NUMERIC_FEATURES],
        *[F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in NUMERIC_FEATURES],
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in CATEGORICAL_FEATURES],
        "interested_in_continuing",
    )


def propensity_pipeline(reg_param: float = 0.01) -> Pipeline:
    """Encode, scale and fit a logistic regression on the label column."""
    numeric = [f"{c}_filled" for c in NUMERIC_FEATURES] + [f"{c}_missing" for c in NUMERIC_FEATURES]
    indexed = [f"{c}_index" for c in CATEGORICAL_FEATURES]
    encoded = [f"{c}_onehot" for c in CATEGORICAL_FEATURES]
    return Pipeline(stages=[
        StringIndexer(inputCols=list(CATEGORICAL_FEATURES), outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=numeric + encoded, outputCol="_raw_features"),
        StandardScaler(inputCol="_raw_features", outputCol="features", withMean=False, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=100),
    ])


def _with_label(features: DataFrame) -> DataFrame:
    return features.withColumn("label", F.col("interested_in_continuing").cast("double"))


def fit_propensity(features: DataFrame, reg_param: float = 0.01):
    """Fit the pipeline on participants with an answer."""
    train = _with_label(features).where(F.col("label").isNotNull())
    return propensity_pipeline(reg_param).fit(train)


def score_propensity(model, features: DataFrame) -> DataFrame:
    """(profile_id, activities, interested_in_continuing, score) for every participant."""
    scored = model.transform(_with_label(features).fillna(0.0, subset=["label"]))
    return scored.select(
        "profile_id", F.col("activities").cast("long").alias("activities"), "interested_in_continuing",
        vector_to_array("probability")[1].alias("score"),
    )


def continuation_propensity(activities: DataFrame, profiles: DataFrame) -> DataFrame:
    """Score every participant by a model trained on the answered continuation question."""
    features = participant_features(activities, profiles)
    return score_propensity(fit_propensity(features), features)
