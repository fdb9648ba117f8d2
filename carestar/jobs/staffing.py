"""Jobs on staff planning: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestar.plans.staffing import forecast_errors, forecast_hours, project_weeks
from carestar.session import stager
from carestar.sources.feeds import TIMESHEET, read_feed


def _forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_hours(stager(spark, "staffing")(project_weeks(read_feed(spark, data_dir, TIMESHEET))))


def forecast_staff_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly hours per project with an 80 % range: the last quarter, held out, and the coming one."""
    return _forecasts(spark, data_dir).drop("last_year")


def staff_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the forecasts of the last quarter were off, beside the hours of a year earlier."""
    return forecast_errors(_forecasts(spark, data_dir))
