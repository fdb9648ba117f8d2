"""Weekly staff hours per project and their forecast for the coming quarter."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.functions import parse as P
from carestar.functions import text as X
from carestar.operators.forecasts import YEAR, forecast
from carestar.plans.analysis import duplicate_records
from carestar.sources.feeds import TIMESHEET

QUARTER = 13  # weeks


def project_weeks(entries: DataFrame) -> DataFrame:
    """(project, week_start, hours, first_day, last_day) of entries with a valid date and duration.

    A re-exported entry counts once. Weeks start on Monday; the days are the earliest and latest of the week's entries.
    """
    rows = entries.select(
        "record_no", "project", P.parse_date(X.null_tokens("start_date"), P.MMDDYYYY).alias("day"),
        P.to_number(X.null_tokens("duration_decimal")).alias("hours")).where("day is not null and hours is not null")
    once = rows.join(duplicate_records(entries, TIMESHEET).select("record_no"), "record_no", "left_anti")
    return once.groupBy("project", F.trunc("day", "week").alias("week_start")).agg(
        F.sum("hours").cast("double").alias("hours"), F.min("day").alias("first_day"), F.max("day").alias("last_day"))


def forecast_hours(weekly: DataFrame, ahead: int = QUARTER) -> DataFrame:
    """Forecasts for the last ``ahead`` whole weeks, from the weeks before them, and for as many to come.

    ``weekly`` is staged ``project_weeks``. Columns: project, week_start, hours (null for coming weeks),
    forecast, low, high and ``last_year`` (hours 52 weeks earlier; null if there was no such week). A week
    is whole if it lies between the first and the last day of all entries; weeks without entries are 0.
    A project is a small group: one number a week, whatever the number of entries.
    """
    days = weekly.agg(F.min("first_day"), F.max("last_day")).first()
    first, end = (pd.Timestamp(d) if d else pd.Timestamp(0) for d in days)
    first += pd.Timedelta(days=-first.weekday() % 7)
    weeks = max(0, ((end - first).days + 1) // 7)
    places = weekly.select("project", F.floor(F.datediff("week_start", F.lit(first.date())) / 7).cast("int").alias("place"), "hours")

    def forecasts(rows: pd.DataFrame) -> pd.DataFrame:
        series, whole = np.zeros(weeks), rows[rows["place"].between(0, weeks - 1)]
        series[whole["place"]] = whole["hours"]
        held_out = min(ahead, weeks)
        past = forecast(series[: weeks - held_out], ahead)[:held_out]
        place = np.arange(weeks - held_out, weeks + ahead)
        known = np.concatenate([series, np.full(ahead, np.nan)])
        values = np.vstack([past, forecast(series, ahead)])
        return pd.DataFrame({
            "project": rows["project"].iloc[0], "place": place, "hours": known[place], "forecast": values[:, 0],
            "low": values[:, 1], "high": values[:, 2],
            "last_year": np.where(place >= YEAR, known[np.maximum(place - YEAR, 0)] if len(known) else np.nan, np.nan)})

    found = places.groupBy("project").applyInPandas(
        forecasts, "project string, place int, hours double, forecast double, low double, high double, last_year double")
    number = lambda c: F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c)
    return found.select("project", F.date_add(F.lit(first.date()), F.col("place") * 7).alias("week_start"),
                        number("hours"), "forecast", "low", "high", number("last_year"))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Per project and over all (null, ``all_projects``): how far forecasts and last year's hours were off.

    Root mean squared errors over the held-out weeks that have a value a year earlier, the share of
    weeks whose hours lay in the range, and the range's mean width.
    """
    squared = lambda c: F.sqrt(F.avg(F.pow(F.col("hours") - F.col(c), 2)))
    return forecasts.where("hours is not null and last_year is not null").rollup("project").agg(
        (F.grouping("project") == 1).alias("all_projects"), F.count("*").alias("weeks"),
        squared("forecast").alias("forecast_error"), squared("last_year").alias("last_year_error"),
        F.avg(F.col("hours").between(F.col("low"), F.col("high")).cast("double")).alias("share_in_range"),
        F.avg(F.col("high") - F.col("low")).alias("mean_range"))
