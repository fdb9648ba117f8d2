"""Forecasts of staff hours. All entries are made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from carestar.operators.forecasts import forecast, levels
from carestar.plans.staffing import forecast_errors, forecast_hours, project_weeks

MONDAY = dt.date(2024, 1, 1)


def test_levels_resist_an_outlier_and_follow_a_lasting_change():
    rng = np.random.default_rng(1)
    quiet = 20 + rng.normal(0, 1, 60)
    quiet[30] = 5000
    assert abs(levels(quiet, 0.1)[31:] - 20).max() < 2
    moved = np.concatenate([20 + rng.normal(0, 1, 60), 30 + rng.normal(0, 1, 40)])
    assert abs(forecast(moved, 13)[:, 0] - 30).max() < 2


def test_a_yearly_pattern_is_expected_again():
    weeks = np.arange(169)
    series = 50 + 20 * np.sin(2 * np.pi * weeks / 52) + np.random.default_rng(2).normal(0, 2, 169)
    found = forecast(series[:156], 13)
    assert np.sqrt(np.mean((found[:, 0] - series[156:]) ** 2)) < 6
    assert ((found[:, 1] <= found[:, 0]) & (found[:, 0] <= found[:, 2]) & (found[:, 1] >= 0)).all()


@pytest.mark.parametrize("series", [[], [3.0], [0.0] * 20, [1.0, 2.0]])
def test_short_and_empty_series(series):
    found = forecast(np.array(series), 4)
    assert found.shape == (4, 3) and np.isfinite(found).all() and found[0, 0] == pytest.approx(np.mean(series) if series else 0)


def _entries(spark, rows):
    return spark.createDataFrame(
        [(i, 1 + i % 2, p, d, h) for i, (p, d, h) in enumerate(rows)],
        "record_no long, export_id long, project string, start_date string, duration_decimal string")


def test_weeks_copies_and_partial_weeks(spark):
    day = lambda n: (MONDAY + dt.timedelta(n)).strftime("%m/%d/%Y")
    rows = [("A", day(-2), "9"), ("A", day(0), "1.5"), ("A", day(0), "1.5"), ("A", day(6), " 2 "), ("A", day(7), "1,50"),
            ("A", "2024-01-09", "7"), (None, day(15), "4"), (None, day(22), "5"), ("A", None, "1"), ("A", day(1), None)]
    weekly = project_weeks(_entries(spark, rows))
    assert {(r["project"], (r["week_start"] - MONDAY).days, r["hours"]) for r in weekly.collect()} == {
        ("A", -7, 9.0), ("A", 0, 3.5), (None, 14, 4.0), (None, 21, 5.0)}
    found = {(r["project"], (r["week_start"] - MONDAY).days // 7): r for r in forecast_hours(weekly, ahead=2).collect()}
    # Three whole weeks: the days before the first Monday and after the last Sunday are left out.
    assert set(found) == {(p, w) for p in ("A", None) for w in (1, 2, 3, 4)}
    assert [found["A", w]["hours"] for w in (1, 2, 3, 4)] == [0, 0, None, None]
    assert [found[None, w]["hours"] for w in (1, 2, 3)] == [0, 4, None]
    assert found["A", 1]["forecast"] == 3.5 and found["A", 1]["last_year"] is None
    assert forecast_hours(weekly.limit(0)).collect() == []


def test_errors_beside_last_year(spark):
    rng = np.random.default_rng(3)
    rows = [(p, MONDAY + dt.timedelta(7 * w), float(v), MONDAY, MONDAY + dt.timedelta(7 * 130 - 1))
            for p in ("A", "B") for w, v in enumerate(30 + rng.normal(0, 5, 130))]
    weekly = spark.createDataFrame(rows, "project string, week_start date, hours double, first_day date, last_day date")
    forecasts = forecast_hours(weekly)
    held_out = [r for r in forecasts.collect() if r["hours"] is not None]
    errors = {r["project"]: r for r in forecast_errors(forecasts).collect()}
    assert errors[None]["all_projects"] and errors[None]["weeks"] == len(held_out) == 26
    assert errors[None]["last_year_error"] == pytest.approx(np.sqrt(np.mean([(r["hours"] - r["last_year"]) ** 2 for r in held_out])))
    assert errors[None]["forecast_error"] < errors[None]["last_year_error"] and errors[None]["share_in_range"] >= 0.65
