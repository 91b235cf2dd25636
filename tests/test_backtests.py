"""Holdout errors of the trained forecasters, worked out again with pandas and NumPy."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from conftest import data_dir
from shiftcraft.operators import forecaster as fc
from shiftcraft.plans import forecast_models as fm
from shiftcraft.plans import weekly
from shiftcraft.plans.inputs import Inputs

AREA = "delivery_area_id"


def hourly_errors(clean, valid, daily):
    """Error per origin but the latest: hours seen in any area, shares of each day, both roundings, actual orders above 0."""
    clean = clean.assign(day=clean.hour_ts.dt.normalize())
    hours = np.sort(clean[clean.day >= clean.day.max() - pd.Timedelta(days=21)].hour_ts.unique())
    orders = clean.set_index([AREA, "hour_ts"]).orders_cnt
    daily = daily.dropna().assign(origin=pd.to_datetime(daily.origin), day=pd.to_datetime(daily.day)).set_index([AREA, "origin", "day"]).daily_forecast
    valid = valid.assign(origin=pd.to_datetime(valid.origin))
    wrong: dict = {}
    for area, origin in valid.loc[valid.origin < valid.origin.max(), [AREA, "origin"]].itertuples(index=False):
        for back in range(7):
            day = origin - pd.Timedelta(days=back)
            that_day = [h for h in hours if day <= h < day + pd.Timedelta(days=1)]
            counts = np.array([orders.get((area, h), 0) for h in that_day], float)
            forecast = daily.get((area, origin, day + pd.Timedelta(days=7)))
            if forecast is None or not counts.sum():
                continue
            for hour, count in zip(that_day, counts):
                actual = orders.get((area, hour + pd.Timedelta(days=7)), 0)
                if actual > 0:
                    wrong.setdefault(origin.date(), []).append(abs(actual - np.round(count / counts.sum() * np.round(forecast))) / actual)
    return {origin: (len(errors), np.mean(errors)) for origin, errors in wrong.items()}


@pytest.mark.parametrize("job, fit, predict, close", [
    (fm.linear_hourly_backtest, fc.fit_linear, fc.predict_linear, 1e-9), (fm.boosted_hourly_backtest, fc.fit_boosted, fc.predict_boosted, 1e-2)])
def test_hourly_backtests(spark, monkeypatch, job, fit, predict, close):
    monkeypatch.setitem(fc.BOOSTED_PARAMS, "maxIter", 2)
    path = data_dir("sf0.001")
    inputs = Inputs(spark, path)
    valid, daily = fm.holdout_forecasts(inputs, fit, predict)
    expected = hourly_errors(inputs.clean_orders.toPandas(), valid.toPandas(), daily.toPandas())
    got = {r.origin: (r.hours, r.mape) for r in job(spark, path).collect()}
    hours, overall = got.pop(None)
    assert {o: n for o, (n, _) in got.items()} == {o: n for o, (n, _) in expected.items()} and hours == sum(n for n, _ in expected.values())
    assert all(mape == pytest.approx(expected[o][1], rel=close) for o, (_, mape) in got.items())
    assert overall == pytest.approx(np.mean([m for _, m in got.values()]))


def test_linear_holdout_error_matches_numpy(spark):
    path = data_dir("sf0.01")
    examples, valid = fm.holdout(Inputs(spark, path))
    train = fc.feature_frame(examples).select("horizon", *fc.FEATURES, "label").toPandas().astype(float).dropna()
    valid = valid.select("horizon", *fc.FEATURES, "actual").toPandas().astype(float).dropna()
    got = {r.horizon: (r.rows, r.mape) for r in fm.linear_forecast_holdout_mape(spark, path).collect()}
    errors = {}
    for h, part in train.groupby("horizon"):
        test, x = valid[valid.horizon == h], part[fc.FEATURES]
        slopes = np.linalg.lstsq(x - x.mean(), part.label - part.label.mean(), rcond=None)[0]
        predicted = np.maximum(0, (part.label.mean() + (test[fc.FEATURES] - x.mean()) @ slopes) * test.week_median)
        errors[h] = (len(test), np.mean(np.abs(test.actual - predicted) / test.actual))
    assert got.pop(None) == (sum(n for n, _ in errors.values()), pytest.approx(np.mean([m for _, m in errors.values()]), rel=1e-6))
    assert got == {h: (n, pytest.approx(m, rel=1e-6)) for h, (n, m) in errors.items()}


def test_default_forecast_and_couriers_of_next_week(spark, monkeypatch):
    monkeypatch.setitem(fc.BOOSTED_PARAMS, "maxIter", 2)
    path = data_dir("sf0.001")
    latest = Inputs(spark, path).latest_day
    hourly = fm.next_week_hourly_forecast(spark, path).toPandas()
    needed = weekly.next_week_required_couriers(spark, path).toPandas()
    assert set(hourly.hour_ts.dt.date) == {latest + dt.timedelta(days=k) for k in range(1, 8)}
    assert (hourly.orders >= 0).all() and (hourly.orders == hourly.orders.round()).all()
    both = needed.merge(hourly, on=[AREA, "hour_ts"], suffixes=("", "_forecast"))
    assert len(both) == len(needed) == len(hourly) and (both.orders == both.orders_forecast).all()
    assert ((both.workers == 0) == (both.orders == 0)).all() and both.workers.le(50).all()
    assert (both.workers[~both.feasible] == 50).all()
