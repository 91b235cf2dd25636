"""Jobs without a SQL statement, checked against brute force in pandas and NumPy or by their laws."""

import numpy as np
import pandas as pd
import pytest

from conftest import data_dir, duck
from shiftcraft.plans import forecast_models, forecasting, history, reports, staffing

DAYPARTS = ["Late Night", "Early Morning", "Morning", "Noon", "Eve", "Night"]


def _rank_ok(values: np.ndarray, q: float, v: float, slack: float = 0.01) -> bool:
    n = len(values)
    below, at_most = (values < v).sum(), (values <= v).sum()
    return below <= q * n + slack * n and at_most >= q * n - slack * n


def test_hourly_order_quantiles_within_rank_error(spark):
    path = data_dir("sf0.01")
    clean = duck(history.CLEAN_ORDER_HISTORY_SQL, path)
    got = reports.approx_hourly_order_quantiles(spark, path).toPandas()
    assert len(got) == clean.delivery_area_id.nunique()
    for r in got.itertuples():
        values = clean.loc[clean.delivery_area_id == r.delivery_area_id, "orders_cnt"].to_numpy(float)
        assert r.n_hours == len(values)
        assert r.p50 <= r.p90 <= r.p99
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert _rank_ok(values, q, v)


def test_arrival_delay_quantiles_within_rank_error(spark):
    path = data_dir("sf0.001")
    got = reports.approx_arrival_delay_quantiles(spark, path).toPandas()
    for source, table in [("orders", "area_hour_orders"), ("couriers", "area_hour_couriers")]:
        raw = duck(f"SELECT CAST(hour_ts AS DATE) AS day, "
                   f"epoch_us(loaded_at - hour_ts) / 3600000000.0 AS lag FROM {table}", path)
        raw["day"] = pd.to_datetime(raw["day"]).dt.date
        for r in got[got.source == source].itertuples():
            values = raw.loc[raw.day == r.day, "lag"].to_numpy(float)
            assert r.rows == len(values) and r.p50 <= r.p95 <= r.p99
            for q, v in [(0.5, r.p50), (0.95, r.p95), (0.99, r.p99)]:
                assert _rank_ok(values, q, v)


def test_distinct_active_areas_within_five_percent(spark):
    path = data_dir("sf0.01")
    exact = duck(f"""
        WITH c AS ({history.CLEAN_ORDER_HISTORY_SQL}), a AS ({history.AREA_DIMENSION_CURRENT_SQL})
        SELECT a.city_id, CAST(c.hour_ts AS DATE) AS day, CAST(sum(orders_cnt) AS BIGINT) AS orders,
               count(DISTINCT c.delivery_area_id) AS n
        FROM c LEFT JOIN a USING (delivery_area_id) WHERE orders_cnt > 0 GROUP BY 1, 2""", path)
    got = reports.approx_distinct_active_areas(spark, path).toPandas()
    merged = exact.assign(day=pd.to_datetime(exact.day).dt.date).merge(
        got, on=["city_id", "day"], how="outer", indicator=True)
    assert (merged._merge == "both").all()
    assert (merged.orders_x == merged.orders_y).all()
    assert ((merged.active_areas - merged.n).abs() <= 0.05 * merged.n).all() and (merged.active_areas >= 1).all()


def test_delay_model_holdout_mae_matches_numpy(spark):
    path = data_dir("sf0.01")
    split = duck(staffing.DELAY_HOLDOUT_SPLIT_SQL, path)
    hist = duck(staffing.STAFFING_FEATURE_HISTORY_SQL, path)
    rows = split.merge(hist[["delivery_area_id", "hour_ts", "perc", "inv_perc", "daypart"]],
                       on=["delivery_area_id", "hour_ts"])
    train = rows[rows.side == "train"]
    delayed = train[train.delay_rate > 0].copy()
    delayed["orders_cnt"] = delayed.orders_cnt - delayed.orders_cnt * delayed.delay_rate
    delayed["delay_rate"] = 0.0
    aug = pd.concat([train, delayed])

    def design(df):
        return np.column_stack([df.orders_cnt, df.partners_cnt, df.perc, df.inv_perc]
                               + [(df.daypart == d).astype(float) for d in DAYPARTS]).astype(float)

    x, y = design(aug), aug.delay_rate.to_numpy(float)
    mx, my = x.mean(0), y.mean()
    coef = np.linalg.lstsq(x - mx, y - my, rcond=None)[0]
    test = rows[rows.side == "test"]
    pred = np.maximum(0.0, design(test) @ coef + (my - mx @ coef))
    (got,) = staffing.delay_model_holdout_mae(spark, path).collect()
    assert got.rows == len(test)
    assert got.mae == pytest.approx(np.abs(pred - test.delay_rate.to_numpy(float)).mean(), rel=1e-9, abs=1e-12)


def test_area_history_coverage_by_brute_force(spark):
    path = data_dir("sf0.01")
    clean = duck(history.CLEAN_ORDER_HISTORY_SQL, path)
    daily = duck(forecasting.DAILY_AREA_ORDERS_SQL, path).sort_values(["delivery_area_id", "day"])
    examples = duck(forecasting.FORECAST_TRAINING_EXAMPLES_SQL, path)
    got = {r.delivery_area_id: r for r in forecasting.area_history_coverage(spark, path).collect()}
    assert set(got) == set(clean.delivery_area_id)
    for area, part in clean.groupby("delivery_area_id"):
        r = got[area]
        days = daily[daily.delivery_area_id == area].day.tolist()
        assert r.first_day == part.hour_ts.min().date() and r.last_day == part.hour_ts.max().date()
        assert r.nonzero_days == len(days)
        assert r.first_origin == (pd.Timestamp(days[6]).date() if len(days) >= 7 else None)
        assert r.examples == (examples.delivery_area_id == area).sum()


def test_linear_hourly_forecast_splits_the_daily_forecast(spark):
    path = data_dir("sf0.01")
    daily = forecast_models.linear_daily_forecast(spark, path).toPandas()
    hourly = forecast_models.linear_hourly_forecast(spark, path).toPandas()
    profile = forecasting.hourly_share_profile(spark, path).toPandas()
    profile["hour_ts"] = profile.hour_ts + pd.Timedelta(days=7)
    merged = hourly.merge(profile, on=["delivery_area_id", "hour_ts"])
    assert len(merged) == len(hourly)
    expected = np.round(merged.share * np.round(merged.daily_forecast))
    assert (merged.orders == expected).all() and (merged.orders >= 0).all()
    per_day = hourly.assign(day=hourly.hour_ts.dt.date).groupby(["delivery_area_id", "day"]).daily_forecast.first()
    lookup = daily.set_index(["delivery_area_id", "day"]).forecast
    for key, value in per_day.items():
        assert value == pytest.approx(lookup[key])


def test_staffing_validation_counts_the_test_side(spark):
    path = data_dir("sf0.001")
    split = duck(staffing.DELAY_HOLDOUT_SPLIT_SQL, path)
    (got,) = staffing.staffing_holdout_mape(spark, path).collect()
    assert got.rows == (split.side == "test").sum()
    assert 0 <= got.infeasible <= got.rows and got.mape >= 0


def test_boosted_holdout_reports_every_model(spark):
    path = data_dir("sf0.001")
    from shiftcraft.operators import forecaster
    saved = dict(forecaster.BOOSTED_PARAMS)
    forecaster.BOOSTED_PARAMS.update(maxIter=5, maxDepth=3)
    try:
        got = forecast_models.boosted_forecast_holdout_mape(spark, path).toPandas()
    finally:
        forecaster.BOOSTED_PARAMS.clear()
        forecaster.BOOSTED_PARAMS.update(saved)
    naive = forecasting.naive_daily_mape(spark, path).toPandas()
    assert set(got.model) == {"boosted", "linear", "naive"}
    for model, part in got.groupby("model"):
        assert np.isfinite(part.mape).all() and part.horizon.isna().sum() == 1
    mine = got[got.model == "naive"].set_index("horizon").mape.sort_index()
    ref = naive.set_index("horizon").mape.sort_index()
    assert np.allclose(mine.to_numpy(), ref.to_numpy())
