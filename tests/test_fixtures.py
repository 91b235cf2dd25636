"""Small inputs with known answers, one per non-obvious rule of the pipeline."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shiftcraft.functions.calendar import daypart, daypart_index, is_on_hour, weekday_name
from shiftcraft.operators import features as feat
from shiftcraft.operators import metrics, panel, staffing
from shiftcraft.operators.hourly import split_daily

D = dt.date
T = dt.datetime


def _hourly(spark, rows):
    return spark.createDataFrame(rows, "delivery_area_id long, hour_ts timestamp_ntz, orders_cnt long")


def _daily(spark, values, area=1, start=D(2024, 1, 1)):
    hourly = _hourly(spark, [(area, T.combine(start + dt.timedelta(days=i), dt.time(12)), v)
                             for i, v in enumerate(values)])
    return panel.daily_orders(hourly)


def test_dense_grid_keeps_only_seen_hours(spark):
    clean = _hourly(spark, [(1, T(2024, 1, 1, 9), 2), (1, T(2024, 1, 1, 11), 3), (2, T(2024, 1, 2, 9), 4)])
    grid = panel.dense_grid(clean, panel.history_bounds(clean)).collect()
    assert len(grid) == 6
    assert all(r.hour_ts.hour != 10 for r in grid)
    assert sorted(r.orders for r in panel.daily_orders(clean).collect()) == [4.0, 5.0]


def test_lags_count_rows_and_median_scales(spark):
    daily = _daily(spark, [10, 20, 30, 0, 40, 50, 60, 70, 80])
    rows = {r.origin.day: r for r in feat.median_scaled(feat.lag_lead(daily)).collect()}
    assert sorted(rows) == [8, 9]
    assert rows[8].week_median == 40 and rows[8].sprev_1 == 1.75 and rows[8].sprev_7 == 0.25
    assert rows[8].sfuture_1 == 2
    assert rows[9].week_median == 50 and rows[9].sprev_1 == 1.6 and rows[9].sprev_7 == 0.4
    assert rows[9].sfuture_1 is None


def test_no_scoring_row_when_last_week_has_zero_day(spark):
    daily = _daily(spark, [10, 20, 30, 0, 40, 50, 60, 70, 80])
    assert feat.scoring_rows(daily, D(2024, 1, 9)).count() == 0
    full = _daily(spark, [10, 20, 30, 35, 40, 50, 60, 70, 80])
    (row,) = feat.scoring_rows(full, D(2024, 1, 9)).collect()
    assert row.origin == D(2024, 1, 9) and row.week_median == 50 and row.weekday == 1


@pytest.mark.parametrize("shares,forecast,expected", [([0.5, 0.5], 5.0, [2, 2]), ([0.25, 0.75], 10.5, [2, 8])])
def test_hourly_split_rounds_half_to_even_twice(spark, shares, forecast, expected):
    profile = spark.createDataFrame(
        [(1, T(2024, 1, 1, 9 + i), s) for i, s in enumerate(shares)],
        "delivery_area_id long, hour_ts timestamp_ntz, share double")
    daily = spark.createDataFrame([(1, D(2024, 1, 8), forecast)], "delivery_area_id long, day date, daily_forecast double")
    out = split_daily(profile, daily).orderBy("hour_ts").collect()
    assert [r.orders for r in out] == expected
    assert out[0].hour_ts == T(2024, 1, 8, 9)


def test_daypart_bins_are_right_closed(spark):
    hours = [0, 4, 5, 8, 9, 20, 21, 23]
    df = spark.createDataFrame([(h,) for h in hours], "h int")
    out = df.select(daypart_index("h").alias("i"), daypart("h").alias("p")).collect()
    assert [r.i for r in out] == [0, 0, 1, 1, 2, 4, 5, 5]
    assert [r.p for r in out][:3] == ["Late Night", "Late Night", "Early Morning"]


def test_weekday_name_and_on_hour(spark):
    df = spark.createDataFrame([(D(2024, 1, 1), T(2024, 1, 1, 9), T(2024, 1, 1, 9, 0, 0, 1))],
                               "d date, a timestamp_ntz, b timestamp_ntz")
    row = df.select(weekday_name("d").alias("n"), is_on_hour("a").alias("a"), is_on_hour("b").alias("b")).first()
    assert (row.n, row.a, row.b) == ("Monday", True, False)


def test_on_time_copy_keeps_original_ratios(spark):
    hist = spark.createDataFrame(
        [(1, T(2024, 1, 1, 9), 10.0, 2, 0.2, 5.0, 0.2, 9, "Morning"),
         (1, T(2024, 1, 1, 10), 4.0, 2, 0.0, 2.0, 0.5, 10, "Morning")],
        "delivery_area_id long, hour_ts timestamp_ntz, orders_cnt double, partners_cnt int, delay_rate double, "
        "perc double, inv_perc double, hour int, daypart string")
    out = staffing.augment_on_time(hist).orderBy("hour_ts", "kind").collect()
    assert [(r.kind, r.orders_cnt, r.delay_rate, r.perc, r.inv_perc) for r in out] == [
        ("observed", 10.0, 0.2, 5.0, 0.2), ("on_time", 8.0, 0.0, 5.0, 0.2), ("observed", 4.0, 0.0, 2.0, 0.5)]


def test_stand_in_search_is_strict(spark):
    df = spark.createDataFrame([(0,), (1,), (6,), (200,)], "orders_cnt long")
    out = staffing.required(df).orderBy("orders_cnt").collect()
    assert [(r.workers, r.feasible) for r in out] == [(0, True), (1, True), (3, True), (50, False)]


def test_mape_averages_horizons_not_rows(spark):
    pairs = spark.createDataFrame([(1, 10.0, 9.0), (1, 20.0, 26.0), (2, 10.0, 15.0)],
                                  "horizon int, actual double, predicted double")
    rows = {r.horizon: r for r in metrics.horizon_mape(pairs).collect()}
    assert rows[None].mape == pytest.approx(0.35)
    assert rows[None].rows == 3


def test_holiday_offsets(spark):
    holidays = spark.createDataFrame([(D(2021, 1, 1),), (D(2021, 11, 4),), (D(2022, 1, 1),), (D(2022, 1, 7),),
                                      (D(2022, 2, 23),), (D(2022, 1, 1),)], "day date")
    days = spark.createDataFrame([(D(2021, 11, 4),), (D(2021, 11, 30),), (D(2022, 1, 1),), (D(2022, 1, 8),)],
                                 "target_day date")
    got = {r.target_day: (r.is_holiday, r.last_holiday, r.next_holiday, r.last_holiday_weekday, r.next_holiday_weekday)
           for r in feat.holiday_day_features(days, holidays).collect()}
    assert got[D(2021, 11, 4)] == (1, -307, 0, 4, 3)
    assert got[D(2021, 11, 30)] == (0, -26, 32, 3, 5)
    assert got[D(2022, 1, 1)] == (1, -58, 0, 3, 5)
    assert got[D(2022, 1, 8)] == (0, -1, 46, 4, 2)


def test_holiday_features_null_without_calendar_day(spark):
    holidays = spark.createDataFrame([(D(2022, 1, 7),)], "day date")
    days = spark.createDataFrame([(D(2021, 6, 1),), (D(2023, 1, 1),)], "target_day date")
    got = {r.target_day: r for r in feat.holiday_day_features(days, holidays).collect()}
    assert got[D(2021, 6, 1)].last_holiday is None and got[D(2021, 6, 1)].next_holiday == 220
    assert got[D(2023, 1, 1)].next_holiday is None and got[D(2023, 1, 1)].last_holiday_weekday == 4


def test_session_time_zone_does_not_change_days(spark):
    clean = _hourly(spark, [(1, T(2024, 1, 1, 23), 2), (1, T(2024, 1, 2, 0), 3)])
    before = sorted((r.day, r.orders) for r in panel.daily_orders(clean).collect())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        after = sorted((r.day, r.orders) for r in panel.daily_orders(clean).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after == [(D(2024, 1, 1), 2.0), (D(2024, 1, 2), 3.0)]


def test_clean_history_ignores_repeats_and_takes_latest_load(spark):
    from shiftcraft.operators.cleaning import clean_orders
    raw = spark.createDataFrame(
        [(1, 10, T(2024, 1, 1, 9), 5, T(2024, 1, 1, 10), "a"),
         (1, 10, T(2024, 1, 1, 9), 5, T(2024, 1, 1, 10), "a"),
         (1, 10, T(2024, 1, 1, 9), 7, T(2024, 1, 5, 10), "b"),
         (1, 10, T(2024, 1, 1, 9), 9, T(2024, 1, 5, 10), "c"),
         (1, 10, T(2024, 1, 1, 9), 99, T(2024, 1, 9, 10), "d"),
         (1, 10, T(2024, 1, 1, 9, 30), 3, T(2024, 1, 1, 10), "e")],
        "delivery_area_id long, city_id long, hour_ts timestamp_ntz, orders_cnt long, loaded_at timestamp_ntz, "
        "batch_id string")
    raw = raw.unionByName(spark.createDataFrame(
        [(1, 10, T(2024, 1, 1, 9), -1, T(2024, 1, 20, 10), "f")], raw.schema))
    assert [(r.hour_ts, r.orders_cnt) for r in clean_orders(raw).collect()] == [(T(2024, 1, 1, 9), 99)]
    shuffled = raw.orderBy(F.rand(3)).repartition(3)
    assert [r.orders_cnt for r in clean_orders(shuffled).collect()] == [99]
