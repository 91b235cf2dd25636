"""Plans of past days see only what was known then, and compare hour by hour."""

import datetime as dt

from conftest import assert_same_rows, data_dir
from pyspark.sql import functions as F

from shiftcraft.plans import replay
from shiftcraft.plans.inputs import Inputs

HOURS = "delivery_area_id long, hour_ts timestamp_ntz"
NEED = {"intercept": 0.04, "perc": 0.01, "partners_cnt": -0.001}   # a made-up delay model


def at(day, hour):
    return dt.datetime(2027, 1, day, hour)


def test_later_loads_do_not_change_the_plan_of_a_past_week(spark):
    inputs = Inputs(spark, data_dir("sf0.001"))
    run_at = dt.datetime.combine(inputs.latest_day - dt.timedelta(days=6), dt.time(6))
    past = inputs.known_at(run_at)
    assert past.latest_day < run_at.date() and past.orders_raw.agg(F.max("loaded_at")).first()[0] <= run_at
    changed = inputs.known_at(run_at)
    later = inputs.orders_raw.withColumn("orders_cnt", F.when(F.col("loaded_at") > run_at, 999).otherwise(F.col("orders_cnt")))
    full = Inputs(spark, inputs.data_dir)
    full.__dict__["orders_raw"] = later
    changed = full.known_at(run_at)
    assert_same_rows(changed.clean_orders, past.clean_orders.toPandas())
    assert past.state != inputs.known_at(run_at + dt.timedelta(days=1)).state

    rows = replay.weekly_plan_replay(spark, inputs.data_dir).toPandas()
    assert list(rows.columns) == ["delivery_area_id", "day", "forecast_orders", "actual_orders", "planned_hours", "needed_hours", "short_hours"]
    assert not rows.duplicated(["delivery_area_id", "day"]).any() and (rows.short_hours >= rows.needed_hours - rows.planned_hours).all()
    assert set(rows.day) <= {past.latest_day + dt.timedelta(days=k) for k in range(1, 8)}


def test_hours_missing_on_either_side_have_no_orders(spark):
    forecast = spark.createDataFrame([(1, at(4, 9), 6.0), (1, at(4, 10), 0.0), (2, at(5, 9), 2.0)], f"{HOURS}, orders double")
    actual = spark.createDataFrame([(1, at(4, 9), 1), (1, at(4, 23), 8), (1, at(5, 9), 50), (3, at(4, 9), 50)], f"{HOURS}, orders_cnt long")
    delay = lambda n, w: max(0, 0.04 + 0.01 * n / w - 0.001 * w)
    couriers = lambda n: next((w for w in range(1, 51) if delay(n, w) < 0.05), 50) if n else 0
    got = {r.delivery_area_id: tuple(r)[2:] for r in replay.compare_with_actuals(forecast, actual, NEED).collect()}
    assert got == {1: (6.0, 9, couriers(6), couriers(1) + couriers(8), couriers(8)), 2: (2.0, 0, couriers(2), 0, 0)}


def test_changes_between_two_plans(spark):
    plan = f"{HOURS}, orders double, workers int"
    before = spark.createDataFrame([(1, at(4, 9), 5.0, 2), (1, at(5, 9), 5.0, 2), (1, at(5, 10), 5.0, 2), (2, at(5, 9), 1.0, 1), (4, at(5, 9), 0.0, 0)], plan)
    after = spark.createDataFrame([(1, at(5, 9), 7.0, 2), (1, at(5, 11), 9.0, 3), (1, at(6, 9), 5.0, 9), (3, at(5, 9), 4.0, 2)], plan)
    got = sorted(tuple(r) for r in replay.plan_changes(before, after).collect())
    assert got == [(1, at(5, 10), 5.0, 0.0, 2, 0), (1, at(5, 11), 0.0, 9.0, 0, 3), (2, at(5, 9), 1.0, None, 1, None), (3, at(5, 9), None, 4.0, None, 2)]


def test_daily_replan_lists_only_changed_hours(spark):
    rows = replay.daily_replan_changes(spark, data_dir("sf0.001")).toPandas().fillna({"previous_workers": 0, "current_workers": 0})
    assert len(rows) and (rows.previous_workers != rows.current_workers).all()
    assert not rows.duplicated(["delivery_area_id", "hour_ts"]).any()
