"""Saved stages are reused while their inputs stay as they are, and rebuilt once they change."""

from __future__ import annotations

import datetime as dt

from conftest import data_dir
from pyspark.sql import functions as F

from shiftcraft.plans import weekly
from shiftcraft.plans.from_csv import csv_inputs
from shiftcraft.plans.inputs import Inputs
from shiftcraft.plans.weekly import WeeklyPlan
from shiftcraft.sources.csv_io import CSV_OPTIONS, orders_layout, partners_delays_layout
from shiftcraft.sources.manifest import days_state, files_state


def plan_over(spark, folder, holidays):
    return WeeklyPlan(spark, inputs=csv_inputs(spark, f"{folder}/orders", f"{folder}/couriers", holidays))


def test_changed_csv_gives_a_new_plan(spark, tmp_path):
    inputs = Inputs(spark, data_dir("sf0.001"))
    orders = orders_layout(inputs.clean_orders)
    partners_delays_layout(inputs.clean_couriers).write.options(**CSV_OPTIONS).csv(f"{tmp_path}/couriers")
    orders.write.options(**CSV_OPTIONS).csv(f"{tmp_path}/orders")
    first = plan_over(spark, tmp_path, inputs.holidays)
    before = first.hourly_plan().agg(F.sum("orders")).first()[0]
    path = first.store.latest_path("hourly_plan", first.key("plan"))
    again = plan_over(spark, tmp_path, inputs.holidays)
    again.hourly_plan()
    assert again.store.latest_path("hourly_plan", again.key("plan")) == path  # nothing changed, nothing rebuilt

    corrected = orders.withColumn("orders_cnt", F.col("orders_cnt") * 3)
    corrected.write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{tmp_path}/orders")
    after = plan_over(spark, tmp_path, inputs.holidays).hourly_plan().agg(F.sum("orders")).first()[0]
    assert after > 2 * before


def test_changed_calendar_gives_a_new_plan(spark):
    path = data_dir("sf0.001")
    plan, changed = WeeklyPlan(spark, path), WeeklyPlan(spark, path)
    tomorrow = plan.inputs.latest_day + dt.timedelta(days=1)
    extra = spark.createDataFrame([(tomorrow, "Flood", "public")], plan.inputs.holidays.schema)
    changed.inputs.__dict__["holidays"] = plan.inputs.holidays.union(extra)
    assert plan.key("forecast") == WeeklyPlan(spark, path).key("forecast") != changed.key("forecast")
    renamed = plan.inputs.holidays.withColumn("holiday_name", F.lit("x")).repartition(3)
    assert days_state(renamed) == days_state(plan.inputs.holidays)


def test_files_are_told_apart_by_name_length_and_change_time(spark, tmp_path):
    (tmp_path / "a.csv").write_text("1")
    states = [files_state(spark, str(tmp_path))]
    for name, text in (("b.csv", "1"), ("b.csv", "22"), ("c.csv", "1")):
        (tmp_path / name).write_text(text)
        states.append(files_state(spark, str(tmp_path)))
    assert len(set(states)) == 4 and states[-1] == files_state(spark, str(tmp_path))


def test_histories_without_files_are_never_reused(spark):
    inputs = Inputs(spark, data_dir("sf0.001"))
    frames = [Inputs.from_frames(spark, "memory", inputs.clean_orders, holidays=inputs.holidays) for _ in range(2)]
    assert frames[0].state == frames[0].state != frames[1].state


def test_courier_search_does_not_follow_the_files_of_the_forecast(spark, small_dir, monkeypatch):
    plan, given, required = weekly.WeeklyPlan(spark, small_dir, "naive"), [], weekly.st.required
    monkeypatch.setattr(plan.store, "is_complete", lambda name, key: name != "required_couriers" and plan.store.latest_path(name, key) is not None)
    monkeypatch.setattr(weekly.st, "required", lambda hours, *rest: given.append(hours) or required(hours, *rest))
    plan.required_couriers()
    assert "RepartitionByExpression" in given[0]._jdf.queryExecution().logical().toString()
