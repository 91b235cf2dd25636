"""Laws of the jobs that write tables: round trips, idempotent merges and stage reuse."""

import pandas as pd
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir
from shiftcraft.operators import areas as area_ops
from shiftcraft.plans import history, weekly
from shiftcraft.plans.inputs import Inputs
from shiftcraft.sources import csv_io
from shiftcraft.sources.store import TableStore, fingerprint


def test_csv_export_reads_back_exactly(spark):
    path = data_dir("sf0.001")
    history.export_history_csv(spark, path)
    store = TableStore(spark)
    key = fingerprint(data=path)
    inputs = Inputs(spark, path)
    orders = csv_io.read_orders_csv(spark, store.latest_path("orders_csv", key))
    couriers = csv_io.read_partners_delays_csv(spark, store.latest_path("partners_delays_csv", key))
    assert_same_rows(orders, inputs.clean_orders.toPandas())
    assert_same_rows(couriers, inputs.clean_couriers.toPandas())
    header = spark.read.text(store.latest_path("orders_csv", key)).first().value
    assert header == "delivery_area_id,date,orders_cnt"


def test_area_versions_merge_is_idempotent_and_gap_free(spark):
    path = data_dir("odd")
    first = history.area_versions_scd(spark, path).toPandas()
    second = history.area_versions_scd(spark, path).toPandas()
    assert_same_rows(spark.createDataFrame(first), second)
    current = first[first.is_current]
    dim = area_ops.current_areas(Inputs(spark, path).areas_raw).toPandas()
    assert sorted(current.delivery_area_id) == sorted(dim.delivery_area_id)
    for _, group in first.sort_values("valid_from").groupby("delivery_area_id"):
        starts, ends = list(group.valid_from), list(group.valid_to)
        assert ends[:-1] == starts[1:] and pd.isna(ends[-1])


def test_late_loads_merged_in_batches_equal_a_rebuild(spark):
    path = data_dir("sf0.001")
    expected = Inputs(spark, path).clean_orders.toPandas()
    for batches in (1, 4):
        assert_same_rows(history.upsert_late_order_loads(spark, path, batches=batches), expected)
    assert_same_rows(history.upsert_late_order_loads(spark, path, batches=4), expected)


def test_history_as_of_latest_load_equals_clean_history(spark):
    path = data_dir("sf0.001")
    inputs = Inputs(spark, path)
    last = inputs.orders_raw.agg(F.max("loaded_at")).first()[0]
    assert_same_rows(history.order_history_as_of_load(spark, path, last), inputs.clean_orders.toPandas())
    early = history.order_history_as_of_load(spark, path).select("delivery_area_id", "hour_ts")
    late = history.order_history_as_of_load(spark, path, last).select("delivery_area_id", "hour_ts")
    assert early.subtract(late).count() == 0


def test_weekly_plan_reuses_saved_stages(spark):
    path = data_dir("sf0.001")
    plan = weekly.WeeklyPlan(spark, path, "naive")
    first = plan.hourly_plan().toPandas()
    stored = plan.store.latest_path("hourly_plan", plan.key("plan"))
    again = weekly.naive_hourly_plan(spark, path)
    assert plan.store.latest_path("hourly_plan", plan.key("plan")) == stored
    assert_same_rows(again, first)
    assert (first.workers >= 0).all() and set(first.columns) == set(weekly.PLAN_COLUMNS)
    totals = weekly.naive_weekly_roster_hours(spark, path).toPandas()
    roster = plan.roster().toPandas()
    hours = ((roster.shift_end - roster.shift_start).dt.total_seconds() / 3600).sum()
    assert hours == totals.paid_hours.sum() and len(roster) == totals.shifts.sum()


def test_rejected_and_valid_rows_partition_the_feeds(spark):
    path = data_dir("odd")
    inputs = Inputs(spark, path)
    rejected = history.rejected_feed_rows(spark, path)
    from shiftcraft.operators import cleaning
    valid = cleaning.valid_orders(inputs.orders_raw).count() + cleaning.valid_couriers(inputs.couriers_raw).count()
    assert rejected.count() + valid == inputs.orders_raw.count() + inputs.couriers_raw.count()


def test_plan_from_exported_csv_equals_plan_from_feeds(spark):
    from shiftcraft.plans.from_csv import plan_week_from_csv
    path = data_dir("sf0.001")
    history.export_history_csv(spark, path)
    store = TableStore(spark)
    key = fingerprint(data=path)
    orders_csv, partners_csv = store.latest_path("orders_csv", key), store.latest_path("partners_delays_csv", key)
    holidays = Inputs(spark, path).holidays
    for model in ("naive", "linear"):
        plan, roster = plan_week_from_csv(spark, orders_csv, partners_csv, model=model, holidays=holidays)
        expected = weekly.WeeklyPlan(spark, path, model)
        assert_same_rows(plan, expected.hourly_plan().toPandas())
        assert roster.count() == expected.roster().count()


def test_default_calendar_lists_fixed_days_off(spark):
    from shiftcraft.sources.calendar import default_holidays
    days = {r.day for r in default_holidays(spark, 2024, 2025).collect()}
    assert len(days) == 28
    assert {d.isoformat() for d in days if d.year == 2024} >= {"2024-01-08", "2024-02-23", "2024-11-04"}


def test_linear_weekly_plan_schedules_every_needed_hour(spark):
    plan = weekly.linear_weekly_plan(spark, data_dir("sf0.001")).toPandas()
    assert len(plan) > 0 and (plan.scheduled >= plan.workers).all()
    assert set(plan.columns) == set(weekly.PLAN_COLUMNS) | {"scheduled"}


def test_late_loads_merged_in_reverse_order_equal_a_rebuild(spark, tmp_path):
    from shiftcraft.operators import cleaning
    from shiftcraft.streaming.feeds import order_table
    path = data_dir("odd")
    inputs = Inputs(spark, path)
    valid = cleaning.valid_orders(inputs.orders_raw)
    week = F.date_trunc("week", F.col("loaded_at").cast("timestamp"))
    weeks = sorted(r[0] for r in valid.select(week.alias("w")).distinct().collect())
    table = order_table(spark, str(tmp_path / "versions"))
    for i, start in enumerate(reversed(weeks)):
        part = valid.where(week == F.lit(start))
        table.write(cleaning.resolve_orders(part, keep_loaded_at=True), f"week-{i}")
    assert table.rows().select("batch").distinct().count() == len(weeks) > 1
    assert_same_rows(table.read().select("delivery_area_id", "hour_ts", "orders_cnt"), inputs.clean_orders.toPandas())
