"""Streams over feeds split into load-day files must end equal to the batch results.

The feeds are split into one file per load day, in load order, and read a few
files per micro-batch; each job is stopped after part of the files and started
again from its checkpoint once the rest arrived.
"""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir
from shiftcraft.functions.calendar import hours_between
from shiftcraft.operators import cleaning, staffing
from shiftcraft.plans import reports
from shiftcraft.plans.inputs import Inputs
from shiftcraft.streaming.feeds import upsert_orders
from shiftcraft.streaming.jobs import DailyOrdersStream, JoinedFeedsStream, OrderHistoryStream


def split_by_load_day(source: str, target: str) -> list[str]:
    """Write one file per load day of ``source`` into ``target``; returns the file paths in load order."""
    table = pq.read_table(source)
    days = pc.cast(table["loaded_at"], "date32")
    paths = []
    for i, day in enumerate(sorted(set(days.to_pylist()))):
        part = table.filter(pc.equal(days, day))
        paths.append(os.path.join(target, f"part-{i:05d}.parquet"))
        pq.write_table(part, paths[-1])
    return paths


def staged(paths: list[str], landing: str, upto: int) -> None:
    """Move the first ``upto`` files into the landing folder, keeping their load order in file times."""
    os.makedirs(landing, exist_ok=True)
    for i, path in enumerate(paths[:upto]):
        target = os.path.join(landing, os.path.basename(path))
        if not os.path.exists(target):
            os.link(path, target)
            os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.fixture(scope="module")
def feeds():
    folder = tempfile.mkdtemp(prefix="shiftcraft-feeds-")
    src = data_dir("sf0.001")
    orders = split_by_load_day(os.path.join(src, "area_hour_orders.parquet"), tempfile.mkdtemp(dir=folder))
    couriers = split_by_load_day(os.path.join(src, "area_hour_couriers.parquet"), tempfile.mkdtemp(dir=folder))
    return folder, orders, couriers


def test_order_history_survives_restart_and_replay(spark, feeds):
    folder, orders, _ = feeds
    landing = os.path.join(tempfile.mkdtemp(dir=folder), "orders")
    job = OrderHistoryStream(spark, tempfile.mkdtemp(dir=folder))
    staged(orders, landing, len(orders) // 2)
    job.run(landing, max_files_per_trigger=4)
    staged(orders, landing, len(orders))
    job.run(landing, max_files_per_trigger=7)
    inputs = Inputs(spark, data_dir("sf0.001"))
    expected = inputs.clean_orders.toPandas()
    assert_same_rows(job.table(), expected)
    batches = sorted(r.batch for r in job.history.rows().select("batch").distinct().collect())
    assert len(batches) > 2
    rejected = cleaning.rejected_order_rows(inputs.orders_raw).count()
    assert job.quarantine.read().count() == rejected
    again = spark.read.schema(inputs.orders_raw.schema).parquet(*[os.path.join(landing, os.path.basename(p)) for p in orders[:4]])
    upsert_orders(again, batches[0], job.history, job.quarantine)  # as after a stop before the checkpoint
    assert_same_rows(job.table(), expected)
    assert job.quarantine.read().count() == rejected
    day = job.history.days()[3]
    assert {r.d for r in job.history.read([day]).select(F.to_date("hour_ts").alias("d")).distinct().collect()} == {day}


def test_joined_history_and_alerts_follow_both_feeds(spark, feeds):
    folder, orders, couriers = feeds
    base = tempfile.mkdtemp(dir=folder)
    o_land, c_land = os.path.join(base, "o"), os.path.join(base, "c")
    job = JoinedFeedsStream(spark, os.path.join(base, "job"))
    staged(orders, o_land, len(orders) // 3)
    staged(couriers, c_land, 2 * len(couriers) // 3)
    job.run(o_land, c_land, max_files_per_trigger=5)
    staged(orders, o_land, len(orders))
    staged(couriers, c_land, len(couriers))
    job.run(o_land, c_land, max_files_per_trigger=5)
    inputs = Inputs(spark, data_dir("sf0.001"))
    history = staffing.feature_history(inputs.clean_orders, inputs.clean_couriers)
    assert_same_rows(job.staffing(), history.toPandas())
    alerts = history.where((F.col("orders_cnt") > 0) & (F.col("delay_rate") > 0.05)).select(
        "delivery_area_id", "hour_ts", F.col("orders_cnt").cast("long").alias("orders_cnt"), "partners_cnt",
        "delay_rate", F.bround(F.col("orders_cnt") * F.col("delay_rate"), 0).cast("long").alias("late_orders"))
    assert_same_rows(job.active_alerts(), alerts.toPandas())


def test_daily_totals_with_lateness_and_late_side_table(spark, feeds):
    folder, orders, _ = feeds
    landing = os.path.join(tempfile.mkdtemp(dir=folder), "orders")
    job = DailyOrdersStream(spark, tempfile.mkdtemp(dir=folder))
    staged(orders, landing, len(orders) // 2)
    job.run(landing, max_files_per_trigger=3)
    assert len(job.counted.days()) - len(job.finished.days()) in range(1, 5)  # few days are open
    staged(orders, landing, len(orders))
    job.run(landing, max_files_per_trigger=9)
    raw = Inputs(spark, data_dir("sf0.001")).orders_raw
    assert_same_rows(job.table(), reports.daily_within_lateness(raw).toPandas())
    late = cleaning.valid_orders(raw).where(hours_between("hour_ts", "loaded_at") > 48)
    assert job.late_rows().count() == late.count()


def test_daily_totals_of_files_in_any_order(spark, feeds):
    folder, orders, _ = feeds
    landing = os.path.join(tempfile.mkdtemp(dir=folder), "orders")
    job = DailyOrdersStream(spark, tempfile.mkdtemp(dir=folder))
    staged(orders[::-1], landing, len(orders))
    job.run(landing, max_files_per_trigger=15)
    assert_same_rows(job.table(), reports.daily_within_lateness(Inputs(spark, data_dir("sf0.001")).orders_raw).toPandas())


def test_joined_history_of_one_batch_is_read_as_written(spark):
    job = JoinedFeedsStream(spark, tempfile.mkdtemp())
    job.run(*[os.path.join(data_dir("sf0.001"), f"{name}.parquet") for name in ("area_hour_orders", "area_hour_couriers")])
    assert "Exchange" not in job.staffing()._jdf.queryExecution().executedPlan().toString()
