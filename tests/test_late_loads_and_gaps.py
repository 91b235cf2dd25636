"""Late loads, missing forecasts, interrupted merges and the planned week's coverage."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from conftest import assert_same_rows, data_dir
from pyspark.sql import functions as F

from shiftcraft.operators import forecaster as fc
from shiftcraft.plans import forecast_models, history, weekly
from shiftcraft.plans.from_csv import weekly_plan_from_csv
from shiftcraft.plans.inputs import Inputs
from shiftcraft.sources.batch_table import BatchTable

TABLES = ["area_hour_orders", "area_hour_couriers", "delivery_areas", "cities", "holiday_calendar"]


def folder_with(spark, **changed):
    """A copy of the smallest tables in a folder of its own, some of them changed by the test."""
    folder = tempfile.mkdtemp(prefix="shiftcraft-case-")
    for name in TABLES:
        rows = spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{name}.parquet"))
        changed.get(name, lambda x: x)(rows).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("first, then", [(1, 1), (4, 4), (4, 3)])
def test_merge_keeps_up_with_a_growing_feed(spark, first, then):
    cut = F.lit("2027-01-05 00:00:00").cast("timestamp_ntz")
    path = folder_with(spark, area_hour_orders=lambda x: x.where(F.col("loaded_at") <= cut))
    assert_same_rows(history.upsert_late_order_loads(spark, path, batches=first), Inputs(spark, path).clean_orders.toPandas())
    spark.read.parquet(os.path.join(data_dir("sf0.001"), "area_hour_orders.parquet")).where(
        F.col("loaded_at") > cut).write.mode("append").parquet(f"{path}/area_hour_orders.parquet")
    assert_same_rows(history.upsert_late_order_loads(spark, path, batches=then), Inputs(spark, path).clean_orders.toPandas())


def test_stopped_merge_resumes_with_another_batch_count(spark, monkeypatch):
    path, written = folder_with(spark), []
    write = BatchTable.write

    def stops(self, rows, batch):
        if len(written) == 2:
            write(self, rows.limit(5), batch)  # a part of the batch is stored, but not noted as merged
            raise RuntimeError("stopped")
        written.append(batch)
        write(self, rows, batch)
    monkeypatch.setattr(BatchTable, "write", stops)
    with pytest.raises(RuntimeError):
        history.upsert_late_order_loads(spark, path, batches=4)
    monkeypatch.setattr(BatchTable, "write", write)
    assert_same_rows(history.upsert_late_order_loads(spark, path, batches=1), Inputs(spark, path).clean_orders.toPandas())


def test_calendar_that_ends_early_gives_no_forecast_instead_of_zero(spark):
    path = folder_with(spark, holiday_calendar=lambda x: x.where(F.col("day") < "2026-12-01"))
    daily = forecast_models.linear_daily_forecast(spark, path).toPandas()
    assert len(daily) and daily.forecast.isna().all()
    assert forecast_models.linear_hourly_forecast(spark, path).count() == 0


def test_week_of_history_gives_no_boosted_forecast(spark):
    inputs = Inputs(spark, data_dir("sf0.001"))
    first = dt.datetime.combine(inputs.latest_day - dt.timedelta(days=6), dt.time())
    path = folder_with(spark, area_hour_orders=lambda x: x.where(F.col("hour_ts") >= F.lit(str(first)).cast("timestamp_ntz")))
    daily = forecast_models.boosted_daily_forecast(spark, path).toPandas()
    assert len(daily) and daily.forecast.isna().all()


def test_default_plan_covers_its_need(spark, monkeypatch):
    monkeypatch.setitem(fc.BOOSTED_PARAMS, "maxIter", 3)
    path = folder_with(spark)
    covered = weekly.plan_roster_coverage(spark, path).toPandas()
    assert len(covered) and (covered.surplus == covered.scheduled - covered.need).all() and (covered.surplus >= 0).all()
    hourly = weekly.weekly_workforce_plan(spark, path).toPandas()
    assert covered.need.sum() == hourly.workers.sum() and hourly.orders.notna().all()
    from_files = weekly_plan_from_csv(spark, path).toPandas()
    assert len(from_files) == len(hourly) and set(from_files.columns) == {"delivery_area_id", "hour_ts", "orders", "workers", "feasible"}


def test_search_profile_counts_every_forecast_hour(spark):
    path = data_dir("sf0.001")
    hours = forecast_models.linear_hourly_forecast(spark, path).where("orders > 0").count()
    profile = weekly.staffing_search_profile(spark, path).toPandas()
    assert profile.hours.sum() == hours and profile.infeasible_share.between(0, 1).all()
