"""The weekly plan from CSV histories in the planning layout.

Demand history: ``delivery_area_id,date,orders_cnt`` with one row per area and
hour. Staffing history: ``delivery_area_id,dttm,partners_cnt,delay_rate``.
Timestamps are ``yyyy-MM-dd HH:mm:ss`` wall-clock times. These are the files
``export_history_csv`` writes, so a history cleaned here can be planned
elsewhere, and histories kept as CSV can be planned without the raw feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.csv_io import CSV_OPTIONS, export_history, read_orders_csv, read_partners_delays_csv
from ..sources.store import TableStore, fingerprint
from .inputs import Inputs
from .weekly import WeeklyPlan


def csv_inputs(spark: SparkSession, orders_csv: str, partners_delays_csv: str,
               holidays: DataFrame | None = None) -> Inputs:
    """Inputs over the two CSV histories (read with explicit schemas)."""
    return Inputs.from_frames(spark, f"csv:{orders_csv}|{partners_delays_csv}",
                              read_orders_csv(spark, orders_csv), read_partners_delays_csv(spark, partners_delays_csv),
                              holidays, files=[orders_csv, partners_delays_csv])


def plan_week_from_csv(spark: SparkSession, orders_csv: str, partners_delays_csv: str, model: str = "boosted",
                       holidays: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Forecast, staff and roster next week from CSV histories; returns (hourly plan, roster).

    Stages are saved and reused like the plan over raw feeds.
    """
    plan = WeeklyPlan(spark, model=model, inputs=csv_inputs(spark, orders_csv, partners_delays_csv, holidays))
    return plan.hourly_plan(), plan.roster()


def exported_histories(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Paths of both clean histories as CSV, written unless they already are for the feeds' present files."""
    inputs, store = Inputs(spark, data_dir), TableStore(spark)
    key = fingerprint(data=data_dir, state=inputs.state, use="planning")
    paths = [store.latest_path(name, key) for name in ("orders_csv", "partners_delays_csv")]
    return tuple(paths) if all(paths) else export_history(store, inputs.clean_orders, inputs.clean_couriers, key)


def weekly_plan_from_csv(spark: SparkSession, data_dir: str, orders_csv: str | None = None,
                         partners_delays_csv: str | None = None, model: str = "boosted") -> DataFrame:
    """The whole plan from CSV files; writes forecast and couriers as CSV and the roster as a table.

    Without paths, the histories of ``data_dir`` are exported first. Holidays come from its calendar.
    """
    if not (orders_csv and partners_delays_csv):
        orders_csv, partners_delays_csv = exported_histories(spark, data_dir)
    inputs = csv_inputs(spark, orders_csv, partners_delays_csv, Inputs(spark, data_dir).holidays)
    plan = WeeklyPlan(spark, model=model, inputs=inputs)
    hourly = plan.hourly_plan()
    for name, columns in (("hourly_forecast_csv", ["orders"]), ("required_couriers_csv", ["workers", "feasible"])):
        plan.store.write(hourly.select("delivery_area_id", "hour_ts", *columns), name, plan.key(name), fmt="csv", **CSV_OPTIONS)
    plan.roster()
    return hourly
