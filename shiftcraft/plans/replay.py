"""Plans of past days, made from what was known then: a test against reality, and what a daily rerun changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import day_of, daypart
from ..operators import staffing as st
from ..operators.panel import between_days
from ..session import materialize
from .forecast_models import hourly_of, linear_daily_of
from .inputs import Inputs
from .weekly import WeeklyPlan

AREA = "delivery_area_id"
KEY = [AREA, "hour_ts"]
RUN_HOUR = dt.time(6)   # when the daily plan is made


def delay_model_of(inputs: Inputs) -> dict[str, float]:
    """The delay model fitted on the whole staffing history of ``inputs``."""
    history = st.feature_history(inputs.clean_orders, inputs.clean_couriers)
    return st.fit_delay_model(st.augment_on_time(st.training_rows(history)))


def compare_with_actuals(forecast: DataFrame, actual: DataFrame, model: dict[str, float]) -> DataFrame:
    """Per area and day with forecast hours: orders and courier hours, planned and as the actual orders needed.

    Both histories hold one row per area and hour (``orders`` and ``orders_cnt``). An hour that one of them
    lacks has no orders there. The same ``model`` turns both into couriers, so the difference is the forecast's.
    """
    days = forecast.select(AREA, day_of("hour_ts").alias("day")).distinct()
    actual = actual.withColumn("day", day_of("hour_ts")).join(days, [AREA, "day"], "left_semi").drop("day")
    hours = forecast.select(*KEY, "orders").join(actual.select(*KEY, "orders_cnt"), KEY, "full_outer").fillna(0, ["orders", "orders_cnt"])
    hours = hours.withColumn("daypart", daypart(F.hour("hour_ts")))
    hours = st.required(hours, "orders", model).withColumnRenamed("workers", "planned").drop("feasible")
    hours = st.required(hours, "orders_cnt", model).withColumnRenamed("workers", "needed")
    totals = hours.groupBy(AREA, day_of("hour_ts").alias("day")).agg(
        F.sum("orders").alias("forecast_orders"), F.sum("orders_cnt").alias("actual_orders"),
        F.sum("planned").alias("planned_hours"), F.sum("needed").alias("needed_hours"),
        F.sum(F.greatest(F.col("needed") - F.col("planned"), F.lit(0))).alias("short_hours"))
    return totals


def weekly_plan_replay(spark: SparkSession, data_dir: str, run_at: dt.datetime | None = None) -> DataFrame:
    """Plan a past week from what was loaded before it, and compare with the couriers its actual orders needed.

    Without ``run_at`` the latest full week is planned, as of its first morning.
    """
    inputs = Inputs(spark, data_dir)
    run_at = run_at or dt.datetime.combine(inputs.latest_day - dt.timedelta(days=6), RUN_HOUR)
    past = inputs.known_at(run_at)
    forecast = materialize(hourly_of(past, linear_daily_of(past)))
    week = between_days(past.latest_day + dt.timedelta(days=1), past.latest_day + dt.timedelta(days=7))
    return compare_with_actuals(forecast, inputs.clean_orders.where(week), delay_model_of(past))


def plan_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Area-hours of the days in both plans whose courier counts differ.

    An hour that a plan lacks has no orders and couriers if the plan has the area, and nulls otherwise.
    Nulls compare as no couriers.
    """
    shared = previous.select(day_of("hour_ts").alias("day")).distinct().intersect(current.select(day_of("hour_ts").alias("day")).distinct())

    def side(plan: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        hours = plan.withColumn("day", day_of("hour_ts")).join(F.broadcast(shared), "day", "left_semi")  # a few days
        return (hours.select(*KEY, F.col("orders").alias(f"{name}_orders"), F.col("workers").alias(f"{name}_workers")),
                plan.select(AREA).distinct().withColumn(f"_{name}", F.lit(True)))

    (before, areas_before), (after, areas_after) = side(previous, "previous"), side(current, "current")
    hours = before.join(after, KEY, "full_outer").join(areas_before, AREA, "left").join(areas_after, AREA, "left")
    filled = {f"{name}_{value}": F.when(F.col(f"_{name}"), F.coalesce(f"{name}_{value}", F.lit(0)))
              for name in ("previous", "current") for value in ("orders", "workers")}
    return (hours.withColumns(filled)
            .where(F.coalesce("previous_workers", F.lit(0)) != F.coalesce("current_workers", F.lit(0)))
            .select(*KEY, "previous_orders", "current_orders", "previous_workers", "current_workers"))


def daily_replan_changes(spark: SparkSession, data_dir: str, run_at: dt.datetime | None = None) -> DataFrame:
    """Area-hours for which the plan made at ``run_at`` needs other couriers than the one made a day earlier.

    Both plans are saved stages, so yesterday's is read if it was made then, and stays for later comparisons.
    """
    inputs = Inputs(spark, data_dir)
    run_at = run_at or dt.datetime.combine(inputs.latest_day + dt.timedelta(days=1), RUN_HOUR)
    made = lambda when: WeeklyPlan(spark, model="linear", inputs=inputs.known_at(when)).hourly_plan()
    return plan_changes(made(run_at - dt.timedelta(days=1)), made(run_at))
