"""How many people next week's roster takes, and where they are missing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.panel import between_days
from ..operators.work_weeks import assign_couriers
from .inputs import Inputs
from .weekly import WeeklyPlan

AREA = "delivery_area_id"


def courier_work_weeks(spark: SparkSession, data_dir: str, max_shifts: int = 5) -> DataFrame:
    """Next week's shifts, each given to a courier of its area, with the fewest couriers that may work them."""
    roster = WeeklyPlan(spark, data_dir, "linear").roster()
    return assign_couriers(roster, max_shifts).select(AREA, "courier", "shift_start", "shift_end")


def hiring_need(paid: DataFrame, forecast_areas: DataFrame, worked: DataFrame, areas: DataFrame) -> DataFrame:
    """Paid hours of the coming roster against hours worked, per area with either, and its city.

    An area with a forecast that needs nobody has 0 planned hours; one without a forecast has none (null).
    """
    planned = forecast_areas.select(AREA).distinct().join(paid.groupBy(AREA).agg(F.sum("paid_hours").alias("_paid")), AREA, "left").select(
        AREA, F.coalesce("_paid", F.lit(0)).cast("long").alias("planned_hours"))
    hours = worked.groupBy(AREA).agg(F.coalesce(F.sum("partners_cnt"), F.lit(0)).cast("long").alias("worked_hours"))
    return (planned.join(hours, AREA, "full_outer").fillna(0, ["worked_hours"]).join(areas.select(AREA, "city_id"), AREA, "left")
            .select(AREA, "city_id", "planned_hours", "worked_hours", (F.col("planned_hours") - F.col("worked_hours")).alias("extra_hours")))


def courier_hiring_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Courier hours that next week's roster pays for against those worked last week, per area."""
    inputs = Inputs(spark, data_dir)
    plan = WeeklyPlan(spark, model="linear", inputs=inputs)
    last_week = between_days(inputs.latest_day - dt.timedelta(days=6), inputs.latest_day)
    return hiring_need(plan.roster_totals(), plan.hourly_plan(), inputs.clean_couriers.where(last_week), inputs.areas)
