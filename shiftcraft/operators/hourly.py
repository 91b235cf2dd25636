"""Hourly shares and the split of daily forecasts into hours."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import add_hours, day_of
from .panel import Bounds, between_days, dense_grid

AREA = "delivery_area_id"


def week_bounds(latest_day: dt.date, days: int = 7, areas: int | None = None) -> Bounds:
    first = latest_day - dt.timedelta(days=days - 1)
    return Bounds(dt.datetime.combine(first, dt.time()), dt.datetime.combine(latest_day, dt.time(23)), areas)


def share_profile(clean: DataFrame, areas: DataFrame, latest_day: dt.date, days: int = 7,
                  area_count: int | None = None) -> DataFrame:
    """Last week's hourly shares of each day's total, for the given areas.

    The grid is built from the week's rows only (the filter reaches the scan);
    hours seen in any area appear for every area, with 0 where it had none.
    """
    bounds = week_bounds(latest_day, days, area_count)
    week = clean.where(between_days(bounds.first_day, latest_day))
    grid = dense_grid(week, bounds).join(areas.select(AREA).distinct(), AREA, "left_semi")
    per_day = Window.partitionBy(AREA, day_of("hour_ts"))
    total = F.sum("orders_cnt").over(per_day)
    return grid.select(AREA, "hour_ts", "orders_cnt", total.alias("day_total"),
                       F.coalesce(F.try_divide(F.col("orders_cnt").cast("double"), total.cast("double")),
                                  F.lit(0.0)).alias("share"))


def split_daily(profile: DataFrame, daily_forecast: DataFrame, days_ahead: int = 7) -> DataFrame:
    """Move each profile hour ``days_ahead`` days forward and give it its share of the day.

    ``daily_forecast`` has ``delivery_area_id``, ``day`` (the target day) and
    ``daily_forecast``. Both roundings are half to even: the daily value first,
    then the hour, so hours need not sum to the rounded day.
    """
    target = profile.select(AREA, add_hours("hour_ts", 24 * days_ahead).alias("hour_ts"), "share")
    target = target.withColumn("day", day_of("hour_ts"))
    joined = target.join(daily_forecast.where(F.col("daily_forecast").isNotNull()), [AREA, "day"], "inner")
    return joined.select(AREA, "hour_ts",
                         F.bround(F.col("share") * F.bround(F.col("daily_forecast"), 0), 0).alias("orders"),
                         "daily_forecast")
