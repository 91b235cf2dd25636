"""Forecast and staffing error metrics, computed as plain aggregations."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import add_hours, day_of
from .features import HORIZONS
from .panel import Bounds, between_days, dense_grid

AREA = "delivery_area_id"


def horizon_pairs(rows: DataFrame, predict: Callable[[int], Column]) -> DataFrame:
    """(horizon, actual, predicted) for every row and horizon with a known actual."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(h).alias("horizon"), F.col(f"future_{h}").alias("actual"), predict(h).alias("predicted"))
        for h in range(1, HORIZONS + 1)])).alias("p")
    return rows.select(pairs).select("p.*").where(F.col("actual").isNotNull())


def with_overall(per_group: DataFrame, group: str, count: str, value: str) -> DataFrame:
    """Append a row with a null group: the summed count and the unweighted mean of the values."""
    overall = per_group.agg(F.sum(count).alias(count), F.avg(value).alias(value)).select(
        F.lit(None).cast(per_group.schema[group].dataType).alias(group), count, value)
    return per_group.unionByName(overall)


def horizon_mape(pairs: DataFrame) -> DataFrame:
    """MAPE per horizon (a fraction), plus the unweighted mean over horizons."""
    per_h = pairs.groupBy("horizon").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(F.col("actual") - F.col("predicted")) / F.col("actual")).alias("mape"))
    return with_overall(per_h, "horizon", "rows", "mape")


def hourly_backtest(clean: DataFrame, valid: DataFrame, latest_day: dt.date, area_count: int | None = None,
                    daily: DataFrame | None = None) -> DataFrame:
    """Hourly MAPE per holdout origin, except the latest, plus the mean over origins.

    ``valid`` holds the origins (area, origin, week_median). ``daily`` holds the
    daily forecasts to split (area, origin, day, daily_forecast); without it,
    every day of an origin gets its week median (the naive forecast).

    Each grid hour of day ``d`` serves the origins ``d .. d+6``, so the grid is
    repeated seven times and joined to the origins on an equality, with no range
    join. Actual hours are matched on area and hour; hours with no actual or an
    actual of 0 are dropped.
    """
    last_origin = valid.agg(F.max("origin")).first()[0]
    if last_origin is None:
        return valid.sparkSession.createDataFrame([], "origin DATE, hours BIGINT, mape DOUBLE")
    origins = valid.where(F.col("origin") < F.lit(last_origin)).select(AREA, "origin", "week_median")
    first = latest_day - dt.timedelta(days=21)
    lo = dt.datetime.combine(first, dt.time())
    hi = dt.datetime.combine(last_origin, dt.time(23))
    grid = dense_grid(clean.where(between_days(first, last_origin)), Bounds(lo, hi, area_count))
    spread = grid.select(AREA, "hour_ts", "orders_cnt", day_of("hour_ts").alias("day"),
                         F.explode(F.sequence(F.lit(0), F.lit(6))).alias("k"))
    spread = spread.withColumn("origin", F.date_add("day", F.col("k")))
    joined = spread.join(origins, [AREA, "origin"], "inner")
    total = F.sum("orders_cnt").over(Window.partitionBy(AREA, "origin", "day"))
    share = F.coalesce(F.try_divide(F.col("orders_cnt").cast("double"), total.cast("double")), F.lit(0.0))
    shares = joined.select(AREA, "origin", "week_median", add_hours("hour_ts", 24 * 7).alias("hour_ts"),
                           F.date_add("day", 7).alias("target_day"), share.alias("share"))
    if daily is None:
        shares = shares.withColumn("daily_forecast", F.col("week_median"))
    else:
        shares = shares.join(daily.select(AREA, "origin", F.col("day").alias("target_day"), "daily_forecast"),
                             [AREA, "origin", "target_day"], "inner")
    forecast = shares.where(F.col("daily_forecast").isNotNull()).select(
        AREA, "origin", "hour_ts", F.bround(F.col("share") * F.bround("daily_forecast", 0), 0).alias("forecast"))
    actual = clean.where(F.col("orders_cnt") > 0).select(AREA, "hour_ts", F.col("orders_cnt").alias("actual"))
    matched = forecast.join(actual, [AREA, "hour_ts"], "inner")
    per_origin = matched.groupBy("origin").agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg(F.abs(F.col("actual") - F.col("forecast")) / F.col("actual")).alias("mape"))
    return with_overall(per_origin, "origin", "hours", "mape")
