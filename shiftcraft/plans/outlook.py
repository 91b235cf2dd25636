"""Further views of next week's demand: busy days, areas the plan skips, figures that add up, lasting changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import daypart
from ..operators import features as feat
from ..operators import forecaster as fc
from ..operators import quantile_regression
from ..operators import staffing as st
from ..operators.level_shifts import demand_levels
from ..operators.reconcile import reconciled
from ..session import materialize
from .forecast_models import hourly_of, linear_daily_of, scoring_rows, training_examples
from .inputs import Inputs
from .replay import delay_model_of

AREA = "delivery_area_id"
NO_CITY = -(1 << 63)   # stands for "no known city" where areas' cities take the place of areas
REFERENCE_DAYS = 7


def busy_day_staffing(spark: SparkSession, data_dir: str, quantile: float = 0.9) -> DataFrame:
    """Next week's orders at a level that only one day in ten exceeds, and the couriers that they need.

    The seven daily models estimate the ``quantile`` of a day's orders instead of their mean.
    """
    inputs = Inputs(spark, data_dir)
    examples = fc.feature_frame(training_examples(inputs, feat.lag_lead(inputs.daily)))
    models = quantile_regression.fit(examples, fc.FEATURES, "label", quantile, "horizon")
    hours = hourly_of(inputs, fc.daily_output(fc.predict_linear(models, scoring_rows(inputs))))
    hours = hours.withColumn("daypart", daypart(F.hour("hour_ts")))
    return st.required(hours, "orders", delay_model_of(inputs)).select(AREA, "hour_ts", "daily_forecast", "orders", "workers", "feasible")


def reconciled_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily forecasts made per area and per city, adjusted so that areas, cities and the company add up."""
    inputs = Inputs(spark, data_dir)
    per_area = materialize(linear_daily_of(inputs).where(F.col("forecast").isNotNull()).select(AREA, "day", "forecast"))
    city = inputs.areas.select(AREA, "city_id")
    orders = (inputs.daily.join(per_area.select(AREA).distinct(), AREA, "left_semi").join(city, AREA, "left")
              .groupBy(F.coalesce("city_id", F.lit(NO_CITY)).alias(AREA), "day").agg(F.sum("orders").alias("orders")))
    per_city = linear_daily_of(inputs.with_daily(materialize(orders)))
    return reconciled(per_area.join(city, AREA, "left").select("day", "city_id", AREA, "forecast"),
                      per_city.select("day", F.nullif(F.col(AREA), F.lit(NO_CITY)).alias("city_id"), "forecast"))


def from_peers(skipped: DataFrame, daily: DataFrame, hourly: DataFrame, cities: DataFrame) -> DataFrame:
    """Hourly orders of areas without a forecast, from their share of their peers' orders.

    ``skipped`` lists areas, ``hourly`` holds the forecasts (area, hour_ts, orders). An area's peers are the
    forecast areas of its city, or all of them if its city has none. Its share is taken over its latest seven
    days with orders, and is null if the peers had no orders on them.
    """
    city = F.col("city_id").cast("string")
    peers = (hourly.select(AREA).distinct().join(cities.select(AREA, "city_id"), AREA, "left")
             .select(AREA, F.explode(F.array_compact(F.array(city, F.lit("all")))).alias("pool")))
    peers = materialize(peers)
    pools = peers.groupBy("pool").agg(F.count("*").alias("peers"))
    pool = skipped.join(cities.select(AREA, city.alias("pool")), AREA).join(pools.select("pool", F.lit(True).alias("_found")), "pool", "left")
    pool = pool.select(AREA, F.when(F.col("_found"), F.col("pool")).otherwise("all").alias("pool"))
    latest = F.row_number().over(Window.partitionBy(AREA).orderBy(F.col("day").desc()))
    own = (daily.join(pool, AREA).withColumn("_age", latest).where(F.col("_age") <= REFERENCE_DAYS)
           .select(AREA, "pool", "day", F.col("orders").alias("_own")))
    theirs = daily.join(peers, AREA).groupBy("pool", "day").agg(F.sum("orders").alias("_theirs"))
    shares = own.join(theirs, ["pool", "day"], "left").groupBy(AREA, "pool").agg(
        F.try_divide(F.sum("_own"), F.sum("_theirs")).alias("share"))
    hours = hourly.join(peers, AREA).groupBy("pool", "hour_ts").agg(F.sum("orders").alias("_orders"))
    return shares.join(pools, "pool").join(hours, "pool").select(
        AREA, "hour_ts", "peers", "share", F.bround(F.col("share") * F.col("_orders"), 0).alias("orders"))


def skipped_area_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next week's hourly orders of open areas that the plan skips, such as new ones or those after an outage."""
    inputs = Inputs(spark, data_dir)
    hourly = materialize(hourly_of(inputs, linear_daily_of(inputs)).select(AREA, "hour_ts", "orders"))
    covered = feat.scoring_rows(inputs.daily, inputs.latest_day).select(AREA)
    skipped = inputs.areas.where("is_open").select(AREA).join(covered, AREA, "left_anti")
    return from_peers(skipped, inputs.daily, hourly, inputs.areas)


def demand_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of steady demand per area, so that planners can tell outdated history from current."""
    inputs = Inputs(spark, data_dir)
    return demand_levels(inputs.daily, inputs.holidays).select(AREA, "period", "first_day", "last_day", "days", "mean_orders", "change")
