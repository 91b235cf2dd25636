"""Staffing history, the delay model's training data and the courier search.

The order and courier histories are both aggregated on (area, hour), so their
join reuses that partitioning. The search over 1..50 couriers is evaluated per
row with a higher-order function, so candidates are never materialised as rows
and never shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import day_of, daypart, daypart_indicators
from ..functions.staffing import (
    DELAY_TERMS, MAX_DELAY, linear_delay, required_workers, safe_ratio, stand_in_delay, stand_in_model,
)
from . import least_squares

KEY = ["delivery_area_id", "hour_ts"]
HISTORY_COLUMNS = [*KEY, "orders_cnt", "partners_cnt", "delay_rate", "perc", "inv_perc", "hour", "daypart"]


def feature_history(clean_orders: DataFrame, clean_couriers: DataFrame) -> DataFrame:
    """Clean orders left-joined with courier counts and delays, with load ratios and daypart."""
    return load_features(clean_orders.join(clean_couriers, KEY, "left"))


def load_features(joined: DataFrame) -> DataFrame:
    """The staffing history from rows that hold orders, couriers and delay of an area-hour."""
    return joined.select(
        *KEY,
        F.col("orders_cnt").cast("double").alias("orders_cnt"),
        "partners_cnt", "delay_rate",
        safe_ratio("orders_cnt", "partners_cnt").alias("perc"),
        safe_ratio("partners_cnt", "orders_cnt").alias("inv_perc"),
        F.hour("hour_ts").alias("hour"),
        daypart(F.hour("hour_ts")).alias("daypart"),
    )


def training_rows(history: DataFrame) -> DataFrame:
    """Rows the delay model can learn from: couriers, delay and both ratios present."""
    return history.where(F.col("partners_cnt").isNotNull() & F.col("delay_rate").isNotNull()
                         & F.col("perc").isNotNull() & F.col("inv_perc").isNotNull())


def augment_on_time(rows: DataFrame) -> DataFrame:
    """Each training row as 'observed', plus an 'on_time' copy of every delayed hour.

    The copy's demand drops by its late share and its delay is 0; its ratios keep
    the original demand. One scan: each row explodes into one or two versions.
    """
    others = [c for c in rows.columns if c not in ("orders_cnt", "delay_rate")]
    observed = F.struct(F.lit("observed").alias("kind"), F.col("orders_cnt").alias("orders_cnt"),
                        F.col("delay_rate").alias("delay_rate"))
    on_time = F.struct(F.lit("on_time").alias("kind"),
                       (F.col("orders_cnt") - F.col("orders_cnt") * F.col("delay_rate")).alias("orders_cnt"),
                       F.lit(0.0).alias("delay_rate"))
    versions = F.when(F.col("delay_rate") > 0, F.array(observed, on_time)).otherwise(F.array(observed))
    out = rows.select(*others, F.explode(versions).alias("v"))
    return out.select(*KEY, "v.kind", "v.orders_cnt", "partners_cnt", "v.delay_rate", "perc", "inv_perc",
                      "hour", "daypart")


def holdout_split(rows: DataFrame, latest_day: dt.date, test_days: int = 7) -> DataFrame:
    """'train': older than ``test_days``; 'test': recent hours with no delay. Recent delayed hours are left out."""
    age = F.date_diff(F.lit(latest_day), day_of("hour_ts"))
    side = (F.when(age >= test_days, F.lit("train"))
            .when(F.col("delay_rate") == 0, F.lit("test")))
    return rows.withColumn("side", side).where(F.col("side").isNotNull())


def with_daypart_indicators(df: DataFrame) -> DataFrame:
    return df.select("*", *daypart_indicators("daypart"))


def fit_delay_model(augmented: DataFrame) -> dict[str, float]:
    """Pooled least-squares delay model on the augmented history: term to coefficient."""
    models = least_squares.fit(with_daypart_indicators(augmented), DELAY_TERMS, "delay_rate")
    model = models.get(None)
    if model is None:
        return {t: 0.0 for t in DELAY_TERMS} | {"intercept": 0.0}
    return {t: model[t] for t in DELAY_TERMS} | {"intercept": model["intercept"]}


def coefficient_table(spark, model: dict[str, float]) -> DataFrame:
    rows = [(t, float(model[t])) for t in DELAY_TERMS + ["intercept"]]
    return spark.createDataFrame(rows, "term STRING, coefficient DOUBLE")


def predicted_delay(model: dict[str, float]):
    """Delay of the fitted model for the row's own orders and couriers."""
    return linear_delay(model, "daypart")(F.col("orders_cnt"), F.col("partners_cnt"))


def required(df: DataFrame, orders: str = "orders_cnt", model: dict[str, float] | None = None,
             max_delay: float = MAX_DELAY) -> DataFrame:
    """Add ``workers`` and ``feasible`` from the stand-in model or a fitted one (needs ``daypart``)."""
    delay_model = stand_in_model if model is None else linear_delay(model, "daypart")
    workers, feasible = required_workers(orders, delay_model, max_delay=max_delay)
    return df.withColumn("workers", workers).withColumn("feasible", feasible)


def stand_in_prediction():
    return stand_in_delay("orders_cnt", "partners_cnt")
