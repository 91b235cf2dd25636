"""Validation and resolution of the raw hourly feeds.

A raw feed holds one row per load of an area-hour: exact repeats, later
corrections and rows weeks late. The clean history keeps, per area and hour,
the valid row with the latest ``loaded_at`` (ties to the larger value), so the
result depends neither on row order nor on repeats.

Resolution is one aggregation of ``max(struct(...))`` per key, which Spark
combines on the map side before the shuffle, so repeats and corrections never
cross the network twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import day_of, hours_between, is_on_hour, ntz

KEY = ["delivery_area_id", "hour_ts"]


def order_rejection_reason() -> Column:
    """First failing check of an order row, null for a valid row."""
    cnt = F.col("orders_cnt")
    return (F.when(cnt.isNull(), F.lit("null_count"))
            .when(cnt < 0, F.lit("negative_count"))
            .when(~is_on_hour("hour_ts"), F.lit("off_hour")))


def courier_rejection_reason() -> Column:
    """First failing check of a courier row; NaN delays are invalid, never values."""
    cnt = F.col("partners_cnt")
    delay = F.col("delay_rate")
    bad_delay = delay.isNotNull() & (F.isnan(delay) | (delay < 0) | (delay > 1))
    return (F.when(cnt.isNull(), F.lit("null_count"))
            .when(cnt < 0, F.lit("negative_count"))
            .when(bad_delay, F.lit("bad_delay"))
            .when(~is_on_hour("hour_ts"), F.lit("off_hour")))


def valid_orders(raw: DataFrame) -> DataFrame:
    return raw.where(order_rejection_reason().isNull())


def valid_couriers(raw: DataFrame) -> DataFrame:
    return raw.where(courier_rejection_reason().isNull())


def resolve_orders(valid: DataFrame, keep_loaded_at: bool = False) -> DataFrame:
    """One row per area-hour: the latest load wins, ties to the larger count."""
    best = valid.groupBy(*KEY).agg(F.max(F.struct("loaded_at", "orders_cnt")).alias("best"))
    cols = [*KEY, F.col("best.orders_cnt").alias("orders_cnt")]
    if keep_loaded_at:
        cols.append(F.col("best.loaded_at").alias("loaded_at"))
    return best.select(*cols)


def resolve_couriers(valid: DataFrame, keep_loaded_at: bool = False) -> DataFrame:
    """One row per area-hour: latest load, then more couriers, then a present and larger delay."""
    best = valid.groupBy(*KEY).agg(F.max(F.struct(
        "loaded_at", "partners_cnt", F.col("delay_rate").isNotNull().alias("has_delay"), "delay_rate",
    )).alias("best"))
    cols = [*KEY, F.col("best.partners_cnt").alias("partners_cnt"), F.col("best.delay_rate").alias("delay_rate")]
    if keep_loaded_at:
        cols.append(F.col("best.loaded_at").alias("loaded_at"))
    return best.select(*cols)


def clean_orders(raw: DataFrame) -> DataFrame:
    return resolve_orders(valid_orders(raw))


def clean_couriers(raw: DataFrame) -> DataFrame:
    return resolve_couriers(valid_couriers(raw))


def orders_as_of(raw: DataFrame, as_of_load: dt.datetime) -> DataFrame:
    """The clean history as known at ``as_of_load``; the filter reaches the scan."""
    return clean_orders(raw.where(F.col("loaded_at") <= ntz(as_of_load)))


REJECTED_COLUMNS = ["source", *KEY, "loaded_at", "batch_id", "reason"]


def rejected_order_rows(orders_raw: DataFrame) -> DataFrame:
    """Invalid raw order rows with the first failing check; repeats appear as often as they occur."""
    return (orders_raw.withColumn("reason", order_rejection_reason()).where(F.col("reason").isNotNull())
            .withColumn("source", F.lit("orders")).select(*REJECTED_COLUMNS))


def rejected_courier_rows(couriers_raw: DataFrame) -> DataFrame:
    """Invalid raw courier rows with the first failing check; repeats appear as often as they occur."""
    return (couriers_raw.withColumn("reason", courier_rejection_reason()).where(F.col("reason").isNotNull())
            .withColumn("source", F.lit("couriers")).select(*REJECTED_COLUMNS))


def rejected_rows(orders_raw: DataFrame, couriers_raw: DataFrame) -> DataFrame:
    """Every invalid raw row of both feeds with its source and first failing check."""
    return rejected_order_rows(orders_raw).unionByName(rejected_courier_rows(couriers_raw))


def restated_hours(raw: DataFrame) -> DataFrame:
    """Area-hours whose valid loads disagree, with the first and the final value.

    Rows are first combined per load (map-side), so even an area-hour loaded
    millions of times reaches the per-key aggregation as one row per load.
    """
    valid = valid_orders(raw).select(*KEY, "loaded_at", "orders_cnt")
    per_load = valid.groupBy(*KEY, "loaded_at").agg(
        F.min("orders_cnt").alias("lo"), F.max("orders_cnt").alias("hi"))
    per_key = per_load.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("lo").alias("lo"), F.max("hi").alias("hi"),
        F.min(F.struct("loaded_at", "lo")).alias("first"),
        F.max(F.struct("loaded_at", "hi")).alias("final"),
    )
    return (per_key.where(F.col("lo") != F.col("hi"))
            .select(*KEY,
                    F.col("first.lo").alias("first_cnt"), F.col("first.loaded_at").alias("first_loaded_at"),
                    F.col("final.hi").alias("final_cnt"), F.col("final.loaded_at").alias("final_loaded_at"),
                    "versions", (F.col("final.hi") - F.col("first.lo")).alias("delta")))


def _quality(raw: DataFrame, source: str, reason: Column, late_hours: float) -> DataFrame:
    columns = raw.columns
    flagged = raw.select(
        *columns,
        day_of("loaded_at").alias("load_day"),
        reason.isNotNull().cast("long").alias("invalid"),
        (hours_between("hour_ts", "loaded_at") > late_hours).cast("long").alias("late"),
    )
    # Distinct rows per load day first; the day roll-up then only sees one row per distinct row.
    distinct_rows = flagged.groupBy("load_day", *columns).agg(
        F.count(F.lit(1)).alias("n"), F.max("invalid").alias("invalid"), F.max("late").alias("late"))
    return distinct_rows.groupBy("load_day").agg(
        F.sum("n").alias("rows"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated_rows"),
        F.sum(F.col("n") * F.col("invalid")).alias("invalid_rows"),
        F.sum(F.col("n") * F.col("late")).alias("late_rows"),
        F.countDistinct("delivery_area_id").alias("areas"),
    ).select(F.lit(source).alias("source"), "load_day", "rows", "repeated_rows", "invalid_rows", "late_rows", "areas")


def feed_quality(orders_raw: DataFrame, couriers_raw: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per feed and load day: rows, repeats, invalid rows, late rows and areas."""
    return (_quality(orders_raw, "orders", order_rejection_reason(), late_hours)
            .unionByName(_quality(couriers_raw, "couriers", courier_rejection_reason(), late_hours)))


def reconcile(clean_orders_df: DataFrame, clean_couriers_df: DataFrame) -> DataFrame:
    """Area-hours present in exactly one clean history.

    Both inputs come out of an aggregation on the same key, so the full outer
    join reuses their partitioning.
    """
    o = clean_orders_df.select(*KEY, "orders_cnt", F.lit(True).alias("in_orders"))
    c = clean_couriers_df.select(*KEY, "partners_cnt", F.lit(True).alias("in_couriers"))
    joined = o.join(c, KEY, "full_outer")
    return (joined.where(F.col("in_orders").isNull() | F.col("in_couriers").isNull())
            .select(*KEY,
                    F.when(F.col("in_orders"), F.lit("couriers")).otherwise(F.lit("orders")).alias("missing_from"),
                    "orders_cnt", "partners_cnt"))
