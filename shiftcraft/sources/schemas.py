"""Explicit schemas of the input tables and the files the planning stages read.

Inputs are never read with an inferred schema: a changed export then fails at
read time instead of silently changing types downstream.
"""

from pyspark.sql.types import (
    BooleanType, DateType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampNTZType,
)

# Raw hourly order counts as exported, one row per load of an area-hour.
ORDERS_FEED = StructType([
    StructField("delivery_area_id", LongType()),
    StructField("city_id", LongType()),
    StructField("hour_ts", TimestampNTZType()),
    StructField("orders_cnt", LongType()),
    StructField("loaded_at", TimestampNTZType()),
    StructField("batch_id", StringType()),
])

# Raw hourly courier counts and delay rates, one row per load of an area-hour.
COURIERS_FEED = StructType([
    StructField("delivery_area_id", LongType()),
    StructField("hour_ts", TimestampNTZType()),
    StructField("partners_cnt", IntegerType()),
    StructField("delay_rate", DoubleType()),
    StructField("loaded_at", TimestampNTZType()),
    StructField("batch_id", StringType()),
])

# Area dimension, one row per version.
DELIVERY_AREAS = StructType([
    StructField("delivery_area_id", LongType()),
    StructField("city_id", LongType()),
    StructField("area_name", StringType()),
    StructField("opened_at", TimestampNTZType()),
    StructField("closed_at", TimestampNTZType()),
    StructField("updated_at", TimestampNTZType()),
])

CITIES = StructType([
    StructField("city_id", LongType()),
    StructField("city_name", StringType()),
    StructField("utc_offset_min", IntegerType()),
    StructField("country_code", StringType()),
])

HOLIDAY_CALENDAR = StructType([
    StructField("day", DateType()),
    StructField("holiday_name", StringType()),
    StructField("kind", StringType()),
])

# Clean histories, as written by the cleaning jobs.
CLEAN_ORDERS = StructType([
    StructField("delivery_area_id", LongType()),
    StructField("hour_ts", TimestampNTZType()),
    StructField("orders_cnt", LongType()),
])

CLEAN_COURIERS = StructType([
    StructField("delivery_area_id", LongType()),
    StructField("hour_ts", TimestampNTZType()),
    StructField("partners_cnt", IntegerType()),
    StructField("delay_rate", DoubleType()),
])

# CSV layouts the planning stages read: demand and staffing history.
ORDERS_CSV = StructType([
    StructField("delivery_area_id", LongType()),
    StructField("date", TimestampNTZType()),
    StructField("orders_cnt", LongType()),
])

PARTNERS_DELAYS_CSV = StructType([
    StructField("delivery_area_id", LongType()),
    StructField("dttm", TimestampNTZType()),
    StructField("partners_cnt", IntegerType()),
    StructField("delay_rate", DoubleType()),
])

REJECTED_ROWS = StructType([
    StructField("source", StringType()),
    StructField("delivery_area_id", LongType()),
    StructField("hour_ts", TimestampNTZType()),
    StructField("loaded_at", TimestampNTZType()),
    StructField("batch_id", StringType()),
    StructField("reason", StringType()),
])

REQUIRED_COURIERS = StructType([
    StructField("delivery_area_id", LongType()),
    StructField("hour_ts", TimestampNTZType()),
    StructField("workers", IntegerType()),
    StructField("feasible", BooleanType()),
])
