"""Readers of the input tables of a data folder.

Each table is ``<data_dir>/<name>.parquet`` (a file or a folder of files). All
readers use explicit schemas, so column pruning and filter pushdown reach the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from . import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def orders_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "area_hour_orders", schemas.ORDERS_FEED)


def couriers_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "area_hour_couriers", schemas.COURIERS_FEED)


def delivery_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "delivery_areas", schemas.DELIVERY_AREAS)


def cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cities", schemas.CITIES)


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holiday_calendar", schemas.HOLIDAY_CALENDAR)
