"""CSV export of the clean histories in the layout the planning stages read.

Each export is a new version folder of the store, so readers switch from the
previous export to the new one in one step and never see half a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import schemas
from .store import TableStore

CSV_OPTIONS = {"header": "true", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss", "nullValue": ""}


def orders_layout(clean_orders: DataFrame) -> DataFrame:
    return clean_orders.select("delivery_area_id", F.col("hour_ts").alias("date"), "orders_cnt")


def partners_delays_layout(clean_couriers: DataFrame) -> DataFrame:
    return clean_couriers.select("delivery_area_id", F.col("hour_ts").alias("dttm"), "partners_cnt", "delay_rate")


def export_history(store: TableStore, clean_orders: DataFrame, clean_couriers: DataFrame, key: str) -> tuple[str, str]:
    """Write ``orders`` and ``partners_delays`` CSV folders; returns their paths."""
    orders_path = store.write(orders_layout(clean_orders), "orders_csv", key, fmt="csv", **CSV_OPTIONS)
    partners_path = store.write(partners_delays_layout(clean_couriers), "partners_delays_csv", key,
                                fmt="csv", **CSV_OPTIONS)
    return orders_path, partners_path


def read_orders_csv(spark: SparkSession, path: str) -> DataFrame:
    """Demand history CSV with an explicit schema, back in the clean-history columns."""
    df = spark.read.schema(schemas.ORDERS_CSV).options(**CSV_OPTIONS).csv(path)
    return df.select("delivery_area_id", F.col("date").alias("hour_ts"), "orders_cnt")


def read_partners_delays_csv(spark: SparkSession, path: str) -> DataFrame:
    """Staffing history CSV with an explicit schema, back in the clean-history columns."""
    df = spark.read.schema(schemas.PARTNERS_DELAYS_CSV).options(**CSV_OPTIONS).csv(path)
    return df.select("delivery_area_id", F.col("dttm").alias("hour_ts"), "partners_cnt", "delay_rate")
