"""Streaming jobs over the feeds of a data folder, run until the arrived files are drained.

Each job keeps its tables and checkpoint under the shared folder, keyed by the
feed paths, so running it again resumes from the checkpoint and returns the same
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import checkpoint_dir
from .history import CLEAN_COURIER_HISTORY_SQL, CLEAN_ORDER_HISTORY_SQL
from .reports import DAILY_WITHIN_LATENESS_SQL
from .staffing import STAFFING_FEATURE_HISTORY_SQL
from ..sources.store import fingerprint
from ..sources.tables import table_path
from ..streaming.jobs import CourierHistoryStream, DailyOrdersStream, JoinedFeedsStream, OrderHistoryStream

STREAM_ORDER_HISTORY_SQL = CLEAN_ORDER_HISTORY_SQL
STREAM_COURIER_HISTORY_SQL = CLEAN_COURIER_HISTORY_SQL
STREAM_STAFFING_HISTORY_SQL = STAFFING_FEATURE_HISTORY_SQL
STREAM_DAILY_ORDERS_WITH_LATENESS_SQL = DAILY_WITHIN_LATENESS_SQL
STREAM_DELAY_ALERTS_SQL = f"""
SELECT delivery_area_id, hour_ts, CAST(orders_cnt AS BIGINT) AS orders_cnt, partners_cnt, delay_rate,
       CAST(round_even(orders_cnt * delay_rate, 0) AS BIGINT) AS late_orders
FROM ({STAFFING_FEATURE_HISTORY_SQL}) WHERE orders_cnt > 0 AND delay_rate > 0.05
"""

ORDERS = "area_hour_orders"
COURIERS = "area_hour_couriers"


def stream_root(spark: SparkSession, name: str, **sources) -> str:
    return f"{checkpoint_dir(spark)}/shiftcraft/streams/{name}/{fingerprint(**sources)}"


def stream_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the clean order history current from the order feed read as a stream."""
    feed = table_path(data_dir, ORDERS)
    job = OrderHistoryStream(spark, stream_root(spark, "order_history", feed=feed))
    job.run(feed)
    return job.table()


def stream_courier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the clean courier and delay history current from the courier feed read as a stream."""
    feed = table_path(data_dir, COURIERS)
    job = CourierHistoryStream(spark, stream_root(spark, "courier_history", feed=feed))
    job.run(feed)
    return job.table()


def _joined(spark: SparkSession, data_dir: str) -> JoinedFeedsStream:
    orders, couriers = table_path(data_dir, ORDERS), table_path(data_dir, COURIERS)
    job = JoinedFeedsStream(spark, stream_root(spark, "joined_feeds", orders=orders, couriers=couriers))
    job.run(orders, couriers)
    return job


def stream_staffing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly staffing history with ratios and dayparts, updated as either feed arrives or is corrected."""
    return _joined(spark, data_dir).staffing()


def stream_delay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area-hours whose late share exceeds the 5 percent target, kept current as both feeds arrive."""
    return _joined(spark, data_dir).active_alerts()


def stream_daily_orders_with_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily order totals from the order stream, counting rows that arrive within 48 hours of their hour."""
    feed = table_path(data_dir, ORDERS)
    job = DailyOrdersStream(spark, stream_root(spark, "daily_orders", feed=feed))
    job.run(feed)
    return job.table()
