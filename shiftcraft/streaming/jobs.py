"""Streaming jobs: history tables, the joined staffing history, daily totals with lateness, delay alerts.

Every job is a Structured Streaming query with a checkpoint in the shared
folder and an idempotent ``foreachBatch`` sink. With ``available_now`` the query
drains what has arrived and stops, which suits a scheduled job; without it the
query keeps running. A job that stops at any point resumes from its checkpoint
when started again.

Each micro-batch reads only the days it touches (the tables are partitioned by
day), so the work per batch grows with the batch, not with the history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..functions.calendar import day_of, hours_between
from ..operators import cleaning
from ..operators import staffing as st
from ..sources import schemas
from ..sources.batch_table import BatchTable, newest_batch
from . import feeds

KEY = feeds.KEY
AREA = "delivery_area_id"
LATE_HOURS = 48
FINISHED = "total"   # the one batch of a finished day
MAX_DELAY = 0.05

# What is known of an area-hour once a batch is in, and whether it had an alert before.
HOURS = StructType([
    *schemas.CLEAN_ORDERS.fields, StructField("orders_loaded_at", schemas.ORDERS_FEED["loaded_at"].dataType),
    schemas.COURIERS_FEED["partners_cnt"], schemas.COURIERS_FEED["delay_rate"],
    StructField("couriers_loaded_at", schemas.COURIERS_FEED["loaded_at"].dataType),
    StructField("was_raised", schemas.REQUIRED_COURIERS["feasible"].dataType),
])

ALERTS = StructType([
    schemas.CLEAN_ORDERS["delivery_area_id"], schemas.CLEAN_ORDERS["hour_ts"], schemas.CLEAN_ORDERS["orders_cnt"],
    schemas.COURIERS_FEED["partners_cnt"], schemas.COURIERS_FEED["delay_rate"],
    StructField("late_orders", LongType()),
    StructField("active", schemas.REQUIRED_COURIERS["feasible"].dataType),
])

DAILY = StructType([schemas.CLEAN_ORDERS["delivery_area_id"], StructField("orders", LongType()), StructField("hours", LongType())])


def _run(stream: DataFrame, handle, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return None
    return writer.start()


def _persisted(handle):
    def run(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            handle(batch, epoch)
        finally:
            batch.unpersist()
    return run


def _touched_days(keys: DataFrame) -> list[dt.date]:
    """Distinct days of a batch's keys: bounded by the days one batch spans."""
    return [r[0] for r in keys.select(day_of("hour_ts").alias("d")).distinct().collect()]


class OrderHistoryStream:
    """The clean order history kept current from the order feed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.history = feeds.order_table(spark, f"{root}/history")
        self.quarantine = feeds.side_table(spark, f"{root}/quarantine", feeds.QUARANTINE)

    def run(self, feed_path: str, max_files_per_trigger: int | None = None, available_now: bool = True):
        stream = feeds.read_feed(self.spark, feed_path, schemas.ORDERS_FEED, max_files_per_trigger)
        handle = _persisted(lambda b, e: feeds.upsert_orders(b, feeds.batch_name(e), self.history, self.quarantine))
        return _run(stream, handle, f"{self.root}/checkpoint", available_now)

    def table(self) -> DataFrame:
        return self.history.read().select(*KEY, "orders_cnt")


class CourierHistoryStream:
    """The clean courier and delay history kept current from the courier feed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.history = feeds.courier_table(spark, f"{root}/history")
        self.quarantine = feeds.side_table(spark, f"{root}/quarantine", feeds.QUARANTINE)

    def run(self, feed_path: str, max_files_per_trigger: int | None = None, available_now: bool = True):
        stream = feeds.read_feed(self.spark, feed_path, schemas.COURIERS_FEED, max_files_per_trigger)
        handle = _persisted(lambda b, e: feeds.upsert_couriers(b, feeds.batch_name(e), self.history, self.quarantine))
        return _run(stream, handle, f"{self.root}/checkpoint", available_now)

    def table(self) -> DataFrame:
        return self.history.read().select(*KEY, "partners_cnt", "delay_rate")


def _raised(orders_cnt: Column, delay_rate: Column) -> Column:
    return F.coalesce((orders_cnt > 0) & (delay_rate > MAX_DELAY), F.lit(False))


class JoinedFeedsStream:
    """Both feeds in one query, joined by area-hour as they arrive.

    Either side of an area-hour may arrive first, days apart, or be corrected
    later. One stream over both feeds handles each micro-batch's order and
    courier rows together. They meet what earlier batches stored of their days in
    one aggregation by area-hour, which takes the place of a join: it gives the
    latest orders and couriers of every touched hour, and is written as it is dealt.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.quarantine = feeds.side_table(spark, f"{root}/quarantine", feeds.QUARANTINE)
        self.hours = BatchTable(spark, f"{root}/hours", HOURS, newest_batch(KEY, HOURS.fieldNames()[2:]), feeds.hour_day)
        self.alerts = BatchTable(spark, f"{root}/alerts", ALERTS, newest_batch(KEY, ALERTS.fieldNames()[2:]))

    def _known_before(self, arrived: DataFrame, name: str) -> DataFrame | None:
        """What earlier batches stored of the days that ``arrived`` touches, as rows of either feed."""
        stored_days = set(self.hours.days())
        days = sorted(stored_days.intersection(_touched_days(arrived))) if stored_days else []
        if not days:
            return None
        hours = self.hours.rows(days).where(F.col("batch") < name)
        orders = hours.where(F.col("orders_loaded_at").isNotNull()).select(
            *KEY, F.lit(True).alias("is_order"), F.col("orders_loaded_at").alias("loaded_at"), F.col("orders_cnt").alias("cnt"),
            F.lit(None).cast("double").alias("delay_rate"))
        couriers = hours.where(F.col("couriers_loaded_at").isNotNull()).select(
            *KEY, F.lit(False).alias("is_order"), F.col("couriers_loaded_at").alias("loaded_at"),
            F.col("partners_cnt").cast("long").alias("cnt"), "delay_rate")
        return orders.unionByName(couriers)

    def _merged(self, arrived: DataFrame, before: DataFrame | None) -> DataFrame:
        """Present state of the area-hours that ``arrived`` touches, by the rules of the clean histories."""
        rows = arrived.withColumn("new", F.lit(True))
        if before is not None:
            rows = rows.unionByName(before.withColumn("new", F.lit(False)))
        order = F.when(F.col("is_order"), F.struct("loaded_at", "cnt"))
        courier = F.when(~F.col("is_order"), F.struct("loaded_at", "cnt", F.col("delay_rate").isNotNull().alias("has_delay"), "delay_rate"))
        old = lambda side: F.max(F.when(~F.col("new"), side))
        merged = (rows.withColumn("day", day_of("hour_ts")).repartitionByRange("day", AREA).groupBy("day", *KEY)
                  .agg(F.max(order).alias("o"), F.max(courier).alias("c"), old(order).alias("o_old"), old(courier).alias("c_old"),
                       F.max("new").alias("new")).where("new"))
        return merged.select(
            *KEY, F.col("o.cnt").alias("orders_cnt"), F.col("o.loaded_at").alias("orders_loaded_at"),
            F.col("c.cnt").cast("int").alias("partners_cnt"), F.col("c.delay_rate").alias("delay_rate"),
            F.col("c.loaded_at").alias("couriers_loaded_at"), _raised(F.col("o_old.cnt"), F.col("c_old.delay_rate")).alias("was_raised"))

    def handle(self, batch: DataFrame, epoch: int) -> None:
        name = feeds.batch_name(epoch)
        is_order = F.col("source") == "orders"
        flagged = batch.withColumn("reason", F.when(is_order, cleaning.order_rejection_reason()).otherwise(cleaning.courier_rejection_reason()))
        self.quarantine.write(flagged.where(F.col("reason").isNotNull()), name)
        arrived = flagged.where(F.col("reason").isNull() & F.col(AREA).isNotNull() & F.col("hour_ts").isNotNull()).select(
            *KEY, is_order.alias("is_order"), "loaded_at", F.when(is_order, F.col("orders_cnt")).otherwise(F.col("partners_cnt")).alias("cnt"),
            "delay_rate")
        self.hours.write(self._merged(arrived, self._known_before(arrived, name)), name, dealt=True)
        self.alerts.write(self._alert_rows(self.hours.rows().where(F.col("batch") == name)), name)

    def _alert_rows(self, hours: DataFrame) -> DataFrame:
        """Alerts of the touched hours, plus retractions of those that were raised before."""
        active = _raised(F.col("orders_cnt"), F.col("delay_rate"))
        late = F.bround(F.col("orders_cnt") * F.col("delay_rate"), 0).cast("long")
        return hours.where(active | F.col("was_raised")).select(
            *KEY, "orders_cnt", "partners_cnt", "delay_rate", late.alias("late_orders"), active.alias("active"))

    def run(self, orders_path: str, couriers_path: str, max_files_per_trigger: int | None = None,
            available_now: bool = True):
        stream = feeds.combined_feeds(self.spark, orders_path, couriers_path, max_files_per_trigger)
        return _run(stream, self.handle, f"{self.root}/checkpoint", available_now)

    def staffing(self) -> DataFrame:
        """The joined history. Only days that several batches touched are resolved, as others hold each hour once."""
        once = set(self.hours.days_written_once())
        often = [day for day in self.hours.days() if day not in once]
        rows = self.hours.rows() if not often else self.hours.rows(sorted(once)).select(*HOURS.fieldNames()).unionByName(self.hours.read(often))
        return st.load_features(rows.where(F.col("orders_loaded_at").isNotNull()))

    def active_alerts(self) -> DataFrame:
        return self.alerts.read().where(F.col("active")).select(*ALERTS.fieldNames()[:-1])


class DailyOrdersStream:
    """Daily totals that count rows arriving within ``late_hours`` of their hour.

    A row later than that goes to a side table instead. So a day is finished ``late_hours`` after its last hour.
    Its totals are then written once, and its hours are not read again. Only the few days still open are added up
    when the totals are read. Should files arrive out of order and touch a finished day, it is written anew.
    """

    def __init__(self, spark: SparkSession, root: str, late_hours: int = LATE_HOURS):
        self.spark = spark
        self.root = root
        self.late_hours = late_hours
        self.counted = feeds.order_table(spark, f"{root}/counted")
        self.late = feeds.side_table(spark, f"{root}/late_rows", schemas.ORDERS_FEED)
        self.quarantine = feeds.side_table(spark, f"{root}/quarantine", feeds.QUARANTINE)
        self.finished = BatchTable(spark, f"{root}/finished", DAILY, lambda rows: rows.drop("batch"), lambda rows: rows["day"])

    def _totals(self, days: list[dt.date]) -> DataFrame:
        return (self.counted.read(days).groupBy(AREA, day_of("hour_ts").alias("day"))
                .agg(F.sum("orders_cnt").alias("orders"), F.count(F.lit(1)).alias("hours")))

    def handle(self, batch: DataFrame, epoch: int) -> None:
        name = feeds.batch_name(epoch)
        flagged = batch.withColumn("reason", cleaning.order_rejection_reason())
        self.quarantine.write(flagged.where(F.col("reason").isNotNull()).withColumn("source", F.lit("orders")), name)
        valid = flagged.where(F.col("reason").isNull())
        in_time = hours_between("hour_ts", "loaded_at") <= self.late_hours
        self.late.write(valid.where(~in_time), name)
        winners = cleaning.resolve_orders(valid.where(in_time), keep_loaded_at=True)
        self.counted.write(winners, name)
        newest = valid.agg(F.max("loaded_at")).first()[0]
        if newest is None:
            return
        last = (newest - dt.timedelta(hours=self.late_hours)).date()  # rows of earlier days would now be late
        done = set(self.finished.days())
        again = done.intersection(_touched_days(winners)) if done else set()
        days = sorted({d for d in self.counted.days() if d < last} - done | again)
        if days:
            self.finished.write(self._totals(days), FINISHED)

    def run(self, feed_path: str, max_files_per_trigger: int | None = None, available_now: bool = True):
        stream = feeds.read_feed(self.spark, feed_path, schemas.ORDERS_FEED, max_files_per_trigger)
        return _run(stream, _persisted(self.handle), f"{self.root}/checkpoint", available_now)

    def table(self) -> DataFrame:
        """Totals per area and day: those of finished days as written, those of open days added up now."""
        open_days = sorted(set(self.counted.days()) - set(self.finished.days()))
        columns = [AREA, "day", "orders", "hours"]
        return self.finished.read().select(*columns).unionByName(self._totals(open_days).select(*columns))

    def late_rows(self) -> DataFrame:
        return self.late.read()
