"""The raw feeds read as streams, and the history tables the streams keep current.

A feed is a folder (or a single Parquet file) that grows with new export files.
It is read with an explicit schema; each micro-batch goes to ``foreachBatch``,
which quarantines invalid rows and adds the batch's winners to a history by area
and hour. Spark's checkpoint repeats a batch that was not finished, and a repeated
batch replaces its own rows, so a restart neither loses nor repeats any.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.calendar import day_of
from ..operators import cleaning
from ..sources import schemas
from ..sources.batch_table import BatchTable
from ..sources.store import HadoopFiles

KEY = ["delivery_area_id", "hour_ts"]

ORDER_VERSIONS = StructType(schemas.CLEAN_ORDERS.fields + [schemas.ORDERS_FEED["loaded_at"]])
COURIER_VERSIONS = StructType(schemas.CLEAN_COURIERS.fields + [schemas.COURIERS_FEED["loaded_at"]])
QUARANTINE = schemas.REJECTED_ROWS


def read_feed(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed as a stream: a folder of files, or one file read through its folder."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = HadoopFiles(spark)
    if path.rstrip("/").endswith(".parquet") and not files.is_dir(path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def hour_day(df: DataFrame) -> Column:
    return day_of(df["hour_ts"])


def batch_name(epoch: int) -> str:
    """Names of a stream's batches sort in their order."""
    return f"{epoch:012d}"


def order_table(spark: SparkSession, root: str) -> BatchTable:
    return BatchTable(spark, root, ORDER_VERSIONS, lambda rows: cleaning.resolve_orders(rows, keep_loaded_at=True), hour_day)


def courier_table(spark: SparkSession, root: str) -> BatchTable:
    return BatchTable(spark, root, COURIER_VERSIONS, lambda rows: cleaning.resolve_couriers(rows, keep_loaded_at=True), hour_day)


def side_table(spark: SparkSession, root: str, schema: StructType) -> BatchTable:
    """Rows kept apart from clean data, such as invalid ones; every occurrence is kept."""
    return BatchTable(spark, root, schema, lambda rows: rows.select(*schema.fieldNames()))


def upsert_orders(batch: DataFrame, name: str, table: BatchTable, quarantine: BatchTable) -> DataFrame:
    """Quarantine the batch's invalid order rows and add its winners to the history; returns the winners."""
    flagged = batch.withColumn("reason", cleaning.order_rejection_reason())
    quarantine.write(flagged.where(F.col("reason").isNotNull()).withColumn("source", F.lit("orders")), f"{name}-orders")
    winners = cleaning.resolve_orders(flagged.where(F.col("reason").isNull()), keep_loaded_at=True)
    table.write(winners, name)
    return winners


def upsert_couriers(batch: DataFrame, name: str, table: BatchTable, quarantine: BatchTable) -> DataFrame:
    """Quarantine the batch's invalid courier rows and add its winners to the history; returns the winners."""
    flagged = batch.withColumn("reason", cleaning.courier_rejection_reason())
    quarantine.write(flagged.where(F.col("reason").isNotNull()).withColumn("source", F.lit("couriers")), f"{name}-couriers")
    winners = cleaning.resolve_couriers(flagged.where(F.col("reason").isNull()), keep_loaded_at=True)
    table.write(winners, name)
    return winners


# Both feeds in one stream, so one micro-batch sees every side of a change in order.
COMBINED = StructType([
    StructField("source", StringType()),
    *[f for f in schemas.ORDERS_FEED.fields],
    schemas.COURIERS_FEED["partners_cnt"],
    schemas.COURIERS_FEED["delay_rate"],
])


def combined_feeds(spark: SparkSession, orders_path: str, couriers_path: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The order and courier feeds as one stream with a ``source`` column."""
    orders = read_feed(spark, orders_path, schemas.ORDERS_FEED, max_files_per_trigger)
    couriers = read_feed(spark, couriers_path, schemas.COURIERS_FEED, max_files_per_trigger)
    names = COMBINED.fieldNames()

    def shape(df: DataFrame, source: str) -> DataFrame:
        cols = []
        for f in COMBINED.fields:
            if f.name == "source":
                cols.append(F.lit(source).alias("source"))
            elif f.name in df.columns:
                cols.append(F.col(f.name))
            else:
                cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        return df.select(*cols)

    return shape(orders, "orders").unionByName(shape(couriers, "couriers")).select(*names)


def order_rows(batch: DataFrame) -> DataFrame:
    return batch.where(F.col("source") == "orders").select(*schemas.ORDERS_FEED.fieldNames())


def courier_rows(batch: DataFrame) -> DataFrame:
    return batch.where(F.col("source") == "couriers").select(*schemas.COURIERS_FEED.fieldNames())
