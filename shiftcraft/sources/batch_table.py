"""Keyed tables that grow by batches, as plain Parquet folders.

A batch is written to its own partition, with Spark's dynamic partition overwrite: writing it again
replaces what it wrote before. Rows are never changed in place; a key's present row is worked out on read,
from all rows that batches wrote for it. So neither a repeated batch nor the order of batches matters.

Large tables are partitioned by day first. Then a reader that names its days opens only their folders,
however many days and batches the table holds.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from .store import HadoopFiles


class BatchTable:
    """Rows of ``schema`` under ``root``, by batch and, if ``day`` is given, by that day of the row.

    ``resolve`` turns stored rows (with their ``batch``) into one row per key. It must not depend on their
    order or on repeats, as a maximum over versions does not.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, resolve: Callable[[DataFrame], DataFrame],
                 day: Callable[[DataFrame], Column] | None = None):
        self.spark, self.root, self.schema, self.resolve, self.day = spark, root.rstrip("/"), schema, resolve, day
        self.files = HadoopFiles(spark)

    def write(self, rows: DataFrame, batch: str, dealt: bool = False) -> None:
        """Store the rows of a batch in place of what a batch of that name stored before.

        ``dealt`` says that the rows already are partitioned by ranges of days.
        """
        shaped = rows.select(*self.schema.fieldNames(), F.lit(batch).alias("batch"), *([self.day(rows).alias("day")] if self.day else []))
        folders = ["batch"]
        if self.day:  # a task writes few days, and a day with many rows is split by key
            folders = ["day", "batch"]
            shaped = shaped if dealt else shaped.repartitionByRange("day", self.schema.fieldNames()[0])
        shaped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*folders).parquet(self.root)

    def days(self) -> list[dt.date]:
        """Days that have rows, from the names of their folders."""
        return [dt.date.fromisoformat(name.removeprefix("day=")) for name in self.files.list_dirs(self.root) if name.startswith("day=")]

    def days_written_once(self) -> list[dt.date]:
        """Days that hold the rows of a single batch, so that each key has one row there if batches write it once."""
        return [day for day in self.days() if len(self.files.list_dirs(f"{self.root}/day={day}")) == 1]

    def rows(self, days: Iterable[dt.date] | None = None) -> DataFrame:
        """All stored rows with their ``batch``, or those of some days."""
        partitions = [StructField("batch", StringType())] + ([StructField("day", DateType())] if self.day else [])
        full = StructType([*self.schema.fields, *partitions])
        folders = [self.root] if days is None else [f"{self.root}/day={d}" for d in days]
        folders = [folder for folder in folders if self.files.exists(folder)]
        if not folders:
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).option("basePath", self.root).parquet(*folders)

    def read(self, days: Iterable[dt.date] | None = None, before: str | None = None) -> DataFrame:
        """One row per key, or as it was before the batch ``before``."""
        rows = self.rows(days)
        return self.resolve(rows if before is None else rows.where(F.col("batch") < before))


def newest_batch(key: list[str], columns: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Resolution by batch: per key, the row that the newest batch wrote."""
    def resolve(rows: DataFrame) -> DataFrame:
        best = rows.groupBy(*key).agg(F.max_by(F.struct(*columns), "batch").alias("b"))
        return best.select(*key, *[F.col(f"b.{c}").alias(c) for c in columns])
    return resolve
