"""What tells one state of an input from another, to decide whether saved results still hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .store import fingerprint


def files_state(spark: SparkSession, *paths: str) -> str:
    """A key of the names, lengths and change times of all files at or below ``paths``.

    Spark lists the files as it does for any source; their content is not read. A file that was added,
    removed, replaced or written again changes the key. Empty files hold no rows and do not count.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    found = files.agg(F.count("*").alias("files"), F.sum("length").alias("length"), F.max("modificationTime").cast("double").alias("changed"),
                      F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("all")).first()
    return fingerprint(**found.asDict())


def days_state(holidays: DataFrame) -> str:
    """A key of the distinct days of a holiday table, wherever it comes from."""
    days = holidays.select("day").distinct()
    return fingerprint(**days.agg(F.count("*").alias("days"), F.bit_xor(F.xxhash64("day")).alias("all")).first().asDict())
