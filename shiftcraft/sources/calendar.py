"""A default holiday calendar for histories that come without one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Fixed public days off as (month, day): 1-8 January, 23 February, 8 March,
# 1 May, 9 May, 12 June and 4 November.
DEFAULT_DAYS_OFF = [(1, 1), (1, 2), (1, 3), (1, 4), (1, 5), (1, 6), (1, 7), (1, 8),
                    (2, 23), (3, 8), (5, 1), (5, 9), (6, 12), (11, 4)]


def default_holidays(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """The fixed days off of every year from ``first_year`` to ``last_year``, as a holiday table."""
    days = spark.createDataFrame(DEFAULT_DAYS_OFF, "month int, day_of_month int")
    calendar = days.select("*", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year"))
    return calendar.select(
        F.make_date("year", "month", "day_of_month").alias("day"),
        F.format_string("Day off %02d-%02d", "month", "day_of_month").alias("holiday_name"),
        F.lit("public").alias("kind"))
