"""The hourly panel: daily roll-ups, the dense grid, operating windows and gaps.

The history is kept in long form keyed by area and hour; it is never pivoted on
timestamps, so no step needs all areas of an hour in one task.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import day_of, ntz
from .joins import join_small

AREA = "delivery_area_id"


# Rows a task should generate when a grid is expanded from a small driving table.
GRID_ROWS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class Bounds:
    """Scalar bounds of a history: its first and last hour, and roughly how many areas it has."""
    first_hour: dt.datetime
    last_hour: dt.datetime
    areas: int | None = None

    @property
    def first_day(self) -> dt.date:
        return self.first_hour.date()

    @property
    def latest_day(self) -> dt.date:
        return self.last_hour.date()

    @property
    def span_hours(self) -> int:
        return int((self.last_hour - self.first_hour).total_seconds() // 3600) + 1

    @property
    def span_days(self) -> int:
        return (self.latest_day - self.first_day).days + 1


def history_bounds(hourly: DataFrame) -> Bounds | None:
    """First and last ``hour_ts`` of a history: one scalar aggregation, no shuffle.

    Resolving repeats never adds or removes a key, so callers may pass the valid
    raw rows instead of the resolved history and skip the resolution.
    """
    row = hourly.agg(F.min("hour_ts").alias("lo"), F.max("hour_ts").alias("hi"),
                     F.approx_count_distinct(AREA).alias("areas")).first()
    if row is None or row["lo"] is None:
        return None
    return Bounds(row["lo"], row["hi"], row["areas"])


def daily_orders(clean: DataFrame) -> DataFrame:
    """Daily totals per area with zero days removed, as doubles."""
    return (clean.groupBy(AREA, day_of("hour_ts").alias("day"))
            .agg(F.sum("orders_cnt").alias("orders"))
            .where(F.col("orders") > 0)
            .select(AREA, "day", F.col("orders").cast("double").alias("orders")))


def history_summary(clean: DataFrame) -> DataFrame:
    """One row: latest and first day, areas, area-hours and orders."""
    return clean.agg(
        F.max(day_of("hour_ts")).alias("latest_day"),
        F.min(day_of("hour_ts")).alias("first_day"),
        F.countDistinct(AREA).alias("areas"),
        F.count(F.lit(1)).alias("area_hours"),
        F.sum("orders_cnt").alias("orders"),
    )


def dense_grid(clean: DataFrame, bounds: Bounds, value: str = "orders_cnt") -> DataFrame:
    """Every area with every hour seen in any area; absent hours get 0.

    The grid is generated per area over the hour span and kept to the hours
    that occur in the data (an equi-join with the time axis), so there is no
    cross join. The axis is bounded by the span in hours and broadcast only
    below the checked limit.
    """
    areas = spread(clean.select(AREA).distinct(), (bounds.areas or 0) * bounds.span_hours)
    axis = clean.select("hour_ts").distinct()
    candidates = areas.select(AREA, F.explode(F.sequence(
        ntz(bounds.first_hour), ntz(bounds.last_hour), F.expr("INTERVAL 1 HOUR"))).alias("hour_ts"))
    grid = join_small(candidates, axis, "hour_ts", "inner", known_rows=bounds.span_hours)
    return (grid.join(clean.select(AREA, "hour_ts", value), [AREA, "hour_ts"], "left")
            .select(AREA, "hour_ts", F.coalesce(F.col(value), F.lit(0)).cast(clean.schema[value].dataType).alias(value)))


def spread(driver: DataFrame, output_rows: int = 0, by: tuple[str, ...] = (AREA,)) -> DataFrame:
    """Spread a small driving table over enough tasks for the rows it will generate, or for slow work on each row.

    Without this, adaptive execution packs a small table into one partition and
    a single task would generate the whole expansion.
    """
    spark = driver.sparkSession
    floor = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(floor, -(-output_rows // GRID_ROWS_PER_TASK))
    return driver.repartition(tasks, *by)


def between_days(first: dt.date, last: dt.date, column: str = "hour_ts"):
    """Predicate on a timestamp for whole days ``first .. last``, usable in a scan."""
    lo = dt.datetime.combine(first, dt.time())
    hi = dt.datetime.combine(last + dt.timedelta(days=1), dt.time())
    return (F.col(column) >= ntz(lo)) & (F.col(column) < ntz(hi))


def operating_windows(clean: DataFrame) -> DataFrame:
    """Per area-day with orders: first and last active hour, span, active hours, orders."""
    active = clean.where(F.col("orders_cnt") > 0)
    return (active.groupBy(AREA, day_of("hour_ts").alias("day"))
            .agg(F.min(F.hour("hour_ts")).alias("first_hour"), F.max(F.hour("hour_ts")).alias("last_hour"),
                 F.count(F.lit(1)).alias("active_hours"), F.sum("orders_cnt").alias("orders"))
            .select(AREA, "day", "first_hour", "last_hour",
                    (F.col("last_hour") - F.col("first_hour") + 1).cast("int").alias("span_hours"),
                    "active_hours", "orders"))


def zero_order_days(clean: DataFrame) -> DataFrame:
    """Days inside each area's history with rows summing to 0 ('zero') or no rows ('absent').

    Absent days are generated only inside the gaps between consecutive days
    with rows, so the work grows with the output, not with areas times days.
    """
    days = clean.groupBy(AREA, day_of("hour_ts").alias("day")).agg(F.sum("orders_cnt").alias("orders"))
    zero = days.where(F.col("orders") == 0).select(AREA, "day", F.lit("zero").alias("kind"))
    previous = F.lag("day").over(Window.partitionBy(AREA).orderBy("day"))
    gaps = (days.select(AREA, "day", previous.alias("prev"))
            .where(F.date_diff("day", "prev") > 1)
            .select(AREA, F.explode(F.sequence(F.date_add("prev", 1), F.date_sub("day", 1))).alias("day"),
                    F.lit("absent").alias("kind")))
    return zero.unionByName(gaps)
