"""Planning reports over the clean histories, and approximate statistics for sizing.

Dimension joins (areas, cities, the holiday list) are written as plain joins:
adaptive execution measures the dimension side at runtime and broadcasts it
only when it is below the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import day_of, hours_between, month_start, weekday, week_start
from ..operators import cleaning
from .history import CLEAN_ORDER_HISTORY_SQL, VALID_ORDERS_SQL
from .history import AREA_DIMENSION_CURRENT_SQL
from .forecasting import DAILY_AREA_ORDERS_SQL
from .inputs import Inputs

AREA = "delivery_area_id"
LATE_HOURS = 48
# Relative accuracy of the quantile sketches: rank error at most 1/ACCURACY of the rows.
QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01

CITY_AREA_ROLLUP_SQL = f"""
WITH c AS ({CLEAN_ORDER_HISTORY_SQL}), a AS ({AREA_DIMENSION_CURRENT_SQL}),
r AS (SELECT CAST(date_trunc('month', c.hour_ts) AS DATE) AS month, a.city_id, c.delivery_area_id, c.orders_cnt
      FROM c LEFT JOIN a ON a.delivery_area_id = c.delivery_area_id)
SELECT month, 'area' AS level, city_id, delivery_area_id, CAST(sum(orders_cnt) AS BIGINT) AS orders,
       count(*) FILTER (WHERE orders_cnt > 0) AS active_hours, count(DISTINCT delivery_area_id) AS areas
FROM r GROUP BY month, city_id, delivery_area_id
UNION ALL
SELECT month, 'city', city_id, NULL, CAST(sum(orders_cnt) AS BIGINT), count(*) FILTER (WHERE orders_cnt > 0),
       count(DISTINCT delivery_area_id)
FROM r GROUP BY month, city_id
UNION ALL
SELECT month, 'all', NULL, NULL, CAST(sum(orders_cnt) AS BIGINT), count(*) FILTER (WHERE orders_cnt > 0),
       count(DISTINCT delivery_area_id)
FROM r GROUP BY month
"""

PEAK_HOURS_TOP3_SQL = f"""
WITH c AS ({CLEAN_ORDER_HISTORY_SQL}),
d AS (SELECT delivery_area_id, count(DISTINCT CAST(hour_ts AS DATE)) AS days FROM c GROUP BY 1),
h AS (SELECT delivery_area_id, hour(hour_ts) AS hour, sum(orders_cnt) AS orders FROM c GROUP BY 1, 2),
r AS (SELECT h.delivery_area_id, h.hour, CAST(h.orders AS DOUBLE) / d.days AS avg_orders,
             row_number() OVER (PARTITION BY h.delivery_area_id ORDER BY CAST(h.orders AS DOUBLE) / d.days DESC, h.hour)
               AS rank
      FROM h JOIN d USING (delivery_area_id))
SELECT delivery_area_id, CAST(rank AS INTEGER) AS rank, hour, avg_orders FROM r WHERE rank <= 3
"""

WEEKLY_GROWTH_SQL = f"""
WITH w AS (SELECT delivery_area_id, CAST(hour_ts AS DATE) - CAST(isodow(hour_ts) - 1 AS INTEGER) AS week,
                  CAST(sum(orders_cnt) AS BIGINT) AS orders
           FROM ({CLEAN_ORDER_HISTORY_SQL}) GROUP BY 1, 2)
SELECT w.delivery_area_id, w.week, w.orders, p.orders AS prev_orders,
       CAST(w.orders AS DOUBLE) / nullif(p.orders, 0) - 1 AS growth
FROM w LEFT JOIN w p ON p.delivery_area_id = w.delivery_area_id AND p.week = w.week - 7
"""

HOLIDAY_UPLIFT_SQL = f"""
WITH d AS ({DAILY_AREA_ORDERS_SQL}), h AS (SELECT DISTINCT day FROM holiday_calendar),
x AS (SELECT d.*, h.day IS NOT NULL AS is_h FROM d LEFT JOIN h ON h.day = d.day)
SELECT delivery_area_id, count(*) FILTER (WHERE is_h) AS holiday_days, avg(orders) FILTER (WHERE is_h) AS holiday_mean,
       count(*) FILTER (WHERE NOT is_h) AS base_days, avg(orders) FILTER (WHERE NOT is_h) AS base_mean,
       avg(orders) FILTER (WHERE is_h) / avg(orders) FILTER (WHERE NOT is_h) - 1 AS uplift
FROM x GROUP BY 1
"""

WEEKDAY_HOUR_PROFILE_SQL = f"""
WITH c AS ({CLEAN_ORDER_HISTORY_SQL}), d AS ({DAILY_AREA_ORDERS_SQL}),
n AS (SELECT delivery_area_id, isodow(day) - 1 AS weekday, count(*) AS days FROM d GROUP BY 1, 2),
s AS (SELECT c.delivery_area_id, isodow(d.day) - 1 AS weekday, hour(c.hour_ts) AS hour,
             sum(c.orders_cnt / d.orders) AS share_sum
      FROM c JOIN d ON d.delivery_area_id = c.delivery_area_id AND d.day = CAST(c.hour_ts AS DATE)
      GROUP BY 1, 2, 3)
SELECT s.delivery_area_id, s.weekday, s.hour, n.days, s.share_sum / n.days AS mean_share
FROM s JOIN n USING (delivery_area_id, weekday)
"""

ORDERS_BY_UTC_HOUR_SQL = f"""
WITH c AS ({CLEAN_ORDER_HISTORY_SQL}), a AS ({AREA_DIMENSION_CURRENT_SQL}),
r AS (SELECT c.hour_ts - to_minutes(CAST(ci.utc_offset_min AS BIGINT)) AS utc_hour, c.orders_cnt,
             c.delivery_area_id, a.city_id
      FROM c JOIN a ON a.delivery_area_id = c.delivery_area_id JOIN cities ci ON ci.city_id = a.city_id)
SELECT utc_hour, CAST(sum(orders_cnt) AS BIGINT) AS orders,
       count(DISTINCT delivery_area_id) FILTER (WHERE orders_cnt > 0) AS areas,
       count(DISTINCT city_id) FILTER (WHERE orders_cnt > 0) AS cities
FROM r GROUP BY 1
"""

DAILY_WITHIN_LATENESS_SQL = f"""
SELECT delivery_area_id, CAST(hour_ts AS DATE) AS day, CAST(sum(orders_cnt) AS BIGINT) AS orders, count(*) AS hours
FROM (SELECT delivery_area_id, hour_ts, orders_cnt,
             row_number() OVER (PARTITION BY delivery_area_id, hour_ts ORDER BY loaded_at DESC, orders_cnt DESC) AS rn
      FROM ({VALID_ORDERS_SQL}) WHERE loaded_at <= hour_ts + INTERVAL 48 HOUR)
WHERE rn = 1 GROUP BY 1, 2
"""

LATE_CORRECTION_IMPACT_SQL = f"""
WITH e AS ({DAILY_WITHIN_LATENESS_SQL}),
f AS (SELECT delivery_area_id, CAST(hour_ts AS DATE) AS day, sum(orders_cnt) AS orders
      FROM ({CLEAN_ORDER_HISTORY_SQL}) GROUP BY 1, 2),
j AS (SELECT coalesce(e.day, f.day) AS day, coalesce(e.orders, 0) AS early, coalesce(f.orders, 0) AS final
      FROM e FULL OUTER JOIN f ON e.delivery_area_id = f.delivery_area_id AND e.day = f.day)
SELECT day, count(*) AS area_days, count(*) FILTER (WHERE early <> final) AS changed,
       CAST(sum(abs(final - early)) AS BIGINT) AS abs_change, CAST(sum(final) AS BIGINT) AS final_orders
FROM j GROUP BY 1
"""


def city_area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly orders by area, by city and overall in one result, for planning reports."""
    inputs = Inputs(spark, data_dir)
    monthly = inputs.clean_orders.groupBy(month_start("hour_ts").alias("month"), AREA).agg(
        F.sum("orders_cnt").alias("orders"), F.count_if(F.col("orders_cnt") > 0).alias("active_hours"))
    rows = monthly.join(inputs.areas.select(AREA, "city_id"), AREA, "left")
    rolled = rows.rollup("month", "city_id", AREA).agg(
        F.sum("orders").alias("orders"),
        F.sum("active_hours").alias("active_hours"),
        F.count(F.lit(1)).alias("areas"),
        F.grouping_id().alias("gid"))
    level = F.when(F.col("gid") == 0, "area").when(F.col("gid") == 1, "city").when(F.col("gid") == 3, "all")
    return (rolled.where(F.col("gid").isin(0, 1, 3))
            .select("month", level.alias("level"), "city_id", AREA, "orders", "active_hours", "areas"))


def peak_hours_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three busiest hours of the day per area, by average orders per operating day."""
    clean = Inputs(spark, data_dir).clean_orders
    days = clean.groupBy(AREA).agg(F.countDistinct(day_of("hour_ts")).alias("days"))
    hours = clean.groupBy(AREA, F.hour("hour_ts").alias("hour")).agg(F.sum("orders_cnt").alias("orders"))
    ranked = hours.join(days, AREA).withColumn("avg_orders", F.col("orders") / F.col("days"))
    rank = F.row_number().over(Window.partitionBy(AREA).orderBy(F.col("avg_orders").desc(), F.col("hour").asc()))
    return ranked.withColumn("rank", rank).where(F.col("rank") <= 3).select(AREA, "rank", "hour", "avg_orders")


def weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week order growth per area (weeks start on Monday)."""
    clean = Inputs(spark, data_dir).clean_orders
    weeks = clean.groupBy(AREA, week_start(day_of("hour_ts")).alias("week")).agg(F.sum("orders_cnt").alias("orders"))
    prev = weeks.select(AREA, F.date_add("week", 7).alias("week"), F.col("orders").alias("prev_orders"))
    return weeks.join(prev, [AREA, "week"], "left").select(
        AREA, "week", "orders", "prev_orders",
        (F.try_divide(F.col("orders").cast("double"), F.col("prev_orders").cast("double")) - 1).alias("growth"))


def holiday_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much daily orders differ on holidays from other days, per area."""
    inputs = Inputs(spark, data_dir)
    holidays = inputs.holidays.select("day").distinct().withColumn("is_h", F.lit(True))
    x = inputs.daily.join(holidays, "day", "left").withColumn("is_h", F.coalesce("is_h", F.lit(False)))
    out = x.groupBy(AREA).agg(
        F.sum(F.col("is_h").cast("long")).alias("holiday_days"),
        F.avg(F.when(F.col("is_h"), F.col("orders"))).alias("holiday_mean"),
        F.sum((~F.col("is_h")).cast("long")).alias("base_days"),
        F.avg(F.when(~F.col("is_h"), F.col("orders"))).alias("base_mean"))
    return out.withColumn("uplift", F.try_divide(F.col("holiday_mean"), F.col("base_mean")) - 1)


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean share of a day's orders in each hour, per area and weekday: the seasonal hourly profile."""
    inputs = Inputs(spark, data_dir)
    daily = inputs.daily
    rows = inputs.clean_orders.withColumn("day", day_of("hour_ts")).join(daily, [AREA, "day"], "inner")
    shares = rows.groupBy(AREA, weekday("day").alias("weekday"), F.hour("hour_ts").alias("hour")).agg(
        F.sum(F.col("orders_cnt") / F.col("orders")).alias("share_sum"))
    days = daily.groupBy(AREA, weekday("day").alias("weekday")).agg(F.count(F.lit(1)).alias("days"))
    return shares.join(days, [AREA, "weekday"]).select(
        AREA, "weekday", "hour", "days", (F.col("share_sum") / F.col("days")).alias("mean_share"))


def orders_by_utc_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platform-wide orders per UTC hour across cities in different time zones."""
    inputs = Inputs(spark, data_dir)
    rows = (inputs.clean_orders.join(inputs.areas.select(AREA, "city_id"), AREA, "inner")
            .join(inputs.cities.select("city_id", "utc_offset_min"), "city_id", "inner"))
    utc = F.timestamp_add("MINUTE", -F.col("utc_offset_min"), F.col("hour_ts"))
    active = F.col("orders_cnt") > 0
    return rows.groupBy(utc.alias("utc_hour")).agg(
        F.sum("orders_cnt").alias("orders"),
        F.count_if(active).alias("areas"),  # an area has one row per hour
        F.countDistinct(F.when(active, F.col("city_id"))).alias("cities"))


def daily_within_lateness(orders_raw: DataFrame, late_hours: int = LATE_HOURS) -> DataFrame:
    """Daily totals counting only valid rows loaded within ``late_hours`` of their hour."""
    on_time = cleaning.valid_orders(orders_raw).where(hours_between("hour_ts", "loaded_at") <= late_hours)
    return (cleaning.resolve_orders(on_time).groupBy(AREA, day_of("hour_ts").alias("day"))
            .agg(F.sum("orders_cnt").alias("orders"), F.count(F.lit(1)).alias("hours")))


def late_correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much rows arriving more than 48 hours late change daily totals, per day of data."""
    inputs = Inputs(spark, data_dir)
    early = daily_within_lateness(inputs.orders_raw).select(AREA, "day", F.col("orders").alias("early"))
    final = inputs.clean_orders.groupBy(AREA, day_of("hour_ts").alias("day")).agg(F.sum("orders_cnt").alias("final"))
    j = early.join(final, [AREA, "day"], "full_outer").select(
        "day", F.coalesce("early", F.lit(0)).alias("early"), F.coalesce("final", F.lit(0)).alias("final"))
    return j.groupBy("day").agg(
        F.count(F.lit(1)).alias("area_days"),
        F.sum((F.col("early") != F.col("final")).cast("long")).alias("changed"),
        F.sum(F.abs(F.col("final") - F.col("early"))).alias("abs_change"),
        F.sum("final").alias("final_orders"))


def approx_hourly_order_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of hourly orders per area."""
    clean = Inputs(spark, data_dir).clean_orders
    q = F.percentile_approx(F.col("orders_cnt").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return clean.groupBy(AREA).agg(F.count(F.lit(1)).alias("n_hours"), q.alias("q")).select(
        AREA, "n_hours", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of hours from a row's hour to its load, per feed and day."""
    inputs = Inputs(spark, data_dir)
    cols = ["hour_ts", "loaded_at"]
    rows = (inputs.orders_raw.select(*cols).withColumn("source", F.lit("orders"))
            .unionByName(inputs.couriers_raw.select(*cols).withColumn("source", F.lit("couriers"))))
    lag = hours_between("hour_ts", "loaded_at")
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return rows.groupBy("source", day_of("hour_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "source", "day", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))


def approx_distinct_active_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of areas with orders per city and day, with exact order totals."""
    inputs = Inputs(spark, data_dir)
    active = inputs.clean_orders.where(F.col("orders_cnt") > 0).join(inputs.areas.select(AREA, "city_id"), AREA, "left")
    return active.groupBy("city_id", day_of("hour_ts").alias("day")).agg(
        F.sum("orders_cnt").alias("orders"),
        F.greatest(F.approx_count_distinct(AREA, DISTINCT_RSD), F.lit(1)).alias("active_areas"))
