"""Jobs over the daily series: lags, holiday features, scoring rows, naive forecasts and backtests.

``latest_day``, the last day of the clean order history, acts as today. It is
read once as a scalar so every later filter on days is a literal that reaches
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import day_of
from ..operators import features as feat
from ..operators import metrics, panel
from ..operators.hourly import share_profile, split_daily
from .history import CLEAN_ORDER_HISTORY_SQL
from .inputs import Inputs

AREA = "delivery_area_id"


def _cols(fmt: str, n: int = 7, sep: str = ", ") -> str:
    return sep.join(fmt.format(k=k) for k in range(1, n + 1))


DAILY_AREA_ORDERS_SQL = f"""
SELECT delivery_area_id, CAST(hour_ts AS DATE) AS day, CAST(sum(orders_cnt) AS DOUBLE) AS orders
FROM ({CLEAN_ORDER_HISTORY_SQL}) GROUP BY 1, 2 HAVING sum(orders_cnt) > 0
"""

DENSE_HOURLY_GRID_SQL = f"""
WITH c AS ({CLEAN_ORDER_HISTORY_SQL}),
a AS (SELECT DISTINCT delivery_area_id FROM c), h AS (SELECT DISTINCT hour_ts FROM c)
SELECT a.delivery_area_id, h.hour_ts, coalesce(c.orders_cnt, 0) AS orders_cnt
FROM a CROSS JOIN h LEFT JOIN c ON c.delivery_area_id = a.delivery_area_id AND c.hour_ts = h.hour_ts
"""

LATEST_DATA_DAY_SQL = f"""
SELECT max(CAST(hour_ts AS DATE)) AS latest_day, min(CAST(hour_ts AS DATE)) AS first_day,
       count(DISTINCT delivery_area_id) AS areas, count(*) AS area_hours, CAST(sum(orders_cnt) AS BIGINT) AS orders
FROM ({CLEAN_ORDER_HISTORY_SQL})
"""

OPERATING_WINDOWS_SQL = f"""
SELECT delivery_area_id, CAST(hour_ts AS DATE) AS day, min(hour(hour_ts)) AS first_hour, max(hour(hour_ts)) AS last_hour,
       max(hour(hour_ts)) - min(hour(hour_ts)) + 1 AS span_hours, count(*) AS active_hours,
       CAST(sum(orders_cnt) AS BIGINT) AS orders
FROM ({CLEAN_ORDER_HISTORY_SQL}) WHERE orders_cnt > 0 GROUP BY 1, 2
"""

ZERO_ORDER_DAYS_SQL = f"""
WITH d AS (SELECT delivery_area_id, CAST(hour_ts AS DATE) AS day, sum(orders_cnt) AS orders
           FROM ({CLEAN_ORDER_HISTORY_SQL}) GROUP BY 1, 2),
s AS (SELECT delivery_area_id, min(day) AS lo, max(day) AS hi FROM d GROUP BY 1),
cal AS (SELECT delivery_area_id, CAST(g AS DATE) AS day FROM s, generate_series(lo, hi, INTERVAL 1 DAY) t(g))
SELECT cal.delivery_area_id, cal.day, CASE WHEN d.orders IS NULL THEN 'absent' ELSE 'zero' END AS kind
FROM cal LEFT JOIN d ON d.delivery_area_id = cal.delivery_area_id AND d.day = cal.day
WHERE d.orders IS NULL OR d.orders = 0
"""

ORIGIN_CALENDAR_FEATURES_SQL = f"""
SELECT delivery_area_id, day, isodow(day) - 1 AS weekday, dayname(day) AS weekday_name,
       {", ".join(f"CAST(isodow(day) = {i + 1} AS INTEGER) AS is_{n}" for i, n in enumerate(
           ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]))}
FROM ({DAILY_AREA_ORDERS_SQL})
"""

LAG_LEAD_TABLE_SQL = f"""
SELECT * FROM (
  SELECT delivery_area_id, day AS origin,
         {_cols("lag(orders, {k} - 1) OVER w AS prev_{k}")},
         {_cols("lead(orders, {k}) OVER w AS future_{k}")}
  FROM ({DAILY_AREA_ORDERS_SQL})
  WINDOW w AS (PARTITION BY delivery_area_id ORDER BY day)
) WHERE prev_7 IS NOT NULL
"""

_MEDIAN = f"list_sort([{_cols('prev_{k}')}])[4]"

MEDIAN_SCALED_TABLE_SQL = f"""
SELECT delivery_area_id, origin, {_MEDIAN} AS week_median,
       {_cols("prev_{k} / " + _MEDIAN + " AS sprev_{k}")},
       {_cols("future_{k} / " + _MEDIAN + " AS sfuture_{k}")}
FROM ({LAG_LEAD_TABLE_SQL})
"""

_HOLIDAY_COLUMNS = """
       CASE WHEN t.target_day IN (SELECT day FROM holiday_calendar) THEN 1 ELSE 0 END AS is_holiday,
       CAST((SELECT max(day) FROM holiday_calendar WHERE day < t.target_day) - t.target_day AS INTEGER) AS last_holiday,
       isodow((SELECT max(day) FROM holiday_calendar WHERE day < t.target_day)) - 1 AS last_holiday_weekday,
       CAST((SELECT min(day) FROM holiday_calendar WHERE day >= t.target_day) - t.target_day AS INTEGER) AS next_holiday,
       isodow((SELECT min(day) FROM holiday_calendar WHERE day >= t.target_day)) - 1 AS next_holiday_weekday"""

TARGET_DAY_HOLIDAY_FEATURES_SQL = f"""
SELECT t.delivery_area_id, t.origin, t.horizon, t.target_day, {_HOLIDAY_COLUMNS}
FROM (SELECT delivery_area_id, origin, h AS horizon, CAST(origin + CAST(h AS INTEGER) AS DATE) AS target_day
      FROM ({LAG_LEAD_TABLE_SQL}), range(1, 8) r(h)) t
"""

FORECAST_TRAINING_EXAMPLES_SQL = f"""
SELECT t.delivery_area_id, t.origin, t.horizon, isodow(t.origin) - 1 AS weekday, t.week_median,
       t.scaled_lags, {_HOLIDAY_COLUMNS}, t.label
FROM (SELECT delivery_area_id, origin, h AS horizon, CAST(origin + CAST(h AS INTEGER) AS DATE) AS target_day, week_median,
             [{_cols("sprev_{k}")}] AS scaled_lags,
             [{_cols("sfuture_{k}")}][h] AS label
      FROM ({MEDIAN_SCALED_TABLE_SQL}), range(1, 8) r(h)) t
WHERE t.label IS NOT NULL
"""

_LATEST = f"(SELECT max(CAST(hour_ts AS DATE)) FROM ({CLEAN_ORDER_HISTORY_SQL}))"

FORECAST_SCORING_ROWS_SQL = f"""
WITH d AS (SELECT * FROM ({DAILY_AREA_ORDERS_SQL}) WHERE {_LATEST} - day < 7),
l AS (SELECT delivery_area_id, day AS origin, {_cols("lag(orders, {k} - 1) OVER w AS prev_{k}")}
      FROM d WINDOW w AS (PARTITION BY delivery_area_id ORDER BY day))
SELECT delivery_area_id, origin, isodow(origin) - 1 AS weekday, {_MEDIAN} AS week_median,
       [{_cols("prev_{k} / " + _MEDIAN)}] AS scaled_lags
FROM l WHERE prev_7 IS NOT NULL
"""

FORECAST_HOLDOUT_SPLIT_SQL = f"""
WITH d AS (SELECT * FROM ({DAILY_AREA_ORDERS_SQL})),
s AS (SELECT 'train' AS side, * FROM d WHERE {_LATEST} - day >= 14
      UNION ALL SELECT 'valid', * FROM d WHERE {_LATEST} - day < 21),
l AS (SELECT side, delivery_area_id, day AS origin,
             {_cols("lag(orders, {k} - 1) OVER w AS prev_{k}")}, {_cols("lead(orders, {k}) OVER w AS future_{k}")}
      FROM s WINDOW w AS (PARTITION BY side, delivery_area_id ORDER BY day))
SELECT side, delivery_area_id, origin, {_MEDIAN} AS week_median, {_cols("future_{k}")}
FROM l WHERE prev_7 IS NOT NULL
"""

HOURLY_SHARE_PROFILE_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_ORDER_HISTORY_SQL})
           WHERE {_LATEST} - CAST(hour_ts AS DATE) BETWEEN 0 AND 6),
a AS (SELECT delivery_area_id FROM ({FORECAST_SCORING_ROWS_SQL})),
h AS (SELECT DISTINCT hour_ts FROM c),
g AS (SELECT a.delivery_area_id, h.hour_ts, coalesce(c.orders_cnt, 0) AS orders_cnt
      FROM a CROSS JOIN h LEFT JOIN c ON c.delivery_area_id = a.delivery_area_id AND c.hour_ts = h.hour_ts)
SELECT delivery_area_id, hour_ts, orders_cnt,
       CAST(sum(orders_cnt) OVER (PARTITION BY delivery_area_id, CAST(hour_ts AS DATE)) AS BIGINT) AS day_total,
       coalesce(orders_cnt / nullif(sum(orders_cnt) OVER (PARTITION BY delivery_area_id, CAST(hour_ts AS DATE)), 0), 0.0)
         AS share
FROM g
"""

NAIVE_HOURLY_FORECAST_SQL = f"""
WITH p AS ({HOURLY_SHARE_PROFILE_SQL}), s AS ({FORECAST_SCORING_ROWS_SQL})
SELECT p.delivery_area_id, p.hour_ts + INTERVAL 7 DAY AS hour_ts,
       round_even(p.share * round_even(s.week_median, 0), 0) AS orders,
       round_even(s.week_median, 0) AS daily_forecast
FROM p JOIN s USING (delivery_area_id)
"""

AREAS_WITHOUT_FORECAST_SQL = f"""
WITH d AS ({DAILY_AREA_ORDERS_SQL}),
a AS (SELECT DISTINCT delivery_area_id FROM ({CLEAN_ORDER_HISTORY_SQL}))
SELECT a.delivery_area_id, (SELECT max(day) FROM d WHERE d.delivery_area_id = a.delivery_area_id) AS last_active_day,
       CAST(7 - (SELECT count(*) FROM d WHERE d.delivery_area_id = a.delivery_area_id AND {_LATEST} - d.day < 7)
            AS INTEGER) AS missing_days
FROM a WHERE a.delivery_area_id NOT IN (SELECT delivery_area_id FROM ({FORECAST_SCORING_ROWS_SQL}))
"""

NAIVE_DAILY_MAPE_SQL = f"""
WITH v AS (SELECT * FROM ({FORECAST_HOLDOUT_SPLIT_SQL}) WHERE side = 'valid'),
e AS (SELECT h AS horizon, [{_cols("future_{k}")}][h] AS actual, week_median FROM v, range(1, 8) r(h)),
m AS (SELECT horizon, count(*) AS rows, avg(abs(actual - week_median) / actual) AS mape
      FROM e WHERE actual IS NOT NULL GROUP BY 1)
SELECT horizon, rows, mape FROM m
UNION ALL SELECT NULL, CAST(sum(rows) AS BIGINT), avg(mape) FROM m
"""

NAIVE_HOURLY_BACKTEST_SQL = f"""
WITH c AS ({CLEAN_ORDER_HISTORY_SQL}),
v AS (SELECT * FROM ({FORECAST_HOLDOUT_SPLIT_SQL}) WHERE side = 'valid'),
o AS (SELECT * FROM v WHERE origin < (SELECT max(origin) FROM v)),
h AS (SELECT DISTINCT hour_ts FROM c), a AS (SELECT DISTINCT delivery_area_id FROM c),
g AS (SELECT a.delivery_area_id, h.hour_ts, coalesce(c.orders_cnt, 0) AS orders_cnt
      FROM a CROSS JOIN h LEFT JOIN c ON c.delivery_area_id = a.delivery_area_id AND c.hour_ts = h.hour_ts),
s AS (SELECT o.delivery_area_id, o.origin, o.week_median, g.hour_ts, g.orders_cnt,
             sum(g.orders_cnt) OVER (PARTITION BY o.delivery_area_id, o.origin, CAST(g.hour_ts AS DATE)) AS total
      FROM o JOIN g ON g.delivery_area_id = o.delivery_area_id
       AND CAST(g.hour_ts AS DATE) BETWEEN o.origin - 6 AND o.origin),
f AS (SELECT delivery_area_id, origin, hour_ts + INTERVAL 7 DAY AS hour_ts,
             round_even(coalesce(orders_cnt / nullif(total, 0), 0.0) * round_even(week_median, 0), 0) AS forecast
      FROM s),
m AS (SELECT f.origin, count(*) AS hours, avg(abs(c.orders_cnt - f.forecast) / c.orders_cnt) AS mape
      FROM f JOIN c ON c.delivery_area_id = f.delivery_area_id AND c.hour_ts = f.hour_ts
      WHERE c.orders_cnt > 0 GROUP BY 1)
SELECT origin, hours, mape FROM m
UNION ALL SELECT NULL, CAST(sum(hours) AS BIGINT), avg(mape) FROM m
"""


def daily_area_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily order totals per area with zero days removed: the series daily forecasting works on."""
    return Inputs(spark, data_dir).daily


def dense_hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every area paired with every hour seen in any area, absent hours counted as zero."""
    inputs = Inputs(spark, data_dir)
    return panel.dense_grid(inputs.clean_orders, inputs.bounds)


def latest_data_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The global latest day of the clean order history (today for planning) with overall counts."""
    return panel.history_summary(Inputs(spark, data_dir).clean_orders)


def operating_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area-day's first and last hour with orders, span, active hours and total orders."""
    return panel.operating_windows(Inputs(spark, data_dir).clean_orders)


def zero_order_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days inside each area's history with no orders, which the daily forecaster skips."""
    return panel.zero_order_days(Inputs(spark, data_dir).clean_orders)


def origin_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday number, English weekday name and weekday indicators of every area-day."""
    return feat.origin_calendar_features(Inputs(spark, data_dir).daily)


def lag_lead_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and origin day, the last seven and next seven daily totals, counted in rows."""
    lagged = feat.lag_lead(Inputs(spark, data_dir).daily)
    return lagged.select(AREA, "origin", *feat.LAGS, *feat.FUTURES)


def median_scaled_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lags and leads scaled by the median of the origin's last seven totals."""
    return feat.median_scaled(feat.lag_lead(Inputs(spark, data_dir).daily))


def target_day_holiday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holiday features of each forecast target day: flag, offsets and weekdays of the nearest holidays."""
    inputs = Inputs(spark, data_dir)
    lagged = feat.lag_lead(inputs.daily)
    rows = (lagged.select(AREA, "origin", F.explode(F.sequence(F.lit(1), F.lit(feat.HORIZONS))).alias("horizon"))
            .withColumn("target_day", F.date_add("origin", F.col("horizon"))))
    out = feat.with_holiday_features(rows, inputs.holidays, inputs.bounds.span_days + feat.HORIZONS)
    return out.select(AREA, "origin", "horizon", "target_day", *feat.HOLIDAY_FEATURES)


def forecast_training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training examples of the daily forecaster: features and scaled label per area, origin and horizon."""
    inputs = Inputs(spark, data_dir)
    return feat.training_examples(feat.lag_lead(inputs.daily), inputs.holidays, inputs.bounds.span_days)


def forecast_scoring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows a forecast is made from: areas whose last seven days all have orders."""
    inputs = Inputs(spark, data_dir)
    return feat.scoring_rows(inputs.daily, inputs.latest_day)


def forecast_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and validation sides of the daily series, each with its own lags."""
    inputs = Inputs(spark, data_dir)
    return feat.holdout_split(inputs.daily, inputs.latest_day).select(
        "side", AREA, "origin", "week_median", *feat.FUTURES)


def _profile(inputs: Inputs) -> DataFrame:
    scoring = feat.scoring_rows(inputs.daily, inputs.latest_day)
    return share_profile(inputs.clean_orders, scoring, inputs.latest_day, area_count=inputs.bounds.areas)


def hourly_share_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last week's hourly shares of each day's orders for the areas that get a forecast."""
    return _profile(Inputs(spark, data_dir))


def naive_daily_forecast(scoring: DataFrame) -> DataFrame:
    """Stand-in daily model: every horizon gets the rounded week median."""
    return (feat.scoring_horizons(scoring)
            .select(AREA, F.col("target_day").alias("day"), F.bround("week_median", 0).alias("daily_forecast")))


def naive_hourly_forecast_of(inputs: Inputs) -> DataFrame:
    scoring = feat.scoring_rows(inputs.daily, inputs.latest_day)
    profile = share_profile(inputs.clean_orders, scoring, inputs.latest_day, area_count=inputs.bounds.areas)
    return split_daily(profile, naive_daily_forecast(scoring))


def naive_hourly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next week's hourly orders from each area's last-week median and last week's hourly shares."""
    return naive_hourly_forecast_of(Inputs(spark, data_dir))


def areas_without_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas that get no forecast, with their last active day and how many of the last seven days are missing."""
    inputs = Inputs(spark, data_dir)
    latest = inputs.latest_day
    scoring = feat.scoring_rows(inputs.daily, latest)
    areas = inputs.clean_orders.select(AREA).distinct().join(scoring.select(AREA), AREA, "left_anti")
    recent = F.date_diff(F.lit(latest), F.col("day")) < 7
    per_area = inputs.daily.groupBy(AREA).agg(F.max("day").alias("last_active_day"),
                                              F.sum(recent.cast("int")).alias("recent_days"))
    return areas.join(per_area, AREA, "left").select(
        AREA, "last_active_day", (F.lit(7) - F.coalesce(F.col("recent_days"), F.lit(0))).cast("int").alias("missing_days"))


def naive_daily_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout error of the naive daily forecast (the week median for all seven days)."""
    inputs = Inputs(spark, data_dir)
    valid = feat.holdout_split(inputs.daily, inputs.latest_day).where(F.col("side") == "valid")
    pairs = metrics.horizon_pairs(valid, lambda h: F.col("week_median"))
    return metrics.horizon_mape(pairs)


def naive_hourly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly error of the naive forecast over all holdout origins except the latest."""
    inputs = Inputs(spark, data_dir)
    latest = inputs.latest_day
    valid = feat.holdout_split(inputs.daily, latest).where(F.col("side") == "valid")
    return metrics.hourly_backtest(inputs.clean_orders, valid, latest, inputs.bounds.areas)


def area_history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable history per area: span, non-zero days, first origin with full lags and training examples."""
    inputs = Inputs(spark, data_dir)
    spans = inputs.clean_orders.groupBy(AREA).agg(F.min(day_of("hour_ts")).alias("first_day"),
                                                  F.max(day_of("hour_ts")).alias("last_day"))
    w = Window.partitionBy(AREA).orderBy("day")
    daily = inputs.daily.withColumn("n", F.row_number().over(w))
    days = daily.groupBy(AREA).agg(F.count(F.lit(1)).alias("nonzero_days"),
                                   F.min(F.when(F.col("n") == feat.N_LAGS, F.col("day"))).alias("first_origin"))
    lagged = feat.lag_lead(inputs.daily)
    known = sum((F.col(f).isNotNull().cast("long") for f in feat.FUTURES), F.lit(0).cast("long"))
    examples = lagged.groupBy(AREA).agg(F.sum(known).alias("examples"))
    return (spans.join(days, AREA, "left").join(examples, AREA, "left")
            .select(AREA, "first_day", "last_day", F.coalesce("nonzero_days", F.lit(0)).alias("nonzero_days"),
                    "first_origin", F.coalesce("examples", F.lit(0)).cast("long").alias("examples")))

