"""Supervised features of the daily forecaster.

Lags and leads count rows of the zero-free daily series, per area, so they are
window functions partitioned by area and ordered by day: one sort per area, and
an area never holds more rows than days of history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import WEEKDAY_NAMES, weekday, weekday_indicators, weekday_name
from .joins import join_small

AREA = "delivery_area_id"
N_LAGS = 7
HORIZONS = 7
LAGS = [f"prev_{k}" for k in range(1, N_LAGS + 1)]
FUTURES = [f"future_{h}" for h in range(1, HORIZONS + 1)]
SLAGS = [f"sprev_{k}" for k in range(1, N_LAGS + 1)]
SFUTURES = [f"sfuture_{h}" for h in range(1, HORIZONS + 1)]
HOLIDAY_FEATURES = ["is_holiday", "last_holiday", "last_holiday_weekday", "next_holiday", "next_holiday_weekday"]
WEEKDAY_FLAGS = [f"is_{n.lower()}" for n in WEEKDAY_NAMES]


def origin_calendar_features(daily: DataFrame) -> DataFrame:
    """Weekday number (Monday 0), English name and seven indicators per area-day."""
    return daily.select(AREA, "day", weekday("day").alias("weekday"), weekday_name("day").alias("weekday_name"),
                        *weekday_indicators("day"))


def lag_lead(daily: DataFrame, partition: list[str] | None = None) -> DataFrame:
    """Per origin row: the last seven totals (``prev_1`` is the origin) and the next seven.

    Rows without all seven lags (the first six per series) are dropped; rows
    with null futures stay.
    """
    keys = [AREA] + (partition or [])
    w = Window.partitionBy(*keys).orderBy("day")
    cols = [F.lag("orders", k - 1).over(w).alias(f"prev_{k}") for k in range(1, N_LAGS + 1)]
    cols += [F.lead("orders", h).over(w).alias(f"future_{h}") for h in range(1, HORIZONS + 1)]
    return (daily.select(*keys, F.col("day").alias("origin"), *cols)
            .where(F.col(f"prev_{N_LAGS}").isNotNull()))


def with_week_median(lagged: DataFrame) -> DataFrame:
    """Exact median of the seven lags: the fourth smallest."""
    return lagged.withColumn("week_median", F.element_at(F.array_sort(F.array(*LAGS)), 4))


def median_scaled(lagged: DataFrame) -> DataFrame:
    """Lags and leads divided by the week median; null futures stay null."""
    m = with_week_median(lagged)
    scaled = [F.try_divide(F.col(c), F.col("week_median")).alias(s) for c, s in zip(LAGS + FUTURES, SLAGS + SFUTURES)]
    return m.select(AREA, "origin", "week_median", *scaled)


def holiday_day_features(days: DataFrame, holidays: DataFrame) -> DataFrame:
    """Holiday features of each distinct day of ``days`` (column ``target_day``).

    The previous holiday is strictly earlier, the next one on or after the day;
    offsets are signed day counts and weekdays count from Monday 0. Null when the
    calendar has no such day. Both inputs are bounded by calendar days (the span
    of the history plus the fixed holiday list), not by data volume, so the
    ordered scan over their union is a few thousand rows whatever the scale.
    """
    targets = days.select(F.col("target_day").alias("d")).distinct().withColumn("is_h", F.lit(False))
    hol = holidays.select(F.col("day").alias("d")).distinct().withColumn("is_h", F.lit(True))
    both = targets.unionByName(hol).withColumn("n", F.unix_date("d"))
    before = Window.orderBy("n").rangeBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy("n").rangeBetween(0, Window.unboundedFollowing)
    hday = F.when(F.col("is_h"), F.col("d"))
    marked = both.select("d", "is_h", F.max(hday).over(before).alias("prev_h"), F.min(hday).over(after).alias("next_h"))
    per_day = marked.groupBy("d").agg(F.max("is_h").alias("is_h"), F.first("prev_h").alias("prev_h"),
                                      F.first("next_h").alias("next_h"))
    return per_day.select(
        F.col("d").alias("target_day"),
        F.col("is_h").cast("int").alias("is_holiday"),
        F.date_diff("prev_h", "d").alias("last_holiday"),
        weekday("prev_h").alias("last_holiday_weekday"),
        F.date_diff("next_h", "d").alias("next_holiday"),
        weekday("next_h").alias("next_holiday_weekday"),
    )


def with_holiday_features(rows: DataFrame, holidays: DataFrame, span_days: int) -> DataFrame:
    """Attach holiday features of ``target_day``; the per-day table is at most ``span_days`` rows."""
    per_day = holiday_day_features(rows.select("target_day"), holidays)
    return join_small(rows, per_day, "target_day", "left", known_rows=span_days)


def by_horizon(scaled: DataFrame) -> DataFrame:
    """One row per origin and horizon with a known scaled label."""
    pairs = F.explode(F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(f"sfuture_{h}").alias("label"))
                                for h in range(1, HORIZONS + 1)])).alias("hl")
    return (scaled.select("*", pairs).select("*", "hl.horizon", "hl.label").drop("hl")
            .where(F.col("label").isNotNull()))


def training_examples(lagged: DataFrame, holidays: DataFrame, span_days: int) -> DataFrame:
    """Features and scaled label together, one row per area, origin and known horizon."""
    scaled = median_scaled(lagged)
    rows = by_horizon(scaled).withColumn("target_day", F.date_add("origin", F.col("horizon")))
    rows = with_holiday_features(rows, holidays, span_days + HORIZONS)
    return rows.select(
        AREA, "origin", "horizon", weekday("origin").alias("weekday"), "week_median",
        F.array(*SLAGS).alias("scaled_lags"), *HOLIDAY_FEATURES, "label")


def recent_days(daily: DataFrame, latest_day: dt.date, days: int = 7) -> DataFrame:
    return daily.where(F.col("day") > F.lit(latest_day - dt.timedelta(days=days)))


def scoring_rows(daily: DataFrame, latest_day: dt.date) -> DataFrame:
    """Areas whose last seven days all have orders, with origin at the latest day.

    Lags are built on the last seven days alone, so a single zero or missing day
    leaves the area without a row.
    """
    lagged = with_week_median(lag_lead(recent_days(daily, latest_day)))
    return lagged.select(
        AREA, "origin", weekday("origin").alias("weekday"), "week_median",
        F.array(*[F.try_divide(F.col(c), F.col("week_median")) for c in LAGS]).alias("scaled_lags"))


def holdout_split(daily: DataFrame, latest_day: dt.date, train_min_age: int = 14, valid_max_age: int = 21) -> DataFrame:
    """Train side (age >= 14) and valid side (age < 21), each with its own lags and leads."""
    age = F.date_diff(F.lit(latest_day), F.col("day"))
    train = daily.where(age >= train_min_age).withColumn("side", F.lit("train"))
    valid = daily.where(age < valid_max_age).withColumn("side", F.lit("valid"))
    lagged = with_week_median(lag_lead(train.unionByName(valid), partition=["side"]))
    return lagged.select("side", AREA, "origin", "week_median", *FUTURES, *LAGS)


def scoring_horizons(scoring: DataFrame) -> DataFrame:
    """Scoring rows repeated for each horizon with their target day."""
    return (scoring.select("*", F.explode(F.sequence(F.lit(1), F.lit(HORIZONS))).alias("horizon"))
            .withColumn("target_day", F.date_add("origin", F.col("horizon"))))
