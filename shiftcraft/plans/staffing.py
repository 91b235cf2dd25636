"""Jobs of the staffing stage: the delay history, the delay model, the courier search and its checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import day_of
from ..functions.staffing import MAX_DELAY
from ..operators import staffing as st
from .history import CLEAN_COURIER_HISTORY_SQL, CLEAN_ORDER_HISTORY_SQL
from ..session import materialize
from .inputs import Inputs

AREA = "delivery_area_id"

STAFFING_FEATURE_HISTORY_SQL = f"""
SELECT o.delivery_area_id, o.hour_ts, CAST(o.orders_cnt AS DOUBLE) AS orders_cnt, c.partners_cnt, c.delay_rate,
       CAST(o.orders_cnt AS DOUBLE) / nullif(c.partners_cnt, 0) AS perc,
       CAST(c.partners_cnt AS DOUBLE) / nullif(o.orders_cnt, 0) AS inv_perc,
       hour(o.hour_ts) AS hour,
       CASE WHEN hour(o.hour_ts) <= 4 THEN 'Late Night' WHEN hour(o.hour_ts) <= 8 THEN 'Early Morning'
            WHEN hour(o.hour_ts) <= 12 THEN 'Morning' WHEN hour(o.hour_ts) <= 16 THEN 'Noon'
            WHEN hour(o.hour_ts) <= 20 THEN 'Eve' ELSE 'Night' END AS daypart
FROM ({CLEAN_ORDER_HISTORY_SQL}) o
LEFT JOIN ({CLEAN_COURIER_HISTORY_SQL}) c ON o.delivery_area_id = c.delivery_area_id AND o.hour_ts = c.hour_ts
"""

_TRAINING_SQL = f"""
SELECT * FROM ({STAFFING_FEATURE_HISTORY_SQL})
WHERE partners_cnt IS NOT NULL AND delay_rate IS NOT NULL AND perc IS NOT NULL AND inv_perc IS NOT NULL
"""

ON_TIME_AUGMENTED_HISTORY_SQL = f"""
SELECT delivery_area_id, hour_ts, 'observed' AS kind, orders_cnt, partners_cnt, delay_rate, perc, inv_perc, hour, daypart
FROM ({_TRAINING_SQL})
UNION ALL
SELECT delivery_area_id, hour_ts, 'on_time', orders_cnt - orders_cnt * delay_rate, partners_cnt, 0.0, perc, inv_perc,
       hour, daypart
FROM ({_TRAINING_SQL}) WHERE delay_rate > 0
"""

_LATEST = f"(SELECT max(CAST(hour_ts AS DATE)) FROM ({CLEAN_ORDER_HISTORY_SQL}))"

DELAY_HOLDOUT_SPLIT_SQL = f"""
SELECT CASE WHEN {_LATEST} - CAST(hour_ts AS DATE) >= 7 THEN 'train' ELSE 'test' END AS side,
       delivery_area_id, hour_ts, orders_cnt, partners_cnt, delay_rate
FROM ({_TRAINING_SQL})
WHERE {_LATEST} - CAST(hour_ts AS DATE) >= 7 OR delay_rate = 0
"""

_STAND_IN_WORKERS = """(SELECT min(w) FROM range(1, 51) r(w)
                        WHERE greatest((CAST({orders} AS DOUBLE) / w - 2) / 20, 0) < 0.05)"""

STAND_IN_MIN_COURIERS_SQL = f"""
SELECT delivery_area_id, hour_ts, orders_cnt,
       CAST(CASE WHEN orders_cnt = 0 THEN 0 ELSE coalesce({_STAND_IN_WORKERS.format(orders="orders_cnt")}, 50) END
            AS INTEGER) AS workers,
       orders_cnt = 0 OR {_STAND_IN_WORKERS.format(orders="orders_cnt")} IS NOT NULL AS feasible
FROM ({CLEAN_ORDER_HISTORY_SQL}) WHERE {_LATEST} - CAST(hour_ts AS DATE) < 7
"""

STAND_IN_DELAY_MAE_SQL = f"""
SELECT count(*) AS rows,
       avg(abs(greatest((orders_cnt / partners_cnt - 2) / 20, 0) - delay_rate)) AS mae
FROM ({DELAY_HOLDOUT_SPLIT_SQL}) WHERE side = 'test'
"""

STAND_IN_STAFFING_MAPE_SQL = f"""
WITH t AS (SELECT orders_cnt, partners_cnt, {_STAND_IN_WORKERS.format(orders="orders_cnt")} AS w
           FROM ({DELAY_HOLDOUT_SPLIT_SQL}) WHERE side = 'test')
SELECT count(*) AS rows, CAST(count(*) FILTER (WHERE w IS NULL AND orders_cnt > 0) AS BIGINT) AS infeasible,
       avg(abs(CASE WHEN orders_cnt <= 0 THEN 0 ELSE coalesce(w, 50) END - partners_cnt) / partners_cnt) AS mape
FROM t
"""

DELAY_BY_LOAD_BAND_SQL = f"""
SELECT daypart, CAST(least(floor(perc), 10) AS INTEGER) AS band, count(*) AS hours, sum(orders_cnt) AS orders,
       sum(orders_cnt * delay_rate) / sum(orders_cnt) AS late_share, avg(delay_rate) AS mean_delay,
       count(*) FILTER (WHERE delay_rate > 0.05) AS breach_hours
FROM ({STAFFING_FEATURE_HISTORY_SQL}) WHERE delay_rate IS NOT NULL AND perc IS NOT NULL
GROUP BY 1, 2
"""

DELAY_TARGET_BREACHES_DAILY_SQL = f"""
SELECT delivery_area_id, CAST(hour_ts AS DATE) AS day, count(*) AS hours,
       count(*) FILTER (WHERE delay_rate > 0.05) AS breach_hours, sum(orders_cnt) AS orders,
       sum(orders_cnt * delay_rate) AS late_orders,
       CAST(count(*) FILTER (WHERE delay_rate > 0.05) AS DOUBLE) / count(*) AS breach_share
FROM ({STAFFING_FEATURE_HISTORY_SQL}) WHERE delay_rate IS NOT NULL GROUP BY 1, 2
"""

STAFFING_GAP_DAILY_SQL = f"""
WITH r AS (SELECT delivery_area_id, hour_ts, partners_cnt,
                  CASE WHEN orders_cnt = 0 THEN 0 ELSE coalesce({_STAND_IN_WORKERS.format(orders="orders_cnt")}, 50) END
                    AS required
           FROM ({STAFFING_FEATURE_HISTORY_SQL}) WHERE partners_cnt IS NOT NULL)
SELECT delivery_area_id, CAST(hour_ts AS DATE) AS day, count(*) AS hours,
       count(*) FILTER (WHERE partners_cnt < required) AS short_hours,
       CAST(sum(greatest(required - partners_cnt, 0)) AS BIGINT) AS shortfall,
       CAST(sum(greatest(partners_cnt - required, 0)) AS BIGINT) AS surplus
FROM r GROUP BY 1, 2
"""

AREA_DAILY_KPIS_SQL = f"""
WITH o AS ({CLEAN_ORDER_HISTORY_SQL}), c AS ({CLEAN_COURIER_HISTORY_SQL}),
od AS (SELECT delivery_area_id, CAST(hour_ts AS DATE) AS day, sum(orders_cnt) AS orders FROM o GROUP BY 1, 2),
cd AS (SELECT delivery_area_id, CAST(hour_ts AS DATE) AS day, sum(partners_cnt) AS courier_hours FROM c GROUP BY 1, 2),
m AS (SELECT o.delivery_area_id, CAST(o.hour_ts AS DATE) AS day, sum(o.orders_cnt) AS measured_orders,
             sum(o.orders_cnt * c.delay_rate) AS late_orders
      FROM o JOIN c ON o.delivery_area_id = c.delivery_area_id AND o.hour_ts = c.hour_ts
      WHERE c.delay_rate IS NOT NULL GROUP BY 1, 2)
SELECT od.delivery_area_id, od.day, CAST(od.orders AS BIGINT) AS orders,
       CAST(coalesce(cd.courier_hours, 0) AS BIGINT) AS courier_hours,
       od.orders / nullif(coalesce(cd.courier_hours, 0), 0) AS orders_per_courier_hour,
       CAST(coalesce(m.measured_orders, 0) AS BIGINT) AS measured_orders,
       coalesce(m.late_orders, 0.0) AS late_orders,
       m.late_orders / nullif(m.measured_orders, 0) AS late_share
FROM od LEFT JOIN cd USING (delivery_area_id, day) LEFT JOIN m USING (delivery_area_id, day)
"""


def _history(inputs: Inputs) -> DataFrame:
    return st.feature_history(inputs.clean_orders, inputs.clean_couriers)


def _split(inputs: Inputs) -> DataFrame:
    return st.holdout_split(st.training_rows(_history(inputs)), inputs.latest_day)


def staffing_feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly orders joined with courier counts and delays, with load ratios and daypart."""
    return _history(Inputs(spark, data_dir))


def on_time_augmented_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay-model training history plus an on-time copy of every delayed hour."""
    return st.augment_on_time(st.training_rows(_history(Inputs(spark, data_dir))))


def delay_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training side (older hours) and test side (recent on-time hours) of the staffing history."""
    return _split(Inputs(spark, data_dir)).select(
        "side", AREA, "hour_ts", "orders_cnt", "partners_cnt", "delay_rate")


def delay_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the pooled linear delay model fitted on the augmented history."""
    model = st.fit_delay_model(st.augment_on_time(st.training_rows(_history(Inputs(spark, data_dir)))))
    return st.coefficient_table(spark, model)


def _train_model(split: DataFrame) -> dict[str, float]:
    train = split.where(F.col("side") == "train").drop("side")
    return st.fit_delay_model(st.augment_on_time(train))


def delay_model_holdout_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay error on recent on-time hours of the delay model trained on older history."""
    split = materialize(_split(Inputs(spark, data_dir)))
    model = _train_model(split)
    test = split.where(F.col("side") == "test")
    out = test.agg(F.count(F.lit(1)).alias("rows"),
                   F.avg(F.abs(st.predicted_delay(model) - F.col("delay_rate"))).alias("mae"))
    return out


def stand_in_min_couriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest couriers per recent area-hour that keep the stand-in predicted delay under 5 percent."""
    inputs = Inputs(spark, data_dir)
    recent = inputs.clean_orders.where(F.date_diff(F.lit(inputs.latest_day), day_of("hour_ts")) < 7)
    return st.required(recent).select(AREA, "hour_ts", "orders_cnt", "workers", "feasible")


def stand_in_delay_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay error of the stand-in model on recent on-time hours, given the couriers who worked."""
    test = _split(Inputs(spark, data_dir)).where(F.col("side") == "test")
    return test.agg(F.count(F.lit(1)).alias("rows"),
                    F.avg(F.abs(st.stand_in_prediction() - F.col("delay_rate"))).alias("mae"))


def _staffing_mape(test: DataFrame, model: dict[str, float] | None) -> DataFrame:
    scored = st.required(test, model=model)
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((~F.col("feasible")).cast("long")).alias("infeasible"),
        F.avg(F.abs(F.col("workers") - F.col("partners_cnt")) / F.col("partners_cnt")).alias("mape"))


def stand_in_staffing_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative error between stand-in required couriers and couriers who worked in recent on-time hours."""
    test = _split(Inputs(spark, data_dir)).where(F.col("side") == "test")
    return _staffing_mape(test, None).select("rows", F.coalesce("infeasible", F.lit(0)).alias("infeasible"), "mape")


def staffing_holdout_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation mode of the staffing stage: fitted-model required couriers against couriers who worked."""
    split = materialize(_split(Inputs(spark, data_dir)))
    model = _train_model(split)
    test = split.where(F.col("side") == "test")
    return _staffing_mape(test, model).select("rows", F.coalesce("infeasible", F.lit(0)).alias("infeasible"), "mape")


def delay_by_load_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay against orders per courier, by daypart: how load drives late deliveries."""
    h = _history(Inputs(spark, data_dir)).where(F.col("delay_rate").isNotNull() & F.col("perc").isNotNull())
    band = F.least(F.floor("perc"), F.lit(10)).cast("int")
    return h.groupBy("daypart", band.alias("band")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.sum("orders_cnt").alias("orders"),
        (F.sum(F.col("orders_cnt") * F.col("delay_rate")) / F.sum("orders_cnt")).alias("late_share"),
        F.avg("delay_rate").alias("mean_delay"),
        F.sum((F.col("delay_rate") > MAX_DELAY).cast("long")).alias("breach_hours"))


def delay_target_breaches_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and day, hours above the 5 percent delay target and late orders."""
    h = _history(Inputs(spark, data_dir)).where(F.col("delay_rate").isNotNull())
    breach = (F.col("delay_rate") > MAX_DELAY).cast("long")
    return (h.groupBy(AREA, day_of("hour_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("hours"), F.sum(breach).alias("breach_hours"),
        F.sum("orders_cnt").alias("orders"), F.sum(F.col("orders_cnt") * F.col("delay_rate")).alias("late_orders"))
        .withColumn("breach_share", F.col("breach_hours") / F.col("hours")))


def staffing_gap_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and day, hours with fewer couriers than the stand-in requirement, shortfall and surplus."""
    h = st.required(_history(Inputs(spark, data_dir)).where(F.col("partners_cnt").isNotNull()))
    diff = F.col("workers") - F.col("partners_cnt")
    return h.groupBy(AREA, day_of("hour_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.sum((F.col("partners_cnt") < F.col("workers")).cast("long")).alias("short_hours"),
        F.sum(F.greatest(diff, F.lit(0))).cast("long").alias("shortfall"),
        F.sum(F.greatest(-diff, F.lit(0))).cast("long").alias("surplus"))


def area_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily orders, courier hours, orders per courier hour and late share per area."""
    inputs = Inputs(spark, data_dir)
    o, c = inputs.clean_orders, inputs.clean_couriers
    joined = o.join(c.select(AREA, "hour_ts", "delay_rate"), [AREA, "hour_ts"], "left")
    measured = F.col("delay_rate").isNotNull()
    od = joined.groupBy(AREA, day_of("hour_ts").alias("day")).agg(
        F.sum("orders_cnt").alias("orders"),
        F.sum(F.when(measured, F.col("orders_cnt")).otherwise(0)).alias("measured_orders"),
        F.sum(F.when(measured, F.col("orders_cnt") * F.col("delay_rate")).otherwise(0.0)).alias("late_orders"))
    cd = c.groupBy(AREA, day_of("hour_ts").alias("day")).agg(F.sum("partners_cnt").alias("courier_hours"))
    out = od.join(cd, [AREA, "day"], "left").withColumn("courier_hours", F.coalesce("courier_hours", F.lit(0)))
    return out.select(
        AREA, "day", "orders", F.col("courier_hours").cast("long").alias("courier_hours"),
        F.try_divide(F.col("orders").cast("double"), F.col("courier_hours").cast("double")).alias("orders_per_courier_hour"),
        F.col("measured_orders").cast("long").alias("measured_orders"), "late_orders",
        F.try_divide(F.col("late_orders"), F.col("measured_orders").cast("double")).alias("late_share"))

