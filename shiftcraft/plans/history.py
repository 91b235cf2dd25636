"""Jobs that validate the raw feeds and keep the clean histories and the area dimension.

Each job takes ``(spark, data_dir)``, reads the feeds with explicit schemas,
writes its tables to the versioned store in the shared folder, and returns the
result. SQL constants next to a job state the same result for DuckDB over the
input tables; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import ntz
from ..operators import areas as area_ops
from ..operators import cleaning
from ..sources.csv_io import export_history
from ..sources.store import TableStore, fingerprint
from ..streaming.feeds import order_table
from .inputs import Inputs

AS_OF_LOAD = dt.datetime(2026, 12, 20)

VALID_ORDERS_SQL = """
SELECT * FROM area_hour_orders
WHERE orders_cnt IS NOT NULL AND orders_cnt >= 0 AND hour_ts = date_trunc('hour', hour_ts)
"""

VALID_COURIERS_SQL = """
SELECT * FROM area_hour_couriers
WHERE partners_cnt IS NOT NULL AND partners_cnt >= 0
  AND (delay_rate IS NULL OR (NOT isnan(delay_rate) AND delay_rate >= 0 AND delay_rate <= 1))
  AND hour_ts = date_trunc('hour', hour_ts)
"""

CLEAN_ORDER_HISTORY_SQL = f"""
SELECT delivery_area_id, hour_ts, orders_cnt FROM (
  SELECT delivery_area_id, hour_ts, orders_cnt,
         row_number() OVER (PARTITION BY delivery_area_id, hour_ts
                            ORDER BY loaded_at DESC, orders_cnt DESC) AS rn
  FROM ({VALID_ORDERS_SQL})
) WHERE rn = 1
"""

CLEAN_COURIER_HISTORY_SQL = f"""
SELECT delivery_area_id, hour_ts, partners_cnt, delay_rate FROM (
  SELECT delivery_area_id, hour_ts, partners_cnt, delay_rate,
         row_number() OVER (PARTITION BY delivery_area_id, hour_ts
                            ORDER BY loaded_at DESC, partners_cnt DESC, delay_rate DESC NULLS LAST) AS rn
  FROM ({VALID_COURIERS_SQL})
) WHERE rn = 1
"""

REJECTED_FEED_ROWS_SQL = """
SELECT 'orders' AS source, delivery_area_id, hour_ts, loaded_at, batch_id,
       CASE WHEN orders_cnt IS NULL THEN 'null_count'
            WHEN orders_cnt < 0 THEN 'negative_count'
            ELSE 'off_hour' END AS reason
FROM area_hour_orders
WHERE orders_cnt IS NULL OR orders_cnt < 0 OR hour_ts <> date_trunc('hour', hour_ts)
UNION ALL
SELECT 'couriers', delivery_area_id, hour_ts, loaded_at, batch_id,
       CASE WHEN partners_cnt IS NULL THEN 'null_count'
            WHEN partners_cnt < 0 THEN 'negative_count'
            WHEN delay_rate IS NOT NULL AND (isnan(delay_rate) OR delay_rate < 0 OR delay_rate > 1) THEN 'bad_delay'
            ELSE 'off_hour' END
FROM area_hour_couriers
WHERE partners_cnt IS NULL OR partners_cnt < 0
   OR (delay_rate IS NOT NULL AND (isnan(delay_rate) OR delay_rate < 0 OR delay_rate > 1))
   OR hour_ts <> date_trunc('hour', hour_ts)
"""

ORDER_HISTORY_AS_OF_LOAD_SQL = CLEAN_ORDER_HISTORY_SQL.replace(
    "hour_ts = date_trunc('hour', hour_ts)",
    "hour_ts = date_trunc('hour', hour_ts) AND loaded_at <= TIMESTAMP '2026-12-20 00:00:00'")

RESTATED_HOURS_AUDIT_SQL = f"""
WITH v AS ({VALID_ORDERS_SQL}),
k AS (
  SELECT delivery_area_id, hour_ts,
         arg_min(orders_cnt, (loaded_at, orders_cnt)) AS first_cnt, min(loaded_at) AS first_loaded_at,
         arg_max(orders_cnt, (loaded_at, orders_cnt)) AS final_cnt, max(loaded_at) AS final_loaded_at,
         count(DISTINCT loaded_at) AS versions, count(DISTINCT orders_cnt) AS vals
  FROM v GROUP BY 1, 2)
SELECT delivery_area_id, hour_ts, first_cnt, first_loaded_at, final_cnt, final_loaded_at,
       versions, final_cnt - first_cnt AS delta
FROM k WHERE vals >= 2
"""

FEED_QUALITY_DAILY_SQL = """
WITH o AS (
  SELECT CAST(loaded_at AS DATE) AS load_day, count(*) AS n,
         max(CASE WHEN orders_cnt IS NULL OR orders_cnt < 0 OR hour_ts <> date_trunc('hour', hour_ts)
                  THEN 1 ELSE 0 END) AS invalid,
         max(CASE WHEN loaded_at > hour_ts + INTERVAL 24 HOUR THEN 1 ELSE 0 END) AS late,
         delivery_area_id
  FROM area_hour_orders
  GROUP BY load_day, delivery_area_id, city_id, hour_ts, orders_cnt, loaded_at, batch_id),
c AS (
  SELECT CAST(loaded_at AS DATE) AS load_day, count(*) AS n,
         max(CASE WHEN partners_cnt IS NULL OR partners_cnt < 0
                    OR (delay_rate IS NOT NULL AND (isnan(delay_rate) OR delay_rate < 0 OR delay_rate > 1))
                    OR hour_ts <> date_trunc('hour', hour_ts) THEN 1 ELSE 0 END) AS invalid,
         max(CASE WHEN loaded_at > hour_ts + INTERVAL 24 HOUR THEN 1 ELSE 0 END) AS late,
         delivery_area_id
  FROM area_hour_couriers
  GROUP BY load_day, delivery_area_id, hour_ts, partners_cnt, delay_rate, loaded_at, batch_id)
SELECT 'orders' AS source, load_day, CAST(sum(n) AS BIGINT) AS rows,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows, CAST(sum(n * invalid) AS BIGINT) AS invalid_rows,
       CAST(sum(n * late) AS BIGINT) AS late_rows, count(DISTINCT delivery_area_id) AS areas
FROM o GROUP BY load_day
UNION ALL
SELECT 'couriers', load_day, CAST(sum(n) AS BIGINT), CAST(sum(n) - count(*) AS BIGINT),
       CAST(sum(n * invalid) AS BIGINT), CAST(sum(n * late) AS BIGINT), count(DISTINCT delivery_area_id)
FROM c GROUP BY load_day
"""

FEED_RECONCILIATION_SQL = f"""
WITH o AS ({CLEAN_ORDER_HISTORY_SQL}), c AS ({CLEAN_COURIER_HISTORY_SQL})
SELECT coalesce(o.delivery_area_id, c.delivery_area_id) AS delivery_area_id,
       coalesce(o.hour_ts, c.hour_ts) AS hour_ts,
       CASE WHEN o.delivery_area_id IS NOT NULL THEN 'couriers' ELSE 'orders' END AS missing_from,
       o.orders_cnt, c.partners_cnt
FROM o FULL OUTER JOIN c ON o.delivery_area_id = c.delivery_area_id AND o.hour_ts = c.hour_ts
WHERE o.delivery_area_id IS NULL OR c.delivery_area_id IS NULL
"""

AREA_DIMENSION_CURRENT_SQL = """
WITH a AS (
  SELECT delivery_area_id, city_id, opened_at, closed_at, updated_at,
         nullif(trim(regexp_replace(area_name, '\\s+', ' ', 'g')), '') AS area_name
  FROM delivery_areas),
r AS (
  SELECT *, row_number() OVER (PARTITION BY delivery_area_id
            ORDER BY updated_at DESC, area_name IS NULL, area_name, city_id, opened_at, closed_at NULLS FIRST) AS rn
  FROM a),
v AS (SELECT delivery_area_id, count(DISTINCT updated_at) AS versions FROM delivery_areas GROUP BY 1)
SELECT r.delivery_area_id, city_id, area_name, opened_at, closed_at, closed_at IS NULL AS is_open, versions
FROM r JOIN v USING (delivery_area_id) WHERE rn = 1
"""

AREA_VERSIONS_SCD_SQL = """
WITH a AS (
  SELECT DISTINCT delivery_area_id, city_id, opened_at, closed_at, updated_at,
         nullif(trim(regexp_replace(area_name, '\\s+', ' ', 'g')), '') AS area_name
  FROM (SELECT DISTINCT * FROM delivery_areas)),
r AS (
  SELECT *, row_number() OVER (PARTITION BY delivery_area_id, updated_at
            ORDER BY area_name IS NULL, area_name, city_id, opened_at, closed_at NULLS FIRST) AS rn
  FROM a)
SELECT delivery_area_id, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY delivery_area_id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY delivery_area_id ORDER BY updated_at) IS NULL AS is_current,
       city_id, area_name, opened_at, closed_at
FROM r WHERE rn = 1
"""

EXPORT_HISTORY_CSV_SQL = f"""
WITH o AS ({CLEAN_ORDER_HISTORY_SQL}), c AS ({CLEAN_COURIER_HISTORY_SQL})
SELECT o.delivery_area_id, o.hour_ts, o.orders_cnt, c.partners_cnt, c.delay_rate
FROM o LEFT JOIN c ON o.delivery_area_id = c.delivery_area_id AND o.hour_ts = c.hour_ts
"""


def _store(spark: SparkSession) -> TableStore:
    return TableStore(spark)


def _key(data_dir: str, **params) -> str:
    return fingerprint(data=data_dir, **params)


def clean_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the order feed, quarantine bad rows and write the clean hourly demand history."""
    inputs = Inputs(spark, data_dir)
    store, key = _store(spark), _key(data_dir)
    store.write(cleaning.rejected_order_rows(inputs.orders_raw), "rejected_order_rows", key)
    return store.write_and_read(inputs.clean_orders, "clean_order_history", key)


def clean_courier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the courier feed, quarantine bad rows and write the clean staffing history."""
    inputs = Inputs(spark, data_dir)
    store, key = _store(spark), _key(data_dir)
    store.write(cleaning.rejected_courier_rows(inputs.couriers_raw), "rejected_courier_rows", key)
    return store.write_and_read(inputs.clean_couriers, "clean_courier_history", key)


def rejected_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invalid raw row of both feeds with the first failing check, written to the quarantine table."""
    inputs = Inputs(spark, data_dir)
    return _store(spark).write_and_read(cleaning.rejected_rows(inputs.orders_raw, inputs.couriers_raw),
                                        "rejected_feed_rows", _key(data_dir))


def order_history_as_of_load(spark: SparkSession, data_dir: str, as_of_load: dt.datetime = AS_OF_LOAD) -> DataFrame:
    """The clean order history as it was known at ``as_of_load``, for leak-free backtests."""
    return cleaning.orders_as_of(Inputs(spark, data_dir).orders_raw, as_of_load)


def upsert_late_order_loads(spark: SparkSession, data_dir: str, cutoff: dt.datetime = AS_OF_LOAD,
                            batches: int = 1) -> DataFrame:
    """Store the history as of ``cutoff``, then merge every later load into it by area and hour.

    How far the merge has come is noted after each batch. A run goes on from there, in ``batches`` slices of
    load time, so a feed that has grown and a run that was stopped both end at the full rebuild, whatever the
    slicing. Rows merged twice change nothing.
    """
    inputs = Inputs(spark, data_dir)
    store, key = _store(spark), _key(data_dir, cutoff=cutoff)
    table = order_table(spark, f"{store.root}/order_history_versions/{key}")
    valid = cleaning.valid_orders(inputs.orders_raw)

    def merge(rows: DataFrame, until: dt.datetime) -> None:
        table.write(cleaning.resolve_orders(rows, keep_loaded_at=True), until.strftime("%Y%m%d%H%M%S%f"))
        store.write(spark.createDataFrame([(until,)], "until timestamp_ntz"), "merged_until", key)

    if not store.is_complete("merged_until", key):
        merge(valid.where(F.col("loaded_at") <= ntz(cutoff)), cutoff)
    merged = store.read("merged_until", key).first()[0]
    last = valid.agg(F.max("loaded_at")).first()[0]
    if last is not None and last > merged:
        bounds = [merged + (last - merged) / batches * i for i in range(batches)] + [last]
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            merge(valid.where((F.col("loaded_at") > ntz(lo)) & (F.col("loaded_at") <= ntz(hi))), hi)
    return table.read().select("delivery_area_id", "hour_ts", "orders_cnt")


def restated_hours_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area-hours whose order count was corrected by a later load, first and final values."""
    return cleaning.restated_hours(Inputs(spark, data_dir).orders_raw)


def feed_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and load day: rows, repeats, invalid rows, late rows and areas."""
    inputs = Inputs(spark, data_dir)
    return cleaning.feed_quality(inputs.orders_raw, inputs.couriers_raw)


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area-hours present in only one of the clean order and courier histories."""
    inputs = Inputs(spark, data_dir)
    return cleaning.reconcile(inputs.clean_orders, inputs.clean_couriers)


def area_dimension_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of each delivery area with a cleaned name and open state."""
    return Inputs(spark, data_dir).areas


def area_versions_scd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned area dimension, rebuilt and merged into the stored table.

    The stored table is built from the versions known before the newest
    update, then the dimension rows are merged into it: the previous current
    rows close and new versions open. Merging the same rows again changes nothing.
    """
    inputs = Inputs(spark, data_dir)
    store, key = _store(spark), _key(data_dir)
    newest = inputs.areas_raw.agg(F.max("updated_at")).first()[0]
    if not store.is_complete("area_versions", key):
        store.write(area_ops.area_versions(inputs.areas_raw.where(F.col("updated_at") < ntz(newest))),
                    "area_versions", key)
    merged = area_ops.merge_area_versions(store.read("area_versions", key), inputs.areas_raw)
    return store.write_and_read(merged, "area_versions", key)


def export_history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both clean histories as CSV folders with a header, and return them joined."""
    inputs = Inputs(spark, data_dir)
    store = _store(spark)
    export_history(store, inputs.clean_orders, inputs.clean_couriers, _key(data_dir))
    return inputs.clean_orders.join(inputs.clean_couriers, ["delivery_area_id", "hour_ts"], "left").select(
        "delivery_area_id", "hour_ts", "orders_cnt", "partners_cnt", "delay_rate")
