"""Results do not depend on row order, repeated input rows, partition counts or the session time zone."""

from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir
from shiftcraft.operators import cleaning, panel
from shiftcraft.plans import forecasting, staffing
from shiftcraft.plans.inputs import Inputs


def test_clean_histories_ignore_order_and_repeats(spark):
    inputs = Inputs(spark, data_dir("odd"))
    for raw, clean in [(inputs.orders_raw, cleaning.clean_orders), (inputs.couriers_raw, cleaning.clean_couriers)]:
        expected = clean(raw).toPandas()
        shuffled = raw.unionByName(raw.sample(fraction=0.3, seed=5)).orderBy(F.rand(9)).repartition(7)
        assert_same_rows(clean(shuffled), expected)


def test_results_do_not_depend_on_session_time_zone(spark):
    path = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kathmandu"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append((forecasting.daily_area_orders(spark, path).toPandas(),
                            forecasting.naive_hourly_forecast(spark, path).toPandas(),
                            panel.operating_windows(Inputs(spark, path).clean_orders).toPandas()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for other in results[1:]:
        for a, b in zip(results[0], other):
            assert_same_rows(spark.createDataFrame(a), b)
