"""Fitted models against NumPy least squares on the same rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir, duck
from shiftcraft.operators import features as feat
from shiftcraft.operators import forecaster as fc
from shiftcraft.operators import least_squares, quantile_regression
from shiftcraft.plans import forecast_models, forecasting, staffing
from shiftcraft.plans.inputs import Inputs
from shiftcraft.session import stored

DAYPARTS = ["Late Night", "Early Morning", "Morning", "Noon", "Eve", "Night"]


def _lstsq(x, y):
    mx, my = x.mean(0), y.mean()
    coef = np.linalg.lstsq(x - mx, y - my, rcond=None)[0]
    return coef, my - mx @ coef


def test_delay_model_matches_numpy(spark):
    path = data_dir("sf0.001")
    got = {r.term: r.coefficient for r in staffing.delay_model_fit(spark, path).collect()}
    aug = duck(staffing.ON_TIME_AUGMENTED_HISTORY_SQL, path)
    x = np.column_stack([aug.orders_cnt, aug.partners_cnt, aug.perc, aug.inv_perc]
                        + [(aug.daypart == d).astype(float) for d in DAYPARTS]).astype(float)
    coef, intercept = _lstsq(x, aug.delay_rate.to_numpy(float))
    terms = ["orders_cnt", "partners_cnt", "perc", "inv_perc", "daypart_late_night", "daypart_early_morning",
             "daypart_morning", "daypart_noon", "daypart_eve", "daypart_night"]
    assert [got[t] for t in terms] == pytest.approx(list(coef), abs=1e-9)
    assert got["intercept"] == pytest.approx(intercept, abs=1e-9)


def test_min_norm_solution_on_duplicated_columns():
    rng = np.random.default_rng(3)
    a = rng.normal(size=(50, 2))
    x = np.column_stack([a, a[:, 0] + a[:, 1]])
    y = a @ [1.5, -2.0] + 0.1
    xc, yc = x - x.mean(0), y - y.mean()
    expected = np.linalg.lstsq(xc, yc, rcond=None)[0]
    assert least_squares.min_norm_solve(xc.T @ xc, xc.T @ yc) == pytest.approx(expected, abs=1e-9)


def test_linear_daily_forecast_matches_numpy(spark):
    path = data_dir("sf0.01")
    ex = duck(forecasting.FORECAST_TRAINING_EXAMPLES_SQL, path)
    got = {(r.delivery_area_id, r.horizon): r.forecast
           for r in forecast_models.linear_daily_forecast(spark, path).collect()}
    inputs = Inputs(spark, path)
    scoring = fc.scoring_features(feat.scoring_rows(inputs.daily, inputs.latest_day), inputs.holidays,
                                  inputs.bounds.span_days + 14).toPandas()

    def design(df):
        lags = np.vstack(df.scaled_lags.to_numpy())
        wd = df.weekday.to_numpy()
        return np.column_stack([wd] + [(wd == i).astype(float) for i in range(7)] + [lags, df.week_median,
                               df.is_holiday, df.last_holiday, df.next_holiday, df.last_holiday_weekday,
                               df.next_holiday_weekday]).astype(float)

    checked = 0
    for h in range(1, 8):
        part = ex[ex.horizon == h].dropna()
        coef, intercept = _lstsq(design(part), part.label.to_numpy(float))
        rows = scoring[scoring.horizon == h].dropna(subset=["last_holiday", "next_holiday"])
        pred = np.maximum(0.0, (design(rows) @ coef + intercept) * rows.week_median.to_numpy(float))
        for area, value in zip(rows.delivery_area_id, pred):
            assert got[(area, h)] == pytest.approx(value, rel=1e-6, abs=1e-6)
            checked += 1
    assert checked > 0


def test_boosted_forecaster_is_repeatable_and_bounded(spark):
    path = data_dir("sf0.001")
    inputs = Inputs(spark, path)
    examples = feat.training_examples(feat.lag_lead(inputs.daily), inputs.holidays, inputs.bounds.span_days)
    params = {"maxIter": 5, "maxDepth": 3}
    a = fc.fit_boosted(examples, params)
    b = fc.fit_boosted(examples, params)
    rows = fc.scoring_features(feat.scoring_rows(inputs.daily, inputs.latest_day), inputs.holidays,
                               inputs.bounds.span_days + 14)
    pa = fc.predict_boosted(a, rows).select("delivery_area_id", "horizon", "forecast").orderBy("delivery_area_id", "horizon")
    pb = fc.predict_boosted(b, rows).select("delivery_area_id", "horizon", "forecast").orderBy("delivery_area_id", "horizon")
    assert pa.collect() == pb.collect()
    assert pa.where(F.col("forecast") < 0).count() == 0
    assert pa.count() == rows.count()


def test_boosted_fits_get_tasks_by_their_rows(spark, monkeypatch):
    from pyspark.ml.regression import GBTRegressor
    inputs, tasks, fit = Inputs(spark, data_dir("sf0.001")), [], GBTRegressor.fit
    monkeypatch.setattr(GBTRegressor, "fit", lambda self, part: tasks.append(part.rdd.getNumPartitions()) or fit(self, part))
    fc.fit_boosted(feat.training_examples(feat.lag_lead(inputs.daily), inputs.holidays, inputs.bounds.span_days), {"maxIter": 1})
    assert tasks == [1] * 7   # a few thousand rows each, whatever the number of shuffle partitions


def test_steps_of_a_quantile_fit_get_tasks_by_size(spark):
    rows = spark.range(2_000).selectExpr("id % 2 AS g", "id % 7 AS a", "id % 7 + id % 3 AS y").repartition(64)
    spark.sparkContext.setJobGroup("quantile", "a fit of many steps")
    try:
        quantile_regression.fit(rows, ["a"], "y", 0.9, "g")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("quantile") for s in tracker.getJobInfo(job).stageIds}
    tasks = [found.numTasks for s in stages if (found := tracker.getStageInfo(s))]
    assert len(tasks) > 4 and sum(n >= 64 for n in tasks) <= 1   # only the pass that stores the rows


def test_stored_rows_are_read_by_value(spark):
    rows = stored(spark.range(100).selectExpr("CAST(id % 3 AS INT) AS h", "id"), by="h")
    one = rows.where("h = 1")
    assert rows.columns == ["h", "id"] and {(r.h, r.id) for r in rows.collect()} == {(i % 3, i) for i in range(100)}
    assert one.count() == 33
    assert "PartitionFilters: [isnotnull(h" in one._jdf.queryExecution().executedPlan().toString()   # other values' files stay closed


def test_boosted_fit_takes_linear_models_that_are_there(spark, monkeypatch):
    inputs = Inputs(spark, data_dir("sf0.001"))
    examples = feat.training_examples(feat.lag_lead(inputs.daily), inputs.holidays, inputs.bounds.span_days)
    linear = fc.fit_linear(examples)
    monkeypatch.setattr(least_squares, "fit", lambda *_, **__: pytest.fail("fitted again"))
    assert {h: model[0] for h, model in fc.fit_boosted(examples, {"maxIter": 1}, linear=linear).items()} == linear
