"""Jobs of the forecast stage with trained models: linear and boosted daily forecasters."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features as feat
from ..operators import forecaster as fc
from ..operators import metrics
from ..operators.hourly import share_profile, split_daily
from ..operators.panel import between_days
from ..session import materialize
from .inputs import Inputs

AREA = "delivery_area_id"


def _span(inputs: Inputs) -> int:
    return inputs.bounds.span_days + 2 * feat.HORIZONS


def training_examples(inputs: Inputs, lagged: DataFrame) -> DataFrame:
    """Examples of all horizons from a table of lags and leads."""
    return feat.training_examples(lagged, inputs.holidays, _span(inputs))


def scoring_rows(inputs: Inputs) -> DataFrame:
    """The rows that next week's forecast is made from, one per area and horizon."""
    scoring = feat.scoring_rows(inputs.daily, inputs.latest_day)
    return fc.scoring_features(scoring, inputs.holidays, _span(inputs))


def linear_daily_of(inputs: Inputs) -> DataFrame:
    models = fc.fit_linear(training_examples(inputs, feat.lag_lead(inputs.daily)))
    return fc.daily_output(fc.predict_linear(models, scoring_rows(inputs)))


def boosted_daily_of(inputs: Inputs, params: dict | None = None) -> DataFrame:
    models = fc.fit_boosted(training_examples(inputs, feat.lag_lead(inputs.daily)), params)
    return fc.daily_output(fc.predict_boosted(models, scoring_rows(inputs)))


def hourly_of(inputs: Inputs, daily: DataFrame) -> DataFrame:
    """Split daily forecasts into hours with last week's shares (unrounded daily value kept)."""
    scoring = feat.scoring_rows(inputs.daily, inputs.latest_day)
    profile = share_profile(inputs.clean_orders, scoring, inputs.latest_day, area_count=inputs.bounds.areas)
    return split_daily(profile, daily.select(AREA, "day", F.col("forecast").alias("daily_forecast")))


def linear_daily_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next seven days per area from seven least-squares models, one per horizon."""
    return linear_daily_of(Inputs(spark, data_dir))


def linear_hourly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next week's hourly orders: the linear daily forecasts split by last week's hourly shares."""
    inputs = Inputs(spark, data_dir)
    return hourly_of(inputs, linear_daily_of(inputs))


def holdout(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    """Training examples of the older side, and the recent origins with known actuals to judge forecasts on."""
    split = materialize(feat.holdout_split(inputs.daily, inputs.latest_day))
    train = split.where(F.col("side") == "train")
    valid = split.where(F.col("side") == "valid")
    return training_examples(inputs, train), fc.holdout_rows(valid, inputs.holidays, _span(inputs))


def _mape(predicted: DataFrame) -> DataFrame:
    pairs = predicted.select("horizon", "actual", F.col("forecast").alias("predicted"))
    return metrics.horizon_mape(pairs.where(F.col("predicted").isNotNull()))


def linear_forecast_holdout_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout error of the seven linear models trained on the training side only."""
    examples, valid = holdout(Inputs(spark, data_dir))
    return _mape(fc.predict_linear(fc.fit_linear(examples), valid))


def holdout_forecasts(inputs: Inputs, fit: Callable, predict: Callable) -> tuple[DataFrame, DataFrame]:
    """The recent origins, and their daily forecasts for seven days by models trained on the older side."""
    split = materialize(feat.holdout_split(inputs.daily, inputs.latest_day))
    valid = split.where(F.col("side") == "valid")
    models = fit(training_examples(inputs, split.where(F.col("side") == "train")))
    rows = fc.scoring_features(valid.withColumn("weekday", F.weekday("origin")).withColumn(
        "scaled_lags", F.array(*[F.try_divide(F.col(c), F.col("week_median")) for c in feat.LAGS])),
        inputs.holidays, _span(inputs))
    return valid, predict(models, rows).select(AREA, "origin", F.col("target_day").alias("day"), F.col("forecast").alias("daily_forecast"))


def _hourly_backtest(inputs: Inputs, fit: Callable, predict: Callable) -> DataFrame:
    """Hourly error over holdout origins except the latest.

    Each origin's seven daily forecasts are split into hours by the shares of its own last seven days, and the
    hours are judged against actual hourly orders, as the naive backtest does. Shares and actuals both need the
    clean hours of the last three weeks, which are written once.
    """
    valid, daily = holdout_forecasts(inputs, fit, predict)
    recent = materialize(inputs.clean_orders.where(between_days(inputs.latest_day - dt.timedelta(days=21), inputs.latest_day)))
    return metrics.hourly_backtest(recent, valid, inputs.latest_day, inputs.bounds.areas, daily)


def linear_hourly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly error of the seven linear models over the holdout origins except the latest."""
    return _hourly_backtest(Inputs(spark, data_dir), fc.fit_linear, fc.predict_linear)


def boosted_hourly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly error of the boosted forecaster, the plan's default, over the holdout origins except the latest."""
    return _hourly_backtest(Inputs(spark, data_dir), fc.fit_boosted, fc.predict_boosted)


def boosted_daily_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next seven days per area from seven boosted tree models with a relative-error objective."""
    return boosted_daily_of(Inputs(spark, data_dir))


def boosted_forecast_holdout_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout error of the boosted forecaster next to the naive and linear ones, per horizon and overall."""
    examples, valid = holdout(Inputs(spark, data_dir))
    valid = materialize(valid)
    boosted = _mape(fc.predict_boosted(fc.fit_boosted(examples), valid)).withColumn("model", F.lit("boosted"))
    linear = _mape(fc.predict_linear(fc.fit_linear(examples), valid)).withColumn("model", F.lit("linear"))
    naive = _mape(valid.withColumn("forecast", F.col("week_median"))).withColumn("model", F.lit("naive"))
    return boosted.unionByName(linear).unionByName(naive).select("model", "horizon", "rows", "mape")


def next_week_hourly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast stage: train the boosted forecaster and write next week's hourly orders per area."""
    from .weekly import WeeklyPlan
    return WeeklyPlan(spark, data_dir, "boosted").hourly_forecast()
