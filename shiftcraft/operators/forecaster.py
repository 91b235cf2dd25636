"""Daily forecasters: seven direct models, one per horizon, on scaled lags, weekday and holidays.

Labels are the future daily total divided by the origin's week median, so one
pooled model serves areas of any size; predictions are multiplied back by the
median and clamped at 0. No prediction is fed back as a lag. The boosted
forecaster adds trees to the linear one, which is itself a strong forecast.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import weekday, weekday_indicators
from ..session import stored
from . import least_squares
from .features import HORIZONS, LAGS, WEEKDAY_FLAGS, scoring_horizons, with_holiday_features

AREA = "delivery_area_id"
SCALED = [f"slag_{k}" for k in range(1, 8)]
FEATURES = (["weekday"] + WEEKDAY_FLAGS + SCALED + ["week_median", "is_holiday", "last_holiday", "next_holiday",
                                                    "last_holiday_weekday", "next_holiday_weekday"])

# Boosted-tree settings. The trees correct the linear models, so few shallow ones are enough; a
# minimum leaf size keeps them from overfitting short histories.
BOOSTED_PARAMS = {"maxIter": 20, "maxDepth": 2, "stepSize": 0.1, "lossType": "squared", "seed": 7,
                  "minInstancesPerNode": 50, "maxBins": 64}
SMALLEST_LABEL = 0.2   # relative to the week median; days below it weigh no more
ROWS_PER_TASK = 1_000_000   # of a horizon's examples; a tree level is one short job, so small tasks would cost more than their work


def feature_frame(rows: DataFrame) -> DataFrame:
    """Expand ``scaled_lags`` and the origin weekday into the model's feature columns."""
    return rows.select("*", *weekday_indicators("origin"),
                       *[F.col("scaled_lags")[k].alias(SCALED[k]) for k in range(7)])


def fit_linear(examples: DataFrame) -> dict:
    """Seven least-squares models keyed by horizon, on the training examples."""
    return least_squares.fit(feature_frame(examples), FEATURES, "label", group="horizon")


def scoring_features(scoring: DataFrame, holidays: DataFrame, span_days: int) -> DataFrame:
    """Scoring rows for every horizon with the holiday features of their target day."""
    rows = scoring_horizons(scoring)
    return feature_frame(with_holiday_features(rows, holidays, span_days))


def predict_linear(models: dict, rows: DataFrame) -> DataFrame:
    """Add ``forecast``: max(0, model output x week median); null when a feature is null or the horizon has no model.

    Whether there is a prediction follows from the features, so the long sum of terms stands in the plan once.
    """
    if not models:
        return rows.withColumn("forecast", F.lit(None).cast("double"))
    orders = least_squares.grouped_prediction(models, "horizon", FEATURES) * F.col("week_median")
    predicted = _all_present() & F.col("horizon").isin(*models)
    return rows.withColumn("forecast", F.when(predicted, F.greatest(orders, F.lit(0.0))))


def daily_output(predicted: DataFrame) -> DataFrame:
    return predicted.select(AREA, "origin", "horizon", F.col("target_day").alias("day"), "forecast")


def holdout_rows(valid: DataFrame, holidays: DataFrame, span_days: int) -> DataFrame:
    """Valid-side origins for each horizon with a known actual, with their features."""
    pairs = F.explode(F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(f"future_{h}").alias("actual"))
                                for h in range(1, HORIZONS + 1)])).alias("p")
    rows = valid.select(AREA, "origin", "week_median", *LAGS, pairs).select("*", "p.horizon", "p.actual").drop("p")
    rows = rows.where(F.col("actual").isNotNull()).withColumn("target_day", F.date_add("origin", F.col("horizon")))
    rows = rows.withColumn("weekday", weekday("origin")).withColumn(
        "scaled_lags", F.array(*[F.try_divide(F.col(c), F.col("week_median")) for c in LAGS]))
    return feature_frame(with_holiday_features(rows, holidays, span_days))


# ---------------------------------------------------------------- boosted trees

def _all_present() -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in FEATURES])


def _assembled(df: DataFrame) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(df.where(_all_present()))


def fit_boosted(examples: DataFrame, params: dict | None = None, linear: dict | None = None) -> dict:
    """Seven models keyed by horizon: a linear one and boosted trees on what it leaves unexplained.

    MLlib has no percentage-error loss, so a day's error weighs the less the busier the day is. Each horizon's
    trees are an MLlib fit of over a hundred short jobs on that horizon's examples. It gets as many tasks as these
    take, and as many fits run at once as the cluster has room for. The examples are stored once for all fits,
    by horizon, as each fit reads its own several times. ``linear`` are models that ``fit_linear`` gave for the same
    examples, if they are there already.
    """
    from pyspark.ml.regression import GBTRegressor
    settings = dict(BOOSTED_PARAMS, **(params or {}))
    design = stored(feature_frame(examples).select("horizon", *FEATURES, "label").where(F.col("label").isNotNull() & _all_present()), by="horizon")
    if linear is None:
        linear = least_squares.fit(design, FEATURES, "label", group="horizon", reread=True)
    tasks = {h: -(-model["rows"] // ROWS_PER_TASK) for h, model in linear.items()}

    def fit_one(h: int):
        if h not in linear:
            return h, None
        left = F.col("label") - least_squares.prediction(linear[h], FEATURES)
        part = _assembled(design.where(F.col("horizon") == h)).select(
            "features", left.alias("left"), (1 / F.greatest("label", F.lit(SMALLEST_LABEL))).alias("weight")).coalesce(tasks[h]).persist()
        try:  # the fit makes four passes before it has its own copy
            return h, (linear[h], GBTRegressor(featuresCol="features", labelCol="left", weightCol="weight", **settings).fit(part))
        finally:
            part.unpersist()

    cores = examples.sparkSession.sparkContext.defaultParallelism
    at_once = min(HORIZONS, 1 + cores // max(tasks.values(), default=1))
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        return dict(pool.map(fit_one, range(1, HORIZONS + 1)))


def predict_boosted(models: dict, rows: DataFrame) -> DataFrame:
    """Add ``forecast`` from each horizon's models; null where a feature is null or nothing was there to train on."""
    assembled = _assembled(rows)
    parts = []
    for h, model in sorted(models.items()):
        part = assembled.where(F.col("horizon") == h)
        if model is None:
            parts.append(part.withColumn("forecast", F.lit(None).cast("double")).drop("features"))
            continue
        linear, trees = model
        orders = (F.col("prediction") + least_squares.prediction(linear, FEATURES)) * F.col("week_median")
        parts.append(trees.transform(part).withColumn("forecast", F.greatest(orders, F.lit(0.0))).drop("prediction", "features"))
    incomplete = rows.where(~_all_present()).withColumn("forecast", F.lit(None).cast("double"))
    return reduce(DataFrame.unionByName, [*parts, incomplete])
