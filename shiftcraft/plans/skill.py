"""Whether one forecaster is better than another, or only luckier."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import forecaster as fc
from ..operators.features import HORIZONS
from ..operators.redraw import redrawn_sums
from ..session import materialize
from .forecast_models import holdout
from .inputs import Inputs

AREA = "delivery_area_id"
NAIVE = "naive"


def error_intervals(pairs: DataFrame, forecasters: list[str], draws: int = 2_000) -> DataFrame:
    """Holdout MAPE of each forecaster and its gain over the naive one, with 95 percent intervals.

    ``pairs`` has a row per area, origin and ``horizon`` with the ``actual`` and a column per forecaster. Rows that
    one of them did not predict are left out. MAPE is the mean over horizons, as the figures without
    intervals are. Errors of one area go together, so whole areas are redrawn. All forecasters are judged on
    the same draws.
    """
    complete = pairs.where(reduce(lambda a, b: a & b, [F.col(m).isNotNull() for m in ["actual", *forecasters]]))
    at = lambda h, value: F.sum(F.when(F.col("horizon") == h, value).otherwise(0.0))
    wrong = lambda m: F.abs(F.col("actual") - F.col(m)) / F.col("actual")
    columns = {f"{m}_{h}": at(h, wrong(m)) for m in forecasters for h in range(1, HORIZONS + 1)}
    columns |= {f"rows_{h}": at(h, F.lit(1.0)) for h in range(1, HORIZONS + 1)}
    per_area = materialize(complete.groupBy(AREA).agg(*[value.alias(name) for name, value in columns.items()]))

    def mape(m: str):
        errors = F.array_compact(F.array(*[F.try_divide(f"{m}_{h}", f"rows_{h}") for h in range(1, HORIZONS + 1)]))
        return F.try_divide(F.aggregate(errors, F.lit(0.0), lambda a, b: a + b), F.size(errors))

    def judged(sums: DataFrame) -> DataFrame:
        figures = sums.select("*", *[mape(m).alias(m) for m in forecasters])
        each = F.explode(F.array(*[F.struct(F.lit(m).alias("forecaster"), F.col(m).alias("mape"), (F.col(NAIVE) - F.col(m)).alias("gain"))
                                   for m in forecasters])).alias("_each")
        return figures.select(F.expr("+".join(f"rows_{h}" for h in range(1, HORIZONS + 1))).cast("long").alias("rows"), each).select("rows", "_each.*")

    ends = [F.percentile(value, F.lit(q)).alias(f"{value}_{end}") for value in ("mape", "gain") for end, q in (("low", 0.025), ("high", 0.975))]
    spread = judged(redrawn_sums(per_area, AREA, list(columns), draws)).groupBy("forecaster").agg(*ends)
    return judged(per_area.agg(*[F.sum(c).alias(c) for c in columns])).join(spread, "forecaster").select(
        "forecaster", "rows", "mape", "mape_low", "mape_high", "gain", "gain_low", "gain_high")


def forecast_error_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout errors of the naive, linear and boosted forecasters with intervals, to tell skill from chance."""
    examples, valid = holdout(Inputs(spark, data_dir))
    examples = materialize(examples)
    rows = valid.withColumn(NAIVE, F.col("week_median"))
    linear = fc.fit_linear(examples)
    rows = fc.predict_linear(linear, rows).withColumnRenamed("forecast", "linear")
    rows = fc.predict_boosted(fc.fit_boosted(examples, linear=linear), rows).withColumnRenamed("forecast", "boosted")
    return error_intervals(rows, [NAIVE, "linear", "boosted"])
