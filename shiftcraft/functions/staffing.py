"""Column expressions for load ratios, predicted delay and the courier search."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from .calendar import DAYPART_COLUMNS, DAYPART_LABELS, col

# Delay target and candidate courier counts of the staffing search.
MAX_DELAY = 0.05
MIN_WORKERS = 1
MAX_WORKERS = 50

DELAY_TERMS = ["orders_cnt", "partners_cnt", "perc", "inv_perc"] + DAYPART_COLUMNS


def safe_ratio(num, den) -> Column:
    """``num / den`` as a double, null when an operand is null or ``den`` is 0."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def stand_in_delay(orders, workers) -> Column:
    """Fixed stand-in delay model: ``max(0, (orders / workers - 2) / 20)``."""
    return F.greatest((safe_ratio(orders, workers) - F.lit(2.0)) / F.lit(20.0), F.lit(0.0))


def linear_delay(coefficients: Mapping[str, float], daypart_col) -> Callable[[Column, Column], Column]:
    """Predicted delay of a fitted linear model, as a function of (orders, workers).

    Features follow the training history: orders, workers, orders per worker,
    workers per order and the daypart indicators. Negative predictions become 0.
    """
    dp = col(daypart_col)
    daypart_term = F.lit(0.0)
    for label, name in zip(DAYPART_LABELS, DAYPART_COLUMNS):
        daypart_term = daypart_term + F.when(dp == label, F.lit(float(coefficients.get(name, 0.0)))).otherwise(0.0)

    def predict(orders: Column, workers: Column) -> Column:
        value = (F.lit(float(coefficients.get("intercept", 0.0)))
                 + F.lit(float(coefficients.get("orders_cnt", 0.0))) * orders.cast("double")
                 + F.lit(float(coefficients.get("partners_cnt", 0.0))) * workers.cast("double")
                 + F.lit(float(coefficients.get("perc", 0.0))) * safe_ratio(orders, workers)
                 + F.lit(float(coefficients.get("inv_perc", 0.0))) * safe_ratio(workers, orders)
                 + daypart_term)
        return F.greatest(value, F.lit(0.0))

    return predict


def stand_in_model(orders: Column, workers: Column) -> Column:
    return stand_in_delay(orders, workers)


def fewest_workers(orders, delay_model: Callable[[Column, Column], Column] = stand_in_model,
                   lo: int = MIN_WORKERS, hi: int = MAX_WORKERS, max_delay: float = MAX_DELAY) -> Column:
    """Smallest candidate count in ``lo..hi`` whose predicted delay is strictly below ``max_delay``.

    Every candidate is scored, because the predicted delay need not fall as
    workers grow. The search is a higher-order function over a per-row array, so
    it runs inside the scan stage with no explode and no shuffle. Null when no
    candidate qualifies.
    """
    orders = col(orders)
    candidates = F.sequence(F.lit(lo), F.lit(hi))
    ok = F.filter(candidates, lambda w: delay_model(orders, w) < F.lit(max_delay))
    return F.array_min(ok)


def required_workers(orders, delay_model: Callable[[Column, Column], Column] = stand_in_model,
                     lo: int = MIN_WORKERS, hi: int = MAX_WORKERS,
                     max_delay: float = MAX_DELAY) -> tuple[Column, Column]:
    """(workers, feasible): 0 and true for no orders, the cap and false when nothing qualifies."""
    orders = col(orders)
    best = fewest_workers(orders, delay_model, lo, hi, max_delay)
    workers = (F.when(orders <= 0, F.lit(0))
               .when(best.isNull(), F.lit(hi))
               .otherwise(best)).cast("int")
    feasible = F.when(orders <= 0, F.lit(True)).otherwise(best.isNotNull())
    return workers, feasible
