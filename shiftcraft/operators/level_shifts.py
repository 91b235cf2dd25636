"""Lasting changes in the level of a daily series."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import weekday

cloudpickle.register_pickle_by_value(sys.modules[__name__])

AREA = "delivery_area_id"
SHORTEST = 14     # days in a period
PENALTY = 3.0     # per cut, in units of the noise variance times the log of the number of days
EVEN = 1e-9       # sums this close, relative to the whole series' sum, count as equal


def cuts(values: np.ndarray, shortest: int = SHORTEST, penalty: float = PENALTY) -> list[int]:
    """Where the periods of a series begin, the first at 0.

    Minimises the squared deviations from each period's mean plus a price per cut, over all ways to cut
    (dynamic programming). The price follows from the noise between successive values, so a level has to
    last and to differ by more than chance. Equal sums go to fewer cuts, then to earlier ones.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0]
    centred = values - values.mean()
    price = penalty * np.square(np.diff(values)).sum() / (2 * (n - 1)) * np.log(n)
    sums, squares = (np.concatenate(([0.0], np.cumsum(v))) for v in (centred, centred * centred))
    slack = EVEN * squares[-1]
    best, count, previous = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    best[0], count[0] = -price, -1
    for end in range(shortest, n + 1):
        begin = np.arange(end - shortest + 1)
        inside = squares[end] - squares[begin] - np.square(sums[end] - sums[begin]) / (end - begin)
        total = best[begin] + inside + price
        even = np.flatnonzero(total <= total.min() + slack)
        chosen = even[np.argmin(count[even])]
        best[end], count[end], previous[end] = total[chosen], count[chosen] + 1, chosen
    starts, end = [], n
    while end:
        end = int(previous[end])
        starts.append(end)
    return starts[::-1]


def _periods(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("day", ignore_index=True)
    starts = cuts(series["level"].to_numpy(float))
    period = np.searchsorted(starts, np.arange(len(series)), side="right")
    found = series.groupby(period).agg(first_day=("day", "min"), last_day=("day", "max"), days=("day", "size"), mean_orders=("orders", "mean"))
    return found.rename_axis("period").reset_index().assign(**{AREA: series[AREA].iloc[0]})


def demand_levels(daily: DataFrame, holidays: DataFrame) -> DataFrame:
    """Periods of steady demand per area: first and last day, days, mean orders and change from the period before.

    Days off are left out. Each day is judged against the area's mean for its weekday, on a log scale, so
    weekly patterns and the area's size do not matter. One area's series, a row per day, is cut in one task.
    """
    days = daily.join(holidays.select("day").distinct(), "day", "left_anti").select(AREA, "day", "orders")
    usual = F.avg("orders").over(Window.partitionBy(AREA, weekday("day")))
    found = days.withColumn("level", F.log(F.col("orders") / usual)).groupBy(AREA).applyInPandas(
        _periods, f"{AREA} long, period int, first_day date, last_day date, days long, mean_orders double")
    before = F.lag("mean_orders").over(Window.partitionBy(AREA).orderBy("period"))
    return found.withColumn("change", F.col("mean_orders") / before - 1)
