"""Shift planning over all area-days: windows, candidates, the optimal cover, roster and coverage.

Area-days are independent. Each one becomes a single row holding its need as an
array of at most 24 hours (a bounded group), so the exact cover runs in
``mapInPandas`` over batches of area-days with no per-group overhead, and the
rest (candidates, roster, coverage) stays in built-in Spark operators.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import add_hours, day_of, day_start
from .panel import spread
from .shift_cover import cover

# The cover runs inside Python workers; ship this module's code with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

AREA = "delivery_area_id"
SHORTEST = 4
LONGEST = 8
HOURS_PER_DAY = 24


def need_windows(need: DataFrame, value: str = "need", shortest: int = SHORTEST) -> DataFrame:
    """Per area-day with positive need: the window and its need per hour (gaps count 0).

    The window runs from the first to the last hour with need. One shorter than
    ``shortest`` hours grows forward to ``shortest`` hours, or ends at midnight
    when growing forward would pass it.
    """
    positive = need.where(F.col(value) > 0).select(
        AREA, day_of("hour_ts").alias("day"), F.hour("hour_ts").alias("h"), F.col(value).cast("long").alias("n"))
    per_day = positive.groupBy(AREA, "day").agg(
        F.min("h").alias("first"), F.max("h").alias("last"), F.sum("n").alias("need_hours"),
        F.map_from_entries(F.collect_list(F.struct("h", "n"))).alias("by_hour"))
    span = F.col("last") - F.col("first") + 1
    start = F.when(span >= shortest, F.col("first")).otherwise(F.least(F.col("first"), F.lit(HOURS_PER_DAY - shortest)))
    hours = F.greatest(span, F.lit(shortest))
    windows = per_day.select(AREA, "day", "need_hours", "by_hour", start.alias("start"), hours.alias("window_hours"))
    need_array = F.transform(F.sequence(F.col("start"), F.col("start") + F.col("window_hours") - 1),
                             lambda h: F.coalesce(F.element_at(F.col("by_hour"), h), F.lit(0)))
    return windows.select(
        AREA, "day", add_hours(day_start("day"), "start").alias("window_start"),
        F.col("window_hours").cast("int").alias("window_hours"), F.col("need_hours").cast("long").alias("need_hours"),
        need_array.alias("need"))


def shift_candidates(windows: DataFrame, shortest: int = SHORTEST, longest: int = LONGEST) -> DataFrame:
    """Every shift of ``shortest..longest`` consecutive hours inside each window, costed at its length."""
    lengths = windows.select(AREA, "day", "window_start", "window_hours", F.explode(
        F.sequence(F.lit(shortest), F.least(F.lit(longest), F.col("window_hours")))).alias("hours"))
    starts = lengths.select("*", F.explode(F.sequence(F.lit(0), F.col("window_hours") - F.col("hours"))).alias("k"))
    shift_start = add_hours("window_start", "k")
    return starts.select(AREA, "day", shift_start.alias("shift_start"),
                         add_hours(shift_start, "hours").alias("shift_end"), F.col("hours").cast("int").alias("hours"))


def _solve(shortest: int, longest: int):
    def run(batches):
        for pdf in batches:
            out = []
            for area, day, window_start, need in zip(pdf[AREA], pdf["day"], pdf["window_start"], pdf["need"]):
                for start, length, count in cover(list(need), shortest, longest):
                    out.append((area, day, window_start, start, length, count))
            yield pd.DataFrame(out, columns=[AREA, "day", "window_start", "offset", "hours", "headcount"])
    return run


SOLUTION_SCHEMA = (f"{AREA} long, day date, window_start timestamp_ntz, offset int, hours int, headcount int")


def optimal_shifts(windows: DataFrame, shortest: int = SHORTEST, longest: int = LONGEST) -> DataFrame:
    """Chosen shifts with a positive headcount per area-day: fewest paid hours, then fewest shifts.

    Finding a cover takes about a millisecond, while an area-day takes few bytes.
    """
    dealt = spread(windows.select(AREA, "day", "window_start", "need"), by=(AREA, "day"))
    solved = dealt.mapInPandas(_solve(shortest, longest), SOLUTION_SCHEMA)
    shift_start = add_hours("window_start", "offset")
    return solved.select(AREA, "day", shift_start.alias("shift_start"), add_hours(shift_start, "hours").alias("shift_end"),
                         "hours", "headcount")


def paid_hours(windows: DataFrame, shifts: DataFrame) -> DataFrame:
    """Per area-day: window, need and the optimum's paid hours and shift count."""
    totals = shifts.groupBy(AREA, "day").agg(
        F.sum(F.col("headcount") * F.col("hours")).cast("long").alias("paid_hours"),
        F.sum("headcount").cast("long").alias("shifts"))
    return windows.join(totals, [AREA, "day"], "left").select(
        AREA, "day", "window_start", "window_hours", "need_hours",
        F.coalesce("paid_hours", F.lit(0)).alias("paid_hours"), F.coalesce("shifts", F.lit(0)).alias("shifts"))


def roster(shifts: DataFrame) -> DataFrame:
    """One row per worker shift; copies of a shift are numbered 1..headcount."""
    return shifts.select(AREA, "shift_start", "shift_end",
                         F.explode(F.sequence(F.lit(1), F.col("headcount"))).alias("slot"))


def coverage(windows: DataFrame, shifts: DataFrame) -> DataFrame:
    """Need against scheduled workers per area-hour over windows and chosen shifts."""
    need = windows.select(AREA, "window_start", F.posexplode("need").alias("k", "need")).select(
        AREA, add_hours("window_start", "k").alias("hour_ts"), F.col("need").cast("long").alias("need"))
    worked = shifts.select(AREA, "shift_start", "headcount",
                           F.explode(F.sequence(F.lit(0), F.col("hours") - 1)).alias("k")).select(
        AREA, add_hours("shift_start", "k").alias("hour_ts"), "headcount")
    scheduled = worked.groupBy(AREA, "hour_ts").agg(F.sum("headcount").cast("long").alias("scheduled"))
    joined = need.join(scheduled, [AREA, "hour_ts"], "full_outer")
    n, s = F.coalesce("need", F.lit(0)).cast("long"), F.coalesce("scheduled", F.lit(0)).cast("long")
    return joined.select(AREA, "hour_ts", n.alias("need"), s.alias("scheduled"), (s - n).alias("surplus"))
