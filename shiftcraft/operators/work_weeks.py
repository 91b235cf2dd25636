"""Giving the shifts of a week to couriers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import day_of

AREA = "delivery_area_id"


def assign_couriers(roster: DataFrame, max_shifts: int = 5) -> DataFrame:
    """Add ``courier`` (1, 2, ...) to every shift of a week's roster, with the fewest couriers per area.

    A courier works one shift a day at most and ``max_shifts`` in the week. So an area needs as many couriers
    as its busiest day has shifts, or as many as its shifts take at ``max_shifts`` each, if that is more.
    Dealing the shifts out in order of time then meets both rules: a day's shifts go to different couriers,
    and no courier gets two shifts more than another. An area's week is a few thousand shifts at most.
    """
    area, day = Window.partitionBy(AREA), Window.partitionBy(AREA, "_day")
    turn = F.row_number().over(area.orderBy("_day", "shift_start", "shift_end")) - 1
    counted = (roster.withColumn("_day", day_of("shift_start")).withColumn("_on_day", F.count("*").over(day))
               .withColumn("_turn", turn).withColumn("_shifts", F.count("*").over(area)).withColumn("_peak", F.max("_on_day").over(area)))
    couriers = F.greatest(F.col("_peak"), F.ceil(F.col("_shifts") / max_shifts))
    return (counted.withColumn("courier", (F.col("_turn") % couriers + 1).cast("int"))
            .drop("_day", "_on_day", "_turn", "_shifts", "_peak"))
