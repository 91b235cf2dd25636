"""Forecasts of areas and cities adjusted so that they add up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AREA = "delivery_area_id"


def reconciled(areas: DataFrame, cities: DataFrame) -> DataFrame:
    """Rows per day for every area, city and the whole company, before and after adjustment.

    ``areas`` has (day, city_id, delivery_area_id, forecast) and ``cities`` (day, city_id, forecast); a null
    city is one of its own. The adjustments have the least sum of squares relative to each forecast. Then all
    areas of a city and day move by one factor, and the city moves by another towards them: with S the sum
    of the areas and C the city's own forecast, both end at ``2 * S * C / (S + C)``. Days lacking either
    forecast are left out.
    """
    areas, cities = areas.where(F.col("forecast").isNotNull()), cities.where(F.col("forecast").isNotNull())
    sums = areas.groupBy("day", "city_id").agg(F.sum("forecast").alias("_areas"))
    both = sums.alias("a").join(cities.alias("c"), F.expr("a.day = c.day and a.city_id <=> c.city_id")).select(
        "a.day", "a.city_id", "_areas", F.col("c.forecast").alias("_city"))
    both = both.withColumn("_adjusted", F.coalesce(F.try_divide(2 * F.col("_areas") * F.col("_city"), F.col("_areas") + F.col("_city")), F.lit(0.0)))
    factor = F.coalesce(F.try_divide(F.col("_adjusted"), F.col("_areas")), F.lit(0.0))
    per_area = areas.alias("a").join(both.alias("b"), F.expr("a.day = b.day and a.city_id <=> b.city_id")).select(
        "a.day", F.lit("area").alias("level"), "a.city_id", AREA, "forecast", (F.col("forecast") * factor).alias("adjusted"))
    none = F.lit(None).cast("long")
    per_city = both.select("day", F.lit("city").alias("level"), "city_id", none.alias(AREA), F.col("_city").alias("forecast"),
                           F.col("_adjusted").alias("adjusted"))
    overall = per_city.groupBy("day").agg(F.sum("forecast").alias("forecast"), F.sum("adjusted").alias("adjusted")).select(
        "day", F.lit("all").alias("level"), none.alias("city_id"), none.alias(AREA), "forecast", "adjusted")
    return per_area.unionByName(per_city).unionByName(overall)
