"""Delivery-area dimension: current version and versioned (type 2) history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

AREA_COLUMNS = ["delivery_area_id", "city_id", "area_name", "opened_at", "closed_at", "updated_at"]


def clean_name(name) -> Column:
    """Trim, collapse inner white space to one space, empty to null; case and characters kept."""
    name = F.col(name) if isinstance(name, str) else name
    collapsed = F.trim(F.regexp_replace(name, r"(?U)\s+", " "))
    return F.when(collapsed == "", F.lit(None).cast("string")).otherwise(collapsed)


def _ranked(areas: DataFrame, partition: list[str]) -> DataFrame:
    """Rank rows of one version: a present name first, then the smallest name by code points."""
    prepared = areas.select(*[c for c in AREA_COLUMNS if c != "area_name"], clean_name("area_name").alias("area_name"))
    order = Window.partitionBy(*partition).orderBy(
        F.col("updated_at").desc(), F.col("area_name").isNull().asc(), F.col("area_name").asc(),
        F.col("city_id").asc(), F.col("opened_at").asc(), F.col("closed_at").asc_nulls_first())
    return prepared.withColumn("_rank", F.row_number().over(order))


def current_areas(areas: DataFrame) -> DataFrame:
    """One row per area: its latest version, with a cleaned name and open state."""
    ranked = _ranked(areas.distinct(), ["delivery_area_id"])
    versions = areas.groupBy("delivery_area_id").agg(F.countDistinct("updated_at").alias("versions"))
    chosen = ranked.where(F.col("_rank") == 1)
    return chosen.join(versions, "delivery_area_id").select(
        "delivery_area_id", "city_id", "area_name", "opened_at", "closed_at",
        F.col("closed_at").isNull().alias("is_open"), "versions")


def area_versions(areas: DataFrame) -> DataFrame:
    """Every distinct version with the period it was current; periods abut without gaps."""
    one_per_version = _ranked(areas.distinct(), ["delivery_area_id", "updated_at"]).where(F.col("_rank") == 1)
    by_time = Window.partitionBy("delivery_area_id").orderBy("updated_at")
    next_from = F.lead("updated_at").over(by_time)
    return one_per_version.select(
        "delivery_area_id",
        F.col("updated_at").alias("valid_from"),
        next_from.alias("valid_to"),
        next_from.isNull().alias("is_current"),
        "city_id", "area_name", "opened_at", "closed_at",
    )


def versions_as_rows(scd: DataFrame) -> DataFrame:
    """Turn stored versions back into dimension rows, so they can be merged again."""
    return scd.select("delivery_area_id", "city_id", "area_name", "opened_at", "closed_at",
                      F.col("valid_from").alias("updated_at"))


def merge_area_versions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge new dimension rows into a stored versioned table.

    Only areas present in ``incoming`` are rebuilt, from their stored versions
    plus the new rows; the previous current row is closed by the new period.
    Other areas are kept as stored. Rerunning with the same input changes
    nothing, since a version already stored collapses with its copy.
    """
    touched = incoming.select("delivery_area_id").distinct()
    kept = stored.join(touched, "delivery_area_id", "left_anti")
    rebuilt_input = versions_as_rows(stored.join(touched, "delivery_area_id", "left_semi")).unionByName(
        incoming.select(*AREA_COLUMNS))
    return kept.unionByName(area_versions(rebuilt_input))
