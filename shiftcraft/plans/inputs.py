"""Lazy access to the input tables of one data folder and the views built on them."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import ntz
from ..operators import cleaning, panel
from ..operators.areas import current_areas
from ..sources import tables
from ..sources.calendar import default_holidays
from ..sources.manifest import days_state, files_state


class Inputs:
    """The tables of a data folder, read with explicit schemas, and their clean views.

    Everything is a lazy DataFrame except ``bounds``, two scalars read from the
    valid rows in one scan (resolution never changes which area-hours exist).
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.files = [tables.table_path(data_dir, name) for name in ("area_hour_orders", "area_hour_couriers")]
        self.run_at: dt.datetime | None = None
        self._from_frames = False

    def known_at(self, run_at: dt.datetime) -> "Inputs":
        """The same feeds as a plan made at ``run_at`` saw them: rows loaded by then, of hours before that day.

        Both filters reach the scan. Rows loaded later never change what is returned.
        """
        past = Inputs(self.spark, self.data_dir)
        past.run_at = run_at
        midnight = dt.datetime.combine(run_at.date(), dt.time())
        seen = (F.col("loaded_at") <= ntz(run_at)) & (F.col("hour_ts") < ntz(midnight))
        past.__dict__.update(orders_raw=self.orders_raw.where(seen), couriers_raw=self.couriers_raw.where(seen), holidays=self.holidays)
        return past

    def with_daily(self, daily: DataFrame) -> "Inputs":
        """The same history and calendar with another daily series, such as that of whole cities."""
        other = Inputs(self.spark, self.data_dir)
        other.__dict__.update(bounds=self.bounds, holidays=self.holidays, daily=daily)
        return other

    @classmethod
    def from_frames(cls, spark: SparkSession, source: str, clean_orders: DataFrame,
                    clean_couriers: DataFrame | None = None, holidays: DataFrame | None = None,
                    files: list[str] | None = None) -> "Inputs":
        """Inputs over histories that are already clean (one row per area and hour).

        ``source`` names where they came from and ``files`` are the files or folders that they
        are read from. Saved stages are reused while neither changes; without ``files`` they never are.
        Without a holiday table, the default calendar of the history's years is used.
        """
        inputs = cls(spark, source)
        inputs.files = files or []
        inputs._from_frames = True
        inputs.__dict__["clean_orders"] = clean_orders
        if clean_couriers is not None:
            inputs.__dict__["clean_couriers"] = clean_couriers
        if holidays is None:
            bounds = inputs.bounds
            holidays = default_holidays(spark, bounds.first_day.year - 1, bounds.latest_day.year + 1)
        inputs.__dict__["holidays"] = holidays
        return inputs

    @cached_property
    def orders_raw(self) -> DataFrame:
        return tables.orders_feed(self.spark, self.data_dir)

    @cached_property
    def couriers_raw(self) -> DataFrame:
        return tables.couriers_feed(self.spark, self.data_dir)

    @cached_property
    def areas_raw(self) -> DataFrame:
        return tables.delivery_areas(self.spark, self.data_dir)

    @cached_property
    def cities(self) -> DataFrame:
        return tables.cities(self.spark, self.data_dir)

    @cached_property
    def holidays(self) -> DataFrame:
        return tables.holiday_calendar(self.spark, self.data_dir)

    @cached_property
    def clean_orders(self) -> DataFrame:
        return cleaning.clean_orders(self.orders_raw)

    @cached_property
    def clean_couriers(self) -> DataFrame:
        return cleaning.clean_couriers(self.couriers_raw)

    @cached_property
    def areas(self) -> DataFrame:
        return current_areas(self.areas_raw)

    @cached_property
    def bounds(self) -> panel.Bounds:
        rows = self.clean_orders if self._from_frames else cleaning.valid_orders(self.orders_raw)
        found = panel.history_bounds(rows.select("delivery_area_id", "hour_ts"))
        if found is None:
            raise ValueError(f"no valid order rows in {self.data_dir}")
        return found

    @property
    def latest_day(self) -> dt.date:
        """Today for every planning step: the latest day of the clean order history."""
        return self.bounds.latest_day

    @cached_property
    def state(self) -> str:
        """Changes when a file of either history or a day of the holiday calendar does."""
        files = files_state(self.spark, *self.files) if self.files else uuid.uuid4().hex
        return f"{files}-{days_state(self.holidays)}-{self.run_at or 'now'}"

    @cached_property
    def daily(self) -> DataFrame:
        return panel.daily_orders(self.clean_orders)
