"""The whole weekly plan: forecast, staff and roster next week, reusing saved stages.

Each stage result is written to the versioned store under a key made of the input folder, the
state of its files and holiday calendar, and the stage parameters. A stage is rerun only when no
complete table exists for its key, so a run stopped after the forecast resumes at staffing, and a
rerun with the same inputs returns the same rows. Changed input files or days off give a new plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import daypart
from ..functions.staffing import MAX_DELAY, MAX_WORKERS, MIN_WORKERS
from ..operators import cleaning
from ..operators import forecaster as fc
from ..operators import shifts as sh
from ..operators import staffing as st
from ..operators.panel import spread
from ..sources.store import TableStore, fingerprint
from .forecast_models import boosted_daily_of, hourly_of, linear_daily_of
from .forecasting import naive_hourly_forecast_of
from .inputs import Inputs

AREA = "delivery_area_id"
PLAN_COLUMNS = [AREA, "hour_ts", "orders", "workers", "feasible"]


class WeeklyPlan:
    """Stages of one planning run over a data folder, each saved and reused by key."""

    MODELS = ("naive", "linear", "boosted")

    def __init__(self, spark: SparkSession, data_dir: str | None = None, model: str = "naive",
                 inputs: Inputs | None = None):
        if model not in self.MODELS:
            raise ValueError(f"unknown forecaster {model!r}; use one of {self.MODELS}")
        self.spark = spark
        self.inputs = inputs or Inputs(spark, data_dir)
        self.data_dir = self.inputs.data_dir
        self.model = model
        self.store = TableStore(spark)

    def key(self, stage: str) -> str:
        params = {"data": self.data_dir, "state": self.inputs.state, "model": self.model, "stage": stage,
                  "workers": f"{MIN_WORKERS}..{MAX_WORKERS}", "max_delay": MAX_DELAY}
        if self.model == "boosted":
            params.update(fc.BOOSTED_PARAMS)
        return fingerprint(**params)

    def validate_feeds(self) -> DataFrame | None:
        """Quarantine invalid rows of both feeds for this run (raw feeds only)."""
        if self.inputs._from_frames:
            return None
        return self.store.reuse_or_build(
            "rejected_feed_rows", self.key("rejected"),
            lambda: cleaning.rejected_rows(self.inputs.orders_raw, self.inputs.couriers_raw))

    def hourly_forecast(self) -> DataFrame:
        def build():
            if self.model == "naive":
                return naive_hourly_forecast_of(self.inputs)
            if self.model == "linear":
                return hourly_of(self.inputs, linear_daily_of(self.inputs))
            return hourly_of(self.inputs, boosted_daily_of(self.inputs))
        return self.store.reuse_or_build("hourly_forecast", self.key("forecast"), build)

    def required_couriers(self) -> DataFrame:
        def build():
            # The search takes far longer than reading, so hours are dealt out anew: a saved forecast may be a few small files.
            forecast = spread(self.hourly_forecast(), by=(AREA, "hour_ts")).withColumn("daypart", daypart(F.hour("hour_ts")))
            model = None
            if self.model != "naive":
                history = st.feature_history(self.inputs.clean_orders, self.inputs.clean_couriers)
                model = st.fit_delay_model(st.augment_on_time(st.training_rows(history)))
            return st.required(forecast, "orders", model).select(AREA, "hour_ts", "workers", "feasible")
        return self.store.reuse_or_build("required_couriers", self.key("staffing"), build)

    def hourly_plan(self) -> DataFrame:
        def build():
            return (self.hourly_forecast().join(self.required_couriers(), [AREA, "hour_ts"], "inner")
                    .select(*PLAN_COLUMNS))
        self.validate_feeds()
        return self.store.reuse_or_build("hourly_plan", self.key("plan"), build)

    def shifts(self) -> DataFrame:
        def build():
            windows = sh.need_windows(self.hourly_plan().select(AREA, "hour_ts", F.col("workers").alias("need")))
            return sh.optimal_shifts(windows)
        return self.store.reuse_or_build("optimal_shifts", self.key("shifts"), build)

    def roster(self) -> DataFrame:
        return self.store.reuse_or_build("roster", self.key("roster"), lambda: sh.roster(self.shifts()))

    def roster_totals(self) -> DataFrame:
        windows = sh.need_windows(self.hourly_plan().select(AREA, "hour_ts", F.col("workers").alias("need")))
        return sh.paid_hours(windows, self.shifts())


def naive_hourly_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next week's hourly orders and required couriers with stand-in models, stages saved and reused."""
    return WeeklyPlan(spark, data_dir, "naive").hourly_plan()


def naive_weekly_roster_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid hours and shifts per area-day of next week for the stand-in plan; the roster is written too."""
    plan = WeeklyPlan(spark, data_dir, "naive")
    plan.roster()
    return plan.roster_totals()


def next_week_required_couriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staffing stage: fit the delay model and write required couriers for each forecast hour of next week."""
    plan = WeeklyPlan(spark, data_dir, "boosted")
    return plan.hourly_plan()


def plan_with_roster(plan: WeeklyPlan) -> DataFrame:
    """Run every stage of a plan and return its hourly plan with the couriers the roster schedules."""
    hourly = plan.hourly_plan()
    plan.roster()
    windows = sh.need_windows(hourly.select(AREA, "hour_ts", F.col("workers").alias("need")))
    scheduled = sh.coverage(windows, plan.shifts()).select(AREA, "hour_ts", "scheduled")
    return hourly.join(scheduled, [AREA, "hour_ts"], "left").select(
        *PLAN_COLUMNS, F.coalesce("scheduled", F.lit(0)).alias("scheduled"))


def weekly_workforce_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole product: forecast, staff and roster next week; returns the plan with scheduled couriers."""
    return plan_with_roster(WeeklyPlan(spark, data_dir, "boosted"))


def linear_weekly_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole plan with the seven linear daily models and the fitted delay model, plus scheduled couriers."""
    return plan_with_roster(WeeklyPlan(spark, data_dir, "linear"))


def plan_roster_coverage(spark: SparkSession, data_dir: str, model: str = "boosted") -> DataFrame:
    """Need against scheduled couriers per area-hour of next week's roster, padded and idle hours included."""
    plan = WeeklyPlan(spark, data_dir, model)
    hourly = plan.hourly_plan()
    windows = sh.need_windows(hourly.select(AREA, "hour_ts", F.col("workers").alias("need")))
    covered = sh.coverage(windows, plan.shifts())
    return covered.join(hourly.select(AREA, "hour_ts", "orders"), [AREA, "hour_ts"], "left").select(
        AREA, "hour_ts", F.coalesce("orders", F.lit(0.0)).alias("orders"), "need", "scheduled", "surplus")


def staffing_search_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of next week's forecast hours that even the most couriers cannot serve in time, per area and daypart."""
    hours = WeeklyPlan(spark, data_dir, "linear").hourly_plan().where(F.col("orders") > 0)
    counted = hours.groupBy(AREA, daypart(F.hour("hour_ts")).alias("daypart")).agg(
        F.count(F.lit(1)).alias("hours"), F.count_if(~F.col("feasible")).alias("infeasible_hours"))
    return counted.withColumn("infeasible_share", F.col("infeasible_hours") / F.col("hours"))
