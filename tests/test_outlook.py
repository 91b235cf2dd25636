"""Busy days, levels, reconciled figures, skipped areas and work weeks, against brute force on small rows."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from conftest import data_dir
from shiftcraft.operators import level_shifts, quantile_regression
from shiftcraft.operators.least_squares import min_norm_solve
from shiftcraft.operators.reconcile import reconciled
from shiftcraft.operators.redraw import redrawn_sums
from shiftcraft.operators.work_weeks import assign_couriers
from shiftcraft.plans import outlook, people, skill

AREA = "delivery_area_id"
DAY = dt.date(2027, 1, 4)


def test_cuts_match_every_way_to_cut():
    rng = np.random.default_rng(1)
    for _ in range(60):
        n = int(rng.integers(2, 15))
        values = rng.normal(size=n) + np.repeat(rng.normal(size=5) * 3, 3)[:n]
        price = 3.0 * np.square(np.diff(values)).sum() / (2 * (n - 1)) * np.log(n)
        sums = {}
        for k in range(n):
            for inner in itertools.combinations(range(1, n), k):
                edges = (0, *inner, n)
                if not k or min(np.diff(edges)) >= 3:
                    sums[edges[:-1]] = k * price + sum(np.square(values[a:b] - values[a:b].mean()).sum() for a, b in zip(edges, edges[1:]))
        assert tuple(level_shifts.cuts(values, shortest=3)) == min(sums, key=sums.get)
    assert level_shifts.cuts(np.full(200, 0.1)) == [0]


def test_levels_ignore_size_weekday_and_days_off(spark):
    days = [DAY + dt.timedelta(days=k) for k in range(90)]
    usual = [10, 12, 11, 13, 20, 30, 5]
    rows = [(a, d, float(a * usual[d.weekday()] * (2 if k >= 42 else 1))) for a in (1, 7) for k, d in enumerate(days)]
    rows += [(3, d, 5.0) for d in days[:20]]
    daily = spark.createDataFrame(rows, f"{AREA} long, day date, orders double")
    off = spark.createDataFrame([(days[50], "x"), (days[50], "y")], "day date, holiday_name string")
    got = {(r[AREA], r.period): r for r in level_shifts.demand_levels(daily, off).collect()}
    assert sorted(got) == [(1, 1), (1, 2), (3, 1), (7, 1), (7, 2)]
    assert got[1, 2].first_day == days[42] and got[1, 2].days == 47 and got[1, 1].change is None
    assert got[7, 2].mean_orders == pytest.approx(7 * got[1, 2].mean_orders) and got[7, 2].change == pytest.approx(got[1, 2].change)


def test_quantile_models_come_close_to_the_least_loss(spark):
    rng = np.random.default_rng(3)
    x = np.column_stack((rng.normal(size=900), rng.integers(0, 2, 900), np.full(900, 4.0)))
    label = 100 + 5 * x[:, 0] + rng.exponential(10 * (1 + x[:, 1]))
    rows = spark.createDataFrame([(k % 2, *map(float, r), float(y)) for k, (r, y) in enumerate(zip(x, label))] + [(0, None, 0.0, 4.0, 1.0)],
                                 "g int, a double, b double, c double, y double")
    models = quantile_regression.fit(rows, ["a", "b", "c"], "y", 0.9, "g")
    loss = lambda e: np.where(e > 0, 0.9 * e, -0.1 * e).mean()
    for g, model in models.items():
        part, y = np.column_stack((np.ones(450), x[g::2, :2])), label[g::2]
        mine = loss(y - model["intercept"] - x[g::2] @ [model["a"], model["b"], model["c"]])
        beta, _, _, _ = np.linalg.lstsq(part, y, rcond=None)
        for step in range(3000):  # reweighting with an ever sharper corner
            weight = 1 / (max(1e-6, 0.9 ** step) + np.abs(y - part @ beta))
            beta = np.linalg.solve((part * weight[:, None]).T @ part, part.T @ (weight * y) + 0.8 * part.sum(axis=0))
        assert model["rows"] == 450 and mine <= 1.01 * loss(y - part @ beta)


def test_collinear_columns_of_very_different_size():
    rng = np.random.default_rng(5)
    x = np.column_stack((rng.normal(size=(50, 2)), rng.normal(size=50) * 1e8))
    x = np.column_stack((x, x[:, 0] + x[:, 1]))
    y = x @ [1, 2, 1e-8, 0]
    assert np.allclose(min_norm_solve(x.T @ x, x.T @ y) * [1, 1, 1e8, 1], np.array([0, 1, 1, 1]), atol=1e-6)


def test_reconciled_rows_have_the_least_relative_change(spark):
    areas = [(DAY, 1, 11, 30.0), (DAY, 1, 12, 60.0), (DAY, 1, 13, 0.0), (DAY, None, 14, 8.0), (DAY, 2, 15, 5.0), (DAY, 3, 16, None)]
    cities = [(DAY, 1, 100.0), (DAY, None, 4.0), (DAY, 3, 9.0), (DAY, 2, 0.0)]
    got = reconciled(spark.createDataFrame(areas, f"day date, city_id long, {AREA} long, forecast double"),
                     spark.createDataFrame(cities, "day date, city_id long, forecast double")).collect()
    adjusted = {(r.level, r.city_id, r[AREA]): r.adjusted for r in got}
    assert len(adjusted) == len(got) == 9 and ("area", 3, 16) not in adjusted
    # Least squares over (a, b) with the city at a + b, each change relative to its forecast.
    system = np.array([[1 / 30 + 1 / 100, 1 / 100], [1 / 100, 1 / 60 + 1 / 100]])
    a, b = np.linalg.solve(system, [2.0, 2.0])
    assert [adjusted["area", 1, k] for k in (11, 12, 13)] == pytest.approx([a, b, 0])
    assert adjusted["city", 1, None] == pytest.approx(a + b) and adjusted["area", 2, 15] == adjusted["city", 2, None] == 0
    assert adjusted["all", None, None] == pytest.approx(a + b + adjusted["city", None, None])


def test_skipped_areas_follow_their_peers(spark):
    hour = dt.datetime(2027, 2, 1, 9)
    day = lambda k: DAY + dt.timedelta(days=k)
    daily = [(1, day(k), 10.0) for k in range(12)] + [(2, day(k), 30.0) for k in range(12)] + [(5, day(3), 40.0), (6, day(40), 1.0)]
    daily += [(4, day(k), float(100 if k < 2 else 8)) for k in range(9)]
    cities = spark.createDataFrame([(1, 1), (2, 2), (4, 1), (5, 9), (6, 1), (7, 1)], f"{AREA} long, city_id long")
    got = outlook.from_peers(spark.createDataFrame([(4,), (5,), (6,), (7,), (99,)], f"{AREA} long"),
                             spark.createDataFrame(daily, f"{AREA} long, day date, orders double"),
                             spark.createDataFrame([(1, hour, 5.0), (2, hour, 20.0)], f"{AREA} long, hour_ts timestamp_ntz, orders double"), cities)
    assert {r[AREA]: tuple(r)[2:] for r in got.collect()} == {4: (1, 0.8, 4.0), 5: (2, 1.0, 25.0), 6: (1, None, None)}


@pytest.mark.parametrize("most", [1, 3, 5])
def test_every_shift_has_a_courier_who_may_work_it(spark, most):
    rng = random.Random(most)
    shifts = [(a, dt.datetime(2027, 1, 4 + d, h), dt.datetime(2027, 1, 4 + d, h + 4)) for a in range(5) for d in range(7)
              for h in (8, 8, 12, 19) if rng.random() < 0.5 + a / 10]
    got = assign_couriers(spark.createDataFrame(shifts, f"{AREA} long, shift_start timestamp_ntz, shift_end timestamp_ntz"), most).toPandas()
    assert len(got) == len(shifts) and not got.assign(day=got.shift_start.dt.date).duplicated([AREA, "courier", "day"]).any()
    for _, area in got.groupby(AREA):
        loads = area.courier.value_counts()
        busiest = area.shift_start.dt.date.value_counts().max()
        assert sorted(loads.index) == list(range(1, max(busiest, -(-len(area) // most)) + 1))
        assert loads.max() - loads.min() <= 1 and loads.max() <= most


def test_hiring_need_keeps_areas_with_either_side(spark):
    frame = lambda rows, columns: spark.createDataFrame(rows, f"{AREA} long, {columns}")
    got = people.hiring_need(frame([(1, 20), (1, 12)], "paid_hours long"), frame([(1, 0), (1, 1), (2, 0)], "hour int"),
                             frame([(1, 40), (3, None), (3, 7), (4, None)], "partners_cnt int"), frame([(1, 9), (3, 8)], "city_id long"))
    assert {r[AREA]: tuple(r)[1:] for r in got.collect()} == {1: (9, 32, 40, -8), 2: (None, 0, 0, 0), 3: (8, None, 7, None), 4: (None, None, 0, None)}


def test_redrawn_sums_spread_like_a_bootstrap(spark, monkeypatch):
    monkeypatch.setattr("shiftcraft.operators.redraw.BLOCK", 20)
    rng = np.random.default_rng(6)
    values = rng.exponential(size=90)
    rows = spark.createDataFrame([(k, float(v), 1.0) for k, v in enumerate(values)], "unit long, v double, n double")
    got = redrawn_sums(rows, "unit", ["v", "n"], 4_000).toPandas()
    direct = values[rng.integers(0, 90, (4_000, 90))].sum(axis=1)
    assert len(got) == 4_000 and (got.n == 90).all()
    for q in (0.025, 0.5, 0.975):
        assert got.v.quantile(q) == pytest.approx(np.quantile(direct, q), abs=0.15 * direct.std() * 4)
    assert redrawn_sums(rows.limit(0), "unit", ["v"]).collect() == []


def test_error_intervals_judge_all_forecasters_on_the_same_draws(spark):
    rng = np.random.default_rng(7)
    rows = [(a, h, 100.0, 100.0 + 20 * rng.normal(), 100.0 + 5 * rng.normal()) for a in range(80) for h in range(1, 8) for _ in range(3)]
    rows.append((1, 1, 100.0, 5e6, None))
    pairs = spark.createDataFrame(rows, f"{AREA} long, horizon int, actual double, naive double, other double")
    got = {r.forecaster: r for r in skill.error_intervals(pairs, ["naive", "other"], 500).collect()}
    assert got["naive"].rows == got["other"].rows == 80 * 21
    assert (got["naive"].gain, got["naive"].gain_low, got["naive"].gain_high) == (0, 0, 0)
    assert 0 < got["other"].gain_low < got["other"].gain < got["other"].gain_high
    assert got["other"].mape == pytest.approx(np.mean([abs(r[4] - 100) / 100 for r in rows[:-1]]))
    assert got["other"].mape_low < got["other"].mape < got["other"].mape_high


def test_outlook_jobs_over_tables(spark):
    path = data_dir("sf0.001")
    busy = outlook.busy_day_staffing(spark, path).toPandas()
    assert len(busy) and (busy.orders >= 0).all() and (busy.workers[busy.orders == 0] == 0).all()
    levels = outlook.reconciled_forecast(spark, path).toPandas().groupby(["day", "level"]).adjusted.sum().unstack()
    assert np.allclose(levels["area"], levels["city"]) and np.allclose(levels["city"], levels["all"]) and len(levels) == 7
    assert outlook.demand_level_shifts(spark, path).count() > 0
    outlook.skipped_area_forecast(spark, path).collect()
    weeks = people.courier_work_weeks(spark, path).toPandas()
    hours = ((weeks.shift_end - weeks.shift_start).dt.total_seconds() / 3600).groupby(weeks[AREA]).sum()
    need = people.courier_hiring_need(spark, path).toPandas().set_index(AREA).planned_hours.dropna()
    assert (need[need > 0] == hours).all()
