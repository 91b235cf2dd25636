"""The shift cover against exhaustive search, and the Spark jobs' schedules checked for validity."""

import itertools
import random
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from shiftcraft.operators import shifts as sh
from shiftcraft.operators.shift_cover import cover, paid_hours_and_shifts

LENGTHS = range(4, 9)


def exhaustive(need):
    """Least (paid hours, shifts) by trying every headcount of every shift start, hour by hour."""
    hours, top = len(need), max(need)
    if top == 0:
        return (0, 0)

    @lru_cache(maxsize=None)
    def best(t, ahead):
        # ``ahead[k]``: workers already committed to hour t + k (capped at the largest need).
        if t == hours:
            return (0, 0)
        result = None
        fitting = [L for L in LENGTHS if t + L <= hours]
        for counts in itertools.product(range(top + 1), repeat=len(fitting)):
            if sum(counts) > top:
                continue
            cover_now = list(ahead) + [0] * (8 - len(ahead))
            for L, n in zip(fitting, counts):
                for k in range(L):
                    cover_now[k] = min(top, cover_now[k] + n)
            if cover_now[0] < need[t]:
                continue
            rest = best(t + 1, tuple(cover_now[1:] + [0]))
            if rest is None:
                continue
            cost = (rest[0] + sum(L * n for L, n in zip(fitting, counts)), rest[1] + sum(counts))
            if result is None or cost < result:
                result = cost
        return result

    return best(0, tuple([0] * 8))


FIXTURES = [
    ([0] * 8, 0, 0), ([1] * 8, 8, 1), ([1] * 9, 9, 2), ([1] * 24, 24, 3), ([2] * 5, 10, 2),
    ([0, 0, 0, 3, 0, 0, 0, 0], 12, 3), ([1, 1, 1, 2, 1, 1, 1], 8, 2), ([1, 0, 0, 0, 0, 1, 0, 0, 0], 6, 1),
    ([1, 2, 4, 4, 2, 1, 1, 2, 3, 5, 5, 3, 1], 37, 9),
]


@pytest.mark.parametrize("need,paid,shifts", FIXTURES)
def test_known_covers(need, paid, shifts):
    assert paid_hours_and_shifts(cover(need)) == (paid, shifts)


def _covers(need, plan):
    got = [0] * len(need)
    for start, length, count in plan:
        assert 4 <= length <= 8 and 0 <= start and start + length <= len(need) and count > 0
        for h in range(start, start + length):
            got[h] += count
    return all(g >= n for g, n in zip(got, need))


def test_random_covers_match_exhaustive_search():
    rng = random.Random(11)
    for _ in range(60):
        need = [rng.choice([0, 0, 1, 1, 2, 3]) for _ in range(rng.randint(4, 10))]
        plan = cover(need)
        assert _covers(need, plan)
        assert paid_hours_and_shifts(plan) == exhaustive(need), need


def test_window_shorter_than_a_shift_is_rejected():
    with pytest.raises(ValueError):
        cover([1, 1])


def test_short_windows_extend_forward_or_end_at_midnight(spark):
    rows = [(1, "2024-01-01 10:00:00", 1), (1, "2024-01-01 11:00:00", 2),
            (2, "2024-01-01 22:00:00", 1), (2, "2024-01-01 23:00:00", 1), (3, "2024-01-01 00:00:00", 1)]
    need = spark.createDataFrame(rows, "delivery_area_id long, ts string, need long").select(
        "delivery_area_id", F.to_timestamp_ntz("ts").alias("hour_ts"), "need")
    windows = {r.delivery_area_id: r for r in sh.need_windows(need).collect()}
    assert (windows[1].window_start.hour, windows[1].window_hours, list(windows[1].need)) == (10, 4, [1, 2, 0, 0])
    assert (windows[2].window_start.hour, windows[2].window_hours, list(windows[2].need)) == (20, 4, [0, 0, 1, 1])
    assert (windows[3].window_start.hour, windows[3].window_hours) == (0, 4)
    shifts = sh.optimal_shifts(sh.need_windows(need)).where(F.col("delivery_area_id") == 2).collect()
    assert [(s.shift_start.hour, s.shift_end.day, s.shift_end.hour, s.headcount) for s in shifts] == [(20, 2, 0, 1)]


def test_candidate_count_formula(spark):
    for hours in [4, 5, 7, 8, 12, 24]:
        need = spark.createDataFrame([(1, f"2024-01-01 {h:02d}:00:00", 1) for h in range(hours)],
                                     "delivery_area_id long, ts string, need long").select(
            "delivery_area_id", F.to_timestamp_ntz("ts").alias("hour_ts"), "need")
        expected = sum(hours - L + 1 for L in range(4, min(8, hours) + 1))
        assert sh.shift_candidates(sh.need_windows(need)).count() == expected


def test_area_days_are_dealt_out_for_the_search(spark):
    hours = spark.range(2_000).selectExpr("id AS delivery_area_id", "TIMESTAMP_NTZ '2024-03-04 10:00:00' AS hour_ts", "1 AS need")
    solved = sh.optimal_shifts(sh.need_windows(hours))   # few bytes, which adaptive execution packs into one task
    assert solved.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert solved.count() == 2_000
