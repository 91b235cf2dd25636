"""Periodic runs against a search of every period, on made-up words."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from shiftcraft.llm.periodic_runs import find_runs, strongest_run, with_runs


def all_runs(words):
    """Every (start, length, period) with four periods or more, by trying all periods."""
    n, out = len(words), []
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            shorter = any(all(words[k] == words[k + p] for k in range(i, i + length - p)) for p in range(1, q))
            if j > i and length >= 4 * q and not shorter:
                out.append((i, length, q))
            i = max(j, i + 1)
    return sorted(out, key=lambda r: (r[0], r[2]))


def looping(rng, length):
    """Random words with repeated stretches, nested ones included."""
    kinds, words = rng.choice([1, 2, 3, 6]), []
    while len(words) < length:
        unit = [rng.randrange(kinds) for _ in range(rng.randint(1, 12))]
        if rng.random() < 0.3:
            unit = unit * rng.randint(2, 5) + [rng.randrange(kinds)]
        words += (unit * 9)[:int(len(unit) * rng.uniform(1, 8))]
    return words


def test_runs_of_several_texts_match_all_periods():
    rng = random.Random(7)
    for _ in range(300):
        texts = [looping(rng, rng.choice([0, 5, 40, 150])) for _ in range(rng.randint(1, 5))]
        bounds = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
        got = find_runs(np.array([w for t in texts for w in t], np.int64), bounds)
        assert [tuple(r) for r in got.tolist()] == [(k, *r) for k, t in enumerate(texts) for r in all_runs(t)]


def test_columns_and_odd_texts(spark):
    rng = random.Random(8)
    texts = [None, "", " \n\t ", "ha", "ha ha ha ha ha", "ha ha ha ha ha ha", "A a A a A a A a", "no break no break " * 4,
             "\x1c x " * 5, "so it goes and " * 20_000]
    texts += [" ".join(f"w{w}" for w in looping(rng, 60)) for _ in range(40)]
    rows = [(i, t, "kept") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "n long, text string, runs string").repartition(3)
    got = with_runs(docs).withColumn("best", strongest_run(F.col("runs"))).orderBy("n").collect()
    assert len(got) == len(texts)
    for row, text in zip(got, texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [r for r in all_runs(words) if r[1] >= 6] if len(words) < 1000 else [(0, 80_000, 4)]
        assert [tuple(r) for r in row.runs] == runs
        again = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in again)
        best = sorted(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]))[:1]
        assert ([tuple(row.best)] if row.best else []) == best


def test_empty_table(spark):
    assert with_runs(spark.createDataFrame([], "text string")).collect() == []
