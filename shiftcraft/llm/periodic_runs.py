"""Periodic runs of words: places where a text says the same few words over and over.

A run is a longest stretch of words in which words one period apart are equal, at least
``LEAST_POWER`` periods and ``LEAST_WORDS`` words long. Runs are found with string synchronising
sets (Kempa and Kociumaka, 2019). For each width (1, 2, 4, ...) a hash selects positions by the
words around them alone, so a repeated passage has them at the same places each time. Two
neighbouring selected positions with equal words after them propose their distance as a period.
Stretches of far smaller periods would select every position. They are left out of the selection,
as the smaller widths have found their runs already.

Equal stretches get equal numbers, built from the numbers of their halves, so comparisons are exact.
"""

from __future__ import annotations

import sys
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftcraft.llm.words import mix

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAST_POWER = 4          # periods that a run holds at least; the search needs four
LEAST_WORDS = 6
BLOCK_BYTES = 4 << 20    # text searched at once
UNSELECTED = np.uint64(0xFFFFFFFFFFFFFFFF)
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def numbered(keys: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """Number ``n`` positions: equal numbers from 0 for equal keys, a negative number for what occurs once."""
    out = -1 - np.arange(n)
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    group = np.cumsum(np.concatenate(([False], ordered[1:] != ordered[:-1])))
    repeated = np.bincount(group)[group] > 1
    out[at[order[repeated]]] = group[repeated]
    return out


def selected(numbers: np.ndarray, width: int, periodic: np.ndarray) -> np.ndarray:
    """Positions whose hash, or that of the position one width on, is the least between the two."""
    hashes = mix(numbers.astype(np.uint64))
    hashes[periodic] = UNSELECTED
    least, reach = hashes, 1
    while reach < width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    n = len(numbers) - 2 * width + 1
    here, there = hashes[:n], hashes[width:width + n]
    least = np.minimum(least[:n], there)
    return (least != UNSELECTED) & ((least == here) | (least == there))


def proposals(places: np.ndarray, numbers: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and period of stretches that neighbouring selected places with equal words propose."""
    places = places[np.argsort(numbers[places], kind="stable")]
    period = np.diff(places)
    close = (numbers[places[1:]] == numbers[places[:-1]]) & (period >= width) & (period < 2 * width)
    begin, period = places[:-1][close], period[close]
    order = np.lexsort((begin, period))
    begin, period = begin[order], period[order]
    # Stretches of one period that overlap by a period are one.
    apart = (period[1:] != period[:-1]) | (begin[1:] - begin[:-1] > 2 * width)
    first, last = np.concatenate(([True], apart)), np.concatenate((apart, [True]))
    return begin[first[:len(begin)]], (begin + period + 2 * width)[last[:len(begin)]], period[first[:len(begin)]]


def extended(levels: list[np.ndarray], begin: np.ndarray, end: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Move both ends out as far as the period holds, by ever shorter equal stretches."""
    begin, end, n = begin.copy(), end.copy(), len(levels[0])
    for k in range(len(levels) - 1, -1, -1):
        step, numbers, more = 1 << k, levels[k], True
        while more:
            ahead = np.flatnonzero(end < n)
            ahead = ahead[numbers[end[ahead]] == numbers[end[ahead] - period[ahead]]]
            end[ahead] += step
            behind = np.flatnonzero(begin >= step)
            behind = behind[numbers[begin[behind] - step] == numbers[begin[behind] - step + period[behind]]]
            begin[behind] -= step
            more = k == len(levels) - 1 and len(ahead) + len(behind) > 0
    return begin, end


def find_runs(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Rows of (text, start, length, period) of all runs of four periods or more, ordered by text, start and period.

    ``codes`` numbers the words of several texts, ``bounds`` holds where each text begins and the end of the
    last. A text leaves the search once none of its stretches of the current width repeats.
    """
    sizes = np.diff(bounds)
    text, starts = np.repeat(np.arange(len(sizes)), sizes), bounds[:-1]
    found = np.zeros((0, 4), np.int64)
    if not len(codes):
        return found
    levels, width = [numbered(text * (int(codes.max()) + 1) + codes, np.arange(len(codes)), len(codes))], 1
    while len(text) > 2 * width:
        narrow = levels[-1]
        at = np.flatnonzero((narrow[:-width] >= 0) & (narrow[width:] >= 0))
        if not len(at):
            break
        wide = numbered(narrow[at] * (int(narrow.max()) + 1) + narrow[at + width], at, len(narrow))
        levels.append(wide)
        small = found[(4 * found[:, 3] <= width) & (found[:, 2] >= width)]
        small = small[starts[small[:, 0]] >= 0]
        edges, origin = np.zeros(len(text) + 1, np.int64), starts[small[:, 0]] + small[:, 1]
        np.add.at(edges, origin, 1)
        np.add.at(edges, origin + small[:, 2] - width + 1, -1)
        chosen = selected(narrow, width, np.cumsum(edges[:-1]) > 0)
        begin, end, period = proposals(np.flatnonzero(chosen & (wide[:len(chosen)] >= 0)), wide, width)
        begin, end = extended(levels, begin, end, period)
        long = end - begin >= LEAST_POWER * period
        begin, end, period = begin[long], end[long], period[long]
        rows = np.stack((text[begin], begin - starts[text[begin]], end - begin, period), axis=1)
        found = np.concatenate((found, np.unique(rows, axis=0)))
        width *= 2
        # Go on with the texts that still repeat a stretch and have room for a longer period.
        open_ = np.zeros(len(sizes), bool)
        open_[text[wide >= 0]] = True
        open_ &= sizes >= LEAST_POWER * width
        kept = open_[text]
        levels, text = [numbers[kept] for numbers in levels], text[kept]
        starts = np.where(open_, np.cumsum(np.where(open_, sizes, 0)) - sizes, -1)
    return found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]


def _blocks(texts: pa.Array):
    block, size = [], 0
    for text in texts:
        raw = text.as_py() or b""
        if block and size + len(raw) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append(raw)
        size += len(raw)
    if block:
        yield block


def _collapse(texts: pa.Array) -> pa.Array:
    """Runs of each text (UTF-8) and the text without their repetitions."""
    tables, counts, collapsed = [], [], []
    for block in _blocks(texts):
        words = [raw.split() for raw in block]  # splits at the space and 0x09-0x0D alone
        code: dict[bytes, int] = {}
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        codes = np.fromiter((code.setdefault(w, len(code)) for row in words for w in row), np.int64, bounds[-1])
        runs = find_runs(codes, bounds)
        runs = runs[runs[:, 2] >= LEAST_WORDS]
        edges, first = np.zeros(bounds[-1] + 1, np.int64), bounds[runs[:, 0]] + runs[:, 1]
        np.add.at(edges, first + runs[:, 3], 1)
        np.add.at(edges, first + runs[:, 2], -1)
        kept = np.cumsum(edges[:-1]) == 0
        number = np.bincount(runs[:, 0], minlength=len(block))
        collapsed += [b" ".join(compress(row, kept[a:b].tolist()) if hit else row)
                      for row, a, b, hit in zip(words, bounds, bounds[1:], number)]
        tables.append(runs)
        counts.append(number)
    runs = np.concatenate(tables) if tables else np.zeros((0, 4), np.int64)
    offsets = np.concatenate(([0], *counts)).cumsum()
    items = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], names=["start", "length", "period"])
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items), pa.array(collapsed, pa.binary())],
                                      names=["runs", "collapsed"])


def with_runs(docs: DataFrame, text: str = "text", runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """Add each text's runs (start, length, period in words; by start, then period) and the text without repetitions.

    Words are what stands between spaces and the controls 0x09-0x0D, compared exactly. Of every run the first
    period stays; the kept words are joined by one space. A null or empty text has no runs and becomes empty.
    Columns of the two names are replaced.
    """
    found = F.arrow_udf(_collapse, f"runs {RUNS}, collapsed binary")(F.col(text).cast("string").cast("binary"))
    rest = [c for c in docs.columns if c not in (runs, collapsed)]
    rows = docs.select(*rest, found.alias("_found"))
    return rows.select(*rest, F.col("_found.runs").alias(runs), F.col("_found.collapsed").cast("string").alias(collapsed))


def strongest_run(runs: Column) -> Column:
    """The run with the most periods, compared exactly; the earliest, then the shortest period, of several. Null if none."""
    better = lambda a, b: b["length"] * a["period"] > a["length"] * b["period"]
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda a, b: F.when(better(a, b), b).otherwise(a))
