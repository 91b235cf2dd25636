"""Mixing sources to target weights by entropy balancing.

A source's target is a number of words. Every document starts at one copy, and the
rates that meet the targets while staying closest to that start (in relative entropy)
are exponentials of document length, held at a most number of copies. One multiplier
per source solves the convex dual; Newton steps find it from sums that Spark takes over
all documents. Rates are then rounded into whole copies.

Rates depend on source and length alone, so the steps run over the counts of each
(source, length), which is far smaller than the documents and loses nothing.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftcraft.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CYCLE = (3, 1, 2)     # weights that sources take in turn, in code point order
MOST_COPIES = 2
MAX_STEPS = 60
TOLERANCE = 1e-5      # of a target; rounding to whole copies is coarser
RANK_BLOCK = 50_000   # documents of one source and length that are ranked together


def capped_targets(sizes: list[int], weights: list[float], budget: float, most: float = MOST_COPIES) -> list[float]:
    """Split ``budget`` by weight; no target exceeds ``most`` times its source's size, and the excess is shared again."""
    targets, open_ = [0.0] * len(sizes), [i for i, s in enumerate(sizes) if s > 0 and weights[i] > 0]
    left = float(budget)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] >= most * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = unit * weights[i]
            break
        for i in full:
            targets[i] = float(most * sizes[i])
            left -= targets[i]
        open_ = [i for i in open_ if i not in set(full)]
    return targets


def source_targets(docs: DataFrame, source: str, size: str, share: float = 1.5, cycle: tuple[float, ...] = CYCLE,
                   most: float = MOST_COPIES) -> DataFrame:
    """One row per source: its size and its target in words.

    Sources take the weights of ``cycle`` in turn, ordered by code point with null last,
    and share ``share`` times all words. The list of sources is a small dimension; it is
    the only thing that this function brings to the driver.
    """
    spark = docs.sparkSession
    found = docs.groupBy(F.col(source).alias("_source")).agg(F.sum(size).cast("long").alias("_size")).collect()
    found.sort(key=lambda r: (r["_source"] is None, (r["_source"] or "").encode("utf-8")))
    sizes = [r["_size"] or 0 for r in found]
    targets = capped_targets(sizes, [cycle[i % len(cycle)] for i in range(len(found))], share * sum(sizes), most)
    rows = [(r["_source"], s, t) for r, s, t in zip(found, sizes, targets)]
    return spark.createDataFrame(rows, "_source string, source_size long, target double")


def balance(counts: DataFrame, most: float = MOST_COPIES) -> DataFrame:
    """Add ``rate`` to rows of (_source, _size, _n, source_size, target): copies per document of that length.

    Solves ``sum(n * size * min(most, exp(tilt * size / scale))) = target`` per source. The
    left side rises with the tilt, so each Newton step is kept inside the interval that
    still holds the solution, and halves it where the step would leave it. A step is one
    aggregation; the multipliers stay in a DataFrame, written once per step.
    """
    x = F.col("_size") / F.col("_scale")
    rate = F.least(F.lit(float(most)), F.exp(F.least(F.col("tilt") * x, F.lit(50.0))))
    sized = counts.filter("_size > 0")
    highest = F.log(F.lit(2.0 * most)) * F.col("_scale") / F.col("_shortest")  # at which every document is at its most copies
    state = materialize(sized.groupBy("_source").agg(
        (F.sum(F.col("_size") * F.col("_n")) / F.sum("_n")).cast("double").alias("_scale"),
        F.first("target").alias("_goal"), F.sum(F.col("_size") * F.col("_n")).alias("_all"), F.min("_size").alias("_shortest"))
        .select("_source", "_scale", "_goal", F.log(F.col("_goal") / F.col("_all")).alias("tilt"),
                (-40 * F.col("_scale") / F.col("_shortest")).alias("_low"), highest.alias("_high"), "_all")
        .withColumn("_done", F.col("_goal") >= most * F.col("_all") * (1 - TOLERANCE))
        .withColumn("tilt", F.when(F.col("_done"), F.col("_high")).otherwise(F.col("tilt"))).drop("_all"))
    for _ in range(MAX_STEPS):
        words = F.col("_n") * F.col("_size")
        sums = (sized.alias("c").join(state.filter("not _done").alias("s"), F.expr("c._source <=> s._source"))
                .groupBy("s._source").agg(
                    F.sum(words * rate).alias("_got"),
                    F.sum(F.when(rate < most, words * rate * x).otherwise(0.0)).alias("_slope")))
        gap = F.col("_got") - F.col("_goal")
        low = F.when(gap < 0, F.col("tilt")).otherwise(F.col("_low"))
        high = F.when(gap >= 0, F.col("tilt")).otherwise(F.col("_high"))
        newton = F.col("tilt") - gap / F.col("_slope")
        inside = (F.col("_slope") > 0) & (newton > low) & (newton < high)
        done = F.abs(gap) <= TOLERANCE * F.greatest(F.col("_goal"), F.lit(1.0))
        state = materialize(state.alias("s").join(sums.alias("g"), F.expr("s._source <=> g._source"), "left").select(
            "s._source", "_scale", "_goal",
            F.when(F.col("_got").isNull() | done, F.col("tilt")).when(inside, newton).otherwise((low + high) / 2).alias("tilt"),
            F.when(F.col("_got").isNull(), F.col("_low")).otherwise(low).alias("_low"),
            F.when(F.col("_got").isNull(), F.col("_high")).otherwise(high).alias("_high"),
            (F.col("_done") | F.coalesce(done, F.lit(True))).alias("_done")))
        if state.filter("not _done").isEmpty():
            break
    return (counts.alias("c").join(state.select("_source", "_scale", "tilt").alias("s"), F.expr("c._source <=> s._source"), "left")
            .select("c.*", F.when(F.col("_size") > 0, rate).otherwise(F.lit(1.0)).alias("rate")))


def whole_copies(group: pd.DataFrame) -> pd.DataFrame:
    """Copies of each length in one source, longest first, each making up for the words missed so far."""
    group = group.sort_values("_size", ascending=False, kind="stable")
    n, size, rate = (group[c].to_numpy() for c in ("_n", "_size", "rate"))
    copies, missed = np.zeros(len(group), np.int64), 0.0
    for i in range(len(group)):
        want = n[i] * rate[i]
        if size[i] > 0:
            copies[i] = min(max(round(want + missed / size[i]), 0), MOST_COPIES * n[i])
            missed += (want - copies[i]) * size[i]
        else:
            copies[i] = n[i]
    return pd.DataFrame({"_source": group["_source"], "_size": size, "_n": n, "_copies": copies})


def mix_sources(docs: DataFrame, targets: DataFrame, key: str, source: str, size: str) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` (0, 1 or 2) to every document.

    ``targets`` has one row per source (see ``source_targets``). Documents of one source
    and length take turns by the hash of ``key``, so reruns agree. A document without
    words keeps one copy. A length that very many documents share is ranked in blocks of
    about ``RANK_BLOCK``. Columns of the three names are replaced.
    """
    docs = docs.drop("source_size", "target", "copies")
    counts = docs.groupBy(F.col(source).alias("_source"), F.coalesce(F.col(size), F.lit(0)).cast("long").alias("_size")).agg(
        F.count("*").alias("_n"))
    counts = materialize(counts.alias("c").join(targets.alias("t"), F.expr("c._source <=> t._source"))
                         .select("c.*", "source_size", "target"))
    chosen = materialize(balance(counts).groupBy("_source").applyInPandas(
        whole_copies, "_source string, _size long, _n long, _copies long"))
    plan = (chosen.alias("k").join(targets.alias("t"), F.expr("k._source <=> t._source"))
            .select("k.*", "source_size", "target"))
    placed = docs.alias("d").join(plan.alias("p"), F.expr(f"d.`{source}` <=> p._source and coalesce(d.`{size}`, 0) = p._size"))
    draw = F.xxhash64(F.lit("mix"), F.col(f"d.{key}"))
    blocks = F.ceil(F.col("_n") / RANK_BLOCK)
    placed = placed.select("d.*", "p.*", draw.alias("_draw"), F.pmod(draw, blocks).alias("_block"),
                           F.when(blocks > 1, F.pmod(F.xxhash64(F.pmod(draw, blocks), "_size"), F.col("_n"))).otherwise(0).alias("_phase"))
    rank = F.row_number().over(Window.partitionBy("_source", "_size", "_block").orderBy("_draw", key)).cast("long")
    turn = lambda r: F.expr(f"(_copies * ({r}) + _phase) div _n")
    return (placed.withColumn("_rank", rank)
            .withColumn("copies", (turn("_rank") - turn("_rank - 1")).cast("int"))
            .drop("_source", "_size", "_n", "_copies", "_draw", "_block", "_phase", "_rank"))
