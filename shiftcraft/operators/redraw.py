"""How much a figure owes to chance: sums over redrawn samples of areas (the bootstrap)."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK = 1_000    # units whose draws are made together
SEED = 20


def _drawn(sizes: dict[int, int], draws: int, unit: str, columns: Sequence[str]):
    """Sums of one block's rows in every draw. All blocks split the same draws, so that each has as many units as there are."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows, block = rows.sort_values(unit), int(rows["_block"].iloc[0])
        order, units = sorted(sizes), sum(sizes.values())
        shares = np.array([sizes[b] for b in order]) / units
        taken = np.random.default_rng(SEED).multinomial(units, shares, size=draws)[:, order.index(block)]
        times = np.random.default_rng([SEED, block]).multinomial(taken, np.full(len(rows), 1 / len(rows)))
        sums = times @ rows[list(columns)].to_numpy(float)
        return pd.DataFrame(sums, columns=list(columns)).assign(draw=np.arange(draws))
    return run


def redrawn_sums(rows: DataFrame, unit: str, columns: Sequence[str], draws: int = 2_000) -> DataFrame:
    """One row per draw with the sums of ``columns`` over as many units as there are, drawn with replacement.

    ``rows`` has one row per unit. Units are dealt to blocks of about ``BLOCK``. How often a draw takes each block
    follows from the seed alone, so every task works it out for itself and only sums are shuffled.
    """
    blocks = max(1, rows.count() // BLOCK)
    dealt = rows.withColumn("_block", F.pmod(F.xxhash64(unit), F.lit(blocks)).cast("int"))
    sizes = {r["_block"]: r["count"] for r in dealt.groupBy("_block").count().collect()}  # one number per block
    if not sizes:
        return rows.sparkSession.createDataFrame([], ", ".join(["draw int", *[f"`{c}` double" for c in columns]]))
    schema = ", ".join([*[f"`{c}` double" for c in columns], "draw int"])
    sums = dealt.select(unit, "_block", *columns).groupBy("_block").applyInPandas(_drawn(sizes, draws, unit, columns), schema)
    return sums.groupBy("draw").agg(*[F.sum(c).alias(c) for c in columns])
