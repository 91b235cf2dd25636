"""Linear functions that a given share of labels stays below, fitted with distributed sums.

The loss of a row is ``q`` times the error when the label is higher than the prediction and ``1 - q`` times
when it is lower. It has corners, so it is replaced by parabolas that touch it at the present errors (Hunter
and Lange, 2000). Their common minimum is a weighted least-squares problem, whose sums Spark takes over all
rows, one pass per step. Each step lowers the loss; it ends when that gains less than ``ENOUGH``.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .least_squares import min_norm_solve

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_STEPS = 60
ENOUGH = 1e-4     # relative gain of a step
CORNER = 1e-3     # of a label's spread: how closely the parabolas follow the corner


def _step_sums(state: dict, q: float, width: int):
    """Per task and model: the weighted cross-products of (1, features, label), plain sums, and the loss."""
    def run(batches):
        sums = {g: np.zeros((width + 1, width + 2)) for g in state}
        for batch in batches:
            groups, rows = batch["_g"].to_numpy(), batch[[f"_x{k}" for k in range(width)]].to_numpy(float)
            for g in np.unique(groups):
                centre, scale, coefficients = state[g]
                part = np.column_stack((np.ones((groups == g).sum()), (rows[groups == g] - centre) / scale))
                error = part[:, -1] - part[:, :-1] @ coefficients
                sums[g][:, :-1] += (part / (CORNER + np.abs(error))[:, None]).T @ part
                sums[g][:-1, -1] += part[:, :-1].sum(axis=0)
                sums[g][-1, -1] += np.where(error > 0, q * error, (q - 1) * error).sum()
        for g, found in sums.items():
            i, j = np.indices(found.shape)
            yield pd.DataFrame({"_g": np.full(found.size, g), "i": i.ravel().astype("int32"), "j": j.ravel().astype("int32"), "v": found.ravel()})
    return run


def fit(df: DataFrame, features: Sequence[str], label: str, quantile: float, group: str) -> dict:
    """One model per value of ``group``, as ``{value: {"intercept": b0, feature: b, ..., "rows": n}}``.

    Rows with a null are left out. Columns are centred and scaled for the fit. Only sums of the size of a
    model reach the driver.
    """
    if not 0 < quantile < 1:
        raise ValueError(f"a quantile lies between 0 and 1, not at {quantile}")
    columns = [*features, label]
    width, values = len(columns), [F.col(c).cast("double").alias(f"_x{k}") for k, c in enumerate(columns)]
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
    rows = stored(df.where(present).select(F.col(group).cast("long").alias("_g"), *values))
    scales = rows.groupBy("_g").agg(F.count("*").alias("n"), *[f(f"_x{k}").alias(f"{name}{k}") for k in range(width)
                                                              for name, f in (("mean", F.avg), ("spread", F.stddev_pop))]).collect()
    counts, state = {r["_g"]: r["n"] for r in scales}, {}
    for r in scales:
        spread = np.array([r[f"spread{k}"] for k in range(width)])
        state[r["_g"]] = (np.array([r[f"mean{k}"] for k in range(width)]), np.where(spread > 0, spread, 1.0), np.zeros(width))
    open_, losses = dict(state), {}
    for _ in range(MAX_STEPS):
        if not open_:
            break
        taken = rows.where(F.col("_g").isin(*open_)).mapInPandas(_step_sums(open_, quantile, width), "_g long, i int, j int, v double")
        sums = {g: np.zeros((width + 1, width + 2)) for g in open_}
        for r in taken.groupBy("_g", "i", "j").agg(F.sum("v").alias("v")).collect():
            sums[r["_g"]][r["i"], r["j"]] = r["v"]
        for g, found in sums.items():
            loss = found[-1, -1]
            if g in losses and losses[g] - loss <= ENOUGH * losses[g]:
                del open_[g]
                continue
            losses[g] = loss
            coefficients = min_norm_solve(found[:-1, :-2], found[:-1, -2] + (2 * quantile - 1) * found[:-1, -1])
            state[g] = open_[g] = (*state[g][:2], coefficients)
    models = {}
    for g, (centre, scale, coefficients) in state.items():
        slopes = coefficients[1:] * scale[-1] / scale[:-1]
        models[int(g)] = {"intercept": float(centre[-1] + scale[-1] * coefficients[0] - slopes @ centre[:-1]), "rows": counts[g],
                          **{f: float(b) for f, b in zip(features, slopes)}}
    return models
