"""Least squares with an intercept, fitted with distributed sums.

The fit needs only the feature means and the centred cross-product sums, so the
data is scanned twice by ordinary aggregations (one row per model out of each)
and only those sums reach the driver, where a ``p x p`` eigen-solve gives the
minimum-norm coefficients of the centred problem. Rank-deficient designs (a full
set of indicators beside the intercept, a weekday number beside its
indicators) are handled by dropping null directions, which is what the
minimum-norm solution does. The intercept is the mean label minus the
coefficients times the mean features.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored

# The partial sums run inside Python workers; ship this module's code with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Eigenvalues of the centred Gram matrix, its columns at one scale, below this share
# of the largest are treated as exact zeros (collinear directions).
RCOND = 1e-11


def _num(c: str) -> Column:
    return F.col(c).cast("double")


def _cross_products(means: dict, width: int):
    """Per Arrow batch, the centred cross-product sums of each model group, in long form."""
    def run(batches):
        acc: dict = {}
        for pdf in batches:
            groups = pdf["_g"].to_numpy()
            x = pdf[[f"_x{i}" for i in range(width)]].to_numpy(dtype=float)
            for g in np.unique(groups):
                xc = x[groups == g] - means[g]
                acc[g] = acc.get(g, 0.0) + xc.T @ xc
        iu, ju = np.triu_indices(width)
        for g, m in acc.items():
            yield pd.DataFrame({"_g": np.full(len(iu), g, dtype="int64"), "i": iu.astype("int32"),
                                "j": ju.astype("int32"), "v": m[iu, ju]})
    return run


def fit(df: DataFrame, features: Sequence[str], label: str, group: str | None = None,
        rcond: float = RCOND, reread: bool = False) -> dict:
    """Fit one model per value of ``group`` (or one model); rows with a null are left out.

    Returns ``{group_value: {"intercept": b0, feature: b, ..., "rows": n}}``.
    Pass one is an aggregation of the means (one row per model). Pass two
    centres each Arrow batch on those means and multiplies it out with NumPy,
    emitting one partial sum per matrix entry; a small aggregation adds the
    partials. The design rows are stored for the two passes, unless ``reread``
    says that ``df`` itself is cheap to read twice.
    """
    cols = list(features) + [label]
    width = len(cols)
    gkey = F.col(group).cast("long") if group else F.lit(0).cast("long")
    rows = (df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
            .select(gkey.alias("_g"), *[_num(c).alias(f"_x{i}") for i, c in enumerate(cols)]))
    if not reread:
        rows = stored(rows)
    mean_aggs = [F.count(F.lit(1)).alias("_n")] + [F.avg(f"_x{i}").alias(f"_m{i}") for i in range(width)]
    mean_rows = rows.groupBy("_g").agg(*mean_aggs).collect()
    if not mean_rows:
        return {}
    means = {r["_g"]: np.array([r[f"_m{i}"] for i in range(width)]) for r in mean_rows}
    partials = rows.mapInPandas(_cross_products(means, width), "_g long, i int, j int, v double")
    sums = partials.groupBy("_g", "i", "j").agg(F.sum("v").alias("v")).collect()

    mats = {g: np.zeros((width, width)) for g in means}
    for r in sums:
        mats[r["_g"]][r["i"], r["j"]] = mats[r["_g"]][r["j"], r["i"]] = r["v"]
    p = len(features)
    models = {}
    for m in mean_rows:
        g = m["_g"]
        s = mats[g]
        coef = min_norm_solve(s[:p, :p], s[:p, p], rcond)
        mu = means[g]
        model = {"intercept": float(mu[p] - coef @ mu[:p]), "rows": int(m["_n"])}
        model.update({f: float(c) for f, c in zip(features, coef)})
        models[int(g) if group else None] = model
    return models


def min_norm_solve(gram: np.ndarray, rhs: np.ndarray, rcond: float = RCOND) -> np.ndarray:
    """Minimum-norm solution of the normal equations ``gram @ x = rhs``.

    Which directions are collinear is decided with all columns at one scale, so a column of large numbers
    does not hide the others. The solution found there is then freed of its part along those directions, in
    the columns' own units.
    """
    if gram.size == 0:
        return np.zeros(0)
    scale = np.sqrt(np.diag(gram))
    used = scale > 0
    if not used.any():
        return np.zeros(len(rhs))
    scale = scale[used]
    values, vectors = np.linalg.eigh(gram[np.ix_(used, used)] / np.outer(scale, scale))
    keep = values > rcond * values.max()
    found = vectors[:, keep] @ ((vectors[:, keep].T @ (rhs[used] / scale)) / values[keep]) / scale
    free, _ = np.linalg.qr(vectors[:, ~keep] / scale[:, None])
    out = np.zeros(len(rhs))
    out[used] = found - free @ (free.T @ found)
    return out


def prediction(model: Mapping[str, float], features: Sequence[str]) -> Column:
    """The model's output as a column expression (null when a feature is null)."""
    expr = F.lit(float(model["intercept"]))
    for f in features:
        expr = expr + F.lit(float(model[f])) * _num(f)
    return expr


def grouped_prediction(models: Mapping, group: str, features: Sequence[str]) -> Column:
    """Per-row output of the model of the row's group; null for a group without a model."""
    expr = None
    for key, model in models.items():
        cond = F.col(group) == F.lit(key)
        expr = F.when(cond, prediction(model, features)) if expr is None else expr.when(cond, prediction(model, features))
    return expr if expr is not None else F.lit(None).cast("double")
