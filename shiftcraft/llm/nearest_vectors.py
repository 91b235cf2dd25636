"""Approximate nearest neighbours by cosine with an inverted multi-index.

Vectors are scaled to length one and cut into two halves; each half has its own centroids,
and a pair of centroids is a cell (Babenko and Lempitsky, 2012). A query walks the cells in
order of summed distance with a heap until it has seen a set share of all rows; those rows
are ranked again on the original vectors.

That share is measured, not guessed: on the sample that fits the centroids, it is how far
true neighbours lie along the walk. Vectors with structure need a small share, vectors
without any need a large one.
"""

from __future__ import annotations

import heapq
import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftcraft.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SAMPLE = 20_000      # rows that fit the centroids and measure the share; every row is indexed
PROBES = 400         # sample rows used as queries when measuring the share
CELL_ROWS = 64       # rows wanted in a cell on average
MOST_CENTROIDS = 128
FOUND = 0.98         # share of true neighbours that the walk must reach in the sample
PART_ROWS = 8192     # indexed rows, and queries, that one group compares


def nearest_centroids(halves: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each row to each centroid, less the row's own length."""
    return (centroids ** 2).sum(axis=1) - 2 * halves @ centroids.T


def fit_centroids(rows: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """K-means from evenly spaced rows; an empty cluster keeps its place."""
    centroids = rows[np.linspace(0, len(rows) - 1, k).astype(int)].copy()
    for _ in range(rounds):
        own = nearest_centroids(rows, centroids).argmin(axis=1)
        counts = np.bincount(own, minlength=k)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, rows)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def walk(first: np.ndarray, second: np.ndarray, counts: np.ndarray, wanted: float) -> list[int]:
    """Cells in order of summed half distances until they hold ``wanted`` rows."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, cells, seen = [(first[a[0]] + second[b[0]], 0, 0)], [], 0
    while heap and seen < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(a[i]) * len(second) + int(b[j])
        if counts[cell]:
            cells.append(cell)
            seen += int(counts[cell])
        if j + 1 < len(b):
            heapq.heappush(heap, (first[a[i]] + second[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (first[a[i + 1]] + second[b[0]], i + 1, 0))
    return cells


def needed_share(rows: np.ndarray, centroids: list[np.ndarray], k: int, found: float) -> float:
    """The share of rows a walk must see to reach ``found`` of the true ``k`` nearest in the sample."""
    cut = rows.shape[1] // 2
    distances = [nearest_centroids(rows[:, :cut], centroids[0]), nearest_centroids(rows[:, cut:], centroids[1])]
    own = distances[0].argmin(axis=1) * len(centroids[1]) + distances[1].argmin(axis=1)
    counts = np.bincount(own, minlength=len(centroids[0]) * len(centroids[1]))
    shares = []
    for q in np.linspace(0, len(rows) - 1, min(PROBES, len(rows))).astype(int):
        near = rows @ rows[q]
        near[q] = -np.inf
        best = np.argpartition(-near, min(k, len(near) - 1))[:k]
        summed = (distances[0][q][:, None] + distances[1][q][None, :]).ravel()
        order = np.argsort(summed, kind="stable")
        reach = np.empty(len(order))
        reach[order] = np.cumsum(counts[order]) / len(rows)
        shares += reach[own[best]].tolist()
    return float(np.quantile(shares, found))


def _compare(k: int):
    """Rank the rows of one part for its queries: cosine in double precision, ties to the smaller id."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        rows = group[group["cells"].isna()].sort_values("id")
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(rows):
            ids, cells = rows["id"].to_numpy(), rows["cell"].to_numpy()
            table = np.array(rows["vector"].tolist(), dtype=np.float64)
            lengths = np.sqrt((table * table).sum(axis=1))
            for asked, wanted, vector in group[group["cells"].notna()][["id", "cells", "vector"]].itertuples(index=False):
                at = np.flatnonzero(np.isin(cells, wanted) & (ids != asked))
                query = np.array(vector, dtype=np.float64)
                score = (table[at] * query).sum(axis=1) / (lengths[at] * np.sqrt((query * query).sum()))
                best = np.argsort(-score, kind="stable")[:k]
                out["query_id"] += [asked] * len(best)
                out["vec_id"] += ids[at[best]].tolist()
                out["score"] += score[best].tolist()
        return pd.DataFrame(out).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})
    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding",
                       sample: int = SAMPLE, found: float = FOUND) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` nearest rows found for each query.

    ``queries`` has the columns of ``vectors``; a query's own id is never its neighbour. Null,
    empty and zero vectors, vectors with null or non-finite components and vectors of another
    length than the most common one take no part. Of rows with the same vector only the
    ``k + 1`` smallest ids can be among the nearest, so only those are compared. Repeated ids
    with equal vectors count once.
    """
    spark = vectors.sparkSession
    usable = (F.size(vector) > 0) & F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) \
        & F.exists(vector, lambda v: v != 0)
    usable = F.coalesce(usable, F.lit(False))
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    common = vectors.filter(usable).groupBy(F.size(vector).alias("width")).count().orderBy(F.desc("count"), "width").first()
    if common is None:
        return empty
    width = common["width"]
    clean = lambda rows: rows.filter(usable & (F.size(vector) == width)).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).distinct()
    copies = Window.partitionBy("vector").orderBy("id")
    rows = materialize(clean(vectors).withColumn("_n", F.row_number().over(copies)).filter(F.col("_n") <= k + 1).drop("_n"))
    drawn = [r["vector"] for r in rows.orderBy(F.xxhash64("id"), "id").limit(sample).collect()]
    if len(drawn) < 2:
        return empty
    unit = np.array(drawn, dtype=np.float64)
    unit /= np.sqrt((unit * unit).sum(axis=1, keepdims=True))
    cut = width // 2
    n = rows.count()
    centres = int(min(max(round((n / CELL_ROWS) ** 0.5), 1), MOST_CENTROIDS, len(unit)))
    centroids = [fit_centroids(unit[:, :cut], centres), fit_centroids(unit[:, cut:], centres)]
    share = needed_share(unit, centroids, k, found)

    def halves(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        table = column.flatten().to_numpy().reshape(len(column), width)
        table = table / np.sqrt((table * table).sum(axis=1, keepdims=True))
        return nearest_centroids(table[:, :cut], centroids[0]), nearest_centroids(table[:, cut:], centroids[1])

    def cell_of(column: pa.Array) -> pa.Array:
        first, second = halves(column)
        return pa.array((first.argmin(axis=1) * centres + second.argmin(axis=1)).astype(np.int32))

    indexed = materialize(rows.withColumn("cell", F.arrow_udf(cell_of, "int")(F.col("vector"))))
    counts = np.zeros(centres * centres, np.int64)  # at most MOST_CENTROIDS ** 2 cells
    for r in indexed.groupBy("cell").count().collect():
        counts[r["cell"]] = r["count"]
    part_of = ((np.cumsum(counts) - counts) // PART_ROWS).astype(np.int64)  # neighbouring cells share a part
    splits = np.maximum(1, -(-counts // PART_ROWS))                          # a crowded cell is split

    def cells_of(column: pa.Array) -> pa.Array:
        first, second = halves(column)
        return pa.array([walk(a, b, counts, share * n) for a, b in zip(first, second)], pa.list_(pa.int32()))

    places = spark.createDataFrame(pd.DataFrame({"cell": np.arange(len(counts), dtype=np.int32), "part": part_of, "splits": splits}))
    asked = materialize(clean(queries).withColumn("cells", F.arrow_udf(cells_of, "array<int>")(F.col("vector"))))
    groups = max(1, -(-asked.count() // PART_ROWS))
    probes = (asked.select("id", F.explode("cells").alias("cell")).join(F.broadcast(places), "cell")
              .select("id", "cell", "part", F.explode(F.sequence(F.lit(0), F.col("splits") - 1)).alias("split"))
              .groupBy("id", "part", "split").agg(F.collect_list("cell").alias("cells"))
              .join(asked.select("id", "vector"), "id")
              .select("part", "split", F.pmod(F.xxhash64("id"), F.lit(groups)).alias("turn"), "id",
                      F.lit(None).cast("int").alias("cell"), "cells", "vector"))
    entries = (indexed.join(F.broadcast(places), "cell")
               .select("part", F.pmod(F.xxhash64("id"), "splits").alias("split"),
                       F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("turn"), "id", "cell",
                       F.lit(None).cast("array<int>").alias("cells"), "vector"))
    near = probes.unionByName(entries).groupBy("part", "split", "turn").applyInPandas(
        _compare(k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
