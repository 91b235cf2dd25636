"""Stable placement of rows in shards by jump consistent hashing, and gapless slots inside each shard.

Jump consistent hashing (Lamping and Veach, 2014) needs no ring table: a key walks
through ever larger shard numbers, each step drawn from the key itself, and stays at
the last number below the shard count. With one more shard a key either stays or
moves into the new shard. Everything here is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftcraft.session import materialize

SHORT_WALK = 24      # steps that nearly every key needs at most; longer walks go on
SLOT_BLOCKS = 1024   # groups that each shard is numbered in


def _walk(state: Column, steps: Column, key: Column, n_shards: int) -> Column:
    """Continue a key's jumps. ``at`` is the shard among ``n_shards``, ``grown`` among one more."""
    def jump(s, _):
        draw = (F.shiftrightunsigned(F.xxhash64(key, s["next"]), 11) + 1).cast("double") / F.lit(float(1 << 53))
        moved = F.struct(F.when(s["next"] < n_shards, s["next"]).otherwise(s["at"]).alias("at"),
                         s["next"].alias("grown"),
                         F.floor((s["next"] + 1) / draw).cast("long").alias("next"))
        return F.when(s["next"] <= n_shards, moved).otherwise(s)
    return F.aggregate(steps, state, jump)


def with_shards(rows: DataFrame, key: str, n_shards: int, shard: str = "shard", grown: str = "grown_shard") -> DataFrame:
    """Add each row's shard (0 to ``n_shards`` - 1) and its shard if one more is appended.

    Only the key and the shard count decide, so equal keys share a shard and reruns
    agree. Null keys count as one key. Existing columns of the two names are replaced.
    """
    zero = F.lit(0).cast("long")
    start = F.struct(zero.alias("at"), zero.alias("grown"), zero.alias("next"))
    walked = rows.withColumn("_walk", _walk(start, F.sequence(F.lit(1), F.lit(min(SHORT_WALK, n_shards + 1))), F.col(key), n_shards))
    unfinished = F.when(F.col("_walk.next") <= n_shards, F.sequence(F.lit(1), F.lit(n_shards + 1))).otherwise(F.array())
    walked = walked.withColumn("_walk", _walk(F.col("_walk"), unfinished, F.col(key), n_shards))
    return (walked.withColumn(shard, F.col("_walk.at").cast("int"))
            .withColumn(grown, F.col("_walk.grown").cast("int")).drop("_walk"))


def with_slots(rows: DataFrame, n_shards: int, shard: str = "shard", slot: str = "slot", blocks: int = SLOT_BLOCKS) -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    A shard is numbered in ``blocks`` groups that run in parallel; each starts where
    the groups before it end. The group sizes are at most ``n_shards * blocks`` rows,
    so they are broadcast. Groups are drawn by row, not by key, so a frequent key is
    spread too. The input is written once, which fixes that draw.
    """
    drawn = materialize(rows.withColumn("_block", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks)).cast("int")))
    before = Window.partitionBy(shard).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    first = (drawn.groupBy(shard, "_block").agg(F.count("*").alias("_rows"))
             .select(shard, "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first")))
    inside = Window.partitionBy(shard, "_block").orderBy(F.lit(0))
    return (drawn.withColumn("_rank", F.row_number().over(inside) - 1)
            .join(F.broadcast(first), [shard, "_block"])
            .withColumn(slot, (F.col("_first") + F.col("_rank")).cast("long"))
            .drop("_block", "_rank", "_first"))
