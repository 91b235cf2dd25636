"""A trie of conversations: which openings they share, and what computing shared openings once saves.

A node is a distinct sequence of first turns. The turns of all conversations are numbered, and each
beginning gets a key from running sums of turn hashes, so no sequence is ever gathered. A node belongs
to the smallest conversation that passes it, and (conversation, depth) names it.

Totals of whole subtrees come from a decomposition of the forest of parent links. Every node knows how
many turns lie at or below it. Where that number crosses a multiple of ``UNIT`` the links are cut, which
leaves components of fewer than ``UNIT`` nodes. Each is split at its centroid again and again, and a
centroid's total is added along the path to the top of its part. Components that hang below others are
contracted to one node and rolled up in the same way, so neither a chain of any length nor a node with
any number of children needs a step for each level of the tree.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftcraft.llm.hot_keys import join_counted
from shiftcraft.llm.storage import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNIT = 20_000          # nodes that one component stays below
TURN_BLOCK = 10_000    # turns of one conversation that are summed together
ID_BLOCK = 1_000       # conversation ids that are joined to one piece of a list


def with_positions(turns: DataFrame, group: str, order: list[Column], position: str = "position", size: str = "size") -> DataFrame:
    """Number the rows of each group from 0 in the given order, and add the group's row count.

    Rows are sorted over all tasks by range, so one group may fill many tasks. ``order`` must begin with
    short expressions: the ranges are cut by all but its last.
    """
    placed = stored(turns.repartitionByRange(F.col(group), *order[:-1]).sortWithinPartitions(F.col(group), *order)
                    .withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per task
    offsets = (placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"), F.min("_at").alias("_first"))
               .select("_part", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift")))
    ranked = placed.withColumn("_part", part).join(F.broadcast(offsets), "_part").withColumn("_at", F.col("_at") + F.col("_shift")).drop("_part", "_shift")
    groups = ranked.groupBy(group).agg(F.min("_at").alias("_start"), F.count("*").alias(size))
    return (join_counted(ranked, groups, [group], size, placed.count())
            .withColumn(position, F.col("_at") - F.col("_start")).drop("_at", "_start"))


def by_turn(turn: str, role: str, text: str) -> list[Column]:
    """The order of a conversation: by turn, null first. Repeated turns are ordered by role and text."""
    return [F.col(turn).asc_nulls_first(), F.col(role), F.substring(text, 1, 64), F.col(text)]


def _beginnings(turns: DataFrame) -> DataFrame:
    """For rows of (conv, depth, size, chars, digest): a key of the first ``depth`` turns and of those before the last.

    Four running sums of 32-bit hashes of each turn and its place make the key. Long conversations are
    summed in blocks of ``TURN_BLOCK`` turns.
    """
    low, sums = F.lit(0xFFFFFFFF).cast("long"), [f"_s{k}" for k in range(4)]
    first, second = F.xxhash64("depth", "digest"), F.xxhash64("digest", "depth", F.lit(1))
    halves = [F.shiftrightunsigned(first, 32), first.bitwiseAND(low), F.shiftrightunsigned(second, 32), second.bitwiseAND(low)]
    rows = turns.select("conv", "depth", "size", "chars", F.floor(F.col("depth") / TURN_BLOCK).alias("_block"),
                        *[h.alias(s) for h, s in zip(halves, sums)])
    earlier = Window.partitionBy("conv").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.filter(F.col("size") >= TURN_BLOCK).groupBy("conv", "_block").agg(*[F.sum(s).alias(s) for s in sums])
               .select("conv", "_block", *[F.sum(s).over(earlier).alias(f"{s}_before") for s in sums]))
    inside = Window.partitionBy("conv", "_block").orderBy("depth")
    running = rows.join(carried, ["conv", "_block"], "left").select(
        "conv", "depth", "size", "chars", *[(F.coalesce(f"{s}_before", F.lit(0)) + F.sum(s).over(inside)).alias(s) for s in sums])
    return running.select("conv", "depth", "size", "chars", F.unhex(F.md5(F.concat_ws(",", "depth", *sums).cast("binary"))).alias("key"))


def subtree_sums(parent: list[int], weight: list[int], values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over each node's subtree, by centroid decomposition of a forest.

    ``parent`` is -1 at a root. ``weight`` falls from parent to child and guides the choice of centroids.
    """
    n, weight = len(parent), list(weight)
    children: list[list[int]] = [[] for _ in range(n)]
    for node, above in enumerate(parent):
        if above >= 0:
            children[above].append(node)
    taken, order, open_ = [n] * n, [], [node for node in range(n) if parent[node] < 0]
    while open_:
        top = node = open_.pop()
        while True:  # walk down while one part below holds half of the weight
            below = max((c for c in children[node] if taken[c] == n), key=weight.__getitem__, default=None)
            if below is None or 2 * weight[below] < weight[top]:
                break
            node = below
        taken[node] = len(order)
        order.append((node, top))
        open_ += [c for c in children[node] if taken[c] == n]
        if node != top:
            lost, above = weight[node], node
            while above != top:
                above = parent[above]
                weight[above] -= lost
            open_.append(top)
    sums = values.copy()
    for node, top in reversed(order):  # the parts below a centroid were taken later, so they are complete
        for c in children[node]:
            if taken[c] > taken[node]:
                sums[node] += sums[c]
        above = node
        while above != top:
            above = parent[above]
            sums[above] += sums[node]
    return sums


VALUES = ["leaves", "saved"]
NODE = ["conv", "depth", "parent_conv", "parent_depth"]


def _summed(part: pd.DataFrame) -> pd.DataFrame:
    """Subtree sums inside each of several whole components."""
    at = {key: k for k, key in enumerate(zip(part["conv"], part["depth"]))}
    root = ((part["conv"] == part["top_conv"]) & (part["depth"] == part["top_depth"])).tolist()
    parent = [-1 if top else at[key] for top, key in zip(root, zip(part["parent_conv"], part["parent_depth"]))]
    sums = subtree_sums(parent, part["weight"].tolist(), part[VALUES].to_numpy(np.int64))
    return part[NODE].assign(root=root, **dict(zip(VALUES, sums.T)))


def _solved(nodes: DataFrame, unit: int) -> DataFrame:
    """Components dealt to groups of about ``unit`` nodes, each group solved in one task."""
    groups = nodes.count() // unit + 1
    dealt = nodes.withColumn("_group", F.pmod(F.xxhash64("top_conv", "top_depth"), F.lit(groups)))
    return stored(dealt.groupBy("_group").applyInPandas(_summed, (
        "conv long, depth long, parent_conv long, parent_depth long, root boolean, leaves long, saved long")))


def _hung(nodes: DataFrame, below: DataFrame) -> DataFrame:
    """Add the totals of whole components to the nodes that they hang from."""
    below = below.groupBy(F.col("parent_conv").alias("conv"), F.col("parent_depth").alias("depth")).agg(*[F.sum(v).alias(f"_{v}") for v in VALUES])
    return nodes.join(below, ["conv", "depth"], "left").withColumns(
        {v: F.col(v) + F.coalesce(f"_{v}", F.lit(0)) for v in VALUES}).drop(*[f"_{v}" for v in VALUES])


def subtree_totals(nodes: DataFrame, tops: DataFrame, unit: int = UNIT) -> DataFrame:
    """``VALUES`` summed over the subtree of every node of ``nodes`` (``NODE``, ``weight``, ``VALUES``).

    ``weight`` falls from parent to child. A component is what hangs together with one quotient ("band") of
    weight by ``unit``: whole subtrees for band 0, single chains above it, as two children cannot both keep
    their parent's band. ``tops`` gives for every conversation and band where that component begins.
    """
    band = F.floor(F.col("weight") / unit)
    split = stored(nodes.withColumn("band", band).join(tops, ["conv", "band"]))
    light = _solved(split.filter("band = 0"), unit)
    heavy = split.filter("band > 0")
    if heavy.isEmpty():
        return light.select("conv", "depth", *VALUES)
    heavy = stored(_hung(heavy, light.filter("root and parent_conv is not null")))
    above = heavy.select(F.col("conv").alias("parent_conv"), F.col("depth").alias("parent_depth"),
                         F.col("top_conv").alias("above_conv"), F.col("top_depth").alias("above_depth"))
    entries = stored(heavy.filter("conv = top_conv and depth = top_depth").select(*NODE).join(above, ["parent_conv", "parent_depth"], "left"))
    parts = heavy.groupBy(F.col("top_conv").alias("conv"), F.col("top_depth").alias("depth")).agg(
        F.first("band").alias("weight"), *[F.sum(v).alias(v) for v in VALUES])
    contracted = parts.join(entries, ["conv", "depth"]).select(
        "conv", "depth", F.col("above_conv").alias("parent_conv"), F.col("above_depth").alias("parent_depth"), "weight", *VALUES)
    totals = subtree_totals(contracted, _wider(tops, F.floor(F.col("band") / unit)), unit)
    hanging = entries.filter("parent_conv is not null").select(*NODE).join(totals, ["conv", "depth"])
    chains = _solved(_hung(heavy, hanging), unit)
    return light.select("conv", "depth", *VALUES).unionByName(chains.select("conv", "depth", *VALUES))


def _wider(tops: DataFrame, band: Column) -> DataFrame:
    """The first beginning of each conversation's turns in one wider band."""
    first = F.min(F.struct("top_depth", "top_conv")).alias("_top")
    return tops.groupBy("conv", band.alias("band")).agg(first).select("conv", "band", "_top.*")


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's id list, whose pieces come in order and may fill many batches."""
    node, digest = None, None
    for batch in batches:
        done = []
        for conv, depth, ids in zip(batch["conv"], batch["depth"], batch["ids"]):
            if (conv, depth) == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (conv, depth), hashlib.sha256(ids.encode())
        yield pd.DataFrame(done, columns=["conv", "depth", "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=["conv", "depth", "ends_sha256"])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, conv: str = "conv_id", turn: str = "turn",
                      role: str = "role", text: str = "text", unit: int = UNIT) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``conv_id`` is the smallest conversation that begins so, ``depth`` the number of turns, ``parent_conv_id``
    the conversation of the sequence without its last turn (null for the empty one). ``n_convs`` conversations
    begin so; ``n_children`` sequences are one turn longer. Over the node's subtree, ``n_leaves`` counts the
    sequences that no conversation goes on from, and ``saved_chars`` sums the characters that need not be read
    again when each node's last turn is computed once. ``ends_sha256`` is the SHA-256 of the ids of the
    conversations that end here, in rising order and joined by commas.

    Turns are ordered by ``turn`` (null first), then role and text; a null role or text counts as empty and a
    repeated row is a turn of its own. Rows without a conversation id are left out. ``conversations`` may
    list ids (in a column ``conv``) that have no turns. No conversations give no rows.
    """
    filled = turns.filter(F.col(conv).isNotNull()).select(
        F.col(conv).cast("long").alias("conv"), F.col(turn).alias("turn"), *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n)
                                                                             for c, n in ((role, "role"), (text, "text"))])
    placed = with_positions(filled, "conv", by_turn("turn", "role", "text")).select(
        "conv", (F.col("position") + 1).alias("depth"), "size", F.length("text").cast("long").alias("chars"),
        F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary")).alias("digest"))
    placed = stored(placed)
    sizes = placed.filter("depth = 1").select("conv", "size")
    if conversations is not None:
        sizes = sizes.unionByName(conversations.filter(F.col(conv).isNotNull()).select(F.col(conv).cast("long").alias("conv"), F.lit(0).cast("long").alias("size")))
        sizes = sizes.groupBy("conv").agg(F.max("size").alias("size"))
    zero = F.lit(0).cast("long")
    roots = sizes.select("conv", zero.alias("depth"), "size", zero.alias("chars"), F.lit("").alias("digest"))
    begun = stored(_beginnings(placed.unionByName(roots)))

    found = begun.groupBy("key").agg(F.min("conv").alias("owner"), F.count("*").alias("n_convs"), F.sum(F.col("size") - F.col("depth") + 1).alias("weight"))
    paths = stored(join_counted(begun, found, ["key"], "n_convs", begun.count()).drop("key"))
    before = paths.select("conv", (F.col("depth") + 1).alias("depth"), F.col("owner").alias("parent_conv"))
    own = paths.filter("conv = owner").select("conv", "depth", "n_convs", "weight", "chars").join(before, ["conv", "depth"], "left")
    own = stored(own.withColumn("parent_depth", F.when(F.col("parent_conv").isNotNull(), F.col("depth") - 1)))
    children = own.filter("parent_conv is not null").groupBy(F.col("parent_conv").alias("conv"), F.col("parent_depth").alias("depth")).agg(
        F.count("*").alias("n_children"))
    nodes = stored(own.join(children, ["conv", "depth"], "left").fillna(0, ["n_children"])
                   .withColumn("leaves", (F.col("n_children") == 0).cast("long")).withColumn("saved", (F.col("n_convs") - 1) * F.col("chars")))

    tops = _wider(paths.select("conv", F.col("weight").alias("band"), F.col("depth").alias("top_depth"), F.col("owner").alias("top_conv")),
                  F.floor(F.col("band") / unit))
    totals = subtree_totals(nodes.select(*NODE, "weight", *VALUES), tops, unit)
    pieces = (paths.filter("depth = size").groupBy(F.col("owner").alias("conv"), "depth", F.floor(F.col("conv") / ID_BLOCK).alias("_block"))
              .agg(F.array_join(F.transform(F.sort_array(F.collect_list(paths["conv"])), lambda c: c.cast("string")), ",").alias("ids")))
    ends = (pieces.repartition("conv", "depth").sortWithinPartitions("conv", "depth", "_block").select("conv", "depth", "ids")
            .mapInPandas(_digests, "conv long, depth long, ends_sha256 string"))
    return (nodes.select("conv", "depth", "parent_conv", "n_convs", "n_children").join(totals, ["conv", "depth"]).join(ends, ["conv", "depth"], "left")
            .select(F.col("conv").alias("conv_id"), "depth", F.col("parent_conv").alias("parent_conv_id"), "n_convs", "n_children",
                    F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_chars"),
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
