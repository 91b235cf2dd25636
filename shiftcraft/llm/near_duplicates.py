"""Near-duplicate documents by MinHash, with sequential Bayesian verification.

Documents are sets of word shingles. Equal sets are joined first. MinHash signatures of
the distinct sets are cut into bands; sets that share a band are candidates. A candidate
pair is judged on its signatures batch by batch: it is dropped as soon as the posterior
probability of a similarity at the threshold falls below a chosen miss probability
(Satuluri and Parthasarathy, 2012). Survivors are compared on their full sets.

Large groups never become all their pairs. Every set of a band is first compared with the
band's smallest document, which links most of a group of copies. Only sets that are still
apart after that are compared with the others of their band, in blocks of bounded size:
first on signatures, then exactly. A comparison leaves its task only where it finds a link.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftcraft.llm.components import smallest_reachable
from shiftcraft.llm.id_sets import with_ids
from shiftcraft.llm.storage import stored
from shiftcraft.llm.words import Words, mix, powers, release_memory, text_blocks, windows
from shiftcraft.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WIDTH = 5          # words in a shingle
VALUES = 126       # length of a signature
UNSHARED = 1e-4    # probability that a pair at the threshold shares no band
BATCH = 18         # signature values compared before each decision
MISS = 1e-6        # posterior probability at which a pair is given up
BLOCK = 1024       # sets of one band that are compared at once


def shingle_sets(texts: Iterable[str | None], width: int = WIDTH) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle, an empty one has none."""
    for _, block in text_blocks(texts):
        words = Words(block)
        for i in range(len(block)):
            own = words.hashes[words.of(i)]
            yield np.unique(windows(own, min(width, len(own)) or 1) + np.uint64(len(own) if len(own) < width else 0))


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of each of ``VALUES`` hash functions over the set."""
    factors = mix(powers(0xD6E8FEB86659FD93, VALUES + 1)[1:]) | np.uint64(1)
    least = np.full(len(factors), np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(shingles), 512):
        part = shingles[at:at + 512]
        least = np.minimum(least, ((part[None, :] * factors[:, None]) >> np.uint64(32)).astype(np.uint32).min(axis=1))
    return least


def _sketches(texts: pa.Array) -> pa.Array:
    rows = []
    for s in shingle_sets(t.as_py() for t in texts):
        digest = int((mix(s + np.uint64(1)).sum(dtype=np.uint64)).view(np.int64)) if len(s) else 0
        rows.append((len(s), digest, int(np.bitwise_xor.reduce(mix(s)).view(np.int64)) if len(s) else 0,
                     signature(s).astype("<u4").tobytes() if len(s) else None))
    columns = list(zip(*rows)) or [()] * 4
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    sketches = pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["n", "sum", "xor", "signature"])
    del rows, columns
    release_memory()
    return sketches


def _shingles(texts: pa.Array) -> pa.Array:
    sets = pa.array([s.view(np.int64) for s in shingle_sets(t.as_py() for t in texts)], pa.list_(pa.int64()))
    release_memory()
    return sets


def band_rows(threshold: float) -> int:
    """The most signature values in a band with which pairs at the threshold still meet."""
    return max(r for r in range(1, 13) if r == 1 or (1 - threshold ** r) ** (VALUES // r) <= UNSHARED)


def least_matches(threshold: float, miss: float = MISS) -> np.ndarray:
    """For each batch, the fewest equal signature values at which a pair stays in.

    With a uniform prior the similarity after m matches in n values is Beta(m + 1, n - m + 1);
    its mass above the threshold is a binomial sum.
    """
    limits = []
    for n in range(BATCH, VALUES + 1, BATCH):
        mass, term, limit = 0.0, (1 - threshold) ** (n + 1), n
        for m in range(n + 1):  # P(Beta(m+1, n-m+1) > t) = P(Binomial(n+1, t) <= m)
            mass += term
            if mass >= miss:
                limit = m
                break
            term *= (n + 1 - m) / (m + 1) * threshold / (1 - threshold)
        limits.append(limit)
    return np.array(limits)


def surviving(left: np.ndarray, right: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Positions of the pairs (rows of two signature tables) that no batch rules out."""
    alive, equal = np.arange(len(left)), np.zeros(len(left), np.int64)
    for k, limit in enumerate(limits):
        part = slice(k * BATCH, (k + 1) * BATCH)
        equal = equal + (left[alive, part] == right[alive, part]).sum(axis=1)
        stay = equal >= limit
        alive, equal = alive[stay], equal[stay]
    return alive


def _likely(threshold: float):
    limits = least_matches(threshold)

    def judge(left: pa.Array, right: pa.Array) -> pa.Array:
        out = np.zeros(len(left), bool)
        if len(left):
            a, b = (np.frombuffer(b"".join(x.to_pylist()), "<u4").reshape(len(x), -1) for x in (left, right))
            out[surviving(a, b, limits)] = True
        return pa.array(out)
    return F.arrow_udf(judge, "boolean")


def _apart(threshold: float):
    """Compare two blocks of one band: sets still apart against all others.

    Sets are given by how they differ from the band's hub, which is little for copies and
    still tells exactly what two of them share. One link per set and component is handed on.
    """
    limits, percent = least_matches(threshold), round(100 * threshold)

    def shared(lists: np.ndarray, hits: np.ndarray, own: np.ndarray) -> np.ndarray:
        """How many values of each hit's list are in ``own``."""
        owner = np.repeat(np.arange(len(hits)), [len(lists[j]) for j in hits])
        return np.bincount(owner, np.isin(np.concatenate([lists[j] for j in hits]), own), len(hits))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        table = np.frombuffer(b"".join(group["signature"]), "<u4").reshape(len(group), -1)
        ids, component, n, n_hub = (group[c].to_numpy() for c in ("set_id", "component", "n", "n_hub"))
        extra, missing = group["extra"].to_numpy(), group["missing"].to_numpy()
        n_missing = np.array([len(m) for m in missing])
        apart, others = np.flatnonzero(group["apart"].to_numpy()), np.flatnonzero(~group["apart"].to_numpy())
        found = []
        for i in apart:
            rest = others[component[others] != component[i]]
            hits = rest[surviving(np.broadcast_to(table[i], (len(rest), table.shape[1])), table[rest], limits)]
            if len(hits):
                common = (n_hub[i] - n_missing[i] - n_missing[hits] + shared(missing, hits, missing[i]) + shared(extra, hits, extra[i]))
                hits = hits[100 * common >= percent * (n[i] + n[hits] - common)]
                found += [(ids[i], ids[hits[k]]) for k in np.unique(component[hits], return_index=True)[1]]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")
    return compare


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.85) -> DataFrame:
    """One row per document: ``key``, ``n_shingles``, ``component_id`` and ``kept`` (true for the smallest key of a group).

    Documents are linked when the Jaccard similarity of their 5-word shingle sets is at least
    ``threshold`` (whole percent); a group is what links connect. Letters A-Z are folded. A
    document without words links with nothing. ``key`` must be an integer; rows that repeat a
    key count as one document if their texts are equal, and else share the key's group.
    """
    texts = docs.select(F.col(key).cast("long").alias("_id"), F.col(text).cast("string").alias("_text"))
    sketches = stored(texts.select("_id", F.arrow_udf(_sketches, "struct<n:long,sum:long,xor:long,signature:binary>")(
        F.col("_text")).alias("s")).select("_id", "s.*"))

    same = ["n", "sum", "xor"]
    smallest = sketches.filter("n > 0").groupBy(*same).agg(F.min("_id").alias("set_id"))
    members = materialize(sketches.drop("signature").join(smallest, same, "left")
                          .select("_id", "n", F.coalesce("set_id", "_id").alias("set_id")))
    sets = materialize(sketches.filter("n > 0").join(smallest.select(F.col("set_id").alias("_id"), *same), ["_id", *same], "left_semi")
                       .select(F.col("_id").alias("set_id"), "signature").dropDuplicates(["set_id"]))

    rows = band_rows(threshold)
    bands = F.transform(F.sequence(F.lit(0), F.lit(VALUES // rows - 1)),
                        lambda i: F.xxhash64(i, F.substring("signature", i * 4 * rows + 1, F.lit(4 * rows))))
    banded = sets.select("set_id", F.explode(bands).alias("band"))
    shared = banded.groupBy("band").agg(F.min("set_id").alias("hub"), F.count("*").alias("size")).filter("size > 1")
    banded = materialize(banded.join(shared, "band"))

    # The full sets of all candidates, taken from their texts once.
    full = stored(with_ids(texts.withColumnRenamed("_id", "set_id"), banded.select("set_id"), "set_id").dropDuplicates(["set_id"])
                  .select("set_id", F.arrow_udf(_shingles, "array<long>")(F.col("_text")).alias("shingles")))
    whole = lambda name, column: full.select(F.col("set_id").alias(name), F.col("shingles").alias(column))

    signed = lambda name, column: sets.select(F.col("set_id").alias(name), F.col("signature").alias(column))
    first = (banded.filter("set_id != hub").select(F.col("hub").alias("a"), F.col("set_id").alias("b")).distinct()
             .join(signed("b", "y"), "b").join(signed("a", "x"), "a")
             .filter(_likely(threshold)(F.col("x"), F.col("y"))).select("a", "b"))
    common, percent = F.size(F.array_intersect("x", "y")), round(100 * threshold)
    links = materialize(materialize(first).join(whole("b", "y"), "b").join(whole("a", "x"), "a")
                        .filter(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b"))
    found = smallest_reachable(links)

    labelled = banded.join(found, banded["set_id"] == found["node"], "left").select(
        "band", "hub", "size", "set_id", F.coalesce("component", "set_id").alias("component"))
    hub_of = found.select(F.col("node").alias("hub"), F.col("component").alias("main"))
    labelled = labelled.join(hub_of, "hub", "left").withColumn("apart", F.col("component") != F.coalesce("main", "hub"))
    apart = labelled.groupBy("band").agg(F.count_if("apart").alias("n_apart")).filter("n_apart > 0")
    labelled = materialize(labelled.join(apart, "band"))
    differences = (labelled.select("hub", "set_id").distinct().join(whole("set_id", "x"), "set_id").join(whole("hub", "h"), "hub")
                   .select("hub", "set_id", F.size("x").alias("n"), F.size("h").alias("n_hub"),
                           F.array_except("x", "h").alias("extra"), F.array_except("h", "x").alias("missing")))
    spread = labelled.join(differences.join(sets, "set_id"), ["hub", "set_id"])
    columns = ["band", "set_id", "component", "signature", "n", "n_hub", "extra", "missing"]
    block = lambda n: F.ceil(F.col(n) / BLOCK)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), block(n) - 1))
    askers = spread.filter("apart").select(*columns, F.lit(True).alias("apart"),
                                           F.pmod(F.xxhash64("set_id"), block("n_apart")).alias("p"), every("size").alias("q"))
    asked = spread.select(*columns, F.lit(False).alias("apart"),
                          every("n_apart").alias("p"), F.pmod(F.xxhash64("set_id"), block("size")).alias("q"))
    later = askers.union(asked).groupBy("band", "p", "q").applyInPandas(_apart(threshold), "a long, b long")
    links = links.union(later)

    groups = smallest_reachable(links).withColumnRenamed("node", "set_id")
    grouped = members.join(groups, "set_id", "left").select(
        F.col("_id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "set_id").alias("component_id"))
    return grouped.withColumn("kept", F.col(key) == F.col("component_id"))


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """One row of each group stays, the one with the smallest key; documents without words stay too.

    Rows are told apart by a number of their own, so keys may be null (they come last) or repeat.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = near_duplicate_groups(rows, "_row", text, threshold).select("_row", "component_id")
    order = F.struct(F.col(key).isNull().alias("_none"), F.col(key).alias("_key"), "_row")
    kept = rows.select("_row", order.alias("_order")).join(groups, "_row").groupBy("component_id").agg(
        F.min("_order").alias("_least"))
    return with_ids(rows, kept.select("_least._row"), "_row").select(*docs.columns)
