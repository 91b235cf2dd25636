"""Substring dedup: passages that other documents repeat are removed, the first copy stays.

Texts are cut into sentences and every run of several consecutive sentences is hashed. Where
sentences are short, a run takes in as many more as it needs to hold enough words, so lists,
verse and dialogue are covered like prose. Runs are joined across the whole collection; a sentence is removed when a run that covers it
occurred before (in an earlier document, or earlier in the same one).

A sentence ends at a full stop, question or exclamation mark or at a line end. Text that
goes on without them is cut after words chosen by their own hash, so copies of a passage
are cut alike wherever they stand. In text without spaces the full stops of Chinese and Japanese
end a sentence too, and a long stretch counts as several words.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcraft.llm.hot_keys import join_counted
from shiftcraft.llm.storage import small_batches, stored
from shiftcraft.llm.words import BASE, Words, mix, powers, release_memory, text_blocks
from shiftcraft.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RUN = 3            # consecutive sentences in a run, at least
MIN_WORDS = 20     # a run with fewer words proves nothing, so it grows
WORD_BYTES = 24    # a longer word counts once for each so many bytes
LONG_SENTENCE = 16   # words after which a sentence may be cut by hash
CUT_EVERY = 4        # one word in so many is a cut there
# Full stops that no space follows, and what stands for them in as many bytes.
STOPS = [("。".encode(), b".  "), ("！".encode(), b"!  "), ("？".encode(), b"?  ")]


def spaced(raw: bytes) -> bytes:
    """The text with a blank after every full stop; all other bytes keep their places."""
    for stop, plain in STOPS:
        raw = raw.replace(stop, plain)
    return raw


def sentences(words: Words, i: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of each sentence of text ``i``, as positions in the text's words, and sentence hashes."""
    at = words.of(i)
    hashes, starts, ends = words.hashes[at], words.starts[at], words.ends[at]
    n = len(hashes)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    data = np.frombuffer(words.buffer, np.uint8)
    stop = np.isin(data[ends - 1], np.frombuffer(b".!?", np.uint8))
    low, high = int(starts[0]), int(ends[-1])
    breaks = np.flatnonzero(data[low:high] == 10) + low
    stop[:-1] |= np.searchsorted(breaks, starts[1:]) > np.searchsorted(breaks, starts[:-1])
    first = np.concatenate(([0], np.flatnonzero(stop[:-1]) + 1))
    run = np.arange(n) - np.repeat(first, np.diff(np.append(first, n)))
    stop |= (hashes % np.uint64(CUT_EVERY) == 0) & (run >= LONG_SENTENCE)
    first = np.concatenate(([0], np.flatnonzero(stop[:-1]) + 1))
    place = np.arange(n) - np.repeat(first, np.diff(np.append(first, n)))
    return first, np.add.reduceat(mix(hashes + place.astype(np.uint64) * np.uint64(BASE)), first)


def runs_of(words: Words, i: int, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First sentence of each run of text ``i`` and the sentence after its last, in text order.

    From every sentence the shortest run that begins there, and the shortest that ends there:
    together they cover each sentence of any passage that is long enough to hold a run.
    """
    at, n = words.of(i), len(first)
    if n < RUN:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    weights = np.maximum((words.ends[at] - words.starts[at]) // WORD_BYTES, 1)
    before = np.concatenate(([0], np.cumsum(np.add.reduceat(weights, first))))
    begin = np.arange(n)
    end = np.maximum(begin + RUN, np.searchsorted(before, before[:-1] + MIN_WORDS))
    last = np.arange(1, n + 1)
    back = np.minimum(last - RUN, np.searchsorted(before, before[1:] - MIN_WORDS, "right") - 1)
    both = np.unique(np.concatenate(((begin * (n + 1) + end)[end <= n], (back * (n + 1) + last)[back >= 0])))
    return both // (n + 1), both % (n + 1)


def _runs(texts: pa.Array) -> pa.Array:
    """Hash of each run of sentences, in the order of ``runs_of``."""
    out, up, down = [], powers(BASE, 1), powers(pow(BASE, -1, 1 << 64), 1)
    for _, block in text_blocks((t.as_py() for t in texts)):
        words = Words([spaced(raw) for raw in block])
        for i in range(len(block)):
            first, hashes = sentences(words, i)
            begin, end = runs_of(words, i, first)
            if len(hashes) > len(up):
                up, down = powers(BASE, 2 * len(hashes)), powers(pow(BASE, -1, 1 << 64), 2 * len(hashes))
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * up[:len(hashes)], dtype=np.uint64)))
            out.append(mix((sums[end] - sums[begin]) * down[begin]).view(np.int64))
    hashed = pa.array(out, pa.list_(pa.int64()))
    del out, up, down
    release_memory()
    return hashed


def _cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """The text without the sentences that the numbered runs cover, and the words removed."""
    cleaned, removed = [], []
    for text, covered in zip((t.as_py() for t in texts), (r.as_py() for r in runs)):
        gone = 0
        if text and covered:
            raw = text.encode("utf-8", "surrogatepass")
            words = Words([spaced(raw)])
            first, _ = sentences(words, 0)
            opened = np.zeros(len(first) + 1, np.int64)
            for edges, step in zip(runs_of(words, 0, first), (1, -1)):
                np.add.at(opened, edges[covered], step)
            drop = np.cumsum(opened)[:-1] > 0
            begin = np.append(words.starts[first], len(raw))
            begin[0] = 0
            sizes = np.diff(np.append(first, len(words.hashes)))
            gone = int(sizes[drop].sum())
            text = b"".join(raw[begin[k]:begin[k + 1]] for k in np.flatnonzero(~drop)).decode("utf-8", "surrogatepass")
        cleaned.append(text)
        removed.append(gone)
    return pa.StructArray.from_arrays([pa.array(cleaned, pa.string()), pa.array(removed, pa.int64())], names=["text", "removed_words"])


def without_repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", removed: str = "removed_words") -> DataFrame:
    """Every input row with its text cut, and how many words went.

    The first copy is the one with the smallest key, then the earliest in the text. Null and
    empty texts stay as they are. Rows that repeat a key and its text are one document and
    keep the same text. Counting combines before the shuffle, so a passage that stands in a
    third of all documents costs one row per task there, and the join sends its first place to all tasks.
    """
    docs = docs.drop(removed)
    body = F.col(text).cast("string")
    with small_batches(docs.sparkSession):
        hashed = materialize(docs.select(F.col(key).alias("_key"), F.xxhash64(body).alias("_hash"),
                                         F.arrow_udf(_runs, "array<long>")(body).alias("_runs")))
    runs = (hashed.select("_key", "_hash", F.posexplode("_runs").alias("_at", "_run"))
            .select("_run", F.struct("_key", "_hash", "_at").alias("_place")))
    repeated = stored(runs.groupBy("_run").agg(F.min("_place").alias("_first"), F.count("*").alias("_n")).filter("_n > 1"))
    total = repeated.agg(F.sum("_n")).first()[0] or 0
    later = (join_counted(runs, repeated, ["_run"], "_n", total).filter("_place != _first")
             .groupBy("_place._key", "_place._hash").agg(F.collect_set("_place._at").alias("_covered")))
    joined = docs.join(later, docs[key].eqNullSafe(F.col("_key")) & (F.xxhash64(body) == F.col("_hash")), "left")
    covered = F.col("_covered").isNotNull()   # other texts stay out of Python
    cut = F.when(covered, F.arrow_udf(_cut, "struct<text:string,removed_words:long>")(F.when(covered, body), F.col("_covered")))
    kept = [F.coalesce(F.col("_cut.text"), body).alias(text) if c == text else F.col(c) for c in docs.columns]
    return joined.withColumn("_cut", cut).select(*kept, F.coalesce("_cut.removed_words", F.lit(0)).alias(removed))
