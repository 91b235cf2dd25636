"""Quality rules for documents, with lines that recur across a host's documents.

Lines that many documents of one host repeat (menus, notices, licence lines) are not
content. Lines are normalised and hashed, counted once per document and host, and
removed above a limit; a document that loses too much of its text is rejected.

A text and its exact copies are one document here: a good article that a host publishes a
thousand times must not turn its own lines into boilerplate. Texts that differ anywhere are
different documents, for pages made of one template differ in little else than a line.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcraft.llm.storage import small_batches
from shiftcraft.llm.words import BASE, Words, mix, release_memory, text_blocks, windows
from shiftcraft.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_DOCUMENTS = 20   # documents of a host that may share a line before it counts as boilerplate
MAX_REMOVED = 0.5    # share of its words a document may lose with removed lines
MIN_WORDS = 50
MAX_REPEATED = 0.5   # share of words in repeated runs of three
SYMBOLS = b"#*$%&|<>"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MEASURES = "struct<" + ",".join(f"{c}:long" for c in COUNTS) + ",lines:array<struct<line:long,words:long,number:int>>>"


def repeated_words(words: np.ndarray) -> int:
    """Words that lie in a run of three words found at least twice, the first time included."""
    runs = windows(words, 3)
    order = np.argsort(runs)
    same = runs[order][1:] == runs[order][:-1]
    again = np.zeros(len(runs), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k:len(runs) + k] |= again
    return int(covered.sum())


def line_table(words: np.ndarray, line_of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines that hold words: their numbers, normalised hashes (case and spacing ignored) and word counts."""
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    first = np.flatnonzero(np.concatenate(([True], line_of[1:] != line_of[:-1])))
    sizes = np.diff(np.append(first, len(words)))
    place = (np.arange(len(words)) - np.repeat(first, sizes)).astype(np.uint64)
    hashes = np.add.reduceat(mix(words + place * np.uint64(BASE)), first)
    return line_of[first], hashes.view(np.int64), sizes


def measure(texts: list[bytes]) -> Iterator[tuple[list[int], np.ndarray, np.ndarray, np.ndarray]]:
    """For each text the ``COUNTS``, and the hashes, words and numbers of its lines."""
    leads = np.ones(256, np.int64)  # bytes that begin a character other than a blank
    leads[0x80:0xC0] = 0
    leads[[0x20, *range(0x09, 0x0E)]] = 0
    exact, folded = Words(texts, fold_case=False), Words(texts).hashes
    for i, raw in enumerate(texts):
        data, at = np.frombuffer(raw, np.uint8), exact.of(i)
        bytes_seen = np.bincount(data, minlength=256)
        breaks = np.flatnonzero(data == 10)
        line_of = np.searchsorted(breaks, exact.starts[at] - exact.text_starts[i])
        numbers, hashes, sizes = line_table(folded[at], line_of)
        edges = np.concatenate(([0], breaks + 1, [len(raw) + 1]))
        full = [raw[edges[k]:edges[k + 1] - 1] for k in numbers]
        yield ([len(exact.hashes[at]), int(bytes_seen @ leads), int(bytes_seen[list(SYMBOLS)].sum()),
                len(full) - len(set(full)), repeated_words(exact.hashes[at])], hashes, sizes, numbers)


def _measures(texts: pa.Array) -> pa.Array:
    """``MEASURES`` of each text. A block of texts is measured at a time, and lines are kept as plain arrays."""
    counts, lines, words, places, sizes = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [0]
    for _, block in text_blocks((t.as_py() for t in texts)):
        for found, hashes, lengths, numbers in measure(block):
            counts.append(found)
            lines.append(hashes)
            words.append(lengths)
            places.append(numbers.astype(np.int32))
            sizes.append(len(hashes))
    items = pa.StructArray.from_arrays([pa.array(np.concatenate(c)) for c in (lines, words, places)], names=["line", "words", "number"])
    table = np.array(counts, np.int64).reshape(-1, len(COUNTS))
    del counts, lines, words, places
    release_memory()
    return pa.StructArray.from_arrays([*map(pa.array, table.T), pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), items)],
                                      names=[*COUNTS, "lines"])


def judge_documents(docs: DataFrame, key: str = "doc_id", host: str = "source", text: str = "text",
                    max_documents: int = MAX_DOCUMENTS, max_removed: float = MAX_REMOVED) -> DataFrame:
    """One row per input row: ``key``, ``text_hash``, the counts, ``base_failed``, ``removed_words``, ``removed_lines``, ``kept``.

    ``removed_lines`` has the numbers of the lines that the host repeats, from 0; it is null if there are none.
    A null or empty text has no words and fails. Null hosts count as one host. Repeated
    rows get a verdict each and count as one document. Documents that fail the base rules
    count for the lines of their host like all others. Each
    line is first made distinct per document and then counted, so the rows of a line found
    everywhere are spread over all tasks.
    """
    measures = F.arrow_udf(_measures, MEASURES)
    rows = docs.select(F.col(key), F.col(host).cast("string").alias("_host"), F.xxhash64(text).alias("text_hash"),
                       measures(F.col(text).cast("string")).alias("_m"))
    rows = rows.select(key, "_host", "text_hash", "_m.*")
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    with small_batches(docs.sparkSession):
        rows = materialize(rows.withColumn("base_failed", failed).withColumn("_row", F.monotonically_increasing_id()))

    lines = rows.select("_row", F.coalesce("_host", F.lit("")).alias("_host"), "text_hash", F.inline("lines"))
    frequent = (lines.select("_host", "line", "text_hash").distinct().groupBy("_host", "line").count()
                .filter(F.col("count") > max_documents).select("_host", "line"))
    removed = (lines.select("_row", "_host", "line", "words", "number").join(frequent, ["_host", "line"]).groupBy("_row")
               .agg(F.sum("words").alias("removed_words"), F.collect_list("number").alias("removed_lines")))
    lost = F.coalesce("removed_words", F.lit(0))
    return (rows.drop("lines", "_host").join(removed, "_row", "left")
            .withColumn("removed_words", lost)
            .withColumn("kept", ~F.col("base_failed") & (lost <= max_removed * F.col("n_words")))
            .drop("_row"))


def clean_documents(docs: DataFrame, key: str = "doc_id", host: str = "source", text: str = "text", **limits) -> DataFrame:
    """The documents that pass, without the lines their host repeats; all columns and their order stay."""
    verdicts = judge_documents(docs, key, host, text, **limits).filter("kept").select(
        F.col(key).alias("_key"), F.col("text_hash").alias("_text_hash"), F.col("removed_lines").alias("_removed_lines")).dropDuplicates(["_key", "_text_hash"])
    passed = docs.join(verdicts, docs[key].eqNullSafe(F.col("_key")) & (F.xxhash64(docs[text]) == F.col("_text_hash")))
    left = F.filter(F.split(text, "\n"), lambda line, number: ~F.array_contains("_removed_lines", number))
    shorter = F.when(F.col("_removed_lines").isNull(), F.col(text)).otherwise(F.array_join(left, "\n"))
    return passed.withColumn(text, shorter).select(*docs.columns)
