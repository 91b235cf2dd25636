"""Token counts without token ids.

A tokenizer that drops white space splits a text into words and each word into pieces, on its
own. So pieces are counted once per distinct word of the whole collection, joined to the
frequencies of words in documents, and added up.

A row per document and word would take several times the space of the texts. So documents are
taken in blocks. A block numbers its distinct words, and each document keeps the numbers and
frequencies of its words, packed. Only the blocks' lists of words are shuffled by word, many to a
row, for their pieces to be counted. The counts go back to the block, whose documents look them up.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcraft.llm.worker_tokenizer import worker_tokenizer

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 24 << 20      # text that one block describes, or one longer text
BUCKETS = 1 << 12           # groups that all words are dealt to; a task holds the distinct words of one
SLICE = 1 << 10             # documents handed on at once
# A row holds words of a bucket (spellings by line, and their numbers) or a document (id, n_bytes, the
# numbers of its words in rising order as steps, and how often each occurs).
FREQUENCIES = "block long, bucket int, spellings binary, numbers binary, id long, n_bytes long, steps binary, times binary"
COUNTED = "block long, numbers binary, pieces binary"
TOTALS = "id long, n_bytes long, n_tokens long"


def drops_white_space(tokenizer) -> bool:
    """Whether a text's tokens are those of its words, one after another."""
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    return ids(" a\n b, ") == ids("a") + ids("b,")


def _batch(columns: dict[str, list], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    """A record batch of all ``types``; columns that are not given are null."""
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([pa.array(columns[c], t) if c in columns else pa.nulls(n, t) for c, t in types.items()], names=list(types))


ROW = {"block": pa.int64(), "bucket": pa.int32(), "spellings": pa.binary(), "numbers": pa.binary(), "id": pa.int64(),
       "n_bytes": pa.int64(), "steps": pa.binary(), "times": pa.binary()}


def _packed(numbers) -> bytes:
    return np.asarray(numbers).astype("<u4").tobytes()


def _unpacked(numbers: bytes) -> np.ndarray:
    return np.frombuffer(numbers, "<u4").astype(np.int64)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the words of each block of documents and describe the documents by them.

    The third column is the partition, which makes block numbers the same whenever a partition is read again.
    """
    block, size = None, 0
    numbers: dict[bytes, int] = {}
    rows: dict[str, list] = {c: [] for c in ("id", "n_bytes", "steps", "times")}

    def documents() -> pa.RecordBatch:
        made = _batch({"block": [block] * len(rows["id"]), **rows}, ROW)
        for column in rows.values():
            column.clear()
        return made

    def words() -> pa.RecordBatch:
        spelling = np.array(list(numbers), object)
        bucket = np.fromiter((zlib.crc32(w) % BUCKETS for w in numbers), np.int64, len(numbers))
        order = np.argsort(bucket, kind="stable")
        used, first = np.unique(bucket[order], return_index=True)
        parts = np.split(order, first[1:]) if len(order) else []
        return _batch({"block": [block] * len(parts), "bucket": used, "spellings": [b"\n".join(spelling[part]) for part in parts],
                       "numbers": [_packed(part) for part in parts]}, ROW)

    for batch in batches:
        if block is None and batch.num_rows:
            block = batch.column(2)[0].as_py() << 24
        for id_, text in zip(batch.column(0), batch.column(1)):
            raw = text.as_py() or b""
            found = raw.split()  # at the space and 0x09-0x0D alone
            places = np.sort(np.fromiter((numbers.setdefault(w, len(numbers)) for w in found), np.int64, len(found)))
            first = np.flatnonzero(np.diff(places, prepend=-1))
            rows["id"].append(id_.as_py())
            rows["n_bytes"].append(len(raw))
            rows["steps"].append(_packed(np.diff(places[first], prepend=0)))
            rows["times"].append(_packed(np.diff(first, append=len(places))))
            size += len(raw)
            if len(rows["id"]) >= SLICE:
                yield documents()
            if size >= BLOCK_BYTES:
                yield documents()
                yield words()
                numbers, size, block = {}, 0, block + 1
    if size or rows["id"]:
        yield documents()
        yield words()


def _pieces(tokenizer_json: str):
    """Count the pieces of words, which come bucket by bucket. A word that several blocks hold is counted once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, current, known = worker_tokenizer(tokenizer_json), None, {}
        for batch in batches:
            out = []
            for bucket, spellings in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                if bucket != current:
                    current, known = bucket, {}
                words = spellings.split(b"\n")
                new = [w for w in words if w not in known]
                found = tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in new], add_special_tokens=False)
                known.update((w, len(e.ids)) for w, e in zip(new, found))
                out.append(_packed([known[w] for w in words]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(3), pa.array(out, pa.binary())], names=["block", "numbers", "pieces"])
    return run


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up each document's pieces. A block's counted words come before its documents."""
    current, counted, pieces = None, [], np.zeros(0, np.int64)
    for batch in batches:
        ids, n_bytes, tokens = [], [], []
        for block, numbers, found, id_, length, steps, times in zip(*(c.to_pylist() for c in batch.columns)):
            if block != current:
                current, counted = block, []
            if numbers is not None:
                counted.append((_unpacked(numbers), _unpacked(found)))
                continue
            if counted:
                places = np.concatenate([n for n, _ in counted])
                pieces = np.zeros(len(places), np.int64)
                pieces[places], counted = np.concatenate([p for _, p in counted]), []
            ids.append(id_)
            n_bytes.append(length)
            tokens.append(int(pieces[np.cumsum(_unpacked(steps))] @ _unpacked(times)) if steps else 0)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (ids, n_bytes, tokens)], names=["id", "n_bytes", "n_tokens"])


def count_tokens(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row, without tokens that the library adds.

    Null counts as empty. Repeated rows are counted each. Special strings inside a text are one
    token. The tokenizer must drop white space (ValueError otherwise); its file is read once and
    sent with the tasks. Words are told apart by their spelling. Texts are read twice, for their words and
    for their frequencies, which costs less than keeping both. Documents are known by their place, so ``docs``
    must give the same order each time, as files do.
    """
    from tokenizers import Tokenizer

    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    if not drops_white_space(Tokenizer.from_str(tokenizer_json)):
        raise ValueError(f"{tokenizer_file} keeps white space in its tokens, so words can't be counted on their own")
    rows = docs.select(F.col(key).cast("long"), F.col(text).cast("string").cast("binary"), F.spark_partition_id()).mapInArrow(_frequencies, FREQUENCIES)
    words = rows.filter("bucket is not null").select("block", "bucket", "spellings", "numbers")
    counted = words.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_pieces(tokenizer_json), COUNTED)
    documents = rows.filter("bucket is null").select("block", "numbers", F.lit(None).cast("binary").alias("pieces"), "id", "n_bytes", "steps", "times")
    met = counted.unionByName(documents, allowMissingColumns=True).repartition("block").sortWithinPartitions("block", F.isnull("numbers"))
    return met.mapInArrow(_totals, TOTALS).withColumnRenamed("id", key)
