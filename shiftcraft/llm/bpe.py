"""Encoding texts with a byte-pair tokenizer, and decoding them again, by tree concatenation.

A long text is halved until its parts are short. All parts of a block of documents are
encoded in one parallel call. Neighbouring parts are then joined: a window around the seam is
encoded again, and grown until it agrees exactly with both sides, so the result equals that of
encoding the text at once.

Agreement is judged at the borders of pre-tokens. The tokenizer splits a text from left to
right and looks only a few characters ahead, so from a border found in both the window and the
right side on, both stay equal.

Short texts need no positions, so a faster encoder takes them where it gives the same ids.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from shiftcraft.llm.byte_ranks import same_encoder, worker_encoder
from shiftcraft.llm.worker_tokenizer import worker_tokenizer

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAF = 16_384          # characters encoded at once
WINDOW = 256           # characters on each side of a seam at first
MARGIN = 4             # pre-tokens beside an artificial end that are not trusted
BATCH_CHARS = 1 << 18  # text encoded in one call


class Part:
    """Encoded text from ``start`` to ``end``: token ids, and where pre-tokens begin (character, token)."""

    def __init__(self, start: int, end: int, ids: np.ndarray, chars: np.ndarray, tokens: np.ndarray):
        self.start, self.end, self.ids, self.chars, self.tokens = start, end, ids, chars, tokens


def as_part(encoding, start: int, end: int) -> Part:
    """Positions of an encoding's pre-tokens, from its word numbers and offsets."""
    ids = np.array(encoding.ids, np.uint32)
    if not len(ids):
        return Part(start, end, ids, np.zeros(0, np.int64), np.zeros(0, np.int64))
    words = np.array(encoding.word_ids, float)  # special tokens have none, which is NaN and differs from all
    first = np.flatnonzero(np.concatenate(([True], words[1:] != words[:-1])))
    offsets = encoding.offsets
    return Part(start, end, ids, np.array([offsets[k][0] for k in first.tolist()]) + start, first)


def join(tokenizer, text: str, left: Part, right: Part) -> Part:
    """The encoding of both parts' text as one."""
    reach = WINDOW
    while True:
        trusted = left.chars[:-MARGIN] if len(left.chars) > MARGIN else left.chars[:0]
        k = int(np.searchsorted(trusted, left.end - reach, side="right")) - 1
        begin, head = (int(left.chars[k]), k) if k >= 0 else (left.start, 0)
        end = min(right.start + reach, right.end)
        window = as_part(tokenizer.encode(text[begin:end], add_special_tokens=False), begin, end)
        if end == right.end:
            tail, seam = len(right.chars), len(window.chars)
            break
        shared = np.intersect1d(window.chars[:-MARGIN], right.chars[1:np.searchsorted(right.chars, end)])
        if len(shared):
            seam = int(np.searchsorted(window.chars, shared[0]))
            tail = int(np.searchsorted(right.chars, shared[0]))
            break
        reach *= 2
    cut = lambda part, n: int(part.tokens[n]) if n < len(part.tokens) else len(part.ids)
    a, b, c = cut(left, head), cut(window, seam), cut(right, tail)
    return Part(left.start, right.end, np.concatenate((left.ids[:a], window.ids[:b], right.ids[c:])),
                np.concatenate((left.chars[:head], window.chars[:seam], right.chars[tail:])),
                np.concatenate((left.tokens[:head], window.tokens[:seam] + a, right.tokens[tail:] - c + a + b)))


def cuts(start: int, end: int, leaf: int) -> list[tuple[int, int]]:
    """Halve until no part exceeds ``leaf``."""
    if end - start <= leaf:
        return [(start, end)]
    middle = (start + end) // 2
    return cuts(start, middle, leaf) + cuts(middle, end, leaf)


def encode_texts(tokenizer, texts: list[str], leaf: int = LEAF, encoder=None) -> list[list[int]]:
    """Token ids of each text. ``encoder``, if given, encodes the texts that are not split."""
    spans = [cuts(0, len(text), leaf) for text in texts]
    short = [text for text, parts in zip(texts, spans) if len(parts) == 1]
    whole = (encoder.encode(text, allowed_special="all") for text in short) if encoder else (
        found.ids for found in tokenizer.encode_batch_fast(short, add_special_tokens=False))
    encoded = iter(tokenizer.encode_batch([text[a:b] for text, parts in zip(texts, spans) if len(parts) > 1 for a, b in parts],
                                          add_special_tokens=False))
    out = []
    for text, parts in zip(texts, spans):
        if len(parts) == 1:
            out.append(next(whole))
            continue
        row = [as_part(next(encoded), a, b) for a, b in parts]
        while len(row) > 1:
            row = [join(tokenizer, text, *row[k:k + 2]) if k + 1 < len(row) else row[k] for k in range(0, len(row), 2)]
        out.append(row[0].ids.tolist())
    return out


def _coder(tokenizer_json: str, column: int, names: list[str], faster: bool):
    """Add ids and decoded text to record batches, a part at a time, so that little is held at once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(tokenizer_json)
        encoder = worker_encoder(tokenizer_json) if faster else None
        decode = encoder.decode if encoder else lambda ids: tokenizer.decode(ids, skip_special_tokens=False)

        def coded(part: pa.RecordBatch, texts: list[str]) -> pa.RecordBatch:
            made = encode_texts(tokenizer, texts, encoder=encoder)
            decoded = [decode(ids) for ids in made]
            return pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array([np.array(ids, "<u4").tobytes() for ids in made], pa.binary()),
                                               pa.array(decoded, pa.string())], names=names)

        for batch in batches:
            first, texts, size = 0, [], 0
            for text in batch.column(column):
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size >= BATCH_CHARS:
                    yield coded(batch.slice(first, len(texts)), texts)
                    first, texts, size = first + len(texts), [], 0
            if texts:
                yield coded(batch.slice(first, len(texts)), texts)
    return run


def encode_decode(docs: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add token ids (little-endian unsigned 32-bit integers, packed) and the text they decode to.

    Null counts as empty and has no ids. The tokenizer file is read once and sent with the
    tasks, so executors need no copy. Columns of the two names are replaced.
    """
    rest = [c for c in docs.columns if c not in (ids, decoded)]
    rows = docs.select(*rest, F.col(text).cast("string").alias("_text"))
    schema = StructType([*docs.select(*rest).schema.fields, StructField(ids, BinaryType()), StructField(decoded, StringType())])
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    faster = same_encoder(tokenizer_json, worker_tokenizer(tokenizer_json))
    return rows.mapInArrow(_coder(tokenizer_json, len(rest), schema.names, faster), schema)
