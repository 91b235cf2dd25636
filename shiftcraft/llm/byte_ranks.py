"""A faster encoder for byte-level BPE tokenizers of the common kind.

``tiktoken`` gives the same ids as ``tokenizers`` for a third of the time, if the tokenizer splits texts
by the usual pattern, changes nothing before that, and numbers its tokens in the order of their merges.
``same_encoder`` checks all of this; other tokenizers have no such encoder.
"""

from __future__ import annotations

import json
import sys
from types import ModuleType

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

HOLDER = "shiftcraft_worker_encoder"
# The pattern that byte-level tokenizers split texts by unless told otherwise.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def build_encoder(tokenizer_json: str):
    """The tokenizer as a ``tiktoken`` encoding, or None if its settings rule that out."""
    import tiktoken

    spec = json.loads(tokenizer_json)
    model, split, added = spec["model"], spec["pre_tokenizer"] or {}, spec["added_tokens"]
    plain = (model["type"] == "BPE" and not spec["normalizer"] and split.get("type") == "ByteLevel" and split.get("use_regex", True)
             and not split.get("add_prefix_space") and not any(model.get(k) for k in (
                 "dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback"))
             and not any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip", "normalized")))
    if not plain:
        return None
    special, byte = {t["content"]: t["id"] for t in added}, byte_of_character()
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if any(a >= b for a, b in zip(merged, merged[1:])):
        return None
    ranks = {bytes(byte[c] for c in token): number for token, number in model["vocab"].items() if token not in special}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def same_encoder(tokenizer_json: str, tokenizer) -> bool:
    """Whether the encoder exists and agrees with ``tokenizer`` on the text of every token, which it looks up whole."""
    encoder = build_encoder(tokenizer_json)
    if encoder is None:
        return False
    texts = [text for text in (encoder.decode([k]) for k in range(encoder.n_vocab - len(encoder.special_tokens_set))) if "�" not in text]
    known = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return all(encoder.encode(text, allowed_special="all") == found.ids for text, found in zip(texts, known))


def worker_encoder(tokenizer_json: str):
    """The encoder of ``tokenizer_json``, built once per Python worker."""
    holder = sys.modules.setdefault(HOLDER, ModuleType(HOLDER))
    if getattr(holder, "source", None) != tokenizer_json:
        holder.encoder, holder.source = build_encoder(tokenizer_json), tokenizer_json
    return holder.encoder
