"""The faster encoder gives the tokenizer's ids, or is not used."""

from __future__ import annotations

import json
import os
import random

import pytest
from tokenizers import Tokenizer

from shiftcraft.llm.byte_ranks import build_encoder, same_encoder

CHARACTERS = [chr(c) for c in (*range(0x250), *range(0x300, 0x320), *range(0x600, 0x640), *range(0x2000, 0x2070), 0x85, 0x3000, 0xFEFF,
                               *range(0x4E00, 0x4E10), *range(0x1F600, 0x1F610), 0x200D, 0x10FFFF)]


def source(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def test_ids_and_text_are_those_of_the_tokenizer():
    text = source("byte_bpe_50k.json")
    tokenizer, encoder, rng = Tokenizer.from_str(text), build_encoder(text), random.Random(9)
    assert same_encoder(text, tokenizer)
    for _ in range(4_000):  # made-up strings of letters, marks, blanks and parts of special tokens
        s = "".join(rng.choice(CHARACTERS) if rng.random() < 0.5 else rng.choice(["'s", " ", "\n", "a", "<|endoftext|>", "<|", "12"]) for _ in range(20))
        ids = encoder.encode(s, allowed_special="all")
        assert ids == tokenizer.encode(s, add_special_tokens=False).ids
        assert encoder.decode(ids) == tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("change", [{"pre_tokenizer": {"type": "Whitespace"}}, {"normalizer": {"type": "Lowercase"}}])
def test_other_tokenizers_have_no_such_encoder(change):
    assert build_encoder(json.dumps(json.loads(source("byte_bpe_50k.json")) | change)) is None
    assert build_encoder(source("word_bpe_49k.json")) is None
