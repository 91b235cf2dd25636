"""The conversation trie against one built in memory, from made-up chat turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from shiftcraft.llm import hot_keys, prefix_trie
from shiftcraft.llm.prefix_trie import conversation_trie, subtree_sums

SCHEMA = "conv_id long, turn int, role string, text string"


def trie_of(turns, empty=()):
    """The expected rows, from every prefix as a tuple."""
    talks = {c: [] for c in empty}
    for conv, turn, role, text in turns:
        if conv is not None:
            talks.setdefault(conv, []).append(((turn is not None, turn or 0), role or "", text or ""))
    talks = {c: tuple(t[1:] for t in sorted(rows)) for c, rows in talks.items()}
    members, below, totals = defaultdict(list), defaultdict(list), {}
    for conv in sorted(talks):
        for depth in range(len(talks[conv]) + 1):
            members[talks[conv][:depth]].append(conv)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        totals[node] = (sum(totals[b][0] for b in below[node]) or 1, sum(totals[b][1] for b in below[node]) + saved)
    ends = lambda node: hashlib.sha256(",".join(str(c) for c in members[node] if len(talks[c]) == len(node)).encode()).hexdigest()
    return sorted(((m[0], len(n), members[n[:-1]][0] if n else -1, len(m), len(below[n]), *totals[n], ends(n)) for n, m in members.items()))


def rows_of(frame):
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in frame.collect())


def test_sums_by_centroids():
    rng = random.Random(2)
    for size in (1, 2, 7, 60, 300):
        for reach in (1, 3, size):  # chains, narrow and wide trees, two roots
            parent = [-1, -1][:size] + [rng.randrange(max(k - reach, 0), k) for k in range(2, size)]
            values = np.array([[rng.randrange(9), 1] for _ in range(size)])
            expected = values.copy()
            for k in range(size - 1, -1, -1):
                if parent[k] >= 0:
                    expected[parent[k]] += expected[k]
            assert (subtree_sums(parent, expected[:, 1].tolist(), values) == expected).all()


@pytest.mark.parametrize("unit", [5, 20_000])
def test_trie_matches_all_prefixes(spark, monkeypatch, unit):
    """Small blocks and units send chains, hot nodes and long conversations through every step."""
    monkeypatch.setattr(hot_keys, "HOT_ROWS", 5)
    monkeypatch.setattr(prefix_trie, "TURN_BLOCK", 4)
    monkeypatch.setattr(prefix_trie, "ID_BLOCK", 3)
    rng = random.Random(unit)
    turns = [(c, t, "user", rng.choice("ab") * 3) for c in range(40) for t in range(rng.randint(1, 6))]
    turns += [(50, t, "user", f"long {t}") for t in range(70)] + [(51, t, "user", f"long {t}") for t in range(30)]
    turns += [(c, t, "user", f"copy {t}") for c in range(60, 75) for t in range(3)]
    frame = spark.createDataFrame(turns, SCHEMA).repartition(4)
    assert rows_of(conversation_trie(frame, unit=unit)) == trie_of(turns)


def test_odd_turns(spark):
    turns = [(1, None, None, "b"), (1, None, None, None), (1, 0, "user", "x"), (1, 0, "user", "x"), (2, 0, "", None), (2, 5, "", "b"),
             (2, 7, "bot", "é€"), (-3, 1, "user", "a:b"), (-4, 1, "user:a", "b"), (None, 0, "user", "lost")]
    ids = spark.createDataFrame([(9,), (2,), (None,)], "conv_id long")
    assert rows_of(conversation_trie(spark.createDataFrame(turns, SCHEMA), ids)) == trie_of(turns, [9])
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []
