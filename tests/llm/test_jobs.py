"""The jobs over whole tables: their columns against plain Python, and the pipeline stage by stage."""

from __future__ import annotations

import os
import re
import sys
import zlib

import pytest

from conftest import data_dir
from shiftcraft.llm import jobs

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
import corpus_pipeline


@pytest.fixture(scope="module")
def texts(spark):
    return {r.doc_id: r.text or "" for r in jobs.table(spark, data_dir("sf0.001"), "documents").collect()}


def test_shards_number_every_document(spark, texts):
    rows = jobs.document_shards(spark, data_dir("sf0.001")).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {
        i: (len(t.encode()) + 16, zlib.crc32(t.encode())) for i, t in texts.items()}
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert 0 <= shard < 40 and slots == list(range(len(slots)))
    assert all(r.grown_shard in (r.shard, 40) for r in rows)


def test_budget_marks_long_documents(spark, texts):
    rows = jobs.token_budget(spark, data_dir("sf0.001")).collect()
    assert {r.doc_id: r.n_bytes for r in rows} == {i: len(t.encode()) for i, t in texts.items()}
    assert all(r.over_limit == (r.n_tokens > 2048) for r in rows)


def test_mix_takes_words_near_each_target(spark, texts):
    rows = jobs.source_mix(spark, data_dir("sf0.001")).collect()
    words = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t)) for i, t in texts.items()}
    assert {r.doc_id: r["size"] for r in rows} == words and all(r.taken in (0, r["size"], 2 * r["size"]) for r in rows)
    longest = max(words.values())
    for source in {r.source for r in rows}:
        mine = [r for r in rows if r.source == source]
        assert mine[0].source_size == sum(r["size"] for r in mine)
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= longest


def test_scores_mark_what_was_held_out(spark, texts):
    rows = jobs.quality_scores(spark, data_dir("sf0.001")).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in texts}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def test_pipeline_stages_hand_on_documents(spark, texts):
    folder = data_dir("sf0.001")
    docs, seen = jobs.table(spark, folder, "documents"), set(texts)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        made = stage(spark, docs, folder)
        assert made.schema.names == docs.schema.names, name
        rows = made.collect()
        assert rows and {r.doc_id for r in rows} <= seen and all(r.n_chars == len(r.text) for r in rows), name
        seen, docs = {r.doc_id for r in rows}, spark.createDataFrame(rows, docs.schema)
    coded = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert len(coded) == docs.count() and all(r.exact and len(r.ids) == 4 * r.n_tokens for r in coded)
