"""From raw documents to token ids for training, in five stages.

    quality rules -> one document of each near-duplicate group -> repeated passages cut
    -> sources mixed to target weights -> token ids

Every stage takes ``(spark, docs, data_dir)``, works on all rows that the stage before it kept,
and returns the columns of ``documents`` (the last one: token ids). ``run`` writes each result as
Parquet in the shared folder and reads it again, so a lost executor costs one stage's tasks and
the next stage starts from files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcraft.llm.bpe import encode_decode
from shiftcraft.llm.jobs import sized, table, tokenizer_file
from shiftcraft.llm.line_frequency import clean_documents
from shiftcraft.llm.mixing import mix_sources, source_targets
from shiftcraft.llm.near_duplicates import without_near_duplicates
from shiftcraft.llm.spans import without_repeated_spans
from shiftcraft.llm.storage import small_batches
from shiftcraft.session import checkpoint_dir, materialize


def with_length(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject junk and documents made of boilerplate; cut lines that a source repeats."""
    return with_length(clean_documents(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group with a shingle similarity of 0.8 or more."""
    return without_near_duplicates(docs, threshold=0.8)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; a document that was nothing else goes."""
    cut = without_repeated_spans(docs, removed="_removed")
    return with_length(cut.filter((F.col("_removed") == 0) | (F.trim("text") != "")).drop("_removed"))


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    sizes = materialize(sized(docs).select("doc_id", "source", "size", F.xxhash64("text").alias("_hash")))
    copies = (mix_sources(sizes, source_targets(sizes, "source", "size"), "doc_id", "source", "size").filter("copies > 0")
              .groupBy(F.col("doc_id").alias("_id"), "_hash").agg(F.max("copies").alias("_copies")))
    taken = docs.join(copies, docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_hash")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, and whether they decode to exactly that text."""
    coded = encode_decode(docs.select("doc_id", "source", "text"), tokenizer_file("byte_bpe_50k.json"))
    return coded.select("doc_id", "source", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("source_mix", source_mix),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table; returns the token ids.

    Every stage hands whole texts to Python when its result is written, so that happens in small batches.
    """
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        with small_batches(spark):
            stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
