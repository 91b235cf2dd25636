"""Jobs over whole tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). Tokenizer files
are found in the folder that the environment variable TOKENIZER_DIR names, unless another is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcraft.llm.bpe import encode_decode
from shiftcraft.llm.line_frequency import COUNTS, judge_documents
from shiftcraft.llm.mixing import mix_sources, source_targets
from shiftcraft.llm.near_duplicates import near_duplicate_groups
from shiftcraft.llm.nearest_vectors import nearest_neighbours
from shiftcraft.llm.page_text import with_main_text
from shiftcraft.llm.rule_ensemble import compiled, fit_rules, with_statistics
from shiftcraft.llm.sharding import with_shards, with_slots
from shiftcraft.llm.spans import without_repeated_spans
from shiftcraft.llm.token_counts import count_tokens
from shiftcraft.llm.url_rules import judge_urls
from shiftcraft.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
SHARDS = 40
CONTEXT = 2048   # tokens that a training sequence holds

# Verdict, host and path: what is decided for whole sites before telling addresses are looked for.
SITES = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "net", "/fr/"))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def sized(docs: DataFrame) -> DataFrame:
    """Add ``size``, the words of the text (null has none)."""
    return docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, to share 1.5 times the collection by weight."""
    docs = materialize(sized(table(spark, data_dir, "documents")).select("doc_id", "source", "size"))
    mixed = mix_sources(docs, source_targets(docs, "source", "size"), "doc_id", "source", "size")
    return mixed.select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    pages = with_main_text(table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text").withColumn("n_chars", F.length("text").cast("long"))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to, to compare tokenizations."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    coded = encode_decode(docs, tokenizer_file("byte_bpe_50k.json", tokenizers))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds, and how many words that removed."""
    return without_repeated_spans(table(spark, data_dir, "documents").select("doc_id", "text"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are linked by a shingle similarity of 0.85 or more."""
    return near_duplicate_groups(table(spark, data_dir, "documents"), threshold=0.85)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = judge_documents(table(spark, data_dir, "documents"))
    return judged.select("doc_id", *COUNTS, "removed_words", "base_failed", "kept")


def token_budget(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it exceeds one training sequence."""
    counted = count_tokens(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document, and its shard once one more is added."""
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(body) + 16).cast("long").alias("size"), F.crc32(body).alias("text_crc32"), F.lit("key").alias("law"))
    return with_slots(with_shards(docs, "doc_id", SHARDS), SHARDS).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document from rules learnt on two thirds of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = with_statistics(table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "statistics")
    docs = materialize(docs.withColumn("held_out", held_out))
    labels = table(spark, data_dir, "labels").select("doc_id", "quality")
    intercept, rules = fit_rules(docs.filter("not held_out").join(labels, "doc_id"), "quality", "doc_id")
    return (docs.withColumn("score", compiled(intercept, rules))
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), 5)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to take every web page, judged by its address, and the site rule that decided."""
    return judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), SITES).drop("url")
