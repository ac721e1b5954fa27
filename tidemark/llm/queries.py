"""The operators applied to the tables of a corpus folder, each a function of ``(spark, data_dir)``.

Vocabulary files are looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.mixing import mix_sources
from tidemark.llm.near_copies import group_near_copies
from tidemark.llm.packing import pack_documents
from tidemark.llm.page_text import extract_text
from tidemark.llm.quality import judge_quality
from tidemark.llm.repeated_passages import remove_repeats
from tidemark.llm.secret_scan import scan_secrets, span_list
from tidemark.llm.suffix_model import score_texts
from tidemark.llm.token_count import count_tokens
from tidemark.llm.top_products import search


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length in code points."""
    return extract_text(table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document earlier documents hold in runs of 50, and a digest of the rest."""
    return remove_repeats(table(spark, data_dir, "documents")).drop("kept_text")


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under word counts and under suffix trees."""
    return score_texts(table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as pieces of training sequences of 2048 tokens."""
    return pack_documents(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of secrets in every document, counted by fixed pattern, with a digest of the fixed ones."""
    spans = scan_secrets(table(spark, data_dir, "documents"))
    fixed = F.filter("spans", lambda span: span.kind != "value")
    kinds = F.transform("spans", lambda span: span.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in ("assign", "access", "hex")]
    return spans.select("doc_id", *counts, F.sha2(span_list(fixed), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the training mix takes from every document."""
    return mix_sources(table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality measures and whether it is kept."""
    measures = ["word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = judge_quality(table(spark, data_dir, "documents"), complete=measures)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", "n_words", *measures, failed.alias("base_failed"),
                         (~failed & ~F.col("rejected")).alias("kept"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors of highest inner product for every twentieth vector."""
    vectors = table(spark, data_dir, "embeddings")
    return search(vectors, vectors.where("vec_id % 20 = 0"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return count_tokens(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return group_near_copies(table(spark, data_dir, "documents"))
