"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents its predecessor kept and returns documents with the same
columns; the last returns pieces of sequences. A stage that looks decisions up
gives every row a key of its own first, so ``doc_id`` may repeat or be null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.columns import cut_lineage
from tidemark.llm.mixing import mix_sources
from tidemark.llm.near_copies import group_near_copies
from tidemark.llm.packing import pack_documents
from tidemark.llm.quality import judge_quality
from tidemark.llm.queries import table, tokenizer_file
from tidemark.llm.secret_scan import redact_secrets


#: Column with the key of a row, only inside a stage.
KEY = "_row_key"


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique key, stored so that it stays the same however often it is read."""
    return cut_lineage(docs.withColumn(KEY, F.monotonically_increasing_id()))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return judge_quality(docs).where("not rejected").select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near copies, that of the smallest ``doc_id``; null comes last."""
    keyed = with_row_keys(docs)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", KEY)
    kept = group_near_copies(keyed, KEY).join(keyed.select(KEY, "doc_id"), KEY).groupBy("component_id").agg(
        F.min_by(KEY, order).alias(KEY))
    return keyed.join(kept, KEY, "left_semi").select(docs.columns)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in texts by a mark."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents until sources have their target weights."""
    keyed = with_row_keys(docs)
    copies = mix_sources(keyed, KEY).where("copies > 0").select(KEY, "copies")
    return keyed.join(copies, KEY).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(docs.columns)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("near dedup", near_dedup),
    ("secret scan", secret_scan),
    ("source mixing", source_mixing),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
