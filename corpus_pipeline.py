"""Convert raw documents to training tokens: filter, strip boilerplate, deduplicate, mix and encode.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Every stage except
the last preserves its input columns, whatever they are. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmill.llm.bpe import encode_texts, token_count
from clickmill.llm.jaccard import drop_near_duplicates
from clickmill.llm.line_templates import drop_recurring_lines
from clickmill.llm.plans import (
    BOILERPLATE_TREE,
    default_mix,
    default_tokenizer,
    read_corpus_table,
)
from clickmill.llm.quality import filter_quality
from clickmill.storage import new_work_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive or incompressible documents, including all with null or empty text."""
    return filter_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that match a recurring template, and documents left with no lines. Null texts pass through."""
    return drop_recurring_lines(docs, BOILERPLATE_TREE)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, and deduplicate identical rows."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by the source mix, up to three copies each. Documents with no words are dropped."""
    return default_mix(docs).documents(docs)


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id`, `source`, packed `token_ids` and `n_tokens`. A null text has no tokens."""
    encoded_df = encode_texts(
        docs.select("doc_id", "source", "text"), default_tokenizer()
    )
    return encoded_df.select(
        "doc_id", "source", "token_ids", token_count("token_ids").alias("n_tokens")
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("source_mixing", source_mixing),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir)
    work_dir = new_work_folder(spark, "corpus")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{work_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{work_dir}/{name}")
    return docs
