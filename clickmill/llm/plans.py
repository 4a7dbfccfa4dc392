"""Predefined pipelines that run each corpus operator on the tables in a data directory with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, col, lit, row_number, sha2

from clickmill.llm.bpe import (
    Tokenizer,
    decode_tokens,
    encode_texts,
    load_tokenizer,
    token_count,
)
from clickmill.llm.documents import in_fold
from clickmill.llm.jaccard import jaccard_join
from clickmill.llm.language_model import score_documents, train_language_model
from clickmill.llm.licences import scan_licences, train_licence_model
from clickmill.llm.line_templates import TemplateTree, dedup_lines
from clickmill.llm.mixing import MixPlan, measure_documents, plan_mix
from clickmill.llm.neighbours import build_index, search
from clickmill.llm.quality import assess_quality
from clickmill.llm.toxicity import (
    sample_labelled_sentences,
    score_toxicity,
    train_toxicity,
)

TOKENIZER_FILE = "byte_bpe_50k.json"
BOILERPLATE_TREE = TemplateTree(spare_originals=True)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer() -> Tokenizer:
    """Load the byte-level BPE tokenizer from the directory set in the TOKENIZER_DIR environment variable."""
    return load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def default_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix whose source weights cycle through 1, 2, 3, with sources sorted by code point and nulls last."""
    doc_sizes = measure_documents(docs)
    source_rank = row_number().over(Window.orderBy(asc_nulls_last("source")))
    return plan_mix(
        doc_sizes,
        doc_sizes.select("source")
        .distinct()
        .withColumn("weight", (source_rank - 1) % 3 + 1),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard_join(read_corpus_table(spark, data_dir))


def compression_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition and compression metrics, and whether it passes the quality filter."""
    return assess_quality(read_corpus_table(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document under the default mix, along with the target for its source."""
    return default_mix(read_corpus_table(spark, data_dir)).report()


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return search(
        build_index(embeddings), embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def recurrent_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 6 of 7 folds, with the unigram baseline."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(7, 2)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed licence families, with the evidence for the most likely one."""
    docs = read_corpus_table(spark, data_dir)
    return scan_licences(docs, train_licence_model(docs))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer = default_tokenizer()
    encoded = encode_texts(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), tokenizer
    )
    return decode_tokens(encoded, tokenizer).select(
        "doc_id",
        token_count("token_ids").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def template_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that match a recurring template, returning each document's text and the removed line numbers."""
    return dedup_lines(read_corpus_table(spark, data_dir), BOILERPLATE_TREE)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels from 4 of 5 folds."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(5, 0)
    model = train_toxicity(
        sample_labelled_sentences(
            docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
        )
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "worst_word"
    )
