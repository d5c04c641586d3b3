"""Queries that run each corpus operator with its production settings on the tables at `<data_dir>/<name>.parquet`."""

import os
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.errors import ConfigurationError
from railtally.llm import (
    boilerplate,
    decontamination,
    jaccard,
    language_model,
    license_catalog,
    licenses,
    mixing,
    quality,
    repeats,
    token_counts,
)
from railtally.llm.documents import in_fold, text_or_empty

SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_RATIO = 1.5
VOCABULARY_FILE = "piece_bpe_32k.model"

_QUALITY_HOLDOUT = (5, 0)
_LANGUAGE_HOLDOUT = (7, 2)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read `documents` (doc_id, text, source, ...), `labels` (doc_id, quality) or `benchmark` (item_id, text)."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_reference_sql(name: str) -> str:
    """Return a query's brute-force reference implementation in DuckDB SQL. It expects views named after the tables."""
    return (files("railtally.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the labelled documents, holding out one of five folds for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return quality.fit_quality_model(
        read_corpus_table(spark, data_dir), labels.filter(~in_fold(*_QUALITY_HOLDOUT))
    )


def plan_standard_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix of 1.5 times the corpus size, with round-robin source weights of 5, 2 and 1 and at most two epochs."""
    sizes = mixing.document_sizes(docs)
    budget = BUDGET_RATIO * (sizes.agg(F.sum("size")).first()[0] or 0)
    return mixing.plan_mix(
        sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS), budget
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether it was held out of training."""
    scored = quality.score_quality(
        read_corpus_table(spark, data_dir), train_quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", in_fold(*_QUALITY_HOLDOUT).alias("held_out"), "score", "predicted"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates by linking documents with at least 0.75 Jaccard similarity over five-word shingles."""
    return jaccard.near_duplicate_groups(read_corpus_table(spark, data_dir))


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of at least 400 bytes, returning per-document removal counts and a digest of the remaining bytes."""
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return repeats.remove_repeats(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's bigram and unigram log probabilities under a model trained on 6/7 of the corpus."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = in_fold(*_LANGUAGE_HOLDOUT)
    model = language_model.fit_language_model(docs.filter(~is_held_out))
    train_tokens = (
        F.lit(model.statistics.train_tokens).cast("long").alias("train_tokens")
    )
    scores = language_model.score_texts(docs, model).withColumn("held_out", is_held_out)
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing lines that appear in ten or more sources."""
    cleaned = boilerplate.remove_boilerplate(read_corpus_table(spark, data_dir))
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using `VOCABULARY_FILE` from `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    vocabulary_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocabulary_dir:
        raise ConfigurationError(
            f"Set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}."
        )
    vocabulary = token_counts.read_vocabulary(
        spark, f"{vocabulary_dir}/{VOCABULARY_FILE}"
    )
    return token_counts.count_tokens(
        read_corpus_table(spark, data_dir), vocabulary
    ).select("doc_id", "n_tokens")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words `plan_standard_mix` samples from each document, with its source's size and target."""
    sampled_words = mixing.count_sampled_words(
        plan_standard_mix(read_corpus_table(spark, data_dir))
    )
    return sampled_words.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a count and digest of the matched items."""
    docs = read_corpus_table(spark, data_dir)
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    item_ids_csv = F.array_join(
        F.array_sort(F.col("item_ids").cast("array<string>")), ","
    )
    return decontamination.contamination_report(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's full-text and embedded licence matches against the built-in catalog."""
    catalog = license_catalog.builtin_catalog(spark)
    digests = license_catalog.builtin_digests(spark)
    return licenses.scan_licenses(read_corpus_table(spark, data_dir), catalog, digests)
