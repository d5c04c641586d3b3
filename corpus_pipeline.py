"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes (spark, docs, sf_dir) and returns the retained documents; `sf_dir` contains the `documents`, `labels`
and `benchmark` tables. All stages but the last preserve the input columns. Edge cases are handled as described in
`railtally.llm`: the first stage filters each row on its text, and from the second stage on rows are unique by `doc_id`.
"""

from pyspark.sql import DataFrame, SparkSession

from railtally.llm import boilerplate, decontamination, jaccard, mixing, quality
from railtally.llm.queries import (
    train_quality_model,
    read_corpus_table,
    plan_standard_mix,
)
from railtally.runtime import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents in `sf_dir` and drop the documents it rejects."""
    return quality.filter_by_quality(docs, train_quality_model(spark, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep lines found in ten or more sources only in their first document, and drop documents left with no words."""
    return boilerplate.deduplicate_boilerplate(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return jaccard.remove_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every document that has ten words in a row of a benchmark item, or all of a shorter one."""
    return decontamination.remove_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the mix, with its `epoch` and `position` in training order."""
    return mixing.materialize_mix(docs, plan_standard_mix(docs))


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents` and return the training mix.

    Each stage is written as Parquet to `<work_dir>/<stage>` and read back, so losing an executor does not recompute
    earlier stages. `work_dir` defaults to a new directory in `spark.checkpoint.dir`. Output is never overwritten.
    """
    work_dir = work_dir or new_scratch_path(spark)
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
