"""Document DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.runtime import broadcast_if_small, checkpoint_and_coalesce

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the `text` column in UTF-8 bytes."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. False for null IDs."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Cast `doc_id` to long and return one row per ID, preserving all columns.

    Rows with a null ID are dropped because results could not reference them. Among duplicates, the row whose text
    sorts last is kept, with the other columns as tiebreakers. The duplicate check reads only the ID column.
    """
    docs = docs.withColumn("doc_id", F.col("doc_id").cast("long")).filter(
        F.col("doc_id").isNotNull()
    )
    duplicate_ids = checkpoint_and_coalesce(
        docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = broadcast_if_small(duplicate_ids)
    duplicates = _join_on_id(docs, duplicate_ids, "left_semi").select(
        "doc_id", "text", F.struct("*").alias("row")
    )
    deduplicated = duplicates.groupBy("doc_id").agg(
        F.max_by("row", F.struct("text", F.to_json("row"))).alias("row")
    )
    return _join_on_id(docs, duplicate_ids, "left_anti").union(
        deduplicated.select("row.*")
    )


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join `results` (one row per `doc_id`) to `docs`, broadcasting it if small to avoid shuffling the text."""
    return _join_on_id(docs, broadcast_if_small(results), "left")


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop documents whose `doc_id` is in `excluded`, broadcasting small ID sets to avoid shuffling the text."""
    return _join_on_id(docs, broadcast_if_small(excluded.select("doc_id")), "left_anti")


def _join_on_id(docs: DataFrame, other: DataFrame, how: str) -> DataFrame:
    """Join on `doc_id`, preserving the column order of `docs`."""
    join_key = unique_column_name(docs, "other_id")
    return docs.join(
        other.withColumnRenamed("doc_id", join_key),
        F.col("doc_id") == F.col(join_key),
        how,
    ).drop(join_key)
