"""Remove boilerplate lines repeated across many sites, such as menus, cookie notices and footers.

Lines are classified by distinct site count rather than total occurrences. The count is estimated with HyperLogLog
sketches, which are built map-side and merged in the shuffle, so a line that appears on every page costs only one
small sketch per task. Exact counts are computed only for lines whose estimate is close to the threshold.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.llm.documents import (
    WORD_PATTERN,
    deduplicate_documents,
    unique_column_name,
    join_document_results,
)
from railtally.llm.words import WHITESPACE
from railtally.operators.skew import salted_join
from railtally.runtime import checkpoint

_STANDARD_ERRORS = 6


def _split_lines() -> Column:
    return F.split("text", "\n")


def _extract_line_occurrences(docs: DataFrame, site_col: str) -> DataFrame:
    lines = docs.select(
        "doc_id",
        F.col(site_col).alias("site"),
        F.posexplode(_split_lines()).alias("line_no", "line"),
    )
    trimmed_line = F.btrim("line", F.lit(WHITESPACE.decode()))
    return lines.filter(trimmed_line != "").select(
        "doc_id",
        "line_no",
        F.unhex(F.md5(trimmed_line)).alias("line_hash"),
        F.xxhash64(F.col("site").isNull(), "site").alias("site"),
    )


def find_boilerplate(
    docs: DataFrame, min_sites: int = 10, site_col: str = "source", precision: int = 10
) -> DataFrame:
    """Return (doc_id, zero-based line_no, line_hash) for lines with at least `min_sites` distinct `site_col` values.

    Text is split on line feeds, and lines are trimmed before comparison. Blank lines are ignored, and all null sites
    count as one site. Each sketch has 2 ** `precision` registers. Its estimate is used only when it differs from the
    threshold by more than six standard errors plus one site; otherwise the sites are counted exactly.
    """
    occurrences = checkpoint(
        _extract_line_occurrences(deduplicate_documents(docs), site_col)
    )
    error_margin = 1 + min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**precision)
    site_count = F.col("spread")
    candidate_hashes = (
        occurrences.groupBy("line_hash")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", precision)).alias("spread"))
        .filter(site_count >= min_sites - error_margin)
        .select("line_hash", (site_count > min_sites + error_margin).alias("certain"))
    )
    candidates = checkpoint(salted_join(occurrences, candidate_hashes, ["line_hash"]))

    borderline = candidates.filter(~F.col("certain"))
    confirmed = (
        borderline.groupBy("line_hash")
        .agg(F.count_distinct("site").alias("spread"))
        .filter(site_count >= min_sites)
    )
    boilerplate = candidates.filter("certain").unionByName(
        salted_join(borderline, confirmed.drop("spread"), ["line_hash"])
    )
    return boilerplate.select("doc_id", "line_no", "line_hash")


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 10,
    site_col: str = "source",
    spare_first: bool = False,
    precision: int = 10,
) -> DataFrame:
    """Remove the lines found by `find_boilerplate` from `text`, and add `n_lines` (before removal) and `n_removed`.

    With `spare_first`, each line is kept in the document with the lowest ID that contains it. This preserves one copy
    of text mirrored across many sites instead of removing it from the corpus entirely.

    Returns one row per `doc_id`. Null text stays null and has zero lines. Text becomes empty if all its lines are
    removed, and is unchanged if none are.
    """
    lines = find_boilerplate(docs, min_sites, site_col, precision)
    if spare_first:
        lines = checkpoint(lines)
        first_doc_ids = lines.groupBy("line_hash").agg(
            F.min("doc_id").alias("first_id")
        )
        lines = salted_join(lines, first_doc_ids, ["line_hash"]).filter(
            "doc_id > first_id"
        )

    removed_col = unique_column_name(docs, "cut_lines")
    lines_col = unique_column_name(docs, "own_lines")
    annotated = join_document_results(
        deduplicate_documents(docs),
        lines.groupBy("doc_id").agg(F.collect_list("line_no").alias(removed_col)),
    )
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), removed_col
    )
    cleaned_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.col(lines_col)[line_no]), "\n"
    )
    output_columns = {
        "text": F.when(F.col(removed_col).isNull(), F.col("text")).otherwise(
            cleaned_text
        ),
        "n_lines": F.when(F.col("text") != "", F.size(lines_col))
        .otherwise(0)
        .cast("long"),
        "n_removed": F.coalesce(F.array_size(removed_col), F.lit(0)).cast("long"),
    }
    return (
        annotated.withColumn(lines_col, _split_lines())
        .withColumns(output_columns)
        .drop(removed_col, lines_col)
    )


def deduplicate_boilerplate(
    docs: DataFrame, min_sites: int = 10, site_col: str = "source"
) -> DataFrame:
    """Keep each boilerplate line only in the lowest-ID document that contains it, preserving the input columns.

    `n_chars` is recomputed if present. Documents that had lines removed and have no remaining words are dropped.
    """
    docs = deduplicate_documents(docs)
    wrapped = docs.select(
        "doc_id",
        "text",
        F.col(site_col).alias("site"),
        F.struct("*").dropFields("text").alias("row"),
    )
    cleaned = remove_boilerplate(wrapped, min_sites, "site", spare_first=True)
    retained_docs = cleaned.filter(
        (F.col("n_removed") == 0) | F.col("text").rlike(WORD_PATTERN)
    )
    updated_columns = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return retained_docs.select(
        *[
            updated_columns.get(name, F.col("row")[name]).alias(name)
            for name in docs.columns
        ]
    )
