"""Find and remove long repeated byte strings using a distributed sparse suffix array.

The array indexes suffixes that start at content-defined anchors, so all occurrences of a repeat have anchors at the
same relative offsets (see `suffix_arrays`). Suffixes are partitioned into buckets by their leading anchor. Each bucket
is sorted and scanned independently with a stack to find maximal repeats and all their occurrences. The scan compares
bytes, not hashes.

To minimize shuffled text, single-suffix buckets are dropped by hash before their bytes are fetched, and identical
sections are deduplicated. Buckets that are still oversized are split using longer anchors.

Texts are UTF-8 bytes with 0-based byte offsets. A repeat never crosses document boundaries, but may overlap itself.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.llm.arrays import split_text_batches, to_utf8_bytes
from railtally.llm.documents import (
    deduplicate_documents,
    unique_column_name,
    text_or_empty,
    join_document_results,
)
from railtally.llm.spans import merge_spans
from railtally.llm.suffix_arrays import (
    common_prefix_length,
    split_into_sections,
    maximal_repeats,
)
from railtally.operators.skew import salted_join
from railtally.runtime import (
    broadcast_if_small,
    prefilter_by_keys,
    checkpoint_and_coalesce,
    materialize_to_parquet,
)

_BUCKET_LIMIT = 1000
_ROWS_PER_BATCH = 10_000

# A scan result: (section digest, offset within the section, match length, optional match digest).
_RepeatMatch = tuple[bytes, int, int, bytes | None]


class _Bucket(NamedTuple):
    digests: tuple[bytes, ...]
    sections: tuple[bytes, ...]
    leads: tuple[int, ...]


class _SearchConfig(NamedTuple):
    min_length: int
    bucket_limit: int
    report: Callable[[_Bucket, int], Iterator[_RepeatMatch]]


def _iter_occurrences(bucket: _Bucket, min_length: int) -> Iterator[_RepeatMatch]:
    for left, right, section_indices in maximal_repeats(
        bucket.sections, bucket.leads, min_length
    ):
        anchor_offset = bucket.leads[section_indices[0]]
        repeat_digest = xxhash.xxh3_128_digest(
            bucket.sections[section_indices[0]][
                anchor_offset - left : anchor_offset + right
            ]
        )
        yield from {
            (bucket.digests[i], bucket.leads[i] - left, left + right, repeat_digest)
            for i in section_indices
        }


def _iter_covered_spans(bucket: _Bucket, min_length: int) -> Iterator[_RepeatMatch]:
    """Yield the span covered by repeats in each section. All occurrences contain the anchor, so it is contiguous."""
    max_left = [0] * len(bucket.leads)
    max_right = [0] * len(bucket.leads)
    for left, right, section_indices in maximal_repeats(
        bucket.sections, bucket.leads, min_length
    ):
        for i in section_indices:
            if left > max_left[i]:
                max_left[i] = left
            if right > max_right[i]:
                max_right[i] = right
    extents = zip(bucket.digests, bucket.leads, max_left, max_right)
    yield from {
        (digest, anchor_offset - left, left + right, None)
        for digest, anchor_offset, left, right in extents
        if left + right
    }


def _slice_bytes(text: Column | str, starts: Column, ends: Column) -> Column:
    """Return a byte slice for each (start, end) pair. Spark's `substring` would copy the whole text for each slice."""

    @F.arrow_udf("array<binary>")
    def slice_texts(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = zip(to_utf8_bytes(texts), starts.to_pylist(), ends.to_pylist())
        slices = [
            [content[max(start, 0) : end] for start, end in zip(*bounds)]
            for content, *bounds in rows
        ]
        return pa.array(slices, pa.list_(pa.binary()))

    return slice_texts(text, starts, ends)


def _extract_sections(
    texts: DataFrame, min_length: int, anchor_length: int
) -> DataFrame:
    """Split `texts` (text_id, text, copies) into sections, returning their metadata without the bytes."""

    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for text_batch in split_text_batches(batches):
            contents = to_utf8_bytes(text_batch["text"])
            sections = pa.table(
                split_into_sections(contents, min_length, anchor_length)._asdict()
            )
            for section_batch in sections.to_batches(_ROWS_PER_BATCH):
                locations = zip(
                    *(
                        section_batch[name].to_numpy().tolist()
                        for name in ("text", "start", "length")
                    )
                )
                digests = [
                    xxhash.xxh3_128_digest(contents[i][start : start + length])
                    for i, start, length in locations
                ]
                text_metadata = text_batch.select(["text_id", "copies"]).take(
                    section_batch["text"]
                )
                columns = [
                    *text_metadata.columns,
                    *section_batch.columns[1:],
                    pa.array(digests, pa.binary()),
                ]
                yield pa.record_batch(
                    columns,
                    [
                        *text_metadata.column_names,
                        *section_batch.column_names[1:],
                        "digest",
                    ],
                )

    text_id_type = texts.schema["text_id"].dataType.simpleString()
    schema = f"text_id {text_id_type}, copies long, start long, length long, lead long, bucket long, digest binary"
    return texts.mapInArrow(extract_from_batches, schema)


def _deduplicate_sections(sections: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the distinct sections with their bytes, each sliced from the first text that contains it."""
    first_occurrences = sections.groupBy("digest", "bucket", "lead", "length").agg(
        F.sum("copies").alias("copies"),
        F.min(F.struct("text_id", "start")).alias("first"),
    )
    slice_spec = F.struct(
        "digest",
        "bucket",
        "lead",
        "copies",
        "first.start",
        F.expr("first.start + length").alias("end"),
    )
    slices_by_text = checkpoint_and_coalesce(
        first_occurrences.groupBy("first.text_id").agg(
            F.collect_list(slice_spec).alias("cuts")
        )
    )
    source_texts = prefilter_by_keys(
        texts.drop("copies"), slices_by_text.select("text_id")
    ).join(slices_by_text, "text_id")
    slices_with_bytes = F.arrays_zip(
        "cuts",
        _slice_bytes("text", F.col("cuts.start"), F.col("cuts.end")).alias("text"),
    )
    return source_texts.select(F.inline(slices_with_bytes)).select(
        "cuts.bucket", "cuts.digest", "text", "cuts.lead", "cuts.copies"
    )


def _scan_buckets(distinct_sections: DataFrame, config: _SearchConfig) -> DataFrame:
    def iter_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[_RepeatMatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for _, bucket_rows in groupby(rows, itemgetter(0)):
            # Add a section twice if it has multiple copies, so that it forms an LCP interval with itself.
            entries = [
                entry
                for _, *entry, copies in bucket_rows
                for _ in range(min(copies, 2))
            ]
            yield from config.report(_Bucket(*zip(*entries)), config.min_length)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {
                "text_id": pa.binary(),
                "start": pa.int64(),
                "length": pa.int64(),
                "name": pa.binary(),
            }
        )
        matches = iter_matches(batches)
        while chunk := list(islice(matches, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema)

    buckets = distinct_sections.repartition("bucket").sortWithinPartitions("bucket")
    return buckets.mapInArrow(
        scan_partition, "text_id binary, start long, length long, name binary"
    )


def _find_repeats(
    texts: DataFrame, config: _SearchConfig, anchor_length: int
) -> DataFrame:
    """Return (text_id, start, length, name) for each match that `config.report` finds in `texts` (text_id, text, copies).

    All occurrences of a window share a bucket, so the distinct sections of oversized buckets can be searched
    recursively with longer anchors. Once the anchor spans the whole window, each bucket has one distinct section.
    """
    sections = checkpoint_and_coalesce(
        _extract_sections(texts, config.min_length, anchor_length)
    )
    candidate_buckets = (
        sections.groupBy("bucket")
        .agg(F.sum("copies").alias("n"))
        .filter("n > 1")
        .select("bucket")
    )
    sections = checkpoint_and_coalesce(
        salted_join(sections, candidate_buckets, ["bucket"])
    )
    distinct_sections = _deduplicate_sections(sections, texts)

    bucket_sizes = sections.groupBy("bucket").agg(F.count_distinct("digest").alias("n"))
    oversized_buckets = checkpoint_and_coalesce(
        bucket_sizes.filter(F.col("n") > config.bucket_limit).select("bucket")
    )
    if anchor_length == config.min_length or oversized_buckets.isEmpty():
        matches = _scan_buckets(distinct_sections, config)
    else:
        distinct_sections = checkpoint_and_coalesce(distinct_sections)
        oversized_buckets = broadcast_if_small(oversized_buckets)
        subcorpus = distinct_sections.join(oversized_buckets, "bucket").select(
            F.col("digest").alias("text_id"), "text", "copies"
        )
        next_anchor_length = (
            config.min_length - (config.min_length - anchor_length) // 8
        )
        matches = _scan_buckets(
            distinct_sections.join(oversized_buckets, "bucket", "left_anti"), config
        ).union(_find_repeats(subcorpus, config, next_anchor_length))

    section_matches = matches.toDF("digest", "at", "length", "name")
    text_matches = salted_join(
        sections.select("text_id", "start", "digest"), section_matches, ["digest"]
    )
    return text_matches.select(
        "text_id", (F.col("start") + F.col("at")).alias("start"), "length", "name"
    )


def _search_documents(docs: DataFrame, config: _SearchConfig) -> DataFrame:
    if config.min_length < 1 or config.bucket_limit < 1:
        raise ValueError("min_length and bucket_limit must be positive")
    texts = deduplicate_documents(docs).selectExpr(
        "doc_id text_id", "binary(text) text", "1L copies"
    )
    matches = _find_repeats(texts, config, max(1, config.min_length // 4))
    return matches.selectExpr("text_id doc_id", "start", "start + length end", "name")


def _merge_overlapping_repeats(matches: DataFrame) -> DataFrame:
    """Merge overlapping repeats from adjacent sections that have the same occurrences, keeping the first one's `name`."""
    first_occurrences = matches.groupBy("name").agg(
        F.min(F.struct("doc_id", "start", "end")).alias("first")
    )
    occurrence_hash = F.bit_xor(
        F.xxhash64("doc_id", F.col("start") - F.col("first.start"))
    )
    signatures = checkpoint_and_coalesce(
        salted_join(matches, first_occurrences, ["name"])
        .groupBy("name", "first")
        .agg(occurrence_hash.alias("pattern"), F.count("*").alias("n_occurrences"))
        .select("name", "pattern", "n_occurrences", "first.*")
    )
    merge_keys = ["doc_id", "pattern", "n_occurrences"]
    merged_spans = merge_spans(signatures, merge_keys).join(
        signatures.drop("end"), [*merge_keys, "start"]
    )
    merged_repeats = merged_spans.selectExpr(
        "name", "n_occurrences", "end - start length"
    )
    merged_occurrences = salted_join(matches, merged_repeats, ["name"])
    return merged_occurrences.selectExpr(
        "name", "n_occurrences", "doc_id", "start", "start + length end"
    )


def _compute_match_extensions(
    occurrences: DataFrame, texts: DataFrame, max_extension: int
) -> DataFrame:
    """Count the bytes to the `left` and `right` of each repeat that match in all occurrences, up to `max_extension`."""

    @F.arrow_udf("long")
    def count_common_bytes(min_hex: pa.Array, max_hex: pa.Array) -> pa.Array:
        return pa.array(
            [
                common_prefix_length(*pair) // 2
                for pair in zip(to_utf8_bytes(min_hex), to_utf8_bytes(max_hex))
            ],
            pa.int64(),
        )

    starts = F.col("places.start")
    ends = F.col("places.end")
    left_context = _slice_bytes(
        "text", F.transform(starts, lambda start: start - max_extension), starts
    ).alias("before")
    right_context = _slice_bytes(
        "text", ends, F.transform(ends, lambda end: end + max_extension)
    ).alias("after")
    occurrences_by_doc = occurrences.groupBy("doc_id").agg(
        F.collect_list(F.struct("name", "start", "end")).alias("places")
    )
    return (
        texts.join(occurrences_by_doc, "doc_id")
        .select("doc_id", F.inline(F.arrays_zip("places", left_context, right_context)))
        .select(
            "doc_id",
            "places.*",
            F.reverse(F.hex("before")).alias("left"),
            F.hex("after").alias("right"),
        )
        .groupBy("name")
        .agg(
            *[
                count_common_bytes(F.min(side), F.max(side)).alias(side)
                for side in ("left", "right")
            ],
            F.min(F.struct("doc_id", "start", "end")).alias("first"),
        )
    )


def find_repeat_groups(
    docs: DataFrame, min_length: int = 400, bucket_limit: int = _BUCKET_LIMIT
) -> DataFrame:
    """Find all occurrences (repeat_id, n_occurrences, doc_id, start, end) of maximal repeats of at least `min_length` bytes.

    The scan finds repeats that are maximal within a section. These are merged and extended past section boundaries
    until their occurrences differ, so a shared passage or document of any length forms one group. `repeat_id` is the
    `doc_id:start:end` of the first occurrence. If every section of a repeat also occurs elsewhere, only the larger
    groups that cover it are returned.
    """
    texts = deduplicate_documents(docs).selectExpr("doc_id", "binary(text) text")
    matches = checkpoint_and_coalesce(
        _search_documents(
            docs, _SearchConfig(min_length, bucket_limit, _iter_occurrences)
        )
    )
    pending = materialize_to_parquet(_merge_overlapping_repeats(matches))
    completed = []
    max_extension = min_length
    while True:
        extended = materialize_to_parquet(
            salted_join(
                pending,
                _compute_match_extensions(pending, texts, max_extension),
                ["name"],
            ).selectExpr(
                "concat_ws(':', first.doc_id, first.start - left, first.end + right) repeat_id",
                *(
                    "n_occurrences",
                    "doc_id",
                    "start - left start",
                    "end + right end",
                    "name",
                ),
                f"greatest(left, right) < {max_extension} settled",
            )
        )
        completed.append(extended.filter("settled").drop("name", "settled"))
        pending = extended.filter("NOT settled").select(pending.columns)
        max_extension = max_extension * 8
        if pending.isEmpty():
            return reduce(DataFrame.union, completed).distinct()


def find_repeated_spans(
    docs: DataFrame, min_length: int = 400, bucket_limit: int = _BUCKET_LIMIT
) -> DataFrame:
    """Return the maximal byte spans (doc_id, start, end) covered by the occurrences from `find_repeat_groups`.

    Near-duplicates share many overlapping repeats, so each task merges them into spans during the scan.
    """
    return merge_spans(
        _search_documents(
            docs, _SearchConfig(min_length, bucket_limit, _iter_covered_spans)
        )
    )


def remove_repeats(
    docs: DataFrame, min_length: int = 400, bucket_limit: int = _BUCKET_LIMIT
) -> DataFrame:
    """Add `spans`, the sorted (start, end) pairs from `find_repeated_spans`, and `kept`, the bytes outside those spans.

    All occurrences are removed, including the first, and repeats are detected only in the original input. `kept` is
    binary because a span may end mid-character. Returns one row per `doc_id`; null text gives empty `spans` and `kept`.
    """
    spans_col = unique_column_name(docs, "found_spans")
    sorted_spans = F.array_sort(F.collect_list(F.struct("start", "end"))).alias(
        spans_col
    )
    spans_by_doc = (
        find_repeated_spans(docs, min_length, bucket_limit)
        .groupBy("doc_id")
        .agg(sorted_spans)
    )
    docs_with_spans = join_document_results(
        deduplicate_documents(docs), spans_by_doc
    ).withColumn("spans", F.coalesce(spans_col, F.array()))

    gap_starts = F.array_prepend(F.col("spans.end"), F.lit(0).cast("long"))
    gap_ends = F.array_append(
        F.col("spans.start"), F.octet_length(text_or_empty()).cast("long")
    )
    gaps = _slice_bytes(
        F.when(F.col(spans_col).isNotNull(), F.col("text")), gap_starts, gap_ends
    )
    remaining_text = F.when(F.col(spans_col).isNull(), text_or_empty()).otherwise(
        F.array_join(gaps.cast("array<string>"), "")
    )
    return docs_with_spans.withColumn("kept", remaining_text.cast("binary")).drop(
        spans_col
    )
