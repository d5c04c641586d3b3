"""Extract the word shingles shared between the documents of a corpus.

Shingles are shuffled as 64-bit hashes, packed into one binary value per document batch and hash range, so the shuffle
is barely larger than the text. For documents of 1,000 shingles, one pair in 10^13 has a hash collision.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    hash_to_bucket,
    expand_group_indices,
    pack_arrays,
    find_run_offsets,
    mix64,
    split_text_batches,
    unpack_arrays,
)
from railtally.llm.documents import exclude_documents
from railtally.llm.words import split_words, hash_words
from railtally.operators.skew import salted_join
from railtally.runtime import checkpoint_and_coalesce, get_shuffle_partitions

_BATCH_BYTES = 2 << 20
_SHINGLES_PER_RANGE = 1 << 20
_MIN_BATCH_FREQUENCY = 4
_COMMON_IN_ALL = 1000
_MAX_COMMON_SHINGLES = 1 << 21
_COMMON_BAND = 64


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted (text index, hash) arrays of each text's distinct shingles. Fewer than `width` words form one shingle."""
    words = split_words(texts)
    word_counts = np.diff(words.bounds)
    # Zero-pad each text so that a short text's only shingle doesn't include words from the next text.
    padded = np.insert(hash_words(words), np.repeat(words.bounds[1:], width), 0)
    window_hashes = padded[: len(padded) - width + 1].copy()
    for step in range(1, width):
        window_hashes = (
            mix64(window_hashes * GOLDEN_RATIO_64)
            + padded[step : step + len(window_hashes)]
        )

    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    text_indices, positions = expand_group_indices(shingle_counts)
    hashes = window_hashes[
        sizes_to_offsets(word_counts + width)[text_indices] + positions
    ]
    for start, end in pairwise(sizes_to_offsets(shingle_counts).tolist()):
        hashes[start:end].sort()
    distinct_indices = find_run_offsets(text_indices, hashes)[:-1]
    return text_indices[distinct_indices], hashes[distinct_indices]


def _compute_shingle_stats(docs: DataFrame, width: int) -> DataFrame:
    """Compute two kinds of row in one pass: each document's shingle set digest and size, and, with a null `doc_id`,
    the hash and per-batch document frequency of each shingle that is frequent within a batch.
    """

    def compute_batch_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"doc_id": pa.int64(), "digest": pa.binary(), "n": pa.int64()}
        )
        for rows in split_text_batches(batches, _BATCH_BYTES):
            text_indices, hashes = shingle_sets(rows["text"], width)
            sizes = np.bincount(text_indices, minlength=len(rows))
            digests = [
                xxhash.xxh3_128_digest(hashes[start:end])
                for start, end in pairwise(sizes_to_offsets(sizes).tolist())
            ]
            yield pa.record_batch([rows["doc_id"], digests, sizes], schema)
            shingles, doc_freqs = np.unique(hashes, return_counts=True)
            is_common = doc_freqs >= _MIN_BATCH_FREQUENCY
            packed_hashes = pack_arrays(shingles[is_common], range(is_common.sum() + 1))
            yield pa.record_batch(
                [
                    pa.nulls(len(packed_hashes), pa.int64()),
                    packed_hashes,
                    doc_freqs[is_common],
                ],
                schema,
            )

    return checkpoint_and_coalesce(
        docs.mapInArrow(compute_batch_stats, "doc_id long, digest binary, n long")
    )


def _collect_common_shingles(shingle_stats: DataFrame) -> np.ndarray:
    """Collect the sorted hashes of the most frequent shingles, at most 16 MB. The selection does not affect results."""
    totals = (
        shingle_stats.filter("doc_id IS NULL")
        .groupBy("digest")
        .agg(F.sum("n").alias("n"))
    )
    common_shingles = checkpoint_and_coalesce(
        totals.filter(F.col("n") >= _COMMON_IN_ALL)
    )
    # This bounds the result size: at most k shingles can each account for 1/k of the total.
    min_frequency = (
        common_shingles.agg(F.sum("n")).first()[0] or 0
    ) / _MAX_COMMON_SHINGLES
    return np.sort(
        unpack_arrays(
            common_shingles.filter(F.col("n") >= min_frequency).toArrow()["digest"],
            np.uint64,
        )
    )


def _isin_sorted(hashes: np.ndarray, sorted_hashes: np.ndarray) -> np.ndarray:
    if not len(sorted_hashes):
        return np.zeros(len(hashes), bool)
    return (
        sorted_hashes.take(np.searchsorted(sorted_hashes, hashes), mode="clip")
        == hashes
    )


def _partition_shingles(
    rows: pa.RecordBatch, width: int, num_ranges: int, common_hashes: np.ndarray
) -> pa.RecordBatch:
    """Pack shingles into one row per hash range. Common shingles are assigned a range by `doc_id` to avoid skew."""
    text_indices, hashes = shingle_sets(rows["text"], width)
    doc_ids = rows["doc_id"].to_numpy()
    range_ids = hash_to_bucket(
        np.where(
            _isin_sorted(hashes, common_hashes), mix64(doc_ids)[text_indices], hashes
        ),
        num_ranges,
    )
    range_ids, order = np.divmod(
        np.sort(range_ids << 32 | np.arange(len(hashes))), 1 << 32
    )
    text_indices = text_indices[order]
    range_offsets = find_run_offsets(range_ids)
    doc_offsets = find_run_offsets(range_ids, text_indices)
    range_doc_offsets = np.searchsorted(doc_offsets, range_offsets)
    return pa.record_batch(
        {
            "range": range_ids[range_offsets[:-1]].astype(np.int32),
            "hashes": pack_arrays(hashes[order], range_offsets),
            "doc_ids": pack_arrays(
                doc_ids[text_indices[doc_offsets[:-1]]], range_doc_offsets
            ),
            "counts": pack_arrays(
                np.diff(doc_offsets).astype(np.int32), range_doc_offsets
            ),
        }
    )


def _compute_atom_weights(
    packed_shingles: pa.Table, common_hashes: np.ndarray
) -> pa.Table:
    """Return (doc_id, band, atom, weight) for one hash range. An atom's id is a hash of the documents that contain it."""
    hashes = unpack_arrays(packed_shingles["hashes"], np.uint64)
    order = np.argsort(hashes)
    hashes = hashes[order]
    run_offsets = find_run_offsets(hashes)
    shingles = hashes[run_offsets[:-1]]
    doc_freqs = np.diff(run_offsets)
    is_common = _isin_sorted(shingles, common_hashes)
    is_shared = is_common | (doc_freqs > 1)
    doc_ids = np.repeat(
        unpack_arrays(packed_shingles["doc_ids"], np.int64),
        unpack_arrays(packed_shingles["counts"], np.int32),
    )
    doc_ids = doc_ids[order[np.repeat(is_shared, doc_freqs)]]
    shingles = shingles[is_shared]
    doc_freqs = doc_freqs[is_shared]
    is_common = is_common[is_shared]

    doc_set_hashes = np.add.reduceat(
        mix64(mix64(doc_ids) + GOLDEN_RATIO_64), sizes_to_offsets(doc_freqs)[:-1]
    )
    postings = {
        "doc_id": doc_ids,
        "band": np.repeat(
            np.where(is_common, _COMMON_BAND, np.log2(doc_freqs)).astype(np.int32),
            doc_freqs,
        ),
        "atom": np.repeat(
            np.where(is_common, shingles, doc_set_hashes).view(np.int64), doc_freqs
        ),
    }
    atom_weights = (
        pa.table(postings)
        .group_by(list(postings), use_threads=False)
        .aggregate([([], "count_all")])
    )
    return atom_weights.rename_columns({"count_all": "weight"})


def shingle_corpus(docs: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Return the classes (doc_id, n_shingles, class_id) and atoms (doc_id, band, atom, weight) of distinct documents.

    Documents with identical shingle sets form a class, and only its smallest `doc_id` has atoms. An atom represents
    `weight` shingles shared by the same classes. `band` is the log2 of the number of those classes, so (band, atom)
    orders shingles from rare to common. To avoid skew, the most frequent shingles are never grouped in one task:
    each is its own atom in the last band.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    shingle_stats = _compute_shingle_stats(docs, width)
    doc_stats = shingle_stats.filter("doc_id IS NOT NULL")
    representatives = (
        doc_stats.filter("n > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    )
    classes = checkpoint_and_coalesce(
        salted_join(
            doc_stats, representatives.filter("copies > 1"), ["digest"], "left"
        ).select(
            "doc_id",
            F.col("n").alias("n_shingles"),
            F.coalesce("first", "doc_id").alias("class_id"),
        )
    )

    common_hashes = spark.sparkContext.broadcast(
        _collect_common_shingles(shingle_stats)
    )
    num_partitions = get_shuffle_partitions(spark)
    total_shingles = (
        classes.filter("doc_id = class_id").agg(F.sum("n_shingles")).first()[0] or 0
    )
    num_ranges = num_partitions * max(
        1, math.ceil(total_shingles / _SHINGLES_PER_RANGE / num_partitions)
    )

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _partition_shingles(rows, width, num_ranges, common_hashes.value)
            for rows in split_text_batches(batches, _BATCH_BYTES)
        )

    atoms = (
        exclude_documents(docs, classes.filter("doc_id != class_id"))
        .mapInArrow(
            partition_batches, "range int, hashes binary, doc_ids binary, counts binary"
        )
        .repartitionById(num_partitions, "range")
        .groupBy("range")
        .applyInArrow(
            lambda group: _compute_atom_weights(group, common_hashes.value),
            "doc_id long, band int, atom long, weight long",
        )
        .repartition("doc_id")
        .groupBy("doc_id", "band", "atom")
        .agg(F.sum("weight").alias("weight"))
    )
    return classes, atoms
