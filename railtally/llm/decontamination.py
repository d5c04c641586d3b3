"""Detect benchmark contamination in training documents using a positional inverted index.

The index is partitioned by document: each row is a segment covering a few megabytes of text, with its own terms and
postings. This means it is built without a shuffle, frequent words never become hot keys, and a persisted index can be
reused for new benchmarks. Terms are compared as text, never as hashes.

Text is tokenized on non-alphanumeric ASCII characters, and A-Z is lowercased.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.llm.arrays import (
    sizes_to_offsets,
    expand_group_indices,
    chunk_by_size,
    find_run_offsets,
    split_text_batches,
)
from railtally.llm.documents import (
    deduplicate_documents,
    count_text_bytes,
    exclude_documents,
)
from railtally.llm.spans import merge_spans
from railtally.llm.words import NON_ALPHANUMERIC, split_words, words_to_array
from railtally.operators.ranking import with_running_totals
from railtally.runtime import checkpoint

INDEX_SCHEMA = "doc_ids array<long>, n_words array<long>, terms binary, frequencies binary, positions binary"

_SEGMENT_BYTES = 4 << 20
_CANDIDATES_PER_BATCH = 1 << 20
_NO_TERM = -1


def build_index(docs: DataFrame, segment_bytes: int = _SEGMENT_BYTES) -> DataFrame:
    """Deduplicate by `doc_id` and build an index with one row per segment. Write it to Parquet to reuse it.

    `terms` holds the segment's distinct words, space-separated. `frequencies` gives the number of `positions` entries
    for each term, in order; both are packed 32-bit integers. Positions are word offsets into the segment's
    concatenated documents.
    """

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, segment_bytes):
            words = split_words(batch["text"], NON_ALPHANUMERIC)
            encoded = words_to_array(words).dictionary_encode()
            term_ids = encoded.indices.to_numpy().astype(np.int64)
            postings = np.sort(term_ids << 32 | np.arange(len(term_ids)))
            yield pa.record_batch(
                {
                    "doc_ids": [batch["doc_id"].to_numpy()],
                    "n_words": [np.diff(words.bounds)],
                    "terms": [
                        b" ".join(encoded.dictionary.to_numpy(zero_copy_only=False))
                    ],
                    "frequencies": [np.bincount(term_ids).astype("<i4").tobytes()],
                    "positions": [postings.astype("<i4").tobytes()],
                }
            )

    return (
        deduplicate_documents(docs)
        .select("doc_id", "text")
        .mapInArrow(build_segments, INDEX_SCHEMA)
    )


class _Phrases(NamedTuple):
    """Distinct n-grams per benchmark item. `words` holds indices into `vocabulary`, right-padded with `_NO_TERM`."""

    vocabulary: pa.Array
    words: np.ndarray
    item_ids: pa.Array
    item_starts: np.ndarray


def _extract_phrases(items: pa.Table, window: int) -> _Phrases:
    words = split_words(items["text"].combine_chunks(), NON_ALPHANUMERIC)
    encoded = words_to_array(words).dictionary_encode()
    lengths = np.diff(words.bounds)
    item_idx, start = expand_group_indices(
        np.maximum(lengths - window + 1, lengths > 0)
    )
    positions = start[:, None] + np.arange(window)
    term_ids = np.append(encoded.indices.to_numpy(), np.int32(_NO_TERM))
    ngrams = term_ids[
        np.where(
            positions < lengths[item_idx, None],
            words.bounds[item_idx, None] + positions,
            -1,
        )
    ]
    _, unique_idx = np.unique(
        np.column_stack([item_idx, ngrams]), axis=0, return_index=True
    )
    return _Phrases(
        encoded.dictionary,
        ngrams[unique_idx],
        items["item_id"].combine_chunks().take(item_idx[unique_idx]),
        start[unique_idx],
    )


class _IndexSegment:
    """One row of the index. `_postings` is sorted, with each entry packed as `term_id << 32 | position`."""

    def __init__(self, row: dict):
        self.doc_ids = np.array(row["doc_ids"], np.int64)
        self.doc_bounds = sizes_to_offsets(row["n_words"])
        self._terms = pc.split_pattern(
            pa.array([row["terms"]], pa.large_binary()), b" "
        ).flatten()
        self._frequencies = np.frombuffer(row["frequencies"], "<i4")
        self._first_posting = sizes_to_offsets(self._frequencies)
        self._positions = np.frombuffer(row["positions"], "<i4")
        self._postings = (
            np.repeat(np.arange(len(self._frequencies)) << 32, self._frequencies)
            | self._positions
        )

    def search(self, phrases: _Phrases, slop: int) -> Iterator[pa.RecordBatch]:
        """Yield phrase matches, skipping phrases with a term that is missing from this segment."""
        vocab_to_term_id = (
            pc.index_in(phrases.vocabulary, value_set=self._terms)
            .fill_null(_NO_TERM)
            .to_numpy()
        )
        is_padding = phrases.words == _NO_TERM
        candidate_idx = np.flatnonzero(
            (is_padding | (vocab_to_term_id[phrases.words] != _NO_TERM)).all(axis=1)
        )
        term_ids = np.where(
            is_padding[candidate_idx],
            _NO_TERM,
            vocab_to_term_id[phrases.words[candidate_idx]],
        ).astype(np.int64)
        frequencies = np.where(
            term_ids == _NO_TERM, np.iinfo(np.int32).max, self._frequencies[term_ids]
        )
        for chunk in chunk_by_size(
            frequencies.min(axis=1) * np.int64(slop + 1), _CANDIDATES_PER_BATCH
        ):
            phrase_idx, start = self._intersect(
                term_ids[chunk], np.argsort(frequencies[chunk], axis=1), slop
            )
            end = self._walk(term_ids[chunk][phrase_idx], start)
            n_skipped = (
                end - start - (term_ids[chunk] != _NO_TERM).sum(axis=1)[phrase_idx]
            )
            doc_idx = np.searchsorted(self.doc_bounds, start, "right") - 1
            matched_idx = candidate_idx[chunk][phrase_idx]
            matches = {
                "doc_id": self.doc_ids[doc_idx],
                "item_id": phrases.item_ids.take(matched_idx),
                "item_start": phrases.item_starts[matched_idx],
                "start": start - self.doc_bounds[doc_idx],
                "end": end - self.doc_bounds[doc_idx],
                "n_skipped": n_skipped,
            }
            yield pa.record_batch(matches).filter(
                (n_skipped <= slop) & (end <= self.doc_bounds[doc_idx + 1])
            )

    def _next_position(
        self, term_ids: np.ndarray, min_position: np.ndarray
    ) -> np.ndarray:
        """Return each term's first position at or after `min_position`, or the segment length if there is none."""
        length = len(self._postings)
        target = (term_ids << 32) + min_position
        found = self._postings[
            np.minimum(np.searchsorted(self._postings, target), length - 1)
        ]
        return np.where(
            found >= target, np.minimum(found - (term_ids << 32), length), length
        )

    def _intersect(
        self, term_ids: np.ndarray, rarest_first: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (phrase index, start) where every term occurs at its expected offset or up to `slop` words later."""
        rarest_term = term_ids[np.arange(len(term_ids)), rarest_first[:, 0]]
        phrase_idx, candidate_idx = expand_group_indices(
            self._frequencies[rarest_term] * np.int64(slop + 1)
        )
        posting_idx, shift = np.divmod(candidate_idx, slop + 1)
        start = (
            self._positions[self._first_posting[rarest_term][phrase_idx] + posting_idx]
            - rarest_first[phrase_idx, 0]
            - shift
        )
        candidates = np.sort((phrase_idx << 32 | start)[start >= 0])
        phrase_idx, start = np.divmod(
            candidates[find_run_offsets(candidates)[:-1]], 1 << 32
        )
        for offsets in rarest_first.T[1:]:
            term_id = term_ids[phrase_idx, offsets[phrase_idx]]
            expected_position = start + offsets[phrase_idx]
            within_slop = (term_id == _NO_TERM) | (
                self._next_position(term_id, expected_position)
                <= expected_position + slop
            )
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]
        first_term_matches = (
            self._next_position(term_ids[phrase_idx, 0], start) == start
        )
        return phrase_idx[first_term_matches], start[first_term_matches]

    def _walk(self, term_ids: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Greedily match each phrase's terms in order from `start` and return the exclusive end position."""
        end = start
        for term_id in term_ids.T:
            end = np.where(
                term_id == _NO_TERM, end, self._next_position(term_id, end) + 1
            )
        return end


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the distinct items in one or more blocks, each with at most `block_bytes` of text plus one item."""
    items = benchmark.select("item_id", "text").filter("text != ''").distinct()
    text_bytes = F.octet_length("text")
    items_with_totals = checkpoint(
        with_running_totals(items, [], ["item_id", "text"], {"bytes": text_bytes})
    )
    for block_idx in range(
        max(1, math.ceil(count_text_bytes(items_with_totals) / block_bytes))
    ):
        yield items_with_totals.filter(
            F.floor((F.col("running_bytes") - text_bytes) / block_bytes) == block_idx
        ).toArrow()


def find_matches(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 0,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Find all occurrences in the index of the `window`-word n-grams in `benchmark` (item_id, text).

    An item shorter than `window` is matched as one phrase, and items without words are ignored. Up to `slop` extra
    words may appear between a phrase's words, which must stay in order. Each row has `doc_id`, `item_id`, `item_start`
    (the offset of the phrase's first occurrence in the item), the document word range [`start`, `end`), and
    `n_skipped` (0 for an exact match).

    The benchmark is broadcast in blocks of about `block_bytes`, each requiring one scan of the index.
    """
    if window < 1 or slop < 0:
        raise ValueError("window must be positive, and slop must not be negative")
    item_id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id long, item_id {item_id_type}, item_start long, start long, end long, n_skipped long"

    def find_block_matches(items: pa.Table) -> DataFrame:
        broadcast_phrases = index.sparkSession.sparkContext.broadcast(
            tuple(_extract_phrases(items, window))
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_struct_array():
                    yield from _IndexSegment(row.as_py()).search(
                        _Phrases(*broadcast_phrases.value), slop
                    )

        try:
            return checkpoint(index.mapInArrow(search_partition, schema))
        finally:
            broadcast_phrases.unpersist()

    return reduce(
        DataFrame.union,
        map(find_block_matches, _iter_benchmark_blocks(benchmark, block_bytes)),
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return `n_words`, `n_hit` (words within any match), sorted distinct `item_ids` and `contaminated` per `doc_id`.

    Null text has zero words. Duplicate items count once. Items with a null ID match but are omitted from `item_ids`.
    """
    index = checkpoint(build_index(docs))
    matches = find_matches(index, benchmark, window, slop)
    doc_lengths = index.select(
        F.inline(F.arrays_zip("doc_ids", "n_words")).alias("doc_id", "n_words")
    )
    hit_counts = (
        merge_spans(matches)
        .groupBy("doc_id")
        .agg(F.sum(F.col("end") - F.col("start")).alias("n_hit"))
    )
    matched_items = matches.groupBy("doc_id").agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids")
    )
    return doc_lengths.join(
        hit_counts.join(matched_items, "doc_id"), "doc_id", "left"
    ).select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop documents that match any benchmark n-gram, returning one row per `doc_id` with the input columns."""
    matches = find_matches(checkpoint(build_index(docs)), benchmark, window, slop)
    return exclude_documents(
        deduplicate_documents(docs), matches.select("doc_id").distinct()
    )
