"""Text scoring with an n-gram language model stored in a log-frequency Bloom filter.

Every training n-gram is counted and stored at about two bytes each, so the filter grows with the corpus. It is built
in shards of bounded size. Small models are broadcast to the executors; for larger ones, the lookup keys are shuffled
to the shards instead. Both strategies produce the same scores.

Texts are tokenized on ASCII whitespace, with A to Z lowercased and one end token appended per text.
Tokens are identified by 64-bit hashes.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    hash_to_bucket,
    pack_arrays,
    chunk_by_size,
    find_run_offsets,
    mix64,
    split_text_batches,
    unpack_arrays,
)
from railtally.llm.bloom import ShardedBloomFilter, build_shard, level_midpoints
from railtally.llm.documents import count_text_bytes
from railtally.llm.words import split_words, hash_words
from railtally.runtime import checkpoint, checkpoint_and_release, get_shuffle_partitions

BROADCAST_LIMIT_BYTES = 256 << 20

_END_TOKEN_HASH = GOLDEN_RATIO_64
_TEXT_BYTES_PER_SHARD = 8 << 20
_KEYS_AT_ONCE = 1 << 21
_BLOCK_BYTES = 1 << 20
_PARTIAL_COUNTS_SCHEMA = (
    "shard int, of_tokens boolean, singles binary, keys binary, counts binary"
)
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


class ModelMetadata(NamedTuple):
    """Metadata needed for scoring: the training parameters, total token count and vocabulary size."""

    order: int
    base: float
    n_shards: int
    train_tokens: int
    vocabulary_size: int


@dataclass(frozen=True)
class LanguageModel:
    """`shards` has each shard's filter `words`, and the sorted `tokens` and exact `counts` for the unigram baseline."""

    shards: DataFrame
    statistics: ModelMetadata
    size_bytes: int


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes of all texts as one flat array, and the offsets that delimit each text."""
    words = split_words(texts)
    return np.insert(
        hash_words(words), words.bounds[1:], _END_TOKEN_HASH
    ), words.bounds + np.arange(len(words.bounds))


def _hash_ngrams(tokens: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Hash the n-gram ending at each token into row n - 1, padding the beginning of each text with a start marker."""
    ngrams = np.empty((order, len(tokens)), np.uint64)
    ngrams[0] = tokens
    for n in range(1, order):
        history = np.roll(ngrams[n - 1], 1)
        history[offsets[:-1]] = n
        ngrams[n] = mix64(history * GOLDEN_RATIO_64) + tokens
    return ngrams


def _count_keys(key_arrays: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys across all arrays, and their counts."""
    keys = np.concatenate(key_arrays)
    keys.sort()
    run_offsets = find_run_offsets(keys)
    return keys[run_offsets[:-1]], np.diff(run_offsets)


class _CountAccumulator:
    """Accumulates partial counts, periodically merging them by key to limit memory use."""

    def __init__(self) -> None:
        self._restart(np.empty(0, np.uint64), np.empty(0, np.int64))

    def _restart(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self._singles, self._keys, self._counts, self._loose = [], [keys], [counts], 0

    def add(self, rows: pa.RecordBatch) -> None:
        self._singles.append(unpack_arrays(rows["singles"], np.uint64))
        self._keys.append(unpack_arrays(rows["keys"], np.uint64))
        self._counts.append(unpack_arrays(rows["counts"], np.uint32))
        self._loose += len(self._singles[-1]) + len(self._keys[-1])
        if self._loose > _KEYS_AT_ONCE:
            self.totals()

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = _count_keys(self._singles + self._keys)
        np.add.at(
            counts,
            np.searchsorted(keys, np.concatenate(self._keys)),
            np.concatenate(self._counts) - 1,
        )
        self._restart(keys, counts)
        return keys, counts


def _partition_counts(
    keys: np.ndarray, counts: np.ndarray, of_tokens: bool, n_shards: int
) -> pa.RecordBatch:
    """Partition sorted keys into one row per shard. Most occur once and are shuffled as `singles`, without a count."""
    shard_ids = hash_to_bucket(keys, n_shards).astype(np.int32)
    offsets = find_run_offsets(shard_ids)
    repeated_indices = np.flatnonzero(counts > 1)
    repeated_offsets = np.searchsorted(repeated_indices, offsets)
    return pa.record_batch(
        {
            "shard": shard_ids[offsets[:-1]],
            "of_tokens": np.full(len(offsets) - 1, of_tokens),
            "singles": pack_arrays(keys[counts == 1], offsets - repeated_offsets),
            "keys": pack_arrays(keys[repeated_indices], repeated_offsets),
            "counts": pack_arrays(
                counts[repeated_indices].astype(np.uint32), repeated_offsets
            ),
        }
    )


def _compute_partial_counts(
    batches: Iterable[pa.RecordBatch], order: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate about two million n-grams at a time, emitting one row per shard and n-gram order."""

    def count_by_order(buffer: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for n in range(order if buffer else 0):
            yield _partition_counts(
                *_count_keys([ngrams[n] for ngrams in buffer]), n == 0, n_shards
            )

    buffer = []
    for batch in split_text_batches(batches):
        buffer.append(_hash_ngrams(*_hash_tokens(batch["text"]), order))
        if sum(ngrams.size for ngrams in buffer) > _KEYS_AT_ONCE:
            yield from count_by_order(buffer)
            buffer = []
    yield from count_by_order(buffer)


def fit_language_model(
    docs: DataFrame, order: int = 2, base: float = 1.5, bits_per_entry: int = 12
) -> LanguageModel:
    """Count all n-grams up to `order` in the `text` column, and store the counts quantized to powers of `base`.

    With 12 bits per entry, the false positive rate is about 1%. A null text contributes only an end token, duplicate
    rows are each counted, and an empty DataFrame produces a model with an empty vocabulary.
    """
    if order < 1 or base < 1.01 or bits_per_entry < 1:
        raise ValueError(
            "order and bits_per_entry must be positive, and base at least 1.01"
        )
    n_shards = max(
        1, math.ceil(count_text_bytes(docs) * order / 2 / _TEXT_BYTES_PER_SHARD)
    )

    def fit_shard(
        shard_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        accumulators = {True: _CountAccumulator(), False: _CountAccumulator()}
        for batch in batches:
            sizes = sum(
                pc.binary_length(batch[name]).to_numpy() for name in ("singles", "keys")
            )
            unigram_flags = batch["of_tokens"].to_numpy(zero_copy_only=False)
            for chunk, is_unigram in product(
                chunk_by_size(sizes, _BLOCK_BYTES), accumulators
            ):
                accumulators[is_unigram].add(
                    batch[chunk].filter(unigram_flags[chunk] == is_unigram)
                )
        (tokens, counts), (ngrams, ngram_counts) = (
            acc.totals() for acc in accumulators.values()
        )
        words = build_shard(
            np.append(tokens, ngrams),
            np.append(counts, ngram_counts),
            base,
            bits_per_entry,
        )
        binary_columns = {
            "words": [words.tobytes()],
            "tokens": [tokens.tobytes()],
            "counts": [counts.tobytes()],
        }
        yield pa.record_batch(
            {"shard": pa.array(shard_key), "n_tokens": [counts.sum()], **binary_columns}
        )

    shards = checkpoint_and_release(
        docs.select("text")
        .mapInArrow(
            lambda texts: _compute_partial_counts(texts, order, n_shards),
            _PARTIAL_COUNTS_SCHEMA,
        )
        .repartitionById(
            min(n_shards, get_shuffle_partitions(docs.sparkSession)), "shard"
        )
        .groupBy("shard")
        .applyInArrow(
            fit_shard,
            "shard int, n_tokens long, words binary, tokens binary, counts binary",
        )
    )
    sums = shards.agg(
        F.sum("n_tokens"), F.sum(F.length("words")), F.sum(F.length("tokens"))
    ).first()
    train_tokens, filter_bytes, token_bytes = (total or 0 for total in sums)
    metadata = ModelMetadata(order, base, n_shards, train_tokens, token_bytes // 8)
    return LanguageModel(shards, metadata, filter_bytes + 2 * token_bytes)


def _lookup_keys(
    keys: np.ndarray,
    bloom: ShardedBloomFilter,
    tokens: np.ndarray,
    counts: np.ndarray,
    base: float,
) -> np.ndarray:
    """Return one row per key with its Bloom filter level and exact unigram count (0 if not in the vocabulary)."""
    exact_counts = np.zeros(len(keys), np.int64)
    if len(tokens):
        indices = np.minimum(np.searchsorted(tokens, keys), len(tokens) - 1)
        exact_counts = np.where(tokens[indices] == keys, counts[indices], 0)
    return np.column_stack(
        [bloom.levels(keys, len(level_midpoints(base)) - 1), exact_counts]
    )


class _TextBlock:
    """A batch of texts and the sorted distinct n-gram `keys` that must be looked up to score them."""

    def __init__(self, doc_ids: pa.Array, texts: pa.Array, metadata: ModelMetadata):
        self._doc_ids = doc_ids
        self._statistics = metadata
        tokens, self._bounds = _hash_tokens(texts)
        self.keys, self._key_of = np.unique(
            _hash_ngrams(tokens, self._bounds, metadata.order), return_inverse=True
        )

    def scores(self, lookup_results: np.ndarray, weight: float) -> pa.RecordBatch:
        starts = self._bounds[:-1]
        train_tokens = self._statistics.train_tokens
        smoothed_total = train_tokens + self._statistics.vocabulary_size + 1
        estimates = level_midpoints(self._statistics.base)[lookup_results[:, 0]][
            self._key_of
        ]
        ngram_counts = np.minimum(estimates[0], train_tokens)
        n_texts = ngram_counts[-1]
        probability = (ngram_counts + 1) / smoothed_total
        for estimate in estimates[1:]:
            history_counts = np.roll(ngram_counts, 1)
            history_counts[starts] = n_texts
            # An n-gram cannot be more frequent than its prefix or suffix, so this cap removes most false positives.
            ngram_counts = np.minimum(
                estimate, np.minimum(history_counts, ngram_counts)
            )
            interpolated = (
                weight * ngram_counts / np.maximum(history_counts, 1)
                + (1 - weight) * probability
            )
            probability = np.where(history_counts > 0, interpolated, probability)
        exact_counts = lookup_results[:, 1][self._key_of[0]]
        return pa.record_batch(
            {
                "doc_id": self._doc_ids,
                "n_tokens": np.diff(self._bounds),
                "n_known": np.add.reduceat(np.sign(exact_counts), starts),
                "base_score": np.add.reduceat(
                    np.log10((exact_counts + 1) / smoothed_total), starts
                ),
                "score": np.add.reduceat(np.log10(probability), starts),
            }
        )


def _score_by_broadcast(
    texts: DataFrame, model: LanguageModel, weight: float
) -> DataFrame:
    metadata = model.statistics
    column_names = ["words", "tokens", "counts"]
    sizes = np.zeros((metadata.n_shards, len(column_names)), np.int64)
    sizes[:, 0] = 1
    for shard, *lengths in model.shards.select(
        "shard", *map(F.length, column_names)
    ).collect():
        sizes[shard] = np.array(lengths) // 8
    shard_offsets = [sizes_to_offsets(column) for column in sizes.T]
    arrays = [np.zeros(offsets[-1], np.uint64) for offsets in shard_offsets]
    for shard, *buffers in model.shards.select("shard", *column_names).toLocalIterator(
        prefetchPartitions=True
    ):
        for array, offsets, buffer in zip(arrays, shard_offsets, buffers):
            array[offsets[shard] : offsets[shard + 1]] = np.frombuffer(
                buffer, np.uint64
            )
    broadcast_model = texts.sparkSession.sparkContext.broadcast(
        (shard_offsets[0], *arrays)
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_offsets, words, tokens, counts = broadcast_model.value
        bloom = ShardedBloomFilter(metadata.n_shards, 0, word_offsets, words)
        for batch in split_text_batches(batches, _BLOCK_BYTES):
            block = _TextBlock(batch["doc_id"], batch["text"], metadata)
            yield block.scores(
                _lookup_keys(
                    block.keys, bloom, tokens, counts.view(np.int64), metadata.base
                ),
                weight,
            )

    return texts.mapInArrow(score_batches, _SCORES_SCHEMA)


def _score_by_shuffle(
    texts: DataFrame, model: LanguageModel, weight: float
) -> DataFrame:
    """Score texts by shuffling each block's distinct keys to their shards, which stream the lookups to bound memory."""
    metadata = model.statistics

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _BLOCK_BYTES):
            list_columns = [
                pa.ListArray.from_arrays([0, len(batch)], column)
                for column in batch.columns
            ]
            yield pa.record_batch(list_columns, batch.column_names)

    def iter_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.StructScalar, _TextBlock]]:
        for batch in batches:
            for row in batch.to_struct_array():
                yield row, _TextBlock(
                    row["doc_id"].values, row["text"].values, metadata
                )

    def partition_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, block in iter_blocks(batches):
            shard_ids = hash_to_bucket(block.keys, metadata.n_shards).astype(np.int32)
            offsets = find_run_offsets(shard_ids)
            columns = [
                shard_ids[offsets[:-1]],
                pa.repeat(row["block"], len(offsets) - 1),
                pack_arrays(block.keys, offsets),
            ]
            yield pa.record_batch(columns, ["shard", "block", "keys"])

    def query_shard(
        shard_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        words = np.zeros(1, np.uint64)
        tokens = np.empty(0, np.uint64)
        counts = np.empty(0, np.int64)
        for batch in batches:
            if batch["words"][0].is_valid:
                words, tokens, counts = (
                    unpack_arrays(batch[name][:1], np.uint64)
                    for name in ("words", "tokens", "counts")
                )
                batch = batch[1:]
            bloom = ShardedBloomFilter(
                metadata.n_shards,
                shard_key[0].as_py(),
                np.array([0, len(words)]),
                words,
            )
            results = _lookup_keys(
                unpack_arrays(batch["keys"], np.uint64),
                bloom,
                tokens,
                counts.view(np.int64),
                metadata.base,
            )
            packed_results = pack_arrays(
                results,
                sizes_to_offsets(
                    [len(keys) // 8 for keys in batch["keys"].to_pylist()]
                ),
            )
            yield batch.select(["block", "shard"]).append_column(
                "found", packed_results
            )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, block in iter_blocks(batches):
            yield block.scores(
                unpack_arrays(row["found"].values, np.int64).reshape(-1, 2), weight
            )

    packed_texts = texts.mapInArrow(
        pack_blocks, "doc_id array<long>, text array<string>"
    )
    # Checkpoint first so that the generated block ids are deterministic.
    blocks = checkpoint(packed_texts).withColumn(
        "block", F.monotonically_increasing_id()
    )
    lookup_results = (
        blocks.mapInArrow(partition_keys, "shard int, block long, keys binary")
        .unionByName(model.shards.drop("n_tokens"), allowMissingColumns=True)
        .repartition("shard")
        .sortWithinPartitions("shard", F.asc_nulls_first("block"))
        .groupBy("shard")
        .applyInArrow(query_shard, "block long, shard int, found binary")
        .groupBy("block")
        .agg(
            F.array_sort(F.collect_list(F.struct("shard", "found"))).found.alias(
                "found"
            )
        )
    )
    return blocks.join(lookup_results, "block").mapInArrow(
        score_batches, _SCORES_SCHEMA
    )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    weight: float = 0.3,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Return (doc_id, n_tokens, n_known, base_score, score) per row. Scores are log10 probabilities of the whole text.

    `score` uses only the Bloom filter, with Jelinek-Mercer smoothing: each order's relative frequency is weighted by
    `weight` and the lower orders by `1 - weight`, down to add-one smoothed unigrams. An unseen history backs off fully
    to the lower orders. `base_score` is a baseline from the same unigram model with exact counts, and `n_known` is the
    number of in-vocabulary tokens.

    A null text is scored as a single end token. A model trained on no texts assigns probability 1 to every text.
    """
    if not 0 <= weight < 1:
        raise ValueError("weight must lie in [0, 1)")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return (
        _score_by_broadcast
        if model.size_bytes <= broadcast_limit
        else _score_by_shuffle
    )(texts, model, weight)
