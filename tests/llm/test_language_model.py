import math
import random
from collections import Counter

import numpy as np
import pytest

from railtally.llm import bloom, language_model
from tests.llm.corpus import documents, prose, with_clashing_columns, tokenize_words
from tests.support import assert_rows

START, END = object(), object()
TRAINING_TEXTS = [
    *(prose(number, 200) for number in range(40)),
    "The END",
    "the end",
    None,
    "",
    "la " * 900,
]
SCORING_ROWS = [
    *enumerate([*TRAINING_TEXTS, prose("unseen", 200_000), "never seen"]),
    (None, "the end"),
    (0, TRAINING_TEXTS[0]),
]


def n_grams(text, n):
    tokens = [*[START] * (n - 1), *tokenize_words(text), END]
    return [tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)]


def brute_force_scores(order, base, weight):
    """Yield the expected score rows, assuming no Bloom filter false positives."""
    counts = Counter(
        gram
        for text in TRAINING_TEXTS
        for n in range(1, order + 1)
        for gram in n_grams(text, n)
    )
    total = sum(count + 1 for gram, count in counts.items() if len(gram) == 1) + 1
    lower_bounds = bloom.level_lower_bounds(base)
    midpoints = bloom.level_midpoints(base)
    quantized_counts = Counter(
        {
            gram: midpoints[(lower_bounds <= count).sum()]
            for gram, count in counts.items()
        }
    )

    def probability(gram):
        if len(gram) == 1:
            return (quantized_counts[gram] + 1) / total
        context_count = quantized_counts[(END,) if gram[-2] is START else gram[:-1]]
        backoff_prob = probability(gram[1:])
        return (
            weight * quantized_counts[gram] / context_count
            + (1 - weight) * backoff_prob
            if context_count
            else backoff_prob
        )

    for doc_id, text in SCORING_ROWS:
        unigram_counts = [counts[gram] for gram in n_grams(text, 1)]
        base_score = sum(math.log10((count + 1) / total) for count in unigram_counts)
        score = sum(math.log10(probability(gram)) for gram in n_grams(text, order))
        yield doc_id, len(unigram_counts), sum(
            map(bool, unigram_counts)
        ), base_score, score


@pytest.fixture(scope="module")
def roomy_model():
    """Fit a multi-shard trigram model with enough bits per entry to make false positives negligible."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(language_model, "_TEXT_BYTES_PER_SHARD", 8000)
        patch.setattr(language_model, "_KEYS_AT_ONCE", 500)
        docs = with_clashing_columns(documents((None, text) for text in TRAINING_TEXTS))
        return language_model.fit_language_model(
            docs, order=3, base=1.5, bits_per_entry=4000
        )


@pytest.mark.parametrize("broadcast_limit", [1 << 30, 0], ids=["broadcast", "shuffle"])
def test_scores_match_brute_force_with_quantized_counts(roomy_model, broadcast_limit):
    scores = language_model.score_texts(
        with_clashing_columns(documents(SCORING_ROWS)),
        roomy_model,
        0.4,
        broadcast_limit,
    )
    assert_rows(scores, brute_force_scores(3, 1.5, 0.4))


def test_original_word_order_scores_higher_than_shuffled():
    model = language_model.fit_language_model(documents(enumerate(TRAINING_TEXTS)))
    words = TRAINING_TEXTS[0].split()
    docs = documents(
        [
            (1, TRAINING_TEXTS[0]),
            (2, " ".join(random.Random(0).sample(words, len(words)))),
        ]
    )
    original, shuffled = (
        language_model.score_texts(docs, model).orderBy("doc_id").collect()
    )
    assert (
        original.base_score == pytest.approx(shuffled.base_score)
        and original.score > shuffled.score + 100
    )


@pytest.mark.parametrize("broadcast_limit", [1 << 30, -1], ids=["broadcast", "shuffle"])
def test_fit_and_score_handle_empty_tables(broadcast_limit):
    model = language_model.fit_language_model(documents([]))
    scores = language_model.score_texts(
        documents([(1, "a b")]), model, broadcast_limit=broadcast_limit
    )
    assert_rows(scores, [(1, 3, 0, 0.0, 0.0)])
    assert (
        language_model.score_texts(
            documents([]), model, broadcast_limit=broadcast_limit
        ).collect()
        == []
    )


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(1 << 64, size=(2, 50_000), dtype=np.uint64)
    counts = rng.zipf(2, len(keys))
    shard = bloom.build_shard(keys, counts, 2, bits_per_entry=12)
    bloom_filter = bloom.ShardedBloomFilter(1, 0, np.array([0, len(shard)]), shard)
    level_errors = bloom_filter.levels(keys, 62) - (np.floor(np.log2(counts)) + 1)
    assert (
        level_errors.min() == 0
        and (level_errors > 0).mean() < 0.015
        and (bloom_filter.levels(absent_keys, 62) > 0).mean() < 0.015
    )
