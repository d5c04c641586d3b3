"""Tests for the built-in corpus queries against the supplied tables."""

import math
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import duckdb
import pytest

from railtally.llm import queries
from tests.llm.corpus import tokenize_words
from tests.llm.test_repeats import brute_force_repeat_removal as repeats_by_brute_force
from tests.support import assert_rows, pairwise_auc

QUERIES_WITH_SQL = [
    "near_duplicate_groups",
    "boilerplate_removal",
    "benchmark_contamination",
]
QUERIES_WITHOUT_SQL = [
    "repeat_removal",
    "source_mix",
    "quality_scores",
    "language_model_scores",
    "license_scan",
]


@pytest.fixture(scope="module")
def database(data_root):
    connection = duckdb.connect()
    for name in ("documents", "labels", "benchmark"):
        connection.read_parquet(
            str(data_root / "sf0.01" / f"{name}.parquet")
        ).create_view(name)
    return connection


@pytest.fixture(scope="module")
def texts(database):
    return dict(database.sql("SELECT doc_id, text FROM documents").fetchall())


@pytest.fixture(scope="module")
def rows_of(spark, data_root):
    def run_query(name):
        return getattr(queries, name)(spark, str(data_root / "sf0.01")).collect()

    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(run_query, name)
            for name in QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL
        }
        yield lambda name: futures[name].result()


def fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(name, rows_of, database):
    expected = database.sql(queries.get_reference_sql(name))
    assert list(rows_of(name)[0].asDict()) == expected.columns
    assert_rows(rows_of(name), expected.fetchall())


def test_repeat_removal_matches_brute_force(rows_of, texts):
    expected = []
    for doc_id, spans, retained_bytes in repeats_by_brute_force(texts, 400):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(retained_bytes) + n_removed,
                n_removed,
                len(spans),
                sha256(retained_bytes).hexdigest(),
            )
        )
    assert_rows(rows_of("repeat_removal"), expected)


def test_quality_scores_predict_held_out_labels(rows_of, database):
    labels = dict(database.sql("SELECT doc_id, quality FROM labels").fetchall())
    rows = rows_of("quality_scores")
    assert all(row.held_out == (fold(row.doc_id, 5) == 0) for row in rows)
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        pairwise_auc(
            [labels[row.doc_id] for row in held_out_rows],
            [row.score for row in held_out_rows],
        )
        > 0.98
    )
    assert sum(
        row.predicted == labels[row.doc_id] for row in held_out_rows
    ) > 0.97 * len(held_out_rows)


def test_unigram_baseline_is_exact_and_model_outperforms_it_on_held_out_texts(
    rows_of, texts
):
    tokens_by_doc = {
        doc_id: [*tokenize_words(text), None] for doc_id, text in texts.items()
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if fold(doc_id, 7) != 2
        for token in tokens
    )
    total, expected = counts.total(), []
    for doc_id, tokens in tokens_by_doc.items():
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        expected.append(
            (
                doc_id,
                fold(doc_id, 7) == 2,
                len(tokens),
                sum(t in counts for t in tokens),
                total,
                base_score,
            )
        )
    rows = rows_of("language_model_scores")
    assert_rows([row[:-1] for row in rows], expected)
    gains = [row.score - row.base_score for row in rows if row.held_out]
    assert sum(gain > 0 for gain in gains) > 0.85 * len(gains) and all(
        row.score < 0 for row in rows
    )


def test_source_targets_match_iterative_budget_redistribution(rows_of, texts):
    rows = rows_of("source_mix")
    sizes = Counter()
    sampled_words = Counter()
    max_doc_sizes = Counter()
    for row in rows:
        assert (
            row.size == len(tokenize_words(texts[row.doc_id]))
            and row.taken <= 2 * row.size
        )
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    weights = {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted(sizes))}
    targets = {}
    while weights:
        scale = (1.5 * sizes.total() - sum(targets.values())) / sum(weights.values())
        capped_targets = {
            source: 2.0 * sizes[source]
            for source in weights
            if scale * weights[source] > 2 * sizes[source]
        }
        targets |= capped_targets or {
            source: scale * weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    assert len(rows) == len(texts)
    assert_rows(
        {(row.source, row.source_size, row.target) for row in rows},
        [(s, sizes[s], targets[s]) for s in sizes],
    )
    assert all(
        abs(sampled_words[source] - targets[source]) <= max_doc_sizes[source]
        for source in sizes
    )


def test_license_scan_flags_only_documents_with_license_notices(rows_of, texts):
    expected_ids = {
        doc_id
        for doc_id, text in texts.items()
        if "license" in text.lower() or "rights reserved" in text
    }
    assert (
        {row.doc_id for row in rows_of("license_scan") if row.licenses}
        == expected_ids
        != set()
    )
