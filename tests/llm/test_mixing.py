from collections import Counter

import pytest

from railtally.llm import mixing
from tests.builders import table
from tests.llm.corpus import documents, with_clashing_columns
from tests.support import LARGE_SCALE_CONF, assert_rows, settings

SIZES = "doc_id long, source string, size long"
WEIGHTS = "source string, weight double"

SOURCES = ["big"] * 600 + [None] * 300 + ["small"] * 30 + ["unweighted"] * 10
CORPUS = [(doc_id, source, doc_id % 10) for doc_id, source in enumerate(SOURCES)]
TARGETS = {"big": 1100.0, None: 2200.0, "small": 270.0, "unweighted": 0.0}


def build_mix_plan(rows, seed=0):
    weights = [
        ("big", 1.0),
        ("big", 0.5),
        (None, 2.0),
        ("small", 9.0),
        ("absent", 5.0),
        ("unweighted", None),
    ]
    return mixing.plan_mix(
        table(SIZES, rows), table(WEIGHTS, weights), budget=3570, seed=seed
    )


@pytest.fixture(scope="module")
def mix():
    return build_mix_plan(CORPUS)


@pytest.fixture(scope="module")
def schedule(mix):
    return mix.schedule.orderBy("position").collect()


def test_document_sizes_counts_words_once_per_doc_id():
    rows = [(1, "a\tb\xa0c\n", "x")] * 2 + [
        (2, None, None),
        (None, "a", "x"),
        (3, "a " * 200_000, ""),
    ]
    sizes = mixing.document_sizes(with_clashing_columns(documents(rows)))
    assert_rows(sizes, [(1, "x", 2), (2, None, 0), (3, "", 200_000)])


def test_cyclic_weights_follow_code_point_order_with_nulls_last():
    names = ["", "Z", "a10", "a2", "ｚ", "🚆", None]
    sizes = table(
        SIZES, [(doc_id, name, 1) for doc_id, name in enumerate(names[::-1] * 2)]
    )
    assert_rows(
        mixing.assign_cyclic_weights(sizes, (5, 2, 1)),
        zip(names, [5.0, 2.0, 1.0, 5.0, 2.0, 1.0, 5.0]),
    )


@pytest.mark.parametrize(
    ("budget", "expected"), [(300, [0, 20, 120, 160]), (9999, [0, 20, 120, 2000])]
)
def test_redistributes_excess_budget_from_capped_sources(budget, expected):
    sizes = table(SIZES, [(0, "empty", 0), (1, "a", 10), (2, "b", 60), (3, "c", 1000)])
    targets = mixing.compute_source_targets(
        sizes, sizes.selectExpr("source", "1 weight"), budget, max_epochs=2
    )
    assert [row.target for row in targets.orderBy("source_size").collect()] == expected


def test_mix_fills_budget_and_approximates_source_targets(mix):
    rows = mixing.count_sampled_words(mix).collect()
    sampled_words = Counter()
    for row in rows:
        assert row.taken in (0, row.size, 2 * row.size) and row.target == pytest.approx(
            TARGETS[row.source]
        )
        sampled_words[row.source] += row.taken
    assert len(rows) == len(CORPUS) and 3570 - 9 < sampled_words.total() <= 3570
    assert dict(sampled_words) == pytest.approx(TARGETS, abs=9)


def test_every_schedule_prefix_approximates_target_proportions(schedule):
    sampled_words = Counter()
    for position, row in enumerate(schedule, start=1):
        sampled_words[SOURCES[row.doc_id]] += row.size
        assert row.position == position
        assert all(
            abs(sampled_words[source] - sampled_words.total() * target / 3570) < 18
            for source, target in TARGETS.items()
        )


def test_source_is_exhausted_and_reshuffled_before_next_epoch(schedule):
    source_rows = [row for row in schedule if SOURCES[row.doc_id] == "small"]
    first_epoch = [row.doc_id for row in source_rows[:27]]
    second_epoch = [row.doc_id for row in source_rows[27:]]
    assert [row.epoch for row in source_rows] == [0] * 27 + [1] * 27
    assert sorted(first_epoch) == sorted(second_epoch) != first_epoch != second_epoch


def test_mix_is_independent_of_row_order_and_partitioning(spark, schedule):
    with settings(spark, LARGE_SCALE_CONF):
        assert_rows(build_mix_plan(CORPUS[::-1]).schedule, schedule)
