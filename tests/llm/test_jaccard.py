import random
from fractions import Fraction
from itertools import combinations

import pytest

from railtally.llm import jaccard, shingles
from tests.llm.corpus import documents, prose, docs_with_edge_case_ids, tokenize_words
from tests.support import assert_rows


def shingle_set(text, width):
    words = tokenize_words(text)
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_near_duplicates(texts, threshold, width):
    """Return all near-duplicate pairs and each document's (doc_id, n_shingles, component_id, class_id)."""
    sets = {doc_id: shingle_set(text, width) for doc_id, text in sorted(texts.items())}
    sizes = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    )
    links = [
        (a, b, overlap, overlap / union)
        for a, b, overlap, union in sizes
        if overlap and overlap >= threshold * union
    ]
    component_ids = {doc_id: doc_id for doc_id in sets}
    for a, b, *_ in links:
        min_label, max_label = sorted((component_ids[a], component_ids[b]))
        if min_label != max_label:
            component_ids = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in component_ids.items()
            }
    class_ids = {
        doc_shingles: doc_id
        for doc_id, doc_shingles in reversed(sets.items())
        if doc_shingles
    }
    return links, [
        (
            doc_id,
            len(doc_shingles),
            component_ids[doc_id],
            class_ids.get(doc_shingles, doc_id),
        )
        for doc_id, doc_shingles in sets.items()
    ]


def numbered_words(start, end):
    return " ".join(f"w{number}" for number in range(start, end))


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(5)}"
    return " ".join(words)


@pytest.fixture
def scaled_down(monkeypatch):
    """Lower the thresholds so a few hundred documents produce multiple tiles per atom and some common shingles."""
    monkeypatch.setattr(jaccard, "_TILE_SIDE", 7)
    monkeypatch.setattr(shingles, "_COMMON_IN_ALL", 60)


def test_groups_match_brute_force_connected_components(scaled_down):
    rng = random.Random(1)
    template = prose("template", 90)
    long_text = prose("long", 60_000)
    cases = [
        "One Two\tthree",
        "one two  THREE\n",
        "one two",
        "Å",
        "å",
        None,
        None,
        "",
        " \n",
        # Exactly at the threshold, and just below it.
        numbered_words(0, 16),
        numbered_words(0, 20),
        numbered_words(100, 115),
        numbered_words(100, 119),
        # A transitive chain whose first and last documents share no shingles.
        *(numbered_words(start, start + 44) for start in range(1000, 1060, 5)),
        long_text,
        apply_random_edits(long_text, rng, 50),
        long_text[: len(long_text) // 2] + prose("other half", 30_000),
        "la " * 5,
        "la " * 500,
        *(apply_random_edits(template, rng, rng.randrange(6)) for _ in range(150)),
        *(f"{template} {prose(number, number)}" for number in range(10, 70)),
    ]  # Assign random IDs so that ID order is independent of the text.
    texts = dict(zip(rng.sample(range(-200, 1 << 40, 7919), len(cases)), cases))
    assert_rows(
        jaccard.near_duplicate_groups(docs_with_edge_case_ids(texts)),
        brute_force_near_duplicates(texts, Fraction(3, 4), 5)[1],
    )


def test_finds_all_similar_class_pairs_with_overlap(scaled_down, nothing_is_small):
    rng = random.Random(2)
    texts = {
        doc_id: " ".join(rng.choices("abcd", k=rng.randint(1, 14)))
        for doc_id in range(200)
    }
    links, groups = brute_force_near_duplicates(texts, Fraction(3, 5), 2)
    class_ids = {class_id for *_, class_id in groups}
    actual = jaccard.find_similar_pairs(
        docs_with_edge_case_ids(texts), threshold=0.6, width=2
    )
    assert_rows(
        actual.links, [link for link in links if class_ids.issuperset(link[:2])]
    )
    assert_rows(
        actual.classes,
        [(doc_id, size, class_id) for doc_id, size, _, class_id in groups],
    )


def test_large_near_duplicate_group_avoids_quadratic_comparisons(monkeypatch):
    words = numbered_words(0, 200).split()
    candidate_counts = []
    original_links = jaccard._links

    def links_spy(index, candidates):
        candidate_counts.append(candidates.count())
        return original_links(index, candidates)

    monkeypatch.setattr(jaccard, "_links", links_spy)
    near_duplicates = [
        (n, " ".join([*words[: n % 200], f"own{n}", *words[n % 200 + 1 :]]))
        for n in range(1500)
    ]
    assert_rows(
        jaccard.remove_near_duplicates(documents(near_duplicates)),
        documents(near_duplicates[:1]),
    )
    assert sum(candidate_counts) < 5 * len(near_duplicates)
