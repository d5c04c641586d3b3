import random
from collections import defaultdict

from pyspark.sql import functions as F

from railtally.llm import boilerplate
from tests.llm.corpus import documents, with_clashing_columns
from tests.support import assert_rows

LONG_TEXT = "\n".join(f"line {number}\nMenu" for number in range(20_000))
ROWS = [
    (1, "Menu\nfirst\n\nOurs\nMenu", "a"),
    (2, " Menu\r\nOurs\n\nTwo sites\n", "b"),
    (3, "Menu", None),
    (4, "menu\n\nTwo sites", None),
    (5, "Two sites", None),
    (6, None, "c"),
    (7, "", "c"),
    (8, LONG_TEXT, "a"),
    (8, LONG_TEXT, "a"),
    (None, "Ours", "c"),
]


def test_removes_lines_by_distinct_site_count_not_frequency():
    cleaned = boilerplate.remove_boilerplate(
        with_clashing_columns(documents(ROWS)), min_sites=3
    )
    expected = [
        (1, "first\n\nOurs", 5, 2),
        (2, "Ours\n\nTwo sites\n", 5, 1),
        (3, "", 1, 1),
        (4, "menu\n\nTwo sites", 3, 0),
        (5, "Two sites", 1, 0),
        (6, None, 0, 0),
        (7, "", 0, 0),
        (8, LONG_TEXT.replace("\nMenu", ""), 40_000, 20_000),
    ]
    assert_rows(cleaned.select("doc_id", "text", "n_lines", "n_removed"), expected)


def test_deduplicates_boilerplate_and_preserves_columns(nothing_is_small):
    def build_corpus(rows):
        return with_clashing_columns(documents(rows)).withColumn(
            "n_chars", F.length("text").cast("long")
        )

    expected = [ROWS[0], (2, "Ours\n\nTwo sites\n", "b"), *ROWS[3:7]]
    assert_rows(
        boilerplate.deduplicate_boilerplate(build_corpus(ROWS[:7]), min_sites=3),
        build_corpus(expected),
    )


def test_site_threshold_is_exact_with_low_precision_sketch():
    rng, pages = random.Random(0), defaultdict(list)
    for n_sites in [*range(280, 320), 5, 900]:
        for site in rng.sample(range(1000), n_sites):
            pages[site].append(n_sites)
    docs = documents(
        (site, "\n".join(map(str, lines)), f"site{site}")
        for site, lines in pages.items()
    )
    expected = [
        (site, pos)
        for site, lines in pages.items()
        for pos, n_sites in enumerate(lines)
        if n_sites >= 300
    ]
    assert_rows(
        boilerplate.find_boilerplate(docs, min_sites=300, precision=7).drop(
            "line_hash"
        ),
        expected,
    )
