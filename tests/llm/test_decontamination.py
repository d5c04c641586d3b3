import random

import pytest

from railtally.llm import decontamination
from tests.builders import table
from tests.llm.corpus import documents, prose, docs_with_edge_case_ids
from tests.support import assert_rows

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_contamination(texts, items, window, slop):
    for item_id, item in items:
        item_words = item.split()
        starts = range(max(len(item_words) - window + 1, bool(item_words)))
        for phrase, item_start in {
            tuple(item_words[pos : pos + window]): pos for pos in reversed(starts)
        }.items():
            for doc_id, text in texts.items():
                doc_words = text.split()
                for start in (
                    pos for pos, word in enumerate(doc_words) if word == phrase[0]
                ):
                    unmatched, end = list(phrase), start
                    while unmatched and end < min(
                        len(doc_words), start + len(phrase) + slop
                    ):
                        unmatched = unmatched[doc_words[end] == unmatched[0] :]
                        end = end + 1
                    if not unmatched:
                        yield doc_id, item_id, item_start, start, end, end - start - len(
                            phrase
                        )


@pytest.mark.parametrize("slop", [0, 2])
def test_persisted_index_finds_all_phrase_and_proximity_matches(spark, tmp_path, slop):
    rng = random.Random(slop)

    def random_text(word_limit):
        return " ".join(
            rng.choices("abcde", [8, 4, 2, 1, 0.2], k=rng.randrange(word_limit))
        )

    texts = {doc_id: random_text(30) for doc_id in range(150)}
    items = [(item_id, random_text(9)) for item_id in range(20)]
    decontamination.build_index(
        documents(texts.items()), segment_bytes=200
    ).write.parquet(str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    matches = decontamination.find_matches(
        index, table(ITEMS_SCHEMA, items), window=4, slop=slop, block_bytes=70
    )
    assert_rows(matches, brute_force_contamination(texts, items, 4, slop))


TWELVE_WORDS = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK = [
    (10, TWELVE_WORDS),
    (10, TWELVE_WORDS),
    (9, "Rare_Phrase?"),
    (8, None),
    (7, "..."),
    (None, "nameless"),
    (6, "Åland"),
]
TEXTS = {
    1: f"Intro: {TWELVE_WORDS.upper().replace(' ', ',-')}; a rare phrase",
    2: TWELVE_WORDS.removesuffix(" ten eleven twelve"),
    3: "ten eleven twelve, åland, rare",
    4: "phrase",
    5: f"{prose('long', 100_000)} nameless",
    6: None,
    7: "?!",
}


def test_matches_are_counted_once_and_do_not_span_documents():
    expected = [
        (1, 16, 14, [9, 10], True),
        (2, 9, 0, [], False),
        (3, 5, 0, [], False),
        (4, 1, 0, [], False),
        (5, 100_001, 1, [], True),
        (6, 0, 0, [], False),
        (7, 0, 0, [], False),
    ]
    assert_rows(
        decontamination.contamination_report(
            docs_with_edge_case_ids(TEXTS), table(ITEMS_SCHEMA, BENCHMARK)
        ),
        expected,
    )


def test_only_contaminated_documents_are_dropped():
    docs = docs_with_edge_case_ids(TEXTS)
    clean_docs = decontamination.remove_contaminated(
        docs, table(ITEMS_SCHEMA, BENCHMARK)
    )
    assert_rows(clean_docs, docs.filter("doc_id NOT IN (1, 5)"))


def test_empty_benchmark_reports_no_contamination():
    report = decontamination.contamination_report(
        documents([(1, TWELVE_WORDS)]), table(ITEMS_SCHEMA, [])
    )
    assert_rows(report, [(1, 12, 0, [], False)])
