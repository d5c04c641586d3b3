import random
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from railtally.llm import repeats, suffix_arrays
from tests.llm.corpus import documents, prose, docs_with_edge_case_ids
from tests.support import assert_rows


def brute_force_repeat_removal(texts, min_length):
    """Yield (doc_id, repeated spans, retained bytes) by counting every sliding window across all texts."""
    contents = {doc_id: (text or "").encode() for doc_id, text in texts.items()}

    def hash_windows(content):
        return (
            hash(content[offset : offset + min_length])
            for offset in range(len(content) - min_length + 1)
        )

    window_counts = Counter(
        window_hash
        for content in contents.values()
        for window_hash in hash_windows(content)
    )
    for doc_id, content in contents.items():
        spans = []
        for offset, window_hash in enumerate(hash_windows(content)):
            if window_counts[window_hash] > 1:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= offset else offset,
                        offset + min_length,
                    )
                )
        boundaries = [
            0,
            *(boundary for span in spans for boundary in span),
            len(content),
        ]
        yield doc_id, spans, b"".join(
            content[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )


def assert_removal_is_exact(texts, min_length, **options):
    actual = repeats.remove_repeats(
        docs_with_edge_case_ids(texts), min_length, **options
    )
    assert_rows(
        actual.select("doc_id", "spans", "kept"),
        brute_force_repeat_removal(texts, min_length),
    )


def random_letters(seed, length):
    return "".join(random.Random(seed).choices("abcdefghijklmnopqrstuvwxyz", k=length))


def test_removes_all_repeats_of_at_least_400_bytes():
    long_text = prose("long", 30_000)
    cases = [
        f"1{random_letters(1, 400)}1",
        f"2{random_letters(1, 400)}2",
        f"1{random_letters(2, 399)}1",
        f"2{random_letters(2, 399)}2",
        # Repeats within one document, self-overlapping repeats, and a text one byte too short to repeat.
        f"{random_letters(3, 500)}-{random_letters(3, 500)}",
        "ab" * 201,
        "x" * 400,
        "y" * 5000,
        # A match that would have to cross a document boundary, and one that ends inside a multibyte character.
        random_letters(4, 600)[:300],
        random_letters(4, 600)[300:],
        random_letters(4, 600),
        f"{random_letters(5, 450)}å",
        f"{random_letters(5, 450)}ä",
        None,
        "",
        long_text,
        long_text[70_000:90_000] + "!" + long_text[90_000:150_000],
        *[prose("copied", 150)] * 300,
    ]
    assert_removal_is_exact(dict(enumerate(cases, start=-3)), 400)


def test_splits_oversized_buckets_without_missing_repeats(nothing_is_small):
    rng = random.Random(3)
    texts = {
        doc_id: "".join(rng.choices("ab", k=rng.randrange(1, 120)))
        for doc_id in range(120)
    }
    assert_removal_is_exact(texts, 17, bucket_limit=3)


def test_reports_maximal_repeats_with_all_occurrences():
    short = random_letters(6, 450)
    long = random_letters(7, 5000)
    texts = {
        1: f"11{short}1{short}",
        2: f"2{short}2",
        3: f"333{short}",
        4: f"4{long}4",
        5: long,
        6: long[900:4000],
    }
    groups = defaultdict(set)
    for row in repeats.find_repeat_groups(docs_with_edge_case_ids(texts)).collect():
        groups[row.repeat_id, row.n_occurrences].add((row.doc_id, row.start, row.end))
    assert groups == {
        ("1:2:452", 4): {(1, 2, 452), (1, 453, 903), (2, 1, 451), (3, 3, 453)},
        ("1:1:452", 2): {(1, 1, 452), (1, 452, 903)},
        ("4:1:5001", 2): {(4, 1, 5001), (5, 0, 5000)},
        ("4:901:4001", 3): {(4, 901, 4001), (5, 900, 4000), (6, 0, 3100)},
    }


def test_repeat_removal_scales_to_very_long_duplicates():
    half = random.Random(0).randbytes(2_000_000).hex()
    actual = repeats.remove_repeats(
        documents([(1, f"<{half}|{half[::-1]}>"), (2, f"[{half} {half[::-1]}]")])
    )
    assert_rows(actual.select("doc_id", "kept"), [(1, b"<|>"), (2, b"[ ]")])


def test_empty_table_has_no_repeats():
    assert repeats.remove_repeats(documents([])).collect() == []


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.text("ab", max_size=4), st.text("ab", max_size=4)), max_size=8
    ),
    st.integers(1, 5),
)
def test_maximal_repeats_match_brute_force(parts, min_length):
    occurrences = defaultdict(set)
    for member, (before, after) in enumerate(parts):
        for left in range(len(before) + 1):
            for right in range(len(after) + 1):
                occurrences[before[len(before) - left :], after[:right]].add(member)
    expected = [
        (len(before), len(after), sorted(members))
        for (before, after), members in occurrences.items()
        if len(members) > 1 and len(before + after) >= min_length
        if all(
            members
            not in (
                occurrences.get((c + before, after)),
                occurrences.get((before, after + c)),
            )
            for c in "ab"
        )
    ]
    sections = [(before + after).encode() for before, after in parts]
    anchor_offsets = [len(before) for before, _ in parts]
    actual = suffix_arrays.maximal_repeats(sections, anchor_offsets, min_length)
    assert sorted(
        (left, right, sorted(members)) for left, right, members in actual
    ) == sorted(expected)


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab", max_size=30).map(str.encode), max_size=5),
    st.integers(1, 4),
    st.integers(0, 5),
)
def test_identical_windows_share_bucket_and_anchor_offset(
    texts, anchor_length, extra_length
):
    window_size = anchor_length + extra_length
    placements = {}
    covered_windows = []
    for text_index, start, length, anchor_offset, bucket in zip(
        *suffix_arrays.split_into_sections(texts, window_size, anchor_length)
    ):
        for offset in range(start, start + length - window_size + 1):
            covered_windows.append((text_index, offset))
            placement = bucket, start + anchor_offset - offset
            assert (
                placements.setdefault(
                    texts[text_index][offset : offset + window_size], placement
                )
                == placement
            )
    assert covered_windows == [
        (i, offset)
        for i, text in enumerate(texts)
        for offset in range(len(text) - window_size + 1)
    ]
