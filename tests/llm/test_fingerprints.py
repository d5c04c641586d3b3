from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from railtally.llm import fingerprints
from tests.builders import table
from tests.llm.corpus import documents, prose, with_clashing_columns
from tests.support import assert_rows


def spark_hash(values):
    """Reproduce Spark's xxhash64 for byte strings or longs, seeding each value's hash with the previous hash."""
    seed = 42
    for value in values:
        seed = xxh64_intdigest(
            (
                value
                if isinstance(value, bytes)
                else value.to_bytes(8, "little", signed=True)
            ),
            seed,
        )
    return int.from_bytes(seed.to_bytes(8), signed=True)


def closed_syncmers(text, k, s):
    tokens = [spark_hash([word.encode()]) for word in (text or "").split()]
    positions = []
    for pos in range(len(tokens) - k + 1):
        smer_hashes = [
            spark_hash(tokens[start : start + s])
            for start in range(pos, pos + k - s + 1)
        ]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            positions.append(pos)
    return [
        (pos, spark_hash(tokens[pos : pos + k]) % (1 << 64) >> 33)
        for pos in positions or [0][: len(tokens)]
    ]


@pytest.mark.parametrize(("k", "s"), [(8, 2), (14, 1)])
def test_anchors_round_trip_and_match_closed_syncmers(k, s):
    rows = [
        *enumerate(
            [
                None,
                "",
                " \n",
                "la " * 20,
                prose("long", 20_000),
                *(prose(n, n) for n in range(1, 16)),
            ]
        )
    ]
    rows += [(None, "no id"), rows[-1]]
    fingerprinted = fingerprints.fingerprint_documents(
        with_clashing_columns(documents(rows)), k, s
    )
    lengths = [(doc_id, 7 * len(closed_syncmers(text, k, s))) for doc_id, text in rows]
    assert_rows(fingerprinted.select("doc_id", F.length("fingerprint")), lengths)
    expected = [
        (doc_id, *anchor)
        for doc_id, text in rows[:-2]
        for anchor in closed_syncmers(text, k, s)
    ]
    assert_rows(fingerprints.explode_anchors(fingerprinted), expected)
    positions = [pos for pos, _ in closed_syncmers(rows[4][1], k, s)]
    assert max(next_pos - pos for pos, next_pos in pairwise(positions)) <= k - s


def test_similarity_approximates_text_overlap():
    text, other_text = prose(1, 2000), prose(2, 2000)
    cjk_text = "".join(chr(0x4E00 + i * i % 5003) for i in range(2000))
    pairs = [
        (text, text.replace(" ", "\n ")),
        (None, ""),
        (text, f"{other_text[: len(other_text) // 4]} {text[: len(text) * 3 // 4]}"),
        (cjk_text, cjk_text[801:]),
        (text, other_text),
        (text, None),
    ]
    similarity = fingerprints.fingerprint_similarity(
        fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b"))
    )
    scores = [
        row[0]
        for row in table("a string, b string", pairs).select(similarity).collect()
    ]
    assert scores == pytest.approx([1, 1, 0.6, 0.6, 0, 0], abs=0.04)


def test_aligns_moved_passages_using_only_fingerprints():
    first, second = prose(1, 300), prose(2, 100)
    rows = [
        (1, f"{first} {second}"),
        (2, f"{second} {prose(3, 50)} {first}"),
        (3, None),
    ]
    fingerprinted = fingerprints.fingerprint_documents(documents(rows)).drop("text")
    pairs = table(
        "doc_id int, other_id int", [(1, 2), (1, 2), (1, 3), (None, 2), (1, 99)]
    )
    passages = (
        fingerprints.find_aligned_passages(fingerprinted.union(fingerprinted), pairs)
        .orderBy("start")
        .collect()
    )
    assert [(row.doc_id, row.other_id, row.shift) for row in passages] == [
        (1, 2, 150),
        (1, 2, -300),
    ]
    assert [
        offset for row in passages for offset in (row.start, row.end)
    ] == pytest.approx([0, 300, 300, 400], abs=5)


def test_scales_to_million_word_document():
    text = " ".join(map(str, range(1_000_000)))
    fingerprint = F.col("fingerprint")
    df = fingerprints.fingerprint_documents(documents([(1, text)]))
    length, similarity = df.select(
        F.length(fingerprint),
        fingerprints.fingerprint_similarity(fingerprint, fingerprint),
    ).first()
    assert length == pytest.approx(2_000_000, rel=0.01) and similarity == 1


def test_empty_input_returns_no_fingerprints():
    assert fingerprints.fingerprint_documents(documents([])).collect() == []
