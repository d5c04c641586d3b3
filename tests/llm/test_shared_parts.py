import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from railtally.llm import words
from railtally.llm.components import connected_components
from railtally.llm.documents import deduplicate_documents
from railtally.llm.spans import merge_spans
from tests import support
from tests.builders import table
from tests.llm.corpus import documents, with_clashing_columns, tokenize_words
from tests.support import LARGE_SCALE_CONF, assert_rows


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aAbÅå \n\t\x00\x1c\xa0🚆", max_size=40), max_size=6)
)
def test_split_words_matches_regex_tokenizer_without_hash_collisions(texts):
    tokenized = words.split_words(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in tokenize_words(text)]
    assert [
        word.decode() for word in words.words_to_array(tokenized).to_pylist()
    ] == expected
    assert np.diff(tokenized.bounds).tolist() == [
        len(tokenize_words(text)) for text in texts
    ]
    hashes = words.hash_words(tokenized).tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_long_word_hashes_depend_on_all_bytes_and_their_order():
    tokenized = words.split_words(
        pa.array(
            ["x" * 999 + "a", "x" * 999 + "b", "a" * 8 + "b" * 8, "b" * 8 + "a" * 8]
        )
    )
    assert len(set(words.hash_words(tokenized).tolist())) == 4


def test_deduplication_keeps_one_row_per_doc_id():
    rows = [
        (1, "a", "x"),
        (1, "b", "x"),
        (1, "b", "y"),
        (2, None, None),
        (2, None, None),
        (None, "c"),
        (3, "", ""),
    ]
    docs = with_clashing_columns(documents(rows)).withColumn(
        "tags", F.create_map(F.lit("k"), F.lit(1))
    )
    deduplicated = deduplicate_documents(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_rows(
        deduplicated.select("doc_id", "text", "source"),
        [(1, "b", "y"), (2, None, None), (3, "", "")],
    )


def test_merges_overlapping_and_adjacent_spans():
    spans = [(1, 0, 9), (1, 2, 3), (1, 9, 10), (1, 11, 12), (1, 11, 12), (2, 5, 6)]
    assert_rows(
        merge_spans(table("doc_id long, start long, end long", spans)),
        [(1, 0, 10), (1, 11, 12), (2, 5, 6)],
    )


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    chain = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 2000)),
        (7000, 7000),
        (8001, 8000),
    ]
    with support.settings(spark, LARGE_SCALE_CONF):
        actual = connected_components(
            table("a long, b long", edges).repartition(8)
        ).collect()
    expected_star = [(leaf, 1000) for leaf in [*range(1001, 2000), 5000]]
    assert_rows(
        actual,
        [*((node, -20) for node in range(-19, 20)), *expected_star, (8001, 8000)],
    )
