"""Compare token counts against two reference unigram tokenizers configured with the same pieces and scores."""

import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from railtally.llm import token_counts
from railtally.llm.queries import VOCABULARY_FILE
from railtally.llm.token_counts import TokenCounter, Vocabulary
from tests.llm.corpus import documents, prose, with_clashing_columns
from tests.support import assert_rows

# Appending these bytes to a serialized SentencePiece model sets its trainer's model type to unigram.
UNIGRAM_MODEL_TYPE_BYTES = b"\x12\x02\x18\x01"


def make_token_counter(vocabulary):
    min_score = min(vocabulary.scores.values())
    fallback_pieces = [
        (f"<0x{byte:02X}>", min_score)
        for byte in range(256)
        if vocabulary.byte_fallback
    ]
    pieces = [("<unk>", min_score), *vocabulary.scores.items(), *fallback_pieces]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, vocabulary.byte_fallback))
    return lambda text: len(tokenizer.encode(token_counts.mark_spaces(text or "")).ids)


@pytest.fixture(scope="module")
def model_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(f"Set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}.")
    return Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.dictionaries(
        st.text("abå▁", min_size=1, max_size=3),
        st.sampled_from([-1.0, -2.0, -3.0]),
        min_size=1,
    ),
    st.booleans(),
    st.text("abå 🚆", max_size=20),
)
def test_counts_match_reference_tokenizer_on_ties_and_unknown_characters(
    scores, byte_fallback, text
):
    vocabulary = Vocabulary(scores, byte_fallback)
    assert TokenCounter(vocabulary).count(text) == make_token_counter(vocabulary)(text)


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    scores = {"▁": -1.0, "a": -1.0, "bc": -1.0, "▁ab": -2.0, "c": -1.0}
    assert TokenCounter(Vocabulary(scores)).count("abc") == 3


def test_counts_tokens_for_every_row_without_truncation(spark, model_file):
    vocabulary = token_counts.read_vocabulary(spark, str(model_file))
    texts = [
        None,
        "",
        " ",
        "Hello  world ▁ \n\n",
        "列車 🚆\x00",
        prose("long", 50_000),
        "x" * 5000,
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    reference_counter = make_token_counter(vocabulary)
    actual = token_counts.count_tokens(
        with_clashing_columns(documents(rows)), vocabulary
    )
    assert_rows(
        actual.select("doc_id", "n_tokens"),
        [(doc_id, reference_counter(text)) for doc_id, text in rows],
    )
    assert token_counts.count_tokens(documents([]), vocabulary).collect() == []


def test_counts_match_best_path_in_sentencepiece_lattice(spark, model_file):
    """Compare with the top n-best path: with these scores, SentencePiece's fast `encode` is sometimes suboptimal."""
    encoder = SentencePieceProcessor(
        model_proto=model_file.read_bytes() + UNIGRAM_MODEL_TYPE_BYTES
    )
    counter = TokenCounter(token_counts.read_vocabulary(spark, str(model_file)))
    lines = prose("lines", 3000).splitlines()
    assert list(map(counter.count, lines)) == [
        len(encoder.nbest_encode_as_ids(line, 2)[0]) for line in lines
    ]
