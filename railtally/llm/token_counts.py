"""Count tokens for a unigram tokenizer without materializing them.

A unigram tokenizer picks the segmentation whose pieces have the highest total score. An Aho-Corasick automaton
finds every vocabulary piece in a text in a single pass, and the Viterbi recurrence tracks the token count alongside
the best score, so no backtracking is needed.
"""

import heapq
import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from operator import itemgetter

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from railtally.sources import files

# SentencePiece's space marker, and the penalty it subtracts from the lowest piece score for an unknown character.
SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0

_MARKED_WORD_PATTERN = re.compile(f"{SPACE_MARKER}*[^{SPACE_MARKER}]+|{SPACE_MARKER}+")
_WORD_CACHE_SIZE = 1 << 18
_MAX_CACHED_WORD_LENGTH = 200


def mark_spaces(text: str) -> str:
    """Apply minimal normalization: replace each space with `SPACE_MARKER` and prepend one to non-empty text."""
    return text and SPACE_MARKER + text.replace(" ", SPACE_MARKER)


@dataclass(frozen=True)
class Vocabulary:
    """Piece scores, the text normalizer, and whether unknown characters fall back to byte tokens."""

    scores: dict[str, float]
    byte_fallback: bool = False
    normalize: Callable[[str], str] = mark_spaces


def read_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Read the non-special pieces, scores and normalizer of a SentencePiece model from any Spark-supported file system.

    Other model types, such as BPE, are also read as unigram vocabularies. Token counts then match a unigram tokenizer
    with the same pieces and scores, not the model's own encoder.
    """
    model = SentencePieceProcessor(model_proto=files.read_bytes(spark, path))
    ids = range(model.get_piece_size())
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    scores = {
        model.id_to_piece(i): model.get_score(i)
        for i in ids
        if not any(check(i) for check in special_checks)
    }
    return Vocabulary(
        scores, any(map(model.is_byte, ids)), lambda text: model.normalize(text)
    )


class TokenCounter:
    """Counts the tokens in the highest-scoring segmentation, following unigram tokenizer rules.

    - Ties go to the first segmentation found, which is the one with the longest final piece.
    - A character that is not itself a piece can be treated as unknown. With byte fallback it counts as one token per
      UTF-8 byte; otherwise a run of consecutive unknown characters counts as a single token.
    """

    def __init__(self, vocabulary: Vocabulary):
        scores = vocabulary.scores
        self._vocabulary = vocabulary
        self._alphabet = {piece for piece in scores if len(piece) == 1}
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()
        # If no piece spans a word boundary, words are independent and their counts can be cached.
        self._by_word = SPACE_MARKER in scores and all(
            map(_MARKED_WORD_PATTERN.fullmatch, scores)
        )
        self._remembered = lru_cache(_WORD_CACHE_SIZE)(self._viterbi)

    def count(self, text: str | None) -> int:
        """Return the number of tokens in `text`, or 0 if it is null or empty."""
        normalized = self._vocabulary.normalize(text or "")
        if not self._by_word:
            return self._viterbi(normalized)
        return sum(
            (
                self._remembered(word)
                if len(word) <= _MAX_CACHED_WORD_LENGTH
                else self._viterbi(word)
            )
            for word in _MARKED_WORD_PATTERN.findall(normalized)
        )

    def _unknown_steps(self, text: str) -> Iterator[tuple[int, tuple[int, float, int]]]:
        """Yield a match for each unknown character, in the automaton's output format.

        A token count of 0 marks an unknown token that merges with an immediately preceding unknown token.
        """
        for end, character in enumerate(text):
            if character not in self._alphabet:
                yield end, (
                    1,
                    self._unknown_score,
                    len(character.encode()) if self._vocabulary.byte_fallback else 0,
                )

    def _viterbi(self, text: str) -> int:
        """Return the token count of the highest-scoring segmentation.

        Matches are ordered by end position, longest first. Index -1 holds the state before the first character.
        """
        matches = self._automaton.iter(text)
        if not self._alphabet.issuperset(text):
            matches = heapq.merge(matches, self._unknown_steps(text), key=itemgetter(0))
        best_scores = [-math.inf] * len(text) + [0.0]
        token_counts = [0] * (len(text) + 1)
        last_unknown = None
        for end, (length, score, added_tokens) in matches:
            prev_end = end - length
            score += best_scores[prev_end]
            if score > best_scores[end]:
                if not added_tokens:
                    added_tokens = last_unknown != prev_end
                    last_unknown = end
                best_scores[end] = score
                token_counts[end] = token_counts[prev_end] + added_tokens
        return token_counts[len(text) - 1]


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an `n_tokens` column without a shuffle. Null and empty texts count as 0, and no special tokens are added."""
    if not vocabulary.scores:
        raise ValueError("The vocabulary has no pieces")

    @F.arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(vocabulary)
        for texts in batches:
            yield pa.array([counter.count(text.as_py()) for text in texts], pa.int64())

    return docs.withColumn("n_tokens", count_tokens_udf("text"))
