"""Builders for small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import table

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Output and intermediate column names used by the operators, plus one name that needs quoting.
CLASHING_COLUMN_NAMES = (
    "score predicted row x count other_id size queue epoch position site lines cut_lines own_lines n_removed digest "
    "content spans found_spans kept copies start n_tokens fingerprint component_id class_id n_words _salt a.b"
).split()

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER_CASE))


def prose(seed: object, num_words: int) -> str:
    """Generate deterministic text from pseudo-words and stop words, with a few sentences per line."""
    rng, words = random.Random(str(seed)), []
    for _ in range(num_words):
        pseudo_word = "".join(
            rng.choices(
                ["ta", "ri", "on", "ås", "el", "mu", "king", "st", "é"],
                k=rng.randint(2, 5),
            )
        )
        word = (
            rng.choice(["the", "of", "a", "in", "and"])
            if rng.random() < 0.3
            else pseudo_word
        )
        word = word.capitalize() if not words or "." in words[-1] else word
        words.append(word + rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 7, 2])[0])
    return "".join(words).strip()


def documents(rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    return table(DOCUMENTS_SCHEMA, [(*row, "web")[:3] for row in rows])


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: F.lit("untouched") for name in CLASHING_COLUMN_NAMES}
    )


def docs_with_edge_case_ids(texts: dict[int, str | None]) -> DataFrame:
    """Build documents with clashing column names, plus rows that document comparison operators must ignore:
    a null id, an exact duplicate, and a null text for an id that also has a non-null text.
    """
    first_id = next(iter(texts))
    edge_case_rows = [
        (None, texts[first_id]),
        (first_id, texts[first_id]),
        (first_id, None),
    ]
    return with_clashing_columns(documents([*texts.items(), *edge_case_rows]))
