"""Split batches of texts into lowercase words and hash them without creating a Python object per word."""

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from railtally.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    expand_group_indices,
    mix64,
    to_utf8_bytes,
)

WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_SPACE = ord(" ")


class Words(NamedTuple):
    """Words stored as offsets into a shared byte buffer.

    Word i is `data[starts[i]:ends[i]]`. Text t contains words `bounds[t]` to `bounds[t + 1]` (exclusive).
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> Words:
    """Lowercase ASCII letters and split on the given ASCII separators. Null texts produce no words."""
    encoded_texts = to_utf8_bytes(texts)
    table = bytes.maketrans(
        ascii_uppercase.encode() + separators,
        ascii_lowercase.encode() + b" " * len(separators),
    )
    # Pad the buffer so that `hash_words` can read eight bytes starting at the last character.
    data = np.frombuffer(
        b" ".join([b"", *encoded_texts, b" " * 8]).translate(table), np.uint8
    )
    in_word = data != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return Words(
        data,
        starts,
        ends,
        np.searchsorted(
            starts, sizes_to_offsets([len(text) + 1 for text in encoded_texts])
        ),
    )


def words_to_array(words: Words) -> pa.Array:
    """Return the words as an Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(words.ends - words.starts)),
        pa.py_buffer(words.data[words.data != _SPACE]),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(words.starts), buffers)


def hash_words(words: Words) -> np.ndarray:
    """Return a 64-bit hash of each whole word, computed in eight-byte chunks."""
    uint64_view = np.ndarray(len(words.data) - 7, "<u8", words.data, strides=(1,))

    def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        remaining = (ends - starts).view(np.uint64)
        chunk_bytes = uint64_view[starts] << (64 - 8 * np.minimum(remaining, 8))
        return mix64(mix64(chunk_bytes) + remaining * GOLDEN_RATIO_64)

    hashes = hash_chunks(words.starts, words.ends)
    long_words = np.flatnonzero(words.ends - words.starts > 8)
    starts = words.starts[long_words] + 8
    ends = words.ends[long_words]
    word_idx, chunk_idx = expand_group_indices((ends - starts + 7) // 8)
    np.add.at(
        hashes,
        long_words[word_idx],
        hash_chunks(starts[word_idx] + 8 * chunk_idx, ends[word_idx]),
    )
    return hashes
