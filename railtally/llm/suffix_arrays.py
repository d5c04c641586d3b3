"""Task-level routines for repeated substring search: minimizer-based text splitting and per-bucket suffix arrays."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from railtally.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    expand_group_indices,
    find_run_offsets,
)

_WINDOWS_PER_BATCH = 1 << 15
_POSITION_MASK = np.uint64(0xFFFFFFFF)


class Sections(NamedTuple):
    """Text sections stored as parallel arrays.

    Section i starts at offset `start[i]` of text `text[i]`. Its anchor starts `lead[i]` bytes into the section and
    hashes to `bucket[i]`.
    """

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    lead: np.ndarray
    bucket: np.ndarray


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * GOLDEN_RATIO_64
    mixed ^= mixed >> 32
    mixed += right
    return mixed


def _find_anchor_runs(data: np.ndarray, window: int, anchor_length: int) -> np.ndarray:
    """Return (first window offset, anchor offset, anchor hash) for each run of windows that share an anchor."""
    runs = [np.empty((0, 3), np.int64)]
    for offset in range(0, len(data) - window + 1, _WINDOWS_PER_BATCH):
        batch = data[offset : offset + _WINDOWS_PER_BATCH + window - 1].astype(
            np.uint64
        )
        hashes = (
            _rolling_reduce(batch, anchor_length, _combine_hashes) * GOLDEN_RATIO_64
        )
        packed_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        minimizers = _rolling_reduce(
            packed_keys, window - anchor_length + 1, np.minimum
        )
        run_starts = find_run_offsets(minimizers)[:-1]
        anchors = (minimizers[run_starts] & _POSITION_MASK).view(np.int64)
        runs.append(
            np.column_stack(
                [offset + run_starts, offset + anchors, hashes[anchors].view(np.int64)]
            )
        )
    all_runs = np.concatenate(runs)
    return all_runs[find_run_offsets(all_runs[:, 1])[:-1]]


def split_into_sections(
    texts: Sequence[bytes], window: int, anchor_length: int
) -> Sections:
    """Split texts into sections so that each sliding window of `window` bytes belongs to exactly one section.

    A window's anchor is its minimizer: the `anchor_length`-byte substring with the smallest hash, leftmost on ties.
    A section is a run of windows that share an anchor, so identical windows land in the same bucket with the same
    offset from the anchor.
    """
    run_starts, anchors, buckets = _find_anchor_runs(
        np.frombuffer(b"".join(texts), np.uint8), window, anchor_length
    ).T
    offsets = sizes_to_offsets([len(text) for text in texts])
    begin = offsets[:-1]
    end = offsets[1:] - window + 1
    first_run = np.searchsorted(run_starts, begin, "right") - 1
    text_idx, run_offset = expand_group_indices(
        np.where(begin < end, np.searchsorted(run_starts, end) - first_run, 0)
    )
    run = first_run[text_idx] + run_offset
    start = np.maximum(run_starts[run], begin[text_idx])
    stop = np.minimum(np.append(run_starts, offsets[-1])[run + 1], end[text_idx])
    return Sections(
        text_idx,
        start - begin[text_idx],
        stop - start + window - 1,
        anchors[run] - start,
        buckets[run],
    )


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix (LCP) of two byte strings."""
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return length - (diff_bits.bit_length() + 7) // 8


class EnhancedSuffixArray(NamedTuple):
    """A suffix array (`order`), its inverse (`rank`) and the LCP lengths of adjacent suffixes (`lcp`)."""

    order: list[int]
    rank: list[int]
    lcp: list[int]


def build_enhanced_suffix_array(suffixes: Sequence[bytes]) -> EnhancedSuffixArray:
    """Sort the suffixes and compute their rank and LCP arrays."""
    order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    rank = sorted(range(len(order)), key=order.__getitem__)
    return EnhancedSuffixArray(
        order,
        rank,
        [common_prefix_length(suffixes[a], suffixes[b]) for a, b in pairwise(order)],
    )


def lcp_intervals(lcp: Sequence[int]) -> Iterator[tuple[int, int, int]]:
    """Yield the nodes of the LCP interval tree in post-order, using a single stack-based scan.

    Each node is (depth, start, end): the suffixes with ranks in [start, end) have an LCP of exactly `depth` bytes.
    """
    stack: list[tuple[int, int]] = []
    for rank, prefix_length in enumerate([*lcp, -1]):
        start = rank
        while stack and stack[-1][0] > prefix_length:
            depth, start = stack.pop()
            yield depth, start, rank + 1
        if not stack or stack[-1][0] < prefix_length:
            stack.append((prefix_length, start))


def maximal_repeats(
    sections: Sequence[bytes], anchor_offsets: Sequence[int], min_length: int
) -> Iterator[tuple[int, int, list[int]]]:
    """Yield (bytes before the anchor, bytes from the anchor on, section indices) for each maximal repeat in a bucket.

    An LCP interval of the suffixes starting at the anchors is a right-maximal repeat. It becomes maximal once extended
    left until the preceding bytes differ. Members that match further left form a longer repeat, unless they all fall
    in one child interval, which has already reported them. A section boundary always counts as a mismatch.
    """
    forward = build_enhanced_suffix_array(
        [section[offset:] for section, offset in zip(sections, anchor_offsets)]
    )
    backward = build_enhanced_suffix_array(
        [section[:offset][::-1] for section, offset in zip(sections, anchor_offsets)]
    )
    for right, start, end in lcp_intervals(forward.lcp):
        min_left = min_length - right
        backward_ranks = sorted(
            backward.rank[member]
            for member in forward.order[start:end]
            if anchor_offsets[member] >= min_left
        )
        members = [backward.order[rank] for rank in backward_ranks]
        forward_ranks = [forward.rank[member] for member in members]
        left_extensions = [
            min(backward.lcp[rank:next_rank])
            for rank, next_rank in pairwise(backward_ranks)
        ]
        for left, low, high in lcp_intervals(left_extensions):
            if (
                left >= min_left
                and right
                in forward.lcp[
                    min(forward_ranks[low:high]) : max(forward_ranks[low:high])
                ]
            ):
                yield left, right, members[low:high]
