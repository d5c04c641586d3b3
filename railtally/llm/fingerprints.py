"""Text fingerprinting with closed syncmers, using only built-in Spark functions.

A k-mer is k consecutive tokens. It is a closed syncmer if its minimum-hash s-mer is its first or its last. Selection
depends only on the k-mer itself, so an edit changes only the anchors it overlaps, and two texts select the same
anchors wherever they match. About 2 / (k - s + 1) of all k-mers are selected, including at least one of any k - s
consecutive k-mers.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtally.llm.documents import deduplicate_documents
from railtally.operators.skew import salted_join

# Thai, Lao, kana and Han are written without spaces, so each of their characters is a token.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{3040}-\x{9FFF}"
# All other tokens are whitespace-delimited words. Longer runs are split into chunks of at most 32 characters.
TOKEN_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]{{1,32}}|[{_UNSPACED_SCRIPT_RANGES}]"

_RADIX, _HASH_DIGITS = 36, 6


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it inside a loop."""
    return F.transform(F.array(value), func)[0]


def extract_anchors(text: Column, k: int = 8, s: int = 2) -> Column:
    """Return a text's closed syncmers in order, as an array of (start token position, 31-bit hash).

    A text too short to contain one yields a single anchor at position 0. A null text or one with no tokens yields none.
    """
    if not 0 < s < k < s + _RADIX:
        raise ValueError(f"s must be positive, and less than k by 1 to {_RADIX - 1}")

    def start_positions(tokens: Column, length: int) -> Column:
        return F.sequence(F.lit(0), F.size(tokens) - length)

    def hash_ngram(tokens: Column, pos: Column, length: int) -> Column:
        # Inside a loop, `slice` would copy the whole array for every position.
        return F.xxhash64(*[F.get(tokens, pos + offset) for offset in range(length)])

    def find_syncmers(tokens: Column, s_mer_hashes: Column) -> Column:
        def is_closed(pos: Column) -> Column:
            window = [s_mer_hashes[pos + offset] for offset in range(k - s + 1)]
            return F.least(window[0], window[-1]) == F.least(*window)

        return F.filter(start_positions(tokens, k), is_closed)

    def build_anchors(tokens: Column) -> Column:
        def to_anchor(pos: Column) -> Column:
            return F.struct(
                pos.alias("position"),
                F.shiftrightunsigned(hash_ngram(tokens, pos, k), 33).alias("hash"),
            )

        def with_fallback(positions: Column) -> Column:
            return F.when(F.size(positions) > 0, positions).otherwise(
                F.slice(F.array(F.lit(0)), 1, F.size(tokens))
            )

        s_mers = F.transform(
            start_positions(tokens, s), lambda pos: hash_ngram(tokens, pos, s)
        )
        syncmers = F.when(
            F.size(tokens) >= k,
            _evaluate_once(s_mers, lambda hashes: find_syncmers(tokens, hashes)),
        )
        return F.transform(_evaluate_once(syncmers, with_fallback), to_anchor)

    raw_tokens = F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), 0
    )
    return _evaluate_once(
        F.transform(raw_tokens, lambda token: F.xxhash64(token)), build_anchors
    )


def fingerprint(text: Column, k: int = 8, s: int = 2) -> Column:
    """Encode a text's anchors as a string, about a third of the original length for prose.

    Each anchor takes seven base-36 digits: one for the token offset from the previous anchor, and six for its hash.
    """

    def encode_anchors(anchors: Column) -> Column:
        def encode_anchor(anchor: Column, index: Column) -> Column:
            gap = anchor.position - F.coalesce(
                F.get(anchors, index - 1).position, F.lit(0)
            )
            packed = (gap * _RADIX**_HASH_DIGITS + anchor.hash).cast("string")
            return F.lpad(F.conv(packed, 10, _RADIX), _HASH_DIGITS + 1, "0")

        return F.array_join(F.transform(anchors, encode_anchor), "")

    return _evaluate_once(extract_anchors(text, k, s), encode_anchors)


def _decode_anchor_field(encoded: Column, group_index: int) -> Column:
    """Extract the anchor gaps (`group_index` 1) or hashes (`group_index` 2) from a fingerprint."""
    return F.regexp_extract_all(
        F.coalesce(encoded, F.lit("")), F.lit(f"(.)(.{{{_HASH_DIGITS}}})"), group_index
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity (0 to 1) of two fingerprints' anchors, ignoring position; 1 if both are empty."""

    def jaccard(sets: Column) -> Column:
        size_sum = F.size(sets[0]) + F.size(sets[1])
        return F.coalesce(
            F.try_divide(size_sum, F.size(F.array_union(sets[0], sets[1]))) - 1,
            F.lit(1.0),
        )

    return _evaluate_once(
        F.array(
            *[F.array_distinct(_decode_anchor_field(fp, 2)) for fp in (left, right)]
        ),
        jaccard,
    )


def fingerprint_documents(docs: DataFrame, k: int = 8, s: int = 2) -> DataFrame:
    """Add a deterministic `fingerprint` column without a shuffle. A null text gets an empty fingerprint."""
    return docs.withColumn("fingerprint", fingerprint(F.col("text"), k, s))


def explode_anchors(docs: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id` and explode each `fingerprint` into one (doc_id, position, hash) row per anchor."""
    fingerprints = deduplicate_documents(
        docs.select("doc_id", F.col("fingerprint").alias("text"))
    )
    fields = F.arrays_zip(
        _decode_anchor_field(F.col("text"), 1).alias("gap"),
        _decode_anchor_field(F.col("text"), 2).alias("hash"),
    )
    gap, anchor_hash = (
        F.conv(f"col.{name}", _RADIX, 10).cast("long") for name in ("gap", "hash")
    )
    position = F.sum(gap).over(Window.partitionBy("doc_id").orderBy("pos"))
    exploded = fingerprints.select("doc_id", F.posexplode(fields))
    return exploded.select(
        "doc_id", position.alias("position"), anchor_hash.alias("hash")
    )


def find_aligned_passages(docs: DataFrame, pairs: DataFrame, k: int = 8) -> DataFrame:
    """Find matching passages for each (doc_id, other_id) pair, using only the stored `fingerprint` column.

    Shared anchors with the same token offset between the two documents form one alignment. Returns one row per pair
    and `shift`, with `n_anchors` and the token range [`start`, `end`) they span in `doc_id`; add `shift` to get the
    range in `other_id`. The n-th occurrence of a repeated anchor joins only to its n-th occurrence in the other
    document, so repetitive texts add no extra cost. Pairs are deduplicated; those with a null or unknown id are dropped.
    """
    occurrence = F.row_number().over(
        Window.partitionBy("doc_id", "hash").orderBy("position")
    )
    anchors = explode_anchors(docs).withColumn("use", occurrence)
    other_anchors = anchors.withColumnsRenamed(
        {"doc_id": "other_id", "position": "other_position"}
    )
    distinct_pairs = pairs.select(
        F.col("doc_id").cast("long"), F.col("other_id").cast("long")
    ).distinct()
    pair_anchors = salted_join(distinct_pairs, anchors, ["doc_id"])
    return (
        salted_join(pair_anchors, other_anchors, ["other_id", "hash", "use"])
        .groupBy(
            "doc_id",
            "other_id",
            (F.col("other_position") - F.col("position")).alias("shift"),
        )
        .agg(
            F.count("*").alias("n_anchors"),
            F.min("position").alias("start"),
            (F.max("position") + k).alias("end"),
        )
    )
