"""Exact Jaccard similarity self-join on word shingles, using vertical partitioning.

Shingles are ordered globally, rarest first, and the ordering is partitioned into fragments. Each document is split
into one segment per fragment. A pair's overlap is computed per fragment and then summed.

Three optimizations keep the cost near linear without missing any similar pair:

- Documents with identical shingle sets form an equivalence class, represented in the join by its minimum id.
- Shingles unique to one class cannot overlap and are only counted. Shingles that occur in exactly the same classes
  are interchangeable and are merged into one weighted *atom*. See `shingles`.
- Prefix filtering: a pair can meet the threshold only if both documents have enough shingles left from their first
  common atom onward. Only the first few (rarest) atoms of each document are therefore indexed.
"""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtally.llm.components import connected_components
from railtally.llm.documents import deduplicate_documents, exclude_documents
from railtally.llm.shingles import shingle_corpus
from railtally.operators.skew import salted_join
from railtally.runtime import checkpoint_and_coalesce, materialize_to_parquet

_FRAGMENT_BITS_PER_BAND = 1
_TILE_SIDE = 500
_PROBE_GROWTH_FACTOR = 32


class SimilarPairs(NamedTuple):
    """`links` has doc_id < other_id, overlap and jaccard; `classes` has doc_id, n_shingles and class_id."""

    links: DataFrame
    classes: DataFrame


class _PrefixIndex(NamedTuple):
    """Prefix index over the classes with enough shared shingles to possibly meet the threshold.

    `segments` has (doc_id, size, fragment, atoms). `entries` has one row per prefix atom, i.e. any atom that could be
    the first a document shares with a match. `rest` is the document's shingle count from that atom onward, and
    `typicality` is the fraction of its shingles that also occur in other classes.
    """

    threshold: Fraction
    classes: DataFrame
    segments: DataFrame
    entries: DataFrame


def _meets_threshold(overlap: Column, size_sum: Column, threshold: Fraction) -> Column:
    """Check overlap / union >= threshold using integer arithmetic."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _build_prefix_index(docs: DataFrame, threshold: float, width: int) -> _PrefixIndex:
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError("threshold must lie in (0, 1], and width must be positive")
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
    classes, atoms = shingle_corpus(deduplicate_documents(docs), width)

    size = F.col("size")
    suffix_size = F.col("rest")
    n_shared = F.col("shared")
    doc_window = Window.partitionBy("doc_id")
    suffix_window = doc_window.orderBy(F.desc("band"), F.desc("atom"))
    doc_atoms = checkpoint_and_coalesce(
        atoms.join(
            classes.select("doc_id", F.col("n_shingles").alias("size")), "doc_id"
        )
        .withColumns(
            {
                "shared": F.sum("weight").over(doc_window),
                "rest": F.sum("weight").over(suffix_window),
            }
        )
        .filter(_meets_threshold(n_shared, size + n_shared, min_jaccard))
    )
    fragment = F.struct(
        "band", F.shiftright("atom", 64 - _FRAGMENT_BITS_PER_BAND).alias("slice")
    ).alias("fragment")
    weights = F.map_from_entries(F.collect_list(F.struct("atom", "weight"))).alias(
        "atoms"
    )
    segments = checkpoint_and_coalesce(
        doc_atoms.groupBy("doc_id", "size", fragment).agg(weights)
    )
    entries = doc_atoms.filter(
        _meets_threshold(suffix_size, size + suffix_size, min_jaccard)
    ).withColumn("typicality", n_shared / size)
    return _PrefixIndex(
        min_jaccard,
        classes,
        segments,
        entries.select("atom", "doc_id", size, suffix_size, "typicality"),
    )


def _generate_candidate_pairs(index: _PrefixIndex, members: DataFrame) -> DataFrame:
    """Pair each probe with members of other groups that share an atom and pass the positional filter.

    A pair passes if it could meet the threshold with this atom as its first common atom. `members` holds index entries
    with their `group`, a `probe` flag, and the atom's `n_members` and estimated `n_probes`. Each atom's probes and
    members are joined in tiles of bounded size, which spreads skewed atoms across tasks.
    """
    probe_tiles, member_tiles = (
        F.ceil(F.col(count_col) / _TILE_SIDE) for count_col in ("n_probes", "n_members")
    )

    def assign_tiles(
        df: DataFrame,
        side: str,
        n_tiles: Column,
        other_side: str,
        n_other_tiles: Column,
    ) -> DataFrame:
        return df.select(
            "atom",
            F.pmod(F.xxhash64("atom", "doc_id"), n_tiles).alias(f"{side}_tile"),
            F.explode(F.sequence(F.lit(0), n_other_tiles - 1)).alias(
                f"{other_side}_tile"
            ),
            F.struct("doc_id", "size", "rest", "group", "probe").alias(side),
        )

    a, b = F.col("a"), F.col("b")
    return (
        assign_tiles(members.filter("probe"), "a", probe_tiles, "b", member_tiles)
        .join(
            assign_tiles(members, "b", member_tiles, "a", probe_tiles),
            ["atom", "a_tile", "b_tile"],
        )
        .filter((a.group != b.group) & (~b.probe | (a.doc_id < b.doc_id)))
        .filter(
            _meets_threshold(
                F.least(a.rest, b.rest), a["size"] + b["size"], index.threshold
            )
        )
        .select(
            F.least(a.doc_id, b.doc_id).alias("doc_id"),
            F.greatest(a.doc_id, b.doc_id).alias("other_id"),
        )
        .distinct()
    )


def _links(index: _PrefixIndex, candidates: DataFrame) -> DataFrame:
    """Verify candidate pairs by summing their per-fragment overlaps, and keep those that meet the threshold."""
    other_segments = index.segments.toDF(
        "other_id", "other_size", "fragment", "other_atoms"
    )
    pair_segments = checkpoint_and_coalesce(
        salted_join(checkpoint_and_coalesce(candidates), index.segments, ["doc_id"])
    )
    shared_weights = F.map_zip_with(
        "atoms", "other_atoms", lambda _, w1, w2: F.when(w1 == w2, w1).otherwise(0)
    )
    partial_overlap = F.aggregate(
        F.map_values(shared_weights),
        F.lit(0).cast("long"),
        lambda acc, weight: acc + weight,
    )
    overlap = F.col("overlap")
    size_sum = F.col("size") + F.col("other_size")
    return (
        salted_join(pair_segments, other_segments, ["other_id", "fragment"])
        .groupBy("doc_id", "other_id", "size", "other_size")
        .agg(F.sum(partial_overlap).alias("overlap"))
        .filter(_meets_threshold(overlap, size_sum, index.threshold))
        .select(
            "doc_id",
            "other_id",
            overlap,
            (overlap / (size_sum - overlap)).alias("jaccard"),
        )
    )


def find_similar_pairs(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> SimilarPairs:
    """Return all pairs of classes with a shingle Jaccard similarity of at least `threshold`, plus class membership.

    n distinct near-duplicates of one text produce up to n^2 / 2 pairs. If only the groups are needed, use
    `near_duplicate_groups`, which avoids enumerating the pairs.
    """
    index = _build_prefix_index(docs, threshold, width)
    member_counts = (
        index.entries.groupBy("atom")
        .agg(F.count("*").alias("n_members"))
        .filter("n_members > 1")
    )
    probe_cols = {
        "group": F.col("doc_id"),
        "probe": F.lit(True),
        "n_probes": F.col("n_members"),
    }
    members = checkpoint_and_coalesce(
        salted_join(index.entries, member_counts, ["atom"]).withColumns(probe_cols)
    )
    return SimilarPairs(
        _links(index, _generate_candidate_pairs(index, members)), index.classes
    )


def _find_cross_group_atoms(entries: DataFrame) -> DataFrame:
    """Return the atoms whose members span multiple groups. `n_outsiders` counts members outside the largest group.
    `hub` is the member of a smallest group with the highest `typicality`, so it is never in the largest group.
    """
    member_rank = F.struct((-F.col("typicality")).alias("oddness"), "doc_id")
    groups = entries.groupBy("atom", "group").agg(
        F.count("*").alias("n"), F.min(member_rank).alias("best")
    )
    group_rank = F.struct("n", "best")
    return (
        groups.groupBy("atom")
        .agg(
            F.sum("n").alias("n_members"),
            (F.sum("n") - F.max("n")).alias("n_outsiders"),
            F.max_by("group", group_rank).alias("largest_group"),
            F.min_by("best.doc_id", group_rank).alias("hub"),
        )
        .filter("n_outsiders > 0")
    )


def _find_components(index: _PrefixIndex) -> DataFrame:
    """Compute the similarity graph's connected components without comparing already connected documents.

    For every cross-group atom, each iteration samples probes from outside the largest group, compares them with all
    members of other groups, and removes them from that atom. The first iteration probes only the hub, which connects
    most near-duplicates. The sample then grows 32-fold each time to keep the iteration count low. Once no cross-group
    atoms remain, every candidate pair is either connected or has been compared.
    """
    entries = index.entries.withColumn("group", F.col("doc_id"))
    components = entries.select("doc_id", F.col("group").alias("component_id")).limit(0)
    uniform_hash = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) / (1 << 52)
    sample_size = 0
    while True:
        atoms = checkpoint_and_coalesce(_find_cross_group_atoms(entries))
        if not (max_outsiders := atoms.agg(F.max("n_outsiders")).first()[0]):
            return components
        is_sampled = (F.col("group") != F.col("largest_group")) & (
            uniform_hash * F.col("n_outsiders") < sample_size
        )
        probe_cols = {
            "probe": (F.col("doc_id") == F.col("hub")) | is_sampled,
            "n_probes": F.least("n_outsiders", F.lit(sample_size + 1)),
        }
        members = checkpoint_and_coalesce(
            salted_join(entries, atoms, ["atom"]).withColumns(probe_cols)
        )
        links = checkpoint_and_coalesce(
            _links(index, _generate_candidate_pairs(index, members)).select(
                "doc_id", "other_id"
            )
        )
        if not links.isEmpty():
            components = connected_components(links.union(components))
        if max_outsiders <= max(1, sample_size):
            return components
        group = F.coalesce("component_id", "doc_id").alias("group")
        remaining = members.filter("NOT probe").join(components, "doc_id", "left")
        entries = materialize_to_parquet(
            remaining.select(*index.entries.columns, group)
        )
        sample_size = max(1, sample_size) * _PROBE_GROWTH_FACTOR


def near_duplicate_groups(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Cluster near-duplicates, returning one (doc_id, n_shingles, component_id, class_id) row per `doc_id`.

    `component_id` is the minimum id in the connected component, and `class_id` the minimum id with an identical shingle
    set. The threshold is inclusive. A null text or one without words has no shingles and matches nothing.
    """
    index = _build_prefix_index(docs, threshold, width)
    labelled = salted_join(
        index.classes,
        _find_components(index).toDF("class_id", "component_id"),
        ["class_id"],
        "left",
    )
    component_id = F.coalesce("component_id", "class_id").alias("component_id")
    return labelled.select("doc_id", "n_shingles", component_id, "class_id")


def remove_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep the document with the minimum id in each group from `near_duplicate_groups`, with its columns unchanged."""
    duplicates = near_duplicate_groups(docs, threshold, width).filter(
        "doc_id != component_id"
    )
    return exclude_documents(deduplicate_documents(docs), duplicates)
