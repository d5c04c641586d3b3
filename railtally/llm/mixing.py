"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is its source's
cumulative word count up to and including that document, divided by the source's target. Sorting all documents
by finish time interleaves the sources so that the target proportions hold for every prefix of the mix.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.llm.documents import WORD_PATTERN, deduplicate_documents, text_or_empty
from railtally.operators.ranking import with_row_number, with_running_totals
from railtally.operators.skew import salted_join
from railtally.runtime import checkpoint


class MixPlan(NamedTuple):
    """The sampling plan for a mix.

    `documents` has one row per document: doc_id, source, size, source_size and the source's target.
    `schedule` has one row each time a document is sampled: doc_id, size, epoch (0-based) and position (1-based).
    """

    documents: DataFrame
    schedule: DataFrame


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return F.struct("source").alias("queue")


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return one (doc_id, source, size) row per `doc_id`, where size is the word count, or 0 for null text."""
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    return checkpoint(
        deduplicate_documents(docs).select("doc_id", "source", word_count.alias("size"))
    )


def assign_cyclic_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning `weights` round-robin to sources sorted by code point, nulls last."""
    ranked = with_row_number(
        sizes.select("source").distinct(), [], [F.asc_nulls_last("source")], "rank"
    )
    weight = F.lit([float(weight) for weight in weights])[
        ((F.col("rank") - 1) % len(weights)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Return (source, source_size, target), allocating `budget` by weight, capped at `max_epochs` times source size.

    Uses water-filling: a capped source's excess is redistributed by weight, so target = min(cap, level * weight)
    for a single level. Sources reach their caps in order of cap / weight. Assuming that all sources before a given
    one are capped yields a lower bound on the level, and the level is the maximum of these bounds.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * max_epochs
    valid_weights = (
        weights.filter((weight > 0) & (weight < math.inf))
        .groupBy(_source_join_key())
        .agg(F.max(weight).alias("weight"))
    )
    source_sizes = sizes.groupBy(_source_join_key()).agg(
        F.sum("size").alias("source_size")
    )
    sources = checkpoint(source_sizes.join(valid_weights, "queue", "left"))

    running_totals = with_running_totals(
        sources.filter(weight.isNotNull()),
        [],
        [cap / weight, "queue"],
        {"cap": cap, "weight": weight},
    )
    remaining_budget = budget - (F.col("running_cap") - cap)
    remaining_weight = F.col("total_weight") - F.col("running_weight") + weight
    level = (
        running_totals.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    )
    target = F.least(cap, F.coalesce(weight, F.lit(0)) * level).cast("double")
    return sources.select("queue.source", "source_size", target.alias("target"))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float,
    max_epochs: int = 2,
    seed: int = 0,
) -> MixPlan:
    """Schedule the documents from `document_sizes` by virtual finish time, stopping before `budget` words are exceeded.

    Documents are sampled whole, at most `max_epochs` times, and none repeats until its source is exhausted.
    Both running totals are range-partitioned to avoid processing a whole source in one task. The result is
    deterministic for a given seed, regardless of input partitioning; ties in finish time are broken by `doc_id`.

    A null source is treated as a regular source. Documents with no words are excluded, as are sources without a
    positive weight in `weights` (source, weight). If a source has multiple weights, the largest is used.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "budget must not be negative, and max_epochs must be at least 1"
        )
    targets = compute_source_targets(sizes, weights, budget, max_epochs).select(
        _source_join_key(), "source_size", "target"
    )
    documents = checkpoint(
        salted_join(
            sizes.select("doc_id", "source", "size", _source_join_key()),
            targets,
            ["queue"],
        )
    )

    size = F.col("size")
    candidates = documents.filter((size > 0) & (F.col("target") > 0))
    candidates = candidates.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))).alias("epoch")
    ).drop("queue")
    sampling_order = ["epoch", F.xxhash64(F.lit(seed), "epoch", "doc_id"), "doc_id"]
    queued = with_running_totals(candidates, ["source"], sampling_order, {"size": size})
    finish_times = queued.select(
        "doc_id",
        "size",
        "epoch",
        (F.col("running_size") / F.col("target")).alias("finish"),
    )

    interleaved = with_running_totals(
        finish_times,
        [],
        ["finish", "doc_id", "epoch"],
        {"size": size, "position": F.lit(1)},
    )
    schedule = interleaved.filter(F.col("running_size") <= budget).withColumnRenamed(
        "running_position", "position"
    )
    return MixPlan(
        documents.drop("queue"), schedule.select("doc_id", "size", "epoch", "position")
    )


def count_sampled_words(plan: MixPlan) -> DataFrame:
    """Return `plan.documents` with `taken`, the number of words sampled from each document across all epochs."""
    sampled_words = plan.schedule.groupBy("doc_id").agg(F.sum("size").alias("taken"))
    return plan.documents.join(sampled_words, "doc_id", "left").fillna({"taken": 0})


def materialize_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Join documents to the schedule, returning one row per sample with its `epoch` and `position`."""
    return (
        deduplicate_documents(docs)
        .drop("epoch", "position")
        .join(plan.schedule.drop("size"), "doc_id")
    )
