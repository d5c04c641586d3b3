"""Deterministic data splits based on a hash of the trip key, independent of row order and partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.operators.ranking import with_row_number
from railtally.schemas import TRIP_KEY

SEED = 42
TEST_FRACTION = 0.2
NUM_FOLDS = 5

_NUM_HASH_BUCKETS = 1_000_000


def _hash_trip_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed).cast("bigint"), *TRIP_KEY)


def is_training() -> Column:
    """Return a predicate that matches rows in the training split."""
    return F.col("split") == "train"


def with_split(
    trips: DataFrame, seed: int = SEED, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Add `split`: 'test' with probability `test_fraction`, else 'train'. Assignments are stable as data is added."""
    is_test = (
        F.pmod(_hash_trip_key(seed), F.lit(_NUM_HASH_BUCKETS))
        < test_fraction * _NUM_HASH_BUCKETS
    )
    return trips.withColumn("split", F.when(is_test, "test").otherwise("train"))


def with_folds(
    trips: DataFrame, seed: int = SEED, num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Assign training trips a stratified `fold` round-robin, so per-label fold sizes differ by at most one."""
    ranked_df = with_row_number(
        trips.withColumn("lot", _hash_trip_key(seed)),
        ["split", "label"],
        ["lot", *TRIP_KEY],
        "turn",
    )
    fold = F.when(is_training(), ((F.col("turn") - 1) % num_folds).cast("int"))
    return ranked_df.withColumn("fold", fold).drop("lot", "turn")
