"""Feature standardization using the mean and population standard deviation of the training set."""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.models.features import FEATURES
from railtally.runtime import create_local_dataframe
from railtally.schemas import DOUBLE, INT, STRING, struct

SCALING_SCHEMA = struct(feature_no=INT, feature=STRING, mean=DOUBLE, deviation=DOUBLE)


@dataclass(frozen=True)
class Scaling:
    """The mean and standard deviation of each feature, in feature vector order."""

    moments: dict[str, tuple[float, float]]

    @classmethod
    def fit(cls, features_df: DataFrame) -> "Scaling":
        """Compute statistics for all features in one pass. Constant features are centred exactly and divided by 1."""

        def compute_moments(name: str) -> Column:
            has_variance = F.min(name) < F.max(name)
            mean = F.when(has_variance, F.avg(name)).otherwise(
                F.coalesce(F.min(name), F.lit(0))
            )
            return F.array(
                mean, F.when(has_variance, F.stddev_pop(name)).otherwise(1.0)
            )

        return cls(
            dict(
                zip(
                    FEATURES,
                    map(
                        tuple, features_df.agg(*map(compute_moments, FEATURES)).first()
                    ),
                    strict=True,
                )
            )
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> "Scaling":
        """Restore the scaling from a DataFrame produced by `to_table`."""
        rows = sorted(df.select(SCALING_SCHEMA.names).collect())
        return cls({row.feature: (row.mean, row.deviation) for row in rows})

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature with its index, name, mean and standard deviation."""
        rows = [
            (index, name, *moments)
            for index, (name, moments) in enumerate(self.moments.items())
        ]
        return create_local_dataframe(spark, rows, SCALING_SCHEMA).coalesce(1)

    def columns(self) -> dict[str, Column]:
        """Return a standardized column expression for each feature."""
        return {
            name: (F.col(name) - mean) / stddev
            for name, (mean, stddev) in self.moments.items()
        }

    def vector(self) -> Column:
        """Assemble the standardized features into a Spark ML vector."""
        return array_to_vector(F.array(*self.columns().values()))
