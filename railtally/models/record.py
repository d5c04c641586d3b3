"""Training metadata saved alongside a model so that it can be evaluated later without retraining."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from railtally.models.bundle import DelayModel, read_artifact, write_artifact
from railtally.models.classifiers import BoostingParams
from railtally.models.tuning import Trial
from railtally.runtime import create_local_dataframe
from railtally.schemas import BIGINT, DOUBLE, INT, struct

_PARAMS_SCHEMA = struct(
    rounds=INT,
    max_depth=INT,
    learning_rate=DOUBLE,
    column_share=DOUBLE,
    positive_weight=DOUBLE,
)
_TRIALS_SCHEMA = struct(_PARAMS_SCHEMA, mean_f1=DOUBLE, candidate_rank=INT)
_SPLIT_SCHEMA = struct(seed=BIGINT, test_share=DOUBLE)


def trials_to_df(spark: SparkSession, trials: list[Trial]) -> DataFrame:
    """Return one row per trial with its hyperparameters, cross-validated F1 and rank."""
    return create_local_dataframe(
        spark,
        [(*params, f1, rank) for rank, (params, f1) in enumerate(trials, start=1)],
        _TRIALS_SCHEMA,
    )


class TrainingRecord(NamedTuple):
    """Tuning trials (best first), train/test split parameters and a single row of test set metrics."""

    trials: list[Trial]
    seed: int
    test_share: float
    test_metrics: DataFrame

    def save(self, path: str, model: DelayModel) -> None:
        """Write the training record to its model's directory."""
        spark = self.test_metrics.sparkSession
        split_df = create_local_dataframe(
            spark, [(self.seed, self.test_share)], _SPLIT_SCHEMA
        )
        artifacts = {
            "trials": trials_to_df(spark, self.trials),
            "split": split_df,
            "test_metrics": self.test_metrics,
        }
        for name, df in artifacts.items():
            write_artifact(df, f"{path}/{name}", model.classifier)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, model: DelayModel
    ) -> "TrainingRecord":
        """Load a saved model's training record. Raises if an artifact is missing or belongs to another model."""
        trials_df, split_df, test_metrics = (
            read_artifact(spark, f"{path}/{name}", model.classifier)
            for name in ("trials", "split", "test_metrics")
        )
        ranked_rows = sorted(trials_df.collect(), key=lambda row: row.candidate_rank)
        return cls(
            [Trial(BoostingParams(*params), f1) for *params, f1, _ in ranked_rows],
            *split_df.first(),
            test_metrics,
        )
