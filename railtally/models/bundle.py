"""A delay model bundled with the preprocessing artifacts needed to score trips."""

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.errors import MissingInputError
from railtally.models.categories import CategoryEncoder
from railtally.models.classifiers import predict
from railtally.models.features import prepare_planned_inputs
from railtally.models.scaling import Scaling
from railtally.schemas import PLANNED_TRIP_KEY
from railtally.sources import files

_REQUIRED_ARTIFACTS = (
    "category_codes",
    "scaling",
    "classifier/metadata",
    "classifier/data",
    "classifier/treesMetadata",
)


def write_artifact(
    df: DataFrame, path: str, classifier: GBTClassificationModel
) -> None:
    """Overwrite a Parquet artifact in the model directory, storing the classifier's UID as `model_id`."""
    df.withColumn("model_id", F.lit(classifier.uid)).write.parquet(path, "overwrite")


def read_artifact(
    spark: SparkSession, path: str, classifier: GBTClassificationModel
) -> DataFrame:
    """Read an artifact saved by `write_artifact`. Raises if it is missing or belongs to a different classifier."""
    if not any(name.endswith(".parquet") for name in files.list_names(spark, path)):
        raise MissingInputError(f"The model lacks: {path}")
    df = spark.read.parquet(path)
    if df.filter(F.col("model_id") == classifier.uid).isEmpty():
        raise MissingInputError(
            f"{path} belongs to another classifier; save the model again."
        )
    return df.drop("model_id")


@dataclass(frozen=True)
class DelayModel:
    """The category encoder, scaling (including feature order) and gradient-boosted trees from one training run."""

    encoder: CategoryEncoder
    scaling: Scaling
    classifier: GBTClassificationModel

    def score(self, inputs: DataFrame) -> DataFrame:
        """Add `delay_probability` and `predicted_delay` to prepared historical or planned inputs."""
        return predict(
            self.classifier,
            self.encoder.encode(inputs).withColumn("features", self.scaling.vector()),
        )

    def score_planned(self, planned: DataFrame, stations: DataFrame) -> DataFrame:
        """Return one prediction per planned trip, along with the trip details used in exports."""
        scored = self.score(prepare_planned_inputs(planned, stations))
        return scored.select(
            *PLANNED_TRIP_KEY, "as_planned.*", "predicted_delay", "delay_probability"
        )

    def importances(self) -> list[tuple[str, float]]:
        """Return (feature, importance) pairs, highest first. Importance is the feature's share of total split gain."""
        pairs = zip(
            self.scaling.moments,
            self.classifier.featureImportances.toArray().tolist(),
            strict=True,
        )
        return sorted(pairs, key=lambda pair: (-pair[1], pair[0]))

    def save(self, path: str) -> None:
        """Write the model artifacts to a directory, overwriting existing ones."""
        codes = self.encoder.codes
        write_artifact(codes, f"{path}/category_codes", self.classifier)
        write_artifact(
            self.scaling.to_table(codes.sparkSession),
            f"{path}/scaling",
            self.classifier,
        )
        self.classifier.write().overwrite().save(f"{path}/classifier")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DelayModel":
        """Load a saved model. Raises if an artifact is missing or was left by another run's interrupted save."""
        if missing := [
            artifact
            for artifact in _REQUIRED_ARTIFACTS
            if not files.exists(spark, f"{path}/{artifact}")
        ]:
            raise MissingInputError(f"The model at {path} lacks: {', '.join(missing)}")
        classifier = GBTClassificationModel.load(f"{path}/classifier")
        codes, scaling = (
            read_artifact(spark, f"{path}/{artifact}", classifier)
            for artifact in ("category_codes", "scaling")
        )
        return cls(CategoryEncoder(codes), Scaling.from_table(scaling), classifier)
