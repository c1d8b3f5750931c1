"""Versioned model storage. Each fit is saved to its own directory so earlier predictions stay reproducible."""

from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from tripmart import files


def save_model_version(model: PipelineModel, model_dir: str) -> None:
    """Save a model to a subdirectory of `model_dir` named after the current UTC timestamp."""
    model.save(f"{model_dir}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}")


def load_latest_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the latest model version from `model_dir`."""
    return PipelineModel.load(
        f"{model_dir}/{files.list_child_names(spark, model_dir)[-1]}"
    )
