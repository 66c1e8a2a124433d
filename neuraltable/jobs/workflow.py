"""Entry point for the end-to-end workflow: split, train, predict and diagnose."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from neuraltable.functions.labels import class_code, class_index
from neuraltable.jobs.diagnose import diagnose_runs
from neuraltable.jobs.predict import PredictionResult, predict_dataset
from neuraltable.jobs.split import Split, split_dataset
from neuraltable.jobs.train import train_model
from neuraltable.model import Network
from neuraltable.operators.prepare import has_id
from neuraltable.operators.sampling import DEFAULT_SEED
from neuraltable.schema import CLASS_NAMES
from neuraltable.settings import DEFAULT_MODEL, Settings
from neuraltable.sources.model_store import ModelStore
from neuraltable.sources.reports import Report


@dataclass(frozen=True)
class WorkflowResult:
    """Results of the workflow steps."""

    split: Split
    prediction: PredictionResult
    diagnosis: Report

    def outcomes(self) -> DataFrame:
        """Return each split row with its prediction, null for rows too incomplete to train on."""
        lines = self.split.lines.select(
            "line_id", "diagnosis", "split", has_id().alias("has_id")
        )
        predicted = class_code(class_index(col("Predicted"), CLASS_NAMES))
        return lines.join(self.prediction["report"], "line_id").select(
            "line_id",
            "diagnosis",
            "split",
            when(col("has_id"), col("Malignant_Prob")).alias("malignant_probability"),
            when(col("has_id"), predicted).alias("predicted"),
        )


def split_train_predict(
    spark: SparkSession,
    data_path: str,
    output_folder: str,
    settings: Settings = Settings(),
    name: str = DEFAULT_MODEL,
    *,
    train_size: float = 0.8,
    seed: int = DEFAULT_SEED,
    start: Network | None = None,
) -> WorkflowResult:
    """Run the four jobs in order, passing intermediate results through ``output_folder``."""
    splits_folder = f"{output_folder}/splits"
    store = ModelStore(spark, f"{output_folder}/models")
    split = split_dataset(spark, data_path, splits_folder, train_size, seed=seed)
    train_model(store, splits_folder, settings, name, start=start)
    prediction = predict_dataset(store, name, data_path, f"{output_folder}/predictions")
    return WorkflowResult(
        split, prediction, diagnose_runs(store, f"{output_folder}/diagnosis", name)
    )
