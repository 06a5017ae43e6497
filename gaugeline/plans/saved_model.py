"""Train and save the state model shared by several queries."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.functions.clock import date_to_epoch_seconds
from gaugeline.ml import state_model
from gaugeline.ml.shelf import ModelShelf
from gaugeline.sources.folders import new_run_folder
from gaugeline.sources.tables import read_table

# By default, the model is trained on inspections before this date and evaluated on the rest.
INSPECTIONS_HOLDOUT_START = date_to_epoch_seconds(2025, 10, 1)


def read_valid_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the inspections that have a status and four finite sensor values."""
    return state_model.split_usable(read_table(spark, data_dir, "inspections"))[0]


def train_and_save_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: int = INSPECTIONS_HOLDOUT_START,
    model_path: str | None = None,
) -> str:
    """Train the state model on inspections before ``cutoff`` and save it to ``model_path`` or a new folder."""
    train_df, _ = state_model.split_by_time(
        read_valid_inspections(spark, data_dir), cutoff
    )
    model_path = model_path or new_run_folder(spark, "state-model")
    ModelShelf(spark, model_path).add(state_model.train(train_df))
    return model_path
