"""Queries for model training, evaluation and scoring.

Queries that need the saved state model load it from ``model_path``, or train and save one if no path is given.
Queries that train it register it as the current model at ``model_path``.
"""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from gaugeline.functions.clock import date_to_epoch_seconds
from gaugeline.ml import drift, evaluation, outlook, state_model, states, unsupervised
from gaugeline.ml.shelf import ModelShelf
from gaugeline.ml.state_model import ForestSize
from gaugeline.operators.cycles import join_cycles, cast_values_to_float
from gaugeline.plans.saved_model import (
    INSPECTIONS_HOLDOUT_START,
    train_and_save_model,
    read_valid_inspections,
)
from gaugeline.sources.folders import new_run_folder
from gaugeline.sources.settings import read_event_settings
from gaugeline.sources.tables import materialize, read_table, write_table

# By default, the forecast and early warning models train on readings before this date.
READINGS_HOLDOUT_START = date_to_epoch_seconds(2025, 10, 27)

CANDIDATE_SIZES = tuple(
    ForestSize(trees, depth) for trees in (10, 30) for depth in (2, 5, 8)
)


def train_state_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: int = INSPECTIONS_HOLDOUT_START,
    model_path: str | None = None,
) -> DataFrame:
    """Train, save and reload the state model, then score the holdout inspections."""
    valid_df, invalid_df = state_model.split_usable(
        read_table(spark, data_dir, "inspections")
    )
    materialize(invalid_df, "unusable-inspections")
    model = _load_model(
        spark, data_dir, train_and_save_model(spark, data_dir, cutoff, model_path)
    )
    _, holdout_df = state_model.split_by_time(valid_df, cutoff)
    return model.transform(holdout_df).select(
        "inspection_id", "found_status", "predicted_status"
    )


def score_archive(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Backfill predicted states and confidence scores. Incomplete cycles are written to a separate partition."""
    scored_df = state_model.score_cycles(
        _load_model(spark, data_dir, model_path),
        cast_values_to_float(_load_cycles(spark, data_dir)),
    )
    outcome = when(col("predicted_state").isNull(), "incomplete").otherwise("scored")
    output_path = output or new_run_folder(spark, "predicted-states")
    stored_df = write_table(
        scored_df.withColumn("outcome", outcome), output_path, "outcome"
    )
    return stored_df.filter(col("outcome") == "scored").drop("outcome")


def evaluate_state_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the state model and return a confusion matrix for each month."""
    return evaluation.monthly_backtest(read_valid_inspections(spark, data_dir))


def tune_state_model(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[ForestSize] = CANDIDATE_SIZES,
    model_path: str | None = None,
) -> DataFrame:
    """Select the forest size by cross-validation, then refit on all valid inspections and save the model."""
    valid_df = read_valid_inspections(spark, data_dir)
    best_size, report = evaluation.cross_validate(valid_df, sizes)
    ModelShelf(spark, model_path or new_run_folder(spark, "tuned-state-model")).add(
        state_model.train(valid_df, best_size)
    )
    return report


def state_feature_importance(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    cutoff: int = INSPECTIONS_HOLDOUT_START,
) -> DataFrame:
    """Compute the state model's permutation feature importance on the holdout inspections."""
    model = _load_model(
        spark, data_dir, model_path or train_and_save_model(spark, data_dir, cutoff)
    )
    _, holdout_df = state_model.split_by_time(
        read_valid_inspections(spark, data_dir), cutoff
    )
    return evaluation.permutation_importance(model, holdout_df)


def predicted_state_spans(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Build a timeline of predicted states per machine, with each span's start time and previous state."""
    return states.state_spans(
        _load_model(spark, data_dir, model_path), _load_cycles(spark, data_dir)
    )


def state_versus_alarm_level(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Cross-tabulate predicted states and threshold alarm levels to show what each method misses."""
    model = _load_model(spark, data_dir, model_path)
    settings = read_event_settings(spark, data_dir)
    return states.count_states_by_level(model, _load_cycles(spark, data_dir), settings)


def model_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily feature drift relative to the state model's training data."""
    return drift.daily_drift(
        read_table(spark, data_dir, "sensor_readings"),
        read_table(spark, data_dir, "inspections"),
    )


def operating_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the joined cycles into the plant's five operating modes."""
    return unsupervised.find_operating_modes(_load_cycles(spark, data_dir))


def joint_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cycles whose four sensor values form a multivariate anomaly relative to healthy equipment."""
    return unsupervised.find_multivariate_anomalies(
        _load_cycles(spark, data_dir), read_table(spark, data_dir, "inspections")
    )


def forecast_minute_mean(
    spark: SparkSession, data_dir: str, cutoff: int = READINGS_HOLDOUT_START
) -> DataFrame:
    """Forecast each series' mean ten minutes ahead and return the predicted and actual values."""
    return outlook.forecast_means(
        read_table(spark, data_dir, "sensor_readings"), cutoff
    )


def early_warning_model(
    spark: SparkSession, data_dir: str, cutoff: int = READINGS_HOLDOUT_START
) -> DataFrame:
    """Predict the risk that a machine turns critical within three minutes and return it with the actual outcome."""
    readings = read_table(spark, data_dir, "sensor_readings")
    return outlook.predict_critical_risk(
        readings, read_event_settings(spark, data_dir), cutoff
    )


def _load_model(
    spark: SparkSession, data_dir: str, model_path: str | None
) -> PipelineModel:
    return (
        ModelShelf(spark, model_path or train_and_save_model(spark, data_dir))
        .current()
        .pipeline
    )


def _load_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_cycles(read_table(spark, data_dir, "sensor_readings"))
