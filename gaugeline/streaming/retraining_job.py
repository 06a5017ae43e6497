"""Streaming job that retrains the equipment state model as inspections arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from gaugeline.ml.shelf import ModelShelf
from gaugeline.ml.state_model import split_by_time, split_usable
from gaugeline.sources.stored import AppendTable
from gaugeline.sources.tables import SCHEMAS, create_local_dataframe
from gaugeline.streaming.runner import MicroBatch, Run

HOLDOUT_FRACTION = 0.2

_RETRAINING_LOG_SCHEMA = (
    "held_out_from bigint, new_accuracy double, old_accuracy double, version int"
)


def retraining_log(spark: SparkSession, path: str) -> AppendTable:
    """Return the retraining log table: one row per retraining, with both accuracies and the resulting active version."""
    return AppendTable(spark, path, _RETRAINING_LOG_SCHEMA)


def start_retraining_job(
    inspections: DataFrame,
    run: Run,
    shelf: ModelShelf,
    trials: AppendTable,
    held_out_share: float = HOLDOUT_FRACTION,
) -> StreamingQuery:
    """Retrain whenever inspections arrive, and record the result in a :func:`retraining_log`.

    The candidate is trained on all inspections so far except the latest ``held_out_share``. If it outperforms the
    active model on that holdout set, it is promoted to the model registry, where the equipment job loads it.
    """
    spark = inspections.sparkSession
    history = AppendTable(
        spark, f"{run.checkpoint}/inspections", SCHEMAS["inspections"]
    )

    def process_batch(batch: MicroBatch) -> None:
        if trials.has(batch.number) or batch.rows.isEmpty():
            return
        history.append(batch.number, batch.rows)
        all_inspections = history.read()
        (cutoff,) = all_inspections.agg(
            percentile_approx(unix_seconds("event_timestamp"), 1 - held_out_share) + 1
        ).first()
        result = shelf.retrain(*split_by_time(all_inspections, cutoff))
        trials.append(
            batch.number,
            create_local_dataframe(spark, [(cutoff, *result)], _RETRAINING_LOG_SCHEMA),
        )

    valid_inspections, _ = split_usable(inspections)
    return run.each_batch(valid_inspections, process_batch)
