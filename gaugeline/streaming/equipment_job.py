"""Equipment job: enrich readings from the four main sensor topics with the machine's predicted state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from gaugeline.ml.shelf import ModelShelf
from gaugeline.ml.state_model import score_cycles
from gaugeline.model import ENRICHED_TOPIC_SUFFIX, MAIN_TYPES
from gaugeline.operators.messages import ENRICHED_FORMAT, encode
from gaugeline.streaming.joins import (
    ANY_DISTANCE,
    JOINED_COLUMNS,
    CycleJoin,
    JoinBounds,
)
from gaugeline.streaming.runner import MicroBatch, Run
from gaugeline.streaming.wiring import JobIO, make_lateness_classifier, print_results

ENRICHED_TOPICS = {name: name + ENRICHED_TOPIC_SUFFIX for name in MAIN_TYPES}


def start_equipment_job(
    spark: SparkSession,
    wiring: JobIO,
    run: Run,
    shelf: ModelShelf,
    bounds: JoinBounds = ANY_DISTANCE,
    debug: bool = False,
) -> StreamingQuery:
    """Join the main topics on the record key, score each cycle once and publish it to four topics.

    The model is loaded before the stream starts. Every micro-batch checks the model registry for a newer
    version and switches to it without a restart. File-based topics store the ``model_version`` with
    each record.
    """
    schemas = wiring.registry.require(ENRICHED_TOPICS.values())
    cycle_join = CycleJoin(spark, run, "binary", bounds)
    shelf.current()

    def process_batch(batch: MicroBatch) -> None:
        classify_lateness = make_lateness_classifier(
            cycle_join.waiting.watermark(before=batch.number)
        )
        has_key = col("record_key").isNotNull()
        readings_df, outcome_stats = wiring.accept(
            batch, *JOINED_COLUMNS, wanted=has_key, timing=classify_lateness
        )
        model = shelf.current()
        cycles_df = cycle_join.advance(batch, readings_df, outcome_stats)
        scored_df = score_cycles(model.pipeline, cycles_df).select(
            "label", "ts", *MAIN_TYPES, "predicted_state"
        )
        scored_df = batch.cached(scored_df) if debug else scored_df
        records_df = encode(fan_out(scored_df), schemas, ENRICHED_FORMAT, "label")
        wiring.publish(
            batch, records_df.withColumn("model_version", lit(model.version))
        )
        if debug:
            print_results("equipment states", batch, scored_df)

    return run.each_batch(
        wiring.decoded(spark, MAIN_TYPES, run.checkpoint), process_batch
    )


def fan_out(scored_df: DataFrame) -> DataFrame:
    """Unpivot each scored cycle into four rows: one per enriched topic, with that sensor's value."""
    value_cols = [
        col(sensor_type).alias(topic) for sensor_type, topic in ENRICHED_TOPICS.items()
    ]
    return scored_df.unpivot(
        ["label", "ts", "predicted_state"], value_cols, "topic", "val"
    )
