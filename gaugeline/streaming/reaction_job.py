"""Streaming job that computes reaction efficiency from each reactor's inlet and outlet gas samples.

Each pair is published as soon as both samples have arrived, keyed by reactor. Samples are buffered for
``lateness`` seconds of event time, and later arrivals are diverted as late. Spark's stream-stream join
cannot split a burst of samples at one timestamp, so each micro-batch runs the skew-aware batch join.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from gaugeline.functions.clock import DAY, floor_to, is_in_safe_range
from gaugeline.model import GAS_COMPONENTS, PERFORMANCE_TOPIC
from gaugeline.operators.messages import GAS_SAMPLE_FORMAT, PERFORMANCE_FORMAT, encode
from gaugeline.operators.reaction import (
    PAIR_SECONDS,
    Formula,
    ammonia_yield,
    pair_samples,
)
from gaugeline.operators.readings import filter_labelled
from gaugeline.operators.skew import join_many_to_one
from gaugeline.operators.slices import explode_time_buckets
from gaugeline.streaming.accounting import divert_late_rows
from gaugeline.streaming.backlog import Backlog
from gaugeline.streaming.runner import MicroBatch, Run
from gaugeline.streaming.watermarks import is_after_watermark
from gaugeline.streaming.wiring import JobIO, make_lateness_classifier, print_results

# Logical names of the job's two input topics.
INLET, OUTLET = "reactor_inlet", "reactor_outlet"

# Gas samples can arrive more than a day after they were taken.
SAMPLE_LATENESS = 2 * DAY

_GAS = ", ".join(f"{component}: double" for component in GAS_COMPONENTS)
_SAMPLES = (
    f"sensor_type string, sample_id bigint, label string, ts bigint, gas struct<{_GAS}>"
)

# Takes a micro-batch and its watermark, and returns the on-time samples.
_BatchReader = Callable[[MicroBatch, int | None], DataFrame]


def start_reaction_job(
    spark: SparkSession,
    wiring: JobIO,
    run: Run,
    within: int = PAIR_SECONDS,
    formula: Formula = ammonia_yield,
    lateness: int = SAMPLE_LATENESS,
    debug: bool = False,
    feeds: tuple[DataFrame, DataFrame] | None = None,
) -> StreamingQuery:
    """Join samples from the ``INLET`` and ``OUTLET`` topics, or from two ``feeds`` with the reactor table schemas.

    Folder-backed topics store the offsets or IDs of both samples alongside each record.
    """
    schemas = wiring.registry.require([PERFORMANCE_TOPIC])
    backlog = Backlog(spark, run, _SAMPLES, 2, lateness, within)
    stream, read_batch = (
        _read_from_tables(wiring, *feeds)
        if feeds
        else _read_from_topics(spark, wiring, run)
    )

    def process_batch(batch: MicroBatch) -> None:
        new_samples = read_batch(batch, backlog.watermark(before=batch.number))
        samples = new_samples.withColumn("fresh", lit(True))
        if (buffered := backlog.exchange(batch, new_samples)) is not None:
            samples = samples.unionByName(
                _select_candidate_samples(buffered, new_samples, within).withColumn(
                    "fresh", lit(False)
                )
            )
        inlet = samples.filter(col("sensor_type") == INLET).withColumnRenamed(
            "sample_id", "inlet_id"
        )
        outlet = samples.filter(col("sensor_type") == OUTLET).withColumnRenamed(
            "sample_id", "outlet_id"
        )
        pairs = pair_samples(
            inlet, outlet, within, formula, "inlet.fresh OR outlet.fresh"
        )
        pairs = batch.cached(pairs) if debug else pairs
        output_df = pairs.withColumn("topic", lit(PERFORMANCE_TOPIC))
        wiring.publish(
            batch,
            encode(
                output_df, schemas, PERFORMANCE_FORMAT, "label", "inlet_id", "outlet_id"
            ),
        )
        if debug:
            print_results("reaction performance", batch, pairs)

    return run.each_batch(stream, process_batch)


def _read_from_topics(
    spark: SparkSession, wiring: JobIO, run: Run
) -> tuple[DataFrame, _BatchReader]:
    wiring.registry.require([INLET, OUTLET])

    def read_batch(batch: MicroBatch, watermark: int | None) -> DataFrame:
        columns = "sensor_type", "offset_no", "label", "ts", *GAS_COMPONENTS
        samples = wiring.accept(
            batch,
            *columns,
            wanted=col("label").isNotNull(),
            timing=make_lateness_classifier(watermark),
        ).rows
        nested = samples.withColumn("gas", struct(*GAS_COMPONENTS)).drop(
            *GAS_COMPONENTS
        )
        return nested.withColumnRenamed("offset_no", "sample_id")

    return (
        wiring.decoded(
            spark, [INLET, OUTLET], run.checkpoint, message=GAS_SAMPLE_FORMAT
        ),
        read_batch,
    )


def _read_from_tables(
    wiring: JobIO, inlet: DataFrame, outlet: DataFrame
) -> tuple[DataFrame, _BatchReader]:
    def normalize_feed(feed: DataFrame, sensor_type: str, id_column: str) -> DataFrame:
        return feed.select(
            lit(sensor_type).alias("sensor_type"),
            col(id_column).alias("sample_id"),
            "label",
            "ts",
            "gas",
        )

    def read_batch(batch: MicroBatch, watermark: int | None) -> DataFrame:
        samples = batch.cached(batch.rows)
        invalid_samples = samples.filter(~is_in_safe_range("ts"))
        quarantine_records = invalid_samples.selectExpr(
            "sensor_type AS topic", "sample_id AS offset_no", "'bad_time' AS reason"
        )
        wiring.quarantine(samples.sparkSession).append(batch.number, quarantine_records)
        return divert_late_rows(
            batch, samples.filter(is_in_safe_range("ts")), is_after_watermark(watermark)
        )

    return (
        filter_labelled(
            normalize_feed(inlet, INLET, "inlet_id").union(
                normalize_feed(outlet, OUTLET, "outlet_id")
            )
        ),
        read_batch,
    )


def _select_candidate_samples(
    buffered: DataFrame, new_samples: DataFrame, within: int
) -> DataFrame:
    """Return buffered samples whose time bucket overlaps the join range of a new sample from the same reactor."""
    bucket_width = max(2 * within, 1)
    join_keys = ["label", "bucket"]
    candidate_buckets = (
        explode_time_buckets(new_samples, within, bucket_width)
        .select(*join_keys)
        .distinct()
    )
    return join_many_to_one(
        buffered.withColumn("bucket", floor_to("ts", bucket_width)),
        candidate_buckets,
        join_keys,
    ).drop("bucket")
