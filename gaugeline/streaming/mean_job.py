"""Streaming job that reads sensor topics and publishes sliding-window means for the configured machines.

Each series has its own watermark, so clock skew between machines does not cause data loss. A single
query processes all series and stores the sums of the open windows as state between batches.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when
from pyspark.sql.streaming import StreamingQuery

from gaugeline.functions.clock import MINUTE, is_in_safe_range
from gaugeline.model import (
    MEAN_TOPIC_SUFFIX,
    SERIES_KEY_COLUMNS,
    ConfigError,
    field_column,
)
from gaugeline.operators import means
from gaugeline.operators.messages import (
    MEAN_FORMAT,
    READING_FORMAT,
    encode,
    get_named_fields,
    with_fields,
)
from gaugeline.operators.skew import join_many_to_one
from gaugeline.sizing import scoped_parallelism
from gaugeline.sources.registry import MessageFormat, SchemaRegistry, SchemaVersion
from gaugeline.sources.settings import MeanSetting, get_debug_sensor_types, enabled
from gaugeline.streaming.accounting import FILTERED, LATE, PARTLY_LATE
from gaugeline.streaming.runner import MicroBatch, Run
from gaugeline.streaming.wiring import JobIO, input_routes, print_results


def output_schemas(
    registry: SchemaRegistry, settings: Sequence[MeanSetting]
) -> dict[str, SchemaVersion]:
    """Validate and return the job's output schemas, skipping sensor types with no labels or no input schema."""
    sensor_types = [
        name
        for name, setting in enabled(settings).items()
        if setting.labels or setting.all_labels
    ]
    inputs = registry.newest(sensor_types)
    outputs = registry.require(name + MEAN_TOPIC_SUFFIX for name in inputs)
    fields = get_named_fields(inputs.values())

    def get_mapped_fields(
        schema: SchemaVersion, message_format: MessageFormat, column: str
    ) -> set[str | None]:
        columns = {
            scalar.column
            for scalar in schema.layout(with_fields(message_format, fields))
        }
        return {
            field for field in (None, *fields) if field_column(column, field) in columns
        }

    for name, schema in inputs.items():
        if not get_mapped_fields(schema, READING_FORMAT, "val") <= get_mapped_fields(
            outputs[name + MEAN_TOPIC_SUFFIX], MEAN_FORMAT, "mean"
        ):
            raise ConfigError(
                f"the schema of {name + MEAN_TOPIC_SUFFIX} lacks a field that {name} has"
            )
    return outputs


def start_mean_job(
    spark: SparkSession,
    wiring: JobIO,
    run: Run,
    settings: Sequence[MeanSetting],
    window: means.SlidingWindow = means.TWO_MINUTE_WINDOW,
    lateness: int = MINUTE,
    topic_per_label: bool = False,
) -> StreamingQuery:
    """Publish each window once, when its series' event time reaches ``lateness`` seconds past the window end.

    Means are published to ``<type>Mean`` or, with ``topic_per_label``, to a topic named after the label plus
    its type's postfix. Every numeric field under ``data`` in a type's latest schema is averaged.
    """
    wiring = wiring.routed(input_routes(settings))
    schemas = output_schemas(wiring.registry, settings)
    fields = get_named_fields(
        wiring.registry.newest(
            topic.removesuffix(MEAN_TOPIC_SUFFIX) for topic in schemas
        ).values()
    )
    value_columns = [field_column("val", field) for field in (None, *fields)]
    is_configured = means.is_configured(settings)
    window_state = run.carried(spark, "open_windows", means.window_sums_schema(fields))

    def process_batch(batch: MicroBatch) -> None:
        open_windows = window_state.read(before=batch.number)
        classify_lateness = (
            partial(_with_lateness_status, open_windows, window, lateness)
            if batch.number
            else None
        )
        # Late readings belong only to expired windows, which are dropped below without a join.
        readings, outcome_stats = wiring.accept(
            batch,
            *SERIES_KEY_COLUMNS,
            "ts",
            *value_columns,
            wanted=is_configured,
            timing=classify_lateness,
            keep_late=True,
        )
        configured = readings.filter(is_configured)
        with scoped_parallelism(
            configured,
            sum(
                stats.record_count
                for stats in outcome_stats
                if stats.outcome != FILTERED
            ),
        ):
            windows = batch.cached(
                update_open_windows(open_windows, configured, window, lateness, fields)
            )
            closed_windows = windows.filter("closed").select(
                *means.WINDOW_KEY, *means.mean_and_count_columns(fields)
            )
            output_df = closed_windows.withColumn(
                "topic", concat("sensor_type", lit(MEAN_TOPIC_SUFFIX))
            )
            records = encode(
                output_df,
                schemas,
                with_fields(MEAN_FORMAT, fields),
                "window_end",
                *SERIES_KEY_COLUMNS,
            )
            if topic_per_label:
                records = records.withColumn("topic", means.label_topic(settings))
            wiring.publish(batch, records.drop(*SERIES_KEY_COLUMNS))
        window_state.replace(batch.number, windows.filter("NOT closed").drop("closed"))
        if debug_types := get_debug_sensor_types(settings):
            print_results(
                "means",
                batch,
                closed_windows.filter(col("sensor_type").isin(debug_types)),
            )

    decoded = wiring.decoded(
        spark,
        list(enabled(settings)),
        run.checkpoint,
        message=with_fields(READING_FORMAT, fields),
    )
    return run.each_batch(decoded, process_batch)


def update_open_windows(
    still_open: DataFrame,
    readings: DataFrame,
    window: means.SlidingWindow,
    lateness: int,
    fields: Sequence[str] = (),
) -> DataFrame:
    """Merge readings into the open windows, drop expired windows, and flag the newly ``closed`` ones.

    A series' latest reading is always in an open window, so its watermark can be derived from the open windows.
    Readings are pre-aggregated, so the task processing a series receives one row per window, not per reading.
    """
    batch_sums = means.compute_window_sums(readings, window, fields=fields)
    series_window = Window.partitionBy(*SERIES_KEY_COLUMNS)
    window_end = col("window_end")
    return (
        batch_sums.unionByName(
            still_open.withColumn("known_ts", col("newest_ts")),
            allowMissingColumns=True,
        )
        .withColumns(
            {
                "over": window_end <= F.max("known_ts").over(series_window) - lateness,
                "closed": window_end
                <= F.max("newest_ts").over(series_window) - lateness,
            }
        )
        .filter("over IS NOT TRUE")
        .groupBy(*means.WINDOW_KEY, "closed")
        .agg(
            *means.merge_sums_aggregates(fields), F.max("newest_ts").alias("newest_ts")
        )
    )


def _with_lateness_status(
    still_open: DataFrame,
    window: means.SlidingWindow,
    lateness: int,
    records: DataFrame,
) -> DataFrame:
    """Add a ``timing`` column: late if all of a record's windows have expired, partly late if only some have."""
    watermarks = still_open.groupBy(*SERIES_KEY_COLUMNS).agg(
        (F.max("newest_ts") - lateness).alias("watermark")
    )
    (first_end, last_end), watermark = window.end_range(), col("watermark")
    status = when(
        is_in_safe_range("ts"),
        when(last_end <= watermark, LATE).when(first_end <= watermark, PARTLY_LATE),
    )
    return (
        join_many_to_one(records, watermarks, SERIES_KEY_COLUMNS, "left")
        .withColumn("timing", status)
        .drop("watermark")
    )
