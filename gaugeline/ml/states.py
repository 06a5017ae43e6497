"""Reports on the predicted states of archived cycles."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count_if,
    elt,
    lit,
)

from gaugeline.functions.levels import NORMAL, alarm_level, severity
from gaugeline.ml.evaluation import build_crosstab
from gaugeline.ml.state_model import known_statuses, score_cycles
from gaugeline.model import MAIN_TYPES
from gaugeline.operators.cycles import is_complete, cast_values_to_float
from gaugeline.operators.readings import filter_labelled
from gaugeline.operators.runs import find_runs
from gaugeline.sources.settings import EventSetting
from gaugeline.sources.tables import materialize


def state_spans(model: PipelineModel, cycles: DataFrame) -> DataFrame:
    """Return each machine's state timeline, using the most frequent prediction per second (ties broken by name)."""
    statuses = sorted(known_statuses(model))
    state_counts = array(
        *(count_if(col("predicted_state") == status) for status in statuses)
    )
    top_state_index = array_position(state_counts, array_max(state_counts)).cast("int")
    states_per_second = (
        score_cycles(
            model, cast_values_to_float(filter_labelled(cycles)).filter(is_complete())
        )
        .groupBy("label", "ts")
        .agg(elt(top_state_index, *map(lit, statuses)).alias("predicted_state"))
    )
    # find_runs reads its input twice, so materialize it to avoid recomputing the upstream cycle join.
    return find_runs(
        materialize(states_per_second, "predicted-moments"),
        ["label"],
        "predicted_state",
    ).selectExpr(
        "label",
        "start_ts",
        "end_ts",
        "predicted_state",
        "row_count AS moment_count",
        "previous AS previous_state",
    )


def count_states_by_level(
    model: PipelineModel, cycles: DataFrame, settings: Sequence[EventSetting]
) -> DataFrame:
    """Count cycles by highest alarm level and predicted state. Disabled sensor types are included."""
    levels = [
        alarm_level(
            setting.sensor_type,
            lit(setting.warning_threshold),
            lit(setting.critical_threshold),
        )
        for setting in settings
        if setting.sensor_type in MAIN_TYPES
    ]
    severity_df = cycles.withColumn(
        "severity", severity(array_max(array(lit(NORMAL), *levels)))
    )
    scored_df = score_cycles(
        model, cast_values_to_float(severity_df).filter(is_complete())
    )
    return build_crosstab(
        scored_df,
        "severity",
        "predicted_state",
        known_statuses(model),
        "severity_count",
    )
