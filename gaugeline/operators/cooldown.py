"""Cooldown-based alert suppression: determines which readings above a threshold raise an event.

The warning and critical levels each keep their last event time as state. A reading raises an event
unless its level raised one less than ``cooldown`` seconds ago; a normal reading resets both levels.

The rule is sequential, but only within a *stretch*: a run of alarm readings between two resets. Spark
finds these runs in each time slice in parallel, and drops normal readings and same-second duplicates.
Runs contained in a slice are evaluated independently. Only runs that touch a slice boundary are
scanned across the whole series, at about one row per second and level, and in constant memory. The
``lane`` column is the scan's partition key: the row's slice, or null for rows in the series-wide scan.

Input rows need the ``keys``, ``ts``, ``level`` and ``cooldown`` columns; others pass through. If
``idle_seconds`` is set, a longer gap in a series also resets both levels. Gaps are measured on an
additional column, ``seen_ts``, which may be event time or processing time.
"""

import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    lag,
    last,
    lead,
    lit,
    row_number,
    when,
)

from gaugeline.functions.clock import seconds_between
from gaugeline.functions.levels import NORMAL
from gaugeline.model import SERIES_KEY_COLUMNS
from gaugeline.operators.slices import (
    slice_window,
    with_ordered_slices,
    running_frame,
    full_partition_frame,
)
from gaugeline.sizing import repartition_for_tasks, choose_task_count

# Pickle this module by value so executors can run the scan without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# One row per series and level with state: the last event time, when the series was last seen, and the
# maximum ``heard_at`` of its readings, if they have that column.
COOLDOWN_STATE_SCHEMA = "sensor_type string, label string, level int, ts bigint, seen_ts bigint, heard_at bigint"

# Columns read by the scan, with their null defaults. A null cooldown never suppresses an event.
_SCAN_COLUMN_DEFAULTS = {
    "clears": False,
    "level": NORMAL,
    "ts": 0,
    "cooldown": -(2**63),
}
_WORKING_COLUMNS = ("slice", "position", "leader", "lane", "clears")


def select_event_candidates(
    sliced_df: DataFrame,
    keys: Sequence[str],
    tiebreakers: Sequence[str],
    idle_seconds: int | None = None,
) -> DataFrame:
    """Filter ``sliced_df`` to rows that can raise an event or reset state, and assign each a ``lane``."""
    level = col("level")
    cooldown = col("cooldown")

    # A normal reading propagates its reset to the next row, so it can be dropped unless it ends the slice.
    time_window = slice_window(keys).orderBy("ts", *tiebreakers)
    resets_state = (
        (level == NORMAL)
        | (lag(level).over(time_window) == NORMAL)
        | _was_idle(time_window, idle_seconds)
    )
    flagged_df = sliced_df.select(
        "*",
        coalesce(resets_state, lit(False)).alias("clears"),
        row_number().over(time_window).alias("position"),
        lead("ts").over(time_window).isNull().alias("ends_slice"),
    ).filter((level != NORMAL) | col("ends_slice"))

    # Each reset starts a new run. Run 0 continues from the previous slice, and the last run continues into the next.
    position_window = slice_window(keys).orderBy("position")
    dedup_window = slice_window([*keys, "stretch", "level", "ts"]).orderBy("position")
    numbered_df = flagged_df.withColumns(
        {
            "stretch": _reset_count().over(running_frame(position_window)),
            "last_stretch": _reset_count().over(full_partition_frame(position_window)),
        }
    ).withColumn("leader", first("position").over(running_frame(dedup_window)))

    # A positive cooldown suppresses all same-second duplicates. Otherwise they share the outcome of their
    # ``leader``, the first row for that second and level, so they can be evaluated within their slice.
    is_duplicate = col("position") != col("leader")
    needs_series_scan = ~is_duplicate & col("stretch").isin(0, col("last_stretch"))
    return (
        numbered_df.filter(~is_duplicate | cooldown.isNull() | (cooldown <= 0))
        .withColumn("lane", when(~needs_series_scan, col("slice")))
        .drop("ends_slice", "stretch", "last_stretch")
    )


def select_raised_events(
    candidates: DataFrame, keys: Sequence[str], n_tasks: int | None = None
) -> DataFrame:
    """Return the rows from :func:`select_event_candidates` that raise an event, using ``n_tasks`` tasks if set."""
    partitioned_df = repartition_for_tasks(candidates, n_tasks, "lane", *keys)
    return _scan_lanes(_with_lane_resets(partitioned_df, keys), keys).drop(
        *_WORKING_COLUMNS
    )


def apply_cooldown(readings: DataFrame, tiebreakers: Sequence[str]) -> DataFrame:
    """Return the readings that raise an event, processing each series in order of ``ts`` and ``tiebreakers``."""
    n_tasks = choose_task_count(readings)
    return select_raised_events(
        select_event_candidates(
            with_ordered_slices(readings, SERIES_KEY_COLUMNS, tiebreakers, n_tasks),
            SERIES_KEY_COLUMNS,
            tiebreakers,
        ),
        SERIES_KEY_COLUMNS,
        n_tasks,
    )


def resume_cooldown(
    readings: DataFrame,
    state_df: DataFrame,
    tiebreakers: Sequence[str],
    idle_seconds: int | None = None,
    n_readings: int | None = None,
) -> DataFrame:
    """Resume from the state of earlier batches; see :func:`get_new_events` and :func:`get_next_cooldown_state`.

    Events in ``state_df`` are replayed before their series' readings, regardless of timestamps. The result
    contains both replayed and new events, with ``seen_ts`` set on those not followed by a reset.
    Pass ``n_readings`` to avoid counting the readings when choosing the number of tasks.
    """
    n_tasks = choose_task_count(readings, n_readings)
    candidates = select_event_candidates(
        with_ordered_slices(readings, SERIES_KEY_COLUMNS, tiebreakers, n_tasks),
        SERIES_KEY_COLUMNS,
        tiebreakers,
        idle_seconds,
    )
    partitioned_df = repartition_for_tasks(
        candidates.unionByName(state_df, allowMissingColumns=True),
        n_tasks,
        "lane",
        *SERIES_KEY_COLUMNS,
    )
    flagged_df = _with_lane_resets(partitioned_df, SERIES_KEY_COLUMNS, idle_seconds)
    window = _lane_window(SERIES_KEY_COLUMNS)
    is_last_run = _reset_count().over(running_frame(window)) == _reset_count().over(
        full_partition_frame(window)
    )
    last_seen_cols = {
        "seen_ts": when(
            col("lane").isNull() & is_last_run,
            last("seen_ts").over(full_partition_frame(window)),
        ),
        "heard_at": F.max("heard_at").over(full_partition_frame(window)),
    }
    return _scan_lanes(flagged_df.withColumns(last_seen_cols), SERIES_KEY_COLUMNS)


def get_new_events(resumed_df: DataFrame, all_positive: bool = False) -> DataFrame:
    """Return the events raised by the current batch, excluding those replayed from state.

    State from an earlier batch may hold a later timestamp that suppresses a ``leader`` row, in which case its
    duplicates are dropped too. ``all_positive`` skips this step, as positive cooldowns leave no duplicates.
    """
    events = resumed_df.filter(col("slice").isNotNull())
    if not all_positive:
        first_position = F.min("position").over(
            slice_window([*SERIES_KEY_COLUMNS, "leader"])
        )
        events = events.withColumn("position", first_position).filter(
            col("position") == col("leader")
        )
    return events.drop(*_WORKING_COLUMNS, "seen_ts", "heard_at")


def get_next_cooldown_state(resumed_df: DataFrame) -> DataFrame:
    """Return the latest event per series and level, unless a later reading has reset its state."""
    new_event_ts = when(col("slice").isNotNull(), col("ts"))
    return (
        resumed_df.filter(col("seen_ts").isNotNull())
        .groupBy(*SERIES_KEY_COLUMNS, "level")
        .agg(
            coalesce(F.max(new_event_ts), F.max("ts")).alias("ts"),
            *(F.max(name).alias(name) for name in ("seen_ts", "heard_at")),
        )
    )


def _reset_count() -> Column:
    return F.sum(col("clears").cast("int"))


def _lane_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy("lane", *keys).orderBy("slice", "position")


def _was_idle(window: WindowSpec, idle_seconds: int | None) -> Column:
    return (
        lit(False)
        if idle_seconds is None
        else seconds_between(lag("seen_ts").over(window), "seen_ts") > idle_seconds
    )


def _with_lane_resets(
    df: DataFrame, keys: Sequence[str], idle_seconds: int | None = None
) -> DataFrame:
    """Flag additional state resets at the start of each lane and after idle gaps that span slices."""
    window = _lane_window(keys)
    is_first_row = row_number().over(window) == 1
    return df.withColumn(
        "clears", is_first_row | col("clears") | _was_idle(window, idle_seconds)
    )


def _scan_lanes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.sortWithinPartitions("lane", *keys, "slice", "position").mapInArrow(
        _scan, df.schema
    )


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the rows that raise an event. Each depends on the previous event, which rules out a window function."""
    last_event_ts = {}
    for batch in batches:
        columns = [
            batch[name].fill_null(default)
            for name, default in _SCAN_COLUMN_DEFAULTS.items()
        ]
        event_mask = []
        for resets_state, level, ts, cooldown in zip(
            *(column.to_numpy(zero_copy_only=False).tolist() for column in columns)
        ):
            if resets_state:
                last_event_ts = {}
            raises_event = level != NORMAL and (
                level not in last_event_ts or ts - last_event_ts[level] >= cooldown
            )
            if raises_event:
                last_event_ts[level] = ts
            event_mask.append(raises_event)
        yield batch.filter(pa.array(event_mask, pa.bool_()))
