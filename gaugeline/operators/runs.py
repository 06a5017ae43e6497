"""Scalable run and gap detection (gaps and islands).

Both use two passes. The first processes each time slice independently and resolves everything that does
not touch a slice boundary. The second merges the one or two boundary rows per slice in a single window
partition per series (null ``lane``). Resolved rows use their slice as the ``lane``, so they do not skew it.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from gaugeline.functions.clock import seconds_between
from gaugeline.operators.slices import slice_window, with_ordered_slices, running_frame
from gaugeline.sizing import repartition_for_tasks, choose_task_count

# An aggregate function that can merge its own partial results (min, max, sum), and its input column.
Measure = tuple[Callable[[Column | str], Column], Column | str]


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ties: Sequence[str] = (),
    opening: Sequence[str] = (),
    measures: Mapping[str, Measure] | None = None,
    distinct: Sequence[str] = (),
    wanted: Column | None = None,
) -> DataFrame:
    """Group each series, ordered by ``ts`` and ``ties``, into maximal runs with the same non-null ``value_col``.

    Each run has ``start_ts``, ``end_ts``, ``row_count``, ``previous`` (the previous run's value) and
    ``next_ts`` (the next run's start). It also includes the ``opening`` columns from its first row, the
    ``measures``, and a ``distinct_<name>`` count for each sort column listed in ``distinct``.
    The ``wanted`` predicate filters the runs and is applied as early as possible.
    """
    wanted = lit(True) if wanted is None else wanted
    is_run_start = ~F.col(value_col).eqNullSafe(F.col("previous"))
    measures = {
        "start_ts": (F.min, "ts"),
        "end_ts": (F.max, "ts"),
        "row_count": (F.sum, lit(1)),
        **(measures or {}),
    }
    for name in distinct:
        measures |= _distinct_measures(name, is_run_start)

    def aggregate_runs(
        input_df: DataFrame, partition_col: str, window: WindowSpec, aggs: list[Column]
    ) -> DataFrame:
        return (
            input_df.withColumn(
                "run_no", F.sum(is_run_start.cast("int")).over(running_frame(window))
            )
            .groupBy(partition_col, *keys, "run_no", value_col)
            .agg(
                *aggs,
                *(
                    F.max(when(is_run_start, F.col(name))).alias(name)
                    for name in ("previous", *opening)
                ),
                when(bool_and(F.col("next_ts").isNotNull()), F.max("next_ts")).alias(
                    "next_ts"
                ),
            )
        )

    # Pass 1: find runs within each slice. The first has no previous value yet, and the last has no next_ts.
    by_slice = slice_window(keys).orderBy("ts", *ties)
    n_tasks = choose_task_count(df)
    lagged_df = with_ordered_slices(df, keys, ties, n_tasks).select(
        "*",
        lag(value_col).over(by_slice).alias("previous"),
        lead("ts").over(by_slice).alias("next_ts"),
        *(lag(name).over(by_slice).alias(f"previous_{name}") for name in distinct),
    )
    partial_runs = aggregate_runs(
        lagged_df,
        "slice",
        by_slice,
        [fn(col).alias(name) for name, (fn, col) in measures.items()],
    )

    # Pass 2: fill in previous and next_ts across slice boundaries, and merge adjacent runs with the same value.
    is_resolved = F.col("previous").isNotNull() & F.col("next_ts").isNotNull()
    by_lane = Window.partitionBy("lane", *keys).orderBy("slice", "run_no")
    boundary_updates = {
        "previous": coalesce("previous", lag(value_col).over(by_lane)),
        "next_ts": coalesce("next_ts", lead("start_ts").over(by_lane)),
        **{
            f"distinct_{name}": _new_distinct_count(name, value_col, by_lane)
            for name in distinct
        },
    }
    candidate_runs = partial_runs.filter(wanted | ~is_resolved).withColumn(
        "lane", when(is_resolved, F.col("slice"))
    )
    candidate_runs = repartition_for_tasks(candidate_runs, n_tasks, "lane", *keys)
    merge_aggs = [fn(name).alias(name) for name, (fn, _) in measures.items()]
    return aggregate_runs(
        candidate_runs.withColumns(boundary_updates), "lane", by_lane, merge_aggs
    ).filter(wanted)


def find_gaps(
    spans: DataFrame, keys: Sequence[str], longer_than: int, carry: Sequence[str] = ()
) -> DataFrame:
    """Return the spans followed by a gap exceeding ``longer_than``, plus the last span of each series.

    ``spans`` must have ``slice``, ``start`` and ``end`` columns and must not overlap. The result adds
    ``next``, a struct of the next span's ``start`` and ``carry`` columns, which is null for the last span.
    """
    next_span = lead(struct("start", *carry))
    precedes_gap = F.col("next").isNull() | (
        seconds_between("end", "next.start") > longer_than
    )
    by_slice = slice_window(keys).orderBy("start")
    by_lane = Window.partitionBy("lane", *keys).orderBy("start")
    return (
        spans.withColumns(
            {
                "next": next_span.over(by_slice),
                "first": row_number().over(by_slice) == 1,
            }
        )
        .filter(F.col("first") | precedes_gap)
        .withColumn(
            "lane", when(~F.col("first") & F.col("next").isNotNull(), F.col("slice"))
        )
        .withColumn("next", coalesce("next", next_span.over(by_lane)))
        .filter(precedes_gap)
        .drop("first", "lane", "slice")
    )


def _distinct_measures(name: str, is_run_start: Column) -> dict[str, Measure]:
    """Build measures that count a sort column's distinct values by its changes and track the slice's first and last."""
    return {
        f"distinct_{name}": (
            F.sum,
            (is_run_start | (F.col(name) != F.col(f"previous_{name}"))).cast("int"),
        ),
        f"first_{name}": (F.max, when(F.col("previous").isNull(), F.col(name))),
        f"last_{name}": (F.max, when(F.col("next_ts").isNull(), F.col(name))),
    }


def _new_distinct_count(name: str, value_col: str, by_lane: WindowSpec) -> Column:
    """Return a partial run's distinct count, excluding a value the same run already counted in the previous slice."""
    continues_run = F.col(value_col) == lag(value_col).over(by_lane)
    is_double_counted = continues_run & (
        F.col(f"first_{name}") == lag(f"last_{name}").over(by_lane)
    )
    return F.col(f"distinct_{name}") - when(is_double_counted, 1).otherwise(0)
