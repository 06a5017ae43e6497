"""Running maxima and minima over groups of any size.

A running maximum depends on a group's earlier slices only through their maximum. Each slice is seeded
with an extra row holding that value, so a window over the slice alone gives the exact result.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from gaugeline.functions.clock import add_seconds
from gaugeline.operators.skew import (
    input_split_salt,
    range_index,
    find_range_boundaries,
)


class RunningExtreme(NamedTuple):
    """The maximum of expression ``of`` over strictly earlier rows per ``keys``, or its minimum over later rows if ``ahead``."""

    keys: tuple[str, ...]
    of: Column
    ahead: bool = False

    def total(self, column: str) -> Column:
        return F.min(column) if self.ahead else F.max(column)

    def running(
        self, column: str, order_column: str, *partition_columns: str
    ) -> Column:
        # The frame bound would overflow at the limit of the long range, so clamp that value to tie with its neighbour.
        step = 1 if self.ahead else -1
        sort_key = add_seconds(order_column, step) - step
        sort_order = (
            sort_key.desc_nulls_first() if self.ahead else sort_key.asc_nulls_first()
        )
        window = Window.partitionBy(*partition_columns, *self.keys).orderBy(sort_order)
        return self.total(column).over(
            window.rangeBetween(Window.unboundedPreceding, -1)
        )


def with_running_extremes(
    df: DataFrame, order_column: str, extremes: Mapping[str, RunningExtreme]
) -> DataFrame:
    """Add a column for each of ``extremes``. ``slice`` must increase with ``order_column``, a non-null integer.

    Extremes over a group and over its subgroups share a single shuffle of the input.
    """
    partition_columns = [name for name in ("slice", "shard") if name in df.columns]
    groupings = list(dict.fromkeys(extreme.keys for extreme in extremes.values()))
    seeded = df.withColumns({name: extreme.of for name, extreme in extremes.items()})
    slice_summary = _aggregate_extremes(
        seeded,
        [*partition_columns, *dict.fromkeys(key for keys in groupings for key in keys)],
        extremes,
    )
    for keys in groupings:
        group_extremes = {
            name: extreme for name, extreme in extremes.items() if extreme.keys == keys
        }
        cross_slice_extremes = {
            name: extreme.running(name, "slice")
            for name, extreme in group_extremes.items()
        }
        seed_rows = _aggregate_extremes(
            slice_summary, [*partition_columns, *keys], group_extremes
        ).withColumns(cross_slice_extremes)
        seeded = seeded.unionByName(seed_rows, allowMissingColumns=True)
    running_columns = {
        name: extreme.running(name, order_column, *partition_columns)
        for name, extreme in extremes.items()
    }
    return seeded.withColumns(running_columns).filter(col(order_column).isNotNull())


def split_skewed_slices(
    df: DataFrame, keys: Sequence[str], order_column: str
) -> DataFrame:
    """Split skewed slices into smaller ranges for :func:`with_running_extremes`.

    Each boundary value gets its own slice. Rows tied on that value do not affect each other's results,
    so any number of them can be salted across several ``shard`` values.
    """
    boundaries = find_range_boundaries(df, [*keys, "slice"], [order_column])
    if not boundaries:
        return df
    slice_offset = col("passed")
    return (
        df.withColumn(
            "passed",
            range_index(
                [(boundary + delta,) for (boundary,) in boundaries for delta in (0, 1)],
                [order_column],
            ),
        )
        .withColumns(
            {
                "slice": col("slice") + slice_offset,
                "shard": when(slice_offset % 2 == 1, input_split_salt()),
            }
        )
        .drop("passed")
    )


def _aggregate_extremes(
    df: DataFrame, keys: Sequence[str], extremes: Mapping[str, RunningExtreme]
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(extreme.total(name).alias(name) for name, extreme in extremes.items())
    )
