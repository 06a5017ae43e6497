"""Detect data skew and split hot keys before a shuffle.

Join keys are counted exactly, since even a few dozen rows per side can multiply to millions. Skewed
time slices are detected from a bounded sample. Both only affect which task processes a row.
"""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    broadcast,
    ceil,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    lit,
    pmod,
    rand,
    sequence,
    sort_array,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from gaugeline.functions.lookup import nested_literal
from gaugeline.functions.values import named
from gaugeline.sizing import estimate_row_count
from gaugeline.sources.tables import create_local_dataframe

ROWS_PER_TASK_SETTING = "spark.gaugeline.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 100_000

# Size limits, in multiples of rows per task, for broadcasting a table (3 MB by default, ten times that as a
# hash table) and for skipping sampling (13 MB).
_BROADCAST_TASKS, _UNSAMPLED_TASKS = 2, 8
# The sample grows with the shuffle partition count, since a smaller fraction of rows can then overload a partition.
_SAMPLE_ROWS_PER_PARTITION = 1000
_MAX_SAMPLE_ROWS = 100_000
# A group with fewer sampled rows than this may be sampling noise.
_MIN_SAMPLE_HITS = 16
# Salt plans with up to this many hot keys are broadcast; larger ones use a shuffle join.
_MAX_BROADCAST_KEYS = 50_000
# Maximum number of hot keys to list in an isin filter.
_MAX_LISTED_KEYS = 10_000
# Cap on salts per shuffle partition; more would not distribute a key any further.
_SALTS_PER_PARTITION = 32
# Spark estimates a source without statistics at about 2^63 bytes.
_IMPLAUSIBLE_ROWS = 1e15


class _Sample(NamedTuple):
    rows: pd.DataFrame
    fraction: float
    rows_per_task: int


class SkewProfile(NamedTuple):
    """A table's row count and a predicate that matches rows with a hot key."""

    row_count: int
    is_crowded: Column


def profile_skew(df: DataFrame, key: Sequence[str], part: str) -> SkewProfile:
    """Count rows and find keys that overload any one ``part``. If there are too many to list, treat all keys as hot."""
    key_hash = xxhash64(*key)
    group_counts = df.groupBy(key_hash.alias("key_hash"), part).count()
    hot_key = when(col("count") > _rows_per_task(df), col("key_hash"))
    counts_by_key = dict(
        group_counts.groupBy(hot_key).sum("count").take(_MAX_LISTED_KEYS + 1)
    )
    if len(counts_by_key) > _MAX_LISTED_KEYS:
        return SkewProfile(df.count(), lit(True))
    return SkewProfile(
        sum(counts_by_key.values()), key_hash.isin(counts_by_key.keys() - {None})
    )


def input_split_salt() -> Column:
    """Return a salt that distinguishes duplicate rows by input split and is stable across task retries."""
    return spark_partition_id().cast("long")


def find_range_boundaries(
    df: DataFrame, group: Sequence[str], sort_cols: Sequence[str]
) -> list[tuple[int, ...]]:
    """Return ascending boundaries on the integer ``sort_cols`` that split each skewed ``group`` into task-sized ranges."""
    sample = _sample_rows(df, xxhash64(*group).alias("group"), *sort_cols)
    if sample is None:
        return []
    per_task = max(
        round(sample.rows_per_task * sample.fraction),
        min(_MIN_SAMPLE_HITS, sample.rows_per_task),
    )
    skewed_rows = sample.rows[
        sample.rows.groupby("group")["group"].transform("size") > per_task
    ]
    sorted_rows = skewed_rows[list(sort_cols)].sort_values(list(sort_cols))
    return [
        tuple(boundary)
        for boundary in sorted_rows[per_task // 2 :: per_task]
        .drop_duplicates()
        .to_numpy()
        .tolist()
    ]


def range_index(
    boundaries: Sequence[tuple[int, ...]], sort_cols: Sequence[str]
) -> Column:
    """Count the ascending ``boundaries`` at or before a row's sort key, using binary search."""
    boundary_array = nested_literal(list(boundaries), "array<array<long>>")
    sort_key = array(*sort_cols)
    strides = nested_literal(
        [1 << bit for bit in reversed(range(len(boundaries).bit_length()))],
        "array<int>",
    )
    return aggregate(
        strides,
        lit(0),
        lambda acc, stride: when(
            get(boundary_array, acc + stride - 1) <= sort_key, acc + stride
        ).otherwise(acc),
    )


class SaltPlan:
    """A plan for salting the hot keys of a multi-way inner join. Join the :meth:`salted` sides on :attr:`key`.

    ``side_counts`` are aggregates over ``df`` that count each side's rows per key. Each side of a hot key is split
    into shards. Every combination of shards maps to one salt, which produces about one task's worth of rows.
    """

    def __init__(
        self, df: DataFrame, key: Sequence[str], side_counts: Sequence[Column]
    ):
        self._key_hash = xxhash64(*key)
        self._n_sides = len(side_counts)
        key_counts = df.groupBy(self._key_hash.alias("key_hash")).agg(
            array(*side_counts).cast("array<double>").alias("n")
        )
        self._hot = _compute_hot_key_splits(key_counts, len(side_counts))
        hot_keys = self._hot.take(_MAX_BROADCAST_KEYS + 1)
        if 0 < len(hot_keys) <= _MAX_BROADCAST_KEYS:
            self._hot = broadcast(
                create_local_dataframe(
                    df.sparkSession,
                    hot_keys,
                    "key_hash bigint, key_shares array<bigint>",
                )
            )
        self.key = [*key, "key_salt"] if hot_keys else list(key)

    def salted(self, df: DataFrame, side: int) -> DataFrame:
        """Salt the join input at index ``side``, replicating each row for every combination of the other sides' shards."""
        if "key_salt" not in self.key:
            return df
        shard_counts = [col("key_shares")[i] for i in range(self._n_sides)]
        stride = _product(shard_counts[:side])
        n_outer = _product(shard_counts[side + 1 :])
        hashable_cols = [
            named(name) for name, dtype in df.dtypes if "map<" not in dtype
        ]
        shard_index = pmod(
            F.hash(*hashable_cols) + input_split_salt(),
            greatest(shard_counts[side], lit(1)),
        )

        def encode_salt(replica: Column) -> Column:
            return (
                floor(replica / stride) * shard_counts[side] + col("key_salt")
            ) * stride + replica % stride

        salts = when(col("key_shares").isNull(), array(lit(0))).when(
            array_min("key_shares") > 0,
            transform(sequence(lit(0), stride * n_outer - 1), encode_salt),
        )
        joined_df = df.withColumn("key_hash", self._key_hash).join(
            self._hot, "key_hash", "left"
        )
        salted_df = joined_df.withColumn("key_salt", shard_index).withColumn(
            "key_salt", explode(salts)
        )
        return salted_df.drop("key_hash", "key_shares")


def join_many_to_one(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join to a table with one row per key, broadcasting it if small and salting hot keys otherwise.

    Spark's AQE skew join optimization is skipped when a later step reuses the join's partitioning.
    """
    if _is_small(lookup_df, _BROADCAST_TASKS):
        return df.join(broadcast(lookup_df), list(key), how)
    plan = SaltPlan(df, key, [count("*"), lit(1)])
    return (
        plan.salted(df, 0)
        .join(plan.salted(lookup_df, 1), plan.key, how)
        .drop("key_salt")
    )


def _compute_hot_key_splits(key_counts: DataFrame, n_sides: int) -> DataFrame:
    """Return keys whose join output exceeds the per-task limit, with each side's shard count (zero if empty)."""
    sorted_counts = [greatest(sort_array("n")[i], lit(1.0)) for i in range(n_sides)]
    join_size = _product(sorted_counts)
    rows_per_task = _rows_per_task(key_counts)
    max_salts = _SALTS_PER_PARTITION * int(
        key_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_salt = greatest(lit(rows_per_task), join_size / max_salts)
    # Leave the k smallest sides unsplit, and split the rest into equally sized shards.
    shard_sizes = (
        F.pow(rows_per_salt / _product(sorted_counts[:k]), 1 / (n_sides - k))
        for k in range(n_sides)
    )
    hot_keys = key_counts.where(join_size > rows_per_task).withColumn(
        "share_rows", greatest(*shard_sizes)
    )
    return hot_keys.select(
        "key_hash",
        transform("n", lambda n: ceil(n / col("share_rows"))).alias("key_shares"),
    )


def _product(factors: Sequence[Column]) -> Column:
    return reduce(operator.mul, factors, lit(1))


def _rows_per_task(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )


def _is_small(df: DataFrame, max_tasks: int) -> bool:
    return estimate_row_count(df) <= max_tasks * min(
        _rows_per_task(df), DEFAULT_ROWS_PER_TASK
    )


def _sample_rows(df: DataFrame, *columns: Column | str) -> _Sample | None:
    """Collect a bounded random sample, or return None if the input is too small to need splitting."""
    if _is_small(df, _UNSAMPLED_TASKS):
        return None
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_size = min(_SAMPLE_ROWS_PER_PARTITION * n_partitions, _MAX_SAMPLE_ROWS)
    estimated_rows = estimate_row_count(df)
    fraction = target_size / max(
        target_size,
        estimated_rows if estimated_rows < _IMPLAUSIBLE_ROWS else df.count(),
    )
    # Cap the sample size: duplicates compress so well that the row estimate can be far too low.
    sampled_df = (
        df.sample(fraction, seed=0)
        .select(*columns)
        .orderBy(rand(1))
        .limit(4 * target_size)
    )
    return _Sample(sampled_df.toArrow().to_pandas(), fraction, _rows_per_task(df))
