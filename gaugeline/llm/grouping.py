"""Skew-tolerant group aggregation and connected components."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    stack,
    when,
    xxhash64,
)

from gaugeline.llm.corpus import stage_table


def with_group_totals(
    df: DataFrame,
    key: str,
    salt_by: str,
    **aggs: tuple[Callable[..., Column], Column | str]
) -> DataFrame:
    """Add per-``key`` aggregates to every row, each given as ``F.sum``, ``F.min`` or ``F.max`` and its input column.

    Equivalent to a window over the key, but salted by the ``salt_by`` column to avoid skew: only a key's
    partial aggregates are sent to a single task.
    """
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("salt", pmod(xxhash64(salt_by), lit(n_salts)))
    partials = salted.groupBy(key, "salt").agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggs.items())
    )
    window = Window.partitionBy(key)
    totals = partials.withColumns(
        {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggs.items()}
    )
    return salted.join(totals, [key, "salt"]).drop("salt")


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest id in its connected component.

    Roots have no row of their own. Large-star and small-star steps alternate until only stars remain (Kiveris
    et al., "Connected Components in MapReduce and Beyond"), so a chain converges in O(log n) iterations.
    """
    endpoints = pairs.columns
    edges = pairs.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    while True:
        edges = stage_table(
            edges.filter(col("node") != col("root")).distinct(), "links"
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        stack(lit(2), "node", "root", "root", "node").alias("centre", "neighbour")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    stats = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(F.min("neighbour").alias("least"), count("*").alias("degree"))
    )
    return (
        stats.filter((col("least") < col("centre")) & (col("degree") > 1)).count() == 0
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest id among the node and its neighbours."""
    adjacency = with_group_totals(
        _symmetrize_edges(edges), "centre", "neighbour", least=(F.min, "neighbour")
    )
    larger_neighbours = adjacency.filter(col("neighbour") > col("centre"))
    return larger_neighbours.select(
        col("neighbour").alias("node"), least("centre", "least").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest id among them."""
    adjacency = with_group_totals(edges, "node", "root", least=(F.min, "root"))
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return adjacency.select(source_node.alias("node"), col("least").alias("root"))
