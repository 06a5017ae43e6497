"""Measure data drift between live readings and the inspections used to train the state model."""

from collections import defaultdict
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    lit,
    log,
    log2,
    signum,
    when,
)

from gaugeline.functions.clock import epoch_day
from gaugeline.functions.lookup import lookup
from gaugeline.functions.values import is_finite, sum_of
from gaugeline.model import MAIN_TYPES
from gaugeline.operators.slices import running_frame, full_partition_frame

BINS = 10

# Values are ranked within logarithmic bands, this many per power of two. There are finitely many floats,
# so this bounds both the number of bands (about 140,000) and the distinct values per band (about 45,000).
_BANDS_PER_OCTAVE = 256


class Baseline(NamedTuple):
    """The exact decile edges and per-bin value counts for one sensor type."""

    edges: list[float]
    bin_counts: list[int]


def compute_baselines(inspections: DataFrame) -> dict[str, Baseline]:
    """Compute the baseline for each main sensor type that has at least one finite value."""
    val = col("val")
    count = col("count")
    total = col("total")
    band = when(val == 0, 0).otherwise(
        signum(val) * floor((log2(F.abs(val)) + 150) * _BANDS_PER_OCTAVE)
    )
    histogram = (
        inspections.unpivot([], list(MAIN_TYPES), "sensor_type", "val")
        .filter(is_finite(val))
        .groupBy("sensor_type", "val")
        .count()
        .withColumn("band", band)
    )
    type_window = Window.partitionBy("sensor_type").orderBy("band")
    band_offsets = (
        histogram.groupBy("sensor_type", "band")
        .agg(F.sum(count).alias("count"))
        .select(
            "sensor_type",
            "band",
            (F.sum(count).over(running_frame(type_window)) - count).alias("below"),
            F.sum(count).over(full_partition_frame(type_window)).alias("total"),
        )
    )
    band_window = running_frame(
        Window.partitionBy("sensor_type", "band").orderBy("val")
    )
    rank = col("rank")
    scaled_target_rank = col("edge_no") * total
    edges = (
        histogram.join(band_offsets, ["sensor_type", "band"])
        .withColumn("rank", col("below") + F.sum(count).over(band_window))
        .withColumn("edge_no", explode(lit(list(range(1, BINS)))))
        .filter(
            ((rank - count) * BINS < scaled_target_rank)
            & (scaled_target_rank <= rank * BINS)
        )
    )
    edges_by_type = defaultdict(list)
    for edge in sorted(edges.collect(), key=lambda edge: edge.edge_no):
        edges_by_type[edge.sensor_type].append(edge)
    return {
        name: Baseline(
            [edge.val for edge in type_edges],
            [
                high - low
                for low, high in pairwise(
                    [0, *(edge.rank for edge in type_edges), type_edges[0].total]
                )
            ],
        )
        for name, type_edges in edges_by_type.items()
    }


def daily_drift(readings: DataFrame, inspections: DataFrame) -> DataFrame:
    """Compute the daily population stability index (PSI) of each main sensor type against its baseline deciles."""
    baselines = compute_baselines(inspections)
    edges = lookup(
        "sensor_type",
        {name: baseline.edges for name, baseline in baselines.items()},
        "array<float>",
    )
    edges_below = (
        (col("edges")[edge_idx] < col("val").cast("float")).cast("int")
        for edge_idx in range(BINS - 1)
    )

    def psi_term(bin_idx: int) -> Column:
        proportions = {
            name: _smoothed_proportion(counts[bin_idx], sum(counts))
            for name, (_, counts) in baselines.items()
        }
        expected = lookup("sensor_type", proportions, "double")
        actual = _smoothed_proportion(count_if(col("bin") == bin_idx), F.count("*"))
        return (actual - expected) * log(actual / expected)

    return (
        readings.filter(col("sensor_type").isin(list(baselines)) & is_finite("val"))
        .withColumn("edges", edges)
        .withColumn("bin", sum_of(edges_below))
        .groupBy("sensor_type", epoch_day("ts").alias("epoch_day"))
        .agg(
            F.count("*").alias("reading_count"),
            sum_of(map(psi_term, range(BINS))).alias("drift"),
        )
    )


def _smoothed_proportion(count, total):
    """Return a bin's proportion with add-one (Laplace) smoothing, which avoids log(0) for empty bins."""
    return (count + 1) / (total + BINS)
