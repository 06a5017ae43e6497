"""A random forest classifier, trained on inspections, that predicts equipment state from sensor values."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import (
    IndexToString,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, when

from gaugeline.functions.clock import is_before
from gaugeline.ml.fitting import SEED
from gaugeline.model import MAIN_TYPES
from gaugeline.operators.cycles import is_complete

INPUT_COLUMNS = ("equipment_type", *MAIN_TYPES)
MAX_STATUSES = 1000

# Machines of the same kind ("fan" in "fan-102") run at similar levels. Hashing the kind instead of indexing
# it keeps the model size independent of the number of machines and allows scoring unseen ones.
_MACHINE_KIND_SQL = """
    SELECT *, pmod(xxhash64(regexp_extract(lower(equipment_type), '[a-z]+', 0)), 61) AS machine_kind
    FROM __THIS__
"""

# Training scans the data once per tree level, so partition it across all cores within these bounds.
_MIN_EXAMPLES_PER_TASK = 10_000
_MAX_EXAMPLES_PER_TASK = 2_000_000


class ForestSize(NamedTuple):
    """Random forest hyperparameters, ordered by tree count and then by depth."""

    tree_count: int = 10
    max_depth: int = 8


class TrainingData(NamedTuple):
    """Training rows with ``inspection_id``, ``features`` and ``status_no`` (an index into ``statuses``)."""

    rows: DataFrame
    statuses: list[str]
    row_count: int


DEFAULT_SIZE = ForestSize()


def split_usable(inspections: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split inspections into usable rows (a status and four finite values) and unusable rows."""
    is_usable = col("found_status").isNotNull() & is_complete()
    return inspections.filter(is_usable), inspections.filter(
        ~is_usable.eqNullSafe(True)
    )


def split_by_time(inspections: DataFrame, cutoff: int) -> tuple[DataFrame, DataFrame]:
    """Split inspections into those before ``cutoff`` (epoch seconds) and the rest."""
    is_before_cutoff = is_before("event_timestamp", cutoff)
    return inspections.filter(is_before_cutoff), inspections.filter(~is_before_cutoff)


@contextmanager
def examples_from(usable: DataFrame) -> Iterator[TrainingData]:
    """Build training data from inspections and cache it for the duration of the ``with`` block.

    Random forest sampling depends on partitioning and row order. Repartitioning and sorting by id
    keeps training deterministic across file layouts and task retries.
    """
    status_counts = dict(usable.groupBy("found_status").count().take(MAX_STATUSES + 1))
    if not status_counts:
        raise ValueError("there is no usable inspection to learn from")
    if len(status_counts) > MAX_STATUSES:
        raise ValueError(
            f"the inspections have more than {MAX_STATUSES} different statuses"
        )
    statuses = sorted(status_counts)
    row_count = sum(status_counts.values())
    n_cores = usable.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        min(n_cores, row_count // _MIN_EXAMPLES_PER_TASK),
        math.ceil(row_count / _MAX_EXAMPLES_PER_TASK),
    )
    # handleInvalid="keep" adds an extra index, so the classifier has two classes even with only one status.
    indexer = StringIndexerModel.from_labels(
        statuses, "found_status", "status_no", handleInvalid="keep"
    )
    partitioned_df = usable.repartition(
        n_partitions, "inspection_id"
    ).sortWithinPartitions("inspection_id")
    train_df = (
        PipelineModel([indexer, *_build_feature_stages()])
        .transform(partitioned_df)
        .select("inspection_id", "features", "status_no")
    )
    try:
        yield TrainingData(train_df.persist(), statuses, row_count)
    finally:
        train_df.unpersist()


def build_random_forest(size: ForestSize) -> RandomForestClassifier:
    """Return an unfitted random forest classifier for :class:`TrainingData`."""
    return RandomForestClassifier(
        labelCol="status_no",
        numTrees=size.tree_count,
        maxDepth=size.max_depth,
        minInstancesPerNode=2,
        seed=SEED,
    )


def train(usable: DataFrame, size: ForestSize = DEFAULT_SIZE) -> PipelineModel:
    """Fit a pipeline that maps ``INPUT_COLUMNS`` to ``predicted_status`` and ``probability``."""
    with examples_from(usable) as training_data:
        label_decoder = IndexToString(
            inputCol="prediction",
            outputCol="predicted_status",
            labels=training_data.statuses,
        )
        return PipelineModel(
            [
                *_build_feature_stages(),
                build_random_forest(size).fit(training_data.rows),
                label_decoder,
            ]
        )


def known_statuses(model: PipelineModel) -> list[str]:
    """Return the statuses that the model was trained on."""
    return model.stages[-1].getLabels()


def score_cycles(model: PipelineModel, cycles: DataFrame) -> DataFrame:
    """Add ``predicted_state`` and its ``confidence``; both are null unless all four values are finite.

    Cycles are mapped to the inspection schema, so externally trained pipelines are also supported.
    """
    inspection_cols = {
        "equipment_type": col("label"),
        "event_timestamp": col("ts").try_cast("timestamp"),
    }
    return model.transform(cycles.withColumns(inspection_cols)).select(
        *cycles.columns,
        when(is_complete(), col("predicted_status")).alias("predicted_state"),
        when(is_complete(), array_max(vector_to_array(col("probability")))).alias(
            "confidence"
        ),
    )


def _build_feature_stages() -> list[Transformer]:
    return [
        SQLTransformer(statement=_MACHINE_KIND_SQL),
        VectorAssembler(
            inputCols=[*MAIN_TYPES, "machine_kind"],
            outputCol="features",
            handleInvalid="keep",
        ),
    ]
