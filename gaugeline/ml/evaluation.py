"""Evaluate the state model with backtesting, cross-validation and permutation feature importance."""

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    lead,
    lit,
    map_from_arrays,
    pmod,
    struct,
    when,
    xxhash64,
)

from gaugeline.functions.clock import utc_month
from gaugeline.ml.fitting import SEED, fit_concurrently
from gaugeline.ml.state_model import (
    INPUT_COLUMNS,
    ForestSize,
    examples_from,
    build_random_forest,
    known_statuses,
    train,
)
from gaugeline.sources.tables import create_local_dataframe

_MATRIX_SCHEMA = "test_month string, found_status string, predicted_status string, found_count bigint, predicted_count bigint"


def accuracy(model: PipelineModel, inspections: DataFrame) -> float:
    """Return the fraction of inspections whose status is predicted correctly, or 0 for empty input."""
    return model.transform(inspections).agg(_accuracy()).first()[0] or 0.0


def build_crosstab(
    df: DataFrame,
    actual_col: str,
    predicted_col: str,
    statuses: Sequence[str],
    total_col: str,
) -> DataFrame:
    """Count the total rows and the predictions of each status per ``actual_col`` value, including zero counts."""
    counts = array(*(count_if(col(predicted_col) == status) for status in statuses))
    return (
        df.groupBy(actual_col)
        .agg(
            count("*").alias(total_col),
            map_from_arrays(lit(list(statuses)), counts).alias("counts"),
        )
        .select(
            actual_col,
            total_col,
            explode("counts").alias(predicted_col, "predicted_count"),
        )
        .select(actual_col, predicted_col, total_col, "predicted_count")
    )


def monthly_backtest(inspections: DataFrame) -> DataFrame:
    """Return a confusion matrix for each month after the first, using a model trained only on earlier months."""
    with_month = inspections.withColumn("month", utc_month("event_timestamp"))
    months = sorted(
        row.month for row in with_month.select("month").distinct().collect()
    )

    def evaluate_month(month: str) -> DataFrame:
        model = train(with_month.filter(col("month") < month))
        predictions = model.transform(with_month.filter(col("month") == month))
        counts = build_crosstab(
            predictions,
            "found_status",
            "predicted_status",
            known_statuses(model),
            "found_count",
        )
        return counts.select(lit(month).alias("test_month"), "*")

    matrices = fit_concurrently(inspections.sparkSession, evaluate_month, months[1:])
    return reduce(
        DataFrame.unionByName,
        matrices,
        create_local_dataframe(inspections.sparkSession, [], _MATRIX_SCHEMA),
    )


def cross_validate(
    inspections: DataFrame, sizes: Sequence[ForestSize], n_folds: int = 3
) -> tuple[ForestSize, DataFrame]:
    """Return the most accurate forest size (the smaller on a tie) and each size's accuracy over all folds."""
    fold_id = pmod(xxhash64("inspection_id", lit(SEED)), lit(n_folds))
    trials = [
        (size, fold) for size in sorted(sizes, reverse=True) for fold in range(n_folds)
    ]
    with examples_from(inspections) as (examples, _, n_examples):

        def count_correct(trial: tuple[ForestSize, int]) -> int:
            size, fold = trial
            model = build_random_forest(size).fit(examples.filter(fold_id != fold))
            return (
                model.transform(examples.filter(fold_id == fold))
                .filter("prediction = status_no")
                .count()
            )

        correct_counts = dict(
            zip(
                trials,
                fit_concurrently(inspections.sparkSession, count_correct, trials),
            )
        )
    scores = {
        size: sum(correct_counts[size, fold] for fold in range(n_folds)) / n_examples
        for size in sorted(sizes)
    }
    best_size = max(scores, key=scores.get)
    schema = "tree_count int, max_depth int, tested_count bigint, accuracy double, chosen boolean"
    report = [
        (*size, n_examples, score, size == best_size) for size, score in scores.items()
    ]
    return best_size, create_local_dataframe(inspections.sparkSession, report, schema)


def permutation_importance(
    model: PipelineModel, inspections: DataFrame, rows_per_group: int = 100_000
) -> DataFrame:
    """Measure the drop in accuracy when each feature in turn is permuted across the inspections.

    Rows are randomly assigned to groups and ordered, and each takes the feature value from the next row
    in its group, wrapping around at the end. This permutes all rows without a global sort.
    """
    n_groups = inspections.count() // rows_per_group + 1
    row_hash = xxhash64("inspection_id", lit(SEED))
    group_window = Window.partitionBy("group").orderBy("draw", "inspection_id")
    inputs = struct(*INPUT_COLUMNS)
    feature = col("feature")
    trials = (
        inspections.withColumns(
            {"draw": row_hash, "group": pmod(row_hash, lit(n_groups))}
        )
        .withColumn(
            "donor",
            coalesce(lead(inputs).over(group_window), first(inputs).over(group_window)),
        )
        .withColumn("feature", explode(lit(["", *INPUT_COLUMNS])))
        .withColumns(
            {
                name: when(feature == name, col(f"donor.{name}")).otherwise(col(name))
                for name in INPUT_COLUMNS
            }
        )
    )
    permuted_scores = map_from_arrays(
        lit(list(INPUT_COLUMNS)),
        array(*(_accuracy(feature == name) for name in INPUT_COLUMNS)),
    )
    return (
        model.transform(trials)
        .agg(
            count_if(feature == "").alias("tested_count"),
            _accuracy(feature == "").alias("base_accuracy"),
            permuted_scores.alias("shuffled"),
        )
        .select("*", explode("shuffled").alias("feature", "shuffled_accuracy"))
        .select("feature", "tested_count", "base_accuracy", "shuffled_accuracy")
        .withColumn("importance", col("base_accuracy") - col("shuffled_accuracy"))
    )


def _is_correct() -> Column:
    return col("predicted_status") == col("found_status")


def _accuracy(condition: Column | None = None) -> Column:
    correct = _is_correct().cast("double")
    return avg(correct if condition is None else when(condition, correct))
