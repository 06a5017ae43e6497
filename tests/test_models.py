"""Test model accuracy on holdout data and compare model reports with brute-force reference implementations."""

from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import lit

from gaugeline.functions.clock import date_to_epoch_seconds
from gaugeline.ml import state_model
from gaugeline.ml.shelf import ModelShelf
from gaugeline.ml.unsupervised import find_operating_modes, find_multivariate_anomalies
from gaugeline.model import MAIN_TYPES
from gaugeline.operators.cycles import join_cycles
from gaugeline.plans import jobs, jobs_sql, models
from gaugeline.plans.common_sql import DECODED, FLOAT_VALUES, cycles
from gaugeline.plans.rehearsal import INSPECTIONS_CUTOFF
from gaugeline.plans.saved_model import read_valid_inspections
from gaugeline.sources.replay import deliver
from gaugeline.sources.settings import read_event_settings
from gaugeline.sources.tables import (
    SCHEMAS,
    read_table,
    create_local_dataframe,
    stream_files,
)
from gaugeline.streaming.retraining_job import start_retraining_job, retraining_log
from gaugeline.streaming.runner import Run
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    to_tuples,
)

FIRST_OF_JULY = date_to_epoch_seconds(2025, 7, 1)
FEATURE_COLUMNS = list(MAIN_TYPES)
FINITE_FILTER = " AND ".join(f"isfinite({name})" for name in MAIN_TYPES)
VALID_RANGE_FILTER = " AND ".join(
    f"{name} > 0 AND {name} < 1000" for name in MAIN_TYPES
)
VALID_INSPECTIONS_SQL = (
    f"FROM inspections WHERE found_status IS NOT NULL AND {FINITE_FILTER}"
)
HOLDOUT_SQL = f"{VALID_INSPECTIONS_SQL} AND event_timestamp >= '2025-10-01'"
CYCLES_SQL = f"FROM (SELECT record_key, label, ts, {FLOAT_VALUES} FROM {cycles('sensor_readings')})"


def load_feature_matrix(data_dir, from_clause):
    return np.array(
        connect_duckdb(data_dir)
        .sql(f"SELECT {', '.join(FEATURE_COLUMNS)} {from_clause}")
        .fetchall()
    )


def test_holdout_accuracy(spark, either_dir):
    scored = models.train_state_model(spark, either_dir).toArrow()
    assert_matches_sql(
        scored.select([0, 1]),
        f"SELECT inspection_id, found_status {HOLDOUT_SQL}",
        either_dir,
    )
    assert (
        np.mean([actual == predicted for _, actual, predicted in to_tuples(scored)])
        >= 0.88
    )


def test_predictions_are_unchanged_by_repartitioning_and_model_reload(
    spark, odd_dir, tmp_path
):
    valid_df = read_valid_inspections(spark, odd_dir)
    registry = ModelShelf(spark, str(tmp_path))
    registry.add(state_model.train(valid_df.repartition(5)))
    fresh_df, reloaded_df = (
        model.transform(valid_df)
        for model in (state_model.train(valid_df), registry.current().pipeline)
    )
    assert (
        fresh_df.select("probability").collect()
        == reloaded_df.select("probability").collect()
    )


def test_training_accepts_single_class_and_rejects_empty_input(spark, odd_dir):
    valid_df = read_valid_inspections(spark, odd_dir)
    model = state_model.train(valid_df.where("found_status = 'normal'").limit(1))
    assert set(to_tuples(model.transform(valid_df).select("predicted_status"))) == {
        ("normal",)
    }
    with pytest.raises(ValueError, match="no usable inspection"):
        state_model.train(valid_df.where("false"))


def test_cycle_predictions_agree_with_knn_baseline(spark, sample_dir, model_path):
    scored = models.score_archive(spark, sample_dir, model_path).toArrow()
    assert_matches_sql(
        scored.drop_columns(["predicted_state", "confidence"]),
        f"{CYCLES_SQL} WHERE {FINITE_FILTER}",
        sample_dir,
    )
    predictions = scored.to_pandas().drop_duplicates(FEATURE_COLUMNS)
    inspections = connect_duckdb(sample_dir).sql(VALID_INSPECTIONS_SQL).df()
    assert predictions.confidence.between(0, 1, inclusive="right").all()
    iqr = inspections[FEATURE_COLUMNS].quantile(0.75) - inspections[
        FEATURE_COLUMNS
    ].quantile(0.25)
    scaled_features = (inspections[FEATURE_COLUMNS] / iqr).to_numpy()
    statuses = inspections.found_status.to_numpy()
    knn_predictions = [
        Counter(
            statuses[
                np.argpartition(np.square(scaled_features - point).sum(axis=1), 15)[:15]
            ]
        ).most_common(1)[0][0]
        for point in (predictions[FEATURE_COLUMNS] / iqr).to_numpy()
    ]
    assert (predictions.predicted_state == knn_predictions).mean() >= 0.85


def test_streaming_predictions_match_batch(spark, either_dir, model_path):
    enriched = jobs.equipment_state_job(spark, either_dir, model_path).toArrow()
    assert_matches_sql(
        enriched.drop_columns("predicted_state"), jobs_sql.ENRICHED_READINGS, either_dir
    )
    joined = connect_duckdb(either_dir).sql(f"""
        WITH {DECODED} SELECT label AS equipment_type, ts, {FLOAT_VALUES}, {FINITE_FILTER} AS finite FROM {cycles("readable")}
    """)
    scored_df = (
        ModelShelf(spark, model_path)
        .current()
        .pipeline.transform(spark.createDataFrame(joined.to_arrow_table()))
    )
    states = to_tuples(
        scored_df.selectExpr(
            "equipment_type", "ts", "if(finite, predicted_status, NULL)"
        )
    )
    assert_same_rows(
        enriched.select(["label", "ts", "predicted_state"]), states * len(MAIN_TYPES)
    )


@pytest.mark.parametrize(
    ("plant", "first_until"),
    [("sample_dir", INSPECTIONS_CUTOFF), ("odd_dir", FIRST_OF_JULY)],
)
def test_model_swap_does_not_drop_or_duplicate_records(
    request, spark, plant, first_until
):
    data_dir = request.getfixturevalue(plant)
    enriched_df = jobs.retrain_and_swap_model(
        spark, data_dir, inspections_cutoff=first_until
    )
    versioned_df = enriched_df.selectExpr(
        "model_version AS run_no", "out_topic", "label", "ts", "val"
    )
    assert_matches_sql(versioned_df, jobs_sql.ENRICHED_ACROSS_RESTART, data_dir)


def test_equipment_job_waits_for_first_inspections(spark, odd_dir):
    enriched_df = jobs.retrain_and_swap_model(spark, odd_dir, inspections_cutoff=0)
    assert to_tuples(enriched_df.select("model_version").distinct()) == [(1,)]


def test_model_trained_on_mislabeled_inspections_is_not_registered(
    spark, odd_dir, tmp_path
):
    inspections = read_table(spark, odd_dir, "inspections")
    input_dir = str(tmp_path / "inbox")
    mislabeled_df = state_model.split_by_time(
        inspections, date_to_epoch_seconds(2025, 9, 15)
    )[0].withColumn("found_status", lit("leak"))
    registry = ModelShelf(spark, str(tmp_path / "models"))
    log_table = retraining_log(spark, str(tmp_path / "trials"))
    stream = stream_files(spark, input_dir, SCHEMAS["inspections"])
    run = Run(str(tmp_path / "checkpoint"))
    for batch_df in (
        inspections.where("found_status IS NULL"),
        inspections,
        mislabeled_df,
    ):
        deliver(batch_df, input_dir)
        start_retraining_job(stream, run, registry, log_table).awaitTermination()
    outcomes = log_table.read().selectExpr("new_accuracy < old_accuracy", "version")
    assert_same_rows(outcomes, [(None, 1), (True, 1)])


def test_monthly_backtest(spark, either_dir):
    confusion = models.evaluate_state_model(spark, either_dir).toPandas()
    status_counts_sql = f"SELECT strftime(event_timestamp, '%Y-%m') AS month, found_status, count(*) AS n {VALID_INSPECTIONS_SQL} GROUP BY ALL"
    expected_cells = connect_duckdb(either_dir).sql(f"""
        SELECT DISTINCT tested.month, tested.found_status, learnt.found_status, tested.n
        FROM ({status_counts_sql}) tested JOIN ({status_counts_sql}) learnt ON learnt.month < tested.month
    """)
    assert_same_rows(
        [row[:4] for row in confusion.itertuples(index=False)],
        expected_cells.fetchall(),
    )
    totals = confusion.groupby(
        ["test_month", "found_status"]
    ).predicted_count.transform("sum")
    assert (totals == confusion.found_count).all()
    months_with_history = confusion[confusion.test_month >= "2025-08"]
    for _, month in months_with_history.groupby("test_month"):
        correct = month[month.found_status == month.predicted_status]
        assert correct.predicted_count.sum() >= 0.88 * month.predicted_count.sum()


def test_tuning_selects_most_accurate_forest(spark, either_dir):
    candidates = models.tune_state_model(spark, either_dir).collect()
    assert [row[:2] for row in candidates] == list(models.CANDIDATE_SIZES)
    assert {row.tested_count for row in candidates} == {
        len(load_feature_matrix(either_dir, VALID_INSPECTIONS_SQL))
    }
    best = min(
        candidates, key=lambda row: (-row.accuracy, row.tree_count, row.max_depth)
    )
    assert [row for row in candidates if row.chosen] == [
        best
    ] and 0.88 <= best.accuracy <= 0.99


def test_equipment_job_runs_with_tuned_model(spark, odd_dir, tmp_path):
    models.tune_state_model(
        spark, odd_dir, [state_model.ForestSize(3, 2)], model_path=str(tmp_path)
    )
    assert ModelShelf(spark, str(tmp_path)).version() == 1
    enriched_df = jobs.equipment_state_job(spark, odd_dir, str(tmp_path))
    assert_matches_sql(
        enriched_df.drop("predicted_state"), jobs_sql.ENRICHED_READINGS, odd_dir
    )


def test_sensor_features_are_more_important_than_equipment_type(
    spark, sample_dir, model_path
):
    report = (
        models.state_feature_importance(spark, sample_dir, model_path)
        .toPandas()
        .set_index("feature")
    )
    assert (
        report.tested_count == len(load_feature_matrix(sample_dir, HOLDOUT_SQL))
    ).all() and (report.base_accuracy >= 0.88).all()
    assert (
        report.importance[FEATURE_COLUMNS]
        > max(0.03, report.importance["equipment_type"])
    ).all()


def test_only_predictive_features_have_high_importance(spark, odd_dir):
    report = models.state_feature_importance(spark, odd_dir).collect()
    assert [row.feature for row in report if row.importance > 0.05] == [
        "pressure",
        "temperature",
    ]


def test_state_spans(splitting_spark, odd_dir, model_path):
    votes = defaultdict(Counter)
    for row in (
        models.score_archive(splitting_spark, odd_dir, model_path)
        .where("label IS NOT NULL")
        .collect()
    ):
        votes[row.label, row.ts][row.predicted_state] += 1
    majority_states = [
        (label, max(sorted(counts), key=counts.get), ts)
        for (label, ts), counts in sorted(votes.items())
    ]
    spans, previous_states = [], {}
    for (label, state), span in groupby(majority_states, key=lambda record: record[:2]):
        timestamps = [ts for _, _, ts in span]
        spans.append(
            (
                label,
                timestamps[0],
                timestamps[-1],
                state,
                len(timestamps),
                previous_states.get(label),
            )
        )
        previous_states[label] = state
    assert len(spans) > len(previous_states)
    assert_same_rows(
        models.predicted_state_spans(splitting_spark, odd_dir, model_path), spans
    )


def test_states_by_alarm_level(spark, either_dir, model_path):
    settings = {
        setting.sensor_type: setting
        for setting in read_event_settings(spark, either_dir)
    }
    values = load_feature_matrix(
        either_dir, f"FROM {cycles('sensor_readings')} WHERE {FINITE_FILTER}"
    )
    above_threshold = {
        level: (
            values
            > [
                settings[name].levels.get(f"{level}_threshold", np.inf)
                for name in FEATURE_COLUMNS
            ]
        ).any(axis=1)
        for level in ("critical", "warning")
    }
    expected = Counter(
        np.select(
            list(above_threshold.values()), list(above_threshold), "normal"
        ).tolist()
    )
    report = models.state_versus_alarm_level(spark, either_dir, model_path).toPandas()
    assert report.groupby("severity").predicted_count.sum().to_dict() == expected
    assert (report.severity.map(expected) == report.severity_count).all()
    state_counts = Counter(
        row.predicted_state
        for row in models.score_archive(spark, either_dir, model_path).collect()
    )
    assert (
        Counter(report.groupby("predicted_state").predicted_count.sum().to_dict())
        == state_counts
    )


def test_predictions_mostly_agree_with_alarm_thresholds(spark, sample_dir, model_path):
    report = models.state_versus_alarm_level(spark, sample_dir, model_path).where(
        "predicted_state = 'normal'"
    )
    predicted_normal_rates = dict(
        to_tuples(report.selectExpr("severity", "predicted_count / severity_count"))
    )
    assert (
        predicted_normal_rates["normal"] >= 0.8
        and predicted_normal_rates["critical"] <= 0.3
    )


def test_operating_modes(spark, either_dir):
    modes = models.operating_modes(spark, either_dir).toPandas().sort_values("mode_no")
    points = load_feature_matrix(either_dir, f"{CYCLES_SQL} WHERE {VALID_RANGE_FILTER}")
    distances = np.square(
        (points[:, None] - modes[FEATURE_COLUMNS].to_numpy()) / points.std(axis=0)
    ).sum(axis=2)
    cluster_ids = distances.argmin(axis=1)
    assert (
        modes.mode_no.tolist() == [1, 2, 3, 4, 5]
        and modes.pressure.is_monotonic_increasing
    )
    assert (
        modes.row_count.tolist() == np.bincount(cluster_ids).tolist()
        and modes.row_count.min() > 0
    )
    assert modes.cost.to_numpy() == pytest.approx(
        np.bincount(cluster_ids, distances.min(axis=1))
    )
    assert modes.cost.sum() <= 0.55 * points.size


@pytest.mark.parametrize(
    ("pressures", "row_counts"),
    [([], []), ([5.0, 5.0], [2]), ([5.0, 6.0, 6.0, -999.0], [1, 2])],
)
def test_fewer_distinct_cycles_than_modes(spark, pressures, row_counts):
    schema = ", ".join(f"{name} double" for name in MAIN_TYPES)
    modes = find_operating_modes(
        create_local_dataframe(
            spark, [(pressure, 1.0, 1.0, 1.0) for pressure in pressures], schema
        )
    )
    assert [
        row.row_count for row in sorted(modes.collect()) if row.row_count
    ] == row_counts


def test_multivariate_anomaly_scores(spark, either_dir):
    normal_features = load_feature_matrix(
        either_dir,
        f"FROM inspections WHERE found_status = 'normal' AND {VALID_RANGE_FILTER}",
    )
    complete_cycles = (
        connect_duckdb(either_dir).sql(f"{CYCLES_SQL} WHERE {FINITE_FILTER}").fetchall()
    )
    centered = np.array([row[3:] for row in complete_cycles]) - normal_features.mean(
        axis=0
    )
    scores = (centered * np.linalg.solve(np.cov(normal_features.T), centered.T).T).sum(
        axis=1
    )
    expected = [
        (*row, score)
        for row, score in zip(complete_cycles, scores.tolist())
        if score > 25
    ]
    assert_same_rows(
        models.joint_anomaly_scores(spark, either_dir), expected, tolerance=1e-7
    )


def test_singular_covariance_yields_no_anomalies(spark, odd_dir):
    joined_df = join_cycles(read_table(spark, odd_dir, "sensor_readings"))
    inspections = read_table(spark, odd_dir, "inspections")
    for degenerate_df in (
        inspections.limit(1),
        inspections.withColumn("humidity", inspections.pressure * 2),
    ):
        assert find_multivariate_anomalies(joined_df, degenerate_df).isEmpty()
