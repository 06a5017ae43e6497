"""Test that the forecast and risk models outperform naive baselines without leaking future data."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from gaugeline.functions.clock import DAY
from gaugeline.ml.outlook import predict_critical_risk, forecast_means
from gaugeline.plans.models import (
    READINGS_HOLDOUT_START,
    early_warning_model,
    forecast_minute_mean,
)
from gaugeline.plans.models_sql import FORECAST_CASES, RISK_CASES
from gaugeline.sources.settings import read_event_settings
from gaugeline.sources.tables import read_table, table_path
from tests.support import assert_matches_sql, assert_same_rows, to_tuples


def test_forecast_outperforms_naive_baseline(spark, large_sample_dir):
    result = forecast_minute_mean(spark, large_sample_dir).toArrow()
    assert_matches_sql(
        result.drop_columns("forecast"), FORECAST_CASES, large_sample_dir
    )
    for _, predictions in result.to_pandas().groupby("sensor_type"):
        error, naive_error = (
            np.linalg.norm(predictions[name] - predictions.actual_mean)
            for name in ("forecast", "current_mean")
        )
        assert error <= 0.96 * naive_error


def test_risk_model_meets_minimum_roc_auc(spark, large_sample_dir):
    result = early_warning_model(spark, large_sample_dir).toArrow()
    assert_matches_sql(result.drop_columns("risk"), RISK_CASES, large_sample_dir)
    predictions = result.to_pandas()
    positive_ranks = predictions.risk.rank()[predictions.turned_critical]
    roc_auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(predictions) - len(positive_ranks)
    )
    assert predictions.risk.between(0, 1).all() and roc_auc >= 0.65


@pytest.mark.parametrize("days_later", [1, 2], ids=["little history", "almost none"])
def test_models_handle_edge_case_rows_with_limited_history(
    spark, odd_dir, tmp_path, days_later
):
    data_dir = str(tmp_path)
    readings = read_table(spark, odd_dir, "sensor_readings")
    readings.withColumn("ts", readings.ts + days_later * DAY).write.parquet(
        table_path(data_dir, "sensor_readings")
    )
    read_table(spark, odd_dir, "event_settings").write.parquet(
        table_path(data_dir, "event_settings")
    )
    forecasts = forecast_minute_mean(spark, data_dir).toArrow()
    risks = early_warning_model(spark, data_dir).toArrow()
    assert_matches_sql(forecasts.drop_columns("forecast"), FORECAST_CASES, data_dir)
    assert_matches_sql(risks.drop_columns("risk"), RISK_CASES, data_dir)
    assert (
        np.isfinite(forecasts["forecast"]).all()
        and risks.to_pandas().risk.between(0, 1).all()
    )


def test_future_readings_do_not_leak_into_predictions(spark, sample_dir):
    readings = read_table(spark, sample_dir, "sensor_readings")
    settings = read_event_settings(spark, sample_dir)
    cutoff_ts = READINGS_HOLDOUT_START + DAY // 2
    perturbed_df = readings.withColumn(
        "val", expr(f"if(ts >= {cutoff_ts} AND val BETWEEN 1 AND 400, 2 * val, val)")
    )
    for predict in (
        lambda df: forecast_means(df, READINGS_HOLDOUT_START).drop("actual_mean"),
        lambda df: predict_critical_risk(df, settings, READINGS_HOLDOUT_START).drop(
            "turned_critical"
        ),
    ):
        before, after = (
            to_tuples(predict(df).where(f"minute_start < {cutoff_ts}"))
            for df in (readings, perturbed_df)
        )
        assert before
        assert_same_rows(after, before, tolerance=1e-6)
