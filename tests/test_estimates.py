"""Tests that sketch estimates are within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

from gaugeline.operators.statistics import THRESHOLD_QUANTILES
from gaugeline.plans.alarms import suggest_thresholds
from gaugeline.plans.common_sql import FINITE_READINGS, floor_to
from gaugeline.plans.means import distinct_count_rollup, stream_hourly_quantiles
from gaugeline.streaming.windows import HOURLY_QUANTILES
from tests.support import connect_duckdb, to_tuples


def assert_quantiles(result, groups, fractions, rank_error):
    """Check each key's count and three quantiles in ``result`` against its full list of values in ``groups``."""
    values_by_key = {tuple(key): sorted(values) for *key, values in groups.fetchall()}
    rows = to_tuples(result)
    assert len(rows) == len(values_by_key) > 0
    for *key, count, low, middle, high in rows:
        values = values_by_key.pop(tuple(key))
        assert count == len(values) and low <= middle <= high
        for fraction, quantile in zip(fractions.values(), (low, middle, high)):
            assert quantile in values
            assert bisect_right(values, quantile) >= (fraction - rank_error) * count
            assert bisect_left(values, quantile) <= (fraction + rank_error) * count


def test_suggested_thresholds_are_within_rank_error(spark, either_dir):
    groups_sql = f"SELECT sensor_type, label, list(val) FROM {FINITE_READINGS} GROUP BY ALL HAVING count(*) >= 30"
    assert_quantiles(
        suggest_thresholds(spark, either_dir),
        connect_duckdb(either_dir).sql(groups_sql),
        THRESHOLD_QUANTILES,
        0.002,
    )


def test_hourly_quantiles_are_within_rank_error(spark, either_dir):
    groups_sql = f"""
        SELECT sensor_type, label, {floor_to("ts", 3600)} + 3600 AS window_end, list(val) FROM {FINITE_READINGS}
        WHERE window_end <= (SELECT max(ts) - 60 FROM {FINITE_READINGS}) GROUP BY ALL
    """
    assert_quantiles(
        stream_hourly_quantiles(spark, either_dir),
        connect_duckdb(either_dir).sql(groups_sql),
        HOURLY_QUANTILES,
        0.01,
    )


def test_distinct_counts_are_within_tolerance(spark, either_dir):
    exact = connect_duckdb(either_dir).sql(f"""
        SELECT grain, sensor_type, {floor_to("ts", "grain")}, count(*), count(DISTINCT label),
               count(DISTINCT record_key)
        FROM (SELECT *, unnest([3600, 86400]) AS grain FROM sensor_readings) GROUP BY ALL
    """)
    estimates = to_tuples(distinct_count_rollup(spark, either_dir))
    for estimated_row, exact_row in zip(
        sorted(estimates), sorted(exact.fetchall()), strict=True
    ):
        assert estimated_row[:4] == exact_row[:4]
        for estimate, count in zip(estimated_row[4:], exact_row[4:]):
            assert abs(estimate - count) <= (max(2, 0.05 * count) if count else 0)
