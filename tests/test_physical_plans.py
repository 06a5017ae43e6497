"""Test the physical plan properties that queries need in order to scale."""

import re

import pytest

from gaugeline.operators.events import detect_events
from gaugeline.operators.means import compute_sliding_means
from gaugeline.operators.messages import decode_valid_records
from gaugeline.operators.statistics import compute_rollups
from gaugeline.plans import alarms, health, joins, means, topics
from gaugeline.sources.settings import EventSetting
from gaugeline.sources.tables import read_table
from tests.wire import REGISTRY

AGGREGATION = ("HashAggregate", "Exchange", "HashAggregate")


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_sliding_means_prune_columns_and_aggregate_before_explode(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        compute_sliding_means(read_table(spark, sample_dir, "sensor_readings"))
    )
    assert (
        "ReadSchema: struct<sensor_type:string,label:string,ts:bigint,val:double>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(label)]" in plan
    expensive_operators = [
        name
        for name in extract_operators(plan)
        if name.endswith(("Aggregate", "Exchange", "Generate"))
    ]
    assert expensive_operators == [*AGGREGATION, "Generate", *AGGREGATION]


def test_rollups_aggregate_first_and_do_not_shuffle_exploded_rows(
    spark, sample_dir, plan_of
):
    operators = extract_operators(
        plan_of(compute_rollups(read_table(spark, sample_dir, "sensor_readings")))
    )
    assert (
        operators.index("HashAggregate") < operators.index("Exchange")
        and "Exchange" not in operators[operators.index("Generate") :]
    )


def test_events_without_cooldown_need_no_shuffle_or_arrow_udf(
    spark, sample_dir, plan_of
):
    settings = [
        EventSetting("noise", 1, 2),
        EventSetting("torque", 1, 2, cooldown_ms=0),
    ]
    plan = plan_of(
        detect_events(read_table(spark, sample_dir, "sensor_readings"), settings)
    )
    assert not re.search("Arrow|Exchange", plan)


def test_enabled_sensor_type_filter_is_pushed_down(spark, sample_dir, plan_of):
    assert re.search(
        r"PushedFilters: .*In\(sensor_type",
        plan_of(alarms.level_counts(spark, sample_dir)),
    )


def test_lateness_per_type_and_per_series_share_one_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(health.lateness_sweep(spark, sample_dir))
    assert (
        len(re.findall(r"Exchange\nInput .*arrival#", plan)) == 1 and "Join" not in plan
    )


def test_records_are_decoded_once_and_not_shuffled(spark, sample_dir, plan_of):
    operators = extract_operators(
        plan_of(
            decode_valid_records(
                read_table(spark, sample_dir, "topic_records"), REGISTRY
            )
        )
    )
    assert operators.count("ArrowEvalPython") == 1 and "Exchange" not in operators


@pytest.mark.parametrize(
    "query",
    [
        alarms.threshold_events_with_defaults,
        alarms.alarm_episodes,
        alarms.concurrent_alarms,
        alarms.cooldown_sweep,
        alarms.threshold_sweep,
        alarms.top_alarming_labels,
        alarms.event_context_means,
        health.stuck_sensors,
        health.lateness_sweep,
        joins.asof_sensor_snapshot,
        joins.reaction_pairs,
        joins.reaction_unmatched_samples,
        joins.reaction_conditions_fit,
        means.time_weighted_mean,
        topics.lost_offset_ranges,
    ],
)
def test_plan_avoids_cross_joins_and_other_unscalable_operators(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|collect_list|BatchEvalPython", plan
    )
