"""CLI tests for configuration, feature flags and failure handling."""

import math
import struct
from dataclasses import astuple
from pathlib import Path

import pytest

from gaugeline import cli
from gaugeline.config import AppConfig, load_config
from gaugeline.ml.shelf import ModelShelf
from gaugeline.model import GAS_COMPONENTS, ConfigError
from gaugeline.operators.messages import (
    EVENT_FORMAT,
    MEAN_FORMAT,
    PERFORMANCE_FORMAT,
    decode,
    with_fields,
)
from gaugeline.plans.jobs import run_enabled_jobs
from gaugeline.plans.joins_sql import JOINED_WITHIN_THREE_MINUTES
from gaugeline.plans.topics_sql import ARCHIVED_READINGS
from gaugeline.sources.topics import FolderTopics
from gaugeline.streaming.accounting import late_rows_table
from gaugeline.streaming.archive import archive_table
from gaugeline.streaming.runner import Run
from tests.odd_plant import write_rows
from tests.support import assert_matches_sql, to_tuples
from tests.wire import GAS_VERSIONS, REGISTRY, VERSIONS, write_frame

EQUIPMENT_DISABLED = "equipment.enabled = false"


@pytest.fixture
def command(spark, odd_dir, tmp_path):
    """Provide a function that runs a CLI command with the given config lines and returns its exit code."""

    def run(name, *lines, data_dir=odd_dir):
        config_path = tmp_path / "plant.toml"
        dir_settings = f"data_dir = '{data_dir}'", f"work_dir = '{tmp_path / 'work'}'"
        config_path.write_text(
            "\n".join([*dir_settings, "start_at_latest = false", *lines])
        )
        return cli.main([name, str(config_path)])

    return run


def test_example_config_is_valid():
    config = load_config(str(Path(__file__).parent.parent / "examples" / "plant.toml"))
    assert not list(config.problems())
    assert config.events.sensors[0].threshold == 30.0


@pytest.mark.parametrize(
    ("lines", "complaint"),
    [
        ([], "model_path is missing"),
        (["equipment.model_path = '/no/such/folder'"], "no saved model"),
        ([EQUIPMENT_DISABLED, "mean.windows = 3"], "no key windows"),
        ([EQUIPMENT_DISABLED, "mean.step_seconds = true"], "wrong type"),
        (
            [EQUIPMENT_DISABLED, "reaction = {enabled = true, inlet_topic = 'noise'}"],
            "both an inlet_topic and",
        ),
        (
            [
                EQUIPMENT_DISABLED,
                "reaction = {enabled = true, inlet_topic = 'a', outlet_topic = 'b'}",
            ],
            "no schema",
        ),
        ([EQUIPMENT_DISABLED, "events.result_topic = 'pressure'"], "pressure twice"),
        ([EQUIPMENT_DISABLED, "events.idle_seconds = -1"], "negative"),
        (
            [EQUIPMENT_DISABLED, "events.sensors = [{sensor_type = 'noise'}]"],
            "incomplete",
        ),
        (
            [
                EQUIPMENT_DISABLED,
                "events.sensors = [{sensor_type = 'noise', threshold = nan}]",
            ],
            "not a number",
        ),
        (
            [
                EQUIPMENT_DISABLED,
                "mean.sensors = [{sensor_type = 'noise'}, {sensor_type = 'noise'}]",
            ],
            "configured 2 times",
        ),
    ],
)
def test_invalid_config_starts_no_jobs(command, tmp_path, capsys, lines, complaint):
    assert command("run", *lines) == cli.INVALID_CONFIG
    assert complaint in capsys.readouterr().err
    assert not (tmp_path / "work").exists()


def test_enabled_flags_select_jobs(command, capsys):
    disabled_sensor = (
        "events.sensors = [{sensor_type = 'noise', threshold = 1, enabled = false}]"
    )
    assert (
        command("check", EQUIPMENT_DISABLED, disabled_sensor, "reaction.enabled = true")
        == 0
    )
    assert capsys.readouterr().out == "jobs: mean, reaction\n"


def test_per_sensor_windows_per_label_topics_defaults_and_legacy_units(
    spark, command, tmp_path
):
    mean_sensor = "{sensor_type = 'noise', label_list = ['fan'], window_seconds = 90, topic_postfix = '-hum'}"
    lines = [
        f"mean = {{own_windows = true, topic_per_label = true, sensors = [{mean_sensor}]}}",
        "events = {fill_defaults = true, legacy_units = true, sensors = [{sensor_type = 'noise', threshold = 41}]}",
    ]
    assert command("run", EQUIPMENT_DISABLED, *lines) == 0
    published = FolderTopics(str(tmp_path / "work" / "topics")).read(spark)
    assert set(to_tuples(published.select("topic"))) == {("fan-hum",), ("events",)}
    assert {
        int(key) % 60
        for (key,) in to_tuples(
            published.filter("topic = 'fan-hum'").select("record_key")
        )
    } == {30}
    events = decode(
        published.filter("topic = 'events'"), REGISTRY.newest(), EVENT_FORMAT
    )
    assert max(to_tuples(events.select("epoch_day"))) == (20,)


def test_optional_jobs_run_when_enabled(spark, command, odd_dir, tmp_path, capsys):
    lines = [f"{job}.enabled = false" for job in ("mean", "events", "equipment")]
    lines += [f"{job}.enabled = true" for job in ("reaction", "archive", "retraining")]
    lines += [
        f"equipment.model_path = '{tmp_path}/models'",
        "archive.topics = ['noise']",
        "archive.part_seconds = 900",
    ]
    assert command("run", *lines) == 0
    assert "|performance" in capsys.readouterr().out
    assert ModelShelf(spark, f"{tmp_path}/models").version() == 1
    archived = archive_table(spark, f"{tmp_path}/work/archive").read()
    assert_matches_sql(
        archived, f"FROM ({ARCHIVED_READINGS}) WHERE sensor_type = 'noise'", odd_dir
    )


def test_first_run_starts_at_latest_offset_by_default():
    assert AppConfig("data", "work").start_at_latest


def test_logs_enabled_sensor_type_without_schema(command, caplog):
    assert (
        command(
            "check",
            EQUIPMENT_DISABLED,
            "mean.sensors = [{sensor_type = 'smell', all_labels = true}]",
        )
        == 0
    )
    assert "mean job: smell is enabled but has no schema" in caplog.text


def test_invalid_settings_fail_before_model_training(spark, tmp_path):
    write_rows(tmp_path / "schema_versions.parquet", "schema_versions", [])
    write_rows(
        tmp_path / "event_settings.parquet",
        "event_settings",
        [("noise", True, math.nan, *[None] * 3, False)],
    )
    with pytest.raises(ConfigError, match="not a number"):
        run_enabled_jobs(spark, str(tmp_path))


def test_mean_and_reaction_jobs_consume_gas_topics_across_restarts(
    spark, command, tmp_path
):
    def make_record(topic, ts, *gas):
        encoded_values = b"".join(
            b"\x00" if value is None else b"\x02" + struct.pack("<d", value)
            for value in gas
        )
        return (
            topic,
            0,
            ts,
            0,
            None,
            write_frame(1, ts, "reactor", None)[:-1] + encoded_values,
        )

    data_dir = tmp_path / "plant"
    work_dir = tmp_path / "work"
    write_rows(
        data_dir / "schema_versions.parquet",
        "schema_versions",
        list(map(astuple, [*VERSIONS, *GAS_VERSIONS])),
    )
    lines = [
        "events.enabled = false",
        "mean.sensors = [{sensor_type = 'gas', input_topic = 'after', subject = 'plant.Gas', all_labels = true}]",
        "[reaction]",
        "enabled = true\nwindow_ms = 5500\nlateness_seconds = 100",
        "inlet_topic = 'before'\noutlet_topic = 'after'\nsubject = 'plant.Gas'\nresult_topic = 'yield'",
    ]
    batches = [
        [
            make_record("before", 10, 3, 1, 0, 0),
            make_record("after", 15, 1, 2, 1, None),
            make_record("after", 16, 3, None, 2, None),
        ],
        [
            make_record("before", 500, 1, 1, 0, 0),
            make_record("after", 490, 0, 0, 0, 0),
            make_record("after", 491, 0),
        ],
        [make_record("before", 14, 1, 1, 0, 0), make_record("after", 503, 0, 0, 1, 0)],
    ]
    for batch_id, records in enumerate(batches):
        write_rows(
            data_dir / "topic_records.parquet" / f"{batch_id}.parquet",
            "topic_records",
            records,
        )
        assert command("run", EQUIPMENT_DISABLED, *lines, data_dir=data_dir) == 0

    published = FolderTopics(str(work_dir / "topics")).read(spark)
    pairs = decode(
        published.filter("topic = 'yield'"),
        {"yield": REGISTRY.newest()["performance"]},
        PERFORMANCE_FORMAT,
    )
    assert sorted(to_tuples(pairs.select("ts", "efficiency"))) == [
        (15, 0.25),
        (503, 0.5),
    ]
    means = decode(
        published,
        {"gasMean": GAS_VERSIONS[1]},
        with_fields(MEAN_FORMAT, GAS_COMPONENTS),
    ).filter("reason IS NULL")
    columns = (
        "window_end",
        *(f"mean_{component}" for component in GAS_COMPONENTS),
        "reading_count",
    )
    assert sorted(to_tuples(means.select(*columns))) == [
        (end, 2, 2, 1.5, None, 2) for end in (60, 120)
    ]
    late_df = late_rows_table(
        spark, Run(str(work_dir / "checkpoints" / "reaction"))
    ).read()
    assert to_tuples(late_df) == [("reaction", 2, "before", 0, 14, "late")]
    assert to_tuples(
        spark.read.parquet(str(work_dir / "quarantine" / "reaction")).select(
            "offset_no"
        )
    ) == [(491,)]


def test_job_failure_stops_all_jobs(spark, command, tmp_path, capsys):
    conflicting_file = tmp_path / "work" / "quarantine" / "mean"
    conflicting_file.parent.mkdir(parents=True)
    conflicting_file.write_text("a file where the mean job needs a folder")
    assert (
        command("run", "interval_seconds = 0.5", EQUIPMENT_DISABLED) == cli.JOB_FAILED
    )
    assert "a job failed" in capsys.readouterr().err
    assert not spark.streams.active


def test_train_keeps_active_model_unless_outperformed(spark, odd_dir, tmp_path, capsys):
    for _ in range(2):
        assert (
            cli.main(["train", odd_dir, str(tmp_path), "--held-out-from", "2025-10-01"])
            == 0
        )
        assert "version 1 is in service" in capsys.readouterr().out


def test_list_and_query_commands(spark, odd_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "sensor_key_join" in capsys.readouterr().out
    output = str(tmp_path / "joined")
    assert (
        cli.main(
            [
                "query",
                "sensor_key_join",
                odd_dir,
                "--set",
                "within=180",
                "--output",
                output,
            ]
        )
        == 0
    )
    assert_matches_sql(spark.read.parquet(output), JOINED_WITHIN_THREE_MINUTES, odd_dir)
