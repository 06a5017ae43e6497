"""Tests that jobs publishing to topics do not lose or duplicate records after a crash or restart."""

from collections import Counter
from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import count, expr

from gaugeline.ml.shelf import ModelShelf
from gaugeline.model import MAIN_TYPES
from gaugeline.operators.messages import (
    ENRICHED_FORMAT,
    EVENT_FORMAT,
    MEAN_FORMAT,
    PERFORMANCE_FORMAT,
)
from gaugeline.plans import jobs_sql, joins_sql, topics_sql
from gaugeline.plans.common_sql import DECODED
from gaugeline.plans.rehearsal import (
    READINGS_CUTOFF,
    RECORDS_CUTOFF,
    StreamingJobHarness,
)
from gaugeline.sources.replay import deliveries
from gaugeline.sources.settings import (
    EventSetting,
    MeanSetting,
    read_event_settings,
    read_mean_settings,
)
from gaugeline.sources.tables import SCHEMAS, read_table, stream_files
from gaugeline.sources.topics import RECORD_SCHEMA, FolderTopics
from gaugeline.streaming.accounting import late_rows_table, record_counts_table
from gaugeline.streaming.archive import (
    archive_table,
    ledger_table,
    start_archiver,
    start_ledger,
)
from gaugeline.streaming.equipment_job import start_equipment_job
from gaugeline.streaming.event_job import start_event_job
from gaugeline.streaming.mean_job import start_mean_job
from gaugeline.streaming.reaction_job import start_reaction_job
from gaugeline.streaming.runner import Run
from gaugeline.streaming.wiring import JobIO
from tests.odd_plant import write_rows
from tests.support import assert_matches_sql, to_tuples
from tests.wire import REGISTRY, write_frame


class CrashingSink:
    """Sink wrapper that fails each batch's first attempt after publishing but before the batch is committed."""

    def __init__(self, sink):
        self.sink, self.attempts = sink, Counter()

    def publish(self, records_df, producer, batch_no):
        self.sink.publish(records_df, producer, batch_no)
        self.attempts[batch_no] += 1
        if self.attempts[batch_no] == 1:
            raise ConnectionError("crash made up for the test")


def run_with_crash_recovery(start_query, input_batches, spark, output_path):
    """Crash and restart once per input batch, then assert that a restart with no new input writes nothing."""
    for _ in input_batches:
        with pytest.raises(StreamingQueryException, match="made up for the test"):
            start_query().awaitTermination()
        start_query().awaitTermination()
    published_files = sorted(FolderTopics(output_path).read(spark).inputFiles())
    start_query().awaitTermination()
    assert sorted(FolderTopics(output_path).read(spark).inputFiles()) == published_files


@pytest.fixture
def crashing(spark, odd_dir):
    def run_job(name, start_job, *args):
        job = StreamingJobHarness(spark, odd_dir, name, "topic_records", RECORDS_CUTOFF)
        job_io = replace(job.wiring(), sink=CrashingSink(FolderTopics(job.output)))
        run_with_crash_recovery(
            lambda: start_job(spark, job_io, job.run, *args),
            job.deliveries(),
            spark,
            job.output,
        )
        expected_sql = f"SELECT * EXCLUDE (job_name) FROM ({jobs_sql.RECORD_OUTCOMES}) WHERE job_name = '{name}'"
        key_cols = expr("int(batch_no + 1) AS run_no"), "topic", "outcome"
        assert_matches_sql(
            record_counts_table(spark, job.run)
            .read()
            .select(*key_cols, "record_count"),
            expected_sql,
            odd_dir,
        )
        late_counts_df = (
            late_rows_table(spark, job.run)
            .read()
            .distinct()
            .groupBy(*key_cols)
            .agg(count("*").alias("record_count"))
        )
        assert_matches_sql(
            late_counts_df, f"{expected_sql} AND outcome LIKE '%late'", odd_dir
        )
        return job

    return run_job


def test_mean_job(spark, odd_dir, crashing, capsys):
    job = crashing("mean", start_mean_job, read_mean_settings(spark, odd_dir))
    means_df = job.published(MEAN_FORMAT).select(
        "out_topic", "label", "window_end", "run_no", "mean", "reading_count"
    )
    assert_matches_sql(means_df, jobs_sql.MEANS_ACROSS_RESTART, odd_dir)
    stdout = capsys.readouterr().out
    assert "|pressure" in stdout and "|temperature" not in stdout


def test_event_job(spark, odd_dir, crashing):
    job = crashing("event", start_event_job, read_event_settings(spark, odd_dir))
    events_df = job.published(EVENT_FORMAT)
    assert_matches_sql(
        events_df["run_no", "title", "epoch_day", "is_alert"],
        jobs_sql.EVENTS_ACROSS_RESTART,
        odd_dir,
    )
    assert events_df.filter("record_key IS DISTINCT FROM title").isEmpty()
    invalid_records_sql = f"""
        WITH {DECODED} SELECT topic, offset_no, record_key, record_value, coalesce(reason, 'no_measurement') AS reason
        FROM decoded JOIN event_settings ON topic = sensor_type WHERE enabled AND val IS NULL
    """
    quarantined_df = job.wiring().quarantine(spark).read()
    assert_matches_sql(
        quarantined_df["topic", "offset_no", "record_key", "record_value", "reason"],
        invalid_records_sql,
        odd_dir,
    )


def test_equipment_job(spark, odd_dir, crashing, model_path):
    enriched_df = crashing(
        "equipment", start_equipment_job, ModelShelf(spark, model_path)
    ).published(ENRICHED_FORMAT)
    assert_matches_sql(
        enriched_df["run_no", "out_topic", "label", "ts", "val"],
        jobs_sql.ENRICHED_ACROSS_RESTART,
        odd_dir,
    )
    assert enriched_df.filter("record_key IS DISTINCT FROM label").isEmpty()


@pytest.mark.parametrize("session", ["spark", "splitting_spark"])
def test_reaction_job_joins_samples_across_runs(request, session, odd_dir):
    spark = request.getfixturevalue(session)
    job = StreamingJobHarness(spark, odd_dir, "reaction", "reactor_inlet")
    streams = []
    input_batches = []
    for table, cutoff in (
        ("reactor_inlet", READINGS_CUTOFF - 600),
        ("reactor_outlet", READINGS_CUTOFF + 600),
    ):
        streams.append(stream_files(spark, f"{job.folder}/{table}", SCHEMAS[table]))
        input_batches.append(
            deliveries(
                read_table(spark, odd_dir, table),
                "received_at",
                [cutoff],
                f"{job.folder}/{table}",
            )
        )
    job_io = replace(job.wiring(), sink=CrashingSink(FolderTopics(job.output)))
    start_query = partial(
        start_reaction_job, spark, job_io, job.run, feeds=tuple(streams)
    )
    run_with_crash_recovery(start_query, zip(*input_batches), spark, job.output)
    pairs_df = job.published(
        PERFORMANCE_FORMAT, f"{RECORD_SCHEMA}, inlet_id bigint, outlet_id bigint"
    )
    assert_matches_sql(
        pairs_df["label", "inlet_id", "outlet_id", "ts", "efficiency"],
        joins_sql.SAMPLE_PAIRS,
        odd_dir,
    )


class RecordingSource(FolderTopics):
    """Records whether each subscription tolerates lost offsets."""

    allows_loss = []

    def subscribe(self, spark, topics, checkpoint, allow_loss=False):
        self.allows_loss.append(allow_loss)
        return super().subscribe(spark, topics, checkpoint, allow_loss)


@pytest.mark.parametrize(
    ("name", "n_results"),
    [("mean", 2), ("events", 2), ("equipment", 8), ("archive", 8)],
)
def test_jobs_quarantine_min_and_max_long_timestamps_without_failing(
    spark, tmp_path, model_path, name, n_results
):
    cycles = [(0, "pump"), (-(2**63), "fan"), (2**63 - 1, "fan"), (600, "pump")]
    records = [
        (topic, 0, offset, 0, b"%d" % offset, write_frame(1, ts, label, 40.0))
        for topic in MAIN_TYPES
        for offset, (ts, label) in enumerate(cycles)
    ]
    write_rows(tmp_path / "in" / "0.parquet", "topic_records", records)
    source = RecordingSource(str(tmp_path / "in"))
    sink = FolderTopics(str(tmp_path / "out"))
    job_io = JobIO(source, sink, REGISTRY, str(tmp_path / "bad"))
    archive = archive_table(spark, str(tmp_path / "a"))
    start_job, job_arg = {
        "mean": (start_mean_job, [MeanSetting("pressure", ["pump", "fan"])]),
        "events": (start_event_job, [EventSetting("pressure", 1, 2, cooldown_ms=1000)]),
        "equipment": (start_equipment_job, ModelShelf(spark, model_path)),
        "archive": (start_archiver, archive),
    }[name]
    start_job(spark, job_io, Run(str(tmp_path / name)), job_arg).awaitTermination()
    assert (
        archive.read() if name == "archive" else sink.read(spark)
    ).count() == n_results
    assert set(to_tuples(job_io.quarantine(spark).read()["offset_no", "reason"])) == {
        (1, "bad_time"),
        (2, "bad_time"),
    }
    assert source.allows_loss.pop() == (name == "events")


def test_archive_is_independent_of_batching(spark, odd_dir, tmp_path):
    source = FolderTopics(f"{odd_dir}/topic_records.parquet", max_files_per_batch=1)
    job_io = JobIO(source, source, REGISTRY, str(tmp_path / "quarantine"))
    archive = archive_table(spark, str(tmp_path / "archive"))
    start_archiver(
        spark, job_io, Run(str(tmp_path / "checkpoint")), archive
    ).awaitTermination()
    assert archive.batches() == [0, 1, 2]
    assert_matches_sql(archive.read(), topics_sql.ARCHIVED_READINGS, odd_dir)


def test_subscription_starts_at_latest_offsets_then_resumes_from_checkpoint(
    spark, tmp_path
):
    source = FolderTopics(str(tmp_path / "topics"), start_at_latest=True)
    job_io = JobIO(source, source, REGISTRY, str(tmp_path / "quarantine"))
    ledger = ledger_table(spark, str(tmp_path / "ledger"))
    for run_index, positions in enumerate(
        [[(0, 10)], [(0, 9), (0, 15), (1, 3)], [(0, 11)]]
    ):
        records = [
            ("pressure", *position, 0, None, write_frame(1, run_index, "pump", 1.0))
            for position in positions
        ]
        write_rows(
            tmp_path / "topics" / f"{run_index}.parquet", "topic_records", records
        )
        query = start_ledger(spark, job_io, Run(str(tmp_path / "checkpoint")), ledger)
        query.awaitTermination()
        assert query.lastProgress.numInputRows == (len(records) if run_index else 0)
    assert sorted(to_tuples(ledger.read().drop("topic"))) == [
        (0, 11, 15, 2, 2, 2),
        (1, 3, 3, 1, 1, 1),
    ]
