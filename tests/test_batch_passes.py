"""Tests for the number of passes topic jobs make over a micro-batch and their accounting of bad and late records."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from gaugeline.ml.shelf import ModelShelf
from gaugeline.model import MAIN_TYPES
from gaugeline.operators.means import window_sums_schema
from gaugeline.sources.settings import EventSetting, MeanSetting
from gaugeline.sources.topics import FolderTopics
from gaugeline.streaming.accounting import late_rows_table, record_counts_table
from gaugeline.streaming.equipment_job import start_equipment_job
from gaugeline.streaming.event_job import start_event_job
from gaugeline.streaming.joins import ANY_DISTANCE, CycleJoin
from gaugeline.streaming.mean_job import start_mean_job
from gaugeline.streaming.runner import Run
from gaugeline.streaming.wiring import JobIO
from tests.odd_plant import write_rows
from tests.support import to_tuples
from tests.wire import REGISTRY, write_frame


class TopicJobHarness:
    """Test harness that restarts a job for each batch of (topic, key, value) records."""

    def __init__(self, spark, base_dir, start, job_arg):
        self._spark = spark
        self._inbox = base_dir / "in"
        self._start = start
        self._argument = job_arg
        self.run = Run(str(base_dir / "job"))
        self.sink = FolderTopics(str(base_dir / "out"))
        self._delivered = 0
        self._wiring = JobIO(
            FolderTopics(str(self._inbox)), self.sink, REGISTRY, str(base_dir / "bad")
        )

    def deliver(self, records):
        rows = [
            (topic, self._delivered, offset, 0, key, value)
            for offset, (topic, key, value) in enumerate(records)
        ]
        write_rows(self._inbox / f"{self._delivered}.parquet", "topic_records", rows)
        self._delivered += 1
        self._start(
            self._spark, self._wiring, self.run, self._argument
        ).awaitTermination()

    def counts(self, batch_no):
        counts = record_counts_table(self._spark, self.run).read([batch_no])
        return sorted(
            to_tuples(
                counts.filter("topic = 'pressure'").select("outcome", "record_count")
            )
        )

    def late(self):
        return sorted(
            to_tuples(
                late_rows_table(self._spark, self.run)
                .read()
                .select("batch_no", "offset_no", "outcome")
            )
        )


def make_record(ts, key=b"a", label="pump", topic="pressure"):
    return topic, key, write_frame(1, ts, label, 40.0)


def make_cycle(ts, key):
    return [make_record(ts, key, topic=topic) for topic in MAIN_TYPES]


# Synthetic records: one malformed frame and one with a corrupt timestamp.
BAD_RECORDS = [("pressure", b"a", b"\x01"), make_record(2**63 - 1)]


@pytest.fixture
def passes(monkeypatch):
    """Capture the optimized plan of every count, collect, persist or write on a decoded micro-batch."""
    plans = []

    def spy_on(cls, method_name):
        original_method = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            df = self._df if cls is DataFrameWriter else self
            plan = df.select("*")._jdf.queryExecution().optimizedPlan()
            leaves = plan.collectLeaves()
            if any(
                "bad" in leaves.apply(i).schema().fieldNames()
                for i in range(leaves.size())
            ):
                plans.append(plan.toString())
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    for method_name in ("count", "collect", "persist"):
        spy_on(DataFrame, method_name)
    spy_on(DataFrameWriter, "parquet")
    return plans


@pytest.mark.parametrize(
    ("name", "n_passes"), [("mean", 3), ("events", 4), ("equipment", 5)]
)
def test_batch_is_not_rescanned_for_row_count_or_timestamps(
    outgrown_spark, tmp_path, model_path, passes, name, n_passes
):
    start, job_arg = {
        "mean": (start_mean_job, [MeanSetting("pressure", ["pump"])]),
        "events": (start_event_job, [EventSetting("pressure", 1, 2, cooldown_ms=1000)]),
        "equipment": (start_equipment_job, ModelShelf(outgrown_spark, model_path)),
    }[name]
    job = TopicJobHarness(outgrown_spark, tmp_path, start, job_arg)
    job.deliver([record for ts in range(1500) for record in make_cycle(ts, b"%d" % ts)])
    assert len(passes) == n_passes
    assert job.counts(0) == [("accepted", 1500)]


def test_null_key_records_advance_join_watermark_but_bad_records_do_not(
    spark, tmp_path, model_path
):
    job = TopicJobHarness(
        spark, tmp_path, start_equipment_job, ModelShelf(spark, model_path)
    )
    job.deliver(
        [
            *make_cycle(0, b"a"),
            make_record(0),
            *make_cycle(1000, None),
            *make_cycle(2000, b"b")[1:],
            *BAD_RECORDS,
        ]
    )
    assert job.counts(0) == [("accepted", 2), ("filtered", 2), ("unreadable", 1)]
    job.deliver([])
    assert job.counts(1) == []
    assert (
        CycleJoin(spark, job.run, "binary", ANY_DISTANCE).waiting.watermark(before=2)
        == 820
    )
    job.deliver(
        [
            make_record(820, b"b"),
            make_record(821, b"b", label=None),
            make_record(0, None),
        ]
    )
    assert job.counts(2) == [("accepted", 1), ("filtered", 1), ("late", 1)]
    assert job.late() == [(2, 0, "late")]
    assert job.sink.read(spark).count() == 3 * len(MAIN_TYPES)


@pytest.fixture
def restarted_means(spark, tmp_path):
    """Return a mean job with a single series whose watermark is 540."""
    job = TopicJobHarness(
        spark, tmp_path, start_mean_job, [MeanSetting("pressure", ["pump"])]
    )
    job.deliver([make_record(600)])
    return job


def test_on_time_batch_is_joined_with_watermarks_once(restarted_means, passes):
    restarted_means.deliver([make_record(610)])
    assert sum("Join" in plan for plan in passes) == 1
    assert restarted_means.late() == []


def test_second_watermark_join_includes_only_old_records(restarted_means, passes):
    restarted_means.deliver([make_record(470), make_record(610)])
    _, second_join_plan = (plan for plan in passes if "Join" in plan)
    assert "<= 470" in second_join_plan.partition("Join")[2]


def test_late_records_are_quarantined_and_excluded_from_windows(spark, restarted_means):
    job = restarted_means
    job.deliver(
        [
            make_record(479),
            make_record(479),
            make_record(480, None),
            make_record(0, label=None),
            make_record(540),
            *BAD_RECORDS,
        ]
    )
    job.deliver([])
    assert job.counts(1) == [
        ("accepted", 1),
        ("filtered", 2),
        ("late", 2),
        ("partly_late", 1),
        ("unreadable", 1),
    ]
    assert job.late() == [(1, 0, "late"), (1, 1, "late"), (1, 2, "partly_late")]
    open_windows = job.run.carried(spark, "open_windows", window_sums_schema()).read()
    assert sorted(to_tuples(open_windows.select("window_end", "reading_count"))) == [
        (600, 2),
        (660, 2),
        (720, 1),
    ]
    assert job.sink.read(spark).isEmpty()
