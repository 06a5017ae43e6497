"""Find obsolete state that no job will read again.

A run deletes only the state it wrote itself, so each restart leaves some stale state behind. Cleanup is
the operator's responsibility.
"""

from pyspark.sql import SparkSession

from gaugeline.sources.folders import Folder
from gaugeline.streaming.archive import archive_table
from gaugeline.streaming.backlog import ROWS_TABLE, SPANS_TABLE
from gaugeline.streaming.runner import Run


def find_superseded_folders(spark: SparkSession, work_dir: str) -> list[str]:
    """Return the folders under ``work_dir`` that are safe to delete, even if the last batch is retried."""
    checkpoints = Folder(spark, f"{work_dir}/checkpoints")
    folders = []
    for job in checkpoints.children():
        run = Run(checkpoints / job)
        for table_name in checkpoints.children(f"{job}/carried"):
            batch_ids = run.carried(spark, table_name, "batch_no bigint").batches()
            active_ids = (
                _get_active_backlog_batches(spark, run)
                if table_name == ROWS_TABLE
                else set()
            )
            folders += [
                checkpoints / f"{job}/carried/{table_name}/batch={n}"
                for n in batch_ids[:-2]
                if n not in active_ids
            ]
    return folders + archive_table(spark, f"{work_dir}/archive").superseded()


def _get_active_backlog_batches(spark: SparkSession, run: Run) -> set[int]:
    spans = run.carried(spark, SPANS_TABLE, "batch_no bigint")
    return {
        batch_id
        for (batch_id,) in spans.read(before=max(spans.batches(), default=0))
        .distinct()
        .collect()
    }
