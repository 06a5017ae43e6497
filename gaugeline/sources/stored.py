"""Parquet tables with idempotent writes, keyed by batch number.

Each batch is written to a staging folder and committed by renaming it to ``batch=<number>``. A table
therefore survives any process failure, and a replayed batch is detected by its existing folder.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from gaugeline.sources.folders import Folder
from gaugeline.sources.tables import create_local_dataframe


class _BatchFolders:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._own: set[int] = set()

    def batches(self) -> list[int]:
        return sorted(
            int(name.removeprefix("batch=")) for name in self._folder.children()
        )

    def has(self, batch_no: int) -> bool:
        return self._folder.has(f"batch={batch_no}")

    def release(self, keep: Iterable[int]) -> None:
        """Delete the batches written by this run, except those in ``keep``."""
        for batch_no in self._own.difference(keep):
            self._folder.discard(f"batch={batch_no}")
            self._own.remove(batch_no)

    def _commit(self, batch_no: int, df: DataFrame, *partition_by: str) -> None:
        staging_dir = self._folder.new_draft()
        df.write.parquet(self._folder / staging_dir, partitionBy=list(partition_by))
        self._folder.commit(staging_dir, f"batch={batch_no}")
        self._own.add(batch_no)

    def _scan(self, subdirs: list[str]) -> DataFrame:
        if not subdirs:
            return create_local_dataframe(self._spark, [], self._schema)
        reader = self._spark.read.schema(self._schema).option(
            "basePath", self._folder.path
        )
        return reader.parquet(*(self._folder / subdir for subdir in subdirs)).drop(
            "batch"
        )


class AppendTable(_BatchFolders):
    """A table to which each batch appends rows."""

    def append(self, batch_no: int, df: DataFrame) -> None:
        if not self.has(batch_no):
            self._commit(batch_no, df)

    def read(self, batch_numbers: Iterable[int] | None = None) -> DataFrame:
        return self._scan(
            [
                f"batch={number}"
                for number in (
                    self.batches() if batch_numbers is None else batch_numbers
                )
            ]
        )


class SnapshotTable(_BatchFolders):
    """A table that each batch replaces in full, used to persist job state between micro-batches."""

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the latest one preceding batch ``before``. The result is empty if none exists."""
        candidates = [
            number for number in self.batches() if before is None or number < before
        ]
        return self._scan([f"batch={number}" for number in candidates[-1:]])

    def replace(self, batch_no: int, df: DataFrame) -> None:
        """Write a new snapshot, retaining the previous one in case this batch is replayed."""
        if self.has(batch_no):
            return
        self._commit(batch_no, df)
        self.release(keep=sorted(self._own)[-2:])


class MergeTable(_BatchFolders):
    """A keyed table in which each batch rewrites only the affected partitions.

    Rows are partitioned by a ``part`` column, such as the day. The current version of a partition is in
    the latest batch folder that contains it. Superseded versions written by this run are deleted, so a
    DataFrame from :meth:`read` is valid only until the next merge.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, f"{schema}, part bigint")

    def read(self) -> DataFrame:
        return self._scan(list(self._current_folders().values())).drop("part")

    def merge(
        self,
        batch_no: int,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert ``updates_df``; ``merge_fn`` reduces the union of existing and new rows to one row per key.

        ``updates_df`` is evaluated twice, so it should be cached or materialized.
        """
        if self.has(batch_no):
            return
        if batch_no < max(self.batches(), default=batch_no):
            raise ValueError(
                f"batch {batch_no} is older than what {self._folder.path} already holds"
            )
        affected_dirs = self._touched_folders(updates_df)
        self._commit(
            batch_no,
            merge_fn(self._scan(affected_dirs).unionByName(updates_df)),
            "part",
        )
        owned_prefixes = tuple(f"batch={number}/" for number in self._own)
        for subdir in affected_dirs:
            if subdir.startswith(owned_prefixes):
                self._folder.discard(subdir)

    def superseded(self) -> list[str]:
        """Return the paths of partitions that a later batch has replaced."""
        current_dirs = set(self._current_folders().values())
        return [
            self._folder / subdir
            for _, subdir in self._part_folders()
            if subdir not in current_dirs
        ]

    def _part_folders(self) -> Iterable[tuple[str, str]]:
        batch_dirs = (f"batch={number}" for number in self.batches())
        return (
            (part, f"{batch_dir}/{part}")
            for batch_dir in batch_dirs
            for part in self._folder.children(batch_dir)
        )

    def _current_folders(self) -> dict[str, str]:
        return dict(self._part_folders())

    def _touched_folders(self, updates_df: DataFrame) -> list[str]:
        dir_by_part = {
            int(part.removeprefix("part=")): subdir
            for part, subdir in self._current_folders().items()
        }
        affected_parts_df = (
            updates_df.select("part")
            .filter(updates_df["part"].isin(list(dir_by_part)))
            .distinct()
        )
        return [dir_by_part[row.part] for row in affected_parts_df.collect()]
