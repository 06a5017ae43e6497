"""Folders on the cluster's shared file system."""

import tempfile
import uuid

from pyspark.sql import SparkSession

from gaugeline.model import ConfigError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    if folder := spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir():
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise ConfigError(
            f"set {SHARED_FOLDER_SETTING} to a folder that the whole cluster shares"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gaugeline-"))
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique path for the tables and checkpoints of one job run."""
    return f"{shared_folder(spark)}/gaugeline/{job_name}-{uuid.uuid4().hex}"


class Folder:
    """A folder on any Hadoop-compatible file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self / name))

    def children(self, name: str = "") -> list[str]:
        """List the non-hidden entries of a subfolder, or return an empty list if it does not exist."""
        if not self.has(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._files.listStatus(self._hadoop_path(self / name))
        )
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def new_draft(self) -> str:
        """Return a unique staging folder name, hidden from readers, to write to before :meth:`commit`."""
        return f"_draft-{uuid.uuid4().hex}"

    def commit(self, staging_name: str, name: str) -> None:
        """Publish a staging folder with a single rename so that readers never see a partial write."""
        target = self._hadoop_path(self / name)
        self._files.mkdirs(target.getParent())
        if self.has(name) or not self._files.rename(
            self._hadoop_path(self / staging_name), target
        ):
            raise OSError(f"could not commit {self / name}")

    def discard(self, name: str) -> None:
        """Recursively delete a subfolder. Callers must only pass paths they wrote in the current run."""
        self._files.delete(self._hadoop_path(self / name), True)
