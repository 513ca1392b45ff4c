"""Path helpers for Hadoop-compatible file systems, and the shared checkpoint directory for intermediate files."""

from __future__ import annotations

import tempfile
import uuid
from collections import defaultdict
from collections.abc import Collection

from pyspark.sql import SparkSession


class Folder:
    """Path wrapper for file system operations that DataFrame readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]

    def fresh(self, prefix: str) -> OwnedPath:
        """Return a unique child path without creating it."""
        return OwnedPath(self.spark, f"{self.path}/{prefix}-{uuid.uuid4().hex}")

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._resolve()
        return file_system.getFileStatus(path).isFile()

    def names(self) -> list[str]:
        """Return sorted entry names, excluding hidden and marker files, or an empty list if the path is missing."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        names = (entry.getPath().getName() for entry in file_system.listStatus(path))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_note(self, name: str) -> str:
        file_system, path = (self / name)._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, name: str, text: str = "") -> OwnedPath:
        """Atomically create a small text file. Raise FileExistsError if it already exists."""
        target = OwnedPath(self.spark, f"{self.path}/{name}")
        file_system, path = target._resolve()
        _, temp_path = self.fresh("_draft")._resolve()
        stream = file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            raise FileExistsError(f"{target.path} was written by someone else")
        return target

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class OwnedPath(Folder):
    """A directory or file created by the current run. Only these paths support deletion."""

    def remove(self) -> None:
        file_system, path = self._resolve()
        file_system.delete(path, True)

    def remove_at_exit(self) -> None:
        """Delete the path when the Spark application exits. The path must already exist."""
        file_system, path = self._resolve()
        file_system.deleteOnExit(path)


class OwnedVersions:
    """Track the paths the current run has written for a table. Paths from other runs are never included."""

    _by_table: defaultdict[str, list[OwnedPath]] = defaultdict(list)

    def __init__(self, table: Folder):
        self._key = f"{table.spark.sparkContext.applicationId} {table.path}"

    def add(self, path: OwnedPath) -> OwnedPath:
        self._by_table[self._key].append(path)
        return path

    def keep_only(self, names: Collection[str]) -> None:
        paths = self._by_table[self._key]
        for path in [path for path in paths if path.name not in names]:
            path.remove()
            paths.remove(path)


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """The folder that all executors share, as named by `spark.checkpoint.dir`.

    Only a session on a single machine may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillwise-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Folder(spark, checkpoint_dir) / "tillwise"
