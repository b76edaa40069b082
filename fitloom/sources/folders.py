"""Folders on any Hadoop-compatible file system, and the cluster's shared working folder."""

from __future__ import annotations

import json
import os
import tempfile
import uuid
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

Location = str | os.PathLike

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


class Folder:
    """A directory for Spark tables and small JSON files."""

    def __init__(self, spark: SparkSession, path: Location):
        self.spark = spark
        self.path = os.fspath(path).rstrip("/")

    def __fspath__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    @property
    def uri(self) -> str:
        """The fully qualified URI, as required by executors."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_folder(self) -> bool:
        file_system, path = self._resolve()
        return (
            file_system.exists(path) and file_system.getFileStatus(path).isDirectory()
        )

    def dated(self) -> Folder:
        """Return a new timestamped subfolder. A random suffix keeps runs in the same second from colliding."""
        return self / generate_unique_name()

    def read_json(self, name: str) -> Any:
        file_system, path = (self / name)._resolve()
        if not file_system.exists(path):
            raise FileNotFoundError(f"{self.path}/{name}")
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        file_system, path = (self / name)._resolve()
        stream = file_system.create(path, True)
        try:
            stream.write(json.dumps(content, indent=2, default=os.fspath).encode())
        finally:
            stream.close()

    def publish_json(self, name: str, content: Any) -> None:
        """Atomically create a JSON file. Raise ``FileExistsError`` if it already exists."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        self.write_json(temp_name, content)
        file_system, target = (self / name)._resolve()
        if file_system.exists(target) or not file_system.rename(
            (self / temp_name)._resolve()[1], target
        ):
            raise FileExistsError(f"another writer has published {self.path}/{name}")


def generate_unique_name() -> str:
    return f"{datetime.now(UTC):%Y-%m-%d_%H-%M-%S}_{uuid.uuid4().hex[:8]}"


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder that all executors share, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    path = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or checkpoint_dir
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="fitloom-")
    folder = Folder(spark, path)
    if not (
        checkpoint_dir
        and f"{Folder(spark, checkpoint_dir).uri}/".startswith(f"{folder.uri}/")
    ):
        sc.setCheckpointDir(path)
    return folder


def get_results_folder(spark: SparkSession, path: Location | None, job: str) -> Folder:
    """Return the folder at ``path``, defaulting to a new one for this job under the shared folder."""
    return Folder(spark, path) if path else (get_shared_folder(spark) / job).dated()
