"""Lifecycle management for intermediate tables in the shared folder.

Tables are retained by default because a job's lazily evaluated result may still depend on them. Those created inside
``cleaning_up`` are deleted when the block exits. Only folders named and written by this process are ever deleted.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from fitloom.sources.folders import Folder, get_shared_folder, generate_unique_name

_pending_cleanup: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "doomed", default=None
)


class ManagedFolder(Folder):
    """A subfolder with a generated unique name, so it only contains data written by this process."""

    def __init__(self, parent: Folder, prefix: str = ""):
        self.name = f"{prefix}{generate_unique_name()}"
        super().__init__(parent.spark, parent / self.name)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame as Parquet and read it back."""
        df.write.parquet(self.path)
        return self.spark.read.schema(df.schema).parquet(self.path)

    def remove(self) -> None:
        file_system, path = self._resolve()
        file_system.delete(path, True)

    def remove_at_clean_up(self) -> None:
        if (pending_folders := _pending_cleanup.get()) is not None:
            pending_folders.append(self)


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Return a new folder for intermediate data. Iterative jobs may ``remove`` it as soon as it is superseded."""
    folder = ManagedFolder(get_shared_folder(spark) / "scratch")
    folder.remove_at_clean_up()
    return folder


def in_cleanup_scope() -> bool:
    return _pending_cleanup.get() is not None


@contextmanager
def cleaning_up() -> Iterator[None]:
    """On exit, delete the intermediate tables and superseded result versions written inside the block.

    Write or checkpoint a job's result inside the block. Streaming queries clean up after every micro-batch. Saved
    models, current result tables, Spark checkpoints and anything written by earlier runs are retained.
    """
    pending_folders: list[ManagedFolder] = []
    token = _pending_cleanup.set(pending_folders)
    try:
        yield
    finally:
        _pending_cleanup.reset(token)
        for folder in pending_folders:
            folder.remove()
