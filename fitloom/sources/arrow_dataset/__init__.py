"""Dataset folders of Arrow stream files with JSON metadata, a common interchange format for ML datasets.

``read_dataset`` and ``write_dataset`` use the Python data source ``arrow_dataset``, which can also be used by name
once it is registered. Tasks stream the files in and out; only file names and counts are collected on the driver.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from fitloom.sources.arrow_dataset.features import Features
from fitloom.sources.arrow_dataset.snapshot import SPLITS_FILE, TASK_BYTES, Snapshot
from fitloom.sources.arrow_dataset.source import ArrowDatasetSource, register
from fitloom.sources.folders import Folder, Location
from fitloom.sources.tables import create_local_dataframe

__all__ = [
    "ArrowDatasetSource",
    "Dataset",
    "is_dataset",
    "read_dataset",
    "register",
    "write_dataset",
]

PUSHDOWN_SETTING = "spark.sql.python.filterPushdown.enabled"

# Minimum target partition size. Small datasets use partitions below ``TASK_BYTES`` so that every core gets work.
MIN_TASK_BYTES = 2**20


def is_dataset(spark: SparkSession, path: Location) -> bool:
    return (Folder(spark, path) / SPLITS_FILE).exists()


class Dataset:
    """A snapshot of a dataset folder, taken when it is opened. Reads are isolated from later writes."""

    def __init__(self, spark: SparkSession, path: Location):
        self.spark = spark
        self._snapshot = Snapshot.load(Folder(spark, path).uri)

    @property
    def splits(self) -> list[str]:
        return list(self._snapshot.splits)

    def features(self, split: str | None = None) -> Features:
        """Return the stored feature definitions for one split, or for all splits."""
        return self._snapshot.features(self._chosen(split))

    def sizes(self) -> dict[str, int]:
        """Return the row count of each split."""
        self._index(self.splits)
        return {split: self._snapshot.count(split) for split in self.splits}

    def count_nulls(self, column: str) -> int:
        """Return a column's null count across all splits, from the statistics recorded by ``write_dataset``."""
        return sum(
            file["columns"][column]["nulls"]
            for split in self.splits
            for file in self._snapshot.files(split)
        )

    def read(
        self,
        split: str | None = None,
        columns: Sequence[str] | None = None,
        place: str | None = None,
        *,
        split_column: str | None = None,
        where: Column | str | None = None,
    ) -> DataFrame:
        """Read the files listed for one split, or for all. Large files are partitioned at record batch boundaries.

        ``split_column`` and ``place`` name two extra columns: the split and the zero-based row index within it.
        ``where`` is pushed down if the session enables filter pushdown for Python sources, pruning splits, files
        and row ranges that can't match. Raises an error for an unknown split or column, a missing or truncated
        file, or a file that doesn't match the stored schema.
        """
        splits = self._chosen(split)
        self._snapshot.schema(splits, columns)
        self._index(splits)
        use_pushdown = (
            where is not None and self.spark.conf.get(PUSHDOWN_SETTING) == "true"
        )
        options = {
            "snapshot": json.dumps(
                {name: self._snapshot.splits[name] for name in splits}
            ),
            "columns": json.dumps(list(columns or ())),
            "split_column": split_column or "",
            "place": place or "",
            "task_bytes": self._task_bytes(splits),
            "pushdown": use_pushdown,
        }
        df = self.spark.read.format(register(self.spark)).load(
            self._snapshot.uri, **options
        )
        df = df if where is None else df.filter(where)
        # Spark 4.1 reuses a Python source's last pushed filters for all scans of a DataFrame. A nondeterministic
        # filter acts as a pushdown barrier, so every scan gets the same pushed filters.
        return df.filter(spark_partition_id() >= 0) if use_pushdown else df

    def _chosen(self, split: str | None) -> list[str]:
        return self.splits if split is None else [split]

    def _task_bytes(self, splits: Sequence[str]) -> int:
        bytes_per_core = (
            self._snapshot.measure(splits) // self.spark.sparkContext.defaultParallelism
        )
        return min(max(bytes_per_core, MIN_TASK_BYTES), TASK_BYTES)

    def _index(self, splits: Sequence[str]) -> None:
        self._snapshot.index(splits, self._task_bytes(splits), self._map_in_tasks)

    def _map_in_tasks(
        self, func: Callable[[str], Any], paths: Sequence[str]
    ) -> list[Any]:
        def map_partition(batches):
            for path in (
                path for batch in batches for path in batch["path"].to_pylist()
            ):
                yield pa.record_batch(
                    {"path": [path], "result": [json.dumps(func(path))]}
                )

        paths_df = create_local_dataframe(
            self.spark, enumerate(paths), "number int, path string"
        )
        results_df = paths_df.repartitionById(len(paths), "number").mapInArrow(
            map_partition, "path string, result string"
        )
        results = dict(results_df.collect())
        return [json.loads(results[path]) for path in paths]


def read_dataset(
    spark: SparkSession,
    path: Location,
    split: str,
    columns: Sequence[str] | None = None,
    place: str | None = None,
    where: Column | str | None = None,
) -> DataFrame:
    """Read one split of a dataset folder; see ``Dataset.read``."""
    return Dataset(spark, path).read(split, columns, place, where=where)


def write_dataset(
    df: DataFrame,
    path: Location,
    split: str = "split",
    *,
    place: str | None = None,
    features: Mapping[str, Any] | None = None,
    splits: Sequence[str] = (),
    append: bool = False,
) -> dict[str, int]:
    """Write a DataFrame partitioned into subfolders by the ``split`` column, and return each split's row count.

    Overwrites and appends commit atomically: even if the job is interrupted, readers see either the complete old
    version or the complete new one. A failed write cleans up its files. Overwritten files are kept for existing readers.

    Rows are written in input order, or ordered by the ``place`` column, which must be a zero-based row index per
    split and isn't stored; neither requires a shuffle. ``features`` overrides the storage type of some columns, such
    as unsigned bytes. Splits listed in ``splits`` are created even if empty.
    """
    spark = df.sparkSession
    uri = Folder(spark, path).uri
    options = {
        "place": place or "",
        "features": json.dumps(features or {}),
        "splits": json.dumps(list(splits)),
    }
    df.write.save(
        uri,
        register(spark),
        "append" if append else "overwrite",
        split_column=split,
        **options,
    )
    snapshot = Snapshot.load(uri)
    return {name: snapshot.count(name) for name in snapshot.splits}
