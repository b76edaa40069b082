"""The ``arrow_dataset`` Python data source."""

from __future__ import annotations

import json
from weakref import WeakSet

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitloom.sources.arrow_dataset.features import arrow_type_to_feature
from fitloom.sources.arrow_dataset.reader import DatasetReader, FilteringReader
from fitloom.sources.arrow_dataset.snapshot import TASK_BYTES, Snapshot
from fitloom.sources.arrow_dataset.writer import DatasetWriter

_registered_sessions: WeakSet[SparkSession] = WeakSet()


def register(spark: SparkSession) -> str:
    """Register the data source once per session and return its format name."""
    if spark not in _registered_sessions:
        spark.dataSource.register(ArrowDatasetSource)
        _registered_sessions.add(spark)
    return ArrowDatasetSource.name()


class ArrowDatasetSource(DataSource):
    """Reads and writes a dataset directory at an absolute path or URI. Multi-valued options are JSON-encoded.

    Read options: ``split`` (all by default), ``columns`` and ``task_bytes``. ``split_column`` and ``place`` name
    extra columns for the split and row index. ``snapshot`` pins the version. ``pushdown`` enables filter pushdown;
    only use it if the DataFrame is filtered one way, since Spark 4.1 applies the last pushed filters to all its scans.

    Write options: ``split_column`` ('split' by default), ``place``, ``features`` and ``splits``. The save modes are
    'overwrite' and 'append'. Concurrent writes to the same directory are not supported.
    """

    @classmethod
    def name(cls) -> str:
        return "arrow_dataset"

    def schema(self) -> StructType:
        return self.reader(StructType()).schema

    def reader(self, schema: StructType) -> DatasetReader:
        get_option = self.options.get
        uri = self.options["path"]
        snapshot = (
            Snapshot(uri, json.loads(get_option("snapshot")))
            if get_option("snapshot")
            else Snapshot.load(uri)
        )
        reader = (
            FilteringReader if get_option("pushdown") == "true" else DatasetReader
        )(
            snapshot,
            splits=(
                list(snapshot.splits)
                if get_option("split") is None
                else [get_option("split")]
            ),
            columns=json.loads(get_option("columns", "[]")),
            split_column=get_option("split_column", ""),
            place=get_option("place", ""),
            task_bytes=int(get_option("task_bytes", TASK_BYTES)),
        )
        if schema.names and schema.simpleString() != reader.schema.simpleString():
            raise ValueError(
                f"the dataset holds {reader.schema.simpleString()}, not {schema.simpleString()}"
            )
        return reader

    def writer(self, schema: StructType, overwrite: bool) -> DatasetWriter:
        get_option = self.options.get
        split_col = get_option("split_column", "split")
        index_col = get_option("place", "")
        if missing := [
            name for name in (split_col, index_col) if name and name not in schema.names
        ]:
            raise ValueError(f"the rows have no columns {missing}")
        overrides = json.loads(get_option("features", "{}"))
        fields = [
            field
            for field in to_arrow_schema(schema.toNullable())
            if field.name not in (split_col, index_col)
        ]
        features = {
            field.name: overrides.get(field.name) or arrow_type_to_feature(field.type)
            for field in fields
        }
        splits = json.loads(get_option("splits", "[]"))
        return DatasetWriter(
            self.options["path"], features, split_col, index_col, splits, overwrite
        )
