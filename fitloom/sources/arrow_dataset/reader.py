"""Readers that scan a dataset folder in evenly sized partitions, regardless of its file layout."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql.datasource import DataSourceReader, Filter, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from fitloom.sources.arrow_dataset.features import to_spark_compatible_type
from fitloom.sources.arrow_dataset.filters import (
    is_supported,
    might_match,
    evaluate_filter,
)
from fitloom.sources.arrow_dataset.snapshot import Snapshot, resolve_uri, split_dir_name
from fitloom.sources.arrow_dataset.streams import read_byte_range

# Maximum rows per record batch passed to Spark; larger stored batches are sliced.
SLICE_ROWS = 10_000


@dataclass
class DatasetReader(DataSourceReader):
    """Reader that packs consecutive byte ranges into input partitions.

    Each range is a tuple of (split, file name, start offset, row count, first row index).
    """

    snapshot: Snapshot
    splits: Sequence[str]
    columns: Sequence[str]
    split_column: str
    place: str
    task_bytes: int
    filters: Sequence[Filter] = ()

    @property
    def schema(self) -> StructType:
        stored_schema = self.snapshot.schema(self.splits, self.columns)
        extra_fields = [
            (name, dtype)
            for name, dtype in [
                (self.split_column, pa.string()),
                (self.place, pa.int64()),
            ]
            if name
        ]
        if conflicting_columns := [
            name for name, _ in extra_fields if name in stored_schema.names
        ]:
            raise ValueError(
                f"the dataset has columns {conflicting_columns} of its own"
            )
        return from_arrow_schema(
            pa.schema(
                [
                    *(
                        (field.name, to_spark_compatible_type(field.type))
                        for field in stored_schema
                    ),
                    *extra_fields,
                ]
            )
        )

    def partitions(self) -> list[InputPartition]:
        splits = [
            split
            for split in self.splits
            if self._may_match({self.split_column: _range_statistics(split, split)})
        ]
        with ThreadPoolExecutor() as pool:
            self.snapshot.index(splits, self.task_bytes, pool.map)
        partition_ranges, remaining_bytes = [], 0
        for split in splits:
            row_index = 0
            for file in self.snapshot.files(split):
                for start, end, num_rows in file["stretches"]:
                    statistics = {
                        **file.get("columns", {}),
                        self.place: _range_statistics(
                            row_index, row_index + num_rows - 1
                        ),
                    }
                    if num_rows and self._may_match(
                        {**statistics, self.split_column: {}}
                    ):
                        if end - start > remaining_bytes:
                            partition_ranges.append([])
                            remaining_bytes = self.task_bytes
                        partition_ranges[-1].append(
                            (split, file["filename"], start, num_rows, row_index)
                        )
                        remaining_bytes -= end - start
                    row_index += num_rows
        return [InputPartition(byte_ranges) for byte_ranges in partition_ranges or [[]]]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_uri(self.snapshot.uri)
        stored_schema = self.snapshot.schema(self.splits)
        output_schema = to_arrow_schema(self.schema)
        for split, filename, start, num_rows, row_index in partition.value:
            path = f"{root}/{split_dir_name(split)}/{filename}"
            with file_system.open_input_file(path) as file:
                try:
                    for batch in read_byte_range(file, stored_schema, start, num_rows):
                        for offset in range(0, len(batch), SLICE_ROWS):
                            yield self._matching(
                                batch[offset : offset + SLICE_ROWS],
                                split,
                                row_index + offset,
                                output_schema,
                            )
                        row_index += len(batch)
                except (EOFError, ValueError) as error:
                    raise ValueError(f"{path}: {error}") from None

    def _may_match(self, statistics: dict[str, dict]) -> bool:
        return all(
            might_match(predicate, statistics.get(*predicate.attribute, {}))
            for predicate in self.filters
        )

    def _matching(
        self,
        batch: pa.RecordBatch,
        split: str,
        row_index: int,
        output_schema: pa.Schema,
    ) -> pa.RecordBatch:
        batch = batch.select(self.columns or list(self.snapshot.features(self.splits)))
        if self.split_column:
            batch = batch.append_column(self.split_column, pa.repeat(split, len(batch)))
        if self.place:
            batch = batch.append_column(
                self.place, pa.array(np.arange(row_index, row_index + len(batch)))
            )
        batch = batch.cast(output_schema)
        for predicate in self.filters:
            batch = batch.filter(
                evaluate_filter(predicate, batch.column(*predicate.attribute))
            )
        return batch


class FilteringReader(DatasetReader):
    """Reader with filter pushdown.

    This is a separate class because Spark rejects readers that implement ``pushFilters`` unless the session
    enables pushdown.
    """

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        schema = to_arrow_schema(self.schema)
        self.filters = [
            predicate for predicate in filters if is_supported(predicate, schema)
        ]
        return [
            predicate for predicate in filters if not is_supported(predicate, schema)
        ]


def _range_statistics(min_value: int | str, max_value: int | str) -> dict:
    return {"nulls": 0, "lowest": min_value, "highest": max_value}
