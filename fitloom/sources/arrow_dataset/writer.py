"""Dataset writer: tasks write uncommitted data files, and a single commit adds them all to the manifest."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector
from pyspark import TaskContext
from pyspark.sql.datasource import DataSourceArrowWriter, WriterCommitMessage

from fitloom.sources.arrow_dataset.features import Features, features_to_arrow_schema
from fitloom.sources.arrow_dataset.filters import including
from fitloom.sources.arrow_dataset.snapshot import (
    TASK_BYTES,
    FileEntry,
    Snapshot,
    resolve_uri,
    split_dir_name,
)


@dataclass
class DatasetCommitMessage(WriterCommitMessage):
    """The files written by a task, each with its split and its sort key within that split."""

    files: list[tuple[str, tuple[int, ...], FileEntry]]


@dataclass
class DatasetWriter(DataSourceArrowWriter):
    """Writes Arrow files per split. File names start with a unique ``prefix`` that identifies this write."""

    uri: str
    features: Features
    split_column: str
    place: str
    splits: Sequence[str]
    overwrite: bool
    prefix: str = field(default_factory=lambda: f"data-{uuid.uuid4().hex}-")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> DatasetCommitMessage:
        schema = features_to_arrow_schema(self.features)
        task = TaskContext.get()
        files: list[tuple[str, tuple[int, ...], FileEntry]] = []
        writers: dict[str, _StreamFileWriter] = {}
        with ExitStack() as stack:
            for split, offset, rows in (
                run for batch in iterator for run in self._runs(batch)
            ):
                writer = writers.get(split)
                if not (writer and writer.takes(offset)):
                    if writer:
                        writer.close()
                    name = f"{self.prefix}{task.partitionId():05d}-{task.taskAttemptId()}-{len(files)}.arrow"
                    writer = writers[split] = _StreamFileWriter(
                        self.uri, split, name, schema, offset
                    )
                    stack.callback(writer.close)
                    files.append(
                        (
                            split,
                            (
                                (offset,)
                                if self.place
                                else (task.partitionId(), len(files))
                            ),
                            writer.listed,
                        )
                    )
                writer.write(rows.select(schema.names).cast(schema))
        return DatasetCommitMessage(files)

    def commit(self, messages: list[DatasetCommitMessage | None]) -> None:
        splits = {} if self.overwrite else self._earlier_splits()
        for split in self.splits:
            splits.setdefault(split, {"features": self.features, "files": []})
        next_offsets: dict[str, int] = {}
        files = [file for message in messages if message for file in message.files]
        for split, sort_key, file in sorted(files, key=lambda entry: entry[:2]):
            if self.place and sort_key != (next_offsets.setdefault(split, 0),):
                raise ValueError(
                    f"the places of split '{split}' skip or repeat {min(*sort_key, next_offsets[split])}"
                )
            next_offsets[split] = next_offsets.get(split, 0) + file["num_rows"]
            splits.setdefault(split, {"features": self.features, "files": []})[
                "files"
            ].append(file)
        Snapshot(self.uri, splits).publish()

    def abort(self, messages: list[DatasetCommitMessage | None]) -> None:
        """Delete this write's files, including those from failed tasks, unless they are already in the manifest."""
        snapshot = self._current()
        committed_names = {
            file["filename"]
            for split in snapshot.splits
            for file in snapshot.files(split)
        }
        file_system, root = resolve_uri(self.uri)
        for file in file_system.get_file_info(
            FileSelector(root, allow_not_found=True, recursive=True)
        ):
            if (
                file.base_name.startswith(self.prefix)
                and file.base_name not in committed_names
            ):
                file_system.delete_file(file.path)

    def _runs(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[str, int | None, pa.RecordBatch]]:
        """Group a batch by split, then into runs of consecutive row indices if there is an index column."""
        if batch[self.split_column].null_count:
            raise ValueError("every row needs a split")
        for split in pc.unique(batch[self.split_column]).to_pylist():
            rows = batch.filter(pc.equal(batch[self.split_column], split))
            if not self.place:
                yield split, None, rows
                continue
            row_indices = rows[self.place].to_numpy()
            for start, end in pairwise(
                [0, *np.flatnonzero(np.diff(row_indices) != 1) + 1, len(rows)]
            ):
                yield split, int(row_indices[start]), rows[start:end]

    def _current(self) -> Snapshot:
        try:
            return Snapshot.load(self.uri)
        except FileNotFoundError:
            return Snapshot(self.uri, {})

    def _earlier_splits(self) -> dict[str, dict]:
        snapshot = self._current()
        if splits := list(snapshot.splits):
            if set(snapshot.schema(splits)) != set(
                features_to_arrow_schema(self.features)
            ):
                raise ValueError(
                    "the rows don't have the columns of the dataset that they are appended to"
                )
            snapshot.index(splits, TASK_BYTES)
        return snapshot.splits


class _StreamFileWriter:
    """Writes one Arrow stream file and tracks its manifest entry in ``listed``."""

    def __init__(
        self,
        uri: str,
        split: str,
        name: str,
        schema: pa.Schema,
        first_row_index: int | None,
    ):
        file_system, root = resolve_uri(uri)
        file_system.create_dir(f"{root}/{split_dir_name(split)}")
        self._sink = file_system.open_output_stream(
            f"{root}/{split_dir_name(split)}/{name}"
        )
        self._stream = pa.ipc.new_stream(self._sink, schema)
        self._first_place = first_row_index
        self.listed: FileEntry = {
            "filename": name,
            "num_rows": 0,
            "columns": dict.fromkeys(schema.names, {}),
        }

    def takes(self, row_index: int | None) -> bool:
        is_contiguous = (
            row_index is None
            or row_index == self._first_place + self.listed["num_rows"]
        )
        return is_contiguous and self._sink.tell() < TASK_BYTES

    def write(self, batch: pa.RecordBatch) -> None:
        self._stream.write_batch(batch)
        column_stats = {
            name: including(stats, batch[name])
            for name, stats in self.listed["columns"].items()
        }
        self.listed.update(
            num_rows=self.listed["num_rows"] + len(batch), columns=column_stats
        )

    def close(self) -> None:
        if not self._sink.closed:
            self._stream.close()
            self.listed["num_bytes"] = self._sink.tell()
            self._sink.close()
