"""Helpers for reading test tables without Spark and comparing results."""

from __future__ import annotations

import hashlib
import json
import math
import tracemalloc
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path
from types import SimpleNamespace

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from fitloom.sources.folders import Folder
from fitloom.sources.stored import StoredTable


@dataclass(frozen=True)
class DataFolder:
    """A path-like folder of Parquet tables that can be passed directly to a job."""

    path: Path

    def __fspath__(self) -> str:
        return str(self.path)

    def table(self, name: str) -> pa.Table:
        return pq.read_table(self.path / f"{name}.parquet")

    def rows(self, name: str, unique_by: Iterable[str] = ()) -> list[SimpleNamespace]:
        """Return a table's rows, deduplicated and sorted by the ``unique_by`` columns if given."""
        rows = [SimpleNamespace(**row) for row in self.table(name).to_pylist()]
        if not unique_by:
            return rows
        rows_by_key = {
            tuple(getattr(row, column) for column in unique_by): row for row in rows
        }
        return [rows_by_key[key] for key in sorted(rows_by_key)]

    def model(self, name: str) -> SimpleNamespace:
        tensors = [row for row in self.rows("model_tensors") if row.model_name == name]
        return SimpleNamespace(
            **{row.tensor_name: np.reshape(row.numbers, row.shape) for row in tensors}
        )

    def sql(self, query: str) -> pa.Table:
        with duckdb.connect() as connection:
            for file in self.path.glob("*.parquet"):
                connection.read_parquet(str(file)).create_view(file.stem)
            return pa.table(connection.sql(query))

    def changed(self, output_dir: Path, **tables: pa.Table) -> DataFolder:
        """Copy the data to ``output_dir``, replacing the given tables."""
        output_dir.mkdir(parents=True, exist_ok=True)
        for file in self.path.glob("*.parquet"):
            pq.write_table(
                tables[file.stem] if file.stem in tables else pq.read_table(file),
                output_dir / file.name,
            )
        return DataFolder(output_dir)


def assert_rows_equal(
    actual: DataFrame | Iterable,
    expected: Iterable,
    rel: float = 1e-9,
    abs: float = 1e-10,
) -> None:
    """Assert that two collections of rows are equal, ignoring row order and comparing floats within a tolerance."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(_plain, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row, rel, abs
        ), f"{actual_row} != {expected_row}"


def _plain(value):
    if isinstance(value, np.ndarray | np.generic):
        return value.tolist()
    return (
        [_plain(item) for item in value] if isinstance(value, list | tuple) else value
    )


def _sort_key(row: list):
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | list | None)
    ]
    return exact_values, [
        round(value, 6)
        for value in row
        if isinstance(value, float) and math.isfinite(value)
    ]


def _is_close(actual, expected, rel: float, abs: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, rel, abs) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=rel, abs_tol=abs) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected and type(actual) is type(expected)


def read_stored_table(spark, path: Path) -> DataFrame:
    return StoredTable(Folder(spark, path)).read()


def read_json(path: Path):
    return json.loads(path.read_text())


def is_finite(*values: float | None) -> bool:
    return all(value is not None and math.isfinite(value) for value in values)


def md5(*parts: object) -> str:
    return hashlib.md5(":".join(map(str, parts)).encode()).hexdigest()


def assign_folds(seed: int, ids: Iterable[int]) -> np.ndarray:
    return np.array([int(md5(seed, key)[:8], 16) % 10 for key in ids])


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-values))


def measure_peak_bytes(function) -> int:
    """Call ``function`` and return its peak traced memory usage in bytes."""
    tracemalloc.start()
    try:
        function()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
