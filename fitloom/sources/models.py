"""Models stored as Parquet tables. Loading never executes stored content.

Each tensor is stored as one row, or one row per chunk (``piece``) if it is large, which bounds row size and lets
tasks read and write in parallel. Values are transferred between Spark and NumPy as Arrow buffers.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterator, Mapping
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitloom.model import Model, ModelError
from fitloom.sources.folders import Folder, Location
from fitloom.sources.stored import StoredTable
from fitloom.sources.tables import table_path

M = TypeVar("M", bound=Model)

TENSOR_SCHEMA = (
    "tensor_key string, model_name string, tensor_name string, shape array<int>, numbers array<double>, "
    "config map<string,string>, piece int"
)

# Models are sent to every task, so each tensor is limited to 256 MB.
MAX_TENSOR_ELEMENTS = 2**25

# A full chunk is 2 MB. Each task writes one file of about CHUNKS_PER_FILE chunks.
ELEMENTS_PER_CHUNK = 2**18
CHUNKS_PER_FILE = 8


class ModelStore:
    """Stores named models in one tensor table, either written by ``save`` or supplied as plain Parquet."""

    def __init__(self, spark: SparkSession, path: Location):
        self.folder = Folder(spark, path)
        self._table = StoredTable(self.folder, keys=["model_name"])

    @classmethod
    def for_input(
        cls, spark: SparkSession, data_dir: Location, models: Location | None = None
    ) -> ModelStore:
        """Return the store at ``models``, defaulting to the ``model_tensors`` table in ``data_dir``."""
        return cls(spark, models or table_path(data_dir, "model_tensors"))

    @classmethod
    def in_results(cls, results: Folder) -> ModelStore:
        """Return the store for a job's fitted models."""
        return cls(results.spark, results / "models")

    def save(
        self, models: Mapping[str, Model], config: Mapping[str, Any] | None = None
    ) -> ModelStore:
        """Upsert models by name, with their sizes and configuration, in a single commit."""
        schema = StructType.fromDDL(TENSOR_SCHEMA)
        rows = [
            row
            for name, model in models.items()
            for row in _iter_chunk_rows(name, model, config or {})
        ]
        chunks = pa.Table.from_batches(
            [pa.record_batch(row, to_arrow_schema(schema)) for row in rows]
        )
        num_files = math.ceil(
            chunks["numbers"].nbytes / (8 * ELEMENTS_PER_CHUNK * CHUNKS_PER_FILE)
        )
        if self._table.exists and "piece" not in self._table.read().columns:
            self._table.replace(self.tensors())
        self._table.add(
            self.folder.spark.createDataFrame(chunks, schema).coalesce(num_files)
        )
        return self

    def load(self, name: str, kind: type[M], **sizes: int) -> M:
        """Load a model. Raise ``ModelError`` if it is missing, malformed or doesn't match ``sizes``."""
        return self.load_with_config(name, kind, **sizes)[0]

    def load_if_saved(self, name: str, kind: type[M], **sizes: int) -> M | None:
        """Like ``load``, but return None if the store has no model with that name."""
        return (
            None
            if self.tensors().where(col("model_name") == name).isEmpty()
            else self.load(name, kind, **sizes)
        )

    def load_with_config(
        self, name: str, kind: type[M], task: str | None = None, **sizes: int
    ) -> tuple[M, dict[str, Any]]:
        """Like ``load``, but also return the saved configuration. Reject a model saved for a different ``task``."""
        should_load = col("tensor_name").isin(*kind.SHAPES) & (
            size("numbers") <= MAX_TENSOR_ELEMENTS
        )
        chunks_df = self.tensors().where(col("model_name") == name)
        first_chunks = (
            chunks_df.where(coalesce("piece", lit(0)) == 0)
            .select(
                "tensor_name",
                "shape",
                "config",
                "piece",
                when(should_load, col("numbers")).alias("numbers"),
            )
            .limit(len(kind.SHAPES) + 1)
            .toArrow()
        )
        if not (metadata := first_chunks.drop_columns("numbers").to_pylist()):
            raise ModelError(f"no model '{name}' is saved in {self.folder.path}")
        config = {key: json.loads(value) for key, value in metadata[0]["config"] or ()}
        if task and config.get("task", task) != task:
            raise ModelError(
                f"model '{name}' was saved for the task '{config['task']}', not for '{task}'"
            )
        tensor_names = sorted(row["tensor_name"] for row in metadata)
        if tensor_names != sorted(kind.SHAPES):
            raise ModelError(
                f"model '{name}' has tensors {tensor_names}, but a {kind.__name__} has {[*kind.SHAPES]}"
            )
        try:
            tensors = {
                row["tensor_name"]: _assemble_tensor(row, chunk, chunks_df)
                for row, chunk in zip(metadata, first_chunks["numbers"])
            }
            return kind(**tensors).require(**sizes), config
        except ModelError as error:
            raise ModelError(f"model '{name}' is misshapen: {error}") from None

    def tensors(self) -> DataFrame:
        """Read the full tensor table."""
        if self._table.exists:
            df = self._table.read()
            return (
                df
                if "piece" in df.columns
                else df.withColumn("piece", lit(None).cast("int"))
            )
        if not self.folder.exists():
            raise ModelError(f"no models are saved in {self.folder.path}")
        return self.folder.spark.read.schema(TENSOR_SCHEMA).parquet(self.folder.path)


def _iter_chunk_rows(
    name: str, model: Model, config: Mapping[str, Any]
) -> Iterator[list]:
    """Yield one ``TENSOR_SCHEMA`` row per chunk, in columnar form, without copying the tensor values."""
    encoded = [
        (key, json.dumps(value, default=os.fspath))
        for key, value in {**model.sizes, **config}.items()
    ]
    for tensor_name, tensor in model.tensors.items():
        for index, values in enumerate(
            np.split(
                tensor.ravel(),
                range(ELEMENTS_PER_CHUNK, tensor.size, ELEMENTS_PER_CHUNK),
            )
        ):
            chunk = pa.ListArray.from_arrays([0, len(values)], values)
            yield [
                [f"{name}/{tensor_name}"],
                [name],
                [tensor_name],
                [list(tensor.shape)],
                chunk,
                [encoded],
                [index],
            ]


def _assemble_tensor(
    row: dict[str, Any], first_chunk: pa.ListScalar, chunks_df: DataFrame
) -> np.ndarray:
    """Reassemble a tensor starting from its first chunk, fetching no more chunks than its shape allows."""
    name, shape = row["tensor_name"], row["shape"]
    has_valid_shape = bool(shape) and all(dim and dim > 0 for dim in shape)
    if not first_chunk.is_valid or (
        has_valid_shape and math.prod(shape) > MAX_TENSOR_ELEMENTS
    ):
        raise ModelError(
            f"tensor '{name}' has no numbers or more than {MAX_TENSOR_ELEMENTS}"
        )
    chunks = [first_chunk.values]
    if (
        has_valid_shape
        and row["piece"] is not None
        and 0 < len(first_chunk) < math.prod(shape)
    ):
        num_chunks = math.ceil(math.prod(shape) / len(first_chunk))
        is_remaining = (
            (col("tensor_name") == name)
            & (col("piece") != 0)
            & (size("numbers") <= len(first_chunk))
        )
        chunk_indices = (
            chunks_df.where(is_remaining)
            .select("piece")
            .limit(num_chunks)
            .toArrow()["piece"]
        )
        if sorted(chunk_indices.to_pylist()) != list(range(1, num_chunks)):
            raise ModelError(
                f"tensor '{name}' doesn't have each of its {num_chunks} pieces once"
            )
        remaining = chunks_df.where(is_remaining).select("piece", "numbers").toArrow()
        chunks += [
            remaining["numbers"][i].values
            for i in np.argsort(remaining["piece"].to_numpy())
        ]
    if not has_valid_shape or math.prod(shape) != sum(map(len, chunks)):
        raise ModelError(
            f"tensor '{name}' has {sum(map(len, chunks))} numbers for shape {shape}"
        )
    return np.concatenate(
        [chunk.to_numpy(zero_copy_only=False) for chunk in chunks]
    ).reshape(shape)
