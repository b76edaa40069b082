"""Arrow utilities for converting between Spark columns and NumPy matrices on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from fitloom.operators.partitioning import get_shuffle_partitions

BatchResult = np.ndarray | pa.Array | Mapping[str, np.ndarray]

# Target number of rows per function call when batching small groups together.
ROWS_PER_CALL = 30_000

# Approximate number of values in an Arrow batch converted to doubles at once, to bound memory for wide rows.
MATRIX_NUMBERS = 2**19


def split_batch(
    batch: pa.Array | pa.RecordBatch, numbers: int
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Split a batch with ``numbers`` values in total into non-empty slices of about ``MATRIX_NUMBERS`` values."""
    rows_per_slice = max(1, len(batch) * MATRIX_NUMBERS // max(1, numbers))
    return (
        batch[start : start + rows_per_slice]
        for start in range(0, len(batch), rows_per_slice)
    )


def to_matrix(columns: Iterable[pa.Array]) -> np.ndarray:
    """Stack numeric, array and ``to_bytes`` columns horizontally into a float64 matrix.

    Raises ``ValueError`` for null, non-finite or ragged values.
    """
    parts = []
    for column in columns:
        if column.null_count:
            raise ValueError("features must not be null")
        num_rows = len(column)
        if pa.types.is_list(column.type):
            if len(pc.unique(column.value_lengths())) > 1:
                raise ValueError("feature vectors must all have the same length")
            column = column.flatten()
        values = (
            from_bytes(column)
            if pa.types.is_binary(column.type)
            else column.to_numpy(zero_copy_only=False)
        )
        if values.dtype.kind == "f" and not np.isfinite(values).all():
            raise ValueError("features must not be null, NaN or infinite")
        parts.append(values.reshape(num_rows, -1))
    return np.concatenate(parts, axis=1, dtype=np.float64)


def to_arrow(values: BatchResult) -> pa.Array:
    """Convert to one Arrow value per row. Extra axes become nested arrays, and a mapping becomes a struct."""
    if isinstance(values, pa.Array):
        return values
    if isinstance(values, Mapping):
        return pa.StructArray.from_arrays(
            [to_arrow(field) for field in values.values()], list(values)
        )
    array = pa.array(values.ravel())
    for length in reversed(values.shape[1:]):
        array = pa.ListArray.from_arrays(
            np.arange(0, len(array) + 1, length, dtype=np.int32), array
        )
    return array


def to_bytes(matrix: np.ndarray) -> pa.Array:
    """Serialize each row to a binary value, which Spark copies in bulk, whereas arrays are copied per element.

    Values are downcast to the narrowest lossless dtype, and the first byte stores its type code.
    """
    min_value, max_value = matrix.min(), matrix.max()
    for limits in map(np.iinfo, (np.uint8, np.int16, np.int32)):
        if limits.min <= min_value and max_value <= limits.max:
            matrix = (
                downcast
                if ((downcast := matrix.astype(limits.dtype)) == matrix).all()
                else matrix
            )
            break
    rows = np.insert(
        np.ascontiguousarray(matrix).view(np.uint8), 0, ord(matrix.dtype.char), axis=1
    )
    return pa.Array.from_buffers(
        pa.binary(rows.shape[1]), len(rows), [None, pa.py_buffer(rows)]
    ).cast(pa.binary())


def from_bytes(values: pa.Array) -> np.ndarray:
    """Deserialize one or more ``to_bytes`` values into a matrix, promoting them to a common dtype."""

    def to_byte_matrix(array: pa.Array) -> np.ndarray:
        offsets = np.frombuffer(array.buffers()[1], np.int32)[array.offset :]
        return np.frombuffer(array.buffers()[2], np.uint8)[
            offsets[0] : offsets[len(array)]
        ].reshape(len(array), -1)

    type_codes = to_byte_matrix(pc.binary_slice(values, 0, 1))[:, 0]
    parts = {
        code: to_byte_matrix(values.filter(type_codes == code))[:, 1:].view(chr(code))
        for code in np.unique(type_codes)
    }
    matrix = np.empty(
        (len(values), parts[type_codes[0]].shape[1]), np.result_type(*parts.values())
    )
    for code, part in parts.items():
        matrix[type_codes == code] = part
    return matrix


def vector_bytes(vector_column: Column | str, dim: int) -> Column:
    """Serialize an array column with ``to_bytes``. Useful for vectors that are shuffled and read many times."""
    return map_vectors(vector_column, dim, to_bytes, "binary")


def map_vectors(
    vector_column: Column | str,
    dim: int,
    func: Callable[[np.ndarray], BatchResult],
    return_type: str,
) -> Column:
    """Apply ``func`` to matrices of vectors. It must return one value of Spark type ``return_type`` per row.

    Vectors that are null, have the wrong dimension or contain non-finite values produce null and
    are never passed to ``func``.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(vectors):
        results = [
            apply_to_chunk(chunk) for chunk in split_batch(vectors, len(vectors) * dim)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    def apply_to_chunk(vectors):
        has_expected_dim = pc.equal(vectors.value_lengths(), dim).fill_null(False)
        values = (
            vectors.filter(has_expected_dim)
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, dim)
        )
        is_valid = has_expected_dim.to_numpy(zero_copy_only=False)
        if values.dtype.kind == "f":
            is_finite = np.isfinite(values).all(axis=1)
            values, is_valid[np.flatnonzero(is_valid)] = values[is_finite], is_finite
        if not len(values):
            return pa.nulls(len(vectors), arrow_type)
        results = to_arrow(func(values.astype(np.float64, copy=False))).cast(arrow_type)
        if len(results) != len(values):
            raise ValueError(
                f"the function returned {len(results)} rows for a batch of {len(values)}"
            )
        return (
            results
            if is_valid.all()
            else results.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))
        )

    return arrow_udf(apply, spark_type)(vector_column)


def extend_schema(df: DataFrame, kept: Sequence[str], extra_ddl: str) -> StructType:
    """Build a nullable schema from the ``kept`` columns of ``df``, followed by the fields in ``extra_ddl``."""
    return StructType(
        [*(df.schema[name] for name in kept), *StructType.fromDDL(extra_ddl)]
    ).toNullable()


def dense_codes(columns: Iterable[pa.ChunkedArray]) -> np.ndarray:
    """Factorize the rows of ``columns`` into zero-based integer codes, in order of first appearance."""

    def encode(values: pa.Array) -> np.ndarray:
        return (
            pc.dictionary_encode(values, null_encoding="encode")
            .indices.to_numpy()
            .astype(np.int64)
        )

    row_codes, *remaining = [encode(column.combine_chunks()) for column in columns]
    for codes in remaining:
        row_codes = encode(pa.array(row_codes << 32 | codes))
    return row_codes


def group_starts(table: pa.Table | pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of rows with equal keys. Keys must not be null."""
    is_start = np.arange(table.num_rows) == 0
    for key in keys:
        is_start[1:] |= pc.not_equal(table[key][1:], table[key][:-1]).to_numpy(
            zero_copy_only=False
        )
    return np.flatnonzero(is_start)


def iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Yield (key values, batch slices) for each run of rows with equal keys, without materializing a whole group."""
    slices = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise([*group_starts(batch, keys), len(batch)])
    )
    return groupby(slices, lambda rows: tuple(rows[key][0].as_py() for key in keys))


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    func: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Call ``func(table, starts)`` on tables of complete, sorted groups that begin at the offsets in ``starts``.

    Small groups are batched into one call so that ``func`` can vectorize across them. The caller must
    ensure that group sizes are bounded.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    rows_per_call = ROWS_PER_CALL

    def process_groups(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks()
        result = func(table, group_starts(table, keys))
        return result.select(arrow_schema.names).cast(arrow_schema).to_batches()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            last_start = int(group_starts(batch, keys)[-1])
            if last_start and sum(map(len, buffer)) + last_start >= rows_per_call:
                yield from process_groups([*buffer, batch[:last_start]])
                buffer = [batch[last_start:]]
            else:
                buffer.append(batch)
        if buffer:
            yield from process_groups(buffer)

    partitioned_df = df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    return partitioned_df.sortWithinPartitions(*keys, *order).mapInArrow(
        process_partition, schema
    )
