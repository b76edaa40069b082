"""Lossless dictionary encoding for matrices that are read or transferred many times.

A low-cardinality column is stored as one byte per row, the value's dictionary index. Other columns are left unencoded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

MAX_DICTIONARY_SIZE = 256

# Above this width, the cost of decoding every column on every pass outweighs the space saved.
MAX_ENCODED_WIDTH = 64

# The sorted distinct values of each column, or None for an unencoded column.
ColumnDictionaries = list[np.ndarray | None]


def build_dictionaries(matrix: np.ndarray) -> ColumnDictionaries:
    """Build per-column dictionaries, checking the leading rows first to avoid sorting most high-cardinality columns."""
    return [
        (
            None
            if _distinct_if_low_cardinality(column[: 2 * MAX_DICTIONARY_SIZE]) is None
            else _distinct_if_low_cardinality(column)
        )
        for column in matrix.T
    ]


def merge_dictionaries(
    left: ColumnDictionaries, right: ColumnDictionaries
) -> ColumnDictionaries:
    pairs = zip(left, right, strict=True)
    return [
        (
            None
            if a is None or b is None
            else _distinct_if_low_cardinality(np.concatenate([a, b]))
        )
        for a, b in pairs
    ]


def prune_dictionaries(
    dictionaries: ColumnDictionaries, num_rows: int
) -> ColumnDictionaries:
    """Discard the dictionaries of columns whose values are mostly distinct."""
    return [
        None if dictionary is None or 2 * len(dictionary) > num_rows else dictionary
        for dictionary in dictionaries
    ]


def dictionary_encode(
    matrix: np.ndarray, dictionaries: ColumnDictionaries
) -> tuple[np.ndarray, np.ndarray]:
    """Return the dictionary codes and the unencoded columns. Each dictionary must contain all of its column's values."""
    encoded_indices = [
        index for index, dictionary in enumerate(dictionaries) if dictionary is not None
    ]
    codes = np.empty((len(matrix), len(encoded_indices)), np.uint8)
    for column, index in zip(codes.T, encoded_indices):
        column[:] = np.searchsorted(dictionaries[index], matrix[:, index])
    return codes, np.ascontiguousarray(np.delete(matrix, encoded_indices, axis=1))


def dictionary_decode(
    codes: np.ndarray, unencoded: np.ndarray, dictionaries: ColumnDictionaries
) -> np.ndarray:
    """Reconstruct the original matrix in column-major order."""
    columns = np.empty((len(dictionaries), len(codes)))
    encoded_cols = iter(codes.T)
    unencoded_cols = iter(unencoded.T)
    for column, dictionary in zip(columns, dictionaries):
        if dictionary is None:
            column[:] = next(unencoded_cols)
        else:
            dictionary.take(next(encoded_cols), out=column, mode="clip")
    return columns.T


def compact(matrix: np.ndarray) -> np.ndarray | tuple:
    """Compress a matrix to a self-contained form: uint8 if lossless, otherwise dictionary-encoded if worthwhile."""
    if (
        matrix.min() >= 0
        and matrix.max() <= 255
        and ((as_bytes := matrix.astype(np.uint8)) == matrix).all()
    ):
        return as_bytes
    if matrix.shape[1] > MAX_ENCODED_WIDTH:
        return matrix
    dictionaries = prune_dictionaries(build_dictionaries(matrix), len(matrix))
    if all(dictionary is None for dictionary in dictionaries):
        return np.asfortranarray(matrix)
    return (
        *map(np.asfortranarray, dictionary_encode(matrix, dictionaries)),
        dictionaries,
    )


def expand(
    compressed: np.ndarray | tuple, max_rows: int, max_elements: int
) -> Iterator[np.ndarray]:
    """Decompress a ``compact`` matrix into row blocks. Narrow blocks are column-major for NumPy vectorisation."""
    matrix = (
        dictionary_decode(*compressed) if isinstance(compressed, tuple) else compressed
    )
    rows_per_block = max(1, min(max_rows, max_elements // matrix.shape[1]))
    order = "C" if matrix.shape[1] > MAX_ENCODED_WIDTH else "F"
    for block in np.array_split(matrix, math.ceil(len(matrix) / rows_per_block)):
        yield (
            block
            if block.dtype == np.float64
            else block.astype(np.float64, order=order)
        )


def _distinct_if_low_cardinality(values: np.ndarray) -> np.ndarray | None:
    distinct = np.unique(values)
    return distinct if len(distinct) <= MAX_DICTIONARY_SIZE else None
