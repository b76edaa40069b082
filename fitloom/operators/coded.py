"""Matrix multiplication on compressed features, without decompressing them (Elgohary et al., VLDB 2016).

Low-cardinality columns are co-coded: one byte per row indexes a small lookup table of their value combinations.
Products are computed on that table and then looked up, so the cost per row scales with the number of tables, not
columns. Dictionaries are built per block, and high-cardinality columns are left uncompressed.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np

from fitloom.operators.packing import (
    MAX_DICTIONARY_SIZE,
    ColumnDictionaries,
    build_dictionaries,
    prune_dictionaries,
)

# Buffer this many elements per block before encoding, so that the lookup tables are small relative to the codes.
CODED_NUMBERS = 2**19


def code_blocks(matrices: Iterable[np.ndarray]) -> Iterator[tuple]:
    """Encode matrices as ``EncodedRows`` constructor arguments. The last column is the target."""
    buffer, size = [], 0
    for matrix in matrices:
        buffer.append(matrix)
        if (size := size + matrix.size) >= CODED_NUMBERS:
            yield _encode_block(np.vstack(buffer))
            buffer, size = [], 0
    if buffer:
        yield _encode_block(np.vstack(buffer))


def _encode_block(matrix: np.ndarray) -> tuple:
    features = np.asfortranarray(matrix[:, :-1])
    target = matrix[:, -1].copy()
    dictionaries = prune_dictionaries(build_dictionaries(features), len(features))
    groups = []
    for indices in _group_encoded_columns(dictionaries):
        values = [dictionaries[i] for i in indices]
        codes = [np.searchsorted(dictionaries[i], features[:, i]) for i in indices]
        table = np.stack(np.meshgrid(*values, indexing="ij"), axis=-1).reshape(
            -1, len(indices)
        )
        groups.append(
            (
                np.array(indices),
                table,
                np.ravel_multi_index(codes, [*map(len, values)]).astype(np.uint8),
            )
        )
    raw_cols = np.flatnonzero([values is None for values in dictionaries])
    return (
        groups,
        raw_cols,
        features.T[raw_cols],
        target.astype(bool) if np.isin(target, (0, 1)).all() else target,
    )


def _group_encoded_columns(dictionaries: ColumnDictionaries) -> list[list[int]]:
    """Group consecutive encoded columns so that each group's value combinations fit in a byte.

    A constant column counts as two values, which bounds the group size.
    """
    groups, combinations = [], math.inf
    for i, values in enumerate(dictionaries):
        if values is not None:
            if (
                combinations := combinations * (cardinality := max(2, len(values)))
            ) > MAX_DICTIONARY_SIZE:
                groups.append([])
                combinations = cardinality
            groups[-1].append(i)
    return groups


class EncodedRows:
    """Compressed features ``x`` and their ``target``. Supports ``x @ vector``, ``weights @ x.T`` and ``grads @ x``."""

    # Make NumPy defer to this class for products with an array.
    __array_ufunc__ = None

    def __init__(
        self,
        groups: list[tuple],
        raw_cols: np.ndarray,
        raw_values: np.ndarray,
        target: np.ndarray,
    ):
        self._groups = [
            (indices, table, codes.astype(np.intp)) for indices, table, codes in groups
        ]
        self._others = raw_cols
        self._plain = raw_values
        self.target = target.astype(np.float64, copy=False)
        self._width = len(raw_cols) + sum(len(indices) for indices, _, _ in groups)

    def __len__(self) -> int:
        return len(self.target)

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        weights = weights.T
        result = (
            weights[..., self._others] @ self._plain
            if len(self._others) or not self._groups
            else 0.0
        )
        for indices, table, codes in self._groups:
            result += (weights[..., indices] @ table.T).take(
                codes, axis=-1, mode="clip"
            )
        return result.T

    def __rmatmul__(self, grads: np.ndarray) -> np.ndarray:
        result = np.empty((*grads.shape[:-1], self._width))
        result[..., self._others] = grads @ self._plain.T
        for result_row, grad_row in zip(np.atleast_2d(result), np.atleast_2d(grads)):
            for indices, table, codes in self._groups:
                result_row[indices] = np.bincount(codes, grad_row, len(table)) @ table
        return result

    @property
    def T(self) -> _TransposedView:
        return _TransposedView(self)


class _TransposedView:
    __array_ufunc__ = None

    def __init__(self, rows: EncodedRows):
        self._rows = rows

    def __rmatmul__(self, weights: np.ndarray) -> np.ndarray:
        return (self._rows @ weights.T).T
