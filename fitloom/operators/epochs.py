"""Training rows and their keys, cached as compact chunks for gradient descent that reshuffles every epoch."""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame

from fitloom.functions.tensors import indexed_column_names
from fitloom.operators.arrow import split_batch, to_matrix
from fitloom.operators.blocks import summarize
from fitloom.operators.digests import key_bytes
from fitloom.operators.packing import (
    ColumnDictionaries,
    build_dictionaries,
    merge_dictionaries,
    dictionary_encode,
    prune_dictionaries,
)
from fitloom.sources.scratch import create_scratch_folder

CHUNK_BYTES = 2**24

# Coalescing whole files can skew partitions by 2x, causing stragglers in every epoch. Repartition above this row count.
UNEVEN_ROWS = 2_000_000

# Parallel arrays with one entry per row.
Chunk = Sequence[np.ndarray]


@dataclass(frozen=True)
class KeyedRows:
    """Chunks of row keys (``digests.key_bytes``) and values, encoded with the dictionaries in ``levels``."""

    chunks: RDD[Chunk]
    levels: ColumnDictionaries
    count: int


@contextmanager
def keyed_rows(
    rows: DataFrame, key: str, columns: Sequence[Column | str]
) -> Iterator[KeyedRows]:
    """Cache the rows in one partition per core. A lost executor's partitions are re-read from the shared folder."""
    spark = rows.sparkSession
    value_cols = indexed_column_names("value", len(columns))
    folder = create_scratch_folder(spark)
    try:
        rows = folder.store(rows.select(key, *columns).toDF("key", *value_cols))
        summary = summarize(
            rows,
            value_cols,
            lambda block: (len(block), build_dictionaries(block)),
            lambda left, right: (
                left[0] + right[0],
                merge_dictionaries(left[1], right[1]),
            ),
        )
        if summary is None:
            raise ValueError("there are no training rows")
        num_rows = summary[0]
        dictionaries = prune_dictionaries(summary[1], summary[0])
        rows, num_cores = (
            rows.select(key_bytes("key").alias("key"), *value_cols),
            spark.sparkContext.defaultParallelism,
        )
        if num_rows > UNEVEN_ROWS:
            packed_df = rows.mapInArrow(
                _make_batch_packer(dictionaries), "chunk binary"
            ).repartition(num_cores)
        else:
            packed_df = rows.coalesce(num_cores).mapInArrow(
                _make_batch_packer(dictionaries), "chunk binary"
            )
        chunks = packed_df.rdd.map(lambda row: pickle.loads(row.chunk))
        with held(
            chunks.mapPartitions(
                lambda partition: coalesce_chunks(partition, CHUNK_BYTES)
            )
        ) as chunks:
            yield KeyedRows(chunks, dictionaries, num_rows)
    finally:
        folder.remove()


@contextmanager
def held(items: RDD) -> Iterator[RDD]:
    """Persist an RDD. On exit, unpersist it and delete its shuffle files rather than wait for garbage collection."""
    try:
        yield items.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        items.unpersist().cleanShuffleDependencies(blocking=True)


def concat_chunks(chunks: Iterable[Chunk]) -> Chunk:
    return [np.concatenate(arrays) for arrays in zip(*chunks)]


def taken(chunk: Chunk, places: np.ndarray) -> Chunk:
    return [array.take(places, axis=0) for array in chunk]


def coalesce_chunks(
    chunks: Iterable[Chunk], target_bytes: int, target_rows: float = math.inf
) -> Iterator[Chunk]:
    """Concatenate consecutive chunks until they reach ``target_bytes`` or ``target_rows``."""
    buffer, num_bytes, num_rows = [], 0, 0
    for chunk in chunks:
        buffer.append(chunk)
        num_bytes = num_bytes + sum(array.nbytes for array in chunk)
        num_rows = num_rows + len(chunk[0])
        if num_bytes >= target_bytes or num_rows >= target_rows:
            yield _drain_chunks(buffer)
            num_bytes, num_rows = 0, 0
    if buffer:
        yield _drain_chunks(buffer)


def _drain_chunks(parts: list[Chunk]) -> Chunk:
    """Concatenate ``parts`` into one chunk and clear the list, so that the rows aren't held in memory twice."""
    chunk = parts[0] if len(parts) == 1 else concat_chunks(parts)
    parts.clear()
    return chunk


def _make_batch_packer(dictionaries: ColumnDictionaries):
    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, *values in (
            part.columns
            for batch in batches
            for part in split_batch(batch, len(batch) * len(dictionaries))
        ):
            chunk = keys.to_numpy(zero_copy_only=False).astype("S"), *dictionary_encode(
                to_matrix(values), dictionaries
            )
            yield pa.record_batch({"chunk": [pickle.dumps(chunk)]})

    return pack_batches
