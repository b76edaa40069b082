"""Read downloaded datasets stored as numbered Parquet shards per split, with rows identified only by position."""

from __future__ import annotations

import re
from collections import Counter
from pathlib import PurePosixPath
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitloom.operators.partitioning import join_lookup
from fitloom.sources.folders import Folder, Location
from fitloom.sources.tables import create_local_dataframe


def read_parquet_splits(
    spark: SparkSession, path: Location, split_col: str, index_col: str
) -> tuple[DataFrame, list[str]]:
    """Return all rows, with added columns for the split and the zero-based index within it, and the split names.

    A file's split is inferred from its subfolder (``train/0.parquet``, ``split=train/0.parquet``), or otherwise from
    its file name prefix (``train-00000-of-00002.parquet``). Files within a split are ordered by shard number. Only
    per-file row counts are collected to the driver, and large files are still read by multiple tasks.
    """
    folder = Folder(spark, path)
    df = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet"
    ).parquet(folder.path)
    root = (
        _uri_to_path(folder.uri)
        if folder.is_folder()
        else _uri_to_path(folder.uri).parent
    )
    row_counts = dict(df.groupBy("_metadata.file_path").count().collect())
    offsets = []
    split_sizes = Counter()
    for uri in sorted(row_counts, key=_natural_sort_key):
        split = _parse_split_name(uri, root)
        offsets.append((uri, split, split_sizes[split]))
        split_sizes[split] += row_counts[uri]

    offsets_df = create_local_dataframe(
        spark, offsets, "_file string, _name string, _start bigint"
    )
    source_df = df.withColumns(
        {"_file": col("_metadata.file_path"), "_index": col("_metadata.row_index")}
    )
    new_cols = {split_col: col("_name"), index_col: col("_start") + col("_index")}
    indexed_df = (
        join_lookup(source_df, offsets_df, ["_file"])
        .withColumns(new_cols)
        .drop("_index", *offsets_df.columns)
    )
    return indexed_df, sorted({_parse_split_name(uri, root) for uri in df.inputFiles()})


def _uri_to_path(uri: str) -> PurePosixPath:
    return PurePosixPath(unquote(urlparse(uri).path))


def _parse_split_name(uri: str, root: PurePosixPath) -> str:
    first, *rest = _uri_to_path(uri).relative_to(root).parts
    return (
        unquote(first.removeprefix("split="))
        if rest
        else re.sub(r"(-\d.*)?\.parquet$", "", first)
    )


def _natural_sort_key(uri: str) -> list[int | str]:
    """Return a key that compares digits numerically, so file 9 sorts before file 10."""
    return [
        int(part) if i % 2 else part
        for i, part in enumerate(re.split(r"([0-9]+)", uri))
    ]
