"""Per-file min/max statistics for a key column, used to prune Parquet files without opening them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from fitloom.sources.folders import Folder

RANGES_FILE = "_ranges.json"


class KeyRange(NamedTuple):
    file: str
    lowest: int | str
    highest: int | str


def write_key_ranges(folder: Folder, key: StructField) -> None:
    """Compute each file's min and max key and store them alongside the data. Null keys are ignored."""
    if not isinstance(key.dataType, IntegralType | StringType):
        raise ValueError(
            f"files can't be ranged by {key.name}, which is neither an integer nor a string"
        )
    keys_df = (
        folder.spark.read.schema(StructType([key]))
        .parquet(folder.path)
        .filter(col(key.name).isNotNull())
    )
    ranges_df = keys_df.groupBy("_metadata.file_name").agg(
        F.min(key.name), F.max(key.name)
    )
    folder.write_json(RANGES_FILE, sorted(ranges_df.collect()))


def prune_files_by_keys(
    folders: Sequence[Folder], keys_df: DataFrame
) -> list[list[str]]:
    """Return, per folder, the paths of files whose range contains any of the keys. ``keys_df`` can be any size."""
    folder_ranges = [
        [KeyRange(*entry) for entry in folder.read_json(RANGES_FILE)]
        for folder in folders
    ]
    min_keys = np.array(
        [entry.lowest for ranges in folder_ranges for entry in ranges], object
    )
    max_keys = np.array(
        [entry.highest for ranges in folder_ranges for entry in ranges], object
    )

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_match = np.zeros(len(min_keys), bool)
        for batch in batches:
            sorted_keys = (
                batch.column(0).drop_null().sort().to_numpy(zero_copy_only=False)
            )
            is_match |= sorted_keys.searchsorted(
                max_keys, "right"
            ) > sorted_keys.searchsorted(min_keys)
        yield pa.record_batch({"number": np.flatnonzero(is_match)})

    matches = {
        index
        for (index,) in keys_df.mapInArrow(find_matches, "number bigint")
        .distinct()
        .collect()
    }
    indices = iter(range(len(min_keys)))
    return [
        [(folder / entry.file).path for entry in ranges if next(indices) in matches]
        for folder, ranges in zip(folders, folder_ranges)
    ]
