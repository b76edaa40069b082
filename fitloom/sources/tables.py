"""The input tables and their declared schemas.

A data folder holds one ``<name>.parquet`` per table, either a file or a folder of files.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitloom.sources.folders import Folder, Location

SCHEMAS = {
    "kernel_timings": (
        "timing_id bigint, mwg int, nwg int, kwg int, mdimc int, ndimc int, mdima int, ndimb int, kwi int, "
        "vwm int, vwn int, strm int, strn int, sa int, sb int, run_time double, index_level_0 bigint"
    ),
    "flower_samples": (
        "sample_id bigint, sepal_length double, sepal_width double, petal_length double, "
        "petal_width double, target int"
    ),
    "digit_images": "image_id bigint, split string, label int, pixels array<smallint>",
    "digit_scans": (
        "scan_id bigint, split string, label int, file_name string, png binary, scanned_at timestamp"
    ),
    "agent_runs": (
        "run_id bigint, agent string, discount double, exploration_prob double, initial_q double, "
        "batch_size int, first_seq bigint, run_name string"
    ),
    "transitions": (
        "run_id bigint, seq bigint, episode_id bigint, t int, phase string, pos_bin int, vel_bin int, "
        "action int, reward double, next_pos_bin int, next_vel_bin int, terminal boolean, logged_at timestamp"
    ),
    "car_steps": (
        "run_id bigint, episode_id bigint, t int, phase string, pos float, vel float, action int, "
        "next_pos float, next_vel float, terminal boolean, logged_at timestamp"
    ),
    "pole_steps": (
        "run_id bigint, episode_id bigint, t int, phase string, obs array<float>, action int, "
        "reward double, terminal boolean, logged_at timestamp"
    ),
    "run_metrics": "run_id bigint, step bigint, metric string, reading double, logged_at timestamp",
    "saved_entries": "run_id bigint, trial int, entry_key string, entry_value double, saved_at timestamp",
    "decision_edges": (
        "process_id bigint, state_id bigint, action int, next_state_id bigint, prob double, reward double"
    ),
}


def table_path(data_dir: Location, name: str) -> str:
    return f"{os.fspath(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: Location, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def require_columns(
    spark: SparkSession, data_dir: Location, name: str, columns: Sequence[str]
) -> None:
    """Raise if the table's files are missing required columns, which the declared schema would read as nulls."""
    actual_columns = {
        column.lower()
        for column in spark.read.parquet(table_path(data_dir, name)).columns
    }
    if missing := [column for column in columns if column not in actual_columns]:
        raise ValueError(
            f"table {name} lacks {len(missing)} of {len(columns)} needed columns: {missing}"
        )


def stream_table(
    spark: SparkSession,
    data_dir: Location,
    name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if not Folder(spark, path).exists():
        raise FileNotFoundError(path)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a single-file path, but accepts a glob that matches only that file.
    escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
    return reader.parquet(f"{escaped_path[:-1]}[{escaped_path[-1]}]")


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from small driver-side data, passing it to the JVM without starting a Python task."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
