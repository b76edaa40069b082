"""Readers for the corpus tables, and helpers for DataFrames with arbitrary extra columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, struct

from fitloom.sources.folders import Folder, Location
from fitloom.sources.tables import create_local_dataframe, table_path


def read_documents(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Read the documents table: doc_id, text, lang, source and any extra columns."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Read doc_id and quality (0 or 1) for labeled documents. Returns no rows if the table does not exist."""
    if not Folder(spark, table_path(data_dir, "labels")).exists():
        return create_local_dataframe(spark, [], "doc_id bigint, quality int")
    return spark.read.parquet(table_path(data_dir, "labels")).select(
        "doc_id", "quality"
    )


def read_embeddings(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Read vec_id and embedding from the embeddings table."""
    return spark.read.parquet(table_path(data_dir, "embeddings")).select(
        "vec_id", "embedding"
    )


def read_benchmark(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Read item_id and text for the benchmark passages used in model evaluation."""
    return spark.read.parquet(table_path(data_dir, "benchmark")).select(
        "item_id", "text"
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of doc_id as a string, modulo ``num_folds``, is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def pack_row_struct(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct to avoid name collisions. Unpack with ``select("row.*")``."""
    return df.select(
        struct("*").alias("row"),
        *[value.alias(name) for name, value in working_columns.items()],
    )
