"""Digit image ingestion and export: decode input files, and read and write dataset folders with named splits."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, md5
from pyspark.sql.types import StructType

from fitloom.functions.tensors import reshape
from fitloom.operators.partitioning import reliable_checkpoint
from fitloom.plans.digits.data import (
    IMAGE_SIZE,
    flatten_pixels,
    is_valid_image,
    read_images,
)
from fitloom.sources.arrow_dataset import (
    Dataset,
    is_dataset,
    read_dataset,
    write_dataset,
)
from fitloom.sources.arrow_dataset.features import arrow_type_to_feature
from fitloom.sources.folders import Location, get_results_folder
from fitloom.sources.images import decode_grey_png, read_image_folder
from fitloom.sources.parquet_splits import read_parquet_splits
from fitloom.sources.reports import log
from fitloom.sources.stored import StoredTable
from fitloom.sources.tables import create_local_dataframe, read_table

GREYSCALE_ARRAY_TYPE = pa.list_(pa.uint8())
PIXEL_FEATURES = {
    "image1D": arrow_type_to_feature(GREYSCALE_ARRAY_TYPE),
    "image2D": arrow_type_to_feature(pa.list_(pa.list_(GREYSCALE_ARRAY_TYPE))),
}


def decode_scans(scans: DataFrame) -> DataFrame:
    """Decode each scan's ``png`` column into ``status`` and ``pixels``."""
    decoded = scans.select(
        "scan_id", "split", "label", decode_grey_png("png", IMAGE_SIZE).alias("image")
    )
    return decoded.select("scan_id", "split", "label", "image.*")


def decode_images(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Deduplicate and decode the scans to validate a batch without writing any output."""
    return decode_scans(
        read_table(spark, data_dir, "digit_scans").dropDuplicates(["scan_id"])
    )


def digit_ingest(
    spark: SparkSession,
    data_dir: Location,
    results_dir: Location | None = None,
    *,
    files: Location | None = None,
) -> DataFrame:
    """Decode incoming scans into the ``images`` table, partitioned by split, and quarantine invalid scans.

    Reads the folder ``files`` (``<split>/<label>/<name>``) if given, otherwise the scans table. Scans that
    were already ingested are skipped, so reruns are idempotent. Returns the images and rejected scans
    from all batches so far. A rejected scan that is later resubmitted as a valid file counts as an image.
    """
    scans = (
        read_image_folder(spark, files)
        if files
        else read_table(spark, data_dir, "digit_scans")
    )
    results = get_results_folder(spark, results_dir, "digit_ingest")
    images_table = StoredTable(results / "images", partition_by=["split"])
    rejected_table = StoredTable(results / "rejected", keys=["scan_id"])
    scans = scans.dropDuplicates(["scan_id"])
    if images_table.exists:
        scans = scans.join(images_table.read(), "scan_id", "left_anti")
    decoded = reliable_checkpoint(decode_scans(scans))
    is_valid = col("status") == "ok"
    rejected_table.add(decoded.filter(~is_valid).drop("pixels"))
    images_table.add(
        decoded.filter(is_valid)
        .drop("status")
        .withColumn("grid", reshape("pixels", (1, IMAGE_SIZE, IMAGE_SIZE)))
    )

    # An empty partition value is read back as null.
    ingested = images_table.read().fillna({"split": ""})
    split_counts = dict(ingested.groupBy("split").count().collect())
    results.write_json(
        "dataset.json", {"schema": ingested.schema.jsonValue(), "splits": split_counts}
    )
    still_rejected = rejected_table.read().join(ingested, "scan_id", "left_anti")
    all_scans = ingested.withColumn("status", lit("ok")).unionByName(
        still_rejected, allowMissingColumns=True
    )
    return all_scans.select(*decoded.columns, "grid")


def reshape_images(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Reshape each valid image to [channel][row][column], the layout that convolutional models expect."""
    images = read_images(spark, data_dir).filter(is_valid_image())
    return images.select(
        "image_id", reshape("pixels", (1, IMAGE_SIZE, IMAGE_SIZE)).alias("grid")
    )


def write_splits(
    spark: SparkSession, data_dir: Location, results_dir: Location | None = None
) -> DataFrame:
    """Export all images to the Arrow dataset folder ``dataset`` and return the row count per split."""
    folder = get_results_folder(spark, results_dir, "write_splits") / "dataset"
    return create_local_dataframe(
        spark,
        write_dataset(read_images(spark, data_dir), folder).items(),
        "split string, n bigint",
    )


def scan_dataset(
    spark: SparkSession,
    data_dir: Location,
    *,
    split: str = "test",
    columns: Sequence[str] = ("image_id", "label", "pixels"),
    where: str | None = None,
) -> DataFrame:
    """Read selected columns from one split of an Arrow dataset folder, optionally filtered by a SQL predicate."""
    return read_dataset(spark, data_dir, split, columns, where=where)


def digit_folder_ingest(
    spark: SparkSession,
    data_dir: Location,
    results_dir: Location | None = None,
    *,
    image_column: str = "image",
) -> DataFrame:
    """Decode a downloaded image dataset and write it, with pixel arrays, to the dataset folder ``results_dir``.

    ``data_dir`` holds numbered Parquet files per split, or is a dataset folder itself. All rows and columns are
    preserved, as is row order. The flat ``image1D`` and nested ``image2D`` columns are added as uint8 arrays, and are
    null for any file that isn't a valid 28x28 greyscale PNG. An existing dataset is overwritten in a single commit.

    Returns each written row's index, label, path, checksum and pixels, for validating the output against its source.
    """
    if is_dataset(spark, data_dir):
        source = Dataset(spark, data_dir)
        df = source.read(place="_place", split_column="_split")
        splits = source.splits
        features = source.features()
    else:
        (df, splits), features = (
            read_parquet_splits(spark, data_dir, "_split", "_place"),
            {},
        )
    if image_column not in df.columns:
        raise ValueError(f"the source has no column '{image_column}'")
    image_type = df.schema[image_column].dataType
    df = df.withColumn("image1D", flatten_pixels(df[image_column], image_type))
    df = df.withColumn("image2D", reshape("image1D", (1, IMAGE_SIZE, IMAGE_SIZE)))

    results = get_results_folder(spark, results_dir, "digit_folder_ingest")
    split_counts = write_dataset(
        df,
        results,
        "_split",
        place="_place",
        features=features | PIXEL_FEATURES,
        splits=splits,
    )
    output_dataset = Dataset(spark, results)
    total_count = sum(split_counts.values())
    failed_count = output_dataset.count_nulls("image1D")
    results.write_json(
        "ingest_report.json",
        {"splits": split_counts, "images": total_count, "without_pixels": failed_count},
    )
    log.info(
        "%d of %d images got no pixels; the dataset is in %s",
        failed_count,
        total_count,
        results.path,
    )

    is_struct = isinstance(image_type, StructType)
    image = col(image_column)
    label = col("label") if "label" in df.columns else lit(None)
    return output_dataset.read(place="_place", split_column="_split").select(
        col("_split").alias("split"),
        col("_place").alias("place"),
        label.try_cast("int").alias("label"),
        (
            image["path"]
            if is_struct and "path" in image_type.names
            else lit(None).cast("string")
        ).alias("path"),
        md5(image["bytes"] if is_struct else image).alias("bytes_md5"),
        col("image1D").alias("pixels"),
        col("image2D").alias("grid"),
    )
