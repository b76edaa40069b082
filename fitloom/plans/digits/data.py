"""Image readers and model loaders shared by the digit jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, flatten, lit, map_from_arrays
from pyspark.sql.types import ArrayType, DataType, StructType

from fitloom.functions.tensors import is_complete, quantize, reshape
from fitloom.operators.encoder import ConvEncoder
from fitloom.operators.mixture import GaussianMixtureModel
from fitloom.operators.partitioning import spread
from fitloom.operators.pca import Projection
from fitloom.sources.arrow_dataset import Dataset, is_dataset
from fitloom.sources.folders import Folder, Location
from fitloom.sources.images import decode_grey_png
from fitloom.sources.models import ModelStore
from fitloom.sources.stored import StoredTable
from fitloom.sources.tables import read_table

IMAGE_SIZE = 28
NUM_PIXELS = IMAGE_SIZE * IMAGE_SIZE
SEED = 123

# Common image column names in dataset folders, ordered from cheapest to most expensive to read.
IMAGE_COLUMNS = ("pixels", "image1D", "image2D", "image")

# Saved models for each clustering route: (reducer name, reducer class, mixture name).
ROUTES = {
    "pca": ("digit_pca", Projection, "digit_gmm"),
    "encoder": ("digit_encoder", ConvEncoder, "encoder_gmm"),
}


@dataclass(frozen=True)
class Clusterer:
    """A dimensionality reducer that maps pixels to embeddings, and a Gaussian mixture over those embeddings."""

    reducer: Projection | ConvEncoder
    mixture: GaussianMixtureModel

    def prediction(self, pixels: Column | str = "pixels") -> Column:
        return self.mixture.prediction(self.reducer.code(pixels))

    def cluster(self) -> Column:
        return self.prediction()["cluster"]

    def save(self, store: ModelStore, route: str, config: Mapping[str, Any]) -> None:
        reducer_name, _, mixture_name = ROUTES[route]
        store.save({reducer_name: self.reducer, mixture_name: self.mixture}, config)


def load_reducer(
    spark: SparkSession, data_dir: Location, models: Location | None, route: str = "pca"
) -> Projection | ConvEncoder:
    reducer_name, reducer_class, _ = ROUTES[route]
    return ModelStore.for_input(spark, data_dir, models).load(
        reducer_name, reducer_class, inputs=NUM_PIXELS
    )


def load_clusterer(
    spark: SparkSession, data_dir: Location, models: Location | None, route: str = "pca"
) -> Clusterer:
    """Load a route's reducer and mixture, validating that the mixture matches the embedding dimension."""
    reducer = load_reducer(spark, data_dir, models, route)
    store = ModelStore.for_input(spark, data_dir, models)
    return Clusterer(
        reducer,
        store.load(
            ROUTES[route][2],
            GaussianMixtureModel,
            dimensions=reducer.sizes["dimensions"],
        ),
    )


def read_images(
    spark: SparkSession, data_dir: Location, split: str | None = None
) -> DataFrame:
    """Read the images, optionally filtered to one split.

    ``data_dir`` may be a data folder, the output of ``digit_ingest``, or an Arrow dataset folder from any tool.
    """
    if is_dataset(spark, data_dir):
        return _read_dataset_images(Dataset(spark, data_dir), split)
    if (ingested := StoredTable(Folder(spark, data_dir) / "images")).exists:
        images = ingested.read().select(
            col("scan_id").alias("image_id"), "split", "label", "pixels"
        )
    else:
        images = read_table(spark, data_dir, "digit_images")
    return images.filter(col("split") == split) if split else images


def _read_dataset_images(dataset: Dataset, split: str | None) -> DataFrame:
    """Read dataset images, generating sequential IDs in split order if there is no ID column. Labels are optional."""
    if split and split not in dataset.splits:
        return _read_dataset_images(dataset, None).limit(0)
    features = dataset.features(split)
    if not (
        image_column := next((name for name in IMAGE_COLUMNS if name in features), None)
    ):
        raise ValueError(f"the dataset has none of the columns {IMAGE_COLUMNS}")
    columns = [name for name in ("image_id", "label", image_column) if name in features]
    df = dataset.read(split, columns, "place", split_column="split")
    if "image_id" not in features:
        split_sizes = dataset.sizes()
        split_offsets = map_from_arrays(
            lit(list(split_sizes)), lit([0, *accumulate(split_sizes.values())][:-1])
        )
        df = df.withColumn("image_id", split_offsets[col("split")] + col("place"))
    label = (
        (col("label") if "label" in features else lit(None)).cast("int").alias("label")
    )
    pixels = flatten_pixels(df[image_column], df.schema[image_column].dataType).alias(
        "pixels"
    )
    return df.select("image_id", "split", label, pixels)


def flatten_pixels(image: Column, data_type: DataType) -> Column:
    """Return a flat pixel array from a flat or nested array, PNG bytes, or a struct with a PNG in ``bytes``."""
    if isinstance(data_type, ArrayType):
        return (
            flatten_pixels(flatten(image), data_type.elementType)
            if isinstance(data_type.elementType, ArrayType)
            else image
        )
    return decode_grey_png(
        image["bytes"] if isinstance(data_type, StructType) else image, IMAGE_SIZE
    )["pixels"]


def is_valid_image() -> Column:
    return is_complete("pixels", NUM_PIXELS)


def read_valid_images(
    spark: SparkSession, data_dir: Location, split: str | None = None
) -> DataFrame:
    """Read the images with no missing pixels, partitioned across the available cores."""
    return spread(read_images(spark, data_dir, split).filter(is_valid_image()))


def with_quantised_image(
    df: DataFrame, intensities: Column | str, output_column: str
) -> DataFrame:
    """Add a column with the floating-point intensities quantised to 8 bits and reshaped into a 2D image."""
    return df.withColumn(output_column, quantize(intensities)).withColumn(
        output_column, reshape(output_column, (IMAGE_SIZE, IMAGE_SIZE))
    )
