"""Assign digit images to clusters using saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, exp, posexplode

from fitloom.operators.cluster_quality import label_clusters
from fitloom.operators.partitioning import spread
from fitloom.plans.digits.data import (
    ROUTES,
    Clusterer,
    load_clusterer,
    read_images,
    read_valid_images,
)
from fitloom.sources.folders import Location, get_results_folder
from fitloom.sources.models import ModelStore


def gmm_predict(
    spark: SparkSession,
    data_dir: Location,
    *,
    models: Location | None = None,
    route: str = "pca",
) -> DataFrame:
    """Return each image's most probable cluster and log likelihood, or nulls if the image is incomplete."""
    prediction = load_clusterer(spark, data_dir, models, route).prediction()
    scored = spread(read_images(spark, data_dir)).select(
        "image_id", prediction.alias("prediction")
    )
    return scored.select("image_id", "prediction.cluster", "prediction.log_likelihood")


def publish_cluster_models(
    spark: SparkSession,
    data_dir: Location,
    results_dir: Location | None = None,
    *,
    models: Location | None = None,
) -> DataFrame:
    """Validate both routes' models, save them to a model table, and cluster all valid images with the saved copies."""
    store = ModelStore.in_results(
        get_results_folder(spark, results_dir, "publish_cluster_models")
    )
    for route in ROUTES:
        load_clusterer(spark, data_dir, models, route).save(
            store, route, {"route": route}
        )
    cluster_columns = {
        f"{route}_cluster": load_clusterer(
            spark, data_dir, store.folder, route
        ).cluster()
        for route in ROUTES
    }
    return (
        read_valid_images(spark, data_dir)
        .withColumns(cluster_columns)
        .select("image_id", *cluster_columns)
    )


def _predict_memberships(
    spark: SparkSession, data_dir: Location, models: Location | None
) -> DataFrame:
    clusterer = load_clusterer(spark, data_dir, models)
    memberships = clusterer.mixture.memberships(clusterer.reducer.code("pixels")).alias(
        "memberships"
    )
    return (
        read_valid_images(spark, data_dir)
        .select("image_id", memberships)
        .select("image_id", "memberships.*")
    )


def gmm_responsibilities(
    spark: SparkSession, data_dir: Location, *, models: Location | None = None
) -> DataFrame:
    """Return the log density and responsibility for each (image, component) pair."""
    pairs = posexplode(arrays_zip("log_density", "responsibility")).alias(
        "component", "pair"
    )
    return (
        _predict_memberships(spark, data_dir, models)
        .select("image_id", pairs)
        .select("image_id", "component", "pair.*")
    )


def component_densities(
    spark: SparkSession, data_dir: Location, *, models: Location | None = None
) -> DataFrame:
    """Return each image's unweighted Gaussian density and log density under every component."""
    densities = gmm_responsibilities(spark, data_dir, models=models).drop(
        "responsibility"
    )
    return densities.withColumn("density", exp("log_density"))


def soft_assignments(
    spark: SparkSession, data_dir: Location, *, models: Location | None = None
) -> DataFrame:
    """Return each image's responsibilities as a feature vector."""
    return _predict_memberships(spark, data_dir, models).select(
        "image_id", col("responsibility").alias("responsibilities")
    )


def match_clusters_to_labels(
    spark: SparkSession, data_dir: Location, clusterer: Clusterer
) -> DataFrame:
    """Apply ``label_clusters`` to the labelled training images."""
    labelled = read_valid_images(spark, data_dir, "train").filter(
        col("label").isNotNull()
    )
    return label_clusters(
        labelled.select("label", clusterer.cluster().alias("cluster")),
        "label",
        "cluster",
    )


def cluster_label_map(
    spark: SparkSession, data_dir: Location, *, models: Location | None = None
) -> DataFrame:
    """Map each digit to the most frequent cluster among its training images. Digits may share a cluster."""
    return match_clusters_to_labels(
        spark, data_dir, load_clusterer(spark, data_dir, models)
    ).withColumnRenamed("n", "n_images")
