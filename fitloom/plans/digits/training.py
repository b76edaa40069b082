"""Fit clustering models to embeddings of the training images. Labels are never used for fitting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from fitloom.functions.tensors import vector_to_columns, indexed_column_names
from fitloom.operators.blocks import CachedBlocks
from fitloom.operators.encoder import ConvEncoder
from fitloom.operators.kmeans import Centroids, fit_kmeans, build_point_blocks
from fitloom.operators.mixture import evaluate_mixture, run_em, init_from_kmeans
from fitloom.operators.moments import group_covariances
from fitloom.operators.partitioning import spread
from fitloom.operators.pca import PcaFit, Projection, fit_pca
from fitloom.plans.digits.data import (
    SEED,
    Clusterer,
    is_valid_image,
    load_clusterer,
    load_reducer,
    read_images,
    read_valid_images,
)
from fitloom.plans.digits.evaluation import pixel_space_scores
from fitloom.sources.folders import Folder, Location, get_results_folder
from fitloom.sources.models import ModelStore
from fitloom.sources.reports import report_row_counts
from fitloom.sources.tables import create_local_dataframe


def digit_cluster_train_pca(
    spark: SparkSession,
    data_dir: Location,
    results_dir: Location | None = None,
    *,
    dimensions: int = 6,
    clusters: int = 10,
    iterations: int = 300,
    seed: int = SEED,
) -> DataFrame:
    """Fit PCA and a Gaussian mixture on its embeddings, and save both to a new dated folder."""
    projection = fit_pca_or_raise(
        read_valid_images(spark, data_dir, "train"), dimensions
    ).projection
    return _train(
        spark, data_dir, results_dir, "pca", projection, clusters, iterations, seed
    )


def digit_cluster_train_encoder(
    spark: SparkSession,
    data_dir: Location,
    results_dir: Location | None = None,
    *,
    models: Location | None = None,
    clusters: int = 10,
    iterations: int = 300,
    seed: int = SEED,
) -> DataFrame:
    """Fit a Gaussian mixture to the saved encoder's embeddings, and save both models to a new dated folder."""
    encoder = load_reducer(spark, data_dir, models, "encoder")
    return _train(
        spark, data_dir, results_dir, "encoder", encoder, clusters, iterations, seed
    )


def mixture_on_saved_projection(
    spark: SparkSession,
    data_dir: Location,
    results_dir: Location | None = None,
    *,
    models: Location | None = None,
    clusters: int = 10,
    iterations: int = 100,
    seed: int = SEED,
) -> DataFrame:
    """Fit a new mixture, reusing the saved projection so that previously stored embeddings stay valid."""
    projection = load_reducer(spark, data_dir, models)
    return _train(
        spark, data_dir, results_dir, "pca", projection, clusters, iterations, seed
    )


def fit_pca_or_raise(images: DataFrame, dimensions: int) -> PcaFit:
    if fit := fit_pca(images, "pixels", dimensions):
        return fit
    raise ValueError("there are no training rows")


def _train(
    spark: SparkSession,
    data_dir: Location,
    results_dir: Location | None,
    route: str,
    reducer: Projection | ConvEncoder,
    clusters: int,
    iterations: int,
    seed: int,
) -> DataFrame:
    results = get_results_folder(spark, results_dir, "digit_clusters").dated()
    config = {
        "data_dir": data_dir,
        "route": route,
        "clusters": clusters,
        "iterations": iterations,
        "seed": seed,
    }
    return train_clusterer(
        read_images(spark, data_dir, "train"), results, reducer, config
    )


def train_clusterer(
    images: DataFrame,
    results: Folder,
    reducer: Projection | ConvEncoder,
    config: Mapping[str, Any],
) -> DataFrame:
    """Fit a mixture to the valid images' embeddings, save it with the reducer, and return one row per cluster.

    ``config`` must contain ``route``, ``clusters``, ``iterations`` and ``seed``, and is saved with the models.
    """
    dimensions = reducer.sizes["dimensions"]
    config = {**config, "dimensions": dimensions}
    results.write_json("config.json", config)
    with build_point_blocks(
        spread(images.filter(is_valid_image())),
        "image_id",
        reducer.code("pixels"),
        config["seed"],
    ) as blocks:
        report_row_counts(results, images.count(), blocks.count)
        (mixture,) = run_em(
            blocks,
            [init_from_kmeans(blocks, dimensions, config["clusters"])],
            config["iterations"],
        )
        counts, log_likelihood = evaluate_mixture(blocks, mixture)
    Clusterer(reducer, mixture).save(
        ModelStore.in_results(results), config["route"], config
    )
    rows = [
        (cluster, weight, mean, cov.ravel(), count, blocks.count, log_likelihood)
        for cluster, (weight, mean, cov, count) in enumerate(
            zip(mixture.pi, mixture.means, mixture.covs, counts)
        )
    ]
    schema = (
        "cluster int, weight double, mean array<double>, cov array<double>, n_images bigint, "
        "train_rows bigint, log_likelihood double"
    )
    return create_local_dataframe(results.spark, rows, schema)


def embedding_dim_sweep(
    spark: SparkSession,
    data_dir: Location,
    results_dir: Location | None = None,
    *,
    dimensions: Sequence[int] = (6, 10, 50),
    clusters: int = 10,
    iterations: int = 300,
    seed: int = SEED,
) -> DataFrame:
    """Fit, save and score a clusterer for each embedding dimension; return one row per dimension and test image.

    Smaller PCA embeddings are prefixes of larger ones, so all candidates share one PCA fit and every EM pass.
    """
    results = get_results_folder(spark, results_dir, "embedding_dim_sweep")
    train_df, test_df = (
        read_valid_images(spark, data_dir, split) for split in ("train", "test")
    )
    pca = fit_pca_or_raise(train_df, max(dimensions))
    with build_point_blocks(
        train_df, "image_id", pca.projection.code("pixels"), seed
    ) as blocks:
        mixtures = run_em(
            blocks,
            [init_from_kmeans(blocks, dim, clusters) for dim in dimensions],
            iterations,
        )
    assignments = {}
    for dim, mixture in zip(dimensions, mixtures):
        candidate = Clusterer(pca.projection.leading(dim), mixture)
        folder = results / f"dimensions_{dim}"
        config = {
            "data_dir": data_dir,
            "route": "pca",
            "dimensions": dim,
            "clusters": clusters,
        }
        config |= {"iterations": iterations, "seed": seed}
        folder.write_json("config.json", config)
        candidate.save(ModelStore.in_results(folder), "pca", config)
        assignments[dim] = candidate.cluster()
    scores = pixel_space_scores(test_df, assignments)
    candidate_structs = [
        struct(
            lit(dim).alias("dim"),
            "image_id",
            cluster.alias("cluster"),
            lit(pca.explained(dim)).cast("double").alias("explained"),
            scores[dim].alias("score"),
        )
        for dim, cluster in assignments.items()
    ]
    return test_df.select(inline(array(*candidate_structs)))


def kmeans_fit(
    spark: SparkSession,
    data_dir: Location,
    results_dir: Location | None = None,
    *,
    models: Location | None = None,
    clusters: int = 10,
    seed: int = SEED,
) -> DataFrame:
    """Fit and save k-means on the training embeddings; return each image's cluster and distance to its centroid."""
    projection = load_reducer(spark, data_dir, models)
    images = read_valid_images(spark, data_dir, "train")
    if images.isEmpty():
        return create_local_dataframe(
            spark, [], "image_id bigint, cluster int, distance double"
        )
    with build_point_blocks(
        images, "image_id", projection.code("pixels"), seed
    ) as blocks:
        fit = fit_kmeans(blocks, projection.sizes["dimensions"], clusters)
    store = ModelStore.in_results(get_results_folder(spark, results_dir, "kmeans_fit"))
    store.save(
        {"digit_kmeans": Centroids(fit.means)}, {"data_dir": data_dir, "seed": seed}
    )
    assignments = images.select(
        "image_id", fit.assignment(projection.code("pixels")).alias("assignment")
    )
    return assignments.select("image_id", "assignment.*")


def cluster_moments(
    spark: SparkSession, data_dir: Location, *, models: Location | None = None
) -> DataFrame:
    """Compute each label's proportion, mean embedding and sample covariance, for initialising a mixture."""
    projection = load_reducer(spark, data_dir, models)
    embedding_columns = indexed_column_names("z", projection.sizes["dimensions"])
    labelled = read_valid_images(spark, data_dir, "train").filter(
        col("label").isNotNull()
    )
    embeddings = labelled.select(
        "label", projection.code("pixels").alias("code")
    ).select("label", *vector_to_columns("code", embedding_columns))
    return group_covariances(embeddings, "label", embedding_columns).select(
        "label", "i", "j", "n", "share", "mean_i", "covariance"
    )


def gmm_fit_from_saved(
    spark: SparkSession,
    data_dir: Location,
    results_dir: Location | None = None,
    *,
    models: Location | None = None,
    iterations: int = 100,
) -> DataFrame:
    """Refit the saved mixture to the current training images, save it, and return one row per covariance entry."""
    clusterer = load_clusterer(spark, data_dir, models)
    with CachedBlocks(
        read_valid_images(spark, data_dir, "train"), [clusterer.reducer.code("pixels")]
    ) as blocks:
        (mixture,) = run_em(blocks, [clusterer.mixture], iterations)
    store = ModelStore.in_results(
        get_results_folder(spark, results_dir, "gmm_fit_from_saved")
    )
    Clusterer(clusterer.reducer, mixture).save(
        store, "pca", {"data_dir": data_dir, "iterations": iterations}
    )
    rows = [
        (
            component,
            i,
            j,
            mixture.pi[component],
            mixture.means[component, i],
            covariance,
        )
        for (component, i, j), covariance in np.ndenumerate(mixture.covs)
    ]
    return create_local_dataframe(
        spark,
        rows,
        "component int, i int, j int, weight double, mean_i double, covariance double",
    )


def mixture_update(
    spark: SparkSession, data_dir: Location, *, models: Location | None = None
) -> DataFrame:
    """Run one EM iteration from the saved mixture as a cheap check for data drift."""
    return gmm_fit_from_saved(spark, data_dir, models=models, iterations=1)
