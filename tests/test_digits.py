"""Test the digit jobs with NumPy reference implementations, exact round trips and fit quality checks."""

import math
import os
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from fitloom.operators.kmeans import Centroids
from fitloom.plans import digits
from fitloom.sources.models import ModelStore
from tests import brute_force
from tests.brute_force import (
    davies_bouldin,
    em_step,
    log_densities,
    posterior,
    principal_axes,
)
from tests.helpers import assert_rows_equal, read_json, read_stored_table
from tests.made_up import encode_png


@pytest.fixture(scope="module")
def used(data):
    """Return the valid images sorted by ID, with embeddings and cluster assignments from the saved models."""
    all_rows = data.rows("digit_images", unique_by=["image_id"])
    valid_rows = [
        row
        for row in all_rows
        if row.pixels and len(row.pixels) == 784 and None not in row.pixels
    ]
    pixels = np.array([row.pixels for row in valid_rows], float)
    pca = data.model("digit_pca")
    embeddings = {
        "pca": (pixels - pca.mean) @ pca.components.T,
        "encoder": brute_force.encode(data.model("digit_encoder"), pixels),
    }
    mixtures = {"pca": data.model("digit_gmm"), "encoder": data.model("encoder_gmm")}
    return SimpleNamespace(
        ids=np.array([row.image_id for row in valid_rows]),
        broken={row.image_id for row in all_rows}
        - {row.image_id for row in valid_rows},
        labels=np.array([row.label for row in valid_rows]),
        labelled=np.array([row.label is not None for row in valid_rows]),
        train=np.array([row.split == "train" for row in valid_rows]),
        test=np.array([row.split == "test" for row in valid_rows]),
        pixels=pixels,
        pca=pca,
        codes=embeddings,
        mixture=mixtures["pca"],
        clusters={
            method: posterior(embeddings[method], **vars(mixtures[method]))[0].argmax(
                axis=1
            )
            for method in embeddings
        },
    )


def label_map(images):
    """Map each training label to (most frequent cluster, total image count, image count in that cluster)."""
    mask = images.train & images.labelled
    clusters = images.clusters["pca"]
    counts = {
        label: np.bincount(clusters[mask & (images.labels == label)])
        for label in images.labels[mask]
    }
    return {
        label: (count.argmax(), count.sum(), count.max())
        for label, count in counts.items()
    }


def test_mixture_scoring(spark, data, used):
    log_pdfs = log_densities(used.codes["pca"], used.mixture.means, used.mixture.covs)
    responsibilities, likelihoods = posterior(used.codes["pca"], **vars(used.mixture))
    pairs = [
        (used.ids[row], k, value, responsibilities[row, k])
        for (row, k), value in np.ndenumerate(log_pdfs)
    ]
    assert_rows_equal(digits.gmm_responsibilities(spark, data), pairs, abs=1e-300)
    assert_rows_equal(
        digits.component_densities(spark, data),
        [(*pair[:3], math.exp(pair[2])) for pair in pairs],
        abs=1e-300,
    )
    assert_rows_equal(
        digits.soft_assignments(spark, data), zip(used.ids, responsibilities)
    )
    predictions = [
        *zip(used.ids, used.clusters["pca"], likelihoods),
        *[(image_id, None, None) for image_id in used.broken],
    ]
    assert_rows_equal(digits.gmm_predict(spark, data), predictions)
    expected_mapping = [
        (label, *stats, stats[2] / stats[1]) for label, stats in label_map(used).items()
    ]
    assert_rows_equal(digits.cluster_label_map(spark, data), expected_mapping)


def test_published_models_preserve_cluster_assignments(spark, data, used):
    assert_rows_equal(
        digits.publish_cluster_models(spark, data),
        zip(used.ids, *used.clusters.values()),
    )


def test_refit_matches_reference_expectation_maximisation(spark, data, used, length):
    def to_rows(pi, means, covs):
        return [
            (k, i, j, pi[k], means[k, i], value)
            for (k, i, j), value in np.ndenumerate(covs)
        ]

    embeddings = used.codes["pca"][used.train]
    iterations = length(12, 100)
    mixture = em_step(embeddings, **vars(used.mixture))
    assert_rows_equal(digits.mixture_update(spark, data), to_rows(*mixture))
    for _ in range(iterations - 1):
        mixture = em_step(embeddings, *mixture)
    assert_rows_equal(
        digits.gmm_fit_from_saved(spark, data, iterations=iterations),
        to_rows(*mixture),
        rel=1e-7,
    )


def test_kmeans_converges_with_low_inertia(spark, data, used, tmp_path):
    embeddings = used.codes["pca"][used.train]
    labels = used.labels[used.train]
    ids, clusters, distances = map(
        np.array, zip(*sorted(digits.kmeans_fit(spark, data, tmp_path).collect()))
    )
    centroids = np.array(
        [embeddings[clusters == cluster].mean(axis=0) for cluster in range(10)]
    )
    assert ids.tolist() == used.ids[used.train].tolist()
    assert distances == pytest.approx(
        np.linalg.norm(embeddings - centroids[clusters], axis=1), abs=1e-8
    )
    assert (
        np.mean(
            np.linalg.norm(embeddings[:, None] - centroids, axis=2).argmin(axis=1)
            == clusters
        )
        >= 0.99
    )
    class_means = np.array(
        [embeddings[labels == label].mean(axis=0) for label in range(10)]
    )
    assert (distances**2).sum() <= 1.3 * (
        np.linalg.norm(embeddings[:, None] - class_means, axis=2).min(axis=1) ** 2
    ).sum()
    assert ModelStore(spark, tmp_path / "models").load(
        "digit_kmeans", Centroids
    ).centres == pytest.approx(centroids)


def test_dimension_sweep(spark, data, used, length, tmp_path):
    result = sorted(
        digits.embedding_dim_sweep(
            spark, data, tmp_path, iterations=length(8, 300)
        ).collect()
    )
    variances = principal_axes(used.pixels[used.train], 1)[1]
    pixels = used.pixels[used.test]
    for dim in (6, 10, 50):
        rows = [row for row in result if row.dim == dim]
        predictions_df = digits.gmm_predict(
            spark, data, models=tmp_path / f"dimensions_{dim}/models"
        )
        cluster_by_id = dict(predictions_df.select("image_id", "cluster").collect())
        clusters = [cluster_by_id[image_id] for image_id in used.ids[used.test]]
        metrics = variances[:dim].sum() / variances.sum(), davies_bouldin(
            pixels, clusters
        )
        assert_rows_equal(
            rows, [(dim, *row, *metrics) for row in zip(used.ids[used.test], clusters)]
        )
        assert metrics[1] < davies_bouldin(pixels, used.ids[used.test] % 10)


def assert_sampled_from_mixture(rows, reference):
    embeddings = np.array([row.code for row in rows])
    clusters = [row.cluster for row in rows]
    cholesky_factors = np.linalg.cholesky(reference.mixture.covs)[clusters]
    whitened = np.linalg.solve(
        cholesky_factors, (embeddings - reference.mixture.means[clusters])[..., None]
    )[..., 0]
    assert len(np.unique(embeddings, axis=0)) == len(embeddings)
    assert np.abs(whitened.mean(axis=0)).max() < 5 / math.sqrt(len(rows))
    assert np.abs(np.cov(whitened.T) - np.eye(6)).max() < 8 / math.sqrt(len(rows))
    images = (
        np.clip(embeddings @ reference.pca.components + reference.pca.mean, 0, 255)
        .astype(int)
        .reshape(-1, 28, 28)
    )
    assert [row.pixels for row in rows] == images.tolist()


def test_ingest_deduplicates_valid_scans_and_quarantines_invalid_scans(
    spark, made_up, tmp_path
):
    scans = made_up.table("digit_scans")
    for parity in (0, 1):
        batch = scans.filter(pc.bit_wise_and(pc.field("scan_id"), 1) == parity)
        ingested_df = digits.digit_ingest(
            spark,
            made_up.changed(tmp_path / f"part{parity}", digit_scans=batch),
            tmp_path,
        )
    assert ingested_df.filter("status != 'ok'").count() == 6
    rows = sorted(digits.digit_ingest(spark, made_up, tmp_path).collect())
    assert [row.status for row in rows] == ["ok"] * 30 + ["missing"] * 2 + [
        "unreadable"
    ] * 2 + ["wrong_format"] * 2
    for row, scan in zip(rows[:30], made_up.rows("digit_scans", unique_by=["scan_id"])):
        assert (row.split, row.label, row.pixels) == (
            scan.split,
            scan.label,
            np.ravel(row.grid).tolist(),
        )
        assert (
            encode_png(np.array(row.grid[0]), range(5), interlace=row.scan_id % 7 == 0)
            == scan.png
        )
    assert {(row.pixels, row.grid) for row in rows[30:]} == {(None, None)}
    assert read_json(tmp_path / "dataset.json")["splits"] == {"train": 15, "test": 15}
    assert read_stored_table(spark, tmp_path / "rejected").count() == 6
    assert_rows_equal(digits.decode_images(spark, made_up), [row[:5] for row in rows])


def test_ingest_reads_image_folder(spark, tmp_path):
    image = np.arange(784).reshape(28, 28) % 256
    for name, content in [
        ("train/3/a.png", encode_png(image)),
        ("test/unknown/b.png", b"made-up junk"),
    ]:
        (tmp_path / "files" / name).parent.mkdir(parents=True)
        (tmp_path / "files" / name).write_bytes(content)
    result = digits.digit_ingest(
        spark, tmp_path, tmp_path / "out", files=tmp_path / "files"
    ).drop("scan_id", "grid")
    assert_rows_equal(
        result, [("train", 3, "ok", image.ravel()), ("test", None, "unreadable", None)]
    )


def test_jobs_run_on_ingested_and_exported_images(spark, made_up, tmp_path):
    models_path = made_up.path / "model_tensors.parquet"
    digits.digit_ingest(spark, made_up, tmp_path / "ingested")
    assert (
        digits.gmm_predict(spark, tmp_path / "ingested", models=models_path)
        .dropna()
        .count()
        == 30
    )
    digits.write_splits(spark, made_up, tmp_path / "exported")
    test_ids = [
        (row.image_id,) for row in made_up.rows("digit_images") if row.split == "test"
    ]
    assert_rows_equal(
        digits.scan_dataset(spark, tmp_path / "exported/dataset", columns=["image_id"]),
        test_ids,
    )
    mapping_df = digits.cluster_label_map(
        spark, tmp_path / "exported/dataset", models=models_path
    )
    assert_rows_equal(mapping_df, digits.cluster_label_map(spark, made_up).collect())
