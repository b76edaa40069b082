"""Digit image jobs: ingestion, dimensionality reduction, clustering, scoring and generation."""

from fitloom.plans.digits.datasets import (
    decode_images,
    digit_folder_ingest,
    digit_ingest,
    reshape_images,
    scan_dataset,
    write_splits,
)
from fitloom.plans.digits.recognition import (
    digit_classifier_train_evaluate,
    table_classifier_train_evaluate,
)
from fitloom.plans.digits.scoring import (
    cluster_label_map,
    component_densities,
    gmm_predict,
    gmm_responsibilities,
    publish_cluster_models,
    soft_assignments,
)
from fitloom.plans.digits.training import (
    cluster_moments,
    digit_cluster_train_encoder,
    digit_cluster_train_pca,
    embedding_dim_sweep,
    gmm_fit_from_saved,
    kmeans_fit,
    mixture_on_saved_projection,
    mixture_update,
)

__all__ = [
    "cluster_label_map",
    "cluster_moments",
    "component_densities",
    "decode_images",
    "digit_classifier_train_evaluate",
    "digit_cluster_train_encoder",
    "digit_cluster_train_pca",
    "digit_folder_ingest",
    "digit_ingest",
    "embedding_dim_sweep",
    "gmm_fit_from_saved",
    "gmm_predict",
    "gmm_responsibilities",
    "kmeans_fit",
    "mixture_on_saved_projection",
    "mixture_update",
    "publish_cluster_models",
    "reshape_images",
    "scan_dataset",
    "soft_assignments",
    "table_classifier_train_evaluate",
    "write_splits",
]
