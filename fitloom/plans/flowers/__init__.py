"""Flower measurement jobs: preprocessing and species classification with small neural networks."""

from fitloom.plans.flowers.networks import (
    classifier_confusion,
    flower_classifier_train_evaluate,
    flower_network_train_evaluate,
    mlp_gradient,
    mlp_predict,
    network_error_by_class,
    network_loss_curve,
    network_outputs,
)
from fitloom.plans.flowers.preparation import (
    count_classes,
    one_hot,
    standard_scale,
    train_test_split,
)
from fitloom.plans.flowers.regression import multi_target_regression_train

__all__ = [
    "classifier_confusion",
    "count_classes",
    "flower_classifier_train_evaluate",
    "flower_network_train_evaluate",
    "mlp_gradient",
    "mlp_predict",
    "multi_target_regression_train",
    "network_error_by_class",
    "network_loss_curve",
    "network_outputs",
    "one_hot",
    "standard_scale",
    "train_test_split",
]
