"""Kernel timing jobs: run time regression and slow/fast kernel classification."""

from fitloom.plans.timings.classifier import (
    classifier_accuracy_by_class,
    classifier_loss_by_fold,
    classifier_loss_curve,
    learning_rate_sweep,
    logistic_fit_optimum,
    logistic_gradient,
    logistic_predict,
    regression_then_classifier,
    slow_kernel_classifier_evaluate,
    slow_kernel_classifier_train,
    threshold_label,
)
from fitloom.plans.timings.custom import (
    custom_loss_train_evaluate,
    fit_custom,
    score_custom,
)
from fitloom.plans.timings.folders import timing_folder_train_evaluate
from fitloom.plans.timings.preparation import (
    assemble_features,
    assign_batches,
    describe_columns,
    log_transform,
    merge_splits,
    minmax_scale,
    ordered_split,
    regression_features,
    train_val_test_split,
)
from fitloom.plans.timings.regression import (
    linear_gradient,
    linear_predict,
    regression_loss_curve,
    regression_metrics_by_fold,
    regression_metrics_by_setting,
    runtime_regression_evaluate,
    runtime_regression_train,
)
from fitloom.plans.timings.ridge import (
    feature_elimination,
    final_model_publish,
    ridge_fit,
    ridge_penalty_search,
    scaling_comparison,
)

__all__ = [
    "assemble_features",
    "assign_batches",
    "classifier_accuracy_by_class",
    "classifier_loss_by_fold",
    "classifier_loss_curve",
    "custom_loss_train_evaluate",
    "describe_columns",
    "feature_elimination",
    "final_model_publish",
    "fit_custom",
    "learning_rate_sweep",
    "linear_gradient",
    "linear_predict",
    "log_transform",
    "logistic_fit_optimum",
    "logistic_gradient",
    "logistic_predict",
    "merge_splits",
    "minmax_scale",
    "ordered_split",
    "regression_features",
    "regression_loss_curve",
    "regression_metrics_by_fold",
    "regression_metrics_by_setting",
    "regression_then_classifier",
    "ridge_fit",
    "ridge_penalty_search",
    "runtime_regression_evaluate",
    "runtime_regression_train",
    "scaling_comparison",
    "score_custom",
    "slow_kernel_classifier_evaluate",
    "slow_kernel_classifier_train",
    "threshold_label",
    "timing_folder_train_evaluate",
    "train_val_test_split",
]
