"""Multi-target linear regression that predicts some flower measurements from the others."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from fitloom.functions.numeric import all_of, is_finite
from fitloom.operators.linear import MultiLinearModel
from fitloom.operators.minibatch import fit_minibatch
from fitloom.operators.optimisers import StepDecayDescent
from fitloom.operators.partitioning import reliable_checkpoint
from fitloom.operators.scaling import Scaler, fit_standard
from fitloom.operators.splitting import holdout_split
from fitloom.sources.folders import Location, get_results_folder
from fitloom.sources.models import ModelStore
from fitloom.sources.reports import report_excluded_rows
from fitloom.sources.stored import StoredTable
from fitloom.sources.tables import create_local_dataframe, read_table


def multi_target_regression_train(
    spark: SparkSession,
    data_dir: Location,
    results_dir: Location | None = None,
    *,
    features: Sequence[str] = ("sepal_length", "sepal_width"),
    targets: Sequence[str] = ("petal_length", "petal_width"),
    shuffle: bool = False,
    seed: int = 123,
    epochs: int = 100,
    batch_size: int = 4096,
    rate: float = 0.01,
    decay: float = 0.99,
    decay_every: int = 10,
    l2: float = 10.0,
) -> DataFrame:
    """Train a multi-target linear model with mini-batch gradient descent, then save, reload and evaluate it.

    Holds out the 10% of samples with the highest IDs, or a random 10% if ``shuffle`` is set. Writes the
    configuration and the loss per step. Returns one row per target and parameter, with the target's test MSE.
    """
    if set(features) & set(targets):
        raise ValueError("a column can't be both a feature and a target")
    results = get_results_folder(spark, results_dir, "multi_target_regression_train")
    samples_df = read_table(spark, data_dir, "flower_samples").select(
        "sample_id", *features, *targets
    )
    is_valid = all_of(map(is_finite, [*features, *targets]))
    report_excluded_rows(results, samples_df, is_valid)
    samples_df = reliable_checkpoint(
        holdout_split(samples_df.filter(is_valid), "sample_id", 0.1, shuffle, seed)
    )
    scaler = fit_standard(samples_df, features)

    optimiser = StepDecayDescent(rate, decay, decay_every)
    hyperparams = {"epochs": epochs, "batch_size": batch_size, "l2": l2, "seed": seed}
    initial_model = MultiLinearModel(
        np.zeros((len(features), len(targets))), np.zeros(len(targets))
    )
    train_df = scaler.transform(samples_df.filter("split = 'train'"), features)
    fit = fit_minibatch(
        train_df,
        "sample_id",
        features,
        targets,
        initial_model,
        optimiser,
        **hyperparams,
    )
    config = {
        "data_dir": data_dir,
        "columns": features,
        "targets": targets,
        "shuffle": shuffle,
    }
    config |= {**hyperparams, **asdict(optimiser)}
    results.write_json("config.json", config)
    StoredTable(results / "losses").replace(fit.losses)
    store = ModelStore.in_results(results).save(
        {"flower_linear": fit.model, "feature_scaler": scaler}, config
    )

    model = store.load("flower_linear", MultiLinearModel)
    test_df = store.load("feature_scaler", Scaler).transform(
        samples_df.filter("split = 'test'"), features
    )
    mse_df = test_df.agg(
        *[
            avg((prediction - col(name)) ** 2)
            for name, prediction in zip(targets, model.predictions(features))
        ]
    )
    rows = [
        (target, name, value, mse)
        for target, coefficients, mse in zip(
            targets, np.vstack([model.weight, model.bias]).T, mse_df.first()
        )
        for name, value in zip([*features, "bias"], coefficients)
    ]
    return create_local_dataframe(
        spark, rows, "output string, name string, value double, test_mse double"
    )
