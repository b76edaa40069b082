"""Test the timing jobs against NumPy reference implementations and check their persisted outputs."""

import math
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.errors import PythonException

from fitloom.model import ModelError
from fitloom.operators import minibatch
from fitloom.operators.linear import LinearModel
from fitloom.operators.logistic import LogisticModel
from fitloom.operators.scaling import Scaler
from fitloom.plans import timings
from fitloom.plans.timings.data import SETTING_COLUMNS, SLOW_THRESHOLD
from fitloom.sources.models import ModelStore
from tests.brute_force import (
    log_loss,
    fit_logistic_regression,
    fit_ridge,
    add_bias_column,
)
from tests.helpers import (
    assert_rows_equal,
    read_json,
    assign_folds,
    is_finite,
    md5,
    sigmoid,
    read_stored_table,
)

LINEAR_PARAMETER_NAMES = [*SETTING_COLUMNS, "bias"]


@pytest.fixture(scope="module")
def used(data):
    complete_rows = [
        row for row in data.rows("kernel_timings") if is_finite(*get_settings(row))
    ]
    rows = [
        row for row in complete_rows if is_finite(row.run_time) and row.run_time > 0
    ]
    raw = np.array([get_settings(row) for row in rows], float)
    ids = np.array([row.timing_id for row in rows])
    y = np.log([row.run_time for row in rows])

    def min_max_scale(values):
        return (values - raw.min(axis=0)) / np.where(
            np.ptp(raw, axis=0) > 0, np.ptp(raw, axis=0), np.inf
        )

    unlabeled_rows = [
        row
        for row in complete_rows
        if not (is_finite(row.run_time) and row.run_time > 0)
    ]
    return SimpleNamespace(
        raw=raw,
        x=min_max_scale(raw),
        y=y,
        slow=1.0 * (y > SLOW_THRESHOLD),
        ids=ids,
        fold=assign_folds(123, ids),
        scale=min_max_scale,
        unmeasured=unlabeled_rows,
    )


def get_settings(row):
    return [getattr(row, name) for name in SETTING_COLUMNS]


def regression_metrics(x, y, parameters):
    predictions = add_bias_column(x) @ parameters
    mse = np.mean((predictions - y) ** 2)
    return mse, abs(predictions.mean() - y.mean()) / y.mean(), 1 - mse / y.var()


def reference_minibatch_descent(data, dataset, epochs: int, batch_size: int):
    x, y, ids = (
        values[dataset.fold < 9]
        for values in (add_bias_column(dataset.x), dataset.y, dataset.ids)
    )
    initial_model = data.model("runtime_linear_start")
    losses = []
    parameters = np.append(initial_model.weight, initial_model.bias)
    for epoch in range(epochs):
        order = np.argsort([md5(123, epoch, timing_id) for timing_id in ids])
        for batch in np.split(order, range(batch_size, len(order), batch_size)):
            error = x[batch] @ parameters - y[batch]
            lr = max(0.0001, 0.01 * 0.99 ** (len(losses) // 10))
            losses.append(np.mean(error**2))
            parameters = parameters - lr * (
                2 * error @ x[batch] / len(batch) + 20 * np.append(parameters[:-1], 0)
            )
    return parameters, losses


@pytest.mark.parametrize("epochs_per_shuffle", [None, 3])
def test_regression_training_matches_reference_minibatch_descent(
    spark, data, used, length, tmp_path, monkeypatch, epochs_per_shuffle
):
    epochs = length(7, 100)
    batch_size = length(50, 4096)
    n = int((used.fold < 9).sum())
    if epochs_per_shuffle:
        monkeypatch.setattr(
            minibatch, "ROWS_PER_SHUFFLE", n * length(epochs_per_shuffle, 40)
        )
    parameters, losses = reference_minibatch_descent(data, used, epochs, batch_size)
    result = timings.runtime_regression_train(
        spark, data, tmp_path, epochs=epochs, batch_size=batch_size
    )
    assert_rows_equal(
        result,
        [
            (name, value, n, len(losses))
            for name, value in zip(LINEAR_PARAMETER_NAMES, parameters)
        ],
    )
    assert_rows_equal(read_stored_table(spark, tmp_path / "losses"), enumerate(losses))
    assert read_json(tmp_path / "config.json")["batch_size"] == batch_size
    assert read_json(tmp_path / "input_rows.json")["left_out"] == len(
        data.table("kernel_timings")
    ) - len(used.y)


def test_evaluation_loads_latest_regression_model(spark, data, used, tmp_path):
    loss_curve = timings.regression_loss_curve(spark, data, tmp_path)
    assert_rows_equal(
        loss_curve, enumerate(reference_minibatch_descent(data, used, 100, 4096)[1])
    )
    retrained = timings.runtime_regression_train(
        spark, data, tmp_path, start="", epochs=1, seed=5
    ).collect()
    report = timings.runtime_regression_evaluate(
        spark, data, tmp_path / "tests", models=tmp_path / "models"
    ).first()
    test = assign_folds(5, used.ids) == 9
    expected = regression_metrics(
        used.x[test], used.y[test], [row.value for row in retrained]
    )
    assert (report.mse, report.relative_error, report.r2) == pytest.approx(expected)
    (run_dir,) = (tmp_path / "tests").iterdir()
    assert read_json(run_dir / "measures.json") == report.asDict()
    assert read_json(run_dir / "config.json")["seed"] == 5
    with pytest.raises(ModelError, match="saved for the task 'regression'"):
        timings.slow_kernel_classifier_evaluate(
            spark, data, models=tmp_path / "models", model="runtime_linear"
        )


def test_classifier_training_matches_reference_gradient_descent(
    spark, data, used, tmp_path
):
    train, test = used.fold < 9, used.fold == 9
    beta, losses = fit_logistic_regression(
        used.x[train],
        used.slow[train],
        data.model("slow_logistic_start").beta,
        10,
        1000,
    )
    assert_rows_equal(
        timings.classifier_loss_curve(spark, data, tmp_path),
        enumerate(losses),
        abs=1e-8,
    )
    saved_model = ModelStore(spark, tmp_path / "models").load(
        "slow_logistic", LogisticModel
    )
    assert len(losses) == 1000 and saved_model.beta == pytest.approx(beta, abs=1e-8)
    report = timings.slow_kernel_classifier_evaluate(
        spark, data, models=tmp_path / "models"
    ).first()
    assert report.log_loss == pytest.approx(
        log_loss(used.x[test], used.slow[test], beta)
    )
    beta, losses = fit_logistic_regression(
        used.x[train], used.slow[train], data.model("slow_logistic_start").beta, 10, 4
    )
    expected = [
        (name, value, 4, losses[-1])
        for name, value in zip([*SETTING_COLUMNS, "intercept"], beta)
    ]
    assert_rows_equal(
        timings.slow_kernel_classifier_train(spark, data, steps=4), expected
    )


def test_classifier_training_stops_early_on_negligible_loss(spark, data, used):
    x = used.x[used.fold < 9]
    beta, losses = fit_logistic_regression(
        x, np.ones(len(x)), data.model("slow_logistic_start").beta, 500, 1000
    )
    result = timings.slow_kernel_classifier_train(
        spark, data, threshold=-99.0, rate=500.0
    ).collect()
    assert result[0].steps_done == len(losses) < 1000
    assert [row.value for row in result] == pytest.approx(beta)


def test_learning_rate_sweep_matches_independent_training_runs(
    spark, data, used, length, tmp_path
):
    steps = length(40, 1000)
    train = used.fold < 8
    validation = used.fold == 8
    expected = []
    loss_curves = []
    for trial, lr in enumerate([0.000002, 0.0001, 0.01, 1.0, 5.0, 10.0], start=1):
        initial_beta = data.model("slow_logistic_start").beta
        beta, losses = fit_logistic_regression(
            used.x[train], used.slow[train], initial_beta, lr, steps
        )
        is_correct = (add_bias_column(used.x[validation]) @ beta > 0) == used.slow[
            validation
        ]
        expected.append(
            (
                trial,
                lr,
                log_loss(used.x[train], used.slow[train], beta),
                is_correct.mean(),
            )
        )
        loss_curves += [(trial, step, loss) for step, loss in enumerate(losses)]
    assert_rows_equal(
        timings.learning_rate_sweep(spark, data, tmp_path, steps=steps),
        expected,
        abs=1e-8,
    )
    assert_rows_equal(
        read_stored_table(spark, tmp_path / "losses"), loss_curves, abs=1e-8
    )
    assert len(read_json(tmp_path / "config.json")) == 6


def test_logistic_optimum_has_zero_gradient(spark, data, used):
    result = timings.logistic_fit_optimum(spark, data).collect()
    for variant, l2 in [("plain", 0.0), ("penalised", 0.001)]:
        rows = [row for row in result if row.variant == variant]
        beta = np.array([row.value for row in rows])
        design = add_bias_column(used.x)
        gradient = (sigmoid(design @ beta) - used.slow) @ design / len(
            design
        ) + 2 * l2 * beta
        assert np.abs(gradient).max() < 1e-8
        assert rows[0].objective == pytest.approx(
            log_loss(used.x, used.slow, beta) + l2 * beta @ beta
        )


def test_ridge_fit_matches_least_squares(spark, data, used):
    expected = [
        (
            l2,
            name,
            value,
            regression_metrics(used.x, used.y, fit_ridge(used.x, used.y, l2))[0],
        )
        for l2 in (0, 10)
        for name, value in zip(LINEAR_PARAMETER_NAMES, fit_ridge(used.x, used.y, l2))
    ]
    assert_rows_equal(timings.ridge_fit(spark, data), expected)


def test_penalty_search_refits_and_saves_best_model(spark, data, used, tmp_path):
    def evaluate(l2, holdout_fold):
        weights = fit_ridge(
            used.x[used.fold < holdout_fold], used.y[used.fold < holdout_fold], l2
        )
        return regression_metrics(
            used.x[used.fold == holdout_fold],
            used.y[used.fold == holdout_fold],
            weights,
        )[:2]

    penalties = [0.0001, 0.001, 0.01, 0.1, 1.0, 10.0]
    best_l2 = min(penalties, key=lambda l2: evaluate(l2, 8)[1])
    expected = [
        (
            trial,
            l2,
            *evaluate(l2, 8),
            l2 == best_l2,
            *(evaluate(l2, 9) if l2 == best_l2 else (None, None)),
        )
        for trial, l2 in enumerate(penalties, start=1)
    ]
    assert_rows_equal(timings.ridge_penalty_search(spark, data, tmp_path), expected)
    assert (
        ModelStore(spark, tmp_path / "models").load_with_config(
            "runtime_linear", LinearModel
        )[1]["l2"]
        == best_l2
    )


def test_scaling_comparison(spark, data, used):
    std = used.raw.std(axis=0, ddof=1)
    standardized = (used.raw - used.raw.mean(axis=0)) / np.where(std > 0, std, np.inf)
    train, test = used.fold < 9, used.fold == 9
    expected = [
        (
            name,
            test.sum(),
            *regression_metrics(
                x[test], used.y[test], fit_ridge(x[train], used.y[train], 10)
            ),
        )
        for name, x in [
            ("none", used.raw),
            ("standard", standardized),
            ("minmax", used.x),
        ]
    ]
    assert_rows_equal(timings.scaling_comparison(spark, data), expected)


def test_published_model_predicts_missing_run_times(spark, data, used, tmp_path):
    predictions = add_bias_column(
        used.scale([get_settings(row) for row in used.unmeasured])
    ) @ fit_ridge(used.x, used.y, 10)
    timings.final_model_publish(spark, data, tmp_path, l2=0.5)
    expected = [
        (row.timing_id, value, math.exp(value))
        for row, value in zip(used.unmeasured, predictions)
    ]
    assert_rows_equal(timings.final_model_publish(spark, data, tmp_path), expected)


def test_regression_sets_classifier_threshold(spark, data, used, tmp_path):
    train, test = used.fold < 9, used.fold == 9
    weights = fit_ridge(used.x[train], used.y[train], 10)
    design = add_bias_column(used.x)
    threshold = (design[test] @ weights).mean()
    result = timings.regression_then_classifier(spark, data, tmp_path)
    model, config = ModelStore(spark, tmp_path / "models").load_with_config(
        "slow_logistic", LogisticModel
    )
    is_slow = used.y > threshold
    assert (
        np.abs(
            (sigmoid(design[train] @ model.beta) - is_slow[train]) @ design[train]
        ).max()
        < 1e-8 * train.sum()
    )
    accuracy = np.mean((design[test] @ model.beta > 0) == is_slow[test])
    mse, _, _ = regression_metrics(used.x[test], used.y[test], weights)
    assert_rows_equal(
        result, [(test.sum(), threshold, mse, is_slow[test].sum(), accuracy)]
    )
    assert config["threshold"] == pytest.approx(threshold)

    first_row = data.table("kernel_timings").filter(
        pc.field("timing_id") == used.ids[0]
    )
    one_row_data = data.changed(tmp_path / "alone", kernel_timings=first_row)
    model_dir = tmp_path / "models"
    assert timings.linear_predict(spark, one_row_data, models=model_dir).first()[
        1
    ] == pytest.approx(design[0] @ weights)
    probability = sigmoid(design[0] @ model.beta)
    assert timings.logistic_predict(spark, one_row_data, models=model_dir).first()[
        1
    ] == pytest.approx(probability)


def test_feature_elimination_matches_refitting_each_candidate_subset(spark, data, used):
    def holdout_mses(columns):
        x, train = used.x[:, columns], used.fold < 8
        weights = fit_ridge(x[train], used.y[train], 10)
        return [
            regression_metrics(
                x[used.fold == fold], used.y[used.fold == fold], weights
            )[0]
            for fold in (8, 9)
        ]

    selected = list(range(14))
    expected = [(14, None, *holdout_mses(selected))]
    while selected:
        selected.remove(
            dropped := min(
                selected,
                key=lambda col: holdout_mses([i for i in selected if i != col])[0],
            )
        )
        expected.append(
            (len(selected), SETTING_COLUMNS[dropped], *holdout_mses(selected))
        )
    assert_rows_equal(timings.feature_elimination(spark, data), expected)


def test_shuffle_order_is_uncorrelated_across_epochs_and_with_ids(spark, data):
    rows = (
        timings.assign_batches(spark, data)
        .orderBy("epoch", "timing_id")
        .select("place")
        .collect()
    )
    positions = np.vstack([np.reshape(rows, (3, -1)), np.arange(len(rows) // 3)])
    assert np.abs(np.corrcoef(positions) - np.eye(4)).max() < 5 / math.sqrt(
        positions.shape[1]
    )


def test_custom_loss_matches_reference_gradient_descent(spark, data, used, tmp_path):
    parameters, design, losses = np.zeros(15), add_bias_column(used.x), []
    for step in range(100):
        error = design @ parameters - used.y
        losses.append(
            np.mean([e * e / 2 if abs(e) <= 1 else abs(e) - 0.5 for e in error])
        )
        parameters -= (
            0.1 * 0.99 ** (step // 10) * np.clip(error, -1, 1) @ design / len(design)
        )
    expected = [
        (name, value, losses[-1])
        for name, value in zip(LINEAR_PARAMETER_NAMES, parameters)
    ]
    assert_rows_equal(timings.fit_custom(spark, data, tmp_path), expected, abs=1e-8)
    assert_rows_equal(
        read_stored_table(spark, tmp_path / "losses"), enumerate(losses), abs=1e-8
    )


def test_custom_scoring(spark, data):
    def predict(*sizes):
        if is_finite(*sizes) and min(sizes) > 0:
            return 3.5 + 0.5 * math.log(1 + sizes[0] * sizes[1] / (sizes[2] * sizes[3]))
        return None

    rows = data.rows("kernel_timings")
    expected = [
        (row.timing_id, predict(row.mwg, row.nwg, row.mdimc, row.ndimc)) for row in rows
    ]
    assert_rows_equal(timings.score_custom(spark, data), expected)
    with_zeros = timings.score_custom(spark, data, features=["mwg", "nwg", "sa", "sb"])
    assert_rows_equal(
        with_zeros,
        [(row.timing_id, predict(row.mwg, row.nwg, row.sa, row.sb)) for row in rows],
    )


def test_rejects_custom_functions_with_wrong_output_shape(spark, made_up):
    with pytest.raises(PythonException, match="returned shape"):
        timings.score_custom(
            spark, made_up, predict=lambda batch: batch[1:, 0]
        ).collect()
    with pytest.raises(Exception, match="one number per row"):
        timings.fit_custom(spark, made_up, loss=lambda predictions, targets: 0.0)


def test_scaler_is_persisted_for_reuse(spark, made_up, tmp_path):
    timings.regression_features(spark, made_up, tmp_path)
    scaler = ModelStore(spark, tmp_path / "models").load("settings_scaler", Scaler)
    assert (
        scaler.offset[0],
        scaler.spread[0],
        scaler.spread[SETTING_COLUMNS.index("kwi")],
    ) == (16, 112, 0)


def test_train_val_test_split_is_exact_persisted_and_independent_of_row_order(
    spark, data, tmp_path
):
    table = data.table("kernel_timings")
    splits = dict(timings.train_val_test_split(spark, data, tmp_path).collect())
    n_holdout = math.ceil(len(table) / 5)
    assert Counter(splits.values()) == {
        "train": len(table) - n_holdout,
        "validation": n_holdout // 2,
        "test": n_holdout - n_holdout // 2,
    }
    assert len(list(tmp_path.glob("splits/*/split=*"))) == 3
    reordered = data.changed(tmp_path / "reordered", kernel_timings=table[::-1])
    expected = [(*row.values(), splits[row["timing_id"]]) for row in table.to_pylist()]
    assert_rows_equal(
        timings.merge_splits(spark, reordered),
        [row for row in expected if row[-1] != "test"],
    )


def test_jobs_on_table_with_no_valid_rows(spark, made_up, tmp_path):
    table = made_up.table("kernel_timings")
    data = made_up.changed(
        tmp_path, kernel_timings=table.filter(pc.field("run_time") <= 0)
    )
    assert (
        timings.ridge_fit(spark, data).count()
        == timings.final_model_publish(spark, data).count()
        == 0
    )
    assert_rows_equal(
        timings.runtime_regression_evaluate(spark, data), [(0, *[None] * 6)]
    )
    assert_rows_equal(
        timings.slow_kernel_classifier_evaluate(spark, data), [(0, 0, 0, None, None)]
    )
    assert_rows_equal(
        timings.regression_then_classifier(spark, data), [(0, *[None] * 4)]
    )
    assert {row[1:] for row in timings.scaling_comparison(spark, data).collect()} == {
        (0, None, None, None)
    }
    assert {row[2:] for row in timings.learning_rate_sweep(spark, data).collect()} == {
        (None, None)
    }
    assert {row[1:] for row in timings.threshold_label(spark, data).collect()} == {
        (None, None)
    }
    assert not any(
        row.chosen for row in timings.ridge_penalty_search(spark, data).collect()
    )
    for job in (
        timings.runtime_regression_train,
        timings.slow_kernel_classifier_train,
        timings.fit_custom,
    ):
        with pytest.raises(ValueError, match="no training rows"):
            job(spark, data)


def test_training_rejects_missing_feature_column(spark, made_up, tmp_path):
    data = made_up.changed(
        tmp_path, kernel_timings=made_up.table("kernel_timings").drop_columns("vwm")
    )
    with pytest.raises(ValueError, match="vwm"):
        timings.runtime_regression_train(spark, data)
