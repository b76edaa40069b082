"""Regression and classification of timings from an external dataset folder, with rows identified by index only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from fitloom.functions.numeric import all_of, binarize, is_finite, is_positive, safe_log
from fitloom.operators.linear import LinearModel, solve_ridge
from fitloom.operators.logistic import LogisticModel, fit_logistic_newton
from fitloom.operators.metrics import binary_metrics, regression_metrics
from fitloom.operators.moments import compute_moments
from fitloom.operators.partitioning import reliable_checkpoint, spread
from fitloom.operators.scaling import Scaler, fit_minmax
from fitloom.operators.splitting import holdout_split
from fitloom.plans.timings import classifier, regression
from fitloom.plans.timings.data import SEED, SETTING_COLUMNS
from fitloom.sources.arrow_dataset import read_dataset
from fitloom.sources.folders import Location, get_results_folder
from fitloom.sources.models import ModelStore
from fitloom.sources.reports import report_excluded_rows, write_metrics

# Column that holds the index of a serialised pandas DataFrame.
PANDAS_INDEX_COLUMN = "__index_level_0__"


def timing_folder_train_evaluate(
    spark: SparkSession,
    data_dir: Location,
    results_dir: Location | None = None,
    *,
    target: str = "Run_time",
    shuffle: bool = False,
    seed: int = SEED,
    l2: float = 10.0,
) -> DataFrame:
    """Fit and save the regression and classifier on a dataset's 'train' split, holding out the last 10% for scoring.

    All columns except the target and the pandas index are features. With ``shuffle``, a random 10% is held out.
    A kernel is labelled slow if its log run time exceeds the regression's mean test prediction.
    """
    raw_df = read_dataset(spark, data_dir, "train", place="place").drop(
        PANDAS_INDEX_COLUMN
    )
    features = raw_df.drop("place", target).columns
    if len(features) != len(SETTING_COLUMNS):
        raise ValueError(
            f"expected {len(SETTING_COLUMNS)} settings beside {target}, but found {len(features)}: {features}"
        )
    results = get_results_folder(spark, results_dir, "timing_folder_train_evaluate")
    raw_df = reliable_checkpoint(raw_df)
    is_valid = all_of(map(is_finite, features)) & is_positive(target)
    report_excluded_rows(results, raw_df, is_valid)
    valid_df = raw_df.where(is_valid).withColumn("log_run_time", safe_log(target))
    valid_df = reliable_checkpoint(holdout_split(valid_df, "place", 0.1, shuffle, seed))
    scaler = fit_minmax(valid_df, features)
    train_df = scaler.transform(valid_df.where("split = 'train'"), features)
    test_df = valid_df.where("split = 'test'")

    if not (moments := compute_moments(train_df, [*features, "log_run_time"])):
        raise ValueError("there are no training rows")
    linear_model = solve_ridge(moments, l2)
    threshold = (
        scaler.transform(test_df, features)
        .agg(avg(linear_model.prediction(features)))
        .first()[0]
    )
    (logistic_fit,) = fit_logistic_newton(
        spread(train_df), features, binarize("log_run_time", threshold)
    )
    config = {
        "data_dir": data_dir,
        "columns": features,
        "target": target,
        "shuffle": shuffle,
        "seed": seed,
        "l2": l2,
    }
    config |= {"threshold": threshold}
    results.write_json("config.json", config)
    store = ModelStore.in_results(results)
    store.save(
        {regression.MODEL: linear_model, "settings_scaler": scaler},
        {**config, "task": regression.TASK},
    )
    store.save(
        {classifier.MODEL_NAME: logistic_fit.model}, {**config, "task": classifier.TASK}
    )

    scored_df = score_setups(test_df, store).withColumn(
        "slow", binarize("log_run_time", col("threshold"))
    )
    accuracy = lit(binary_metrics(scored_df, "probability", "slow").first().accuracy)
    write_metrics(
        results,
        regression_metrics(scored_df, "prediction", "log_run_time").withColumn(
            "accuracy", accuracy
        ),
    )
    return scored_df.select("place", "prediction", "threshold", "slow", "probability")


def score_setups(df: DataFrame, store: ModelStore) -> DataFrame:
    """Add ``prediction``, ``threshold`` and ``probability`` columns using the saved models and their scaler."""
    logistic_model, config = store.load_with_config(
        classifier.MODEL_NAME, LogisticModel, classifier.TASK
    )
    features = config["columns"]
    score_columns = {
        "prediction": store.load(
            regression.MODEL, LinearModel, features=len(features)
        ).prediction(features),
        "threshold": lit(config["threshold"]),
        "probability": logistic_model.probability(features),
    }
    return (
        store.load("settings_scaler", Scaler, features=len(features))
        .transform(df, features)
        .withColumns(score_columns)
    )
