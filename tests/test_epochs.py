"""Test dictionary encoding, per-epoch row digests and shuffle file cleanup."""

import hashlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import lit

from fitloom.functions.draws import md5_key
from fitloom.operators import relay
from fitloom.operators.digests import epoch_digests, key_bytes
from fitloom.operators.linear import linear_objective
from fitloom.operators.optimisers import StepDecayDescent
from fitloom.operators.packing import (
    build_dictionaries,
    merge_dictionaries,
    dictionary_encode,
    dictionary_decode,
)
from fitloom.sources.tables import create_local_dataframe

SQUARED_ERROR_OBJECTIVE = linear_objective(
    lambda p, y: (p - y) ** 2, lambda p, y: 2 * (p - y)
)

# Includes null keys and duplicate keys with different values.
ROWS = [(i % 70 or None, float(i % 3), np.sin(i)) for i in range(150)]


def reference_gradient_descent(
    rows, epochs: int, batch_size: int
) -> tuple[np.ndarray, list[float]]:
    parameters, losses = np.zeros(2), []
    for epoch in range(epochs):
        hash_inputs = [
            f"1:{epoch}" + ("" if key is None else f":{key}") for key, _, _ in rows
        ]
        shuffled = sorted(
            (hashlib.md5(text.encode()).digest(), x, 1.0, y)
            for text, (_, x, y) in zip(hash_inputs, rows)
        )
        for batch in np.split(
            np.array([row[1:] for row in shuffled]),
            range(batch_size, len(rows), batch_size),
        ):
            errors = batch[:, :2] @ parameters - batch[:, 2]
            losses.append(np.mean(errors**2))
            parameters = parameters - 0.1 * 2 * errors @ batch[:, :2] / len(batch)
    return parameters, losses


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).rglob("shuffle_*.data")
    }


@pytest.mark.parametrize("longest", [3, 49, 50, 51, 200])
def test_numpy_digests_match_spark_digests(spark, longest):
    keys = [
        None,
        "",
        "-7",
        "é",
        "a\0",
        *("x" * length for length in range(longest + 1)),
    ]
    df = create_local_dataframe(spark, zip(keys), "key string").select(
        key_bytes("key"), md5_key(5, [lit(12), "key"])
    )
    encoded_keys, expected = zip(*df.collect())
    actual = epoch_digests(5, 12, np.array(list(map(bytes, encoded_keys))))
    assert (
        tuple(f"{high:016x}{low:016x}" for high, low in actual.T.tolist()) == expected
    )


def test_dictionary_encoding_is_lossless_and_skips_high_cardinality_columns():
    numbers = np.arange(1000)
    matrix = np.column_stack(
        [numbers % 3 / 7, np.sin(numbers), numbers // 3, numbers % 256 * 1e300]
    )
    dictionaries = merge_dictionaries(
        build_dictionaries(matrix[:500]), build_dictionaries(matrix[500:])
    )
    codes, unencoded = dictionary_encode(matrix, dictionaries)
    assert (
        codes.nbytes + unencoded.nbytes == 18_000
        and (dictionary_decode(codes, unencoded, dictionaries) == matrix).all()
    )


def test_shuffle_files_are_deleted_after_use(spark, monkeypatch):
    monkeypatch.setattr(relay, "BLOCK_NUMBERS", 150)
    monkeypatch.setattr(relay, "MAX_SHUFFLE_BLOCKS", 3)
    existing_files = list_shuffle_files(spark)
    leaked_files = []
    original_sorted_blocks = relay._sorted_blocks
    monkeypatch.setattr(
        relay,
        "_sorted_blocks",
        lambda *args: leaked_files.append(list_shuffle_files(spark) - existing_files)
        or original_sorted_blocks(*args),
    )
    df = create_local_dataframe(spark, ROWS, "key int, x double, y double")
    training_args = (SQUARED_ERROR_OBJECTIVE, np.zeros(2), StepDecayDescent(0.1))
    fit = relay.run_minibatch_descent(
        df, "key", ["x"], "y", *training_args, epochs=4, batch_size=7, seed=1
    )
    assert fit.parameters == pytest.approx(
        reference_gradient_descent(ROWS, 4, 7)[0], rel=1e-12
    )
    assert leaked_files == [set()] * 3
