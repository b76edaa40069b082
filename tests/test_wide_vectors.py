"""Test that map_vectors passes wide vectors to the mapped function in matrices of bounded size."""

import numpy as np

from fitloom.operators.arrow import map_vectors


def test_batch_splitting_preserves_row_alignment(spark):
    def describe_batch(matrix):
        return {"first": matrix[:, 0], "numbers": np.full(len(matrix), matrix.size)}

    df = spark.range(0, 200, 1, 1).selectExpr(
        "if(id < 60, NULL, array_repeat(int(id), 10000)) AS vector"
    )
    result = df.select(
        map_vectors(
            "vector", 10_000, describe_batch, "first double, numbers bigint"
        ).alias("found")
    )
    first_elements, matrix_sizes = zip(*result.select("found.*").collect())
    assert (
        first_elements == (*[None] * 60, *range(60, 200))
        and max(matrix_sizes[60:]) <= 2**19
    )
