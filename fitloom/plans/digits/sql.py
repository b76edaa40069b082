"""DuckDB reference queries for the digit jobs, run against views named after the input tables."""

from fitloom.plans.sql import tensor_expr

_HAS_ALL_PIXELS = "len(pixels) = 784 AND list_count(pixels) = 784"

_CODES_CTE = f"""
    WITH loadings AS (
        SELECT (place - 1) // 784 AS axis, (place - 1) % 784 + 1 AS pixel, loading,
            {tensor_expr("digit_pca", "mean")}[(place - 1) % 784 + 1] AS mean
        FROM (
            SELECT unnest(numbers) AS loading, generate_subscripts(numbers, 1) AS place
            FROM {tensor_expr("digit_pca", "components")}
        )
    ), greys AS (
        SELECT image_id, split, label, unnest(pixels) AS grey, generate_subscripts(pixels, 1) AS pixel
        FROM digit_images WHERE {_HAS_ALL_PIXELS}
    ), codes AS (
        SELECT image_id, split, label, axis::INT AS axis, sum((grey - mean) * loading) AS z
        FROM greys JOIN loadings USING (pixel) GROUP BY ALL
    )"""

_RECONSTRUCTION_CTE = f"""{_CODES_CTE}, rebuilt AS (
        SELECT *, floor(least(greatest(intensity, 0), 255))::SMALLINT AS quantized
        FROM greys JOIN (
            SELECT image_id, pixel, sum(z * loading) + any_value(mean) AS intensity
            FROM codes JOIN loadings USING (axis) GROUP BY image_id, pixel
        ) USING (image_id, pixel)
    )"""

SPLIT_SIZES = "SELECT split, count(*) AS n FROM digit_images GROUP BY split"

NESTED_IMAGES = f"""
    SELECT image_id, [[pixels[28 * line + 1:28 * line + 28] FOR line IN range(28)]] AS grid
    FROM digit_images WHERE {_HAS_ALL_PIXELS}"""

IMAGE_CODES = f"""{_CODES_CTE}
    SELECT image_id, {", ".join(f"max(z) FILTER (axis = {axis}) AS z{axis}" for axis in range(6))}
    FROM digit_images LEFT JOIN codes USING (image_id) GROUP BY image_id"""

RECONSTRUCTED_INTENSITIES = f"""{_RECONSTRUCTION_CTE}
    SELECT image_id, list(intensity ORDER BY pixel) AS intensities FROM rebuilt GROUP BY image_id"""

SMOOTHED_IMAGES = f"""{_RECONSTRUCTION_CTE}
    SELECT image_id, split, label, list(quantized ORDER BY pixel) AS pixels FROM rebuilt GROUP BY ALL"""

RECONSTRUCTIONS = f"""{_RECONSTRUCTION_CTE}
    SELECT image_id, mse, [flat[28 * line + 1:28 * line + 28] FOR line IN range(28)] AS rebuilt
    FROM (
        SELECT image_id, avg(pow(intensity - grey, 2)) AS mse, list(quantized ORDER BY pixel) AS flat
        FROM rebuilt GROUP BY image_id
    )"""

CODE_MOMENTS_BY_LABEL = f"""{_CODES_CTE}, used AS (SELECT * FROM codes WHERE split = 'train' AND label IS NOT NULL)
    SELECT a.label, a.axis AS i, b.axis AS j, count(*) AS n,
        count(*) / (SELECT count(DISTINCT image_id) FROM used) AS share,
        avg(a.z) AS mean_i, covar_samp(a.z, b.z) AS covariance
    FROM used a JOIN used b USING (image_id) GROUP BY a.label, a.axis, b.axis"""
