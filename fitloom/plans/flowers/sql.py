"""DuckDB reference queries for the flower jobs, run against views named after the input tables."""

from fitloom.plans.flowers.preparation import MEASUREMENT_COLUMNS
from fitloom.plans.sql import finite_or_null, snap_to_zero, tensor_expr

_VALID_CONDITION = (
    " AND ".join(f"isfinite({name})" for name in MEASUREMENT_COLUMNS)
    + " AND target BETWEEN 0 AND 2"
)
_FINITE_COLUMNS = ", ".join(
    f"{finite_or_null(name)} AS {name}" for name in MEASUREMENT_COLUMNS
)
_STANDARDISED_COLUMNS = ", ".join(
    f"({name} - avg({name}) OVER ()) / coalesce(nullif(stddev_pop({name}) OVER (), 0), 1) AS {name}"
    for name in MEASUREMENT_COLUMNS
)
_HIDDEN_SUM = " + ".join(
    f"{name} * w1[{index} * len(b1) + unit]"
    for index, name in enumerate(MEASUREMENT_COLUMNS)
)


def _scored_flowers_cte(condition: str) -> str:
    """Build CTEs that filter on ``condition``, then standardise those rows and score them with the saved network."""
    return f"""
        WITH scaled AS (
            SELECT sample_id, target, {_STANDARDISED_COLUMNS}
            FROM (SELECT sample_id, target, {_FINITE_COLUMNS} FROM flower_samples WHERE {condition})
        ), weighted AS (
            SELECT *, {", ".join(f"{tensor_expr('flower_net', name)} AS {name}" for name in ("w1", "b1", "w2", "b2"))}
            FROM scaled
        ), hidden AS (
            SELECT *, 1 / (1 + exp(-({_HIDDEN_SUM} + b1[unit]))) AS activation
            FROM (SELECT *, generate_subscripts(b1, 1) AS unit FROM weighted)
        ), outputs AS (
            SELECT sample_id, target,
                1 / (1 + exp(-(sum(activation * w2[3 * unit - 2]) + any_value(b2[1])))) AS out_0,
                1 / (1 + exp(-(sum(activation * w2[3 * unit - 1]) + any_value(b2[2])))) AS out_1,
                1 / (1 + exp(-(sum(activation * w2[3 * unit]) + any_value(b2[3])))) AS out_2
            FROM hidden GROUP BY sample_id, target
        )"""


STANDARDISED_MEASUREMENTS = f"""{_scored_flowers_cte("true")}
    SELECT sample_id, {", ".join(f"{snap_to_zero(name)} AS {name}" for name in MEASUREMENT_COLUMNS)} FROM scaled"""

CLASS_COUNT = "SELECT count(DISTINCT target)::INT AS n_classes FROM flower_samples"

CLASS_INDICATORS = f"""
    SELECT sample_id, target, n_classes,
        CASE WHEN target BETWEEN 0 AND n_classes - 1 THEN [(place = target)::INT FOR place IN range(n_classes)] END
            AS indicator
    FROM (SELECT *, ({CLASS_COUNT}) AS n_classes FROM flower_samples)"""

NETWORK_OUTPUTS = (
    f"{_scored_flowers_cte('true')} SELECT sample_id, out_0, out_1, out_2 FROM outputs"
)

NETWORK_PREDICTIONS = f"""{_scored_flowers_cte("true")}
    SELECT sample_id, out_0, out_1, out_2,
        CASE WHEN out_0 > 0.5 THEN 0 WHEN out_1 > 0.5 THEN 1 WHEN out_2 > 0.5 THEN 2 WHEN out_0 <= 0.5 THEN 0 END
            AS predicted,
        CASE greatest(out_0, out_1, out_2) WHEN out_0 THEN 0 WHEN out_1 THEN 1 WHEN out_2 THEN 2 END AS strongest
    FROM outputs"""

NETWORK_ERROR_BY_CLASS = f"""{_scored_flowers_cte(_VALID_CONDITION)}
    SELECT target, count(*) AS n,
        avg({" + ".join(f"pow(out_{index} - (target = {index})::INT, 2)" for index in range(3))}) / 3 AS mse
    FROM outputs GROUP BY target"""
