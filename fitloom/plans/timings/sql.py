"""DuckDB SQL reference queries for the timing jobs, run against views named after the input tables."""

from fitloom.plans.sql import finite_or_null, tensor_expr
from fitloom.plans.timings.data import SETTING_COLUMNS

_VALID_CONDITION = (
    " AND ".join(f"{name} IS NOT NULL" for name in SETTING_COLUMNS)
    + " AND isfinite(run_time) AND run_time > 0"
)
_SCALED_COLUMNS = ", ".join(
    f"({name} - min({name}) OVER ()) / greatest(max({name}) OVER () - min({name}) OVER (), 1)"
    for name in SETTING_COLUMNS
)
_SETTING_NAMES = ", ".join(f"'{name}'" for name in SETTING_COLUMNS)


def _dot_product_expr(weights: str) -> str:
    return " + ".join(
        f"x[{i}] * {weights}[{i}]" for i in range(1, len(SETTING_COLUMNS) + 1)
    )


def _scored_timings_cte(condition: str) -> str:
    """Build a CTE that filters by ``condition``, min-max scales that subset and scores it with both saved models."""
    return f"""
        WITH scaled AS (
            SELECT *, [{_SCALED_COLUMNS}] AS x,
                ln(CASE WHEN isfinite(run_time) AND run_time > 0 THEN run_time END) AS y,
                (('0x' || substr(md5('123:' || timing_id), 1, 8))::BIGINT % 10)::INT AS fold,
                {tensor_expr("runtime_linear", "weight")} AS weight,
                {tensor_expr("runtime_linear", "bias")} AS bias,
                {tensor_expr("slow_logistic", "beta")} AS beta
            FROM kernel_timings WHERE {condition}
        ), timings AS (
            SELECT *, {_dot_product_expr("weight")} + bias[1] AS p,
                1 / (1 + exp(-({_dot_product_expr("beta")} + beta[15]))) AS probability,
                (y > 4.347130011700828::DOUBLE)::INT AS slow,
                least(greatest(probability, 1e-15), 1 - 1e-15) AS clipped,
                -(slow * ln(clipped) + (1 - slow) * ln(1 - clipped)) AS loss,
                (probability > 0.5)::INT = slow AS is_correct
            FROM scaled
        )"""


_ALL_TIMINGS_CTE = _scored_timings_cte("true")
_VALID_TIMINGS_CTE = _scored_timings_cte(_VALID_CONDITION)
_MEAN_METRICS = """count(*) AS n, avg((p - y) * (p - y)) AS mse, avg(y) AS mean_target, avg(p) AS mean_prediction,
    abs(avg(p) - avg(y)) / nullif(avg(y), 0) AS relative_error"""
_RELATIVE_MAE = "avg(abs(p - y)) / nullif(avg(y), 0) AS relative_mae"
_R2 = "CASE WHEN max(y) > min(y) THEN 1 - avg((p - y) * (p - y)) / var_pop(y) END AS r2"
_UNPIVOTED_COLUMNS = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {finite_or_null(name)} AS v FROM kernel_timings"
    for name in (*SETTING_COLUMNS, "run_time", "index_level_0")
)

COLUMN_PROFILE = f"""
    SELECT column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
        quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
        max(v) AS max_value
    FROM ({_UNPIVOTED_COLUMNS}) GROUP BY column_name"""

RAW_FEATURES = f"SELECT timing_id, [{', '.join(SETTING_COLUMNS)}]::DOUBLE[] AS features, run_time FROM kernel_timings"

LOG_RUN_TIMES = f"{_ALL_TIMINGS_CTE} SELECT timing_id, y AS log_run_time FROM timings"

SCALED_SETTINGS = f"""{_ALL_TIMINGS_CTE}
    SELECT timing_id, {", ".join(f"x[{i}] AS {name}" for i, name in enumerate(SETTING_COLUMNS, 1))} FROM timings"""

MODEL_READY_TIMINGS = f"{_ALL_TIMINGS_CTE} SELECT timing_id, x AS features, y AS log_run_time FROM timings"

ORDERED_SPLIT = """
    SELECT timing_id, place,
        CASE WHEN place < n - held THEN 'train' WHEN place >= n - ceil(held / 2) THEN 'test' ELSE 'validation' END
            AS split
    FROM (
        SELECT timing_id, row_number() OVER (ORDER BY timing_id) - 1 AS place, count(*) OVER () AS n,
            ceil(count(*) OVER () / 5) AS held
        FROM kernel_timings
    )"""

EPOCH_BATCHES = """
    SELECT epoch::INT AS epoch, timing_id,
        row_number() OVER (PARTITION BY epoch ORDER BY md5('123:' || epoch || ':' || timing_id)) - 1 AS place,
        place // 4096 AS batch_id
    FROM (SELECT timing_id, unnest(range(3)) AS epoch FROM kernel_timings)"""

LINEAR_PREDICTIONS = f"{_ALL_TIMINGS_CTE} SELECT timing_id, p AS prediction, y - p AS residual FROM timings"

LOGISTIC_PREDICTIONS = f"{_ALL_TIMINGS_CTE} SELECT timing_id, probability, (probability > 0.5)::INT AS predicted FROM timings"

REGRESSION_TEST_METRICS = f"{_VALID_TIMINGS_CTE} SELECT {_MEAN_METRICS}, {_RELATIVE_MAE}, {_R2} FROM timings WHERE fold = 9"

REGRESSION_METRICS_BY_FOLD = f"{_VALID_TIMINGS_CTE} SELECT fold, {_MEAN_METRICS}, {_RELATIVE_MAE}, {_R2} FROM timings GROUP BY fold"

REGRESSION_METRICS_BY_SETTING = f"""{_VALID_TIMINGS_CTE}
    SELECT setting, level, {_MEAN_METRICS}, {_R2}
    FROM (SELECT p, y, unnest([{_SETTING_NAMES}]) AS setting, unnest([{", ".join(SETTING_COLUMNS)}]) AS level FROM timings)
    GROUP BY setting, level"""

RIDGE_GRADIENT = f"""{_VALID_TIMINGS_CTE}
    SELECT name, 2 * avg((p - y) * feature) + 20 * any_value(penalised) AS gradient, count(*) AS n,
        avg((p - y) * (p - y)) AS mse
    FROM (
        SELECT p, y, unnest([{_SETTING_NAMES}, 'bias']) AS name, unnest(x || [1]) AS feature,
            unnest(weight || [0]) AS penalised
        FROM timings
    ) GROUP BY name"""

LOGISTIC_GRADIENT = f"""{_VALID_TIMINGS_CTE}
    SELECT name, avg((probability - slow) * feature) AS gradient, count(*) AS n, avg(loss) AS log_loss
    FROM (
        SELECT probability, slow, loss, unnest([{_SETTING_NAMES}, 'intercept']) AS name, unnest(x || [1]) AS feature
        FROM timings
    ) GROUP BY name"""

THRESHOLD_LABELS = f"""{_VALID_TIMINGS_CTE}
    SELECT timing_id, threshold,
        (ln(CASE WHEN isfinite(run_time) AND run_time > 0 THEN run_time END) > threshold)::INT AS label
    FROM (SELECT *, (SELECT avg(p) FROM timings WHERE fold = 9) AS threshold FROM kernel_timings)"""

CLASSIFIER_TEST_METRICS = f"""{_VALID_TIMINGS_CTE}
    SELECT count(*) AS n, count(*) FILTER (slow = 1) AS n_slow, count(*) FILTER (is_correct) AS n_correct,
        avg(is_correct::INT) AS accuracy, avg(loss) AS log_loss
    FROM timings WHERE fold = 9"""

CLASSIFIER_LOSS_BY_FOLD = f"{_VALID_TIMINGS_CTE} SELECT fold, count(*) AS n, avg(loss) AS log_loss FROM timings GROUP BY fold"

CLASSIFIER_ACCURACY_BY_CLASS = f"""{_VALID_TIMINGS_CTE}
    SELECT slow AS label, count(*) AS n, count(*) FILTER (is_correct) AS n_correct, avg(is_correct::INT) AS accuracy
    FROM timings GROUP BY slow"""
