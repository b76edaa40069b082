"""Filter pushdown: row-level predicate evaluation and file pruning based on column statistics."""

from __future__ import annotations

from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.datasource import (
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    IsNotNull,
    IsNull,
    LessThan,
    LessThanOrEqual,
)

COMPARISONS = {
    EqualTo: pc.equal,
    GreaterThan: pc.greater,
    GreaterThanOrEqual: pc.greater_equal,
    LessThan: pc.less,
    LessThanOrEqual: pc.less_equal,
}

# Column statistics for a set of rows: null count (``nulls``) and, if known, min (``lowest``) and max (``highest``).
Statistics = dict[str, Any]


def is_supported(predicate: Filter, schema: pa.Schema) -> bool:
    """Return whether a filter can be pushed down.

    Comparisons require a type that Arrow and Spark order identically, which excludes floats because of NaN.
    """
    if (
        not isinstance(predicate, (*COMPARISONS, In, IsNull, IsNotNull))
        or len(predicate.attribute) > 1
    ):
        return False
    arrow_type = schema.field(*predicate.attribute).type
    is_comparable = (
        pa.types.is_integer(arrow_type)
        or pa.types.is_string(arrow_type)
        or pa.types.is_boolean(arrow_type)
    )
    return is_comparable or isinstance(predicate, IsNull | IsNotNull)


def evaluate_filter(predicate: Filter, values: pa.Array) -> pa.Array:
    match predicate:
        case IsNull():
            return values.is_null()
        case IsNotNull():
            return values.is_valid()
        case In(value=operand):
            return pc.is_in(values, pa.array(operand, values.type).drop_null())
    return COMPARISONS[type(predicate)](values, predicate.value)


def might_match(predicate: Filter, statistics: Statistics) -> bool:
    if isinstance(predicate, IsNull):
        return statistics.get("nulls") != 0
    if "lowest" not in statistics:
        return True
    min_value = statistics["lowest"]
    max_value = statistics["highest"]
    match predicate:
        case EqualTo(value=operand):
            return min_value <= operand <= max_value
        case In(value=operand):
            return any(
                value is not None and min_value <= value <= max_value
                for value in operand
            )
    return pc.any(evaluate_filter(predicate, pa.array([min_value, max_value]))).as_py()


def including(statistics: Statistics, values: pa.Array) -> Statistics:
    """Return the statistics updated with ``values``. Min/max are tracked only for integers to keep metadata small."""
    merged = {**statistics, "nulls": statistics.get("nulls", 0) + values.null_count}
    if pa.types.is_integer(values.type) and values.null_count < len(values):
        min_value, max_value = pc.min_max(values).as_py().values()
        merged.update(lowest=min(min_value, merged.get("lowest", min_value)))
        merged.update(highest=max(max_value, merged.get("highest", max_value)))
    return merged
