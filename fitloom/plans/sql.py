"""Shared expression builders for the ``sql`` modules, which define the DuckDB reference queries used in tests."""


def tensor_expr(model_name: str, tensor_name: str) -> str:
    """Build a scalar subquery that returns a saved tensor's values as a list."""
    return f"(SELECT numbers FROM model_tensors WHERE model_name = '{model_name}' AND tensor_name = '{tensor_name}')"


def snap_to_zero(expr: str) -> str:
    return f"CASE WHEN abs({expr}) < 1e-9 THEN 0 ELSE {expr} END"


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}::DOUBLE) THEN {expr}::DOUBLE END"
