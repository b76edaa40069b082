"""Conversion between a dataset's JSON feature definitions and Arrow types."""

from __future__ import annotations

import re
from typing import Any

import pyarrow as pa

Features = dict[str, Any]

# Feature definition and Arrow storage type of an encoded image.
IMAGE_FEATURE = {"_type": "Image"}
IMAGE_TYPE = pa.struct({"bytes": pa.binary(), "path": pa.string()})

# Spark has no unsigned integers, so these are read as the next wider signed type, up to int64.
UNSIGNED_TO_SIGNED = {
    pa.uint8(): pa.int16(),
    pa.uint16(): pa.int32(),
    pa.uint32(): pa.int64(),
    pa.uint64(): pa.int64(),
}


def arrow_type_to_feature(arrow_type: pa.DataType) -> dict[str, Any]:
    if arrow_type == IMAGE_TYPE:
        return IMAGE_FEATURE
    if pa.types.is_list(arrow_type):
        return {
            "feature": arrow_type_to_feature(arrow_type.value_type),
            "_type": "Sequence",
        }
    if pa.types.is_struct(arrow_type):
        return {field.name: arrow_type_to_feature(field.type) for field in arrow_type}
    feature = {
        "dtype": (
            f"float{arrow_type.bit_width}"
            if pa.types.is_floating(arrow_type)
            else str(arrow_type)
        ),
        "_type": "Value",
    }
    if pa.types.is_nested(arrow_type) or feature_to_arrow_type(feature) != arrow_type:
        raise ValueError(f"the type {arrow_type} can't be stored in a dataset")
    return feature


def feature_to_arrow_type(feature: dict[str, Any] | list) -> pa.DataType:
    match feature:
        case {"_type": "Value", "dtype": dtype}:
            if timestamp_match := re.fullmatch(r"timestamp\[(\w+), tz=(.+)\]", dtype):
                return pa.timestamp(*timestamp_match.groups())
            if decimal_match := re.fullmatch(r"decimal128\((\d+), (\d+)\)", dtype):
                return pa.decimal128(*map(int, decimal_match.groups()))
            return pa.type_for_alias(dtype)
        case {"_type": "Sequence" | "List", "feature": element}:
            return pa.list_(feature_to_arrow_type(element), feature.get("length", -1))
        case [element]:
            return pa.list_(feature_to_arrow_type(element))
        case {"_type": "ClassLabel"}:
            return pa.int64()
        case {"_type": "Image"}:
            return IMAGE_TYPE
        case {"_type": str(type_name)}:
            raise ValueError(f"the feature type {type_name} is not supported")
    return pa.struct(
        {name: feature_to_arrow_type(field) for name, field in feature.items()}
    )


def features_to_arrow_schema(features: Features) -> pa.Schema:
    return pa.schema(
        {name: feature_to_arrow_type(feature) for name, feature in features.items()}
    )


def to_spark_compatible_type(arrow_type: pa.DataType) -> pa.DataType:
    """Convert a stored Arrow type to one that Spark supports."""
    if pa.types.is_list(arrow_type) or pa.types.is_fixed_size_list(arrow_type):
        return pa.list_(to_spark_compatible_type(arrow_type.value_type))
    if pa.types.is_struct(arrow_type):
        return pa.struct(
            {field.name: to_spark_compatible_type(field.type) for field in arrow_type}
        )
    return UNSIGNED_TO_SIGNED.get(arrow_type, arrow_type)
