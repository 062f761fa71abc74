"""Parse landed JSON payloads field by field against a declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    isnull,
    lit,
    schema_of_variant,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from fairdays.functions.evaluation import evaluate_once
from fairdays.runtime import DUPLICATE_JSON_KEYS_CONF
from fairdays.schemas import DOUBLE, STRING, layout

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_irregular",
}


def parse_payload(responses_df: DataFrame, schema: DataType) -> DataFrame:
    """Parse ``payload`` into ``body`` using ``schema``, and flag valid JSON as ``well_formed``.

    A field of the wrong type becomes null without affecting other fields. ``from_json`` does not
    guarantee that, so the few payloads it marks as corrupt are reparsed as variants, which is exact
    but several times slower. Both parsers keep the last value of a duplicate key; the session is
    configured to allow duplicate keys in variants. ``schema`` is a struct or an array of structs.
    """
    responses_df.sparkSession.conf.set(DUPLICATE_JSON_KEYS_CONF, "true")

    # Both parsers ignore anything after the first JSON value. So require the payload to be the only
    # element between two sentinels, which contain its own hash and so cannot be forged by it.
    payload_hash = xxhash64("payload").cast("string")
    element_schema, sentinel = _build_sentinel(schema, payload_hash)
    envelope = concat(
        lit('{"parts":['), concat_ws(",", sentinel, "payload", sentinel), lit("]}")
    )
    parsed = from_json(
        envelope,
        layout(parts=ArrayType(element_schema), _irregular=STRING),
        _STRICT_JSON_OPTIONS,
    )

    parts = when(isnull("_parsed._irregular"), col("_parsed.parts")).otherwise(
        _extract_typed_value(
            try_parse_json("_parsed._irregular"), "$.parts", ArrayType(element_schema)
        )
    )
    leading_hash, trailing_hash = (
        _extract_sentinel(get("_parts", index), schema) for index in (0, 2)
    )
    is_well_formed = (
        (array_size("_parts") == 3)
        & (leading_hash == payload_hash)
        & (trailing_hash == leading_hash)
    )
    return (
        responses_df.withColumn("_parsed", evaluate_once(parsed))
        .withColumn("_parts", evaluate_once(parts))
        .withColumn("well_formed", is_well_formed.eqNullSafe(True))
        .withColumn("body", when(col("well_formed"), get("_parts", 1)))
        .drop("_parsed", "_parts")
    )


def _build_sentinel(
    data_type: DataType, payload_hash: Column
) -> tuple[DataType, Column]:
    """Return the type extended with a ``_stamp`` field, and sentinel JSON with only that field set."""
    if isinstance(data_type, ArrayType):
        element_type, sentinel = _build_sentinel(data_type.elementType, payload_hash)
        return ArrayType(element_type), concat(lit("["), sentinel, lit("]"))
    return layout(data_type, _stamp=STRING), concat(
        lit('{"_stamp":"'), payload_hash, lit('"}')
    )


def _extract_sentinel(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return _extract_sentinel(get(value, 0), data_type.elementType)
    return value["_stamp"]


def _extract_typed_value(variant: Column, path: str, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return struct(
            *(
                _extract_typed_value(variant, f"{path}.{f.name}", f.dataType).alias(
                    f.name
                )
                for f in data_type
            )
        )
    if isinstance(data_type, ArrayType):
        elements = try_variant_get(variant, path, "array<variant>")
        return transform(
            elements,
            lambda element: _extract_typed_value(element, "$", data_type.elementType),
        )
    value = try_variant_get(variant, path, data_type.simpleString())
    if data_type != DOUBLE:
        return value
    actual_type = schema_of_variant(try_variant_get(variant, path, "variant"))
    return when(~actual_type.isin("STRING", "BOOLEAN"), value)
