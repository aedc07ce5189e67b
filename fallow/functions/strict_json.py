"""Strict JSON parsing that accepts only a single complete object whose field types match the schema.

`from_json` alone is too permissive for audit evidence: it ignores trailing content after the first object
and coerces numbers or objects to strings in string fields. This module catches both in a single parse.
String fields are read as variants, which preserve the original type, and are then validated.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    forall,
    from_json,
    get,
    lit,
    map_values,
    schema_of_variant,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_SENTINEL_FIELD = "_seal"
_CORRUPT_RECORD_FIELD = "_corrupt"
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD,
}


def with_json_object(df: DataFrame, json_col: str, schema: str, into: str) -> DataFrame:
    """Parse `json_col` into a struct column named by `into`, which is null if the JSON doesn't match `schema`.

    Unknown fields are ignored, and missing or null fields become null. Declare a field as `variant`
    to distinguish an explicit null from a missing field.
    """
    expected_schema = StructType.fromDDL(schema)
    item_schema = StructType(
        [
            *_strings_as_variants(expected_schema),
            StructField(_SENTINEL_FIELD, StringType()),
        ]
    )
    envelope_schema = (
        StructType()
        .add("items", ArrayType(item_schema))
        .add(_CORRUPT_RECORD_FIELD, StringType())
    )

    # Wrap the input in two sentinels containing its hash. They keep their positions only if it is a single JSON value.
    digest = xxhash64(json_col).cast("string")
    sentinel = concat(lit(f'{{"{_SENTINEL_FIELD}":"'), digest, lit('"}'))
    wrapped_json = concat(
        lit('{"items":['),
        sentinel,
        lit(","),
        col(json_col),
        lit(","),
        sentinel,
        lit("]}"),
    )
    parsed_df = df.withColumn(
        "_envelope", from_json(wrapped_json, envelope_schema, _JSON_OPTIONS)
    )

    start_sentinel, value, end_sentinel = (
        get("_envelope.items", idx) for idx in range(3)
    )
    is_well_formed = (
        col("_envelope")[_CORRUPT_RECORD_FIELD].isNull()
        & (start_sentinel[_SENTINEL_FIELD] == digest)
        & (end_sentinel[_SENTINEL_FIELD] == digest)
    )
    validated_value = when(
        is_well_formed & _has_valid_string_types(value, expected_schema),
        value.dropFields(_SENTINEL_FIELD).cast(expected_schema),
    )
    return parsed_df.select(*df.columns, _pushdown_barrier(validated_value).alias(into))


def _pushdown_barrier(value: Column) -> Column:
    """Wrap the value in a generator to block filter pushdown, which would reparse the JSON for each predicate."""
    return explode(array(value))


def _strings_as_variants(data_type: DataType) -> DataType:
    match data_type:
        case StringType():
            return VariantType()
        case ArrayType():
            return ArrayType(_strings_as_variants(data_type.elementType))
        case MapType():
            return MapType(data_type.keyType, _strings_as_variants(data_type.valueType))
        case StructType():
            return StructType(
                [
                    StructField(f.name, _strings_as_variants(f.dataType))
                    for f in data_type
                ]
            )
    return data_type


def _has_valid_string_types(value: Column, expected_type: DataType) -> Column:
    """Recursively check that every value declared as a string is a string or null."""
    match expected_type:
        case StringType():
            is_valid = schema_of_variant(value).isin("STRING", "VOID")
        case ArrayType():
            is_valid = forall(
                value,
                lambda element: _has_valid_string_types(
                    element, expected_type.elementType
                ),
            )
        case MapType():
            is_valid = forall(
                map_values(value),
                lambda element: _has_valid_string_types(
                    element, expected_type.valueType
                ),
            )
        case StructType():
            is_valid = reduce(
                and_,
                (
                    _has_valid_string_types(value[f.name], f.dataType)
                    for f in expected_type
                ),
            )
        case _:
            return lit(True)
    return value.isNull() | is_valid
