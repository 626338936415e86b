"""Schema evolution for JSON data, and strict casting of VARIANT values to the evolved schema."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StructField,
    StructType,
    TimestampType,
)

from buzzloom.functions.post_json import parse_timestamp_sql

TYPE_MISMATCHES_TYPE = "ARRAY<STRUCT<path: STRING, value: STRING>>"

# The VARIANT scalar types that each target type accepts.
_COMPATIBLE_TYPES = {
    "string": "STRING",
    "boolean": "BOOLEAN",
    "bigint": "BIGINT",
    "double": "BIGINT|DECIMAL|DOUBLE",
}


def merge_field(
    current_type: DataType | None, path: Sequence[str | None], leaf_type: DataType
) -> DataType | None:
    """Merge a scalar field into `current_type` at `path`, which has a key for each object and None for each array.

    Existing fields keep their type, except that integers widen to doubles. Keys that Spark cannot reference, or that
    differ from an existing field only by case, are skipped.
    """
    if not path:
        return (
            leaf_type
            if current_type is None
            or (current_type, leaf_type) == (LongType(), DoubleType())
            else current_type
        )
    key, subpath = path[0], path[1:]
    if current_type is not None and not isinstance(
        current_type, ArrayType if key is None else StructType
    ):
        return current_type
    if key is None:
        element_type = merge_field(
            current_type.elementType if current_type else None, subpath, leaf_type
        )
        return None if element_type is None else ArrayType(element_type)

    fields = {field.name: field.dataType for field in current_type or ()}
    if key not in fields and (
        key.lower() in map(str.lower, fields) or not key or set(key) & set("'\"?\\`")
    ):
        return current_type
    if (field_type := merge_field(fields.get(key), subpath, leaf_type)) is None:
        return current_type
    return StructType(
        [
            StructField(name, data_type)
            for name, data_type in (fields | {key: field_type}).items()
        ]
    )


def cast_variant(variant: str, data_type: DataType, declared_type: DataType) -> Column:
    """Cast a VARIANT column to a type evolved from `declared_type`. Mismatched values become null.

    An undeclared field may have been inferred as a string only because placeholders such as 'n/a' arrived first,
    so undeclared string fields accept any scalar.
    """
    return F.expr(_cast_variant_sql(variant, data_type, declared_type))


def misfits(variant: str, data_type: DataType) -> Column:
    """Return the `path` and JSON `value` of every part of a VARIANT column that does not match `data_type`."""
    return F.expr(
        f"CAST({_type_mismatches_sql(variant, data_type, '$')} AS {TYPE_MISMATCHES_TYPE})"
    )


def _get_field_sql(variant: str, name: str) -> str:
    return f"""try_variant_get({variant}, '$["{name}"]', 'VARIANT')"""


def _shallow_cast_sql(variant: str, data_type: DataType) -> str:
    """Build SQL that casts only the top level of a VARIANT, returning null on a type mismatch."""
    if isinstance(data_type, StructType):
        return f"TRY_CAST({variant} AS MAP<STRING, VARIANT>)"
    if isinstance(data_type, ArrayType):
        return f"TRY_CAST({variant} AS ARRAY<VARIANT>)"
    if isinstance(data_type, TimestampType):
        return parse_timestamp_sql(f"TRY_CAST({variant} AS STRING)")
    type_name = data_type.simpleString()
    return f"IF(schema_of_variant({variant}) RLIKE '^({_COMPATIBLE_TYPES[type_name]})', TRY_CAST({variant} AS {type_name}), NULL)"


def _cast_variant_sql(
    variant: str, data_type: DataType, declared_type: DataType | None
) -> str:
    shallow_cast = _shallow_cast_sql(variant, data_type)
    if isinstance(data_type, StructType):
        declared_fields = {field.name: field.dataType for field in declared_type or ()}
        field_exprs = (
            f"'{field.name}', {_cast_variant_sql(_get_field_sql(variant, field.name), field.dataType, declared_fields.get(field.name))}"
            for field in data_type
        )
        return (
            f"IF({shallow_cast} IS NULL, NULL, named_struct({', '.join(field_exprs)}))"
        )
    if isinstance(data_type, ArrayType):
        element_expr = _cast_variant_sql(
            "element",
            data_type.elementType,
            declared_type and declared_type.elementType,
        )
        return f"transform({shallow_cast}, element -> {element_expr})"
    if declared_type is None and data_type.simpleString() == "string":
        return f"IF(schema_of_variant({variant}) RLIKE '^(OBJECT|ARRAY)', NULL, TRY_CAST({variant} AS STRING))"
    return shallow_cast


def _type_mismatches_sql(variant: str, data_type: DataType, path: str) -> str:
    shallow_cast = _shallow_cast_sql(variant, data_type)
    nested_mismatches = "array()"
    if isinstance(data_type, StructType):
        field_names = ", ".join(f"'{name}'" for name in data_type.names)
        unknown_fields = f"filter(map_entries({shallow_cast}), entry -> entry.key NOT IN ({field_names}) AND {_is_non_empty_sql('entry.value')})"
        field_mismatches = [
            _type_mismatches_sql(
                _get_field_sql(variant, field.name),
                field.dataType,
                f"{path}.{field.name}",
            )
            for field in data_type
        ]
        field_mismatches.append(
            f"transform({unknown_fields}, entry -> ('{path}.' || entry.key, to_json(entry.value)))"
        )
        nested_mismatches = f"concat({', '.join(field_mismatches)})"
    elif isinstance(data_type, ArrayType):
        nested_mismatches = f"flatten(transform({shallow_cast}, element -> {_type_mismatches_sql('element', data_type.elementType, f'{path}[]')}))"
    top_level_mismatch = f"IF({_is_non_empty_sql(variant)}, array(('{path}', to_json({variant}))), array())"
    return f"IF({shallow_cast} IS NULL, {top_level_mismatch}, {nested_mismatches})"


def _is_non_empty_sql(variant: str) -> str:
    return f"to_json({variant}) NOT IN ('null', '[]', '{{}}')"
