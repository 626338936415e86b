"""Parse landed JSON, rejecting malformed files but tolerating invalid field values.

Posts are parsed once into VARIANT values and cast field by field, so a value of the wrong type
becomes null without affecting other fields.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from buzzloom.schemas import METRICS, POST_FIELDS

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_LOCAL_TIME_PATTERN = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"
_TIMEZONE_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"
_BASIC_TIME_PATTERN = r"^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)"
# The types Spark infers for JSON nulls and integers. An integer beyond 64 bits is a decimal of 19 or more digits.
_INTEGER_OR_NULL_PATTERN = r"^(VOID|BIGINT|DECIMAL\((19|[23]\d),0\))$"


def parse_object_array(json_text: Column | str) -> Column:
    """Parse a string into ARRAY<VARIANT>, or return null unless it is exactly one JSON array of objects.

    Spark's parser stops at the end of the first value. To detect trailing content, a sentinel is appended,
    which is parsed as the second value only if nothing else follows the array.
    """
    sentinel = F.concat(F.lit("["), F.xxhash64(json_text).cast("string"), F.lit("]"))
    wrapped = F.concat(F.lit("["), json_text, F.lit(","), sentinel, F.lit("]"))

    def unwrap_if_valid(parsed: Column) -> Column:
        elements = F.get(parsed, 0)
        return F.when(
            (F.to_json(F.get(parsed, 1)) == sentinel) & F.forall(elements, _is_object),
            elements,
        )

    return F.transform(
        F.array(F.from_json(wrapped, "ARRAY<ARRAY<VARIANT>>", _STRICT_JSON_OPTIONS)),
        unwrap_if_valid,
    )[0]


def extract_typed_fields(
    post_col: str, field_names: Iterable[str] = POST_FIELDS
) -> list[Column]:
    """Extract declared fields from a VARIANT column as typed columns. Missing or invalid values become null."""
    return [F.expr(f"{_field_sql(post_col, name)} AS {name}") for name in field_names]


def extract_extra_fields(
    post_col: str, proposal: StructType | None
) -> dict[str, Column]:
    """Extract the proposed schema's undeclared fields, if any, into an `extra` struct column."""
    extra_fields = [field for field in proposal or () if field.name not in POST_FIELDS]
    return (
        {"extra": F.col(post_col).try_cast(StructType(extra_fields))}
        if extra_fields
        else {}
    )


def has_bad_value(post_col: str) -> Column:
    """Check whether a VARIANT post has a `created_at` or metric value that is present but cannot be parsed."""
    invalid_time = f"{_variant_get_sql(post_col, 'created_at', 'STRING')} IS NOT NULL AND {_field_sql(post_col, 'created_at')} IS NULL"
    metric_values = f"map_values({_variant_get_sql(post_col, 'public_metrics', 'MAP<STRING, VARIANT>')})"
    invalid_metric = f"exists({metric_values}, value -> schema_of_variant(value) NOT RLIKE r'{_INTEGER_OR_NULL_PATTERN}')"
    return F.expr(f"coalesce(({invalid_time}) OR {invalid_metric}, false)")


def count_scalars(json_text: Column) -> Column:
    """Count the strings, numbers and booleans at any depth of compact JSON, excluding keys."""
    masked = F.regexp_replace(json_text, r'"(?:[^"\\]++|\\.)*+"', "s")
    return F.regexp_count(masked, F.lit(r"[\[,:](?!null)[^\[\]{},:]++(?!:)")).cast(
        "long"
    )


def _is_object(value: Column) -> Column:
    return value.try_cast("STRUCT<id: VARIANT>").isNotNull()


def _variant_get_sql(post_col: str, path: str, sql_type: str = "VARIANT") -> str:
    return f"try_variant_get({post_col}, '$.{path}', '{sql_type}')"


def _field_sql(post_col: str, name: str) -> str:
    if name == "created_at":
        return parse_timestamp_sql(_variant_get_sql(post_col, name, "STRING"))
    if name == "public_metrics":
        metric_exprs = (
            f"'{metric}', {parse_integer_sql(_variant_get_sql(post_col, f'{name}.{metric}'))}"
            for metric in METRICS
        )
        is_object = (
            f"{_variant_get_sql(post_col, name, 'STRUCT<id: VARIANT>')} IS NOT NULL"
        )
        return f"CASE WHEN {is_object} THEN named_struct({', '.join(metric_exprs)}) END"
    return _variant_get_sql(post_col, name, POST_FIELDS[name])


def parse_integer_sql(value: str) -> str:
    """Build SQL that casts only JSON integers to BIGINT. A plain cast would also accept `1.5`, `"12"` and `true`."""
    return f"CASE WHEN schema_of_variant({value}) = 'BIGINT' THEN TRY_CAST({value} AS BIGINT) END"


def parse_timestamp_sql(text: str) -> str:
    """Build SQL that parses a basic or extended ISO-8601 timestamp. Seconds are optional; the zone defaults to UTC."""
    with_seconds = f"regexp_replace({text}, r'{_BASIC_TIME_PATTERN}(?=[0-9])', '$0:')"
    extended = (
        f"regexp_replace({with_seconds}, r'{_BASIC_TIME_PATTERN}', '$1-$2-$3T$4:$5')"
    )
    with_timezone = rf"regexp_extract(regexp_replace({extended}, r'{_LOCAL_TIME_PATTERN}\z', '$0Z'), r'{_LOCAL_TIME_PATTERN}{_TIMEZONE_PATTERN}\z', 0)"
    return f"TRY_CAST(regexp_replace({with_timezone}, '^(.{{16}})(?!:)', '$1:00') AS TIMESTAMP)"
