"""Data quality checks for landed JSON: file and post validation, schema inference and schema drift detection."""

import json
from collections.abc import Iterator, Sequence
from decimal import Decimal
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from buzzloom.catalog import job
from buzzloom.functions.post_json import has_bad_value, extract_typed_fields
from buzzloom.functions.posts import original_post_id
from buzzloom.functions.times import week_start
from buzzloom.operators.versions import rejection_reason
from buzzloom.sources.landing import split_into_posts
from buzzloom.sources.tables import read_table
from buzzloom.storage.table import open_table
from buzzloom.storage.workspace import materialize, store

# One bit flag per JSON scalar type. Only a 64-bit integer with no fraction or exponent is parsed as `int`.
_TYPE_FLAGS = {bool: 1, int: 2, float: 4, Decimal: 4, str: 8}
DATA_TYPE = (
    "CASE WHEN kinds = 1 THEN 'boolean' WHEN kinds = 2 THEN 'bigint' "
    "WHEN kinds IN (4, 6) THEN 'double' ELSE 'string' END AS data_type"
)

# Path segments of a nested value: a key for each object level and None for each array level.
_FieldPath = tuple[str | None, ...]


def validate_posts(files: DataFrame) -> DataFrame:
    """Return one row per post, or per file without posts, with `reason` and `content` set on rejected rows."""
    posts = split_into_posts(files).select(
        "*", *extract_typed_fields("post", ["id", "edit_history_tweet_ids"])
    )
    status = F.col("status")
    return (
        posts.withColumn("pk_id", original_post_id())
        .withColumn(
            "reason",
            F.when(status == "corrupt", "corrupt_file").when(
                status == "ok", rejection_reason()
            ),
        )
        .select(
            "file_id",
            "query_name",
            "status",
            "position",
            "reason",
            F.expr(
                "CASE WHEN reason IS NOT NULL THEN coalesce(to_json(post), body) END AS content"
            ),
            has_bad_value("post").alias("has_bad_value"),
        )
    )


def summarise_files(validated: DataFrame) -> DataFrame:
    """Aggregate the output of `validate_posts` into counts per file."""
    return validated.groupBy("file_id", "query_name", "status").agg(
        F.expr("count(position) AS posts"),
        F.expr("count_if(reason = 'missing_id') AS missing_id"),
        F.expr("count_if(reason = 'missing_key') AS missing_key"),
        F.expr("count_if(status = 'ok' AND reason IS NULL) AS accepted"),
        F.expr("count_if(has_bad_value AND reason IS NULL) AS bad_values"),
    )


def extract_field_occurrences(posts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each scalar field's `path`, `steps` and `kinds` per distinct schema in the output of `split_into_posts`.

    Posts are counted by schema first, so only one example per schema is traversed. A mixed-type array
    hides its element types from the schema, so posts containing one are traversed individually.
    """
    posts = posts.withColumn("shape", F.schema_of_variant("post"))
    schemas = posts.groupBy(
        *group_cols,
        "shape",
        F.expr("IF(contains(shape, 'VARIANT'), (file_id, position), NULL)"),
    ).agg(
        F.first("post").alias("example"),
        F.count("*").alias("posts"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    extract_fields_udf = F.pandas_udf(
        _extract_fields, "ARRAY<STRUCT<path: STRING, steps: STRING, kinds: INT>>"
    )
    return schemas.select("*", F.inline(extract_fields_udf("example")))


def infer_fields(files: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each scalar field's `path`, inferred `data_type`, post count and landing time range per file group."""
    return (
        extract_field_occurrences(
            split_into_posts(files).where("position IS NOT NULL"), group_cols
        )
        .groupBy(*group_cols, "path")
        .agg(
            F.bit_or("kinds").alias("kinds"),
            F.sum("posts").alias("posts"),
            F.min("first_landed_at").alias("first_landed_at"),
            F.max("last_landed_at").alias("last_landed_at"),
            F.min("steps").alias("steps"),
        )
        .selectExpr(
            *group_cols,
            "path",
            DATA_TYPE,
            "posts",
            "first_landed_at",
            "last_landed_at",
            "steps",
        )
    )


def propose_schemas(fields: DataFrame) -> DataFrame:
    """Build a nested DDL `schema` for each folder, resolving structural conflicts by the most frequent field."""
    by_frequency = F.sort_array(
        F.collect_list(
            F.struct((-F.col("posts")).alias("rarity"), "steps", "data_type")
        )
    )
    folder_fields = fields.groupBy("query_name").agg(by_frequency.alias("fields"))
    return folder_fields.select(
        "query_name", F.pandas_udf(_build_schemas, "STRING")("fields").alias("schema")
    )


def read_proposed_schema(
    spark: SparkSession, path: str, *query_names: str
) -> StructType:
    """Merge the folders' stored proposals into a load schema. On type conflicts, the first folder takes precedence."""
    ddl_by_query = dict(
        open_table(spark, path)
        .read()
        .where(F.col("query_name").isin(*query_names))
        .collect()
    )
    fields = {}
    for query_name in query_names:
        if query_name not in ddl_by_query:
            raise ValueError(f"no schema was proposed for {query_name!r}")
        for field in StructType.fromDDL(ddl_by_query[query_name]):
            fields.setdefault(field.name, field)
    return StructType(list(fields.values()))


def weekly_schema_drift(fields: DataFrame) -> DataFrame:
    """Return the fields, per folder and `week_start`, that changed since the folder's previous week with data."""
    week_window = Window.partitionBy("query_name").orderBy("week_start")
    weeks = (
        fields.select("query_name", "week_start")
        .distinct()
        .withColumns(
            {
                "week_before": F.lag("week_start").over(week_window),
                "week_after": F.lead("week_start").over(week_window),
            }
        )
    )
    # Emit each field twice: as `new_type` for its own week (except the first week) and as `old_type` for the next.
    stack_expr = (
        "stack(2, nvl2(week_before, week_start, NULL), NULL, data_type, week_after, data_type, NULL) "
        "AS (week_start, old_type, new_type)"
    )
    change = "CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed' ELSE 'retyped' END AS change"
    return (
        fields.join(weeks, ["query_name", "week_start"])
        .selectExpr("query_name", "path", stack_expr)
        .groupBy("query_name", "week_start", "path")
        .agg(F.max("old_type").alias("old_type"), F.max("new_type").alias("new_type"))
        .where("week_start IS NOT NULL AND NOT old_type <=> new_type")
        .selectExpr("query_name", "week_start", "path", change, "old_type", "new_type")
    )


@job
def landed_files_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate all landed files and posts, and quarantine invalid ones with their content and rejection reason.

    Returns one row per file with a `status` of 'ok', 'empty' or 'corrupt'. Posts are counted as missing an id,
    missing an edit history, or accepted; `bad_values` counts accepted posts with an unparseable timestamp or count.
    """
    validated = materialize(validate_posts(read_table(spark, data_dir, "landed_files")))
    rejected = validated.where("reason IS NOT NULL").select(
        "file_id", "query_name", "position", "reason", "content"
    )
    store(rejected, out_dir, "Corrupt files and rejected posts")
    return summarise_files(validated)


@job
def landed_schema_inference(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Infer the fields in each folder's landed JSON and store a proposed schema per folder.

    Returns one row per folder and field path, such as `entities.hashtags[].tag`, with the narrowest type that fits
    all its values, its post count, and when it was first and last seen. This reveals fields missing from the
    load jobs' declared schema; use `read_proposed_schema` to load them as well.
    """
    fields = materialize(
        infer_fields(read_table(spark, data_dir, "landed_files"), ["query_name"])
    )
    store(
        propose_schemas(fields),
        out_dir,
        "The schema that each folder's landed JSON suggests",
    )
    return fields.drop("steps")


@job
def schema_drift_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fields that were added, removed or changed type in the landed files from week to week.

    Each week is compared with the folder's most recent earlier week that had posts. This detects upstream
    schema changes that the load jobs would silently turn into nulls.
    """
    files = read_table(spark, data_dir, "landed_files").withColumn(
        "week_start", week_start("landed_at")
    )
    return weekly_schema_drift(
        materialize(infer_fields(files, ["query_name", "week_start"]))
    )


def _iter_scalar_fields(
    value: Any, segments: _FieldPath = ()
) -> Iterator[tuple[_FieldPath, int]]:
    if isinstance(value, dict):
        for key, child in value.items():
            yield from _iter_scalar_fields(child, (*segments, key))
    elif isinstance(value, list):
        for child in value:
            yield from _iter_scalar_fields(child, (*segments, None))
    elif value is not None:
        yield segments, _TYPE_FLAGS[type(value)]


def _extract_fields(posts: pd.Series) -> pd.Series:
    def extract_post_fields(post: Any) -> list[dict]:
        fields: dict[str, dict] = {}
        for segments, type_flag in _iter_scalar_fields(post.toPython()):
            path = "".join(
                "[]" if segment is None else f".{segment}" for segment in segments
            )[1:]
            fields.setdefault(
                path, {"path": path, "steps": json.dumps(segments), "kinds": 0}
            )["kinds"] |= type_flag
        return list(fields.values())

    return posts.map(extract_post_fields)


def _build_schemas(folders: pd.Series) -> pd.Series:
    return folders.map(
        lambda fields: _nested_type(
            [(json.loads(f["steps"]), f["data_type"]) for f in fields]
        )
    )


def _nested_type(fields: list[tuple[_FieldPath, str]]) -> str:
    """Build the DDL type for the given leaf fields. The first determines whether it is a scalar, array or struct."""
    first_segments, first_type = fields[0]
    if not first_segments:
        return first_type
    children: dict[str | None, list] = {}
    for segments, data_type in fields:
        if segments:
            children.setdefault(segments[0], []).append((segments[1:], data_type))
    if first_segments[0] is None:
        return f"array<{_nested_type(children[None])}>"
    keys = sorted(children.keys() - {None})
    return (
        "struct<"
        + ", ".join(
            f"`{key.replace('`', '``')}`: {_nested_type(children[key])}" for key in keys
        )
        + ">"
    )
