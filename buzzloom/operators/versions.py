"""Flatten raw posts into post versions and select the latest version of each edit thread."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzloom.functions.nulls import all_not_null
from buzzloom.functions.posts import (
    to_numeric_id,
    original_post_id,
    original_post_numeric_id,
)
from buzzloom.operators.ranking import latest_per_key
from buzzloom.schemas import METRICS, POST_FIELDS
from buzzloom.topics import TECHNOLOGIES, Source


def tag_folders(raw_posts: DataFrame, sources: Sequence[Source]) -> DataFrame:
    """Filter to the sources' folders, adding each source's tag as `twitter_query` and position as `precedence`."""
    folders = [source.folder for source in sources]
    precedence = F.array_position(F.lit(folders), F.col("query_name"))
    tag = F.get(F.lit([source.tag for source in sources]), (precedence - 1).cast("int"))
    return raw_posts.filter(F.col("query_name").isin(folders)).withColumns(
        {"twitter_query": tag, "precedence": precedence}
    )


def union_tagged(inputs: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Tag each input and union them by column name, filling missing columns with null."""
    tagged_dfs = (df.withColumn("twitter_query", F.lit(tag)) for tag, df in inputs)
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def flatten(posts: DataFrame) -> DataFrame:
    """Add the five public metrics as top-level columns, along with the thread key `pk_id`."""
    existing_cols = set(posts.columns)
    missing_exprs = [
        f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in POST_FIELDS.items()
        if name not in existing_cols
    ]
    if missing_exprs:
        posts = posts.selectExpr("*", *missing_exprs)
    return posts.select(
        "*",
        *(f"public_metrics.{metric}" for metric in METRICS),
        original_post_id().alias("pk_id"),
    )


def post_versions(
    raw_posts: DataFrame, sources: Sequence[Source] = TECHNOLOGIES
) -> DataFrame:
    """Tag and flatten all raw posts from `sources`. Supports batch and streaming DataFrames."""
    return flatten(tag_folders(raw_posts, sources))


def rejection_reason() -> Column:
    """Return the reason a flattened post is rejected from the silver table, or null if it is valid."""
    return F.expr(
        "CASE WHEN id IS NULL THEN 'missing_id' WHEN pk_id IS NULL THEN 'missing_key' END"
    )


def version_sequence() -> list[Column]:
    """Return the columns that order a thread's versions: numeric ID, then landing time, then source precedence."""
    return [to_numeric_id("id"), F.col("landed_at"), F.col("precedence")]


def most_recent_posts(versions: DataFrame, limit: int) -> DataFrame:
    """Return the latest versions of the `limit` threads with the highest IDs. Other threads shuffle only their IDs."""
    threads_df = versions.groupBy(original_post_numeric_id().alias("thread")).agg(
        F.max(to_numeric_id("id")).alias("newest")
    )
    recent_df = (
        threads_df.filter(all_not_null("thread", "newest"))
        .orderBy(F.desc("newest"), F.desc("thread"))
        .limit(limit)
    )
    return get_latest_versions(
        versions.join(
            recent_df, original_post_numeric_id() == F.col("thread"), "left_semi"
        )
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each edit thread, partitioned by `pk_number` (the numeric `pk_id`)."""
    keyed_df = versions.withColumn("pk_number", original_post_numeric_id()).filter(
        all_not_null("id", "pk_number")
    )
    latest_df = latest_per_key(keyed_df, ["pk_number"], version_sequence())
    return latest_df.withColumn("pk_id", F.col("pk_number").cast("string"))
