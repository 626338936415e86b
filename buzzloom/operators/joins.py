"""Equi-joins that handle skewed and null join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzloom.functions.nulls import all_not_null

# Broadcast threshold for a key-only DataFrame of known size, in key values (rows times columns).
MAX_BROADCAST_KEYS = 2_000_000


def look_up(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_nulls_by: str | None = None,
) -> DataFrame:
    """Join `fact_df` to `lookup_df`, which must be unique on `keys`. Null keys never match.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle.
    A lookup table just grouped by the join keys would not, leaving the hot key in a single task. Adding a
    hash of the keys to the join forces a new shuffle on both sides. If many fact rows have a null key,
    set `spread_nulls_by` to a column to salt them with.
    """
    key_hash = fact_hash = F.xxhash64(*keys)
    if spread_nulls_by:
        fact_hash = F.when(all_not_null(*keys), key_hash).otherwise(
            F.xxhash64(spread_nulls_by)
        )
    fact_df = fact_df.withColumn("_spread", fact_hash)
    lookup_df = lookup_df.withColumn("_spread", key_hash)
    return fact_df.join(lookup_df, ["_spread", *keys], how).drop("_spread")


def broadcast_if_small(keys_df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if `keys_df` is small enough, to avoid shuffling the other side of the join."""
    return (
        F.broadcast(keys_df)
        if row_count * len(keys_df.columns) <= MAX_BROADCAST_KEYS
        else keys_df
    )


def null_safe_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with a match in `keys_df`, joining on all its columns with null-safe equality."""
    return _null_safe_join(df, keys_df, "left_semi")


def null_safe_anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with no match in `keys_df`, joining on all its columns with null-safe equality."""
    return _null_safe_join(df, keys_df, "left_anti")


def _null_safe_join(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    key_cols = keys_df.columns
    join_condition = " AND ".join(f"`{name}` <=> `_wanted_{name}`" for name in key_cols)
    return df.join(
        keys_df.toDF(*(f"_wanted_{name}" for name in key_cols)),
        F.expr(join_condition),
        how,
    )
