"""Top-k selection and deduplication per group.

Spark applies a limit on `row_number` within each task before the shuffle, so each task shuffles at most
k rows per group, regardless of the group's size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Columns = Sequence[Column | str]

_SALT_BUCKETS = 4096


def top_k(
    df: DataFrame, keys: Columns, order: Columns, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the first `k` rows of each group in the given order, with their 1-based rank in `rank_col`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def first_per_key(df: DataFrame, keys: Columns, order: Columns) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row in the given order."""
    return top_k(df, keys, order, 1, "_position").drop("_position")


def latest_per_key(df: DataFrame, keys: Columns, sequence_cols: Columns) -> DataFrame:
    """Deduplicate by `keys`, keeping the latest row by `sequence_cols`. Nulls sort below any value."""
    return first_per_key(df, keys, [F.desc(column) for column in sequence_cols])


def top_k_with_total(
    df: DataFrame, keys: Sequence[str], order: Columns, k: int, value_col: str
) -> DataFrame:
    """Return the `top_k` rows with the group-wide sum of `value_col` as `total`, in a single scan.

    Each group is salted into buckets, and each bucket emits only its top `k` rows and its subtotal.
    """
    salt = F.pmod(F.xxhash64(*df.columns), _SALT_BUCKETS)
    salted_window = Window.partitionBy(*keys, "_shard")
    candidates_df = (
        df.withColumn("_shard", salt)
        .withColumn("_subtotal", F.sum(value_col).over(salted_window))
        .withColumn("_place", F.row_number().over(salted_window.orderBy(*order)))
        .filter(F.col("_place") <= k)
        .withColumn(
            "total",
            F.sum(F.expr("IF(_place = 1, _subtotal, 0)")).over(
                Window.partitionBy(*keys)
            ),
        )
    )
    return top_k(candidates_df.drop("_shard", "_subtotal", "_place"), keys, order, k)
