"""Window functions that scale to large or skewed groups.

A standard window sorts each group in a single task. `with_window_columns` range-partitions large groups
by their sort order, evaluates the window within each range, and combines the result with one-row
summaries of the other ranges. Range boundaries are sampled; they affect only how the work is
distributed, never the result.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from buzzloom.functions.nulls import all_not_null
from buzzloom.storage.workspace import materialize

ROWS_PER_RANGE = 10_000
MAX_RANGE_BOUNDARIES = 16_384
# Groups with fewer sampled boundaries than this are small enough not to be split.
_MIN_RANGE_BOUNDARIES = 5


class WindowFunction(NamedTuple):
    """A window function decomposed into four parts for range-partitioned evaluation."""

    within: Callable[[WindowSpec], Column]
    """Computes the local value within a range."""
    summary: Column
    """The aggregate that summarizes a whole range."""
    across: Callable[[Column, WindowSpec], Column]
    """Computes a range's carry-over value from the summaries of its group's ranges."""
    combine: Callable[[Column, Column], Column]
    """Combines the local value with the carry-over value (null if there is none)."""


def position() -> WindowFunction:
    """Return the 1-based row number within the group."""
    return WindowFunction(
        lambda rows: F.row_number().over(rows).cast("long"),
        F.count("*"),
        lambda counts, window: F.sum(counts).over(_before(window)),
        lambda row_number, offset: row_number + F.coalesce(offset, F.lit(0)),
    )


def previous_row(*columns: str) -> WindowFunction:
    """Return the previous row's `columns` as a struct, or null for a group's first row."""
    return _offset_window_function(F.struct(*columns), F.lag, F.max_by)


def next_row(*columns: str) -> WindowFunction:
    """Return the next row's `columns` as a struct, or null for a group's last row."""
    return _offset_window_function(F.struct(*columns), F.lead, F.min_by)


def max_before(value: Column | str) -> WindowFunction:
    """Return the maximum value over the group's preceding rows."""
    return WindowFunction(
        lambda rows: F.max(value).over(_before(rows)),
        F.max(value),
        lambda maxima, window: F.max(maxima).over(_before(window)),
        F.greatest,
    )


def with_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    sample_from: DataFrame | None = None,
    **window_funcs: WindowFunction,
) -> DataFrame:
    """Add a column for each window function, partitioned by `keys` and sorted ascending by `order`.

    `rows` is scanned more than once, so it must be deterministic. To save one scan, pass a cheaper
    DataFrame with the same key and sort columns as `sample_from`, such as the input before deduplication.
    """
    order_cols = (
        F.col(column) if isinstance(column, str) else column for column in order
    )
    sort_key = F.struct(
        F.struct(*keys).alias("key"),
        *(column.alias(f"by{i}") for i, column in enumerate(order_cols)),
    )
    keyed_df = rows.withColumn("_place", sort_key)
    boundaries = _sample_range_boundaries(
        keys,
        keyed_df if sample_from is None else sample_from.withColumn("_place", sort_key),
    )
    if not boundaries:
        group_window = Window.partitionBy(*keys).orderBy(*order)
        return rows.withColumns(
            {name: func.within(group_window) for name, func in window_funcs.items()}
        )

    group_hashes, json_boundaries = zip(*boundaries)
    is_split_group = F.xxhash64(*keys).isin(*set(group_hashes))
    boundaries_type = ArrayType(keyed_df.schema["_place"].dataType)
    sorted_boundaries = F.sort_array(
        F.from_json(F.lit(f"[{','.join(json_boundaries)}]"), boundaries_type)
    )
    range_number = F.when(
        is_split_group, _range_number(sorted_boundaries, len(boundaries))
    ).otherwise(0)
    bucketed_df = keyed_df.withColumns(
        {"_key": F.col("_place.key"), "_range": range_number}
    )

    # Only groups with boundaries span multiple ranges, so the broadcast has at most 2 * MAX_RANGE_BOUNDARIES rows.
    summary_window = Window.partitionBy("_key").orderBy("_range")
    carry_over_df = (
        bucketed_df.filter(is_split_group)
        .groupBy("_key", "_range")
        .agg(*(func.summary.alias(name) for name, func in window_funcs.items()))
        .withColumns(
            {
                f"_other_{name}": func.across(F.col(name), summary_window)
                for name, func in window_funcs.items()
            }
        )
        .drop(*window_funcs)
    )
    local_window = Window.partitionBy("_range", *keys).orderBy(*order)
    result_cols = {
        name: func.combine(func.within(local_window), F.col(f"_other_{name}"))
        for name, func in window_funcs.items()
    }
    result_df = bucketed_df.join(
        F.broadcast(carry_over_df), ["_key", "_range"], "left"
    ).withColumns(result_cols)
    return result_df.select(*rows.columns, *window_funcs)


def as_of_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    Timestamp ties are broken by the highest values of `ties`. Left rows with no match, or with a null key
    or timestamp, get nulls. Both sides are unioned into one timeline to avoid generating candidate pairs.
    """
    value_cols = [
        name for name in right_df.columns if name not in (key, right_time, *ties)
    ]
    payload = F.struct(right_time, *ties, *value_cols)
    right_events_df = right_df.filter(all_not_null(key, right_time)).select(
        key, F.col(right_time).alias("_time"), payload.alias("_fact")
    )

    # Right rows have a null `_turn`, so they sort first. The hash lets left rows with equal timestamps span ranges.
    left_events_df = left_df.withColumns(
        {"_time": F.col(left_time), "_turn": F.xxhash64(*left_df.columns)}
    )
    timeline_df = materialize(
        left_events_df.unionByName(right_events_df, allowMissingColumns=True)
    )
    filled_df = with_window_columns(
        timeline_df, [key], ["_time", "_turn"], _latest=max_before("_fact")
    )
    return filled_df.filter("_turn IS NOT NULL").select(*left_df.columns, "_latest.*")


def with_validity_intervals(
    rows: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Add SCD Type 2 `valid_from` and `valid_to` columns. `valid_to` is null for each key's latest row."""
    with_next_df = with_window_columns(rows, keys, [time_col], _next=next_row(time_col))
    return with_next_df.withColumns(
        {"valid_from": F.col(time_col), "valid_to": F.col("_next")[time_col]}
    ).drop("_next")


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _offset_window_function(
    row: Column, offset_func: Callable, boundary_agg: Callable
) -> WindowFunction:
    return WindowFunction(
        lambda rows: offset_func(row).over(rows),
        boundary_agg(row, "_place"),
        lambda boundary_rows, window: offset_func(boundary_rows).over(window),
        F.coalesce,
    )


def _sample_range_boundaries(
    keys: Sequence[str], keyed_df: DataFrame
) -> list[tuple[int, str]]:
    """Sample up to MAX_RANGE_BOUNDARIES boundaries from large groups, as (group hash, JSON sort key) pairs."""
    sample_df = keyed_df.select(F.xxhash64(*keys).alias("group"), "_place").sample(
        1 / ROWS_PER_RANGE, seed=0
    )
    return (
        sample_df.orderBy(F.xxhash64("_place"))
        .limit(MAX_RANGE_BOUNDARIES)
        .withColumn("cuts", F.count("*").over(Window.partitionBy("group")))
        .filter(F.col("cuts") >= _MIN_RANGE_BOUNDARIES)
        .select("group", F.to_json("_place"))
        .collect()
    )


def _range_number(sorted_boundaries: Column, count: int) -> Column:
    """Count the boundaries at or before the row's sort key, using binary search."""
    strides = F.lit([1 << bit for bit in reversed(range(count.bit_length()))])

    def advance(offset: Column, stride: Column) -> Column:
        can_advance = F.get(sorted_boundaries, offset + stride - 1) <= F.col("_place")
        return F.when(can_advance, offset + stride).otherwise(offset)

    return F.aggregate(strides, F.lit(0), advance)
