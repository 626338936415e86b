"""Strategies for merging a batch into a keyed table. Each returns the batch's changes, even on replay."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzzloom.operators.ranking import latest_per_key
from buzzloom.storage.table import SIGN, Batch, KeyedTable


def upsert_latest(
    table: KeyedTable,
    source_df: DataFrame,
    sequence_by: Sequence[Column | str],
    batch: Batch | None = None,
    deleted: DataFrame | None = None,
) -> DataFrame:
    """Upsert rows, keeping the one with the greatest `sequence_by` values per key (SCD type 1).

    Rows that are not newer than the stored row are ignored, so the merge is idempotent and order-independent.
    The returned changes hold every accepted row, plus each replaced row with `_sign` -1. Key matching is null-safe.
    Keys in `deleted` are removed in the same write, and incoming rows for them are ignored.
    """
    source_df = source_df.to(table.schema)
    if not table.version and deleted is None:
        return table.put(
            latest_per_key(table.in_ranges(source_df), table.range_keys, sequence_by),
            batch,
            ranged=True,
        )

    # Rank incoming rows, stored rows and deletions in one shuffle. `_sign` is the change a row would apply if
    # emitted: 1 inserts it and -1 retracts it.
    candidates = source_df.withColumn(SIGN, F.lit(1))
    if deleted is not None:
        candidates = candidates.unionByName(deleted, allowMissingColumns=True)
    if table.version:
        candidates = candidates.unionByName(
            table.lookup(candidates.select(table.keys)).withColumn(SIGN, F.lit(-1))
        )
    precedence_window = Window.partitionBy(table.range_keys).orderBy(
        F.isnotnull(SIGN), *map(F.desc, sequence_by), SIGN
    )
    ranked = table.in_ranges(candidates).withColumn(
        "_wins", F.row_number().over(precedence_window) == 1
    )
    return table.put(ranked.filter(f"{SIGN} = IF(_wins, 1, -1)"), batch, ranged=True)


def insert_new(
    table: KeyedTable, source_df: DataFrame, batch: Batch | None = None
) -> DataFrame:
    """Insert one row for each key that is not already in the table."""
    return upsert_latest(table, source_df, table.keys, batch)


def add_to_totals(
    table: KeyedTable, deltas: DataFrame, count_column: str, batch: Batch | None = None
) -> DataFrame:
    """Add signed `deltas` to every non-key column. Delete keys whose `count_column` is no longer positive."""
    sums = [
        F.sum(name).alias(name) for name in table.schema.names if name not in table.keys
    ]
    totals = deltas.groupBy(table.keys).agg(*sums)
    if table.version:
        totals = (
            totals.unionByName(table.lookup(totals.select(table.keys)))
            .groupBy(table.keys)
            .agg(*sums)
        )
    return table.put(
        totals.withColumn(SIGN, F.when(F.col(count_column) > 0, 1).otherwise(-1)), batch
    )
