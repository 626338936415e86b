"""The silver table, its quarantine table and its load log, shared by batch and streaming loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from buzzloom.operators.versions import (
    post_versions,
    rejection_reason,
    version_sequence,
)
from buzzloom.schemas import SILVER_COLUMNS
from buzzloom.session import run_concurrently
from buzzloom.storage.merge import upsert_latest
from buzzloom.storage.table import Batch, KeyedTable, Table, by_id_range
from buzzloom.topics import TECHNOLOGIES, Source

# Tiebreakers stored with each post to determine which of two rows with the same id is newer.
ORDERING_COLUMNS = ("landed_at", "precedence")

_LOG = "batch BIGINT, loaded_at TIMESTAMP, rows_read BIGINT, rows_rejected BIGINT, corrupt_files BIGINT"


class SilverTable:
    """A table with one row per edit thread, stored under `folder`.

    `input_schema` describes the rows to merge: the `columns` to store, the ORDERING_COLUMNS, a `reason` that
    is null unless the row is rejected, and any extra columns to record in the quarantine table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        input_schema: StructType,
        columns: Sequence[str],
    ):
        if missing := {"id", "pk_id"} - set(columns):
            raise ValueError(f"a silver table needs the columns {sorted(missing)}")
        self.columns = list(columns)
        table_schema = StructType(
            [input_schema[name] for name in (*columns, *ORDERING_COLUMNS)]
        )
        comment = "The newest version of every post"
        self.table = KeyedTable(
            spark,
            f"{folder}/table",
            table_schema,
            comment,
            ["pk_id"],
            by_id_range("pk_id"),
        )
        self.quarantine = Table(
            spark,
            f"{folder}/quarantine",
            input_schema,
            "Input that could not be loaded, and why",
        )
        self.log = Table(
            spark, f"{folder}/log", _LOG, "Rows read and rejected per load"
        )

    def merge(
        self,
        versions: DataFrame,
        batch: Batch | None = None,
        deletes: DataFrame | None = None,
    ) -> DataFrame:
        """Atomically upsert post versions and delete the threads in `deletes`. Return the table's changes."""
        metrics_df = versions.agg(
            F.lit(batch.number if batch else None).cast("long").alias("batch"),
            F.current_timestamp().alias("loaded_at"),
            F.expr("count_if(reason IS DISTINCT FROM 'corrupt_file') AS rows_read"),
            F.expr("count_if(reason != 'corrupt_file') AS rows_rejected"),
            F.expr("count_if(reason = 'corrupt_file') AS corrupt_files"),
        )
        changes_df, *_ = run_concurrently(
            versions.sparkSession,
            lambda: upsert_latest(
                self.table,
                versions.filter("reason IS NULL"),
                version_sequence(),
                batch,
                deletes,
            ),
            lambda: self.quarantine.append(
                versions.filter("reason IS NOT NULL").hint("rebalance"), batch
            ),
            lambda: self.log.append(metrics_df, batch),
        )
        return changes_df

    def posts(self) -> DataFrame:
        """Return the current version of each post."""
        return self.table.read().select(self.columns)


def checked_versions(
    raw_posts: DataFrame,
    sources: Sequence[Source] = TECHNOLOGIES,
    columns: Sequence[str] = SILVER_COLUMNS,
) -> DataFrame:
    """Return the sources' typed posts with a rejection `reason` column, as `SilverTable.merge` expects."""
    return post_versions(raw_posts, sources).select(
        *columns, *ORDERING_COLUMNS, rejection_reason().alias("reason")
    )
