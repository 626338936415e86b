"""History tables that track how each thread changes over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzloom.catalog import job
from buzzloom.functions.nulls import all_not_null
from buzzloom.functions.posts import to_numeric_id, original_post_id
from buzzloom.functions.times import calendar_features
from buzzloom.operators.ordered import (
    with_window_columns,
    max_before,
    with_validity_intervals,
)
from buzzloom.operators.ranking import latest_per_key
from buzzloom.operators.versions import post_versions, version_sequence
from buzzloom.session import run_concurrently
from buzzloom.sources.tables import stream_table
from buzzloom.storage.table import SIGN, Batch, KeyedTable, Table, by_id_range
from buzzloom.storage.workspace import new_folder
from buzzloom.streaming.stream_job import StreamJob


class ChangeFeed(StreamJob):
    """Appends one row for each landing time at which a thread changed: an insert, an edit or a refresh.

    Unlike the silver table's own change feed, which is per micro-batch, this feed does not depend on how the flattened
    post versions are batched. Consumers stream it with `table.changes()`. It is append-only as long as each landing
    arrives complete and in order. Late rows from the same or an older landing also correct the thread's affected rows.
    """

    INPUT = (
        "pk_id",
        "landed_at",
        "id",
        "precedence",
        "twitter_query",
        "lang",
        "text",
        "like_count",
    )
    _SCHEMA = (
        "pk_id STRING, landed_at TIMESTAMP, change_type STRING, id STRING, previous_id STRING, "
        "twitter_query STRING, lang STRING, text STRING, like_count BIGINT, precedence BIGINT"
    )

    def __init__(self, versions: DataFrame, folder: str):
        super().__init__(
            versions.select(*self.INPUT).filter("pk_id IS NOT NULL"), folder
        )
        comment = "Every accepted change of a post, by landing"
        keys = ["pk_id", "landed_at"]
        self.table = KeyedTable(
            self.spark,
            f"{folder}/table",
            self._SCHEMA,
            comment,
            keys,
            by_id_range("pk_id"),
        )

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        existing = self.table.lookup(batch_df.select("pk_id"))
        combined = batch_df.unionByName(existing.select(*self.INPUT))
        post_id = to_numeric_id("id")
        prev_id = F.col("earlier_id")
        deduplicated = latest_per_key(combined, self.table.keys, version_sequence())
        ordered = with_window_columns(
            deduplicated,
            ["pk_id"],
            ["landed_at"],
            sample_from=combined,
            earlier_id=max_before(post_id),
        )
        change_type = (
            F.when(prev_id.isNull(), "insert")
            .when(post_id > prev_id, "edit")
            .when(post_id == prev_id, "refresh")
        )

        change_record = F.struct("id", "precedence", "previous_id")
        changes = (
            ordered.withColumns(
                {"change_type": change_type, "previous_id": prev_id.cast("string")}
            )
            .join(
                existing.select(*self.table.keys, change_record.alias("published")),
                self.table.keys,
                "left",
            )
            .filter(
                ~F.when(all_not_null("change_type"), change_record).eqNullSafe(
                    F.col("published")
                )
            )
        )
        self.table.put(
            changes.withColumn(SIGN, F.expr("IF(change_type IS NULL, -1, 1)")), batch
        )


class FeatureHistory(StreamJob):
    """Maintains each thread's calendar features as SCD Type 2 validity intervals over its creation times.

    Each batch is merged with the stored timestamps of the affected threads, so a late-arriving version splits
    the interval that contains it. Only new and shortened intervals are written.
    """

    _SCHEMA = "pk_id STRING, created_at TIMESTAMP, day_of_week INT, is_weekend INT, valid_from TIMESTAMP, valid_to TIMESTAMP"

    def __init__(self, raw_posts: DataFrame, folder: str):
        super().__init__(
            raw_posts.select(
                original_post_id().alias("pk_id"), "created_at", "id", "query_name"
            ),
            folder,
        )
        comment = "The calendar features of every post over time"
        keys = ["pk_id", "created_at"]
        self.table = KeyedTable(
            self.spark,
            f"{folder}/table",
            self._SCHEMA,
            comment,
            keys,
            by_id_range("pk_id"),
        )
        self.quarantine = Table(
            self.spark,
            f"{folder}/quarantine",
            self.stream.schema,
            "Rows without key or time",
        )

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        is_valid = all_not_null(*self.table.keys)
        valid_keys = batch_df.filter(is_valid).select(self.table.keys)
        rejected = batch_df.filter(~is_valid).hint("rebalance")
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.table.put(self._changed_intervals(valid_keys), batch),
            lambda: self.quarantine.append(rejected, batch),
        )

    def _changed_intervals(self, incoming_keys: DataFrame) -> DataFrame:
        keys = self.table.keys
        existing = self.table.lookup(incoming_keys.select("pk_id")).select(
            *keys, "valid_from", "valid_to"
        )
        timestamps = (
            incoming_keys.unionByName(existing, allowMissingColumns=True)
            .groupBy(keys)
            .agg(
                F.max("valid_from").isNull().alias("is_new"),
                F.max("valid_to").alias("stored_end"),
            )
        )
        changed = with_validity_intervals(timestamps, ["pk_id"], "created_at").filter(
            "is_new OR NOT valid_to <=> stored_end"
        )
        return changed.select("*", *calendar_features("created_at"))


@job
def silver_change_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish every insert, edit and refresh of a post as an append-only change feed.

    Returns one row per thread and landing time at which it changed. An 'edit' has a higher id than `previous_id`
    and a 'refresh' has the same id. Late-arriving older versions are ignored.
    """
    feed = ChangeFeed(
        post_versions(stream_table(spark, data_dir, "raw_posts")),
        out_dir or new_folder(spark),
    )
    feed.catch_up()
    return feed.table.read().drop("precedence")


@job
def time_features_history_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the full history of each post's calendar features, however late its versions arrive.

    Returns one row per thread and creation time, across all folders, valid until the thread's next creation time.
    This supports point-in-time feature lookups for models.
    """
    history = FeatureHistory(
        stream_table(spark, data_dir, "raw_posts"), out_dir or new_folder(spark)
    )
    history.catch_up()
    return history.table.read()
