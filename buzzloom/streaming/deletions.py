"""Propagate post deletions to the silver table and all of its downstream tables."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzloom.catalog import job
from buzzloom.functions.nulls import all_not_null
from buzzloom.models.encoder import Encoder
from buzzloom.models.registry import ModelRegistry
from buzzloom.schemas import SILVER_COLUMNS
from buzzloom.session import run_concurrently
from buzzloom.sources.tables import read_table, stream_table
from buzzloom.storage.merge import insert_new
from buzzloom.storage.silver_table import checked_versions
from buzzloom.storage.table import Batch, KeyedTable, by_id_range
from buzzloom.storage.workspace import new_folder
from buzzloom.streaming.gold import GoldTable, PredictionTable
from buzzloom.streaming.silver import SilverLoad
from buzzloom.streaming.stream_job import cached, materialize_cache
from buzzloom.streaming.totals import KeywordCounts, LiveTotals
from buzzloom.topics import TECHNOLOGIES, Source

_EDIT_HISTORY_COLUMN = "edit_history_tweet_ids"


class SilverLoadWithDeletes(SilverLoad):
    """Loads the silver table from streams of typed posts and deletion notices, which may arrive in any order.

    A notice can reference any version of a thread and may arrive before the thread itself. The load therefore stores
    the ids from all notices, the id-to-thread mapping, and tombstones that block later arrivals of deleted threads.
    A delete appears as a retraction in the silver change feed, so downstream consumers need no special handling.
    """

    def __init__(
        self,
        raw_posts: DataFrame,
        deletion_notices: DataFrame,
        folder: str,
        sources: Sequence[Source] = TECHNOLOGIES,
        columns: Sequence[str] = SILVER_COLUMNS,
    ):
        versions = checked_versions(
            raw_posts, sources, (*columns, _EDIT_HISTORY_COLUMN)
        )
        super().__init__(versions.drop(_EDIT_HISTORY_COLUMN), folder, columns)
        valid_notices = deletion_notices.filter(all_not_null("id")).selectExpr(
            "id AS noticed_id", "landed_at"
        )
        self.stream = versions.unionByName(valid_notices, allowMissingColumns=True)

        def create_id_table(name: str, comment: str, *keys: str) -> KeyedTable:
            schema = ", ".join(f"{key} STRING" for key in keys)
            return KeyedTable(
                self.spark,
                f"{folder}/{name}",
                schema,
                comment,
                keys,
                by_id_range(keys[0]),
            )

        self._noticed = create_id_table(
            "noticed", "The ids that deletion notices have named", "id"
        )
        self._threads = create_id_table(
            "threads", "The threads that each known id belongs to", "id", "pk_id"
        )
        self.deleted = create_id_table(
            "deleted", "The threads that were deleted", "pk_id"
        )

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            materialize_cache(batch_df)
            versions = batch_df.filter("noticed_id IS NULL")
            valid_df = versions.filter("reason IS NULL")
            ids = valid_df.select(
                F.explode(
                    F.array_compact(F.array_append(_EDIT_HISTORY_COLUMN, F.col("id")))
                ).alias("id"),
                "pk_id",
            )
            new_ids, new_notices = run_concurrently(
                batch_df.sparkSession,
                lambda: insert_new(self._threads, ids, batch),
                lambda: insert_new(
                    self._noticed,
                    batch_df.selectExpr("noticed_id AS id").dropna(),
                    batch,
                ),
            )
            # Cache because a merge scans its input several times: for key lookup, range selection and partitioning.
            with cached(
                self._noticed_threads(new_ids, new_notices)
            ) as threads_to_delete:
                materialize_cache(threads_to_delete)
                newly_deleted = insert_new(
                    self.deleted, threads_to_delete, batch
                ).select("pk_id")
            self.silver.merge(
                versions,
                batch,
                newly_deleted.union(self.deleted.lookup(valid_df.select("pk_id"))),
            )

    def _noticed_threads(self, new_ids: DataFrame, new_notices: DataFrame) -> DataFrame:
        """Return the `pk_id` of threads that match a new notice, or that have a new id matching an earlier notice."""
        deleted_ids = new_notices.select("id")
        if self._noticed.version > 1:
            deleted_ids = deleted_ids.union(self._noticed.lookup(new_ids.select("id")))
        return self._threads.lookup(deleted_ids).select("pk_id")


@job
def silver_delete_propagation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    restart_at: datetime = datetime(2024, 2, 19, tzinfo=UTC),
) -> DataFrame:
    """Propagate deletes to the silver table and five downstream tables, and summarize their contents.

    Deletes are permanent. Returns one row per table, technology and `item`. The `item` is a thread and `amount` its
    row count, except in the totals (a language) and the keyword counts (a keyword), where `amount` is a post count.
    The job stops once all tables have processed the data that landed before `restart_at`, then resumes with the rest.
    """
    folder = out_dir or new_folder(spark)
    streams = (
        stream_table(spark, data_dir, name)
        for name in ("raw_posts", "deletion_notices")
    )
    load = SilverLoadWithDeletes(*streams, f"{folder}/silver")
    labeller = ModelRegistry(spark, folder).production(
        read_table(spark, data_dir, "labelled_posts")
    )
    extractor = Encoder(read_table(spark, data_dir, "word_vectors"))
    consumers = predictions, keywords, features, totals, counts = (
        PredictionTable(load.silver, f"{folder}/predictions", labeller),
        GoldTable.keywords(load.silver, f"{folder}/keywords", extractor),
        GoldTable.time_features(load.silver, f"{folder}/time_features"),
        LiveTotals(load.silver, f"{folder}/totals"),
        KeywordCounts(load.silver, f"{folder}/counts", extractor),
    )
    for _ in load.catch_up_around(restart_at):
        run_concurrently(spark, *(consumer.catch_up for consumer in consumers))

    summary_specs = {
        "current_posts": (load.silver, "twitter_query", "pk_id", "1L"),
        "gold_predictions": (predictions, "twitter_query", "pk_id", "1L"),
        "gold_keywords": (keywords, "twitter_query", "pk_id", "1L"),
        "time_features_stream": (features, "NULL", "pk_id", "1L"),
        "popularity_live_totals": (totals, "twitter_query", "lang", "posts"),
        "keyword_counts_stream": (counts, "twitter_query", "entity", "posts"),
    }
    table_dfs = (
        owner.table.read().selectExpr(f"'{name}'", *exprs)
        for name, (owner, *exprs) in summary_specs.items()
    )
    combined_df = reduce(DataFrame.union, table_dfs).toDF(
        "table_name", "twitter_query", "item", "amount"
    )
    return combined_df.groupBy(combined_df.columns[:-1]).agg(
        F.sum("amount").alias("amount")
    )
