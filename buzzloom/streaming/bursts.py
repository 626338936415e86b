"""Sessionize conversations into bursts: runs of posts separated by no more than a given inactivity gap."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buzzloom.catalog import job
from buzzloom.functions.nulls import all_not_null
from buzzloom.functions.times import time_bucket
from buzzloom.operators.joins import look_up
from buzzloom.sources.tables import stream_table
from buzzloom.storage.table import Batch, KeyedTable, by_id_range
from buzzloom.storage.workspace import new_folder
from buzzloom.streaming.stream_job import StreamJob, cached


class ConversationBursts(StreamJob):
    """Maintains each conversation's bursts. A post can arrive arbitrarily late and may merge two bursts.

    Time is bucketed into slots the length of the gap, so posts in the same slot always share a burst. Bursts are
    derived from one time range per slot, so the number of ranges is bounded by elapsed time regardless of post
    volume. Only the bursts affected by a batch are reaggregated.
    """

    _SCHEMA = "conversation_id STRING, burst_start TIMESTAMP, burst_end TIMESTAMP, posts BIGINT, authors BIGINT"

    def __init__(self, raw_posts: DataFrame, folder: str, gap_seconds: int = 1800):
        posts_df = raw_posts.filter(
            all_not_null("conversation_id", "created_at")
        ).select(
            "conversation_id",
            time_bucket("created_at", gap_seconds).alias("slot"),
            "created_at",
            "id",
            "author_id",
        )
        super().__init__(posts_df, folder)
        self._gap_seconds = gap_seconds
        self._posts = KeyedTable(
            self.spark,
            f"{folder}/posts",
            posts_df.schema,
            "The posts behind the bursts",
            posts_df.columns,
            "slot",
        )
        keys = ["conversation_id", "burst_start"]
        comment = "Bursts of conversations, lone posts included"
        self.table = KeyedTable(
            self.spark,
            f"{folder}/table",
            self._SCHEMA,
            comment,
            keys,
            by_id_range("conversation_id"),
        )

    def bursts(self, min_posts: int = 2) -> DataFrame:
        """Return the bursts with at least `min_posts` posts."""
        return self.table.read().filter(F.col("posts") >= min_posts)

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        new_posts_df = self._posts.put(batch_df.distinct(), batch)
        with cached(self._touched_bursts(new_posts_df)) as affected_df:
            replaced_keys_df = affected_df.select(
                "conversation_id", F.explode("stored_starts").alias("burst_start")
            )
            self.table.put(self._counted(affected_df), batch, withdraw=replaced_keys_df)

    def _touched_bursts(self, new_posts_df: DataFrame) -> DataFrame:
        """Return the bursts containing new posts, each with the start times of the stored bursts it replaces."""
        new_slots_df = new_posts_df.groupBy("conversation_id", "slot").agg(
            F.min("created_at").alias("burst_start"),
            F.max("created_at").alias("burst_end"),
        )
        existing_df = self.table.lookup(new_slots_df.select("conversation_id")).drop(
            "posts", "authors"
        )

        window = Window.partitionBy("conversation_id").orderBy("burst_start", "slot")
        max_prev_end = F.max("burst_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        exceeds_gap = (
            F.unix_micros("burst_start") - F.unix_micros(max_prev_end)
            > self._gap_seconds * 1_000_000
        )
        return (
            new_slots_df.unionByName(existing_df, allowMissingColumns=True)
            .withColumn("after_pause", exceeds_gap)
            .withColumn("burst", F.count_if("after_pause").over(window))
            .groupBy("conversation_id", "burst")
            .agg(
                F.min("burst_start").alias("burst_start"),
                F.max("burst_end").alias("burst_end"),
                F.count("slot").alias("new_slots"),
                F.expr(
                    "collect_list(burst_start) FILTER (WHERE slot IS NULL) AS stored_starts"
                ),
            )
            .filter("new_slots > 0")
        )

    def _counted(self, bursts_df: DataFrame) -> DataFrame:
        burst_columns = ("conversation_id", "burst_start", "burst_end")
        first_slot, last_slot = (
            time_bucket(column, self._gap_seconds) for column in burst_columns[1:]
        )
        slots_df = bursts_df.select(
            *burst_columns, F.explode(F.sequence(first_slot, last_slot)).alias("slot")
        )
        posts_df = self._posts.lookup(slots_df.select("conversation_id", "slot"))
        return (
            look_up(posts_df, slots_df, ["conversation_id", "slot"], "inner")
            .groupBy(*burst_columns)
            .agg(
                F.count_distinct("id").alias("posts"),
                F.count_distinct("author_id").alias("authors"),
            )
        )


@job
def conversation_bursts_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect bursts of two or more posts, at most half an hour apart, within conversations.

    Returns one row per burst across all folders, with its time range and distinct post and author counts. Bursts
    distinguish active discussions from threads that only get occasional replies.
    """
    detector = ConversationBursts(
        stream_table(spark, data_dir, "raw_posts"), out_dir or new_folder(spark)
    )
    detector.catch_up()
    return detector.bursts()
