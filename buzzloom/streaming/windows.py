"""Event-time window aggregations, deduplicated so that a post counts once even if it lands repeatedly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzloom.catalog import job
from buzzloom.functions.nulls import all_not_null
from buzzloom.functions.text import ascii_lower
from buzzloom.functions.times import SECONDS_PER_HOUR, time_bucket
from buzzloom.operators.ranking import top_k
from buzzloom.operators.versions import post_versions
from buzzloom.session import run_concurrently
from buzzloom.sources.tables import stream_table
from buzzloom.storage.merge import add_to_totals, insert_new, upsert_latest
from buzzloom.storage.table import SIGN, Batch, KeyedTable, Table, by_hour, by_id_range
from buzzloom.storage.workspace import new_folder
from buzzloom.streaming.stream_job import ChangeFeedConsumer, StreamJob, cached


class FirstLandings(StreamJob):
    """Deduplicates flattened post versions to the earliest `landed_at` per technology and id, in any input order.

    Rows that land more than `lateness_hours` after creation, or have no creation time, are quarantined in
    `set_aside` instead.
    """

    INPUT = (
        "twitter_query",
        "id",
        "created_at",
        "landed_at",
        "impression_count",
        "like_count",
    )

    def __init__(self, versions: DataFrame, folder: str, lateness_hours: int = 24):
        super().__init__(versions.select(*self.INPUT), folder)
        self.lateness_hours = lateness_hours
        schema = self.stream.schema
        keys = ["twitter_query", "id"]
        comment = "Every post as it first landed in time"
        self.table = KeyedTable(
            self.spark, f"{folder}/table", schema, comment, keys, by_id_range("id")
        )
        self.set_aside = Table(
            self.spark, f"{folder}/set_aside", schema, "Rows that are late or timeless"
        )

    def process(self, rows: DataFrame, batch: Batch) -> None:
        delay_micros = F.unix_micros("landed_at") - F.unix_micros("created_at")
        is_on_time = F.coalesce(
            delay_micros <= self.lateness_hours * SECONDS_PER_HOUR * 1_000_000,
            F.lit(False),
        )
        with cached(rows):
            run_concurrently(
                rows.sparkSession,
                lambda: upsert_latest(
                    self.table,
                    rows.filter(is_on_time),
                    [-F.unix_micros("landed_at")],
                    batch,
                ),
                lambda: self.set_aside.append(rows.filter(~is_on_time), batch),
            )


class HourlyPopularity(ChangeFeedConsumer):
    """Maintains post, impression and like totals per technology and hour.

    A batch only touches the hours it updates. Hours past the lateness threshold hold no streaming state and are
    not read again, unless a file with an old landing time is delivered late. A watermark would drop those rows.
    """

    _SCHEMA = "twitter_query STRING, window_start TIMESTAMP, posts BIGINT, impressions BIGINT, likes BIGINT"

    def __init__(self, landings: FirstLandings, folder: str):
        super().__init__(landings.table, folder)
        keys = ["twitter_query", "window_start"]
        comment = "Each technology's posts per hour"
        self.table = KeyedTable(
            self.spark,
            f"{folder}/table",
            self._SCHEMA,
            comment,
            keys,
            by_hour("window_start"),
        )

    def process(self, changes: DataFrame, batch: Batch) -> None:
        metrics = {
            "posts": F.lit(1),
            "impressions": F.col("impression_count"),
            "likes": F.col("like_count"),
        }
        deltas = changes.withColumns(
            {
                name: F.zeroifnull(metric) * F.col(SIGN)
                for name, metric in metrics.items()
            }
        )
        window_start = F.timestamp_seconds(
            time_bucket("created_at", SECONDS_PER_HOUR) * SECONDS_PER_HOUR
        )
        add_to_totals(
            self.table, deltas.withColumn("window_start", window_start), "posts", batch
        )


class HashtagWindows(StreamJob):
    """Maintains post counts per search query, hashtag and sliding window.

    Lateness is unbounded, so deduplication state is kept in a table rather than in Spark's state store.
    """

    _SEEN = "query_name STRING, window_start TIMESTAMP, tag STRING, id STRING"
    _COUNTS = "query_name STRING, window_start TIMESTAMP, tag STRING, posts BIGINT"

    def __init__(
        self,
        raw_posts: DataFrame,
        folder: str,
        duration: str = "24 hours",
        slide: str = "6 hours",
    ):
        windowed_tags = (
            raw_posts.select(
                "query_name",
                "id",
                "created_at",
                F.explode("entities.hashtags.tag").alias("tag"),
            )
            .filter(all_not_null("created_at", "tag"))
            .withColumn("tag", ascii_lower("tag"))
            .select(
                "query_name",
                F.window("created_at", duration, slide)["start"].alias("window_start"),
                "tag",
                "id",
            )
        )
        super().__init__(windowed_tags, folder)
        keys = ["query_name", "window_start", "tag"]
        self._seen = KeyedTable(
            self.spark,
            f"{folder}/seen",
            self._SEEN,
            "Hashtag uses that were counted",
            [*keys, "id"],
            by_id_range("id"),
        )
        self.table = KeyedTable(
            self.spark,
            f"{folder}/table",
            self._COUNTS,
            "Posts per hashtag and window",
            keys,
            by_hour("window_start"),
        )

    def leaders(self, k: int = 10) -> DataFrame:
        """Return the top `k` hashtags per search query and window, with their `rank`."""
        return top_k(
            self.table.read(),
            ["query_name", "window_start"],
            [F.desc("posts"), "tag"],
            k,
        )

    def process(self, rows: DataFrame, batch: Batch) -> None:
        add_to_totals(
            self.table,
            insert_new(self._seen, rows, batch).withColumn("posts", F.lit(1)),
            "posts",
            batch,
        )


@job
def popularity_hourly_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count posts per technology and hour as they land, quarantining those more than a day late.

    Each post id counts once per technology, in its creation hour and with the metrics of its earliest
    landed record. An edit has its own id and is counted separately.
    """
    folder = out_dir or new_folder(spark)
    landings = FirstLandings(
        post_versions(stream_table(spark, data_dir, "raw_posts")), f"{folder}/landings"
    )
    hourly = HourlyPopularity(landings, f"{folder}/hourly")
    landings.catch_up()
    hourly.catch_up()
    return hourly.table.read()


@job
def hashtag_sliding_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track the top ten hashtags per search query over a 24-hour window that slides every six hours.

    A post counts once per tag and window, regardless of duplicates or lateness. Tags are compared ignoring
    ASCII case, and ties are broken alphabetically.
    """
    windows = HashtagWindows(
        stream_table(spark, data_dir, "raw_posts"), out_dir or new_folder(spark)
    )
    windows.catch_up()
    return windows.leaders()
