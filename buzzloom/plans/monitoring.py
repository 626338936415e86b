"""Ingestion monitoring: high-water mark history, missing posts and landing latency."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buzzloom.catalog import job
from buzzloom.functions.posts import to_numeric_id
from buzzloom.functions.times import SECONDS_PER_HOUR, utc_date
from buzzloom.operators.joins import look_up, null_safe_anti_join
from buzzloom.operators.ordered import with_window_columns, max_before
from buzzloom.operators.versions import post_versions, version_sequence
from buzzloom.plans.polling import RunLog
from buzzloom.sources.tables import read_table
from buzzloom.storage.workspace import materialize, new_folder


def landing_sizes(raw_posts: DataFrame) -> DataFrame:
    """Return the `row_count` and maximum numeric id (`newest`) per folder and landed batch."""
    return raw_posts.groupBy("query_name", "landed_at").agg(
        F.count("*").alias("row_count"), F.max(to_numeric_id("id")).alias("newest")
    )


def high_water_mark_history(raw_posts: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the high-water mark before and after each `landing_sizes` batch, with its new and old post counts."""
    batch_marks = with_window_columns(
        batches, ["query_name"], ["landed_at"], mark=max_before("newest")
    )
    posts = raw_posts.select(
        "query_name", "landed_at", to_numeric_id("id").alias("id")
    ).distinct()
    return (
        look_up(posts, batch_marks, ["query_name", "landed_at"], "inner")
        .groupBy(batch_marks.columns)
        .agg(F.count("*").alias("posts"), F.expr("count_if(id <= mark) AS old_posts"))
        .selectExpr(
            "query_name",
            "landed_at",
            "row_count",
            "string(newest) AS newest_id",
            "string(mark) AS mark_before",
            "string(greatest(mark, newest)) AS mark_after",
            "posts - old_posts AS new_posts",
            "old_posts",
        )
    )


def missed_posts(snapshots: DataFrame, raw_posts: DataFrame) -> DataFrame:
    """Return snapshot posts that never landed. The real-time poller can no longer fetch those flagged `below_mark`."""
    post_keys = ["query_name", "id"]
    missed = (
        null_safe_anti_join(snapshots, raw_posts.select(post_keys).distinct())
        .groupBy(post_keys)
        .agg(
            F.min("snapshot_date").alias("first_snapshot"),
            F.max("snapshot_date").alias("last_snapshot"),
            F.max_by("created_at", "snapshot_date").alias("created_at"),
            F.max_by("text", "snapshot_date").alias("text"),
        )
    )
    # There is one high-water mark per search query, so they are safe to broadcast.
    marks = F.broadcast(
        raw_posts.groupBy("query_name").agg(F.max(to_numeric_id("id")).alias("mark"))
    )
    below_mark = F.coalesce(to_numeric_id("id") < F.col("mark"), F.lit(False))
    return (
        missed.join(marks, "query_name", "left")
        .withColumn("below_mark", below_mark)
        .drop("mark")
    )


def find_removed_posts(
    snapshots: DataFrame, raw_posts: DataFrame, window_days: int = 7
) -> DataFrame:
    """Find posts that permanently disappeared from a query's snapshots while still within the search window.

    `reason` is 'edited' if a newer version has landed, otherwise 'deleted'.
    """
    join_keys = ["query_name", "last_snapshot"]
    next_day = F.lead("last_snapshot").over(
        Window.partitionBy("query_name").orderBy("last_snapshot")
    )
    days = (
        snapshots.select("query_name", "snapshot_date")
        .distinct()
        .toDF(*join_keys)
        .withColumn("missing_from", next_day)
    )
    last_seen = snapshots.groupBy("query_name", "id").agg(
        F.max("snapshot_date").alias("last_snapshot"),
        F.max_by("created_at", "snapshot_date").alias("created_at"),
    )
    removed = look_up(last_seen, days, join_keys).filter(
        F.datediff("missing_from", utc_date("created_at")) < window_days
    )
    superseded = (
        raw_posts.select(
            to_numeric_id("id").alias("newer"),
            F.explode("edit_history_tweet_ids").alias("id"),
        )
        .filter(to_numeric_id("id") < F.col("newer"))
        .select("id", F.lit("edited").alias("reason"))
        .distinct()
    )
    return look_up(removed, superseded, ["id"]).selectExpr(
        "query_name",
        "id",
        "created_at",
        "last_snapshot",
        "missing_from",
        "coalesce(reason, 'deleted') AS reason",
    )


def landing_delays(
    raw_posts: DataFrame, late_after_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Summarise the seconds from post creation to first landing per folder and day. Quantiles are approximate."""
    first_landings = raw_posts.groupBy("query_name", "id").agg(
        F.min("landed_at").alias("landed_at"),
        F.min_by("created_at", "landed_at").alias("created_at"),
    )
    delay = F.floor(
        (F.unix_micros("landed_at") - F.unix_micros("created_at")) / 1_000_000
    )
    quantiles = F.percentile_approx(delay, [0.5, 0.95], accuracy=2000)
    return (
        first_landings.filter("created_at IS NOT NULL")
        .groupBy("query_name", utc_date("landed_at").alias("day"))
        .agg(
            F.count("*").alias("posts"),
            F.count_if(delay > late_after_seconds).alias("late_posts"),
            quantiles[0].alias("p50_delay"),
            quantiles[1].alias("p95_delay"),
            F.max(delay).alias("max_delay"),
        )
    )


def thread_overlap(versions: DataFrame) -> DataFrame:
    """Count threads found, shared with a rival, and kept or lost in silver deduplication, per technology and day."""
    current_version = F.max_by(
        F.struct("twitter_query", "created_at"), F.struct(*version_sequence())
    )
    threads = (
        versions.filter("pk_id IS NOT NULL")
        .groupBy("pk_id")
        .agg(
            current_version.alias("current"),
            F.collect_set("twitter_query").alias("finders"),
        )
    )
    return (
        threads.withColumn("twitter_query", F.explode("finders"))
        .groupBy("twitter_query", utc_date("current.created_at").alias("day"))
        .agg(
            F.count("*").alias("found"),
            F.expr("count_if(size(finders) > 1) AS shared"),
            F.expr("count_if(twitter_query = current.twitter_query) AS kept"),
        )
        .withColumn("lost", F.expr("found - kept"))
    )


@job
def high_water_marks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild each folder's high-water mark history and store the latest mark for the poller in `out_dir`.

    Use this to recover a poller that lost its marks. Each row holds a landed batch's size, the mark before and after
    it, and its distinct post counts above the previous mark (`new_posts`) and at or below it (`old_posts`).
    """
    raw_posts = read_table(spark, data_dir, "raw_posts")
    batches = materialize(landing_sizes(raw_posts))
    latest_marks = batches.groupBy("query_name").agg(
        F.expr("string(max(newest)) AS mark_after")
    )
    RunLog(spark, out_dir or new_folder(spark)).rebuilt_marks.replace(latest_marks)
    return high_water_mark_history(raw_posts, batches)


@job
def realtime_gap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts captured by the daily poller but missed by the real-time poller.

    Returns one row per folder and post, with values from its latest snapshot. Posts flagged `below_mark` need a
    backfill, because polling only requests ids above the high-water mark.
    """
    return missed_posts(
        read_table(spark, data_dir, "snapshot_posts"),
        read_table(spark, data_dir, "raw_posts"),
    )


@job
def deleted_posts_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts that disappeared early from the daily snapshots and classify them as edited or deleted.

    A post is reported if it was under seven days old on its query's next snapshot date. Posts marked 'deleted' are
    candidates for removal from the stored tables.
    """
    return find_removed_posts(
        read_table(spark, data_dir, "snapshot_posts"),
        read_table(spark, data_dir, "raw_posts"),
    )


@job
def landing_delay_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion latency per search query and day.

    A post's delay is the seconds from creation to first landing; over an hour counts as late. The median and
    95th percentile are approximate; the counts and the maximum are exact.
    """
    return landing_delays(read_table(spark, data_dir, "raw_posts"))


@job
def shared_posts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each technology's daily undercount caused by deduplicating posts that match both search queries.

    `found` counts the threads matched by a technology's query, and `shared` those also matched by the rival's.
    `kept` counts those tagged with the technology in the silver table, and `lost` counts the rest.
    """
    return thread_overlap(post_versions(read_table(spark, data_dir, "raw_posts")))
