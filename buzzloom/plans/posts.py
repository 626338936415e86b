"""Batch jobs that build the silver table and the version history of its posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzloom.catalog import job
from buzzloom.functions.posts import to_numeric_id, original_post_id
from buzzloom.functions.times import (
    SECONDS_PER_DAY,
    calendar_features,
    time_bucket,
    utc_date,
)
from buzzloom.operators.joins import look_up
from buzzloom.operators.ordered import (
    as_of_join,
    with_window_columns,
    next_row,
    position,
    previous_row,
)
from buzzloom.operators.ranking import first_per_key, latest_per_key
from buzzloom.operators.versions import post_versions, version_sequence
from buzzloom.schemas import METRICS, SILVER_COLUMNS
from buzzloom.sources.tables import read_current_posts, read_table
from buzzloom.storage.silver_table import SilverTable, checked_versions
from buzzloom.storage.table import SIGN, KeyedTable
from buzzloom.storage.workspace import materialize, new_folder, store


def merge_and_report(silver: SilverTable, updates: DataFrame) -> DataFrame:
    """Upsert validated versions into the silver table and return all its posts with their merge `action`."""
    changes = silver.merge(updates).select("pk_id", SIGN)
    source_keys = updates.filter("reason IS NULL").select("pk_id", F.lit(None))
    action_expr = f"CASE min({SIGN}) WHEN -1 THEN 'updated' WHEN 1 THEN 'inserted' ELSE 'stale' END AS action"
    actions = changes.union(source_keys).groupBy("pk_id").agg(F.expr(action_expr))
    report = silver.posts().join(actions, "pk_id", "left")
    return report.selectExpr(*silver.columns, "coalesce(action, 'untouched') AS action")


def refresh_metrics(silver: KeyedTable, snapshots: DataFrame) -> DataFrame:
    """Update stored posts' metrics from their latest snapshot dated after their landing date, in a single write.

    Null metrics never overwrite stored values. Only changed posts are written, along with retractions of their old
    rows, so downstream consumers also receive the new metrics. Returns the `pk_id` of each post that has such a
    snapshot, with the snapshot date as `refreshed_on`.
    """
    valid_snapshots = snapshots.filter("public_metrics IS NOT NULL")
    latest = first_per_key(
        valid_snapshots, ["id"], [F.desc("snapshot_date"), "query_name"]
    )
    matched = look_up(
        silver.read(),
        latest.select("id", "snapshot_date", "public_metrics"),
        ["id"],
        "inner",
    )
    matched = materialize(
        matched.filter(F.col("snapshot_date") > utc_date("landed_at"))
    )

    new_metrics = {name: F.coalesce(f"public_metrics.{name}", name) for name in METRICS}
    outdated = matched.filter(F.array(*new_metrics.values()) != F.array(*METRICS))
    if not outdated.isEmpty():
        silver.put(outdated.withColumns(new_metrics), withdraw=outdated)
    return matched.selectExpr("pk_id", "snapshot_date AS refreshed_on")


def version_history(versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per thread, with version numbers, validity intervals and a text change flag."""
    valid_versions = versions.filter("pk_id IS NOT NULL")
    deduplicated = latest_per_key(valid_versions, ["pk_id", "id"], version_sequence())
    return with_window_columns(
        deduplicated.select("pk_id", "id", "twitter_query", "created_at", "text"),
        ["pk_id"],
        [to_numeric_id("id")],
        sample_from=valid_versions,
        version_no=position(),
        earlier=previous_row("text"),
        later=next_row("created_at"),
    ).selectExpr(
        "pk_id",
        "id",
        "twitter_query",
        "int(version_no) AS version_no",
        "created_at AS valid_from",
        "later.created_at AS valid_to",
        "later IS NULL AS is_current",
        "text",
        "earlier IS NOT NULL AND NOT text <=> earlier.text AS text_changed",
    )


def root_post_features(posts: DataFrame, history: DataFrame) -> DataFrame:
    """Join each reply to its conversation's root post features in `history`, as of the reply's creation time."""
    replies = posts.filter("in_reply_to_user_id IS NOT NULL").select(
        "pk_id", "conversation_id", "created_at"
    )
    features = history.selectExpr(
        "pk_id AS conversation_id",
        "valid_from AS feature_time",
        "day_of_week",
        "is_weekend",
    )
    return as_of_join(
        replies, features, "conversation_id", "created_at", "feature_time"
    )


@job
def current_posts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the silver table in one batch: the newest version of every post about either technology.

    One row per edit thread. The greatest id wins, then the latest landing, which has the freshest counts, then
    the technology listed last. Rows without an edit history are quarantined and counted.
    """
    versions = checked_versions(read_table(spark, data_dir, "raw_posts"))
    silver = SilverTable(
        spark, out_dir or new_folder(spark), versions.schema, SILVER_COLUMNS
    )
    silver.merge(versions)
    return silver.posts()


@job
def silver_daily_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all but the last day into the silver table, upsert that day, and report each post's merge action.

    `action` is 'inserted' for a new thread, 'updated' if the day's row replaced the stored one, 'stale' if the
    day contained only older versions, and otherwise 'untouched'. The merge is idempotent: a rerun on the same
    `out_dir` changes no rows and reports the whole day as 'stale'.
    """
    raw_posts = read_table(spark, data_dir, "raw_posts")
    last_day = (
        raw_posts.agg(time_bucket(F.max("landed_at"), SECONDS_PER_DAY)).first()[0] or 0
    )
    is_last_day = F.col("landed_at") >= F.timestamp_seconds(
        F.lit(last_day * SECONDS_PER_DAY)
    )

    versions = checked_versions(raw_posts)
    silver = SilverTable(
        spark, out_dir or new_folder(spark), versions.schema, SILVER_COLUMNS
    )
    silver.merge(versions.filter(~is_last_day))
    return merge_and_report(silver, versions.filter(is_last_day))


@job
def silver_metrics_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the silver table and refresh its metrics from the daily poller's later snapshots.

    Most posts land minutes after creation, before they have any engagement. `refreshed_on` is the date of the
    snapshot a post's metrics come from, or null if they have not been refreshed since landing.
    """
    versions = checked_versions(read_table(spark, data_dir, "raw_posts"))
    silver = SilverTable(
        spark, out_dir or new_folder(spark), versions.schema, SILVER_COLUMNS
    )
    silver.merge(versions)
    refreshed = refresh_metrics(
        silver.table, read_table(spark, data_dir, "snapshot_posts")
    )
    return (
        silver.posts()
        .select("pk_id", "id", "twitter_query", *METRICS)
        .join(refreshed, "pk_id", "left")
    )


@job
def post_version_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the history table of all ingested versions of each post about the technologies.

    A version is valid from its creation time until the next version is created. `text_changed` distinguishes
    edits that modified the text from those that did not.
    """
    history = version_history(post_versions(read_table(spark, data_dir, "raw_posts")))
    return store(history, out_dir, "Every collected version of every post")


@job
def time_features_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reply to the point-in-time calendar features of its conversation's root post.

    `feature_time` is the creation time of the root post's latest version as of the reply, which prevents leakage
    from later edits. The features are null if no such version was ingested.
    """
    history = read_table(spark, data_dir, "raw_posts").select(
        original_post_id().alias("pk_id"),
        F.col("created_at").alias("valid_from"),
        *calendar_features("created_at"),
    )
    return root_post_features(read_current_posts(spark, data_dir), history.distinct())
