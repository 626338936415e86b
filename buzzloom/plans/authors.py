"""Author and place tables and reports, built from the `includes` objects on each page of posts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buzzloom.catalog import job
from buzzloom.functions.posts import to_numeric_id, engagement
from buzzloom.operators.joins import look_up
from buzzloom.operators.ordered import (
    as_of_join,
    with_window_columns,
    previous_row,
    with_validity_intervals,
)
from buzzloom.operators.ranking import latest_per_key, top_k, top_k_with_total
from buzzloom.sources.tables import read_current_posts, read_table
from buzzloom.storage.workspace import materialize, store

# Sort key that orders observations of a user or place by recency.
_RECENCY_COLUMNS = ("landed_at", "page_id", "position")
_PROFILE_COLUMNS = ("username", "name", "location", "verified")


def extract_user_observations(includes: DataFrame) -> DataFrame:
    """Return one row for each time a user appears on a page."""
    return _explode_includes(includes, "users").selectExpr(
        "id AS author_id",
        *_PROFILE_COLUMNS,
        "created_at AS joined_at",
        "public_metrics.followers_count",
        *_RECENCY_COLUMNS
    )


def latest_profiles(includes: DataFrame) -> DataFrame:
    """Return each user's latest profile, with first and last seen timestamps and an observation count."""
    profile = F.struct(*_PROFILE_COLUMNS, "joined_at", "followers_count")
    return (
        extract_user_observations(includes)
        .groupBy("author_id")
        .agg(
            F.max_by(profile, F.struct(*_RECENCY_COLUMNS)).alias("profile"),
            F.min("landed_at").alias("first_seen"),
            F.max("landed_at").alias("last_seen"),
            F.count("*").alias("sightings"),
        )
        .select("author_id", "profile.*", "first_seen", "last_seen", "sightings")
    )


def profile_history(includes: DataFrame) -> DataFrame:
    """Return the SCD Type 2 history of each user's username, name, location and verified status."""
    observations = extract_user_observations(includes)
    dedup_keys = ["author_id", "landed_at"]
    profiles = latest_per_key(observations, dedup_keys, _RECENCY_COLUMNS).select(
        *dedup_keys, *_PROFILE_COLUMNS
    )
    with_previous = with_window_columns(
        profiles,
        ["author_id"],
        ["landed_at"],
        sample_from=observations,
        before=previous_row(*_PROFILE_COLUMNS),
    )
    changes = materialize(
        with_previous.filter(
            ~F.struct(*_PROFILE_COLUMNS).eqNullSafe(F.col("before"))
        ).drop("before")
    )
    return with_validity_intervals(changes, ["author_id"], "landed_at").select(
        "author_id", "valid_from", "valid_to", *_PROFILE_COLUMNS
    )


def with_author(posts: DataFrame, includes: DataFrame) -> DataFrame:
    """Add the latest `username`, `verified` and `followers_count` of each post's author."""
    authors = latest_per_key(
        extract_user_observations(includes), ["author_id"], _RECENCY_COLUMNS
    )
    return look_up(
        posts,
        authors.select("author_id", "username", "verified", "followers_count"),
        ["author_id"],
    )


def with_place(posts: DataFrame, includes: DataFrame) -> DataFrame:
    """Add each post's `place_id`, and that place's latest `place_name`, `country_code` and `place_type`."""
    places = latest_per_key(
        _explode_includes(includes, "places"), ["id"], _RECENCY_COLUMNS
    )
    place_details = places.selectExpr(
        "id AS place_id", "full_name AS place_name", "country_code", "place_type"
    )
    return look_up(
        posts.withColumn("place_id", F.col("geo.place_id")),
        place_details,
        ["place_id"],
        spread_nulls_by="id",
    )


def reach_per_follower(posts: DataFrame, includes: DataFrame) -> DataFrame:
    """Compute each post's impressions per follower, using the follower count as of its creation time."""
    observations = extract_user_observations(includes).filter(
        "followers_count IS NOT NULL"
    )
    follower_counts = observations.select(
        "author_id", "followers_count", *_RECENCY_COLUMNS
    )
    impressions = posts.select(
        "pk_id", "twitter_query", "author_id", "created_at", "impression_count"
    )
    return as_of_join(
        impressions,
        follower_counts,
        "author_id",
        "created_at",
        "landed_at",
        ties=_RECENCY_COLUMNS[1:],
    ).selectExpr(
        "pk_id",
        "twitter_query",
        "author_id",
        "landed_at AS seen_at",
        "followers_count",
        "try_divide(impression_count, followers_count) AS impressions_per_follower",
    )


def most_active_authors(posts: DataFrame, limit: int = 20) -> DataFrame:
    """Return each technology's top authors by post count, with their cumulative share of its posts."""
    authors = (
        posts.filter("author_id IS NOT NULL")
        .groupBy("twitter_query", "author_id")
        .agg(
            F.count("*").alias("posts"),
            F.count_distinct("text").alias("distinct_texts"),
            F.sum(engagement()).alias("engagement"),
        )
    )
    ranked = top_k_with_total(
        authors,
        ["twitter_query"],
        [F.desc("posts"), to_numeric_id("author_id")],
        limit,
        "posts",
    )
    running_total = F.sum("posts").over(
        Window.partitionBy("twitter_query").orderBy("rank")
    )
    return ranked.withColumn("cumulative_share", running_total / F.col("total")).drop(
        "total"
    )


def most_mentioned_users(posts: DataFrame, limit: int = 20) -> DataFrame:
    """Return each technology's most mentioned users, ranked by distinct authors and excluding self-mentions."""
    mentions = (
        posts.select(
            "twitter_query",
            "author_id",
            F.explode(F.array_distinct("entities.mentions.id")).alias("user_id"),
        )
        .filter("user_id != author_id")
        .groupBy("twitter_query", "user_id")
        .agg(
            F.count_distinct("author_id").alias("authors"), F.count("*").alias("posts")
        )
    )
    return top_k(
        mentions,
        ["twitter_query"],
        [F.desc("authors"), F.desc("posts"), to_numeric_id("user_id")],
        limit,
    )


def posts_by_country(posts_with_place: DataFrame) -> DataFrame:
    """Count posts, authors and places per technology and country, with the technology's share of the country's posts."""
    return (
        posts_with_place.groupBy("twitter_query", "country_code")
        .agg(
            F.count("*").alias("posts"),
            F.count_distinct("author_id").alias("authors"),
            F.count_distinct("place_id").alias("places"),
        )
        .withColumn(
            "share", F.expr("posts / sum(posts) OVER (PARTITION BY country_code)")
        )
    )


@job
def author_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the author table: each user's latest profile.

    A user appears on every page that contains one of their posts. All profile fields come from the latest
    observation, and `sightings` is the total number of observations.
    """
    return store(
        latest_profiles(_read_includes(spark, data_dir)),
        out_dir,
        "Each user's latest profile",
    )


@job
def author_profile_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 table of authors' names, locations and verified status.

    A row is valid from the time its values first landed until the next change landed. Follower counts change
    constantly, so they do not create a new version.
    """
    return store(
        profile_history(_read_includes(spark, data_dir)),
        out_dir,
        "Each user's profiles over time",
    )


@job
def posts_with_author_and_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each current post with its author and place.

    Both come from the latest landed record. Posts with no matching author or place are kept, with nulls.
    """
    includes = _read_includes(spark, data_dir)
    enriched = with_place(
        with_author(read_current_posts(spark, data_dir), includes), includes
    )
    author_columns = ("author_id", "username", "verified", "followers_count")
    return enriched.select(
        "pk_id",
        "twitter_query",
        *author_columns,
        "place_id",
        "place_name",
        "country_code",
        "place_type"
    )


@job
def followers_at_post_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the author's point-in-time follower count and the impressions per follower for each current post.

    Uses the latest count that had landed when the post was created, so followers gained from the post itself do
    not dilute its reach.
    """
    return reach_per_follower(
        read_current_posts(spark, data_dir), _read_includes(spark, data_dir)
    )


@job
def top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each technology's twenty most active authors and their share of its posts.

    `cumulative_share` is the running total of that share by rank. Many posts with few `distinct_texts` indicate
    a bot.
    """
    ranked = with_author(
        most_active_authors(read_current_posts(spark, data_dir)),
        _read_includes(spark, data_dir),
    )
    metric_columns = ("posts", "distinct_texts", "engagement", "cumulative_share")
    return ranked.select(
        "twitter_query", "author_id", "rank", "username", *metric_columns
    )


@job
def top_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most mentioned accounts for each technology.

    Accounts are ranked by the distinct `authors` who mention them, then by `posts`. Self-mentions are excluded.
    """
    return most_mentioned_users(read_current_posts(spark, data_dir))


@job
def popularity_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the technologies by the country that their posts were sent from.

    `share` is the technology's fraction of the country's posts across both technologies. Most posts have no
    known place and are grouped under a null `country_code`.
    """
    return posts_by_country(
        with_place(read_current_posts(spark, data_dir), _read_includes(spark, data_dir))
    )


def _read_includes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_includes")


def _explode_includes(includes: DataFrame, array_column: str) -> DataFrame:
    entries = includes.select(
        "landed_at", "page_id", F.posexplode(array_column).alias("position", "entry")
    )
    return entries.select("entry.*", *_RECENCY_COLUMNS).filter("id IS NOT NULL")
