"""Response parsing for an external keyword extractor, and keyword reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buzzloom.catalog import job
from buzzloom.functions.keyword_codec import (
    extract_entity,
    extract_score,
    split_entries,
)
from buzzloom.functions.nulls import all_not_null
from buzzloom.functions.posts import is_scorable
from buzzloom.functions.times import week_start
from buzzloom.models.encoder import Encoder, Extractor
from buzzloom.models.scoring import explode_keywords
from buzzloom.operators.joins import look_up
from buzzloom.operators.ranking import top_k
from buzzloom.sources.tables import read_current_posts, read_stored_table, read_table
from buzzloom.storage.workspace import materialize, materialize_with_metrics, store
from buzzloom.topics import RIVALS


def decode_responses(calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the keyword rows parsed from extractor responses and the calls whose `response` was not fully parsed.

    A response with no valid entries produces one row with `entry_no` 0.
    """
    responses = calls.filter("response IS NOT NULL").withColumn(
        "entries", split_entries("response")
    )
    keywords = responses.select(
        "call_id", "id", F.posexplode_outer("entries").alias("at", "entry")
    ).select(
        "call_id",
        "id",
        F.expr("coalesce(at + 1, 0) AS entry_no"),
        extract_entity("entry").alias("entity"),
        extract_score("entry").alias("score"),
    )
    unparsed_suffix = F.expr(
        "substring(response, length(array_join(entries, '')) + 1) AS unread"
    )
    return keywords, responses.select(*calls.columns, unparsed_suffix).filter(
        "unread != ''"
    )


def most_frequent_keywords(keywords: DataFrame, k: int = 20) -> DataFrame:
    """Return each technology's top `k` keywords by post count, given rows with `entity` and `score`."""
    counts = (
        keywords.filter("entity IS NOT NULL")
        .groupBy("twitter_query", "entity")
        .agg(F.count("*").alias("posts"), F.avg("score").alias("avg_score"))
    )
    return top_k(counts, ["twitter_query"], [F.desc("posts"), "entity"], k)


def fastest_growing_keywords(keywords: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` keywords by growth per technology and week, given rows with `entity` and `created_at`."""
    prev_week = (
        Window.partitionBy("twitter_query", "entity")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    growing_keywords = (
        keywords.filter(all_not_null("entity", "created_at"))
        .groupBy(
            "twitter_query", week_start("created_at").alias("week_start"), "entity"
        )
        .agg(F.count("*").alias("posts"))
        .withColumn("previous_posts", F.zeroifnull(F.sum("posts").over(prev_week)))
        .filter("posts > previous_posts")
        .withColumn("growth", F.expr("(posts + 1) / (previous_posts + 1)"))
    )
    return top_k(
        growing_keywords,
        ["twitter_query", "week_start"],
        [F.desc("growth"), F.desc("posts"), "entity"],
        k,
    )


def compare_keyword_usage(
    posts: DataFrame, rivals: Sequence[str] = RIVALS
) -> DataFrame:
    """Compute each keyword's smoothed frequency ratio, first rival to second, from posts with a `keywords` array."""
    # Append a null sentinel to each non-empty keyword array so that the same pass also counts total posts.
    explode_expr = "explode(IF(size(keywords) > 0, array_append(keywords, string(NULL)), NULL)) AS entity"
    count_exprs = {
        f"{tag}_posts": F.count_if(F.col("twitter_query") == tag) for tag in rivals
    }
    counts, totals = materialize_with_metrics(
        posts.selectExpr("twitter_query", explode_expr)
        .groupBy("entity")
        .agg(*(count.alias(name) for name, count in count_exprs.items())),
        **{name: F.zeroifnull(F.max(name)) for name in count_exprs},
    )
    first_share, second_share = (
        (F.col(name) + 0.5) / (totals[name] + 1) for name in count_exprs
    )
    return counts.filter("entity IS NOT NULL").withColumn(
        "ratio", first_share / second_share
    )


def keyword_lift(posts: DataFrame, min_posts: int = 2) -> DataFrame:
    """Compute lift for co-occurring keywords with no word in common, from posts with a `keywords` array.

    A post has at most five keywords, so it explodes into at most ten pairs.
    """

    def count_with_min_support(df: DataFrame, *entity_cols: str) -> DataFrame:
        counts = df.groupBy("twitter_query", *entity_cols).agg(
            F.count("*").alias("posts")
        )
        return counts.filter(F.col("posts") >= min_posts)

    posts = materialize(posts.select("twitter_query", "keywords")).filter(
        "size(keywords) > 0"
    )
    exploded = posts.withColumn("entity_a", F.explode("keywords"))
    pairs = exploded.withColumn("entity_b", F.explode("keywords")).filter(
        "entity_a < entity_b AND NOT arrays_overlap(split(entity_a, ' '), split(entity_b, ' '))"
    )
    keyword_counts = count_with_min_support(exploded, "entity_a")
    pair_counts = count_with_min_support(pairs, "entity_a", "entity_b")

    # The totals have one row per technology, so they are safe to broadcast.
    pair_stats = pair_counts.join(
        F.broadcast(count_with_min_support(posts).toDF("twitter_query", "all_posts")),
        "twitter_query",
    )
    for side in "ab":
        join_keys = ["twitter_query", f"entity_{side}"]
        pair_stats = look_up(
            pair_stats, keyword_counts.toDF(*join_keys, f"posts_{side}"), join_keys
        )
    lift = "double(posts) * all_posts / (double(posts_a) * posts_b) AS lift"
    return pair_stats.selectExpr(*pair_counts.columns, "posts_a", "posts_b", lift)


def with_keyword_list(posts: DataFrame, extractor: Extractor) -> DataFrame:
    """Filter to English posts with text and add a `keywords` array column."""
    return extractor.with_keywords(posts.filter(is_scorable())).withColumn(
        "keywords", F.col("keywords.entity")
    )


@job
def keyword_decode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse an external extractor's encoded responses into typed rows and quarantine malformed responses.

    Returns one row per entry, numbered from 1. Parsing stops at the first error, so a truncated response keeps
    its complete entries. A response with no valid entries produces one row with `entry_no` 0.
    """
    keywords, malformed = decode_responses(
        read_table(spark, data_dir, "extractor_calls")
    )
    store(malformed, out_dir, "Extractor answers that could not be read to their end")
    return keywords


@job
def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each technology's twenty most frequent keywords with their mean score.

    Uses the same keywords as `gold_keywords`, so only the current version of each post is counted. Ties are
    broken alphabetically.
    """
    return most_frequent_keywords(_load_keyword_rows(spark, data_dir))


@job
def trending_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten keywords with the highest week-over-week growth per technology and week.

    `growth` is (posts + 1) / (previous posts + 1). The smoothing avoids division by zero for new keywords and stops
    single mentions from dominating. Only keywords whose post count increased are ranked.
    """
    return fastest_growing_keywords(_load_keyword_rows(spark, data_dir, "created_at"))


@job
def distinctive_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how strongly each keyword is associated with one technology over the other.

    `ratio` compares a keyword's smoothed share of each technology's posts with keywords. Values above 1 favour
    the first technology and values below 1 the second.
    """
    return compare_keyword_usage(_load_keyword_lists(spark, data_dir))


@job
def keyword_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each technology's co-occurring keyword pairs with their lift.

    A pair must occur in at least two posts and have no word in common. `lift` is the ratio of observed
    co-occurrences to those expected by chance.
    """
    return keyword_lift(_load_keyword_lists(spark, data_dir))


def _load_keyword_rows(
    spark: SparkSession, data_dir: str, *post_columns: str
) -> DataFrame:
    """Read the stored keyword table from `data_dir`, or extract keywords from the posts if it does not exist."""
    if (stored := read_stored_table(spark, data_dir, "keywords")) is None:
        return explode_keywords(*_load_posts_and_encoder(spark, data_dir))
    if not post_columns:
        return stored
    return stored.join(
        read_current_posts(spark, data_dir).select("pk_id", *post_columns), "pk_id"
    )


def _load_keyword_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    if (stored := read_stored_table(spark, data_dir, "keywords")) is None:
        return with_keyword_list(*_load_posts_and_encoder(spark, data_dir))
    return stored.groupBy("pk_id", "twitter_query").agg(
        F.collect_list("entity").alias("keywords")
    )


def _load_posts_and_encoder(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Encoder]:
    return read_current_posts(spark, data_dir), Encoder(
        read_table(spark, data_dir, "word_vectors")
    )
