"""Popularity metrics per technology for the dashboard.

Posts are aggregated first. Window functions then run over days or weeks, so the date range bounds partition size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buzzloom.catalog import job
from buzzloom.functions.posts import to_numeric_id, engagement, is_scorable, total
from buzzloom.functions.times import (
    day_of_week,
    utc_date,
    utc_hour,
    week_start,
    weekend_flag,
)
from buzzloom.operators.ranking import top_k
from buzzloom.sources.tables import read_current_posts, read_table
from buzzloom.storage.workspace import store
from buzzloom.topics import RIVALS

# 2 ** 14 registers per sketch: a standard error of 0.8%.
_SKETCH_BITS = 14


def daily_totals(posts: DataFrame) -> DataFrame:
    """Aggregate post counts, distinct authors and metric totals per technology and day."""
    return posts.groupBy("twitter_query", utc_date("created_at").alias("day")).agg(
        F.count("*").alias("posts"),
        F.count_distinct("author_id").alias("authors"),
        total("impression_count").alias("impressions"),
        total("like_count").alias("likes"),
        total("quote_count").alias("quotes"),
        total("reply_count").alias("replies"),
        total("retweet_count").alias("reposts"),
    )


def share_of_voice(posts: DataFrame, technologies: Sequence[str] = RIVALS) -> DataFrame:
    """Compute each technology's weekly share of posts and engagement, zero-filling technologies with no posts."""
    weekly_metrics = (
        _with_week_start(posts)
        .groupBy("week_start", "twitter_query")
        .agg(F.count("*").alias("posts"), F.sum(engagement()).alias("engagement"))
    )
    totals = weekly_metrics.groupBy("week_start").agg(
        F.expr(
            "map_from_entries(collect_list((twitter_query, (posts, engagement)))) AS figures"
        ),
        F.sum("posts").alias("all_posts"),
        F.sum("engagement").alias("all_engagement"),
    )
    previous_week_window = (
        Window.partitionBy("twitter_query")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        totals.withColumn("twitter_query", F.explode(F.lit(list(technologies))))
        .withColumns(
            {
                name: F.expr(f"coalesce(figures[twitter_query].{name}, 0)")
                for name in ("posts", "engagement")
            }
        )
        .selectExpr(
            "week_start",
            "twitter_query",
            "posts",
            "engagement",
            "posts / all_posts AS post_share",
            "try_divide(engagement, all_engagement) AS engagement_share",
        )
        .withColumn(
            "previous_post_share", F.max("post_share").over(previous_week_window)
        )
    )


def daily_spikes(posts: DataFrame, days: int = 7, z_threshold: int = 3) -> DataFrame:
    """Flag spikes in each technology's zero-filled daily post count using a trailing mean and standard deviation."""
    day_window = Window.partitionBy("twitter_query").orderBy("day")
    daily_counts = _with_day(posts).groupBy("twitter_query", "day").count()
    fill_until = F.coalesce(F.date_sub(F.lead("day").over(day_window), 1), F.col("day"))
    filled_counts = (
        daily_counts.withColumn("until", fill_until)
        .selectExpr(
            "twitter_query",
            "count",
            "posexplode(sequence(day, until)) AS (days_later, day)",
        )
        .withColumn("posts", F.expr("IF(days_later = 0, count, 0)"))
    )

    baseline_window = day_window.rowsBetween(-days, -1)
    has_baseline = F.count("*").over(baseline_window) == days
    # Square and cross-multiply the z-score test to avoid rounding errors for days exactly on the threshold.
    count = F.col("posts").cast("decimal(12)")
    count_sum = F.sum(count).over(baseline_window)
    sum_sq = F.sum(count * count).over(baseline_window)
    excess = count * days - count_sum
    is_outlier = excess * excess * (days - 1) > (
        sum_sq * days - count_sum * count_sum
    ) * (z_threshold**2 * days)
    return filled_counts.select(
        "twitter_query",
        "day",
        "posts",
        F.when(has_baseline, F.avg("posts").over(baseline_window)).alias("baseline"),
        F.when(has_baseline, F.stddev_samp("posts").over(baseline_window)).alias(
            "deviation"
        ),
        (has_baseline & (excess > 0) & is_outlier).alias("is_spike"),
    )


def coverage_by_language(posts: DataFrame) -> DataFrame:
    """Compute the share of posts the English models can score, per technology and language with subtotals."""
    author_counts = posts.groupBy("twitter_query", "lang", "author_id").agg(
        F.count("*").alias("posts"), F.count_if(is_scorable()).alias("scorable_posts")
    )
    level_expr = "elt(int(grouping_id()) + 1, 'technology_language', 'technology', 'language', 'total') AS level"
    return (
        author_counts.cube("twitter_query", "lang")
        .agg(
            F.expr(level_expr),
            F.sum("posts").alias("posts"),
            F.count_distinct("author_id").alias("authors"),
            F.sum("scorable_posts").alias("scorable_posts"),
        )
        .selectExpr("level", "* EXCEPT (level)", "scorable_posts / posts AS coverage")
    )


def activity_by_hour_of_week(
    posts: DataFrame, technologies: Sequence[str] = RIVALS
) -> DataFrame:
    """Compute the post count and mean engagement per technology for each of the week's 168 hours."""
    keys = ["twitter_query", "day_of_week", "hour"]
    bucketed = posts.withColumns(
        {"day_of_week": day_of_week("created_at"), "hour": utc_hour("created_at")}
    )
    metrics = bucketed.groupBy(keys).agg(
        F.count("*").alias("posts"), F.avg(engagement()).alias("avg_engagement")
    )
    hours = posts.sparkSession.range(7 * 24).selectExpr(
        "int(id DIV 24 + 1) AS day_of_week", "int(id % 24) AS hour"
    )
    return (
        hours.withColumn("twitter_query", F.explode(F.lit(list(technologies))))
        .join(metrics, keys, "left")
        .select(
            *keys,
            weekend_flag(F.col("day_of_week")).alias("is_weekend"),
            F.zeroifnull("posts").alias("posts"),
            "avg_engagement",
        )
    )


def most_engaging_posts(posts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` posts by engagement per technology and week."""
    scored = _with_week_start(posts).withColumn("engagement", engagement())
    ranked = top_k(
        scored,
        ["twitter_query", "week_start"],
        [F.desc("engagement"), to_numeric_id("pk_id")],
        k,
    )
    return ranked.select(
        "pk_id",
        "twitter_query",
        "week_start",
        "rank",
        "author_id",
        "text",
        "engagement",
    )


def weekly_audiences(
    posts: DataFrame, technologies: Sequence[str] = RIVALS
) -> DataFrame:
    """Count the authors per week who posted about one technology or both, are new, or switched technology."""
    tech_a, tech_b = technologies
    technology = F.col("twitter_query")
    author_weeks = (
        _with_week_start(posts)
        .filter("author_id IS NOT NULL")
        .groupBy("author_id", "week_start")
        .agg(
            F.bit_or(
                F.when(technology == tech_a, 1).when(technology == tech_b, 2)
            ).alias("side")
        )
        .withColumn(
            "side_before",
            F.lag("side").over(Window.partitionBy("author_id").orderBy("week_start")),
        )
    )
    return author_weeks.groupBy("week_start").agg(
        F.expr("count_if(side = 1)").alias(f"only_{tech_a}"),
        F.expr("count_if(side = 2)").alias(f"only_{tech_b}"),
        F.expr("count_if(side = 3)").alias("both_technologies"),
        F.expr("count_if(side_before IS NULL)").alias("new_authors"),
        F.expr("count_if(side = 1 AND side_before = 2)").alias(f"to_{tech_a}"),
        F.expr("count_if(side = 2 AND side_before = 1)").alias(f"to_{tech_b}"),
    )


def author_reach(posts: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct authors per technology.

    A single scan builds one HyperLogLog sketch per day. The longer periods merge those sketches.
    """
    daily_sketches = (
        _with_day(posts)
        .filter("author_id IS NOT NULL")
        .groupBy("twitter_query", "day")
        .agg(
            F.count("*").alias("posts"),
            F.hll_sketch_agg("author_id", _SKETCH_BITS).alias("sketch"),
        )
    )
    day_window = Window.partitionBy("twitter_query").orderBy(F.unix_date("day"))
    merged_sketch = F.hll_union_agg("sketch")
    return daily_sketches.select(
        "twitter_query",
        "day",
        "posts",
        F.hll_sketch_estimate("sketch").alias("authors_day"),
        F.hll_sketch_estimate(merged_sketch.over(day_window.rangeBetween(-6, 0))).alias(
            "authors_week"
        ),
        F.hll_sketch_estimate(merged_sketch.over(day_window)).alias("authors_to_date"),
    )


def impression_quantiles(posts: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of impressions per technology and week."""
    quantiles = F.percentile_approx(
        "impression_count", [0.5, 0.9, 0.99], accuracy=10_000
    )
    return (
        _with_week_start(posts)
        .filter("impression_count IS NOT NULL")
        .groupBy("twitter_query", "week_start")
        .agg(
            F.count("*").alias("posts"),
            *(quantiles[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))),
            F.max("impression_count").alias("max_impressions"),
        )
    )


def snapshot_metric_deltas(snapshots: DataFrame) -> DataFrame:
    """Compute the change in each post's metrics between consecutive daily snapshots."""
    deltas = {
        "impressions_gained": "impression_count",
        "likes_gained": "like_count",
        "reposts_gained": "retweet_count",
    }
    daily_metrics = snapshots.select(
        "query_name", "id", "snapshot_date", "created_at", "public_metrics.*"
    )
    date_window = Window.partitionBy("query_name", "id").orderBy("snapshot_date")
    return (
        daily_metrics.dropDuplicates(["query_name", "id", "snapshot_date"])
        .select(
            "query_name",
            "id",
            "snapshot_date",
            F.datediff("snapshot_date", F.lag("snapshot_date").over(date_window)).alias(
                "days_between"
            ),
            F.datediff("snapshot_date", utc_date("created_at")).alias("age_days"),
            *(
                (F.col(metric) - F.lag(metric).over(date_window)).alias(name)
                for name, metric in deltas.items()
            ),
        )
        .filter("days_between IS NOT NULL")
    )


@job
def popularity_daily(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the dashboard table of daily posts, authors and engagement per technology.

    Each thread counts once regardless of language, and null metrics count as 0. Posts without a creation time are
    grouped under a null day, so the totals reconcile with the silver table.
    """
    return store(
        daily_totals(read_current_posts(spark, data_dir)),
        out_dir,
        "Each technology's popularity per day",
    )


@job
def share_of_voice_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the technologies by weekly share of posts and engagement.

    Engagement is the sum of likes, quotes, replies and reposts. Shares normalize for trends that affect both
    technologies equally; `previous_post_share` refers to the previous calendar week.
    """
    return share_of_voice(read_current_posts(spark, data_dir))


@job
def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a technology's post volume is well above its trailing 7-day baseline.

    One row per technology and day, including days with no posts. A spike is more than three standard deviations
    above the mean of the previous seven days, so the first seven days are never flagged.
    """
    return daily_spikes(read_current_posts(spark, data_dir))


@job
def language_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of posts covered by the English-only models.

    `level` is the aggregation level: technology and language, technology, language, or grand total. A post is
    scorable only if it has text and its `lang` is exactly 'en'.
    """
    return coverage_by_language(read_current_posts(spark, data_dir))


@job
def activity_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each technology's post volume and engagement by weekday and hour.

    Returns a dense grid for a heat map: every technology, UTC weekday (1 for Sunday) and hour, even with no posts.
    """
    return activity_by_hour_of_week(read_current_posts(spark, data_dir))


@job
def top_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten posts by engagement per technology and week.

    Use it to find the posts driving a peak in the totals. Ties are broken by ranking the older thread
    higher.
    """
    return most_engaging_posts(read_current_posts(spark, data_dir))


@job
def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the authors per week who post about only one technology, post about both, or switch.

    An author switches by posting only about one technology after posting only about the other in their
    previous active week. `new_authors` counts authors with no earlier posts.
    """
    return weekly_audiences(read_current_posts(spark, data_dir))


@job
def distinct_authors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each technology's daily, rolling 7-day and cumulative distinct authors.

    Distinct counts are not additive across days, but their sketches can be merged. The rolling window covers the
    current day and the previous six; the standard error is 0.8%.
    """
    return author_reach(read_current_posts(spark, data_dir))


@job
def impression_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of impressions per post for each technology and week.

    A few viral posts skew the mean, so this reports the median and the 90th and 99th percentiles
    instead. The post count and the maximum are exact.
    """
    return impression_quantiles(read_current_posts(spark, data_dir))


@job
def engagement_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many impressions, likes and reposts each post gains between daily snapshots.

    One row per snapshot after a post's first, with the post's age to show how quickly engagement decays.
    A delta can be negative, and is null if either count is missing.
    """
    return snapshot_metric_deltas(read_table(spark, data_dir, "snapshot_posts"))


def _with_day(posts: DataFrame) -> DataFrame:
    return posts.filter("created_at IS NOT NULL").withColumn(
        "day", utc_date("created_at")
    )


def _with_week_start(posts: DataFrame) -> DataFrame:
    return posts.filter("created_at IS NOT NULL").withColumn(
        "week_start", week_start("created_at")
    )
