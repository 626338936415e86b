"""Dashboard tables, built from the stored silver and gold tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzloom.catalog import job
from buzzloom.functions.nulls import all_not_null
from buzzloom.functions.posts import engagement
from buzzloom.functions.times import week_start
from buzzloom.models.encoder import Encoder
from buzzloom.models.registry import ModelRegistry
from buzzloom.operators.ranking import first_per_key
from buzzloom.plans.classes import class_shares
from buzzloom.plans.keywords import fastest_growing_keywords, most_frequent_keywords
from buzzloom.plans.popularity import daily_totals, most_engaging_posts
from buzzloom.plans.stored_gold import compare_topics
from buzzloom.session import run_concurrently
from buzzloom.sources.tables import read_table, stream_table
from buzzloom.storage.generations import current_tables
from buzzloom.storage.table import Table
from buzzloom.storage.workspace import materialize, new_folder, store
from buzzloom.streaming.chain import MedallionPipeline
from buzzloom.streaming.silver import SilverLoad

_WEEK_KEYS = ["twitter_query", "week_start"]


def weekly_scorecard(
    posts: DataFrame, predictions: DataFrame, keywords: DataFrame
) -> DataFrame:
    """Return activity totals and the most frequent topic, class and keyword per technology and week.

    All three inputs must have a `created_at` column.
    """

    def with_week_start(df: DataFrame) -> DataFrame:
        return df.filter("created_at IS NOT NULL").withColumn(
            "week_start", week_start("created_at")
        )

    def get_weekly_mode(df: DataFrame, column: str, alias: str) -> DataFrame:
        counts = (
            with_week_start(df.filter(all_not_null(column)))
            .groupBy(*_WEEK_KEYS, F.col(column).alias(alias))
            .count()
        )
        return first_per_key(counts, _WEEK_KEYS, [F.desc("count"), alias]).drop("count")

    return (
        with_week_start(posts)
        .groupBy(_WEEK_KEYS)
        .agg(
            F.count("*").alias("posts"),
            F.count_distinct("author_id").alias("authors"),
            F.sum(engagement()).alias("engagement"),
        )
        .join(
            get_weekly_mode(predictions, "class_general_label", "top_topic"),
            _WEEK_KEYS,
            "left",
        )
        .join(
            get_weekly_mode(predictions, "class_openai", "top_class"),
            _WEEK_KEYS,
            "left",
        )
        .join(get_weekly_mode(keywords, "entity", "top_keyword"), _WEEK_KEYS, "left")
    )


def publish_dashboard(tables: Mapping[str, Table], folder: str) -> dict[str, DataFrame]:
    """Overwrite the dashboard tables under `folder` from a pipeline's `current_tables`, without rescoring posts."""
    posts, predictions, keywords = (
        tables[name].read() for name in ("silver_posts", "predictions", "keywords")
    )
    creation_times = posts.select("pk_id", "created_at")
    dated_keywords = materialize(
        keywords.join(creation_times, "pk_id").select(
            "twitter_query", "created_at", "entity", "score"
        )
    )
    reports = {
        "scorecard": (
            weekly_scorecard(posts, predictions, dated_keywords),
            "Each technology's week at a glance",
        ),
        "popularity": (daily_totals(posts), "Each technology's popularity per day"),
        "top_posts": (most_engaging_posts(posts), "Each week's most engaging posts"),
        "class_mix": (
            class_shares(predictions),
            "Each technology's posts by topic and by class",
        ),
        "topic_rivalry": (
            compare_topics(predictions, keywords),
            "The two technologies compared topic by topic",
        ),
        "top_keywords": (
            most_frequent_keywords(dated_keywords),
            "Each technology's most frequent keywords",
        ),
        "trending_keywords": (
            fastest_growing_keywords(dated_keywords),
            "Each week's fastest growing keywords",
        ),
    }
    writes = (
        partial(store, df, f"{folder}/{name}", comment)
        for name, (df, comment) in reports.items()
    )
    return dict(zip(reports, run_concurrently(posts.sparkSession, *writes)))


@job
def dashboard_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the silver and gold tables, publish the dashboard tables from them, and return the scorecard.

    The scorecard has one row per technology and week: its posts, authors and engagement, and its most frequent
    topic, class and keyword.
    """
    folder = out_dir or new_folder(spark)
    labeller = ModelRegistry(spark, folder).production(
        read_table(spark, data_dir, "labelled_posts")
    )
    silver_load_factory = partial(
        SilverLoad.from_rows, stream_table(spark, data_dir, "raw_posts")
    )
    MedallionPipeline(
        spark,
        f"{folder}/tables",
        silver_load_factory,
        labeller,
        Encoder(read_table(spark, data_dir, "word_vectors")),
    ).catch_up()
    return publish_dashboard(
        current_tables(spark, f"{folder}/tables"), f"{folder}/dashboard"
    )["scorecard"]
