"""Reports over stored prediction and keyword tables. They run no inference and do not modify their inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buzzloom.catalog import job
from buzzloom.functions.posts import to_numeric_id, engagement, is_english, is_scorable
from buzzloom.operators.ranking import latest_per_key, top_k
from buzzloom.schemas import METRICS
from buzzloom.sources.tables import read_current_posts, read_table
from buzzloom.storage.workspace import materialize, store
from buzzloom.topics import RIVALS


def audit_gold(
    silver: DataFrame, predictions: DataFrame, keywords: DataFrame
) -> DataFrame:
    """Reconcile the gold tables with silver, counting posts and stored rows per table, technology and status.

    `status` is 'current'; 'stale' if the version, technology or metrics differ; 'missing'; or 'orphaned' for rows with
    no eligible silver post. A pipeline that has caught up and routes all its technologies has only current posts.
    """

    def reconcile(
        name: str, actual: DataFrame, expected: DataFrame, compare_cols: Sequence[str]
    ) -> DataFrame:
        counts = actual.groupBy("pk_id", F.struct(*compare_cols).alias("held")).agg(
            F.count("*").alias("stored_rows")
        )
        status_expr = (
            "CASE WHEN held IS NULL THEN 'missing' WHEN wanted IS NULL THEN 'orphaned' "
            "WHEN held = wanted THEN 'current' ELSE 'stale' END AS status"
        )
        joined = expected.select("pk_id", F.struct(*compare_cols).alias("wanted")).join(
            counts, "pk_id", "full"
        )
        technology_expr = "coalesce(wanted, held).twitter_query AS twitter_query"
        return joined.selectExpr(
            f"'{name}' AS table_name",
            technology_expr,
            status_expr,
            "pk_id",
            "stored_rows",
        )

    id_cols = ("id", "twitter_query")
    english = materialize(
        silver.filter(is_english()).select(
            "pk_id", *id_cols, *METRICS, is_scorable().alias("worded")
        )
    )
    return (
        reconcile("predictions", predictions, english, (*id_cols, *METRICS))
        .union(reconcile("keywords", keywords, english.filter("worded"), id_cols))
        .groupBy("table_name", "twitter_query", "status")
        .agg(
            F.count_distinct("pk_id").alias("posts"),
            F.zeroifnull(F.sum("stored_rows")).alias("stored_rows"),
        )
    )


def compare_topics(
    predictions: DataFrame,
    keywords: DataFrame,
    rivals: Sequence[str] = RIVALS,
    num_keywords: int = 5,
) -> DataFrame:
    """Summarize posts, engagement, topic share, top class and top keywords per general topic and technology.

    `predictions` must have one row per post. Keywords count only if they come from the same version of the post.
    """
    group_keys = ["topic", "twitter_query"]
    join_keys = ["pk_id", "id"]
    posts = predictions.filter(F.col("twitter_query").isin(*rivals)).withColumnRenamed(
        "class_general_label", "topic"
    )
    posts = materialize(
        posts.select(
            *join_keys, *group_keys, "class_openai", engagement().alias("engagement")
        )
    )

    def get_most_frequent(df: DataFrame, column: str, k: int) -> DataFrame:
        counts = df.filter(F.isnotnull(column)).groupBy(*group_keys, column).count()
        return top_k(counts, group_keys, [F.desc("count"), column], k).drop("count")

    # Collect each post's keywords into one row; the join reuses this aggregation's shuffle.
    keyword_sets = keywords.groupBy(join_keys).agg(
        F.collect_set("entity").alias("entities")
    )
    post_keywords = keyword_sets.join(posts, join_keys).select(
        *group_keys, F.explode("entities").alias("entity")
    )
    parts = (
        posts.select(
            "topic", F.explode(F.lit(list(rivals))).alias("twitter_query")
        ).distinct(),
        get_most_frequent(posts, "class_openai", 1),
        get_most_frequent(post_keywords, "entity", num_keywords),
    )
    combined = posts.select(*group_keys, "engagement")
    for part in parts:
        combined = combined.unionByName(part, allowMissingColumns=True)
    summary = combined.groupBy(group_keys).agg(
        F.count("engagement").alias("posts"),
        F.zeroifnull(F.sum("engagement")).alias("engagement"),
        F.max("class_openai").alias("top_class"),
        F.expr(
            "sort_array(collect_list(struct(rank, entity)) FILTER (WHERE entity IS NOT NULL)).entity AS keywords"
        ),
    )
    share = (F.col("posts") / F.sum("posts").over(Window.partitionBy("topic"))).alias(
        "share"
    )
    return summary.select(
        *group_keys, "posts", "engagement", share, "top_class", "keywords"
    )


@job
def gold_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored predictions and keywords that are current, stale, missing or orphaned.

    Every English post should have a prediction, and keywords if it has text. A post can have both current and
    stale rows.
    """
    gold_tables = (
        read_table(spark, data_dir, name)
        for name in ("stored_predictions", "stored_keywords")
    )
    return audit_gold(read_current_posts(spark, data_dir), *gold_tables)


@job
def topic_rivalry_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    predictions: str = "stored_predictions",
    keywords: str = "stored_keywords",
) -> DataFrame:
    """Compare the two technologies by topic using the named tables in `data_dir`, and store the summary.

    Predictions are deduplicated per thread by highest id, then latest write. Every topic has a row for each
    technology, and posts without a topic are grouped under a null topic.
    """
    stored_predictions = read_table(
        spark, data_dir, predictions, like="stored_predictions"
    )
    posts = latest_per_key(
        stored_predictions, ["pk_id"], [to_numeric_id("id"), "row_id"]
    )
    summary = compare_topics(
        posts, read_table(spark, data_dir, keywords, like="stored_keywords")
    )
    return store(summary, out_dir, "The two technologies compared topic by topic")
