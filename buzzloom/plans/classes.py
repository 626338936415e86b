"""Reports on the predicted classes of English posts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buzzloom.catalog import job
from buzzloom.functions.posts import engagement, is_scorable
from buzzloom.functions.times import week_start
from buzzloom.models.encoder import Encoder
from buzzloom.models.naive_bayes import predict_labels
from buzzloom.models.scoring import Labeller
from buzzloom.operators.ranking import top_k_with_total
from buzzloom.plans.keywords import with_keyword_list
from buzzloom.plans.training import fit_baseline, tokenize_posts
from buzzloom.sources.tables import read_current_posts, read_stored_table, read_table
from buzzloom.storage.workspace import new_folder


def class_shares(predictions: DataFrame) -> DataFrame:
    """Compute each technology's label distribution for the general and technology-specific classifiers."""
    unpivot_expr = "stack(2, 'general', class_general_label, 'technology', class_openai) AS (classifier, label)"
    return (
        predictions.selectExpr("twitter_query", unpivot_expr)
        .groupBy("twitter_query", "classifier", "label")
        .agg(F.count("*").alias("posts"))
        .withColumn(
            "total_posts",
            F.expr("sum(posts) OVER (PARTITION BY twitter_query, classifier)"),
        )
        .withColumn("share", F.expr("posts / total_posts"))
    )


def with_technology_label(
    posts: DataFrame, model_params: DataFrame, *extra_columns: str
) -> DataFrame:
    """Label English posts with their technology's baseline model, keeping `extra_columns` and dropping unlabelled posts."""
    tokenized = tokenize_posts(posts.filter(is_scorable()), *extra_columns).withColumn(
        "label_set", F.col("twitter_query")
    )
    return (
        predict_labels(tokenized, model_params)
        .filter("label IS NOT NULL")
        .select("pk_id", "twitter_query", "label", *extra_columns)
    )


def weekly_class_engagement(labelled_posts: DataFrame) -> DataFrame:
    """Aggregate post count, share and engagement per technology, week and `label`."""
    return (
        labelled_posts.filter("created_at IS NOT NULL")
        .groupBy("twitter_query", week_start("created_at").alias("week_start"), "label")
        .agg(F.count("*").alias("posts"), F.sum("engagement").alias("engagement"))
        .selectExpr(
            "* EXCEPT (engagement)",
            "posts / sum(posts) OVER (PARTITION BY twitter_query, week_start) AS share",
            "engagement",
            "engagement / posts AS avg_engagement",
        )
    )


def weekly_label_drift(labelled_posts: DataFrame, model_params: DataFrame) -> DataFrame:
    """Measure the drift between the predicted and training label distributions per technology and week.

    `drift` is the total variation distance: the share of posts whose label would have to change for the two
    distributions to match. `rising_label` is the label that exceeds its training share the most.
    """
    week_keys = ["twitter_query", "week_start"]
    class_priors = model_params.filter("token IS NULL").selectExpr(
        "label_set AS twitter_query",
        "label",
        "occurrences / sum(occurrences) OVER (PARTITION BY label_set) AS learned",
    )
    counts = (
        labelled_posts.filter("created_at IS NOT NULL")
        .groupBy("twitter_query", week_start("created_at").alias("week_start"), "label")
        .agg(F.count("*").alias("posts"))
    )
    return (
        counts.join(class_priors, ["twitter_query", "label"])
        .withColumn(
            "excess",
            F.col("posts") / F.sum("posts").over(Window.partitionBy(week_keys))
            - F.col("learned"),
        )
        .groupBy(week_keys)
        .agg(
            F.expr("sum(posts) AS posts"),
            F.expr("sum(greatest(excess, 0)) AS drift"),
            F.expr("min_by(label, (-excess, label)) AS rising_label"),
        )
    )


def class_keywords(labelled_posts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequent `keywords` per technology and class, with their share of the class's posts."""
    # Each post has exactly one row at position 0 (or null, if it has no keywords), so counting those gives the class size.
    counts = (
        labelled_posts.select(
            "twitter_query",
            "label",
            F.posexplode_outer("keywords").alias("at", "entity"),
        )
        .groupBy("twitter_query", "label", "entity")
        .agg(
            F.count("entity").alias("posts"),
            F.expr("count_if(coalesce(at, 0) = 0) AS first_rows"),
        )
    )
    return (
        top_k_with_total(
            counts,
            ["twitter_query", "label"],
            [F.desc("posts"), "entity"],
            limit,
            "first_rows",
        )
        .filter("entity IS NOT NULL")
        .withColumn("share", F.expr("posts / total"))
        .selectExpr(
            "twitter_query",
            "label",
            "entity",
            "posts",
            "total AS class_posts",
            "share",
            "rank",
        )
    )


@job
def class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the production classifiers' label distribution over each technology's English posts.

    `classifier` is 'general' for topics and 'technology' for technology-specific classes. Unlabelled posts get
    their own row, so each classifier's shares sum to 1. Stored predictions are reused without rescoring.
    """
    if (
        stored_predictions := read_stored_table(spark, data_dir, "predictions")
    ) is not None:
        return class_shares(stored_predictions)
    labeller = Labeller.publish(
        read_table(spark, data_dir, "labelled_posts"), new_folder(spark)
    )
    return class_shares(labeller.predictions(read_current_posts(spark, data_dir)))


@job
def class_engagement_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly engagement for each technology's baseline classes, such as complaints or praise.

    Returns one row per technology, week and class, with the class's share of the week's labelled posts and its
    engagement.
    """
    posts = read_current_posts(spark, data_dir).withColumn("engagement", engagement())
    return weekly_class_engagement(
        with_technology_label(
            posts, fit_baseline(spark, data_dir), "created_at", "engagement"
        )
    )


@job
def label_drift_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly label drift from the training data, to show when the classifiers need retraining.

    Returns one row per technology and week. `drift` ranges from 0, when the baseline's predictions match its
    training label distribution, towards 1.
    """
    model_params = fit_baseline(spark, data_dir)
    return weekly_label_drift(
        with_technology_label(
            read_current_posts(spark, data_dir), model_params, "created_at"
        ),
        model_params,
    )


@job
def keywords_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent keywords for each technology and baseline class.

    `share` is the fraction of the class's posts that have the keyword. The keywords show what a class, such as
    complaints or praise, is about.
    """
    posts = with_keyword_list(
        read_current_posts(spark, data_dir),
        Encoder(read_table(spark, data_dir, "word_vectors")),
    )
    return class_keywords(
        with_technology_label(posts, fit_baseline(spark, data_dir), "keywords")
    )
