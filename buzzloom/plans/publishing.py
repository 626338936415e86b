"""Model publishing: save, reload, register as SQL functions, smoke test on silver posts, and promote."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzloom.catalog import job
from buzzloom.functions.keyword_codec import encode_keywords_sql
from buzzloom.models.classifiers import load_classifiers, save_classifiers
from buzzloom.models.encoder import Encoder
from buzzloom.models.naive_bayes import (
    predict_labels,
    distinct_tokens,
    filter_valid_examples,
)
from buzzloom.models.registry import PRODUCTION, STAGING, ModelRegistry
from buzzloom.models.scoring import (
    KEYWORDS_FUNCTION,
    Labeller,
    classifier_function_name,
)
from buzzloom.operators.versions import most_recent_posts, post_versions
from buzzloom.schemas import SILVER_COLUMNS
from buzzloom.sources.tables import read_current_posts, read_table
from buzzloom.storage.workspace import materialize, new_folder
from buzzloom.topics import GENERAL, RIVALS

SILVER_VIEW = "silver_posts"


def publish_classifiers(examples: DataFrame, path: str, *label_sets: str) -> None:
    """Fit and save a classifier per label set, then reload and register each in SQL as `<set>_classification`."""
    spark = examples.sparkSession
    save_classifiers(examples.filter(examples["label_set"].isin(*label_sets)), path)
    for label_set, classifier in load_classifiers(spark, path, label_sets).items():
        classifier.register(spark, classifier_function_name(label_set))


def publish_extractor(word_vectors: DataFrame, path: str) -> None:
    """Save the keyword extractor with its encoder, then reload it and register it as a SQL function."""
    Encoder(word_vectors).save(path)
    Encoder.load(word_vectors.sparkSession, path).register(KEYWORDS_FUNCTION)


def promote_if_no_worse(registry: ModelRegistry, test_set: DataFrame) -> DataFrame:
    """Promote each Staging classifier to Production unless the current one is more accurate on `test_set`.

    Label sets without test examples are not promoted. Returns both models' correct prediction counts and the
    decision per staged label set. All promotions are applied in one step.
    """
    test_set = filter_valid_examples(test_set)
    candidates = registry.stage(STAGING)
    staging_params = registry.parameters(candidates)
    production_params = registry.parameters(registry.stage(PRODUCTION))
    docs = test_set.select(
        "example_id",
        "label_set",
        F.expr("label AS given"),
        distinct_tokens("text").alias("tokens"),
    )

    def count_correct(params: DataFrame, alias: str) -> DataFrame:
        return (
            predict_labels(docs, params)
            .groupBy("label_set")
            .agg(F.expr(f"count_if(label = given) AS {alias}"))
        )

    decisions = materialize(
        staging_params.select("label_set")
        .distinct()
        .join(
            test_set.groupBy("label_set").agg(F.count("*").alias("tests")),
            "label_set",
            "left",
        )
        .join(
            count_correct(production_params, "production_correct"), "label_set", "left"
        )
        .join(count_correct(staging_params, "staged_correct"), "label_set", "left")
        .fillna(0)
        .withColumn(
            "promoted", F.expr("tests > 0 AND staged_correct >= production_correct")
        )
    )
    promoted = decisions.filter("promoted").collect()
    registry.promote(
        {row["label_set"]: candidates[row["label_set"]] for row in promoted}, PRODUCTION
    )
    return decisions


def retrain_and_promote(
    registry: ModelRegistry, examples: DataFrame, test_from: datetime
) -> DataFrame:
    """Stage classifiers trained on examples before `test_from`, and promote those that do no worse on the rest."""
    is_test = F.coalesce(F.col("labelled_at") >= test_from, F.lit(False))
    registry.promote(registry.publish(examples.filter(~is_test)), STAGING)
    return promote_if_no_worse(registry, examples.filter(is_test))


def predict_with_all_models(
    posts: DataFrame, labeller: Labeller, encoder: Encoder
) -> DataFrame:
    """Return every model's prediction for each post."""
    sample = posts.select("pk_id", "id", "twitter_query", "text")
    return encoder.with_keywords(labeller.with_labels(sample)).selectExpr(
        *sample.columns,
        "class_general_label AS class_general",
        "class_openai",
        f"{encode_keywords_sql('keywords')} AS keywords",
    )


@job
def topic_model_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the general topic classifier and use it to label all silver posts via SQL.

    Registers `general_classification(text)` and the `silver_posts` view in the session. `score` is the model's
    confidence in its label, from 0 to 1.
    """
    publish_classifiers(
        read_table(spark, data_dir, "labelled_posts"),
        out_dir or new_folder(spark),
        GENERAL,
    )
    scored = _select_from_silver(
        spark, data_dir, f"{classifier_function_name(GENERAL)}_scored(text) AS topic"
    )
    return scored.selectExpr(
        "pk_id", "twitter_query", "topic.label AS class_general", "topic.score"
    )


@job
def technology_model_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each technology's classifier and use both to label all silver posts via SQL.

    Registers `<technology>_classification(text)` in the session. Returns one row per post and classifier,
    regardless of the post's language and technology, so the two classifiers can be compared.
    """
    publish_classifiers(
        read_table(spark, data_dir, "labelled_posts"),
        out_dir or new_folder(spark),
        *RIVALS,
    )
    exprs = ", ".join(
        f"{classifier_function_name(technology)}(text) AS {technology}"
        for technology in RIVALS
    )
    labels = _select_from_silver(spark, data_dir, exprs).unpivot(
        ["pk_id", "twitter_query"], None, "label_set", "label"
    )
    return labels.select("pk_id", "label_set", "twitter_query", "label")


@job
def keyword_function_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the keyword extractor and use it to extract keywords from all silver posts via SQL.

    Registers `keywords_extraction(text)` in the session. It returns the same phrases as `gold_keywords`, serialized
    in the `buzzloom.functions.keyword_codec` format, or an empty string if there are none.
    """
    publish_extractor(
        read_table(spark, data_dir, "word_vectors"), out_dir or new_folder(spark)
    )
    return _select_from_silver(
        spark, data_dir, f"{KEYWORDS_FUNCTION}(text) AS keywords"
    )


@job
def model_smoke_sample(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Smoke test newly fitted models on the most recent posts (ten by default) before promotion.

    Returns each text with its topic, class and keywords for manual review. Only the sampled posts are
    scored.
    """
    labeller = Labeller.publish(
        read_table(spark, data_dir, "labelled_posts"), new_folder(spark)
    )
    encoder = Encoder(read_table(spark, data_dir, "word_vectors"))
    posts = most_recent_posts(
        post_versions(read_table(spark, data_dir, "raw_posts")), count
    )
    return predict_with_all_models(posts, labeller, encoder)


@job
def model_promotion_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_until: datetime = datetime(2024, 2, 19, tzinfo=UTC),
    test_from: datetime = datetime(2024, 3, 11, tzinfo=UTC),
) -> DataFrame:
    """Retrain the classifiers, and promote those that do no worse than production on the newest examples.

    `out_dir` is the model registry directory. If it has no Production models, it is first bootstrapped with models
    trained on the examples before `first_until`.
    """
    registry = ModelRegistry(spark, out_dir or new_folder(spark))
    examples = read_table(spark, data_dir, "labelled_posts")
    if not registry.stage(PRODUCTION):
        registry.promote(
            registry.publish(examples.filter(F.col("labelled_at") < first_until)),
            PRODUCTION,
        )
    return retrain_and_promote(registry, examples, test_from)


def _select_from_silver(
    spark: SparkSession, data_dir: str, expression: str
) -> DataFrame:
    read_current_posts(spark, data_dir).select(*SILVER_COLUMNS).createOrReplaceTempView(
        SILVER_VIEW
    )
    return spark.sql(f"SELECT pk_id, twitter_query, {expression} FROM {SILVER_VIEW}")
