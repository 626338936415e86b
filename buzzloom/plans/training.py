"""Classifier training, evaluation on held-out data, and model promotion."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzloom.catalog import job
from buzzloom.functions.posts import is_english
from buzzloom.functions.text import tokens
from buzzloom.models.encoder import Encoder
from buzzloom.models.logistic import fit_layers, with_probabilities
from buzzloom.models.naive_bayes import (
    predict_labels,
    compute_complement_parameters,
    count_tokens,
    fit_multinomial,
    distinct_tokens,
    filter_valid_examples,
)
from buzzloom.operators.joins import look_up
from buzzloom.sources.tables import read_current_posts, read_table
from buzzloom.storage.table import Table
from buzzloom.storage.workspace import materialize, new_folder, store
from buzzloom.topics import GENERAL

_BASELINE = "Multinomial naive Bayes parameters of every label set"


def tokenize_posts(posts: DataFrame, *extra_columns: str) -> DataFrame:
    """Select each post's keys, `extra_columns` and `tokens`. Keep `pk_number`, if present, to avoid a shuffle."""
    keys = [name for name in ("pk_id", "pk_number") if name in posts.columns]
    return posts.select(
        *keys, "twitter_query", *extra_columns, tokens("text").alias("tokens")
    )


def baseline_labels(posts: DataFrame, parameters: DataFrame) -> DataFrame:
    """Predict the baseline `label` and `score` of each English post.

    Returns two rows per post: one for the general label set and one for its technology's label set.
    """
    tokenized = tokenize_posts(posts.filter(is_english()))
    per_label_set = tokenized.withColumn(
        "label_set", F.explode(F.array(F.lit(GENERAL), "twitter_query"))
    )
    return predict_labels(per_label_set, parameters).select(
        "pk_id", "label_set", "twitter_query", "label", "score"
    )


def holdout_report(examples: DataFrame, is_test: Column) -> DataFrame:
    """Fit the baseline on the training split and report precision, recall and F1 per label on the test split."""
    examples = filter_valid_examples(examples).withColumn(
        "is_test", F.coalesce(is_test, F.lit(False))
    )
    parameters = materialize(fit_multinomial(examples.filter("NOT is_test")))
    test_examples = examples.filter("is_test").select(
        "example_id",
        "label_set",
        F.col("label").alias("given"),
        tokens("text").alias("tokens"),
    )
    predictions = (
        predict_labels(test_examples, parameters)
        .filter("label IS NOT NULL")
        .select("label_set", "label", "given")
    )
    return (
        examples.select("label_set", "label", "is_test")
        .unionByName(predictions, allowMissingColumns=True)
        .groupBy("label_set", "label")
        .agg(
            F.expr("count_if(is_test) AS actual"),
            F.expr("count(given) AS predicted"),
            F.expr("count_if(given = label) AS correct"),
        )
        .selectExpr(
            "*",
            "try_divide(correct, predicted) AS precision",
            "try_divide(correct, actual) AS recall",
            "try_divide(2 * correct, actual + predicted) AS f1",
        )
    )


def cross_validate(examples: DataFrame, num_folds: int = 5) -> DataFrame:
    """Cross-validate the production classifier, returning each example's `fold` and out-of-fold `predicted` label.

    Duplicate texts share a fold to prevent train/test leakage. Each (label set, fold) pair is treated
    as a separate label set, so all models are fitted in one pass.
    """
    examples = filter_valid_examples(examples).select(
        "example_id", "label_set", "text", "label"
    )
    fold_by_text = examples.groupBy("label_set", "text").agg(
        F.pmod(F.min("example_id"), num_folds).cast("int").alias("fold")
    )
    with_folds = look_up(examples, fold_by_text, ["label_set", "text"])
    tokenized = materialize(
        with_folds.withColumn("tokens", distinct_tokens("text")).drop("text")
    )

    # Count tokens once per fold, then reuse the counts in every model that trains on that fold.
    training_counts = (
        count_tokens(tokenized, F.col("tokens"), "fold")
        .withColumn(
            "left_out",
            F.explode(F.array_remove(F.lit(list(range(num_folds))), F.col("fold"))),
        )
        .groupBy(
            F.concat_ws(":", "left_out", "label_set").alias("label_set"),
            "label",
            "token",
        )
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    test_examples = tokenized.withColumnsRenamed(
        {"label_set": "own_set", "label": "given"}
    )
    test_examples = test_examples.withColumn(
        "label_set", F.concat_ws(":", "fold", "own_set")
    )
    return predict_labels(
        test_examples, materialize(compute_complement_parameters(training_counts))
    ).selectExpr(
        "example_id",
        "own_set AS label_set",
        "fold",
        "given AS label",
        "label AS predicted",
    )


def promote_and_rescore(
    examples: DataFrame, posts: DataFrame, folder: str
) -> DataFrame:
    """Publish a new baseline version, rescore the posts and atomically replace all stored predictions."""
    parameters = fit_multinomial(examples)
    model_table = Table(
        posts.sparkSession, f"{folder}/models", parameters.schema, _BASELINE
    )
    labels = baseline_labels(posts, model_table.replace(parameters)).withColumn(
        "model_version", F.lit(model_table.version)
    )
    return store(
        labels,
        f"{folder}/predictions",
        "Baseline labels, with the model version that gave them",
    )


def count_label_transitions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count the posts for each (old label, new label) pair between two sets of predictions."""
    join_keys = ["pk_id", "twitter_query", "label_set"]
    joined = old.selectExpr(*join_keys, "label AS old_label").join(
        new.selectExpr(*join_keys, "label AS new_label"), join_keys
    )
    return joined.groupBy("twitter_query", "label_set", "old_label", "new_label").agg(
        F.count("*").alias("posts")
    )


def fit_baseline(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the baseline on all labelled posts, then store and return its parameters."""
    return store(
        fit_multinomial(read_table(spark, data_dir, "labelled_posts")),
        out_dir,
        _BASELINE,
    )


@job
def naive_bayes_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the baseline classifier of every label set, store it, and return its parameters per token.

    The baseline is multinomial naive Bayes with add-one smoothing. Returns one row per observed combination of
    label set, label and token. See `buzzloom.models.naive_bayes` for the columns.
    """
    return fit_baseline(spark, data_dir, out_dir).filter("token IS NOT NULL")


@job
def naive_bayes_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every English post with the general and the technology-specific baseline classifiers.

    Returns two rows per post. `score` is the predicted label's log prior plus the log likelihood of the tokens
    that are in the label set's vocabulary.
    """
    return baseline_labels(
        read_current_posts(spark, data_dir), fit_baseline(spark, data_dir)
    )


@job
def naive_bayes_holdout_report(
    spark: SparkSession,
    data_dir: str,
    test_from: datetime = datetime(2024, 3, 11, tzinfo=UTC),
) -> DataFrame:
    """Evaluate the baseline classifiers on a time-based holdout set.

    Splitting `labelled_at` at `test_from` mirrors production, where a model scores posts newer than its training
    data. Returns precision, recall and F1 per label set and label.
    """
    return holdout_report(
        read_table(spark, data_dir, "labelled_posts"), F.col("labelled_at") >= test_from
    )


@job
def classifier_cross_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run five-fold cross-validation of the production classifier and store its accuracy per label set and fold.

    Returns one row per example, with its fold and out-of-fold `predicted` label. Examples whose prediction differs
    from their label are worth reviewing.
    """
    predictions = materialize(
        cross_validate(read_table(spark, data_dir, "labelled_posts"))
    )
    accuracy = predictions.groupBy("label_set", "fold").agg(
        F.count("*").alias("examples"),
        F.expr("count_if(predicted = label) / count(*) AS accuracy"),
    )
    store(accuracy, out_dir, "Cross-validated accuracy of the production learner")
    return predictions


@job
def encoder_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    penalty: float = 0.0005,
) -> DataFrame:
    """Fit and store a classification layer per label set on the frozen encoder, then score the training examples.

    The layer is a multinomial logistic regression on the normalized text embedding. A low `label_probability`
    indicates a difficult or mislabelled example.
    """
    encoder = Encoder(read_table(spark, data_dir, "word_vectors"))
    encoded = encoder.with_vector(
        filter_valid_examples(read_table(spark, data_dir, "labelled_posts"))
    )
    features = F.coalesce("vector", F.array_repeat(F.lit(0.0), encoder.dimensions or 1))
    examples = materialize(
        encoded.select("example_id", "label_set", "label", features.alias("features"))
    )
    layers = store(
        fit_layers(examples, penalty),
        out_dir,
        "Weights of the classification layer of every label set",
    )
    return with_probabilities(examples, layers).selectExpr(
        "example_id",
        "label_set",
        "label",
        "probabilities[label] AS label_probability",
        "predicted",
    )


@job
def model_upgrade_rescore(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    old_until: datetime = datetime(2024, 2, 19, tzinfo=UTC),
) -> DataFrame:
    """Replace a baseline fitted on examples before `old_until` with one fitted on all, and report label transitions.

    Returns one row per technology, label set, old label and new label, showing how much of a shift in dashboard
    metrics is due to the model. Stored predictions include their `model_version`.
    """
    folder = out_dir or new_folder(spark)
    examples = read_table(spark, data_dir, "labelled_posts")
    posts = read_current_posts(spark, data_dir)
    old_predictions = promote_and_rescore(
        examples.filter(F.col("labelled_at") < old_until), posts, folder
    )
    return count_label_transitions(
        old_predictions, promote_and_rescore(examples, posts, folder)
    )
