"""Serving wrappers for text classifiers: the fitted production models and pluggable custom models."""

from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple, Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzloom.functions.text import PROMPT_SUFFIX, tokens, tokens_sql
from buzzloom.models.naive_bayes import (
    predict_labels,
    fit_complement,
    fit_multinomial,
    estimate_model_sizes,
    distinct_tokens,
    compute_token_weights,
)
from buzzloom.models.serving import (
    MAX_MODEL_BYTES,
    define_sql_function,
    register_text_function,
    make_text_udf,
)
from buzzloom.models.token_arrays import lookup_tokens
from buzzloom.operators.joins import look_up
from buzzloom.storage.table import open_table
from buzzloom.storage.workspace import store
from buzzloom.topics import GENERAL

PREDICTION_TYPE = "STRUCT<label: STRING, score: DOUBLE>"


class Classifier(Protocol):
    """Predicts one label per text, with a confidence score between 0 and 1 if the model provides one."""

    def classify(self, df: DataFrame, text: Column, output_col: str) -> DataFrame:
        """Add `output_col`, a struct of `label` and `score`. Null texts are not passed to the model."""

    def register(self, spark: SparkSession, name: str) -> None:
        """Register the SQL functions `name(text)` for the label and `name_scored(text)` for the struct."""


class TokenWeights(NamedTuple):
    """The fitted parameters of one label set as arrays. `weights` has shape (tokens, labels)."""

    labels: np.ndarray
    priors: np.ndarray
    vocabulary: pd.Index
    weights: np.ndarray

    @classmethod
    def of(cls, parameters: pd.DataFrame) -> "TokenWeights":
        labels = parameters[parameters["token"].isna()].set_index("label").sort_index()
        token_params = parameters[parameters["token"].notna()]
        token_ids, vocabulary = pd.factorize(token_params["token"], sort=True)
        weights = np.tile(labels["log_unseen"].to_numpy(), (len(vocabulary), 1))
        weights[token_ids, labels.index.get_indexer(token_params["label"])] = (
            token_params["log_likelihood"]
        )
        return cls(
            labels.index.to_numpy(), labels["log_prior"].to_numpy(), vocabulary, weights
        )

    def predict(self, prompts: pa.Array, counts_repeats: bool) -> pa.StructArray:
        if not len(self.labels):
            return predictions([None] * len(prompts))
        known_tokens = lookup_tokens(prompts, self.vocabulary)
        weight_sums = (
            known_tokens if counts_repeats else known_tokens.distinct()
        ).sum_rows(self.weights, len(prompts))
        return select_top_predictions(
            self.labels, np.round(self.priors + weight_sums, 6)
        )


class ServedClassifier:
    """Runs a model as an Arrow UDF on batches of prompts, built by appending `suffix` to each text."""

    def __init__(self, model: Callable[[pa.Array], pa.StructArray], suffix: str = ""):
        def predict_with_suffix(texts: pa.Array) -> pa.StructArray:
            return model(
                pc.binary_join_element_wise(texts.cast(pa.string()), suffix, "")
            )

        self._function = make_text_udf(
            predict_with_suffix if suffix else model, PREDICTION_TYPE
        )

    def classify(self, df: DataFrame, text: Column, output_col: str) -> DataFrame:
        return df.withColumn(output_col, self._function(text))

    def register(self, spark: SparkSession, name: str) -> None:
        register_text_function(spark, f"{name}_scored", self._function)
        define_sql_function(spark, name, f"`{name}_scored`(text).label")


class JoinedClassifier:
    """A classifier that is too large to broadcast. Its parameters are joined with the deduplicated texts."""

    def __init__(self, parameters: DataFrame, label_set: str, counts_repeats: bool):
        self._parameters = parameters.where(F.col("label_set") == label_set)
        self._label_set = label_set
        self._counts_repeats = counts_repeats

    def classify(self, df: DataFrame, text: Column, output_col: str) -> DataFrame:
        keyed_df = df.withColumn("_text", F.unhex(F.sha2(text, 256)))
        texts_df = keyed_df.select("_text", text.alias("text")).dropna().distinct()
        text_tokens = (
            tokens("text") if self._counts_repeats else distinct_tokens("text")
        )
        tokenized_df = texts_df.select(
            "_text",
            F.lit(self._label_set).alias("label_set"),
            text_tokens.alias("tokens"),
        )
        prediction = F.struct("label", F.col("confidence").alias("score")).alias(
            output_col
        )
        predictions_df = predict_labels(
            tokenized_df, self._parameters, max_bytes=0
        ).select("_text", prediction)
        return look_up(keyed_df, predictions_df, ["_text"]).select(
            *df.columns, output_col
        )

    def register(self, spark: SparkSession, name: str) -> None:
        compute_token_weights(self._parameters).createOrReplaceTempView(
            f"`{name}_weights`"
        )
        tokens_expr = f"{'concat' if self._counts_repeats else 'array_union'}({tokens_sql('text')}, array(''))"
        prediction_sql = f"""
            SELECT IF(count(*) = 0, NULL, named_struct(
                'label', min_by(label, (-total, label)),
                'score', try_divide(1, aggregate(collect_list(total), 0D, (odds, t) -> odds + exp(t - max(total))))
            ))
            FROM (
                SELECT label, round(sum(weight), 6) AS total
                FROM explode({tokens_expr}) AS words (token)
                JOIN `{name}_weights` USING (token)
                GROUP BY label
            )
        """
        define_sql_function(spark, f"{name}_scored", prediction_sql, PREDICTION_TYPE)
        define_sql_function(spark, name, f"`{name}_scored`(text).label")


def make_classifier(
    model: Callable[[list[str]], Iterable[str]], suffix: str = PROMPT_SUFFIX
) -> Classifier:
    """Create a classifier from a function that takes a list of prompts and returns one label per prompt."""
    return ServedClassifier(
        lambda prompts: predictions(list(model(prompts.to_pylist()))), suffix
    )


def predictions(
    labels: Sequence[str | None], scores: np.ndarray | None = None
) -> pa.StructArray:
    """Build the struct array of labels and confidence scores that a served model returns."""
    confidences = (
        pa.nulls(len(labels), pa.float64())
        if scores is None
        else pa.array(scores, pa.float64())
    )
    return pa.StructArray.from_arrays(
        [pa.array(labels, pa.string()), confidences], ["label", "score"]
    )


def select_top_predictions(labels: np.ndarray, logits: np.ndarray) -> pa.StructArray:
    """Return each row's highest-scoring label and its softmax probability. Ties go to the first label."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return predictions(labels[logits.argmax(axis=1)], 1 / exp_logits.sum(axis=1))


def save_classifiers(
    labelled_posts: DataFrame, path: str, baseline: bool = False
) -> None:
    """Fit the production or `baseline` model for every label set and save a new version at `path`."""
    parameters = (
        fit_multinomial(labelled_posts) if baseline else fit_complement(labelled_posts)
    )
    store(
        parameters.withColumn("counts_repeats", F.lit(baseline)),
        path,
        "Naive Bayes parameters of every label set",
    )


def load_classifiers(
    spark: SparkSession,
    path: str,
    label_sets: Sequence[str],
    max_bytes: int = MAX_MODEL_BYTES,
) -> dict[str, Classifier]:
    """Load the latest saved classifiers for the given label sets."""
    return build_classifiers(open_table(spark, path).read(), label_sets, max_bytes)


def build_classifiers(
    parameters: DataFrame, label_sets: Sequence[str], max_bytes: int = MAX_MODEL_BYTES
) -> dict[str, Classifier]:
    """Build classifiers from saved parameters. A label set with no training examples predicts null labels.

    The smallest models are broadcast, up to a combined size of `max_bytes`. The rest are applied with a join.
    """
    parameters = parameters.where(F.col("label_set").isin(list(label_sets)))
    sizes = sorted(
        estimate_model_sizes(parameters, "counts_repeats").collect(),
        key=lambda row: row["bytes"],
    )
    cumulative_bytes = accumulate(row["bytes"] for row in sizes)
    oversized_sets = [
        row["label_set"]
        for row, total in zip(sizes, cumulative_bytes)
        if total > max_bytes
    ]
    term_frequency_sets = {row["label_set"] for row in sizes if row["counts_repeats"]}
    parameters_pdf = (
        parameters.where(~F.col("label_set").isin(oversized_sets)).toArrow().to_pandas()
    )

    def build_classifier(label_set: str) -> Classifier:
        counts_repeats = label_set in term_frequency_sets
        if label_set in oversized_sets:
            return JoinedClassifier(parameters, label_set, counts_repeats)
        weights = TokenWeights.of(
            parameters_pdf[parameters_pdf["label_set"] == label_set]
        )
        broadcast = parameters.sparkSession.sparkContext.broadcast(tuple(weights))
        suffix = "" if label_set == GENERAL else PROMPT_SUFFIX
        return ServedClassifier(
            lambda prompts: TokenWeights(*broadcast.value).predict(
                prompts, counts_repeats
            ),
            suffix,
        )

    return {label_set: build_classifier(label_set) for label_set in label_sets}
