"""Completion models that are fine-tuned and hosted by an external service."""

import time
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzloom.functions.text import prompt
from buzzloom.models.classifiers import Classifier, make_classifier
from buzzloom.models.naive_bayes import filter_valid_examples
from buzzloom.storage.workspace import new_folder


class HostedService(Protocol):
    """A user-supplied client for a model provider. It is pickled and sent to the executors."""

    def fine_tune(self, training_dir: str) -> str:
        """Train on the directory's JSON Lines records of `prompt` and `completion` and return the new model's name."""

    def complete(
        self, model: str, prompts: list[str], max_tokens: int, temperature: float
    ) -> list[str]:
        """Return one completion per prompt. Raise `ConnectionError` or `TimeoutError` for retryable failures."""


def fine_tune(
    service: HostedService, labelled_posts: DataFrame, label_sets: Sequence[str]
) -> dict[str, str]:
    """Write training files and fine-tune a model for each label set with examples. Return model names by label set.

    Completions are limited to one token, so each label should be a single token in the provider's vocabulary.
    """
    models = {}
    for label_set in label_sets:
        examples = filter_valid_examples(labelled_posts).filter(
            F.col("label_set") == label_set
        )
        if not examples.isEmpty():
            path = new_folder(examples.sparkSession)
            examples.select(
                prompt("text").alias("prompt"), F.expr("' ' || label AS completion")
            ).write.json(path)
            models[label_set] = service.fine_tune(path)
    return models


def make_hosted_classifier(
    service: HostedService, model: str, delays: Sequence[float] = (1, 4, 16, 64)
) -> Classifier:
    """Create a classifier that requests one token per prompt at temperature 0, retrying failures after each delay."""

    def request_labels(prompts: list[str]) -> list[str]:
        return [
            completion.strip()
            for completion in service.complete(
                model, prompts, max_tokens=1, temperature=0
            )
        ]

    def request_labels_with_retries(prompts: list[str]) -> list[str]:
        for delay_seconds in delays:
            try:
                return request_labels(prompts)
            except (ConnectionError, TimeoutError):
                time.sleep(delay_seconds)
        return request_labels(prompts)

    return make_classifier(request_labels_with_retries)
