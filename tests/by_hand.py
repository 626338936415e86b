"""Simple, unoptimized reference implementations of the models, used to compute expected test results."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np


def group_rows(rows: Iterable[dict], *columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in columns)].append(row)
    return dict(groups)


def tokens(text: str) -> list[str]:
    return [token.lower() for token in re.findall("[A-Za-z0-9]{2,}", text)]


def phrases(text: str) -> set[str]:
    words = tokens(text)
    return {*words, *map(" ".join, zip(words, words[1:]))}


def unit_vector(
    text: str | None, embeddings: dict[str, list[float]]
) -> np.ndarray | None:
    vector_sum = np.sum(
        [embeddings[token] for token in tokens(text or "") if token in embeddings],
        axis=0,
    )
    return vector_sum / np.linalg.norm(vector_sum) if vector_sum.any() else None


def keywords(text: str | None, embeddings: dict[str, list[float]]) -> list[str]:
    """Return the top five in-vocabulary unigrams and bigrams by cosine similarity to the full text."""
    text_vector = unit_vector(text, embeddings)
    if text_vector is None:
        return []
    in_vocab_text = " ".join(token for token in tokens(text) if token in embeddings)
    vectors = {
        phrase: unit_vector(phrase, embeddings) for phrase in phrases(in_vocab_text)
    }
    ranked = sorted(
        (-round(vector @ text_vector, 4), phrase)
        for phrase, vector in vectors.items()
        if vector is not None
    )
    return [phrase for _, phrase in ranked[:5]]


class ComplementBayes:
    """Complement naive Bayes over the distinct tokens of a text."""

    def __init__(self, examples: Iterable[dict]):
        valid_examples = [
            row
            for row in examples
            if row["text"] is not None and row["label"] is not None
        ]
        self.sizes = Counter(row["label"] for row in valid_examples)
        class_token_counts = {label: Counter() for label in self.sizes}
        for row in valid_examples:
            class_token_counts[row["label"]].update(set(tokens(row["text"])))
        self.vocabulary = sum(class_token_counts.values(), Counter())
        self.others = {
            label: self.vocabulary - counts
            for label, counts in class_token_counts.items()
        }
        self.smoothed = {
            label: counts.total() + len(self.vocabulary)
            for label, counts in self.others.items()
        }

    def totals(self, text: str) -> dict[str, float]:
        known_tokens = sorted(set(tokens(text)) & self.vocabulary.keys())

        def score_label(label: str) -> float:
            complement_log_prob = sum(
                math.log((self.others[label][token] + 1) / self.smoothed[label])
                for token in known_tokens
            )
            return round(
                math.log(self.sizes[label] / self.sizes.total())
                - (len(self.sizes) - 1) * complement_log_prob,
                6,
            )

        return {label: score_label(label) for label in sorted(self.sizes)}

    def label(self, text: str | None) -> str | None:
        scores = {} if text is None else self.totals(text)
        return max(scores, key=scores.get, default=None)


def softmax_regression(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit on unit-length features with accelerated gradient descent and return each row's class probabilities."""
    inputs = np.c_[features, np.ones(len(features))]
    targets = np.eye(labels.max() + 1)[labels]
    penalty_mask = np.r_[np.ones(features.shape[1]), 0][:, None]

    def predict_proba(weights: np.ndarray) -> np.ndarray:
        exp_logits = np.exp(inputs @ weights)
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    weights = prev_weights = np.zeros((inputs.shape[1], targets.shape[1]))
    for _ in range(1500):
        lookahead = weights + 0.95 * (weights - prev_weights)
        gradient = (
            inputs.T @ (predict_proba(lookahead) - targets) / len(inputs)
            + 2 * penalty * penalty_mask * lookahead
        )
        weights, prev_weights = lookahead - gradient, weights
    return predict_proba(weights)


def page_rank(edges: Counter, damping: float = 0.85) -> dict:
    """Compute exact PageRank from weighted (source, target) edges by solving the linear system."""
    nodes = {
        node: i
        for i, node in enumerate(sorted({node for edge in edges for node in edge}))
    }
    weights = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in edges.items():
        weights[nodes[target], nodes[source]] = weight
    weights[:, weights.sum(axis=0) == 0] = 1
    transitions = damping * weights / weights.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - transitions,
                np.full(len(nodes), (1 - damping) / len(nodes)),
            ),
        )
    )
