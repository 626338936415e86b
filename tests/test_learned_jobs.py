"""Compare the classifier training and inference jobs with plain Python reference implementations."""

from collections import Counter, defaultdict
from datetime import UTC, datetime
from functools import cache

import numpy as np
import pytest

from tests.by_hand import (
    ComplementBayes,
    group_rows,
    keywords,
    softmax_regression,
    unit_vector,
)


@cache
def learner(collection, label_set):
    return ComplementBayes(
        row
        for row in collection.input("labelled_posts")
        if row["label_set"] == label_set
    )


@cache
def label(collection, label_set, text):
    return learner(collection, label_set).label(text)


@cache
def embeddings(collection):
    return {row["word"]: row["embedding"] for row in collection.input("word_vectors")}


def labels(collection, post, technology_label_set=None):
    return {
        "class_general_label": label(collection, "general", post["text"]),
        "class_openai": label(
            collection, technology_label_set or post["twitter_query"], post["text"]
        ),
    }


def filter_english(posts):
    return [post for post in posts if post["lang"] == "en"]


def sort_by_thread(rows):
    return sorted(rows, key=lambda row: row["pk_id"])


def usable_examples(collection):
    return [
        row
        for row in collection.input("labelled_posts")
        if None not in (row["text"], row["label"])
    ]


@pytest.mark.parametrize("job", ["gold_predictions"])
def test_english_posts_get_general_and_technology_labels(collection, job):
    expected = [
        post | labels(collection, post)
        for post in filter_english(collection.defined("current_posts"))
    ]
    assert sort_by_thread(collection.rows(job)) == sort_by_thread(expected)


@pytest.mark.parametrize("job", ["gold_predictions"])
def test_predictions_meet_min_accuracy_on_labelled_posts(collection, job):
    if collection.kind != "sample":
        pytest.skip("only the sample's labels follow from its texts")
    examples = group_rows(usable_examples(collection), "label_set", "text")
    is_correct = defaultdict(list)
    for post in collection.rows(job):
        for label_set, column in (
            ("general", "class_general_label"),
            (post["twitter_query"], "class_openai"),
        ):
            if matching_examples := examples.get((label_set, post["text"])):
                is_correct[label_set].append(
                    post[column] in {example["label"] for example in matching_examples}
                )
    assert len(is_correct) == 3 and all(
        np.mean(outcomes) >= 0.7 for outcomes in is_correct.values()
    )


@pytest.mark.parametrize("job", ["single_topic_gold"])
def test_single_topic_uses_default_classifier(collection, job):
    expected = [
        post
        | labels(collection, post, "kilnworks")
        | {"keywords": keywords(post["text"], embeddings(collection))}
        for post in filter_english(collection.defined("single_topic_load"))
    ]
    assert sort_by_thread(collection.rows(job)) == sort_by_thread(expected)


@pytest.mark.parametrize("job", ["files_to_gold_continuous"])
def test_restarted_pipeline_keeps_results_for_current_versions_only(collection, job):
    def build_expected_row(post):
        model_input = post if post["lang"] == "en" else post | {"text": None}
        base_fields = {
            name: post[name] for name in ("pk_id", "id", "twitter_query", "lang")
        }
        return (
            base_fields
            | labels(collection, model_input)
            | {"keywords": keywords(model_input["text"], embeddings(collection))}
        )

    assert sort_by_thread(collection.rows(job)) == sort_by_thread(
        map(build_expected_row, collection.defined("silver_load_from_files"))
    )


@pytest.mark.parametrize("job", ["topic_model_publish"])
def test_published_topic_model_labels_posts_in_any_language(collection, job):
    for row, post in zip(
        sort_by_thread(collection.rows(job)),
        sort_by_thread(collection.defined("current_posts")),
        strict=True,
    ):
        assert (row["pk_id"], row["class_general"]) == (
            post["pk_id"],
            label(collection, "general", post["text"]),
        )
        if row["class_general"] is None:
            assert row["score"] is None
        else:
            logits = np.array(
                list(learner(collection, "general").totals(post["text"]).values())
            )
            assert row["score"] == pytest.approx(
                1 / np.exp(logits - logits.max()).sum(), abs=1e-5
            )


@pytest.mark.parametrize("job", ["technology_model_publish"])
def test_both_published_technology_models_label_every_post(collection, job):
    expected = [
        (
            post["pk_id"],
            label_set,
            post["twitter_query"],
            label(collection, label_set, post["text"]),
        )
        for post in collection.defined("current_posts")
        for label_set in ("kilnworks", "hailstone")
    ]
    assert sorted(tuple(row.values()) for row in collection.rows(job)) == sorted(
        expected
    )


@pytest.mark.parametrize("job", ["model_smoke_sample"])
def test_smoke_sample_scores_latest_posts_with_published_models(collection, job):
    encoded_keywords = {
        row["pk_id"]: row["keywords"]
        for row in collection.defined("keyword_function_publish")
    }
    latest_posts = sorted(
        collection.defined("current_posts"),
        key=lambda post: (int(post["id"]), int(post["pk_id"])),
    )[-10:]
    for row, post in zip(
        sort_by_thread(collection.rows(job)), sort_by_thread(latest_posts), strict=True
    ):
        base_values = [post[name] for name in ("pk_id", "id", "twitter_query", "text")]
        assert list(row.values()) == [
            *base_values,
            *labels(collection, post).values(),
            encoded_keywords[post["pk_id"]],
        ]


@pytest.mark.parametrize("job", ["class_mix"])
def test_class_mix_counts_predictions(collection, job):
    posts = filter_english(collection.defined("current_posts"))
    totals = Counter(post["twitter_query"] for post in posts)
    counts = Counter(
        (post["twitter_query"], classifier, prediction)
        for post in posts
        for classifier, prediction in zip(
            ("general", "technology"), labels(collection, post).values()
        )
    )
    expected = [
        (*group, count, totals[group[0]], count / totals[group[0]])
        for group, count in counts.items()
    ]
    assert Counter(tuple(row.values()) for row in collection.rows(job)) == Counter(
        expected
    )


@pytest.mark.parametrize("job", ["classifier_cross_validation"])
def test_cross_validation_returns_out_of_fold_predictions(collection, job):
    examples = usable_examples(collection)
    for duplicates in group_rows(examples, "label_set", "text").values():
        for example in duplicates:
            example["fold"] = (
                min(duplicate["example_id"] for duplicate in duplicates) % 5
            )

    expected = []
    for (label_set, fold), held_out in group_rows(
        examples, "label_set", "fold"
    ).items():
        model = ComplementBayes(
            row
            for row in examples
            if row["label_set"] == label_set and row["fold"] != fold
        )
        expected += [
            (row["example_id"], label_set, fold, row["label"], model.label(row["text"]))
            for row in held_out
        ]
    assert sorted(tuple(row.values()) for row in collection.rows(job)) == sorted(
        expected
    )

    for rows in group_rows(collection.rows(job), "label_set").values():
        min_accuracy = 0.7 if len(rows) >= 2000 else 0.4 if len(rows) >= 200 else 0
        assert (
            np.mean([row["predicted"] == row["label"] for row in rows]) >= min_accuracy
        )


@pytest.mark.parametrize("job", ["encoder_classifier"])
def test_classification_layer_converges_to_optimum(collection, job):
    examples = usable_examples(collection)
    word_vectors = embeddings(collection)
    results_by_id = {row["example_id"]: row for row in collection.rows(job)}
    assert collection.result(job).num_rows == len(examples)
    for rows in group_rows(examples, "label_set").values():
        vectors = [unit_vector(row["text"], word_vectors) for row in rows]
        zero_vector = np.zeros(len(next(iter(word_vectors.values()))))
        classes, class_indices = np.unique(
            [row["label"] for row in rows], return_inverse=True
        )
        expected_probabilities = softmax_regression(
            np.array([zero_vector if v is None else v for v in vectors]),
            class_indices,
            penalty=0.0005,
        )
        for row, class_index, probabilities in zip(
            rows, class_indices, expected_probabilities
        ):
            result = results_by_id[row["example_id"]]
            assert result["label_probability"] == pytest.approx(
                probabilities[class_index], rel=0.02
            )
            assert (
                probabilities[list(classes).index(result["predicted"])]
                >= probabilities.max() - 0.02
            )


@pytest.mark.parametrize("job", ["model_promotion_gate"])
def test_promotion_gate_compares_models_on_holdout_set(collection, job):
    def is_labelled_before(example, month, day, default):
        labelled_at = example["labelled_at"]
        return (
            default
            if labelled_at is None
            else labelled_at < datetime(2024, month, day, tzinfo=UTC)
        )

    expected = []
    for (label_set,), rows in group_rows(
        usable_examples(collection), "label_set"
    ).items():
        production = ComplementBayes(
            row for row in rows if is_labelled_before(row, 2, 19, default=False)
        )
        candidate = ComplementBayes(
            row for row in rows if is_labelled_before(row, 3, 11, default=True)
        )
        holdout = [
            row for row in rows if not is_labelled_before(row, 3, 11, default=True)
        ]
        production_correct, candidate_correct = (
            sum(model.label(row["text"]) == row["label"] for row in holdout)
            for model in (production, candidate)
        )
        if candidate.sizes:
            expected.append(
                (
                    label_set,
                    len(holdout),
                    production_correct,
                    candidate_correct,
                    bool(holdout) and candidate_correct >= production_correct,
                )
            )
    assert sorted(tuple(row.values()) for row in collection.rows(job)) == sorted(
        expected
    )


@pytest.mark.parametrize("job", ["dashboard_refresh"])
def test_scorecard_aggregates_stored_tables_by_week(collection, job):
    def get_mode(values):
        counts = Counter(value for value in values if value is not None)
        return min(counts, key=lambda value: (-counts[value], value), default=None)

    keywords_by_post = group_rows(collection.defined("gold_keywords"), "pk_id")
    dated_posts = (
        post for post in collection.defined("newest_posts") if post["week_start"]
    )
    expected = [
        (
            *group_key,
            len(posts),
            len({post["author_id"] for post in posts} - {None}),
            sum(post["engagement"] for post in posts),
            get_mode(
                labels(collection, post)["class_general_label"]
                for post in filter_english(posts)
            ),
            get_mode(
                labels(collection, post)["class_openai"]
                for post in filter_english(posts)
            ),
            get_mode(
                row["entity"]
                for post in posts
                for row in keywords_by_post.get((post["pk_id"],), [])
            ),
        )
        for group_key, posts in group_rows(
            dated_posts, "twitter_query", "week_start"
        ).items()
    ]
    assert sorted(tuple(row.values()) for row in collection.rows(job)) == sorted(
        expected
    )
