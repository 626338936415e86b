"""Tests for the tables that batch jobs write in addition to the rows they return. All posts are synthetic."""

from buzzloom.models.naive_bayes import predict_labels
from buzzloom.plans.posts import silver_daily_merge
from buzzloom.plans.training import (
    classifier_cross_validation,
    model_upgrade_rescore,
    naive_bayes_fit,
)
from buzzloom.storage.table import open_table
from tests.building import at, make_df, post, write_tables
from tests.comparing import sorted_rows


def test_daily_merge_is_idempotent(spark, folder):
    last_day = {"landed_at": at(days=1)}
    posts = [
        post(1),
        post(12, thread=2),
        post(3),
        post(11, 1, **last_day),
        post(2, **last_day),
        post(4, **last_day),
    ]
    data_dir = write_tables(f"{folder}/in", raw_posts=posts)
    first_run_df = silver_daily_merge(spark, data_dir, f"{folder}/silver").select(
        "id", "action"
    )
    assert sorted_rows(first_run_df) == [
        ("11", "updated"),
        ("12", "stale"),
        ("3", "untouched"),
        ("4", "inserted"),
    ]

    stored_rows = sorted_rows(open_table(spark, f"{folder}/silver/table").read())
    silver_daily_merge(spark, data_dir, f"{folder}/silver")
    assert (
        sorted_rows(open_table(spark, f"{folder}/silver/table").read()) == stored_rows
    )


def test_model_upgrade_keeps_only_new_version_predictions(spark, folder):
    examples = [
        (1, "general", "hail ice", "cold", at()),
        (2, "general", "kiln fire", "hot", at(days=30)),
    ]
    data_dir = write_tables(
        f"{folder}/in", raw_posts=[post(1)], labelled_posts=examples
    )
    transitions_df = model_upgrade_rescore(spark, data_dir, f"{folder}/out").drop(
        "twitter_query"
    )
    assert sorted_rows(transitions_df) == [
        ("general", "cold", "hot", 1),
        ("kilnworks", None, None, 1),
    ]
    stored_df = open_table(spark, f"{folder}/out/predictions").read()
    assert sorted_rows(stored_df.select("label", "model_version")) == [
        ("hot", 2),
        (None, 2),
    ]


def test_stored_model_keeps_label_whose_examples_have_no_tokens(spark, folder):
    examples = [
        (1, "general", "kiln", "wordy"),
        (2, "general", "!", "silent"),
        (3, "general", "?", "silent"),
    ]
    naive_bayes_fit(
        spark, write_tables(f"{folder}/in", labelled_posts=examples), f"{folder}/model"
    )
    unseen_tokens_df = make_df(
        spark, "label_set STRING, tokens ARRAY<STRING>", [("general", ["unheard"])]
    )
    assert (
        predict_labels(
            unseen_tokens_df, open_table(spark, f"{folder}/model").read()
        ).first()["label"]
        == "silent"
    )


def test_cross_validation_stores_accuracy_per_fold(spark, folder):
    examples = [
        (0, "general", "kiln", "hot"),
        (5, "general", "ice", "cold"),
        (1, "general", "kiln fire", "hot"),
    ]
    classifier_cross_validation(
        spark, write_tables(f"{folder}/in", labelled_posts=examples), f"{folder}/out"
    )
    assert sorted_rows(open_table(spark, f"{folder}/out").read()) == [
        ("general", 0, 2, 0.5),
        ("general", 1, 1, 1.0),
    ]
