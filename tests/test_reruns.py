"""Tests for rerunning jobs on the same output folder after new input arrives. All posts are synthetic."""

import random
from functools import partial

import pytest

from buzzloom.catalog import get_all_jobs
from buzzloom.models.classifiers import make_classifier
from buzzloom.models.registry import PRODUCTION, STAGING, ModelRegistry
from buzzloom.models.scoring import TECHNOLOGY_ROUTING, Labeller
from buzzloom.session import run_concurrently
from buzzloom.sources.landing import LandingZone
from buzzloom.sources.tables import read_table
from buzzloom.streaming.archive import archive
from buzzloom.streaming.gold import (
    PredictionTable,
    gold_from_published_models,
    gold_keywords,
    gold_predictions,
)
from buzzloom.streaming.silver import load_silver
from tests.building import (
    StreamInput,
    at,
    failing_to_publish,
    make_df,
    json_body,
    post,
    write_tables,
)
from tests.comparing import assert_results_equal, run_reference_sql, sorted_rows
from tests.odd_tables import make_edge_case_tables

STREAMED_TABLES = ("raw_posts", "landed_includes", "deletion_notices", "feed_posts")
JOBS = (
    "silver_delete_propagation",
    "silver_upsert_stream",
    "silver_change_feed",
    "popularity_live_totals",
    "keyword_counts_stream",
    "popularity_hourly_stream",
    "includes_join_stream",
    "gold_from_published_models",
    "search_to_silver_stream",
)


@pytest.fixture(scope="module")
def rerun_results(spark, tmp_path_factory):
    """Deliver shuffled input in three batches, run every job after each, and return the final results by job name."""
    folder = str(tmp_path_factory.mktemp("reruns"))
    tables = make_edge_case_tables()
    rng = random.Random(2)
    data_dir = write_tables(
        f"{folder}/in",
        **{name: rows for name, rows in tables.items() if name not in STREAMED_TABLES},
    )
    rows_by_input = {
        StreamInput(spark, data_dir, name): rng.sample(tables[name], len(tables[name]))
        for name in STREAMED_TABLES
    }

    def run_job(name):
        return get_all_jobs()[name](spark, data_dir, f"{folder}/{name}").toArrow()

    for batch_index in range(3):
        for stream_input, rows in rows_by_input.items():
            stream_input.deliver(*rows[batch_index::3])
        if batch_index == 1:
            with failing_to_publish("/silver/table/versions"):
                run_job("silver_delete_propagation")
        results = run_concurrently(spark, *(partial(run_job, name) for name in JOBS))
    return dict(zip(JOBS, results))


@pytest.mark.parametrize("name", JOBS)
def test_rerun_matches_reference_for_full_input(rerun_results, odd_dir, name):
    assert_results_equal(rerun_results[name], run_reference_sql(name, odd_dir))


def test_predictions_are_rescored_only_after_promotion_to_production(spark, folder):
    def make_examples(label):
        return [
            (index, name, "kiln fire", label)
            for index, name in enumerate(TECHNOLOGY_ROUTING.label_sets)
        ]

    def run_predictions():
        return sorted_rows(
            gold_predictions(spark, data_dir, f"{folder}/out").select(
                "id", "class_general_label"
            )
        )

    data_dir = write_tables(f"{folder}/in", labelled_posts=make_examples("cold"))
    stream_input = StreamInput(spark, data_dir)
    registry = ModelRegistry(spark, f"{folder}/out")
    stream_input.deliver(post(1))
    assert run_predictions() == [("1", "cold")]

    write_tables(data_dir, labelled_posts=make_examples("hot"))
    registry.promote(
        registry.publish(read_table(spark, data_dir, "labelled_posts")), STAGING
    )
    stream_input.deliver(post(2))
    assert run_predictions() == [("1", "cold"), ("2", "cold")]

    registry.promote({"general": STAGING}, PRODUCTION)
    stream_input.deliver(post(3))
    assert run_predictions() == [("1", "hot"), ("2", "hot"), ("3", "hot")]
    other_output_df = gold_from_published_models(
        spark, data_dir, f"{folder}/other", models=f"{folder}/out"
    )
    assert {row[3:] for row in sorted_rows(other_output_df)} == {("hot", 2, "cold", 1)}


def test_keywords_are_recomputed_when_word_vectors_change(spark, folder):
    for word in ("kiln", "fire"):
        data_dir = write_tables(
            f"{folder}/in", raw_posts=[post(1)], word_vectors=[(word, [1.0])]
        )
        assert sorted_rows(
            gold_keywords(spark, data_dir, f"{folder}/out").select("entity")
        ) == [(word,)]


def test_post_is_not_rescored_when_only_metrics_change(spark, folder):
    def score_with_label(label):
        models = dict.fromkeys(
            TECHNOLOGY_ROUTING.label_sets,
            make_classifier(lambda prompts: [label] * len(prompts)),
        )
        predictions = PredictionTable(
            load_silver(spark, folder, folder),
            f"{folder}/predictions",
            Labeller(models),
        )
        predictions.catch_up()
        return sorted_rows(
            predictions.table.read().select("id", "like_count", "class_openai")
        )

    stream_input = StreamInput(spark, folder)
    stream_input.deliver(post(1), post(2))
    score_with_label("first run")
    stream_input.deliver(
        post(1, likes=5, landed_at=at(hours=2)), post(12, thread=2, text="hail")
    )
    assert score_with_label("second run") == [
        ("1", 5, "first run"),
        ("12", 0, "second run"),
    ]


def test_archive_appends_to_existing_table(spark, folder):
    StreamInput(spark, f"{folder}/data").deliver(*map(post, range(5)))
    landing = LandingZone(spark, f"{folder}/landing")
    landing.restore(
        make_df(spark, "landed_files", [(1, "kilnworks", at(), json_body(post(5)))])
    )
    with failing_to_publish("raw_posts.parquet/"):
        archive(landing, f"{folder}/data")
    for _ in range(2):
        archive(landing, f"{folder}/data")
        assert sorted_rows(
            read_table(spark, f"{folder}/data", "raw_posts").select("id")
        ) == [(str(n),) for n in range(6)]
