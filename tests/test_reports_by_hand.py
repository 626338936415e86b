"""Compare reports on small synthetic datasets with manually computed expected rows."""

import os
from collections import Counter
from datetime import date

import pytest

from buzzloom.catalog import get_all_jobs
from buzzloom.models.naive_bayes import filter_valid_examples
from buzzloom.sources.tables import read_table
from buzzloom.storage.table import open_table
from tests.building import at, post, write_tables
from tests.comparing import assert_results_equal, sorted_rows

WEEK_START = date(2024, 2, 5)


@pytest.fixture
def report(spark, folder):
    def run_report(name, *args, **tables):
        return sorted_rows(
            get_all_jobs()[name](spark, write_tables(f"{folder}/in", **tables), *args)
        )

    return run_report


def test_time_to_first_reply_ignores_edits(report):
    def make_post(post_id, thread_id, conversation_id, author_id, minutes):
        return post(
            post_id,
            thread_id,
            conversation_id=str(conversation_id),
            author_id=author_id,
            created_at=at(minutes=minutes),
        )

    edited_after_reply = [
        make_post(1, 1, 1, "7", 0),
        make_post(2, 2, 1, "8", 10),
        make_post(11, 1, 1, "7", 30),
    ]
    reply_edited_later = [
        make_post(3, 3, 3, "7", 0),
        make_post(4, 4, 3, "8", 50),
        make_post(14, 4, 3, "8", 70),
    ]
    first_version_missing = [make_post(15, 5, 5, "7", 30), make_post(6, 6, 5, "8", 10)]
    self_reply_only = [make_post(7, 7, 7, "7", 0), make_post(8, 8, 7, "7", 1)]
    posts = [
        *edited_after_reply,
        *reply_edited_later,
        *first_version_missing,
        *self_reply_only,
    ]
    assert report("first_reply_weekly", raw_posts=posts) == [
        ("kilnworks", WEEK_START, 4, 3, 2, 1800.0)
    ]


def test_unusual_but_valid_json_is_accepted(report):
    json_fields = [
        '"source": 1, "source": 2',
        '"created_at": "20240205T101500Z"',
        '"created_at": "20240205T1015+0100"',
        '"public_metrics": {"like_count": 99999999999999999999}',
        '"created_at": "20240205"',
        '"public_metrics": {"like_count": 1.0}',
    ]
    bodies = (
        f'[{{"id": "1", "edit_history_tweet_ids": ["1"], {field}}}]'
        for field in json_fields
    )
    rows = report(
        "landed_files_validation",
        landed_files=[(n, "kiln", at(), body) for n, body in enumerate(bodies)],
    )
    assert [(row[2], *row[-2:]) for row in rows] == [("ok", 1, 0)] * 4 + [
        ("ok", 1, 1)
    ] * 2


def test_metrics_refresh_applies_latest_eligible_snapshot_idempotently(
    spark, folder, report
):
    def make_snapshot(post_id, day, **metrics):
        return {
            "id": str(post_id),
            "query_name": "any",
            "snapshot_date": date(2024, 2, day),
            "public_metrics": metrics,
        }

    eligible_snapshots = [
        make_snapshot(1, 6, like_count=9, reply_count=9),
        make_snapshot(1, 7, like_count=2),
    ]
    superseded_or_stale_snapshots = [
        make_snapshot(2, 7, like_count=9),
        make_snapshot(3, 5, like_count=9),
    ]
    tables = {
        "raw_posts": [post(1, likes=5), post(12, 2), post(3)],
        "snapshot_posts": eligible_snapshots + superseded_or_stale_snapshots,
    }
    for _ in range(2):
        assert report("silver_metrics_refresh", f"{folder}/silver", **tables) == [
            ("1", "1", "kilnworks", 0, 2, 0, 0, 0, date(2024, 2, 7)),
            ("2", "12", "kilnworks", 0, 0, 0, 0, 0, None),
            ("3", "3", "kilnworks", 0, 0, 0, 0, 0, None),
        ]
    changes_df, _ = open_table(spark, f"{folder}/silver/table").changes_after(1, 2**40)
    assert sorted_rows(changes_df.select("like_count", "_sign")) == [(2, 1), (5, -1)]


@pytest.fixture(scope="module")
def stored_tables(spark, odd_dir, tmp_path_factory):
    out_dir = str(tmp_path_factory.mktemp("deployment"))
    get_all_jobs()["dashboard_refresh"](spark, odd_dir, out_dir)
    return f"{out_dir}/tables"


@pytest.mark.parametrize(
    "name",
    [
        "top_keywords",
        "trending_keywords",
        "keyword_pairs",
        "class_mix",
        "popularity_daily",
        "top_posts",
    ],
)
def test_report_from_precomputed_tables_matches_report_from_raw_input(
    spark, odd_dir, stored_tables, name
):
    assert_results_equal(
        get_all_jobs()[name](spark, stored_tables), get_all_jobs()[name](spark, odd_dir)
    )


def test_class_mix_approximates_training_label_distribution(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    examples_df = filter_valid_examples(read_table(spark, data_dir, "labelled_posts"))
    label_counts = Counter(sorted_rows(examples_df.select("label_set", "label")))
    label_set_totals = Counter(label_set for label_set, _ in label_counts.elements())
    for row in (
        get_all_jobs()["class_mix"](spark, data_dir)
        .filter("label IS NOT NULL")
        .collect()
    ):
        label_set = "general" if row.classifier == "general" else row.twitter_query
        assert row.share == pytest.approx(
            label_counts[label_set, row.label] / label_set_totals[label_set], abs=0.15
        )
