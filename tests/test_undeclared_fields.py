"""Tests for preserving undeclared fields in landed JSON. All posts and malformed files are synthetic."""

import csv
import json
from datetime import date
from pathlib import Path

import pytest

from buzzloom.plans import daily_archive
from buzzloom.plans.daily_archive import DailyArchive, landed_daily_archive
from buzzloom.sources.landing import LandingZone
from buzzloom.streaming.evolving import SchemaEvolutionIngest
from tests.building import at, failing_to_publish, make_df, write_tables
from tests.comparing import assert_results_equal, run_reference_sql, sorted_rows


@pytest.mark.parametrize("job", ["schema_evolution_ingest"])
def test_evolved_table_matches_source_files(collection, job):
    # These fields have mixed types in the edge-case files, so which values conform depends on the most common type.
    mixed_type_columns = ["source"] if collection.kind == "odd" else []
    expected = run_reference_sql("undeclared_fields", collection.path)
    assert_results_equal(
        collection.result(job).drop_columns(mixed_type_columns),
        expected.drop_columns(mixed_type_columns),
    )


def test_schema_evolves_across_restarts_without_reingesting_files(spark, folder):
    def make_job():
        return SchemaEvolutionIngest(landing.stream(), f"{folder}/posts")

    def land_file(file_id, body):
        landing.restore(
            make_df(spark, "landed_files", [(file_id, "kilnworks", at(), body)])
        )

    landing = LandingZone(spark, f"{folder}/landing")
    land_file(
        1,
        json.dumps(
            [
                {
                    "id": "1",
                    "geo": {"place_id": "0a"},
                    "size": 1,
                    "referenced_tweets": [{"id": "9"}],
                }
            ]
        ),
    )
    make_job().catch_up()
    evolved_fields = {
        "geo": {"coordinates": [1, 2.5]},
        "size": 1.5,
        "referenced_tweets": [{"id": "9", "note": "new"}],
    }
    mismatched_post = {
        "id": "3",
        "size": "large",
        "Size": 2,
        "public_metrics": {"like_count": "n/a", "reply_count": 4},
    }
    land_file(2, json.dumps([{"id": "2", **evolved_fields}, mismatched_post]))
    land_file(3, '[{"id": "4", "te')
    with failing_to_publish("quarantine/versions"):
        make_job().catch_up()
    make_job().catch_up()

    fields = (
        "id",
        "geo.place_id",
        "geo.coordinates",
        "size",
        "referenced_tweets.note",
        "public_metrics.reply_count",
    )
    assert sorted_rows(
        make_job().posts().select(*(f"post.{field}" for field in fields))
    ) == [
        ("1", "0a", None, 1.0, [None], None),
        ("2", None, [1.0, 2.5], 1.5, ["new"], None),
        ("3", None, None, None, None, 4),
    ]
    assert sorted_rows(
        make_job().misfits.read().select("file_id", "path", "value")
    ) == [
        (2, "$.Size", "2"),
        (2, "$.public_metrics.like_count", '"n/a"'),
        (2, "$.size", '"large"'),
    ]
    assert sorted_rows(make_job().quarantine.read().select("file_id")) == [(3,)]


def test_daily_archive_preserves_all_fields_and_rerun_overwrites_only_target_day(
    spark, folder
):
    def run_archive(files, day=None):
        landed_rows = [
            (file_id, "#kiln", landed_at, json.dumps(posts))
            for file_id, (landed_at, posts) in enumerate(files)
        ]
        data_dir = write_tables(f"{folder}/in", landed_files=landed_rows)
        return sorted_rows(
            landed_daily_archive(spark, data_dir, f"{folder}/out", day).select(
                "id", "text", "scalar_values"
            )
        )

    full_post = {
        "id": "2",
        "text": 'a "b",\r\n]',
        "x": [None, {"y": "null"}],
        "public_metrics": {"views": 7, "a,b": "n/a"},
    }
    files = [
        (at(), [{"id": "1"}, {"text": "no id"}]),
        (at(days=1), [{"id": "2"}, {"text": "no id"}]),
    ]
    assert run_archive(files) == [("1", None, 1), ("2", None, 1)]
    assert run_archive(
        [*files, (at(days=1, hours=1), [full_post])], date(2024, 2, 6)
    ) == [("2", full_post["text"], 5)]

    monday, tuesday = sorted(Path(folder, "out/#kiln").iterdir())
    assert [
        json.loads((day / "posts.json").read_text()) for day in (monday, tuesday)
    ] == [[{"id": "1"}], [full_post]]
    with (tuesday / "posts.csv").open(newline="") as file:
        header, row = csv.reader(file)
    assert header == ["id", "text", "created_at", "lang", "a,b", "views"]
    assert row == ["2", full_post["text"], "", "", "", "7"]
    assert DailyArchive(spark, f"{folder}/out").quarantine.read().count() == 2


def test_large_daily_archive_is_split_into_csv_parts_with_same_header(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(daily_archive, "CSV_PART_ROWS", 10, raising=False)
    posts = [
        {"id": str(post_id), "public_metrics": {"likes": 1, "views": post_id}}
        for post_id in range(10, 45)
    ]
    data_dir = write_tables(
        f"{folder}/in", landed_files=[(1, "kiln", at(), json.dumps(posts))]
    )
    archived_df = landed_daily_archive(spark, data_dir, f"{folder}/out").selectExpr(
        "id", "metrics[1].value"
    )
    assert sorted_rows(archived_df) == [
        (str(post_id), post_id) for post_id in range(10, 45)
    ]

    parts = [
        list(csv.reader(path.read_text().splitlines()))
        for path in Path(folder).glob("out/kiln/*/*.csv")
    ]
    assert [part[0] for part in parts] == [
        ["id", "text", "created_at", "lang", "likes", "views"]
    ] * 4
    assert all(len(part) > 1 for part in parts)
