"""Tests that run the CLI commands in deployment order, using synthetic posts."""

import pytest

from buzzloom.cli import main
from buzzloom.plans.file_quality import landed_files_validation
from tests.building import WORD_VECTORS, at, post, write_tables
from tests.comparing import sorted_rows


def test_end_to_end_from_polling_to_dashboard(spark, folder, capsys):
    data_dir = write_tables(
        f"{folder}/in",
        feed_posts=[
            post(1, author_id="7", indexed_at=at()),
            post(2, text="kiln ice", indexed_at=at()),
        ],
        feed_users=[{"id": "7", "username": "ada"}],
        feed_places=[],
        search_queries=[("#kiln", "kiln", None)],
        labelled_posts=[
            (1, "general", "fire", "heat"),
            (2, "general", "ice", "cold"),
            (3, "mood", "kiln", "glad"),
        ],
        word_vectors=list(WORD_VECTORS.items()),
    )
    landing, tables, models = (
        f"--{name}={folder}/{name}" for name in ("landing", "tables", "models")
    )

    def run_cli(*args):
        main(args)
        return capsys.readouterr().out

    assert "Updated at" in run_cli("poll", "#kiln", "--data-dir", data_dir, landing)
    assert "No update at" in run_cli("poll", "#kiln", "--data-dir", data_dir, landing)
    for _ in range(2):
        main(["archive", "--data-dir", data_dir, landing])
    assert "ada" in run_cli("run", "author_profiles", "--data-dir", data_dir)
    assert sorted_rows(
        landed_files_validation(spark, data_dir).select("query_name", "accepted")
    ) == [("#kiln", 2)]

    main(["fit", "--data-dir", data_dir, models])
    with pytest.raises(SystemExit, match="no classifier"):
        main(["load", landing, tables, models])
    main(["promote", models])
    main(
        [
            "load",
            landing,
            tables,
            models,
            "--source",
            "#kiln=kiln",
            "--classifier",
            "mood",
        ]
    )
    assert "The newest version of every post" in run_cli("tables", tables)
    assert "current" in run_cli("audit", tables)
    assert "glad" in run_cli("dashboard", tables, "--out-dir", f"{folder}/dashboard")
    assert "glad" in run_cli("run", "class_mix", "--data-dir", f"{folder}/tables")

    statement = "SELECT id, class_general_label, general_classification(text) AS again FROM predictions"
    main(["sql", statement, tables, models, "--save", f"{folder}/answer"])
    assert sorted_rows(spark.read.parquet(f"{folder}/answer")) == [
        ("1", "heat", "heat"),
        ("2", "cold", "cold"),
    ]


def test_jobs_are_listed_and_run_by_name(spark, sample_dir, capsys):
    main(["list"])
    assert "gold_keywords" in capsys.readouterr().out
    main(["describe", "daily_snapshot_export"])
    assert "query_name (default: None)" in capsys.readouterr().out
    main(
        [
            "run",
            "daily_snapshot_export",
            "--data-dir",
            sample_dir,
            "--set",
            "day",
            "2031-01-02",
        ]
    )
    assert "2031-01-02" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="takes no out_dir"):
        main(
            [
                "run",
                "language_coverage",
                "--data-dir",
                sample_dir,
                "--out-dir",
                "unused",
            ]
        )
    with pytest.raises(SystemExit, match="no job named"):
        main(["run", "nothing", "--data-dir", sample_dir])
