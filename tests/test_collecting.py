"""Tests for search, polling and export, using synthetic posts."""

import json
from datetime import date
from pathlib import Path

from pyspark.sql import functions as F

from buzzloom.functions.search import Search
from buzzloom.plans.export import SnapshotExport, daily_snapshot_export
from buzzloom.plans.monitoring import high_water_marks
from buzzloom.plans.polling import RunLog, poll
from buzzloom.sources import tables
from buzzloom.sources.landing import LandingZone
from buzzloom.sources.search_service import SearchService, read_landed_pages
from buzzloom.sources.search_source import SearchSource
from tests.building import (
    StreamInput,
    at,
    failing_to_publish,
    make_df,
    post,
    settings,
    write_tables,
)
from tests.comparing import sorted_rows


def make_search_service(spark, *posts):
    users = make_df(spark, "feed_users", [{"id": "7", "username": "ada"}])
    return SearchService(
        make_df(spark, "feed_posts", list(posts)),
        users,
        make_df(spark, "feed_places", []),
    )


def read_landed_json(folder):
    return [
        json.loads(path.read_text()) for path in sorted(Path(folder).glob("*.json"))
    ]


def test_search_terms(spark):
    texts = [
        "#Kiln!",
        "kilns",
        "a KILN, fire",
        "fire kiln",
        "hail or ice",
        "ékiln",
        "ÉTÉ",
        "été",
        None,
    ]
    expected = {
        "kiln": [0, 2, 3],
        "#kiln": [0],
        '"kiln fire"': [2],
        "kiln fire": [2, 3],
        "#kiln OR hail ice": [0, 4],
        "kiln or hail": [],
        "OR kilns OR": [1],
        "kiln !!": [],
        "éTé": [7],
    }
    repost = post(99, text="kiln", referenced_tweets=[None, {"type": "retweeted"}])
    service = make_search_service(
        spark, repost, *(post(post_id, text=text) for post_id, text in enumerate(texts))
    )
    matches = sorted_rows(
        service.find(list(map(Search, expected))).select("query_name", "id")
    )
    assert {
        name: [int(post_id) for query, post_id in matches if query == name]
        for name in expected
    } == expected


def test_poll_is_exactly_once_after_failure_before_high_water_mark_commit(
    spark, folder
):
    initial_posts = [
        post(post_id, author_id="7", indexed_at=at()) for post_id in range(5, 260)
    ]
    service = make_search_service(
        spark,
        *initial_posts,
        post(1000, indexed_at=at(seconds=0.5)),
        post(999, indexed_at=at(hours=1)),
    )
    runs = make_df(
        spark,
        "poll_runs",
        [(1, "kiln", at()), (2, "kiln", at(seconds=0.5)), (3, "kiln", at(hours=2))],
    )
    landing = LandingZone(spark, folder)
    searches = [Search("kiln", since_id="9")]

    poll(service, landing, searches, runs.filter("run_id = 1"))
    with failing_to_publish("_runs/versions"):
        poll(service, landing, searches, runs)
    poll(service, landing, searches, runs)
    assert poll(service, landing, searches, runs).isEmpty()

    assert sorted_rows(RunLog(spark, folder).runs.read()) == [
        (1, "kiln", 250, 3, "9", "259", "Updated at 20240205_000000"),
        (2, "kiln", 1, 1, "259", "1000", "Updated at 20240205_000000"),
        (3, "kiln", 0, 0, "1000", "1000", "No update at 20240205_020000"),
    ]
    ids_per_file = [
        [int(record["id"]) for record in file]
        for file in read_landed_json(f"{folder}/kiln/data")
    ]
    assert ids_per_file == [list(range(259, 9, -1)), [1000]]
    assert list(map(len, read_landed_json(f"{folder}/kiln/includes"))) == [3, 1]
    page_counts = (
        read_landed_pages(landing)
        .groupBy("file_id", "page_no", "user.username")
        .count()
    )
    assert sorted_rows(page_counts) == [
        (1, 1, "ada", 100),
        (1, 2, "ada", 100),
        (1, 3, "ada", 50),
        (2, 1, None, 1),
    ]


def test_large_poll_run_writes_single_file(spark, folder):
    service = make_search_service(
        spark, *(post(post_id, indexed_at=at()) for post_id in range(10_001))
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        poll(
            service,
            LandingZone(spark, folder),
            [Search("kiln")],
            make_df(spark, "poll_runs", [(1, "kiln", at())]),
        )
    (file,) = read_landed_json(f"{folder}/kiln/data")
    assert [int(record["id"]) for record in file] == list(range(10_000, -1, -1))
    assert list(map(len, read_landed_json(f"{folder}/kiln/includes"))) == [101]


def test_poll_resumes_from_rebuilt_high_water_marks(spark, folder):
    high_water_marks(
        spark,
        write_tables(f"{folder}/in", raw_posts=[post(9), post(11)]),
        f"{folder}/landing",
    )
    resumed = RunLog(spark, f"{folder}/landing").resume(
        [Search("kilnworks", since_id="9"), Search("other")]
    )
    assert resumed == [Search("kilnworks", since_id="11"), Search("other")]


def test_export_overwrites_only_target_day_and_only_on_success(spark, folder):
    export = SnapshotExport(spark, folder)
    searches = [Search("kiln", since_id="99")]
    monday = date(2024, 2, 5)
    tuesday = date(2024, 2, 6)
    export.write(make_search_service(spark, post(1)), searches, monday)
    export.write(make_search_service(spark, post(2)), searches, tuesday)
    export.write(make_search_service(spark, post(3, author_id="7")), searches, tuesday)
    for failing_path in ("_superseded/kiln/20240206", f"{folder}/kiln/20240206"):
        with failing_to_publish(failing_path):
            export.write(make_search_service(spark, post(4)), searches, tuesday)

    assert [
        sorted_rows(export.read(["kiln"], day).select("id"))
        for day in (monday, tuesday)
    ] == [[("1",)], [("3",)]]
    revision_dir = Path(export.folder("kiln", tuesday))
    assert [
        len(path.read_text().splitlines()) for path in revision_dir.rglob("part-*.csv")
    ] == [2]
    assert (
        next(revision_dir.glob("csv/*.csv"))
        .read_text()
        .startswith("id,text,created_at,lang,impression_count,")
    )
    assert read_landed_json(revision_dir / "data")[0][0]["id"] == "3"
    assert read_landed_json(revision_dir / "includes")[0][0]["users"] == [
        {"id": "7", "username": "ada"}
    ]


def test_export_preserves_fields_and_metrics_not_in_schema(spark, folder):
    data_dir = write_tables(
        f"{folder}/in",
        feed_users=[],
        feed_places=[],
        search_queries=[("kiln", None, None)],
    )
    extra_cols = {
        "source": F.lit("app"),
        "public_metrics": F.col("public_metrics").withField("bookmarks", F.lit(7)),
    }
    make_df(spark, "feed_posts", [post(1, likes=3)]).withColumns(
        extra_cols
    ).write.parquet(f"{data_dir}/feed_posts.parquet")
    exported = daily_snapshot_export(
        spark, data_dir, f"{folder}/out", day=date(2024, 2, 5)
    )
    assert sorted_rows(exported.select("id", "like_count")) == [("1", 3)]
    header, row = (
        next(Path(folder).glob("out/kiln/20240205/csv/*.csv")).read_text().splitlines()
    )
    assert header.endswith(",retweet_count,bookmarks") and row.endswith(",7")
    assert read_landed_json(f"{folder}/out/kiln/20240205/data")[0][0]["source"] == "app"


def test_search_source_paginates_newest_first_and_resumes_from_high_water_mark(
    spark, folder
):
    feed = StreamInput(spark, folder, "feed_posts")
    source = SearchSource(
        spark, folder, [Search("kiln", since_id="9")], fields=["lang"]
    )

    def collect_pages(df):
        return sorted(
            (row.page_no, row.has_next, [int(record.id) for record in row.data])
            for row in df.collect()
        )

    def run_stream():
        stream = source.read_stream(f"{folder}/stream")
        stream.catch_up()
        return collect_pages(stream.table.read())

    feed.deliver(
        *(post(post_id, indexed_at=at()) for post_id in range(5, 130)),
        post(131, indexed_at=at(), text="hail"),
    )
    initial_pages = [
        (1, True, list(range(129, 29, -1))),
        (2, False, list(range(29, 9, -1))),
    ]
    assert run_stream() == collect_pages(source.read()) == initial_pages
    assert source.read().first().data[0].asDict().keys() == {"id", "lang"}

    feed.deliver(
        *(post(200 + hours, indexed_at=at(hours=hours)) for hours in (-1, 0, 1)),
        post(50, indexed_at=at()),
    )
    with failing_to_publish("marks/versions"):
        run_stream()
    assert run_stream() == [(1, False, [201, 200, 199]), *initial_pages]


def test_out_of_order_backlog_is_delivered_exactly_once_across_batches_and_restart(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(tables, "BATCH_BYTES_PER_CORE", 1)
    feed = StreamInput(spark, folder, "feed_posts")
    source = SearchSource(spark, folder, [Search("kiln", since_id="9")])
    for post_ids in ((300, 5), (200, 300), (100,)):
        feed.deliver(*(post(post_id, indexed_at=at()) for post_id in post_ids))

    with failing_to_publish("table/versions/0000000002"):
        source.read_stream(f"{folder}/stream").catch_up()
    stream = source.read_stream(f"{folder}/stream")
    stream.catch_up()

    assert stream.table.version == 3
    assert sorted_rows(stream.table.read().select(F.explode("data.id"))) == [
        ("100",),
        ("200",),
        ("300",),
    ]
    assert sorted_rows(stream.marks.read()) == [("kiln", "300")]
