"""Tests for ingesting landed files. The posts and malformed files are synthetic."""

import time
from functools import partial

import pytest

from buzzloom.models.classifiers import make_classifier
from buzzloom.models.encoder import Encoder
from buzzloom.models.scoring import Labeller
from buzzloom.plans.file_quality import (
    landed_files_validation,
    landed_schema_inference,
    read_proposed_schema,
)
from buzzloom.plans.stored_gold import audit_gold
from buzzloom.sources.landing import LandingZone
from buzzloom.storage.generations import current_tables
from buzzloom.storage.table import open_table
from buzzloom.streaming.bronze import BronzeIngest, register_flat_view
from buzzloom.streaming.chain import MedallionPipeline
from buzzloom.streaming.silver import SilverLoad, single_topic_load
from buzzloom.topics import KILNWORKS
from tests.building import (
    WORD_VECTORS,
    StreamInput,
    at,
    make_df,
    json_body,
    post,
    write_tables,
)
from tests.comparing import assert_results_equal, run_reference_sql, sorted_rows

MALFORMED_FILES = [
    (
        1,
        "kilnworks",
        at(),
        json_body(post(1, source={"app": "web"}), {"text": "no id"}, {"id": "3"}),
    ),
    (2, "kilnworks", at(), '[{"id": "4", "te'),
    (3, "kilnworks", at(), "[]"),
]
EXPECTED_QUARANTINE = [
    ("corrupt_file", '[{"id": "4", "te'),
    ("missing_id", '{"text":"no id"}'),
    ("missing_key", '{"id":"3"}'),
]


@pytest.fixture
def landing(spark, folder):
    return LandingZone(spark, f"{folder}/landing")


def land(landing, file_id, *posts, query_name="kilnworks"):
    landing.restore(
        make_df(
            landing.spark,
            "landed_files",
            [(file_id, query_name, at(), json_body(*posts))],
        )
    )


def test_load_quarantines_and_counts_invalid_records(spark, folder, landing):
    landing.restore(make_df(spark, "landed_files", MALFORMED_FILES))
    for _ in range(2):
        load = SilverLoad.from_files(landing, f"{folder}/silver")
        load.catch_up()
    assert sorted_rows(load.silver.posts().select("id")) == [("1",)]
    assert (
        sorted_rows(load.silver.quarantine.read().select("reason", "content"))
        == EXPECTED_QUARANTINE
    )
    assert sorted_rows(load.silver.log.read().drop("loaded_at")) == [(0, 3, 2, 1)]


def test_files_land_and_load_on_hadoop_only_filesystem(spark, folder, odd_dir):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.mounted.link./shared", f"file://{folder}"
    )
    for _ in range(2):
        posts_df = single_topic_load(spark, odd_dir, "viewfs://mounted/shared")
    assert_results_equal(posts_df, run_reference_sql("single_topic_load", odd_dir))


def test_validation_quarantines_same_records_as_load(spark, folder):
    landed_files_validation(
        spark,
        write_tables(f"{folder}/in", landed_files=MALFORMED_FILES),
        f"{folder}/out",
    )
    assert (
        sorted_rows(
            open_table(spark, f"{folder}/out").read().select("reason", "content")
        )
        == EXPECTED_QUARANTINE
    )


def test_loads_preserve_proposed_schema_fields(spark, folder, landing):
    landed_schema_inference(
        spark,
        write_tables(f"{folder}/in", landed_files=MALFORMED_FILES),
        f"{folder}/schemas",
    )
    proposed_schema = read_proposed_schema(spark, f"{folder}/schemas", "kilnworks")
    landing.restore(make_df(spark, "landed_files", MALFORMED_FILES))
    load = SilverLoad.from_files(landing, f"{folder}/silver", proposal=proposed_schema)
    load.catch_up()
    assert sorted_rows(load.silver.posts().select("id", "extra.source.app")) == [
        ("1", "web")
    ]

    BronzeIngest(
        landing, f"{folder}/bronze", proposed_schema
    ).start().awaitTermination()
    land(landing, 4, post(5, source="retyped"), query_name="#new")
    bronze = BronzeIngest(landing, f"{folder}/bronze", proposed_schema)
    bronze.start().awaitTermination()
    expected = [("1", "web"), ("3", None), ("5", None), (None, None)]
    assert sorted_rows(bronze.posts().select("id", "extra.source.app")) == expected
    assert sorted_rows(bronze.quarantine().select("file_id", "body")) == [
        (2, MALFORMED_FILES[1][3])
    ]


def test_sources_are_unioned_by_column_name(spark, folder):
    source = StreamInput(spark, folder)
    source.deliver(post(11, thread=9))
    register_flat_view(
        {"a": source.stream, "b": source.stream.select("edit_history_tweet_ids", "id")},
        "aligned",
    )
    writer = spark.sql(
        "SELECT twitter_query, pk_id, lang FROM aligned"
    ).writeStream.trigger(availableNow=True)
    writer.start(
        f"{folder}/out", "parquet", checkpointLocation=f"{folder}/progress"
    ).awaitTermination()
    assert sorted_rows(spark.read.parquet(f"{folder}/out")) == [
        ("a", "9", "en"),
        ("b", "9", None),
    ]


def test_full_refresh_cuts_over_after_backfill_then_loads_incrementally(
    spark, folder, landing
):
    def get_visible_ids():
        return [
            post_id
            for (post_id,) in sorted_rows(
                current_tables(spark, folder)["silver_posts"].read().select("id")
            )
        ]

    load_factory = partial(SilverLoad.from_files, landing)
    land(landing, 1, post(1))
    land(landing, 2, post(2), query_name="hailstonedb")
    MedallionPipeline(
        spark, folder, partial(load_factory, sources=[KILNWORKS])
    ).catch_up()
    refreshed_pipeline = MedallionPipeline(
        spark, folder, load_factory, full_refresh=True
    )
    assert get_visible_ids() == ["1"]
    refreshed_pipeline.catch_up()
    assert get_visible_ids() == ["1", "2"]

    land(landing, 3, post(3))
    MedallionPipeline(spark, folder, load_factory).catch_up()
    assert get_visible_ids() == ["1", "2", "3"]
    assert sorted_rows(
        refreshed_pipeline.silver.log.read().select("batch", "rows_read")
    ) == [(0, 2), (1, 1)]


def test_running_pipeline_propagates_edits_to_gold(spark, folder, landing):
    echo_classifier = make_classifier(list, suffix="")
    labeller = Labeller(
        {
            "general": echo_classifier,
            "kilnworks": echo_classifier,
            "hailstone": echo_classifier,
        }
    )
    extractor = Encoder(make_df(spark, "word_vectors", list(WORD_VECTORS.items())))
    pipeline = MedallionPipeline(
        spark, folder, partial(SilverLoad.from_files, landing), labeller, extractor
    )

    def count_by_status():
        tables = current_tables(spark, folder)
        audit_df = audit_gold(
            *(
                tables[name].read()
                for name in ("silver_posts", "predictions", "keywords")
            )
        )
        return dict(sorted_rows(audit_df.groupBy("status").sum("posts")))

    land(landing, 1, post(1), post(2))
    pipeline.catch_up()
    land(
        landing,
        2,
        post(11, thread=1, text="hail"),
        post(12, thread=2, lang="de"),
        post(3, text="ice"),
    )
    SilverLoad.from_files(landing, f"{pipeline.folder}/silver").catch_up()
    assert count_by_status() == {"stale": 2, "orphaned": 2, "missing": 2}

    def land_file_and_check_processed():
        assert time.monotonic() < deadline
        land(landing, 3, post(4, text="unheard"))
        return (
            pipeline.predictions.table.version == pipeline.keywords.table.version == 3
        )

    deadline = time.monotonic() + 180
    pipeline.run_continuously("1 second", until=land_file_and_check_processed)
    assert not spark.streams.active
    assert count_by_status() == {"current": 6}
    assert sorted_rows(pipeline.keywords.table.read().select("id", "entity")) == [
        ("11", "hail"),
        ("3", "ice"),
        ("4", None),
    ]
    labels_df = pipeline.predictions.table.read().select("pk_id", "class_openai")
    assert sorted_rows(labels_df) == [("1", "hail"), ("3", "ice"), ("4", "unheard")]
