"""Check the scan and shuffle cost of incremental silver-to-gold updates, using synthetic posts and deletion notices."""

from itertools import pairwise

from pyspark.sql import functions as F

from buzzloom.models.classifiers import make_classifier
from buzzloom.models.registry import ModelRegistry
from buzzloom.models.scoring import TECHNOLOGY_ROUTING, Labeller
from buzzloom.storage import table as table_module
from buzzloom.storage.silver_table import SilverTable
from buzzloom.storage.table import SIGN
from buzzloom.streaming.deletions import SilverLoadWithDeletes
from buzzloom.streaming.gold import GoldTable, PredictionTable
from buzzloom.streaming.silver import SilverLoad
from tests.building import StreamInput, at, make_df, post, settings
from tests.comparing import sorted_rows
from tests.measuring import counting_work


def test_inserts_propagate_without_shuffle_or_retractions(spark, folder, capsys):
    def explain_plan(posts):
        posts.explain()
        return posts

    source = StreamInput(spark, folder)
    load = SilverLoad.from_rows(source.stream, f"{folder}/silver")
    gold = GoldTable(
        load.silver, f"{folder}/gold", explain_plan, ("pk_id", "text"), "Texts"
    )
    source.deliver(post(1), post(2))
    load.catch_up()
    gold.catch_up()
    plans = capsys.readouterr().out
    assert "FileScan" in plans and "Exchange" not in plans

    source.deliver(post(3, thread=1, text="hail"), post(4, text="ice"))
    load.catch_up()
    gold.catch_up()
    assert sorted_rows(gold.table.read()) == [
        ("1", "hail"),
        ("2", "kiln fire"),
        ("4", "ice"),
    ]
    assert sorted_rows(gold.table.written(2).filter(f"{SIGN} < 0").select("pk_id")) == [
        ("1",)
    ]


def test_edge_case_updates_and_deletes_propagate_with_bounded_scans(spark, folder):
    def make_prediction_table(label):
        models = dict.fromkeys(
            TECHNOLOGY_ROUTING.label_sets,
            make_classifier(lambda prompts: [label] * len(prompts)),
        )
        return PredictionTable(load.silver, f"{folder}/predictions", Labeller(models))

    def deliver_batch(posts, deleted_ids, first_filler_id):
        source.deliver(
            *posts, *map(post, range(first_filler_id, first_filler_id + filler_count))
        )
        notices.deliver(
            *(
                {"notice_id": i, "id": post_id, "landed_at": at()}
                for i, post_id in enumerate(deleted_ids)
            )
        )

    def run_and_count_scans(job):
        with counting_work(spark) as metrics:
            job.catch_up()
        return metrics["rows_read"] // filler_count

    filler_count = 1000
    source = StreamInput(spark, folder)
    notices = StreamInput(spark, folder, "deletion_notices")
    load = SilverLoadWithDeletes(source.stream, notices.stream, f"{folder}/silver")
    texts = GoldTable(
        load.silver, f"{folder}/texts", lambda posts: posts, ("pk_id", "text"), "Texts"
    )
    deliver_batch(
        [post(1), post(1), post(2, text=None), *map(post, range(3, 8))],
        ["7", "7", "18", None],
        1000,
    )
    load_scans = run_and_count_scans(load)
    for gold in (texts, make_prediction_table("first")):
        gold.catch_up()

    updates = {"likes": 5, "landed_at": at(hours=2)}
    edits = [
        post(13, thread=3, text="hail"),
        post(14, thread=4, text=None),
        post(15, thread=5, lang=None),
    ]
    excluded_posts = [
        post(7, **updates),
        post(18, thread=8),
        post(9, edit_history_tweet_ids=None),
    ]
    deliver_batch(
        [
            post(1, **updates),
            post(2, text=None, **updates),
            *edits,
            *edits,
            *excluded_posts,
        ],
        ["6"],
        2000,
    )
    load.catch_up()
    predictions = make_prediction_table("second")
    scan_counts = {
        "load": load_scans,
        "texts": run_and_count_scans(texts),
        "predictions": run_and_count_scans(predictions),
    }

    is_edge_case = "length(pk_id) = 1"
    expected_texts = [
        ("1", "kiln fire"),
        ("2", None),
        ("3", "hail"),
        ("4", None),
        ("5", "kiln fire"),
    ]
    assert sorted_rows(texts.table.read().filter(is_edge_case)) == expected_texts
    assert sorted_rows(
        texts.table.written(2).filter(f"{SIGN} < 0").select("pk_id")
    ) == [("3",), ("4",), ("6",)]
    assert sorted_rows(
        predictions.table.read()
        .filter(is_edge_case)
        .select("pk_id", "text", "like_count", "class_openai")
    ) == [
        ("1", "kiln fire", 5, "first"),
        ("2", None, 5, None),
        ("3", "hail", 0, "second"),
        ("4", None, 0, None),
    ]
    assert sorted_rows(load.deleted.read()) == [("6",), ("7",), ("8",)]
    assert scan_counts == {"load": 2, "texts": 4, "predictions": 6}


def test_classifiers_fitted_together_are_read_in_one_scan(spark, folder):
    registry = ModelRegistry(spark, folder)
    label_sets = TECHNOLOGY_ROUTING.label_sets
    examples = make_df(
        spark,
        "labelled_posts",
        [(i, name, "kiln fire", "hot") for i, name in enumerate(label_sets)],
    )
    versions = registry.publish(examples, label_sets)
    with counting_work(spark) as metrics:
        parameters = registry.parameters(versions).collect()
    assert {row["label_set"] for row in parameters} == set(label_sets)
    assert metrics["rows_read"] == len(parameters)


def test_load_materializes_batch_before_merge(spark, folder, monkeypatch):
    def fake_merge(silver, versions, batch):
        with counting_work(spark) as metrics:
            merge_stats.append(versions.count())
        merge_stats.append(metrics["rows_read"] // 1000)

    source = StreamInput(spark, folder)
    merge_stats = []
    source.deliver(*map(post, range(1000)))
    monkeypatch.setattr(SilverTable, "merge", fake_merge)
    SilverLoad.from_rows(source.stream, f"{folder}/silver").catch_up()
    assert merge_stats == [1000, 0]


def test_large_writes_avoid_rescans_and_handle_edge_case_rows_and_empty_batches(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(table_module, "PRUNE_FROM_BYTES", 0)
    source = StreamInput(spark, folder)
    load = SilverLoad.from_rows(source.stream, f"{folder}/silver")
    gold = GoldTable(
        load.silver, f"{folder}/gold", lambda posts: posts, ("pk_id", "text"), "Texts"
    )
    source.deliver(
        *map(post, range(1000)),
        post(1),
        post(1000, text=None),
        post(1001, edit_history_tweet_ids=None),
    )
    with counting_work(spark) as metrics:
        load.catch_up()
        gold.catch_up()

    source.deliver(post(1002, query_name="another search"))
    load.catch_up()
    gold.catch_up()
    assert dict(sorted_rows(gold.table.read().groupBy("text").count())) == {
        "kiln fire": 1000,
        None: 1,
    }
    assert sorted_rows(
        load.silver.log.read().select("batch", "rows_read", "rows_rejected")
    ) == [(0, 1003, 1), (1, 0, 0)]
    assert metrics["rows_read"] // 1000 == 2


def test_large_gold_write_is_range_partitioned_after_transform_repartitions(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(table_module, "PRUNE_FROM_BYTES", 0)
    source = StreamInput(spark, folder)
    load = SilverLoad.from_rows(source.stream, f"{folder}/silver")
    gold = GoldTable(
        load.silver,
        f"{folder}/gold",
        lambda posts: posts.repartition(8),
        ("pk_id", "text"),
        "Texts",
    )
    source.deliver(*(post(i << 35) for i in range(1000)))
    load.catch_up()
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        gold.catch_up()
    rows_by_file = gold.table.read().groupBy(F.input_file_name())
    key = F.col("pk_id").cast("bigint")
    key_ranges = sorted(
        row[1:] for row in rows_by_file.agg(F.min(key), F.max(key)).collect()
    )
    assert len(key_ranges) > 1 and all(
        previous[1] < current[0] for previous, current in pairwise(key_ranges)
    )
