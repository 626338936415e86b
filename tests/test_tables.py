"""Tests for table storage: atomic and idempotent writes, upserts, compaction and the shared workspace."""

import random
from functools import partial
from itertools import pairwise
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from buzzloom.session import run_concurrently
from buzzloom.storage import table as table_module
from buzzloom.storage.files import HadoopFileSystem
from buzzloom.storage.merge import add_to_totals, insert_new, upsert_latest
from buzzloom.storage.table import SIGN, Batch, KeyedTable, Table, open_table
from buzzloom.storage.workspace import materialize, shared_root
from buzzloom.streaming.stream_job import ChangeFeedConsumer
from tests.building import failing_to_publish, make_df, settings
from tests.comparing import sorted_rows

KEY_VALUE_SCHEMA = "key BIGINT, value BIGINT"


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, KEY_VALUE_SCHEMA, list(rows))


@pytest.fixture
def keyed(spark, folder):
    return KeyedTable(
        spark, folder, KEY_VALUE_SCHEMA, "A key's newest value", ["key"], "key DIV 10"
    )


def test_replayed_batch_is_stored_once_and_returns_original_rows(spark, folder, pairs):
    table = Table(spark, folder, KEY_VALUE_SCHEMA, "Pairs")
    table.append(pairs((1, 1)), Batch("stream", 0))
    assert sorted_rows(
        open_table(spark, folder).append(pairs((2, 2)), Batch("stream", 0))
    ) == [(1, 1)]
    table.append(pairs((3, 3)), Batch("another stream", 0))
    assert sorted_rows(table.read()) == [(1, 1), (3, 3)]


def test_snapshot_is_isolated_from_failed_and_later_writes(spark, folder, pairs):
    table = Table(spark, folder, KEY_VALUE_SCHEMA, "Pairs")
    table.append(pairs((1, 1)))
    with failing_to_publish("versions"):
        table.replace(pairs((2, 2)))
    snapshot_df = open_table(spark, folder).read()
    table.replace(pairs((3, 3)))
    assert (sorted_rows(snapshot_df), sorted_rows(table.read())) == ([(1, 1)], [(3, 3)])
    assert table.superseded_folders() == [f"{folder}/versions/0000000001"]


def test_concurrent_appends_are_all_committed(spark, folder, pairs):
    def append(key):
        Table(spark, folder, KEY_VALUE_SCHEMA, "Pairs").append(pairs((key, 0)))

    run_concurrently(spark, *(partial(append, key) for key in range(5)))
    assert sorted_rows(open_table(spark, folder).read()) == [
        (key, 0) for key in range(5)
    ]


def test_table_persists_schema_keys_and_comment(spark, folder, keyed):
    reopened = open_table(spark, folder)
    assert (reopened.schema.names, reopened.keys) == (["key", "value"], ["key"])
    assert reopened.comment == "A key's newest value"
    with pytest.raises(ValueError, match="full refresh"):
        Table(spark, folder, "key BIGINT", "Other columns")
    with pytest.raises(FileNotFoundError):
        open_table(spark, f"{folder}/nothing")


def test_upsert_returns_accepted_and_replaced_rows(keyed, pairs):
    upsert_latest(keyed, pairs((1, 5), (1, 4), (2, 5), (3, 5)), ["value"])
    changes_df = upsert_latest(
        keyed, pairs((1, 6), (2, 4), (3, 5), (4, None)), ["value"]
    )
    assert sorted_rows(changes_df.select("key", "value", SIGN)) == [
        (1, 5, -1),
        (1, 6, 1),
        (4, None, 1),
    ]
    assert sorted_rows(keyed.read()) == [(1, 6), (2, 5), (3, 5), (4, None)]


def test_totals_support_null_keys_and_drop_keys_that_reach_zero(keyed, pairs):
    add_to_totals(keyed, pairs((None, 1), (1, 2), (1, 1)), "value")
    add_to_totals(keyed, pairs((None, 1), (1, -3)), "value")
    assert sorted_rows(keyed.read()) == [(None, 2)]
    assert sorted_rows(
        insert_new(keyed, pairs((None, 9), (1, 7), (1, 7))).select("key", "value")
    ) == [(1, 7)]


def test_compaction_and_pruned_lookups_preserve_rows(keyed, pairs, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_FOLDERS", 3)
    monkeypatch.setattr(table_module, "PRUNE_FROM_BYTES", 0)
    rng, expected = random.Random(0), {key: key for key in range(5000)}
    keyed.put(pairs(*expected.items()))
    for step in range(7):
        upsert_keys, delete_keys = rng.sample(range(30), 6), rng.sample(range(30), 6)
        keyed.put(
            pairs(*((key, -step) for key in upsert_keys)),
            withdraw=pairs(*zip(delete_keys)).select("key"),
        )
        expected = {
            key: expected[key] for key in expected.keys() - delete_keys
        } | dict.fromkeys(upsert_keys, -step)
        assert sorted(sorted_rows(keyed.read())) == sorted(expected.items())

    matched_df = keyed.lookup(pairs(*zip(range(5, 25))).select("key"))
    assert dict(sorted_rows(matched_df)) == {
        key: value for key, value in expected.items() if 5 <= key < 25
    }
    assert len({path.rpartition("/")[0] for path in keyed.read().inputFiles()}) <= 3


def test_change_feed_consumer_reads_only_new_versions_in_bounded_batches(
    spark, folder, pairs, monkeypatch
):
    class Copy(ChangeFeedConsumer):
        table = Table(spark, f"{folder}/copy", KEY_VALUE_SCHEMA, "Copied pairs")

        def process(self, changes_df, batch):
            versions_read.append(
                sorted({int(path.split("/")[-2]) for path in changes_df.inputFiles()})
            )
            self.table.append(changes_df, batch)

    monkeypatch.setattr(table_module, "MAX_FOLLOWED_VERSIONS", 2)
    source = Table(spark, f"{folder}/source", KEY_VALUE_SCHEMA, "Pairs")
    versions_read = []
    for key in range(5):
        source.append(pairs((key, 0)))
    Copy(source, folder).catch_up()
    source.append(pairs((5, 0)))
    monkeypatch.setattr(
        HadoopFileSystem, "names", lambda fs, path: pytest.fail(f"{path} was listed")
    )
    Copy(source, folder).catch_up()
    assert versions_read == [[1, 2], [3, 4], [5], [6]]
    assert sorted_rows(Copy.table.read()) == sorted_rows(source.read())


def test_large_write_produces_files_with_disjoint_key_ranges(spark, keyed, monkeypatch):
    monkeypatch.setattr(table_module, "PRUNE_FROM_BYTES", 0)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        stored_df = keyed.put(
            spark.range(8000).selectExpr("id AS key", "id AS value").repartition(5)
        )
    key_ranges = sorted(
        row[1:]
        for row in stored_df.groupBy(F.input_file_name())
        .agg(F.min("key"), F.max("key"))
        .collect()
    )
    assert len(key_ranges) > 1 and all(
        prev[1] < curr[0] for prev, curr in pairwise(key_ranges)
    )


def test_large_merges_with_deletions_are_written_once(spark, keyed, monkeypatch):
    def make_updates(start, end, value):
        return (
            spark.range(start, end)
            .selectExpr("id AS key", f"{value}L AS value")
            .repartition(5)
        )

    monkeypatch.setattr(table_module, "PRUNE_FROM_BYTES", 0)
    monkeypatch.setattr(
        HadoopFileSystem,
        "discard",
        lambda fs, staging_path: pytest.fail(f"{staging_path} was written again"),
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        upsert_latest(keyed, make_updates(0, 4000, 1), ["value"])
        upsert_latest(
            keyed,
            make_updates(2000, 6000, 2),
            ["value"],
            deleted=spark.range(0, 9000, 7).toDF("key"),
        )
        stored_df = insert_new(keyed, make_updates(6000, 8000, 3))
    expected = {
        key: 1 + (key >= 2000) for key in range(6000) if key % 7
    } | dict.fromkeys(range(6000, 8000), 3)
    assert sorted(sorted_rows(keyed.read())) == sorted(expected.items())
    key_ranges = sorted(
        row[1:]
        for row in stored_df.groupBy(F.input_file_name())
        .agg(F.min("key"), F.max("key"))
        .collect()
    )
    assert len(key_ranges) > 1 and all(
        prev[1] < curr[0] for prev, curr in pairwise(key_ranges)
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))
