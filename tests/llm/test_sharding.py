from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from buzzloom.llm.queries import virtual_slot_shards
from buzzloom.llm.sharding import (
    SlotMapStore,
    assign_shards,
    rebalance_slots,
    write_shards,
)
from tests.llm.corpora import edge_case_rows, documents, generate_text


def assert_contiguous_positions(rows, position_col):
    positions_by_shard = defaultdict(list)
    for row in rows:
        positions_by_shard[row["shard"]].append(row[position_col])
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_job_writes_all_documents_to_balanced_shards(
    spark, sample_dir, sample_rows, folder
):
    rows = virtual_slot_shards(spark, sample_dir, f"{folder}/shards").collect()
    expected = [
        (doc_id, len(text.encode()) + 8, crc32(text.encode()))
        for doc_id, text, *_ in sample_rows
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert_contiguous_positions(rows, "slot")
    shard_bytes = np.bincount(
        [row.shard for row in rows], [row["size"] for row in rows]
    )
    assert len(shard_bytes) == 24 and np.ptp(shard_bytes) <= 0.01 * shard_bytes.mean()
    written_ids = pq.read_table(f"{folder}/shards/shard=7")["doc_id"].to_pylist()
    assert sorted(written_ids) == sorted(row.doc_id for row in rows if row.shard == 7)


def test_rebalancing_limits_slot_movement():
    slot_bytes = np.random.default_rng(0).integers(0, 1000, 4096)
    initial = rebalance_slots(np.full(4096, 8), slot_bytes, 8, 0.01)
    scaled_out = rebalance_slots(initial, slot_bytes, 9, 0.01)
    assert set(scaled_out[scaled_out != initial]) == {8}
    scaled_in = rebalance_slots(scaled_out, slot_bytes, 7, 0.01)
    assert np.array_equal(scaled_in != scaled_out, scaled_out >= 7)
    for slot_to_shard in (initial, scaled_out, scaled_in):
        shard_bytes = np.bincount(slot_to_shard, slot_bytes)
        assert np.ptp(shard_bytes) <= 0.01 * shard_bytes.mean()


def test_slot_map_version_increments_only_on_change(spark, folder):
    docs = documents(
        spark,
        [generate_text(0, 40)] * 300 + [generate_text(n, n % 90) for n in range(600)],
    )

    def collect_assignments(num_shards):
        return {
            row.doc_id: row
            for row in assign_shards(
                docs, num_shards, SlotMapStore(spark, folder)
            ).collect()
        }

    initial = collect_assignments(4)
    rerun = collect_assignments(4)
    scaled_out = collect_assignments(5)
    assert initial == rerun and (initial[0].map_version, scaled_out[0].map_version) == (
        1,
        2,
    )
    assert all(
        scaled_out[doc_id].virtual_slot == row.virtual_slot
        for doc_id, row in initial.items()
    )
    assert (
        sum(scaled_out[doc_id].shard != row.shard for doc_id, row in initial.items())
        < len(initial) / 4
    )
    assert len({initial[doc_id].shard for doc_id in range(300)}) == 4
    initial_map = SlotMapStore(spark, folder).read(1)
    assert all(
        initial_map.shard_of[row.virtual_slot] == row.shard for row in initial.values()
    )


@pytest.mark.parametrize(
    "crowd",
    [
        [(-1, generate_text(0, 40))] * 600,
        [(None, generate_text(0, 40))] * 600,
        [(-1, generate_text(n, 40)) for n in range(600)],
    ],
    ids=["repeated row", "no id", "shared id"],
)
def test_skewed_doc_id_is_distributed_across_all_shards(spark, apply, crowd):
    rows = [(n, generate_text(n, 40)) for n in range(1200)] + crowd

    def count_assignments(sharded_rows):
        return Counter(
            (row["doc_id"], row["text"], row["shard"], row["position"])
            for row in sharded_rows
        )

    result = apply(lambda docs: write_shards(docs, 8), rows)
    assert_contiguous_positions(result, "position")
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(rows)
    assert max(Counter(row["virtual_slot"] for row in result).values()) < 10
    shard_bytes = np.bincount(
        [row["shard"] for row in result],
        [len(row["text"].encode()) + 8 for row in result],
    )
    assert np.ptp(shard_bytes) <= 0.01 * shard_bytes.mean()
    assert count_assignments(
        write_shards(documents(spark, rows).repartition(5), 8).collect()
    ) == count_assignments(result)


def test_edge_case_rows(apply):
    result = apply(
        lambda docs: write_shards(docs, 3),
        edge_case_rows(),
        replaced=["shard", "position", "virtual_slot"],
    )
    assert_contiguous_positions(result, "position")
    assert all(
        row["text"] == row["original"] and 0 <= row["shard"] < 3 for row in result
    )


def test_empty_input(apply):
    apply(lambda docs: write_shards(docs, 3), [])
