"""Sharding by virtual slot, producing shards of roughly equal byte size.

A record's slot is a hash of its id and never changes. A persisted map assigns each slot to a shard. Rebalancing, for
new data or a different shard count, saves an updated map as the next version, so only records in reassigned slots
change shards. Only a few aggregates per slot are collected to the driver.

A hot id, with more rows than several slots combined, would skew any map and be written by a single task. Its rows are
salted across all slots instead.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buzzloom.llm.corpus import stage, staged, text_or_empty, unique_column_name
from buzzloom.storage.files import HadoopFileSystem
from buzzloom.storage.workspace import new_folder

NUM_SLOTS = 8192
# Size of a record's id, counted in addition to its text.
RECORD_OVERHEAD_BYTES = 8
# An id is hot if its row count exceeds both CROWD_ROWS and CROWD_SLOTS times the mean rows per slot.
CROWD_ROWS, CROWD_SLOTS = 64, 4

# Duplicate rows are numbered in chunks of 4,096.
_PIECE_BITS = 12


class SlotMap(NamedTuple):
    version: int
    shards: int
    shard_of: list[int]
    """The shard assigned to each virtual slot."""


class SlotMapStore:
    """Versioned slot maps stored in a directory. Each version is immutable and published atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self._files = HadoopFileSystem(spark, folder)
        self._folder = folder

    def read(self, version: int | None = None) -> SlotMap | None:
        """Read the given version, defaulting to the latest. Return None if the store is empty."""
        version = version or max(
            self._files.numbered(self._folder, "version-"), default=None
        )
        return (
            SlotMap(**self._files.read_json(f"{self._folder}/version-{version}"))
            if version
            else None
        )

    def rebalance(
        self, slot_bytes: np.ndarray, num_shards: int, tolerance: float
    ) -> SlotMap:
        """Rebalance the latest map for the given slot sizes. A new version is written only if the map changes."""
        current = self.read() or SlotMap(0, 0, [num_shards] * len(slot_bytes))
        shard_of = rebalance_slots(
            np.array(current.shard_of), slot_bytes, num_shards, tolerance
        ).tolist()
        if (num_shards, shard_of) == (current.shards, current.shard_of):
            return current
        updated = SlotMap(current.version + 1, num_shards, shard_of)
        self._files.write_json(
            f"{self._folder}/version-{updated.version}", updated._asdict()
        )
        if self.read(updated.version) != updated:
            raise FileExistsError(
                f"version {updated.version} in {self._folder} was published by another writer"
            )
        return updated


def record_size() -> Column:
    return F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    map_store: SlotMapStore,
    slots: int = NUM_SLOTS,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add `virtual_slot`, `shard`, `position` in the shard (contiguous from 0) and `map_version` to every row.

    The map is first rebalanced until the largest and smallest shards differ by at most `tolerance` times the mean, as
    far as moving whole slots allows. `slots` applies only to a new map. Null text counts as zero bytes, and rows with
    a null id are hashed by text. Duplicate rows are preserved, at consecutive positions unless their id is hot.
    """
    current = map_store.read()
    slots = len(current.shard_of) if current else slots
    if not 0 < num_shards <= slots:
        raise ValueError(f"shards must be between 1 and the number of slots, {slots}")
    slotted = docs.withColumn("virtual_slot", F.pmod(_identity(), slots).cast("int"))
    slot_bytes, slot_rows = _compute_slot_loads(slotted, slots)
    if hot_id_hashes := _find_hot_id_hashes(slotted, slot_rows):
        is_hot = _identity().isin(hot_id_hashes)
        slotted = slotted.filter(~is_hot).union(
            _salt_hot_ids(slotted.filter(is_hot), slots)
        )
        slot_bytes, slot_rows = _compute_slot_loads(slotted, slots)
    slot_map = map_store.rebalance(slot_bytes, num_shards, tolerance)

    # A shard concatenates its slots in order, so rows are numbered per slot, avoiding a window over the whole shard.
    slot_offsets, shard_rows = [], [0] * num_shards
    for shard, row_count in zip(slot_map.shard_of, slot_rows.tolist()):
        slot_offsets.append(shard_rows[shard])
        shard_rows[shard] += row_count
    slot_window = Window.partitionBy("shard", "virtual_slot").orderBy("doc_id", "text")
    return (
        slotted.withColumn("shard", _lookup_by_slot(slot_map.shard_of).cast("int"))
        .withColumn(
            "position",
            _lookup_by_slot(slot_offsets) + F.row_number().over(slot_window) - 1,
        )
        .withColumn("map_version", F.lit(slot_map.version))
    )


def write_shards(
    docs: DataFrame,
    num_shards: int,
    out_dir: str | None = None,
    map_dir: str | None = None,
    slots: int = NUM_SLOTS,
) -> DataFrame:
    """Write the output of `assign_shards` to new `out_dir/shard=N` partitions and return the written data.

    A shard has one Parquet file per task that wrote to it. Reuse `map_dir` across runs to keep shard assignments
    stable. Each slot is written by a single task, so size a new map at about one slot per expected gigabyte.
    """
    spark = docs.sparkSession
    out_dir = out_dir or new_folder(spark)
    assigned = assign_shards(
        docs, num_shards, SlotMapStore(spark, map_dir or new_folder(spark)), slots
    )
    assigned.write.partitionBy("shard").parquet(out_dir)
    return spark.read.schema(assigned.schema).parquet(out_dir)


def rebalance_slots(
    shard_of: np.ndarray, slot_bytes: np.ndarray, num_shards: int, tolerance: float
) -> np.ndarray:
    """Return a slot-to-shard map that balances load across `num_shards` shards while reassigning few slots."""
    shard_of = shard_of.copy()
    is_assigned = shard_of < num_shards
    loads = np.bincount(shard_of[is_assigned], slot_bytes[is_assigned], num_shards)

    # Unassigned slots go to the least-loaded shard, largest first. Empty slots go round-robin to spread future data.
    for slot in sorted(
        np.flatnonzero(~is_assigned), key=lambda slot: -slot_bytes[slot]
    ):
        shard_of[slot] = loads.argmin() if slot_bytes[slot] else slot % num_shards
        loads[shard_of[slot]] += slot_bytes[slot]

    # Greedily move slots to the least-loaded shard, picking the one that most reduces the sum of squared loads.
    while np.ptp(loads) > tolerance * loads.mean():
        least_loaded = loads.argmin()
        gains = slot_bytes * (
            loads[shard_of] - loads[least_loaded] - slot_bytes
        ).astype(float)
        slot = gains.argmax()
        if gains[slot] <= 0:
            break
        loads[shard_of[slot]] -= slot_bytes[slot]
        loads[least_loaded] += slot_bytes[slot]
        shard_of[slot] = least_loaded
    return shard_of


def _identity() -> Column:
    return F.when(F.isnull("doc_id"), F.xxhash64("text")).otherwise(
        F.xxhash64(F.col("doc_id").cast("long"))
    )


def _compute_slot_loads(
    slotted: DataFrame, slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte size and row count of each slot."""
    slot_bytes, slot_rows = np.zeros((2, slots), np.int64)
    for slot, size, row_count in (
        slotted.groupBy("virtual_slot")
        .agg(F.sum(record_size()), F.count("*"))
        .collect()
    ):
        slot_bytes[slot], slot_rows[slot] = size, row_count
    return slot_bytes, slot_rows


def _find_hot_id_hashes(slotted: DataFrame, slot_rows: np.ndarray) -> list[int]:
    """Collect the hashes of hot ids, checking only oversized slots. There are always fewer hot ids than slots."""
    limit = max(CROWD_ROWS, int(CROWD_SLOTS * slot_rows.mean()))
    if not (oversized_slots := np.flatnonzero(slot_rows > limit).tolist()):
        return []
    id_hashes = slotted.filter(F.col("virtual_slot").isin(oversized_slots)).select(
        _identity().alias("identity")
    )
    return [
        row.identity
        for row in id_hashes.groupBy("identity")
        .count()
        .filter(F.col("count") > limit)
        .collect()
    ]


@staged
def _salt_hot_ids(crowds: DataFrame, slots: int) -> DataFrame:
    """Assign `virtual_slot` by hashing id and text. Duplicates are spread round-robin over the following slots."""
    row_hash, chunk, offset = (
        unique_column_name(crowds, name) for name in ("_record", "_piece", "_before")
    )
    crowds = crowds.withColumn(row_hash, F.xxhash64(_identity(), "text"))
    chunked = stage(
        crowds.withColumn(
            chunk, F.shiftright(F.monotonically_increasing_id(), _PIECE_BITS)
        )
    )

    preceding_rows = F.sum("count").over(
        Window.partitionBy(row_hash).orderBy(chunk)
    ) - F.col("count")
    chunk_offsets = (
        chunked.groupBy(row_hash, chunk)
        .count()
        .select(row_hash, chunk, preceding_rows.alias(offset))
    )
    duplicate_index = (
        F.col(offset)
        + F.row_number().over(Window.partitionBy(row_hash, chunk).orderBy(chunk))
        - 1
    )
    slot = F.pmod(F.pmod(row_hash, slots) + duplicate_index, slots).cast("int")
    return (
        chunked.join(chunk_offsets, [row_hash, chunk])
        .withColumn("virtual_slot", slot)
        .drop(row_hash, chunk, offset)
    )


def _lookup_by_slot(values: list[int]) -> Column:
    """Index `values` by the row's slot. The list is embedded in the query plan as a single literal."""
    return F.from_json(F.lit(str(values)), "array<bigint>")[F.col("virtual_slot")]
