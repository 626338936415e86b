"""Skew-tolerant grouping across a corpus, where a single value may occur in a third of all documents."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzzloom.llm import arrays
from buzzloom.llm.corpus import stage
from buzzloom.operators.joins import look_up

FeatureExtractor = Callable[
    [arrays.Texts], tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]
]
"""Extracts features from a batch of texts, returning each feature's text index, hash and extra columns."""

PACKED_BUCKETS_SCHEMA = "bucket BIGINT, parcel BINARY"


def find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Return the `key` of each row whose `text` duplicates an earlier row's, with the earliest key as `original`."""
    digests_df = stage(
        texts.select("key", F.unhex(F.sha2("text", 256)).alias("digest"))
    )
    groups_df = digests_df.groupBy("digest").agg(
        F.min("key").alias("original"), F.count("*").alias("size")
    )
    members_df = look_up(digests_df, groups_df.where("size > 1"), ["digest"], "inner")
    return stage(members_df.where("key != original").select("key", "original"))


def find_repeated_features(
    texts: DataFrame, extractor: FeatureExtractor, columns: str
) -> DataFrame:
    """Return the features (`key`, `hash` and `columns`) whose hash occurs more than once in the texts.

    Most features are unique, so they are shuffled once as hashes and never stored. Each batch leaves the first two
    occurrences of a hash unsalted for counting. The rest are known duplicates and are salted to avoid skew.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy()
            feature_batches = []
            for row_slice, chunk in arrays.iter_chunks(batch["text"]):
                text_indices, hashes, extra_columns = extractor(chunk)
                feature_batches.append(
                    pa.record_batch(
                        {
                            "key": keys[row_slice][text_indices],
                            "hash": hashes.view(np.int64),
                            **extra_columns,
                        }
                    )
                )
            table = pa.Table.from_batches(feature_batches)
            hashes = table["hash"].to_numpy()
            needs_salt = pd.Series(hashes).duplicated().to_numpy(copy=True)
            needs_salt[needs_salt] = pd.Series(hashes[needs_salt]).duplicated()
            yield from table.append_column(
                "salt", pa.array(table["key"].to_numpy(), mask=~needs_salt)
            ).to_batches()

    # Sort so that a task retried after executor loss produces the same batches and salts the same rows.
    sorted_df = texts.select("key", "text").sortWithinPartitions("key")
    features_df = sorted_df.mapInArrow(
        extract_features, f"key BIGINT, hash BIGINT, {columns}, salt BIGINT"
    )
    counted_df = features_df.withColumn(
        "seen", F.count("*").over(Window.partitionBy("hash", "salt"))
    )
    return stage(counted_df.where("seen > 1 OR salt IS NOT NULL").drop("seen", "salt"))


def pack_buckets(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack small records into one `PACKED_BUCKETS_SCHEMA` row per bucket, byte-transposed for better compression."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    record_bytes = records.take(order).view(np.uint8).reshape(-1, records.itemsize)
    bounds = arrays.run_bounds(buckets[order])
    transposed_blocks = (
        record_bytes[start:end].T.ravel() for start, end in pairwise(bounds.tolist())
    )
    payloads = pa.array([block.tobytes() for block in transposed_blocks], pa.binary())
    return pa.record_batch(
        {"bucket": buckets[order[bounds[:-1]]].astype(np.int64), "parcel": payloads}
    )


def map_buckets(
    packed_df: DataFrame,
    dtype: np.dtype,
    function: Callable[[np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply a function to all records in each bucket. The caller must ensure that bucket sizes are bounded."""

    def process_bucket(bucket: pa.Table) -> pa.Table:
        blocks = [
            np.frombuffer(payload.as_buffer(), np.uint8).reshape(dtype.itemsize, -1)
            for payload in bucket["parcel"]
        ]
        return pa.Table.from_batches(
            [function(np.hstack(blocks).T.ravel().view(dtype))]
        )

    return packed_df.groupBy("bucket").applyInArrow(process_bucket, schema)


def max_partition_size(
    staged_df: DataFrame, least: int, most: int, weight: str | None = None
) -> int:
    """Return the size limit for an unsplit group: a quarter of the mean shuffle partition, clamped to [least, most].

    Size is the row count, or the sum of the `weight` column if given.
    """
    total = (
        (staged_df.agg(F.sum(weight)).first()[0] or 0) if weight else staged_df.count()
    )
    mean_size = total // int(
        staged_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return min(max(mean_size // 4, least), most)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    batch_rows: int,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply a function to sorted batches of complete groups, about `batch_rows` rows at a time.

    Unlike `applyInArrow`, this processes many small groups per call. Keys must be non-null integers, and the
    caller must ensure that group sizes are bounded.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for input_batch in batches:
            batch = pa.concat_batches([*pending, input_batch])
            starts = arrays.run_starts(*(batch[key].to_numpy() for key in keys))
            split_points = np.union1d(
                starts[arrays.changes(starts // batch_rows)], starts[-1:]
            ).tolist()
            for start, end in pairwise(split_points):
                yield from function(batch[start:end])
            pending = [batch[split_points[-1] :]]
        for batch in pending:
            yield from function(batch)

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(process_partition, schema)
    )


def assign_tiles(
    rows: DataFrame,
    salt: Column,
    is_resolved: Column,
    unresolved_blocks: Column,
    resolved_blocks: Column,
) -> DataFrame:
    """Distribute otherwise unsplittable groups across bounded-size tiles, adding `block`, `tile` and `diagonal`.

    Rows are assigned to blocks by `salt`, and each tile holds two blocks, or one on the diagonal. Resolved rows need
    no comparison with each other, so the tile count of a mostly resolved group is linear in its blocks, not quadratic.
    """
    block = F.when(
        is_resolved, unresolved_blocks + F.pmod(salt, resolved_blocks)
    ).otherwise(F.pmod(salt, unresolved_blocks))
    num_paired_blocks = F.when(is_resolved, unresolved_blocks).otherwise(
        unresolved_blocks + resolved_blocks
    )
    paired_block = F.explode(
        F.when(num_paired_blocks > 0, F.sequence(F.lit(0), num_paired_blocks - 1))
    )
    tile = F.expr(
        "shiftleft(CAST(least(block, other) AS BIGINT), 32) + greatest(block, other)"
    )
    exploded_df = rows.withColumn("block", block).withColumn("other", paired_block)
    return exploded_df.withColumns(
        {"tile": tile, "diagonal": F.expr("block = other")}
    ).drop("other")
