"""Parquet tables with atomic, idempotent writes.

Plain Spark has no MERGE, so each write goes to its own folder and is committed with a single rename:

    _table.json                    schema, keys and comment
    versions/0000000007/           the rows of the seventh write, plus `_commit.json`, which lists
                                   the folders that make up the table at that version
    merged/<id>/                   several small writes, compacted into one

Write cost therefore scales with the size of the change rather than the table, and `versions/` doubles as the
table's change feed. Concurrent appends are supported, but a keyed table allows only one writer at a time. Like
streaming checkpoints, tables require a file system with atomic renames.
"""

import uuid
from collections.abc import Sequence
from contextlib import suppress
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from buzzloom.operators.joins import (
    MAX_BROADCAST_KEYS,
    null_safe_semi_join,
    null_safe_anti_join,
)
from buzzloom.storage.files import HadoopFileSystem, staging_folder

VERSION = "_version"
SIGN = "_sign"
_BLOCK_COLUMN = "_block"

# Once a table has this many folders, the newest ones are compacted before the next write.
MAX_FOLDERS = 12
# At or above this size, pruning files for a lookup is cheaper than scanning them.
PRUNE_FROM_BYTES = 64 << 20
MAX_LOOKUP_BLOCKS = 10_000
# A large write is reclustered if its average block spans more than this many files.
MAX_FILES_PER_BLOCK = 3
# Maximum number of versions that a change feed consumer reads at once.
MAX_FOLLOWED_VERSIONS = 64


class Batch(NamedTuple):
    """Idempotency key for a write. A table skips batches that it has already applied."""

    stream: str
    number: int


class _Commit(NamedTuple):
    version: int
    folders: dict[str, int]
    applied: dict[str, int]


class Table:
    """A table that supports appends and full overwrites. It is created on first use."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, comment: str
    ):
        self.spark = spark
        self.path = path
        self.schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self.comment = comment
        self._files = HadoopFileSystem(spark, path)
        self._declare()
        versions = self._files.numbered(f"{path}/versions")
        self._commit = (
            self._read_commit(versions[-1]) if versions else _Commit(0, {}, {})
        )

    @property
    def version(self) -> int:
        """The current version, equal to the number of committed writes."""
        return self._head().version

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        return self._scan(list(self._head().folders))

    def written(self, version: int) -> DataFrame:
        """Return the rows written in the given version."""
        return self._scan([_version_folder(version)])

    def last_applied(self, stream: str) -> int | None:
        """Return the number of the last batch committed by the given stream."""
        return self._head().applied.get(stream)

    def changes_after(self, version: int, max_bytes: int) -> tuple[DataFrame, int]:
        """Return the changes after `version` and the last version included.

        Reads whole versions up to `max_bytes`, but at least one if available. No other versions are scanned.
        """
        folders, total_bytes = [], 0
        for next_version in range(
            version + 1, min(self.version, version + MAX_FOLLOWED_VERSIONS) + 1
        ):
            total_bytes += self._read_commit(next_version).folders[
                _version_folder(next_version)
            ]
            if folders and total_bytes > max_bytes:
                break
            folders.append(_version_folder(next_version))
        return self._scan(folders), version + len(folders)

    def changes(self) -> DataFrame:
        """Return the change feed as a file stream for any Spark query. Each trigger lists all versions."""
        reader = self.spark.readStream.schema(self._file_schema()).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(f"{self.path}/versions")

    def register(self, name: str) -> None:
        """Register the current snapshot as a temporary view."""
        self.read().createOrReplaceTempView(name)

    def append(self, rows: DataFrame, batch: Batch | None = None) -> DataFrame:
        """Append rows and return them as stored. Retry if a concurrent writer commits first."""
        while True:
            with suppress(FileExistsError):
                return self._write(rows, batch, keep=True)

    def replace(self, rows: DataFrame, batch: Batch | None = None) -> DataFrame:
        """Overwrite the table with `rows` and return them as stored."""
        return self._write(rows, batch, keep=False)

    def superseded_folders(self) -> list[str]:
        """List folders the table no longer references, for a retention policy to delete once no reader needs them.

        `changes` also reads these folders, so change feed consumers must catch up before they are deleted.
        """
        head = self._head()
        versions = self._files.numbered(f"{self.path}/versions")
        old_folders = {
            name
            for v in versions
            if v < head.version
            for name in self._read_commit(v).folders
        }
        return [
            f"{self.path}/{name}" for name in sorted(old_folders - head.folders.keys())
        ]

    def _write(
        self, rows: DataFrame, batch: Batch | None, keep: bool, ranged: bool = False
    ) -> DataFrame:
        """Commit the next version. Replaying the last batch returns the rows it already wrote."""
        head = self._head()
        if batch and batch.number <= (
            last_applied := head.applied.get(batch.stream, -1)
        ):
            return self._scan(
                [_version_folder(head.version)] if batch.number == last_applied else []
            )

        version = head.version + 1
        retained_folders = self._compact(head.folders) if keep else {}
        folder = _version_folder(version)
        staging_dir = self._stage(rows, version, ranged)
        commit = _Commit(
            version,
            folders={**retained_folders, folder: self._files.size(staging_dir)},
            applied=(
                {**head.applied, batch.stream: batch.number} if batch else head.applied
            ),
        )
        self._files.write_json(f"{staging_dir}/_commit.json", commit._asdict())
        self._files.publish(staging_dir, f"{self.path}/{folder}")
        self._commit = commit
        return self._scan([folder])

    def _compact(self, folders: dict[str, int]) -> dict[str, int]:
        """Compact the newest folders, starting at the first that is no larger than all newer ones combined."""
        if len(folders) < MAX_FOLDERS:
            return folders
        names = list(folders)
        sizes = list(folders.values())
        candidate_starts = (
            i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])
        )
        start = next(candidate_starts, len(names) - 2)
        merged_folder = f"merged/{uuid.uuid4().hex}"
        self._merged_rows(names[start:], is_whole_table=start == 0).write.parquet(
            f"{self.path}/{merged_folder}"
        )
        return {
            **dict(zip(names[:start], sizes)),
            merged_folder: self._files.size(f"{self.path}/{merged_folder}"),
        }

    def _merged_rows(self, folders: list[str], is_whole_table: bool) -> DataFrame:
        return self._scan(folders).hint("rebalance")

    def _stage(self, rows: DataFrame, version: int, ranged: bool) -> str:
        staging_dir = staging_folder(self.path)
        rows.to(self.schema).write.parquet(staging_dir)
        return staging_dir

    def _file_schema(self) -> StructType:
        return self.schema

    def _definition(self) -> dict:
        return {"schema": self.schema.jsonValue(), "comment": self.comment}

    def _declare(self) -> None:
        definition_path = f"{self.path}/_table.json"
        if not self._files.exists(definition_path):
            self._files.make_folder(f"{self.path}/versions")
            self._files.write_json(definition_path, self._definition())
            return
        stored_schema = StructType.fromJson(
            self._files.read_json(definition_path)["schema"]
        ).simpleString()
        if stored_schema != self.schema.simpleString():
            raise ValueError(
                f"{self.path} has the columns {stored_schema}; changing them takes a full refresh"
            )

    def _head(self) -> _Commit:
        while self._files.exists(
            f"{self.path}/{_version_folder(self._commit.version + 1)}"
        ):
            self._commit = self._read_commit(self._commit.version + 1)
        return self._commit

    def _read_commit(self, version: int) -> _Commit:
        return _Commit(
            **self._files.read_json(
                f"{self.path}/{_version_folder(version)}/_commit.json"
            )
        )

    def _scan(self, folders: list[str]) -> DataFrame:
        paths = (f"{self.path}/{folder}" for folder in folders)
        rows = self.spark.read.schema(self._file_schema()).parquet(*paths)
        return rows if folders else rows.filter(F.lit(False))


class KeyedTable(Table):
    """A table with upsert semantics: a write replaces all existing rows for the keys it contains.

    In `changes()` and in the result of `put`, `_version` is the commit version and `_sign` is 1 for an
    upsert and -1 for a delete.

    `cluster_by` is a SQL expression over the keys that assigns the same block number to keys that tend to
    change together. Files are sorted by it, so a lookup can skip data that cannot contain its keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        comment: str,
        keys: Sequence[str],
        cluster_by: str = "0",
    ):
        self.keys = list(keys)
        self.cluster_by = cluster_by
        self.range_keys = [_BLOCK_COLUMN, *keys]
        super().__init__(spark, path, schema, comment)

    def read(self) -> DataFrame:
        folders = self._head().folders
        names = list(folders)
        sizes = list(folders.values())
        if len(names) > 1 and sizes[0] > max(PRUNE_FROM_BYTES, sum(sizes[1:])):
            # Sort only the newer folders by key; the large base folder just needs an anti join.
            base_df = self._scan(names[:1])
            delta_df = self._scan(names[1:])
            return self._visible(
                null_safe_anti_join(base_df, delta_df.select(self.keys)).union(
                    self._newest(delta_df)
                )
            )
        rows = self._scan(names)
        return self._visible(self._newest(rows) if len(names) > 1 else rows)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching `keys_df`, which must have the key columns or at least those in `cluster_by`."""
        folders = self._head().folders
        rows = self._scan(list(folders))
        keys_df = keys_df.distinct()
        if sum(folders.values()) >= PRUNE_FROM_BYTES:
            key_counts_df = keys_df.groupBy(F.expr(self._block_sql())).count()
            keys_per_block = dict(key_counts_df.take(MAX_LOOKUP_BLOCKS + 1))
            if len(keys_per_block) <= MAX_LOOKUP_BLOCKS:
                rows = rows.filter(
                    f"{_BLOCK_COLUMN} IN ({', '.join(map(str, keys_per_block)) or 'NULL'})"
                )
                if sum(keys_per_block.values()) <= MAX_BROADCAST_KEYS:
                    keys_df = F.broadcast(keys_df)
        rows = null_safe_semi_join(rows, keys_df)
        return self._visible(self._newest(rows) if len(folders) > 1 else rows)

    def put(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        withdraw: DataFrame | None = None,
        ranged: bool = False,
    ) -> DataFrame:
        """Upsert rows by key and return the changes.

        Keys in `withdraw`, or in rows whose `_sign` is -1, are deleted unless this write also upserts them.
        A large write is read back to check whether it needs reclustering, unless `ranged` indicates that it is
        already range-partitioned as by `in_ranges`.
        """
        if withdraw is not None:
            rows = _with_sign(rows).unionByName(
                withdraw.withColumn(SIGN, F.lit(-1)), allowMissingColumns=True
            )
        return self._write(rows, batch, keep=True, ranged=ranged)

    def in_ranges(self, rows: DataFrame) -> DataFrame:
        """Add the block column and range-partition the rows by `range_keys`.

        Grouping the result by `range_keys` needs no further shuffle, and `put` can write it in a single pass.
        """
        return rows.withColumn(
            _BLOCK_COLUMN, F.expr(self._block_sql())
        ).repartitionByRange(*self.range_keys)

    def _newest(self, rows: DataFrame) -> DataFrame:
        version_rank = F.rank().over(
            Window.partitionBy(self.keys).orderBy(F.desc(VERSION))
        )
        return rows.withColumn("_age", version_rank).filter("_age = 1").drop("_age")

    def _visible(self, rows: DataFrame) -> DataFrame:
        return rows.filter(f"{SIGN} > 0").drop(SIGN, VERSION, _BLOCK_COLUMN)

    def _merged_rows(self, folders: list[str], is_whole_table: bool) -> DataFrame:
        rows = self._newest(self._scan(folders))
        if is_whole_table:
            rows = rows.filter(f"{SIGN} > 0")
        return rows.orderBy(_BLOCK_COLUMN, *self.keys)

    def _stage(self, rows: DataFrame, version: int, ranged: bool) -> str:
        versioned_df = _with_sign(rows).withColumns(
            {VERSION: F.lit(version), _BLOCK_COLUMN: F.expr(self._block_sql())}
        )
        staging_dir = staging_folder(self.path)
        versioned_df.to(self._file_schema()).sortWithinPartitions(
            _BLOCK_COLUMN
        ).write.parquet(staging_dir)
        if ranged or self._files.size(staging_dir) < PRUNE_FROM_BYTES:
            return staging_dir
        staged_df = self.spark.read.schema(self._file_schema()).parquet(staging_dir)
        if not _is_fragmented(staged_df):
            return staging_dir
        # Recluster a large write by block range. Reading from the staged files avoids recomputing the rows.
        reclustered_dir = staging_folder(self.path)
        staged_df.orderBy(self.range_keys).write.parquet(reclustered_dir)
        self._files.discard(staging_dir)
        return reclustered_dir

    def _block_sql(self) -> str:
        return f"coalesce(CAST({self.cluster_by} AS BIGINT), 0)"

    def _file_schema(self) -> StructType:
        return (
            StructType(list(self.schema))
            .add(SIGN, "integer")
            .add(VERSION, "long")
            .add(_BLOCK_COLUMN, "long")
        )

    def _definition(self) -> dict:
        return {
            **super()._definition(),
            "keys": self.keys,
            "cluster_by": self.cluster_by,
        }


def open_table(spark: SparkSession, path: str) -> Table:
    """Open an existing table using its stored schema, keys and comment."""
    hadoop_fs = HadoopFileSystem(spark, path)
    if not hadoop_fs.exists(f"{path}/_table.json"):
        raise FileNotFoundError(f"there is no table at {path}")
    definition = hadoop_fs.read_json(f"{path}/_table.json")
    definition["schema"] = StructType.fromJson(definition["schema"])
    return (KeyedTable if "keys" in definition else Table)(spark, path, **definition)


def by_id_range(column: str) -> str:
    """Build a `cluster_by` expression for post ids. Ids increase over time, so new posts fall into few ranges."""
    return f"shiftright(TRY_CAST({column} AS BIGINT), 40)"


def by_hour(column: str) -> str:
    """Build a `cluster_by` expression that buckets timestamps by hour."""
    return f"unix_seconds({column}) DIV 3600"


def _is_fragmented(df: DataFrame) -> bool:
    """Check whether the blocks of upserted rows span many more files than they would if range-partitioned."""
    block_files_df = df.filter(f"{SIGN} > 0").select(
        _BLOCK_COLUMN, F.col("_metadata.file_name").alias("file")
    )
    counts = (
        F.approx_count_distinct(column)
        for column in (_BLOCK_COLUMN, "file", F.xxhash64(_BLOCK_COLUMN, "file"))
    )
    num_blocks, num_files, num_block_file_pairs = block_files_df.agg(*counts).first()
    return num_block_file_pairs > MAX_FILES_PER_BLOCK * (num_blocks + num_files)


def _with_sign(rows: DataFrame) -> DataFrame:
    return rows if SIGN in rows.columns else rows.withColumn(SIGN, F.lit(1))


def _version_folder(version: int) -> str:
    return f"versions/{version:010d}"
