"""Builders for small test tables. All posts, users and corrupt files are synthetic."""

import json
import os
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from buzzloom.schemas import INPUT_TABLES, METRICS
from buzzloom.storage.files import HadoopFileSystem

BASE_MONDAY = datetime(2024, 2, 5, tzinfo=UTC)

WORD_VECTORS = {
    "kiln": [1.0, 0.0, 0.5],
    "fire": [0.75, 0.25, 0.0],
    "hail": [0.0, 1.0, 0.25],
    "ice": [-0.25, 0.75, 0.0],
    "data": [0.5, 0.5, 1.0],
    "up": [0.0, 0.0, 2.0],
    "down": [0.0, 0.0, -2.0],
    "42": [0.3, -0.7, 0.1],
    "void": [0.0, 0.0, 0.0],
}


def at(**offset: float) -> datetime:
    """Return `BASE_MONDAY` plus an offset given as `timedelta` keyword arguments."""
    return BASE_MONDAY + timedelta(**offset)


def post(number: int, thread: int | None = None, likes: int = 0, **fields) -> dict:
    """Build a `raw_posts` row with id `number`. `thread` is the original post's id and defaults to `number`."""
    return {
        "id": str(number),
        "query_name": "kilnworks",
        "landed_at": at(hours=1),
        "created_at": BASE_MONDAY,
        "lang": "en",
        "text": "kiln fire",
        "public_metrics": {**dict.fromkeys(METRICS, 0), "like_count": likes},
        "edit_history_tweet_ids": [str(number), str(thread or number)],
        **fields,
    }


def json_body(*posts: dict) -> str:
    """Serialize posts as the JSON content of a landing file, omitting null fields and ingestion metadata."""
    metadata_keys = ("query_name", "landed_at")
    records = [
        {
            key: value
            for key, value in row.items()
            if value is not None and key not in metadata_keys
        }
        for row in posts
    ]
    return json.dumps(records, default=datetime.isoformat)


def arrow_table(schema: str, rows: list[dict] | list[tuple]) -> pa.Table:
    """Build an Arrow table from rows. `schema` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: list[dict] | list[tuple]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def write_tables(folder: str, **tables: list) -> str:
    """Write the given input tables to `folder` as Parquet and return its path."""
    os.makedirs(folder, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            arrow_table(name, rows), f"{folder}/{name}.parquet", row_group_size=200
        )
    return folder


class StreamInput:
    """A file-based streaming source that tests can append rows to."""

    def __init__(self, spark: SparkSession, folder: str, table: str = "raw_posts"):
        self.path = f"{folder}/{table}.parquet"
        self._table = table
        os.makedirs(self.path)
        self.stream = spark.readStream.schema(INPUT_TABLES[table]).parquet(self.path)

    def deliver(self, *rows: dict) -> None:
        staging_path = f"{self.path}/.incoming"
        pq.write_table(arrow_table(self._table, list(rows)), staging_path)
        os.rename(staging_path, f"{self.path}/{len(os.listdir(self.path))}.parquet")


@contextmanager
def failing_to_publish(path_part: str) -> Iterator[None]:
    """Inject and expect a failure between staging rows and publishing them to a path containing `path_part`."""
    original_publish = HadoopFileSystem.publish

    def publish_or_fail(
        fs: HadoopFileSystem, staging_path: str, target_path: str
    ) -> None:
        if path_part in target_path:
            raise OSError("made-up outage")
        original_publish(fs, staging_path, target_path)

    with patch.object(HadoopFileSystem, "publish", publish_or_fail), pytest.raises(
        Exception, match="made-up outage"
    ):
        yield


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Set session configs within a `with` block, and reset them to Spark's defaults on exit."""
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)
