"""Append-only stages: parse landed files into typed rows, and union the sources into one flattened stream."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from buzzloom.catalog import job
from buzzloom.functions.post_json import extract_extra_fields, extract_typed_fields
from buzzloom.operators.versions import flatten, union_tagged
from buzzloom.schemas import SILVER_COLUMNS
from buzzloom.sources.landing import (
    LandingZone,
    is_post_or_corrupt_file,
    split_into_posts,
)
from buzzloom.sources.tables import read_table, stream_table
from buzzloom.storage.workspace import new_folder
from buzzloom.streaming.stream_job import configure_stream_writer
from buzzloom.topics import TECHNOLOGIES

BRONZE_FIELDS = (
    "id",
    "author_id",
    "created_at",
    "lang",
    "text",
    "public_metrics",
    "edit_history_tweet_ids",
    "referenced_tweets",
)


class BronzeIngest:
    """Appends the posts in each landed file exactly once to a Parquet table partitioned by source folder.

    Corrupt files go to the same table's `status=corrupt` partition, so posts and quarantined files are written
    in one pass and committed together. If a schema `proposal` is given, its undeclared fields are also stored
    in the `extra` column.
    """

    def __init__(
        self, landing: LandingZone, folder: str, proposal: StructType | None = None
    ):
        self._spark = landing.spark
        self._folder = folder
        extra_columns = extract_extra_fields("post", proposal)
        self._fields = (*BRONZE_FIELDS, *extra_columns)
        self._rows = (
            split_into_posts(landing.stream())
            .select("*", *extract_typed_fields("post", BRONZE_FIELDS))
            .withColumns(extra_columns)
            .filter(is_post_or_corrupt_file())
            .select(
                "file_id", "file_name", "body", *self._fields, "status", "query_name"
            )
        )

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with the given trigger `interval`. If omitted, process the available files and stop."""
        writer = self._rows.writeStream.format("parquet").partitionBy(
            "status", "query_name"
        )
        return configure_stream_writer(writer, self._folder, interval).start(
            f"{self._folder}/table"
        )

    def posts(self) -> DataFrame:
        """Return the ingested posts in their original nested form, with their source file and folder."""
        return (
            self._stored()
            .filter("status = 'ok'")
            .select("file_id", "query_name", *self._fields)
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined corrupt files with their raw text."""
        return (
            self._stored()
            .filter("status = 'corrupt'")
            .select("file_id", "query_name", "file_name", "body")
        )

    def _stored(self) -> DataFrame:
        return self._spark.read.schema(self._rows.schema).parquet(
            f"{self._folder}/table"
        )


def register_flat_view(streams: Mapping[str, DataFrame], view_name: str) -> None:
    """Union raw streams, keyed by tag, into a temporary streaming view of flattened post versions."""
    flatten(union_tagged(streams.items())).select(
        *SILVER_COLUMNS
    ).createOrReplaceTempView(view_name)


@job
def bronze_ingest_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the landed files from all folders into a typed table, preserving every post and its nested structure.

    Nothing is deduplicated or rejected, and each row records its source file, so downstream tables can be traced
    back or rebuilt without reparsing JSON. Unparseable timestamps and counts become null.
    """
    folder = out_dir or new_folder(spark)
    landing = LandingZone(spark, f"{folder}/landing")
    landing.restore(read_table(spark, data_dir, "landed_files"))
    ingest = BronzeIngest(landing, f"{folder}/bronze")
    ingest.start().awaitTermination()
    return ingest.posts()


@job
def flatten_posts_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Register both technologies' posts as the streaming view `post_versions` and write its rows to Parquet.

    Emits one row per landed row, including old versions and duplicates, with the counts as columns and the thread
    key `pk_id`. The view is for streaming SQL queries that need every version rather than only the latest.
    """
    folder = out_dir or new_folder(spark)
    raw_posts = stream_table(spark, data_dir, "raw_posts")
    streams = {
        source.tag: raw_posts.filter(F.col("query_name") == source.folder)
        for source in TECHNOLOGIES
    }
    register_flat_view(streams, "post_versions")

    versions = spark.sql("SELECT * FROM post_versions")
    configure_stream_writer(versions.writeStream.format("parquet"), folder, None).start(
        f"{folder}/table"
    ).awaitTermination()
    return spark.read.schema(versions.schema).parquet(f"{folder}/table")
