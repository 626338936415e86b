"""Archive the landing zone into the input tables for the other jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from buzzloom.catalog import job
from buzzloom.functions.post_json import extract_typed_fields
from buzzloom.plans.polling import poll
from buzzloom.schemas import INCLUDES_SCHEMA, INPUT_TABLES
from buzzloom.session import run_concurrently
from buzzloom.sources.landing import LandingZone, split_into_posts
from buzzloom.sources.search_service import SearchService, read_searches
from buzzloom.sources.tables import read_table, table_path
from buzzloom.storage.files import HadoopFileSystem, staging_folder
from buzzloom.storage.table import Batch
from buzzloom.storage.workspace import new_folder
from buzzloom.streaming.stream_job import StreamJob


class ParquetAppendSink(StreamJob):
    """Appends a stream to a plain Parquet directory that may contain other files and works with any reader.

    Spark's file sink would add a metadata log that hides any files it did not write. Instead, each batch is staged
    in full under `folder` and its files are then moved to the table, so a retry only moves the remaining files.
    """

    def __init__(self, stream: DataFrame, folder: str, table_dir: str):
        super().__init__(stream, folder)
        self._table, self._files = table_dir, HadoopFileSystem(self.spark, table_dir)
        if self._files.is_file(table_dir):
            raise ValueError(
                f"{table_dir} is a single file; put it into a folder of that name to add to it"
            )
        self._files.make_folder(table_dir)

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        batch_dir = f"{self.folder}/batches/{batch.stream}/{batch.number}"
        if not self._files.exists(batch_dir):
            staging_dir = staging_folder(self.folder)
            batch_df.write.parquet(staging_dir)
            self._files.publish(staging_dir, batch_dir)
        for name in self._files.names(batch_dir):
            if name.startswith("part-"):
                self._files.publish(f"{batch_dir}/{name}", f"{self._table}/{name}")


def archive(landing: LandingZone, data_dir: str) -> None:
    """Append the files that landed since the last call to `landed_files`, `raw_posts` and `landed_includes`.

    `landed_files` stores every file verbatim, so posts that are too malformed for `raw_posts` are not lost.
    """
    files_df = landing.stream()
    includes_df = landing.stream(kind="includes")
    posts_df = split_into_posts(files_df).select(
        "query_name", "landed_at", *extract_typed_fields("post")
    )
    pages = F.from_json(
        "body", f"ARRAY<STRUCT<{INCLUDES_SCHEMA}>>", {"timeZone": "UTC"}
    )
    tables = {
        "landed_files": files_df.withColumn(
            "file_id", F.xxhash64("query_name", "file_name")
        ),
        "raw_posts": posts_df.filter("id IS NOT NULL"),
        "landed_includes": includes_df.select(
            "*", F.posexplode(pages).alias("position", "page")
        ).select(
            F.xxhash64("query_name", "file_name", "position").alias("page_id"),
            "query_name",
            "landed_at",
            "page.*",
        ),
    }

    def create_sink(name: str) -> ParquetAppendSink:
        df = tables[name].select(StructType.fromDDL(INPUT_TABLES[name]).names)
        return ParquetAppendSink(
            df, f"{data_dir}/_progress/{name}", table_path(data_dir, name)
        )

    run_concurrently(landing.spark, *[create_sink(name).catch_up for name in tables])


@job
def poll_and_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the scheduled polls and archive the landed files as input tables for the other jobs.

    Consolidates many small JSON files into three Parquet tables under `<out_dir>/archive` and returns `raw_posts`.
    """
    folder = out_dir or new_folder(spark)
    landing = LandingZone(spark, f"{folder}/landing")
    runs_df = read_table(spark, data_dir, "poll_runs")
    poll(
        SearchService.from_tables(spark, data_dir),
        landing,
        read_searches(spark, data_dir),
        runs_df,
    )
    archive(landing, f"{folder}/archive")
    return read_table(spark, f"{folder}/archive", "raw_posts")
