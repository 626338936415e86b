"""The silver table: the newest version of every post, kept current from files or from typed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from buzzloom.catalog import job
from buzzloom.functions.post_json import extract_extra_fields, extract_typed_fields
from buzzloom.operators.versions import flatten, rejection_reason, tag_folders
from buzzloom.schemas import SILVER_COLUMNS, SINGLE_TOPIC_COLUMNS
from buzzloom.sources.landing import (
    LandingZone,
    is_post_or_corrupt_file,
    split_into_posts,
)
from buzzloom.sources.search_service import find_posts, read_searches
from buzzloom.sources.tables import read_table, stream_table
from buzzloom.storage.silver_table import (
    ORDERING_COLUMNS,
    SilverTable,
    checked_versions,
)
from buzzloom.storage.table import Batch
from buzzloom.storage.workspace import new_folder
from buzzloom.streaming.stream_job import StreamJob, cached, materialize_cache
from buzzloom.topics import HASHTAG, TECHNOLOGIES, Source


class SilverLoad(StreamJob):
    """Upserts a stream of flattened post versions into a silver table. Rows may be late, duplicated or out of order."""

    def __init__(self, versions: DataFrame, folder: str, columns: Sequence[str]):
        super().__init__(versions, folder)
        self.silver = SilverTable(self.spark, folder, versions.schema, columns)

    @classmethod
    def from_rows(
        cls,
        raw_posts: DataFrame,
        folder: str,
        sources: Sequence[Source] = TECHNOLOGIES,
        columns: Sequence[str] = SILVER_COLUMNS,
    ) -> "SilverLoad":
        """Load from a stream of typed posts that includes `query_name` and `landed_at`."""
        return cls(checked_versions(raw_posts, sources, columns), folder, columns)

    @classmethod
    def from_files(
        cls,
        landing: LandingZone,
        folder: str,
        sources: Sequence[Source] = TECHNOLOGIES,
        **options,
    ) -> "SilverLoad":
        """Load the sources' JSON files as they land. `options` are passed to `from_archive`."""
        return cls.from_archive(
            landing.stream([source.folder for source in sources]),
            folder,
            sources,
            **options,
        )

    @classmethod
    def from_archive(
        cls,
        files: DataFrame,
        folder: str,
        sources: Sequence[Source] = TECHNOLOGIES,
        columns: Sequence[str] = SILVER_COLUMNS,
        proposal: StructType | None = None,
    ) -> "SilverLoad":
        """Load from a stream with one row per JSON file and the `landed_files` schema.

        Corrupt files and rejected posts are quarantined with their raw content. If a proposed schema is passed
        as `proposal`, its undeclared fields are also stored, in the `extra` column.
        """
        lineage_columns = [
            name for name in files.columns if name not in ("body", "landed_at")
        ]
        files = tag_folders(files, sources)
        extra_columns = extract_extra_fields("post", proposal)
        columns = (*columns, *extra_columns)
        versions = flatten(
            split_into_posts(files).select("*", *extract_typed_fields("post"))
        ).withColumns(extra_columns)
        validated = (
            versions.filter(is_post_or_corrupt_file())
            .withColumn("precedence", F.col("file_id"))
            .withColumn(
                "reason",
                F.when(F.col("status") == "corrupt", "corrupt_file").otherwise(
                    rejection_reason()
                ),
            )
            .withColumn(
                "content",
                F.expr(
                    "CASE WHEN reason IS NOT NULL THEN coalesce(to_json(post), body) END"
                ),
            )
        )
        return cls(
            validated.select(
                *columns, *ORDERING_COLUMNS, "reason", *lineage_columns, "content"
            ),
            folder,
            columns,
        )

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            materialize_cache(batch_df)
            self.silver.merge(batch_df, batch)


def load_silver(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    columns: Sequence[str] = SILVER_COLUMNS,
) -> SilverTable:
    """Incrementally load unprocessed `raw_posts` files into the silver table under `folder`."""
    load = SilverLoad.from_rows(
        stream_table(spark, data_dir, "raw_posts"), f"{folder}/silver", columns=columns
    )
    load.catch_up()
    return load.silver


@job
def silver_load_from_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load both technologies' landed files exactly once into a single table of the latest post versions.

    Archived files are restored to a landing zone and streamed from there. Rows with the same id are deduplicated by
    latest landing time, then highest file id. Corrupt files and posts with missing keys are quarantined.
    """
    return _load_files(
        spark, data_dir, out_dir or new_folder(spark), TECHNOLOGIES, SILVER_COLUMNS
    )


@job
def single_topic_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load one hashtag's landed files, running the silver load with a single source and no reply column."""
    return _load_files(
        spark, data_dir, out_dir or new_folder(spark), [HASHTAG], SINGLE_TOPIC_COLUMNS
    )


@job
def silver_upsert_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the stream of typed post versions into the silver table. A rerun reads only new files.

    The result equals `current_posts` regardless of how the rows are batched, because a late-arriving older version
    never overwrites a newer one.
    """
    return load_silver(spark, data_dir, out_dir or new_folder(spark)).posts()


@job
def search_to_silver_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the technologies' search results directly into a silver table, bypassing the landing zone.

    Unlike the poller, this also captures posts that are indexed after newer ones.
    """
    source_folders = {source.folder for source in TECHNOLOGIES}
    searches = [
        search
        for search in read_searches(spark, data_dir)
        if search.name in source_folders
    ]
    matched_posts = find_posts(stream_table(spark, data_dir, "feed_posts"), searches)
    load = SilverLoad.from_rows(
        matched_posts.withColumn("landed_at", F.current_timestamp()),
        out_dir or new_folder(spark),
    )
    load.catch_up()
    return load.silver.posts()


def _load_files(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    sources: Sequence[Source],
    columns: Sequence[str],
) -> DataFrame:
    landing = LandingZone(spark, f"{folder}/landing")
    landing.restore(tag_folders(read_table(spark, data_dir, "landed_files"), sources))
    load = SilverLoad.from_files(landing, f"{folder}/silver", sources, columns=columns)
    load.catch_up()
    return load.silver.posts()
