"""Ingest landed JSON into a typed table with automatic schema evolution."""

import json
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from buzzloom.catalog import job
from buzzloom.functions.growing_schema import misfits, cast_variant, merge_field
from buzzloom.plans.file_quality import DATA_TYPE, extract_field_occurrences
from buzzloom.schemas import POST_SCHEMA
from buzzloom.session import run_concurrently
from buzzloom.sources.landing import (
    LandingZone,
    is_post_or_corrupt_file,
    split_into_posts,
)
from buzzloom.sources.tables import read_table
from buzzloom.storage.files import HadoopFileSystem
from buzzloom.storage.table import Batch, Table, open_table
from buzzloom.storage.workspace import new_folder
from buzzloom.streaming.stream_job import StreamJob, cached

_FILE_METADATA_SCHEMA = "file_id BIGINT, query_name STRING, file_name STRING"
_TABLE_COMMENT = "Every landed post, with all fields that had been seen by then"


class SchemaEvolutionIngest(StreamJob):
    """Appends each post from a stream of landed files as a `post` struct, adding new fields at any nesting depth.

    Each schema version is written to its own sub-table under `table/`. Older sub-tables are read with the latest
    schema, so no data is reloaded. A new field gets the most common type among its first values, while declared
    fields keep their types. Type mismatches are written to `misfits` and corrupt files to `quarantine`.
    """

    def __init__(self, files: DataFrame, folder: str):
        super().__init__(
            split_into_posts(files).filter(is_post_or_corrupt_file()), folder
        )
        self._files = HadoopFileSystem(self.spark, folder)
        mismatch_schema = (
            f"{_FILE_METADATA_SCHEMA}, position INT, path STRING, value STRING"
        )
        self.misfits = Table(
            self.spark,
            f"{folder}/misfits",
            mismatch_schema,
            "Values that do not fit their field's type",
        )
        self.quarantine = Table(
            self.spark,
            f"{folder}/quarantine",
            f"{_FILE_METADATA_SCHEMA}, body STRING",
            "Corrupt files",
        )
        Table(
            self.spark,
            f"{folder}/table/0",
            f"{_FILE_METADATA_SCHEMA}, position INT, post STRUCT<{POST_SCHEMA}>",
            _TABLE_COMMENT,
        )

    def posts(self) -> DataFrame:
        """Return all stored rows with the latest schema. A field is null in rows written before it was added."""
        tables = list(self._parts())
        return reduce(
            DataFrame.union,
            (table.read().to(tables[-1].schema) for table in reversed(tables)),
        )

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            posts = batch_df.filter("position IS NOT NULL")
            target_table = self._part_for(posts)
            post_schema = target_table.schema["post"].dataType
            declared_schema = StructType.fromDDL(POST_SCHEMA)
            run_concurrently(
                batch_df.sparkSession,
                lambda: target_table.append(
                    posts.withColumn(
                        "post", cast_variant("post", post_schema, declared_schema)
                    ),
                    batch,
                ),
                lambda: self.misfits.append(
                    posts.select("*", F.inline(misfits("post", post_schema))), batch
                ),
                lambda: self.quarantine.append(
                    batch_df.filter("position IS NULL"), batch
                ),
            )

    def _parts(self) -> Iterator[Table]:
        paths = (
            f"{self.folder}/table/{version}"
            for version in self._files.numbered(f"{self.folder}/table")
        )
        return (
            open_table(self.spark, path)
            for path in paths
            if self._files.exists(f"{path}/_table.json")
        )

    def _part_for(self, posts: DataFrame) -> Table:
        """Return the latest sub-table, or create one with an evolved schema if the posts have new fields."""
        *older_tables, latest_table = self._parts()
        field_counts = (
            extract_field_occurrences(posts, [])
            .groupBy("steps", F.expr(DATA_TYPE))
            .agg(F.sum("posts").alias("posts"))
        )
        evolved_schema = current_schema = latest_table.schema["post"].dataType
        declared_schema = StructType.fromDDL(POST_SCHEMA)
        for field_path, data_type, _ in sorted(
            field_counts.collect(), key=lambda row: (-row["posts"], row)
        ):
            if (
                merge_field(declared_schema, json.loads(field_path), StringType())
                != declared_schema
            ):
                evolved_schema = merge_field(
                    evolved_schema, json.loads(field_path), DataType.fromDDL(data_type)
                )
        if evolved_schema == current_schema:
            return latest_table
        table_schema = latest_table.schema[:-1].add("post", evolved_schema)
        return Table(
            self.spark,
            f"{self.folder}/table/{len(older_tables) + 1}",
            table_schema,
            _TABLE_COMMENT,
        )


@job
def schema_evolution_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    restart_at: datetime = datetime(2024, 2, 19, tzinfo=UTC),
) -> DataFrame:
    """Ingest landed files from all folders, adding new fields to the schema without a full refresh.

    Files that landed before `restart_at` are ingested first, then a new ingest resumes with the rest. Returns each
    stored post with a selection of undeclared fields, which are null until they appear in a file.
    """
    folder = out_dir or new_folder(spark)
    landing = LandingZone(spark, f"{folder}/landing")
    is_before_restart = F.col("landed_at") < restart_at
    for file_filter in (is_before_restart, ~is_before_restart):
        landing.restore(read_table(spark, data_dir, "landed_files").filter(file_filter))
        ingest = SchemaEvolutionIngest(landing.stream(), f"{folder}/posts")
        ingest.catch_up()
    posts = ingest.posts()

    def get_field_or_null(path: str, target_type: str) -> Column:
        data_type = posts.schema["post"].dataType
        for key in path.split("."):
            data_type = (
                data_type.elementType if isinstance(data_type, ArrayType) else data_type
            )
            if not isinstance(data_type, StructType) or key not in data_type.names:
                return F.lit(None).cast(target_type)
            data_type = data_type[key].dataType
        return F.try_variant_get(
            F.to_variant_object(F.array(f"post.{path}")), "$[0]", target_type
        )

    return posts.select(
        "file_id",
        "query_name",
        "post.id",
        get_field_or_null("source", "string").alias("source"),
        "post.public_metrics.like_count",
        get_field_or_null("public_metrics.bookmark_count", "bigint").alias(
            "bookmark_count"
        ),
        get_field_or_null("edit_controls.edits_remaining", "bigint").alias(
            "edits_remaining"
        ),
        get_field_or_null("attachments.media_keys", "array<string>").alias(
            "media_keys"
        ),
        get_field_or_null("withheld.country_codes", "array<string>").alias(
            "country_codes"
        ),
        get_field_or_null("geo.coordinates.coordinates", "array<double>").alias(
            "coordinates"
        ),
        get_field_or_null("context_annotations.entity.name", "array<string>").alias(
            "annotations"
        ),
    )
