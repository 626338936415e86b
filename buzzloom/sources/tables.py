"""Readers for the input tables at `<data_dir>/<name>.parquet`, each a Parquet file or a folder of them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from buzzloom.functions.posts import to_numeric_id
from buzzloom.operators.versions import get_latest_versions, post_versions
from buzzloom.schemas import INPUT_TABLES
from buzzloom.storage.files import HadoopFileSystem
from buzzloom.storage.generations import current_tables, latest_ready_generation

# Maximum micro-batch input size per cluster core.
BATCH_BYTES_PER_CORE = 256 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, like: str | None = None
) -> DataFrame:
    """Read an input table with its declared schema, or with the schema of the table named by `like`."""
    return spark.read.schema(INPUT_TABLES[like or name]).parquet(
        table_path(data_dir, name)
    )


def read_table_with_extra_fields(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read an input table with its declared fields first, followed by any undeclared fields at each nesting level."""
    inferred_df = spark.read.parquet(table_path(data_dir, name))
    return (
        read_table(spark, data_dir, name)
        .limit(0)
        .unionByName(inferred_df, allowMissingColumns=True)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    path = table_path(data_dir, name)
    if HadoopFileSystem(spark, path).is_file(path):
        # The streaming file source accepts a single file only as a glob pattern, hence the braces.
        path = table_path(data_dir, f"{{{name}}}")
    return file_stream(spark).schema(INPUT_TABLES[name]).parquet(path)


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that caps micro-batch size to fit the cluster and does not skip old files."""
    return spark.readStream.options(
        maxBytesPerTrigger=max_bytes_per_batch(spark), maxFileAge="36500d"
    )


def max_bytes_per_batch(spark: SparkSession) -> int:
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def read_stored_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    """Read a silver or gold table from the latest ready generation under `data_dir`, or return None if absent."""
    table = (
        current_tables(spark, data_dir).get(name)
        if latest_ready_generation(spark, data_dir)
        else None
    )
    return table and table.read()


def read_current_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest version of each post about the tracked technologies. Unused columns are pruned.

    Uses the stored silver table if `data_dir` has one, and otherwise derives the posts from `raw_posts`.
    """
    if (silver_posts := read_stored_table(spark, data_dir, "silver_posts")) is not None:
        return silver_posts.withColumn("pk_number", to_numeric_id("pk_id"))
    return get_latest_versions(post_versions(read_table(spark, data_dir, "raw_posts")))
