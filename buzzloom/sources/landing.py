"""The landing zone: raw JSON as it was fetched, one folder per search.

    <root>/<query_name>/data/<yyyyMMdd_HHmmss>.<microseconds>_<file_id>.json       array of posts
    <root>/<query_name>/includes/<the same name>                                   array of includes (users, places)

File names contain the UTC landing time and an id, so files landed in the same second never collide.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzloom.functions.post_json import parse_object_array
from buzzloom.functions.times import format_utc_timestamp
from buzzloom.session import set_default
from buzzloom.sources.tables import file_stream
from buzzloom.storage.files import HadoopFileSystem
from buzzloom.storage.named_files import write_json_arrays, write_named_files

# Characters that are percent-encoded in a folder name: separators, glob syntax, control characters,
# and a leading dot or underscore, which would hide the folder from Spark.
_UNSAFE_CHARS_PATTERN = r"[%/\\:*?\[\]{},=\x00-\x1f]|^[._]"
_FILE_NAME_PATTERN = r"^(\d{8}_\d{6})(\.\d{6})?(?:_(-?\d+))?\.json$"

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
_TASKS_PER_CORE = 2


class LandingZone:
    """Reads and writes raw JSON files in the landing folders under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def land(self, fragments: DataFrame, kind: str = "data") -> None:
        """Write the `json` fragments as one array per `query_name`, `landed_at` and `file_id`, in `position` order."""
        write_json_arrays(fragments.withColumn("path", _file_path(kind)), self.root)

    def restore(self, archived_files: DataFrame) -> None:
        """Restore rows of the `landed_files` archive as files for reprocessing.

        Spark skips zero-byte files, so a null or empty body is written as a newline.
        """
        body = F.expr(r"coalesce(nullif(body, ''), '\n')")
        write_named_files(
            archived_files.withColumns({"body": body, "path": _file_path("data")}),
            self.root,
        )

    def read(self, kind: str = "data") -> DataFrame:
        """Read all landed files as a batch, with the same schema as `stream`."""
        pattern = f"{self.root}/*/{kind}"
        paths = (
            [pattern]
            if HadoopFileSystem(self.spark, self.root).any_match(pattern)
            else []
        )
        return _with_file_metadata(
            self.spark.read.load(paths, "binaryFile", _BINARY_FILE_SCHEMA)
        )

    def stream(
        self, folders: Sequence[str] | None = None, kind: str = "data"
    ) -> DataFrame:
        """Stream files from `folders` (all folders by default), reading each file once as it lands.

        Each row holds the file's `body` and metadata: `query_name`, `file_name`, `landed_at` and `file_id`.
        If a file does not follow the naming convention, `landed_at` falls back to its modification time.

        The landing zone has many small files, and by default Spark would use one listing task per file and read
        only a few files per task. Micro-batch size is capped per core, so a few tasks per core suffice for both.
        """
        num_tasks = _TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism
        set_default(
            self.spark,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
            num_tasks,
        )
        pattern = (
            "*" if folders is None else "{" + ",".join(map(folder_name, folders)) + "}"
        )
        files = file_stream(self.spark).load(
            f"{self.root}/{pattern}/{kind}", "binaryFile", _BINARY_FILE_SCHEMA
        )
        return _with_file_metadata(files).coalesce(num_tasks)


def split_into_posts(files: DataFrame) -> DataFrame:
    """Explode each file into one row per post, with the `post` as VARIANT and its zero-based `position`.

    A file without posts yields one row with a null post. `status` is 'ok', 'empty', or 'corrupt' if the
    body is not a single complete JSON array of objects. Only corrupt files keep their `body`. For duplicate
    JSON keys, the last value is used.
    """
    set_default(files.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true")
    status = F.expr(
        "CASE WHEN posts IS NULL THEN 'corrupt' WHEN size(posts) = 0 THEN 'empty' ELSE 'ok' END"
    )
    return (
        files.withColumn("posts", parse_object_array("body"))
        .withColumns(
            {"status": status, "body": F.expr("CASE WHEN posts IS NULL THEN body END")}
        )
        .select("*", F.posexplode_outer("posts").alias("position", "post"))
        .drop("posts")
    )


def is_post_or_corrupt_file() -> Column:
    """Return a predicate matching the `split_into_posts` rows that are posts or corrupt files.

    A filter on `status` alone would be pushed down below the explode, and every file would be parsed twice.
    """
    return F.expr("position IS NOT NULL OR status = 'corrupt'")


def folder_name(query_name: str) -> str:
    """Return the folder name for a search, percent-encoding characters that are unsafe in a path."""
    return re.sub(
        _UNSAFE_CHARS_PATTERN, lambda match: f"%{ord(match.group()):02X}", query_name
    )


def folder_column() -> Column:
    """Return an expression that applies the `folder_name` encoding to the `query_name` column."""

    def encode_char(char: Column, index: Column) -> Column:
        match_input = F.when(index == 0, char).otherwise(F.concat(F.lit("a"), char))
        return F.when(
            match_input.rlike(_UNSAFE_CHARS_PATTERN),
            F.format_string("%%%02X", F.ascii(char)),
        ).otherwise(char)

    return F.array_join(F.transform(F.split("query_name", ""), encode_char), "")


def query_name_from_path(depth: int) -> Column:
    """Extract `query_name` from the folder `depth` levels above a row's source file."""

    def percent_decode(text: Column) -> Column:
        return F.coalesce(
            F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text
        )

    # Decode twice: the path is URL-encoded on top of the folder name's own percent-encoding.
    return percent_decode(
        percent_decode(F.expr(f"split_part(_metadata.file_path, '/', {-depth - 1})"))
    ).alias("query_name")


def _file_path(kind: str) -> Column:
    micros = F.pmod(F.unix_micros("landed_at"), 1_000_000)
    return F.format_string(
        f"%s/{kind}/%s.%06d_%d.json",
        folder_column(),
        format_utc_timestamp("landed_at"),
        micros,
        "file_id",
    )


def _with_file_metadata(files: DataFrame) -> DataFrame:
    def extract_group_sql(group: int) -> str:
        return f"regexp_extract(_metadata.file_name, r'{_FILE_NAME_PATTERN}', {group})"

    timestamp_sql = f"try_to_timestamp(concat({extract_group_sql(1)}, {extract_group_sql(2)}, 'Z'), 'yyyyMMdd_HHmmss[.SSSSSS]X')"
    return files.select(
        query_name_from_path(depth=2),
        "_metadata.file_name",
        F.expr(
            f"coalesce({timestamp_sql}, _metadata.file_modification_time) AS landed_at"
        ),
        F.expr(f"TRY_CAST({extract_group_sql(3)} AS BIGINT) AS file_id"),
        F.col("content").cast("string").alias("body"),
    )
