"""Write rows to explicitly named files, which Spark's writers do not support.

Executors stream rows into each file, so no file has to fit in memory. Files are written atomically and existing
files are skipped, so tasks are safe to retry.
"""

import posixpath
import uuid
import warnings
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buzzloom.storage.files import HadoopFileSystem, staging_folder


def write_named_files(files_df: DataFrame, root: str) -> None:
    """Write each row's `body` to its `path` under `root`. Consecutive rows with the same path become its lines."""
    hadoop_fs = HadoopFileSystem(files_df.sparkSession, root)
    root_uri = hadoop_fs.uri(root)
    try:
        _arrow_file_system(root_uri)
    except (OSError, pa.ArrowException):
        warnings.warn(
            f"Arrow cannot open {root_uri}, so its files are renamed into place one by one",
            stacklevel=2,
        )
        _write_and_rename(files_df, hadoop_fs, root)
    else:
        _write_in_place(files_df, root_uri)


def write_lines(lines_df: DataFrame, root: str) -> None:
    """Write one file per `path`, with one `body` per line, ordered by `position`."""
    write_named_files(
        lines_df.repartition("path").sortWithinPartitions("path", "position"), root
    )


def write_json_arrays(elements_df: DataFrame, root: str) -> None:
    """Write one JSON array per `path`, with one `json` element per line, ordered by `position`."""
    file_window = Window.partitionBy("path").orderBy("position")
    prefix = F.when(F.row_number().over(file_window) == 1, "[").otherwise(",")
    suffix = F.when(F.lead("position").over(file_window).isNull(), "]").otherwise("")
    lines_df = elements_df.select(
        "path", "position", F.concat(prefix, "json", suffix).alias("body")
    )
    write_named_files(lines_df.sortWithinPartitions("path", "position"), root)


def _arrow_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path."""
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + location.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )


def _write_in_place(files_df: DataFrame, root_uri: str) -> None:
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, base_path = _arrow_file_system(root_uri)
        rows = (
            row
            for batch in batches
            for row in zip(batch["path"].to_pylist(), batch["body"])
        )
        for path, lines in groupby(rows, itemgetter(0)):
            _write_file(
                arrow_fs, f"{base_path}/{path}", (body.as_buffer() for _, body in lines)
            )
        return iter(())

    files_df.select("path", "body").mapInArrow(
        write_partition, "path STRING"
    ).write.format("noop").mode("append").save()


def _write_and_rename(
    files_df: DataFrame, hadoop_fs: HadoopFileSystem, root: str
) -> None:
    """Slower fallback for storage that only Hadoop can access. Spark adds a trailing newline to each file."""
    staging_dir = staging_folder(root)
    files_df.select("path", "body").write.partitionBy("path").text(staging_dir)
    for staged_file in hadoop_fs.walk(staging_dir):
        _, partition_prefix, escaped_path = posixpath.basename(
            posixpath.dirname(staged_file)
        ).partition("path=")
        if partition_prefix:
            with suppress(FileExistsError):
                hadoop_fs.publish(staged_file, f"{root}/{unquote(escaped_path)}")


def _write_file(arrow_fs: fs.FileSystem, path: str, lines: Iterable[pa.Buffer]) -> None:
    if arrow_fs.get_file_info(path).is_file:
        return
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    arrow_fs.create_dir(folder)
    with arrow_fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 16
    ) as stream:
        for index, line in enumerate(lines):
            stream.write(b"\n" if index else b"")
            stream.write(line)
    arrow_fs.move(temp_path, path)
