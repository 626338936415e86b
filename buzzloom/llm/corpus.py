"""Shared utilities for corpus operators: reading documents, assigning keys, and staging intermediate results."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzloom.sources.tables import table_path
from buzzloom.storage.files import HadoopFileSystem
from buzzloom.storage.workspace import new_folder

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

# Broadcast threshold, checked against an actual row count. Assumes narrow, fixed-width rows.
MAX_BROADCAST_ROWS = 50_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scratch_folders: ContextVar[list[str]] = ContextVar("scratch_folders")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        table_path(data_dir, "documents")
    )


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def word_count() -> Column:
    """Count the words in `text`, delimited by ASCII whitespace."""
    return F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    name = unique_column_name(rows, "_fields")
    rows = rows.withColumn(name, struct_col)
    return rows.withColumns(
        {field: F.col(name)[field] for field in rows.schema[name].dataType.names}
    ).drop(name)


def apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator and return only the input columns. Extra columns keep their values regardless of name."""
    standard_columns = [field.split()[0] for field in DOCUMENTS_SCHEMA.split(", ")]
    aliases = [
        name if name in standard_columns else f"_extra_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return operator(docs.toDF(*aliases)).select(aliases).toDF(*docs.columns)


def write_table(rows: DataFrame, folder: str) -> None:
    """Write rows as Parquet to a new folder and have Spark clean up the shuffle files, which are no longer needed."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        rows.write.parquet(folder)


def stage(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back to truncate its lineage."""
    spark = rows.sparkSession
    folder = new_folder(spark)
    write_table(rows, folder)
    _scratch_folders.get([]).append(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def staged(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a step to `stage` its result and then delete its intermediate staged tables."""

    @wraps(step)
    def wrapper(*args) -> DataFrame:
        staged_folders: list[str] = []
        context_token = _scratch_folders.set(staged_folders)
        try:
            result = stage(step(*args))
        finally:
            _scratch_folders.reset(context_token)
        _scratch_folders.get([]).append(staged_folders.pop())
        for folder in staged_folders:
            HadoopFileSystem(result.sparkSession, folder).discard(folder)
        return result

    return wrapper


def broadcast_if_small(staged_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small staged DataFrame. Larger ones use a shuffle join, which splits skewed keys."""
    return (
        F.broadcast(staged_df) if staged_df.count() <= MAX_BROADCAST_ROWS else staged_df
    )


class Corpus:
    """Documents with a unique, non-null numeric `key` that increases in document order.

    Uses `doc_id` as the key if it qualifies. Otherwise each distinct document is assigned a surrogate key.
    """

    def __init__(self, docs: DataFrame):
        self.key = unique_column_name(docs, "_key")
        self._numbers = None
        if (
            docs.groupBy("doc_id")
            .count()
            .filter("doc_id IS NULL OR count > 1")
            .isEmpty()
        ):
            self.rows = docs.withColumn(self.key, F.col("doc_id").cast("long"))
        else:
            join_key = unique_column_name(docs, "_identity")
            natural_key = F.struct(
                F.isnull("doc_id").alias("last"),
                "doc_id",
                F.sha2("text", 256).alias("digest"),
            )
            sorted_df = (
                docs.select(natural_key.alias(join_key)).distinct().orderBy(join_key)
            )
            keys_df = stage(
                sorted_df.withColumn(self.key, F.monotonically_increasing_id())
            )
            self.rows = (
                docs.withColumn(join_key, natural_key)
                .join(keys_df, join_key)
                .drop(join_key)
            )
            self._numbers = keys_df.select(self.key, f"{join_key}.doc_id")
        self.texts = self.once_each(self.rows.select(self.key, "text")).toDF(
            "key", "text"
        )

    def once_each(self, rows: DataFrame) -> DataFrame:
        """Deduplicate `rows` on the document key column."""
        return rows if self._numbers is None else rows.dropDuplicates([self.key])

    def with_ids(self, rows: DataFrame, column: str) -> DataFrame:
        """Replace the keys in `column` with the corresponding document ids."""
        if self._numbers is None:
            return rows
        joined_df = rows.join(self._numbers.toDF(column, "_id"), column, "left")
        return joined_df.withColumn(column, F.col("_id")).select(rows.columns)

    def joined(self, results_df: DataFrame) -> tuple[DataFrame, Column]:
        """Left-join the input rows to `results_df` on `key`.

        Returns the joined DataFrame and a struct column of the results, which is null for unmatched rows. Pass the
        final DataFrame to `finished` to drop the temporary columns.
        """
        result_struct = F.struct(
            *(column for column in results_df.columns if column != "key")
        )
        packed_df = results_df.select(
            F.col("key").alias(self.key), result_struct.alias(self._found)
        )
        # The results grow with the corpus but are much smaller, so use a shuffle hash join to avoid sorting the texts.
        return self.rows.join(packed_df.hint("shuffle_hash"), self.key, "left"), F.col(
            self._found
        )

    def finished(self, rows: DataFrame) -> DataFrame:
        """Drop the temporary key and result columns."""
        return rows.drop(self.key, self._found)

    @property
    def _found(self) -> str:
        return unique_column_name(self.rows, "_found")


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
