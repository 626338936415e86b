"""Join posts to the author records that land shortly afterwards in the same poll run."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzloom.catalog import job
from buzzloom.functions.times import time_bucket
from buzzloom.operators.joins import look_up
from buzzloom.operators.ranking import first_per_key
from buzzloom.sources.tables import read_table, stream_table
from buzzloom.storage.table import Batch, KeyedTable, Table, by_hour
from buzzloom.storage.workspace import new_folder
from buzzloom.streaming.stream_job import StreamJob, cached

_POST_COLUMNS = ("query_name", "id", "landed_at", "author_id")
_AUTHOR_COLUMNS = ("page_id", "username", "followers_count")
_MIN_TIME_SENTINEL = -(2**62)


class AuthorPairing(StreamJob):
    """Runs a forward as-of join between independently advancing streams of posts and pages.

    Each post is matched to the first record of its author that lands in the same folder within `tolerance_seconds`.
    A post is emitted once both streams have passed that window, and an author record is evicted once no post can
    match it. All other rows are buffered in the `waiting` state table. Spark's built-in stream-stream join would
    match every post of an active author with every author record, and would never emit the final posts.

    Rows that arrive out of `landed_at` order may match evicted state. Their time range is then reprocessed using
    `read_archive`, a function that returns all posts and pages received so far.
    """

    _SCHEMA = (
        "query_name STRING, id STRING, landed_at TIMESTAMP, author_id STRING, "
        "page_id BIGINT, username STRING, followers_count BIGINT"
    )

    def __init__(
        self,
        posts: DataFrame,
        pages: DataFrame,
        read_archive: Callable[[], tuple[DataFrame, DataFrame]],
        folder: str,
        tolerance_seconds: int = 2,
    ):
        super().__init__(_union_posts_and_authors(posts, pages), folder)
        self._archive = read_archive
        self._tolerance_seconds = tolerance_seconds
        comment = "Landed posts with their author as landed"
        self.table = KeyedTable(
            self.spark,
            f"{folder}/table",
            self._SCHEMA,
            comment,
            _POST_COLUMNS[:3],
            by_hour("landed_at"),
        )
        self.waiting = Table(
            self.spark,
            f"{folder}/waiting",
            self.stream.schema,
            "Rows that may yet find a partner",
        )

    @classmethod
    def from_tables(
        cls, spark: SparkSession, data_dir: str, folder: str
    ) -> "AuthorPairing":
        def read_inputs(
            reader: Callable[..., DataFrame],
        ) -> tuple[DataFrame, DataFrame]:
            return reader(spark, data_dir, "raw_posts"), reader(
                spark, data_dir, "landed_includes"
            )

        return cls(*read_inputs(stream_table), lambda: read_inputs(read_table), folder)

    def pairs(self) -> DataFrame:
        """Return the stored join results plus the buffered posts with their provisional matches."""
        provisional = self._paired(self.waiting.read(), F.lit(True))
        existing = self.table.lookup(provisional.select(self.table.keys))
        return self.table.read().unionByName(
            provisional.join(existing, self.table.keys, "left_anti")
        )

    def process(self, df: DataFrame, batch: Batch) -> None:
        tolerance_micros = self._tolerance_seconds * 1_000_000
        landed_micros = F.unix_micros("landed_at")
        is_post = F.col("page_id").isNull()
        is_new = F.col("is_new")
        # Earliest landing time of any post that this row can affect.
        affected_from = F.when(is_post, landed_micros).otherwise(
            landed_micros - tolerance_micros
        )

        def compute_watermark(condition: Column) -> Column:
            watermarks = (
                F.coalesce(
                    F.max(F.when(condition & side, affected_from)),
                    F.lit(_MIN_TIME_SENTINEL),
                )
                for side in (is_post, ~is_post)
            )
            return F.least(*watermarks)

        state_df = self.waiting.read().withColumn("is_new", F.lit(False))
        with cached(df.withColumn("is_new", F.lit(True)).unionByName(state_df)) as df:
            agg_exprs = (
                compute_watermark(~is_new),
                compute_watermark(F.lit(True)),
                F.min(F.when(is_new, affected_from)),
            )
            prev_watermark, watermark, earliest = df.agg(*agg_exprs).first()
            joined = self._paired(
                df, landed_micros.between(prev_watermark, watermark - 1)
            )
            if earliest is not None and earliest < prev_watermark:
                latest = min(
                    df.filter(is_new & (affected_from < prev_watermark))
                    .agg(F.max(landed_micros))
                    .first()[0],
                    prev_watermark - 1,
                )
                replay_range = (
                    F.timestamp_micros(F.lit(micros))
                    for micros in (earliest, latest + tolerance_micros)
                )
                archived = _union_posts_and_authors(*self._archive()).filter(
                    F.col("landed_at").between(*replay_range)
                )
                joined = joined.union(self._paired(archived, landed_micros <= latest))

            # Write the output before the state, so a failure in between leaves the old state intact for the retry.
            self.table.put(joined, batch)
            if watermark > prev_watermark:
                self.waiting.replace(df.filter(landed_micros >= watermark), batch)
            else:
                self.waiting.append(
                    df.filter(is_new & (landed_micros >= watermark)), batch
                )

    def _paired(self, df: DataFrame, post_filter: Column) -> DataFrame:
        """Join the posts that satisfy `post_filter` to their matching author records.

        Author records are deduplicated per landing time and grouped into the one-second buckets in which a
        matching post could have landed, so each post joins to a single short candidate list.
        """
        author_keys = ["query_name", "author_id"]
        bucket = time_bucket("landed_at", 1)
        authors = df.filter("page_id IS NOT NULL AND author_id IS NOT NULL")
        candidates = (
            first_per_key(authors, [*author_keys, "landed_at"], ["page_id", "position"])
            .withColumn(
                "second",
                F.explode(F.sequence(bucket - self._tolerance_seconds, bucket)),
            )
            .groupBy(*author_keys, "second")
            .agg(
                F.collect_list(
                    F.struct(F.unix_micros("landed_at").alias("time"), *_AUTHOR_COLUMNS)
                ).alias("candidates")
            )
        )
        posts = (
            df.filter(F.col("page_id").isNull() & post_filter)
            .select(*_POST_COLUMNS)
            .distinct()
        )
        window_start = F.unix_micros("landed_at")
        window_end = window_start + self._tolerance_seconds * 1_000_000
        first_match = F.array_min(
            F.filter(
                "candidates",
                lambda author: author["time"].between(window_start, window_end),
            )
        )
        return (
            look_up(
                posts.withColumn("second", bucket), candidates, [*author_keys, "second"]
            )
            .withColumn("partner", first_match)
            .select(*_POST_COLUMNS, *(f"partner.{name}" for name in _AUTHOR_COLUMNS))
        )


@job
def includes_join_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join each landed post to its author record from the same poll run.

    Posts and authors land in separate files, up to two seconds apart. Returns one row per distinct landed post,
    across all folders. The author columns are null if no author record landed within that window.
    """
    pairing = AuthorPairing.from_tables(spark, data_dir, out_dir or new_folder(spark))
    pairing.catch_up()
    return pairing.pairs()


def _union_posts_and_authors(posts: DataFrame, pages: DataFrame) -> DataFrame:
    """Union the posts with the author records exploded from the pages. Post rows have a null `page_id`."""
    page_columns = ("query_name", "landed_at", "page_id")
    authors = pages.select(
        *page_columns, F.posexplode_outer("users").alias("position", "user")
    ).selectExpr(
        *page_columns,
        "position",
        "user.id AS author_id",
        "user.username",
        "user.public_metrics.followers_count",
    )
    return posts.select(*_POST_COLUMNS).unionByName(authors, allowMissingColumns=True)
