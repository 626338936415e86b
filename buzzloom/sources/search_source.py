"""The search service as a paginated source for batch and streaming reads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzloom.functions.posts import to_numeric_id
from buzzloom.functions.search import Search
from buzzloom.operators.joins import null_safe_anti_join
from buzzloom.schemas import POST_FIELDS
from buzzloom.sources.search_service import (
    find_posts,
    paginate,
    get_high_water_marks,
    advance_high_water_marks,
)
from buzzloom.sources.tables import read_table, stream_table
from buzzloom.storage.table import Batch, Table
from buzzloom.storage.workspace import materialize
from buzzloom.streaming.stream_job import StreamJob


class SearchSource:
    """Reads each search's posts above its high-water mark, newest first, as one row per page of up to 100.

    A page has `query_name`, a one-based `page_no`, `result_count`, `newest_id`, `oldest_id`, `has_next`, and `data`
    with the requested post `fields`. A search without new posts yields one empty page. The feed is read by a native
    Spark scan with column pruning and predicate pushdown, and each task holds at most a range of a search's pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        searches: Sequence[Search],
        fields: Sequence[str] = tuple(POST_FIELDS),
    ):
        if unknown_fields := [name for name in fields if name not in POST_FIELDS]:
            raise ValueError(f"unknown post fields: {', '.join(unknown_fields)}")
        self._spark, self._data_dir = spark, data_dir
        self.searches = list(searches)
        self._fields = list(dict.fromkeys(["id", *fields]))

    @property
    def schema(self) -> str:
        post_schema = ", ".join(f"{name} {POST_FIELDS[name]}" for name in self._fields)
        return (
            "query_name STRING, page_no INT, result_count INT, newest_id STRING, oldest_id STRING, has_next BOOLEAN, "
            f"data ARRAY<STRUCT<{post_schema}>>"
        )

    def read(self) -> DataFrame:
        """Read result pages from the current feed as a batch."""
        return self.pages(
            read_table(self._spark, self._data_dir, "feed_posts"), self.searches
        )

    def read_stream(self, folder: str) -> "PageStream":
        """Create a stream of result pages. The pages and high-water marks are stored under `folder`."""
        return PageStream(
            self, stream_table(self._spark, self._data_dir, "feed_posts"), folder
        )

    def pages(
        self,
        feed: DataFrame,
        searches: Sequence[Search],
        delivered_keys: DataFrame | None = None,
    ) -> DataFrame:
        """Build result pages from `feed`, excluding posts whose (`query_name`, `id`) is in `delivered_keys`."""
        matches = find_posts(feed, searches).select("query_name", *self._fields)
        posts = paginate(
            materialize(
                matches
                if delivered_keys is None
                else null_safe_anti_join(matches, delivered_keys)
            ),
            ["query_name"],
        )
        first_pages = get_high_water_marks(feed.sparkSession, searches).selectExpr(
            "query_name", "1 AS page_no"
        )
        entry = F.when(
            F.isnotnull("id"),
            F.struct("position", F.struct(*self._fields).alias("post")),
        )
        return (
            posts.unionByName(first_pages, allowMissingColumns=True)
            .groupBy("query_name", "page_no")
            .agg(
                F.count("id").cast("int").alias("result_count"),
                F.max(to_numeric_id("id")).cast("string").alias("newest_id"),
                F.min(to_numeric_id("id")).cast("string").alias("oldest_id"),
                F.expr("NOT coalesce(bool_or(is_last), true) AS has_next"),
                F.sort_array(F.collect_list(entry))["post"].alias("data"),
            )
        )


class PageStream(StreamJob):
    """Appends the pages of each micro-batch to `table`, which consumers stream with `table.changes()`.

    Micro-batches arrive in file order, not id order, so a search's high-water mark advances to the latest delivered
    id only after `catch_up` has drained the backlog. Until then, every match above the mark is delivered exactly
    once, including across restarts and in streams launched with `start`.
    """

    def __init__(self, source: SearchSource, feed: DataFrame, folder: str):
        super().__init__(feed, folder)
        self._source = source
        self.table = Table(
            self.spark,
            f"{folder}/table",
            source.schema,
            "The pages that the searches delivered",
        )
        self.marks = Table(
            self.spark,
            f"{folder}/marks",
            "query_name STRING, since_id STRING",
            "Each search's mark",
        )

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        searches = advance_high_water_marks(self._source.searches, self.marks.read())
        min_id = batch_df.agg(F.min(to_numeric_id("id"))).first()[0]
        overlapping_pages = self.table.read().filter(
            to_numeric_id("newest_id") >= F.lit(min_id)
        )
        delivered_keys = overlapping_pages.select(
            "query_name", F.explode("data.id").alias("id")
        )
        self.table.append(
            self._source.pages(batch_df, searches, delivered_keys).filter(
                "result_count > 0"
            ),
            batch,
        )

    def catch_up(self) -> None:
        super().catch_up()
        max_ids = (
            self.table.read()
            .groupBy("query_name")
            .agg(F.max(to_numeric_id("newest_id")).cast("string").alias("id"))
        )
        searches = advance_high_water_marks(
            advance_high_water_marks(self._source.searches, self.marks.read()), max_ids
        )
        self.marks.replace(
            get_high_water_marks(self.spark, searches),
            Batch("pages", self.table.version),
        )
