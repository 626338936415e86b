"""Search service backed by the feed tables: post matching, pagination, and user and place expansions."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzloom.functions.posts import to_numeric_id, is_repost
from buzzloom.functions.search import Search
from buzzloom.functions.times import ISO_TIMESTAMP_OPTIONS
from buzzloom.operators.joins import look_up
from buzzloom.operators.ordered import with_window_columns, next_row, position
from buzzloom.schemas import INCLUDES_SCHEMA, POST_SCHEMA
from buzzloom.sources.landing import LandingZone
from buzzloom.sources.tables import read_table, read_table_with_extra_fields

PAGE_SIZE = 100

_SEARCHES_PER_SCAN = 100
_MAX_ID_DIGITS = 19


@dataclass(frozen=True)
class SearchService:
    """Searchable posts and the users and places they reference."""

    posts: DataFrame
    users: DataFrame
    places: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "SearchService":
        lookup_tables = (
            read_table(spark, data_dir, name) for name in ("feed_users", "feed_places")
        )
        return cls(
            read_table_with_extra_fields(spark, data_dir, "feed_posts"), *lookup_tables
        )

    def find(self, searches: Sequence[Search]) -> DataFrame:
        return find_posts(self.posts, searches)

    def data_pieces(self, pages: DataFrame, fetch_keys: Sequence[str]) -> DataFrame:
        """Serialize each page's full posts as comma-separated `json`, newest first. `position` is the page number."""
        post_json = F.to_json(
            F.struct(
                *(f"`{name}`" for name in self.posts.columns if name != "indexed_at")
            ),
            ISO_TIMESTAMP_OPTIONS,
        )
        sorted_posts = F.sort_array(
            F.collect_list(F.struct("position", post_json.alias("json")))
        )
        return _aggregate_page_json(
            pages, fetch_keys, F.array_join(sorted_posts["json"], ",")
        )

    def includes_pieces(self, pages: DataFrame, fetch_keys: Sequence[str]) -> DataFrame:
        """Serialize each page's authors and places as one `json` object. `position` is the page number."""
        users = self.users.select(
            F.col("id").alias("author_id"), F.struct("*").alias("user")
        )
        places = self.places.select(
            F.col("id").alias("place_id"), F.struct("*").alias("place")
        )
        expanded = pages.select(
            *fetch_keys, "page_no", "id", "author_id", "geo.place_id"
        )
        for lookup_table, join_key in ((users, "author_id"), (places, "place_id")):
            expanded = look_up(expanded, lookup_table, [join_key], spread_nulls_by="id")
        includes = F.struct(
            *(
                F.sort_array(F.collect_set(name)).alias(f"{name}s")
                for name in ("user", "place")
            )
        )
        return _aggregate_page_json(
            expanded, fetch_keys, F.to_json(includes, ISO_TIMESTAMP_OPTIONS)
        )


def find_posts(feed: DataFrame, searches: Sequence[Search]) -> DataFrame:
    """Return each search's matching posts above its high-water mark, tagged with `query_name`. Excludes reposts.

    Each scan of the feed evaluates many searches without a shuffle. Searches with a maximum-length `since_id` are
    scanned separately: no id is longer, so a greater id is also lexicographically greater, and Parquet predicate
    pushdown can skip older posts.
    """
    originals = feed.filter(~is_repost()).withColumn("_lowered", F.lower("text"))

    def scan(posts: DataFrame, chunk: Sequence[Search]) -> DataFrame:
        query_names = F.array(
            *(F.when(search.finds(F.col("_lowered")), search.name) for search in chunk)
        )
        exploded = posts.withColumn(
            "query_name", F.explode(query_names.cast("array<string>"))
        )
        return exploded.filter("query_name IS NOT NULL").drop("_lowered")

    def split_into_chunks(items: list[Search]) -> list[list[Search]]:
        return [
            items[start : start + _SEARCHES_PER_SCAN]
            for start in range(0, len(items), _SEARCHES_PER_SCAN)
        ]

    pushdown_searches = [
        search for search in searches if len(search.since_id or "") == _MAX_ID_DIGITS
    ]
    full_scan_searches = [
        search for search in searches if len(search.since_id or "") != _MAX_ID_DIGITS
    ]
    scans = [
        scan(originals.filter(F.col("id") > min(s.since_id for s in chunk)), chunk)
        for chunk in split_into_chunks(pushdown_searches)
    ]
    scans += [scan(originals, chunk) for chunk in split_into_chunks(full_scan_searches)]
    return reduce(DataFrame.union, scans or [scan(originals, [])])


def paginate(posts: DataFrame, fetch_keys: Sequence[str]) -> DataFrame:
    """Add a one-based `position` and `page_no`, plus `is_last`, ordering each fetch's posts newest first."""
    numbered = with_window_columns(
        posts,
        fetch_keys,
        [-to_numeric_id("id")],
        position=position(),
        older=next_row("id"),
    )
    page_no_sql = f"CAST((position - 1) DIV {PAGE_SIZE} + 1 AS INT) AS page_no"
    return numbered.selectExpr(
        *posts.columns, "position", page_no_sql, "older IS NULL AS is_last"
    )


def read_landed_pages(landing: LandingZone) -> DataFrame:
    """Read the posts landed by a poller, adding `page_no` and the `user` and `place` from that page's includes."""

    def read_array_elements(kind: str, element_schema: str) -> DataFrame:
        array = F.from_json(
            "body", f"ARRAY<STRUCT<{element_schema}>>", ISO_TIMESTAMP_OPTIONS
        )
        return landing.read(kind).select("query_name", "file_id", F.posexplode(array))

    def page_no_sql(page_index: str) -> str:
        return f"CAST({page_index} + 1 AS INT) AS page_no"

    posts = read_array_elements("data", POST_SCHEMA).selectExpr(
        "query_name", "file_id", page_no_sql(f"pos DIV {PAGE_SIZE}"), "col.*"
    )
    includes = read_array_elements("includes", INCLUDES_SCHEMA).selectExpr(
        "query_name", "file_id", page_no_sql("pos"), "col.*"
    )
    page_keys = ["query_name", "file_id", "page_no"]
    users = includes.select(*page_keys, F.explode("users").alias("user")).withColumn(
        "author_id", F.col("user.id")
    )
    places = includes.select(*page_keys, F.explode("places").alias("place")).withColumn(
        "place_id", F.col("place.id")
    )
    with_place_id = posts.withColumn("place_id", F.col("geo.place_id"))
    return with_place_id.join(users, [*page_keys, "author_id"], "left").join(
        places, [*page_keys, "place_id"], "left"
    )


def read_searches(
    spark: SparkSession, data_dir: str, query_name: str | None = None
) -> list[Search]:
    """Load the named search from `search_queries`, or all searches if no name is given.

    Searches are configuration, collected to the driver to become part of the scan's query plan.
    """
    table = read_table(spark, data_dir, "search_queries")
    rows = (
        table if query_name is None else table.filter(F.col("query_name") == query_name)
    ).collect()
    if query_name is not None and not rows:
        raise ValueError(f"there is no search named {query_name!r}")
    return [Search(*row) for row in rows]


def get_high_water_marks(spark: SparkSession, searches: Sequence[Search]) -> DataFrame:
    """Return the `query_name` and `since_id` of each search as a DataFrame."""
    columns = {
        "query_name": [search.name for search in searches],
        "since_id": [search.since_id for search in searches],
    }
    return spark.createDataFrame(
        pa.table(columns, pa.schema(dict.fromkeys(columns, pa.string())))
    )


def advance_high_water_marks(
    searches: Sequence[Search], post_ids: DataFrame
) -> list[Search]:
    """Return the searches with each `since_id` advanced to that search's maximum id in `post_ids`, if greater.

    `post_ids` must have two columns, in order: `query_name` and a post id.
    """
    current_marks = get_high_water_marks(post_ids.sparkSession, searches)
    candidate_marks = current_marks.union(
        post_ids.join(current_marks, "query_name", "left_semi")
    )
    max_id_by_query = dict(
        candidate_marks.groupBy("query_name")
        .agg(F.max(to_numeric_id("since_id")).cast("string"))
        .collect()
    )
    return [
        search._replace(since_id=max_id_by_query[search.name]) for search in searches
    ]


def _aggregate_page_json(
    pages: DataFrame, fetch_keys: Sequence[str], json_agg: Column
) -> DataFrame:
    return (
        pages.groupBy(*fetch_keys, "page_no")
        .agg(json_agg.alias("json"))
        .withColumnRenamed("page_no", "position")
    )
