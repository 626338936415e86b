"""Real-time poller: incrementally fetches posts above each search's high-water mark.

A search's high-water mark after a run is the maximum id indexed by that time. Any number of pending
runs can therefore be computed from a single scan of the feed instead of sequentially.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buzzloom.catalog import job
from buzzloom.functions.posts import to_numeric_id
from buzzloom.functions.search import Search
from buzzloom.functions.times import SECONDS_PER_HOUR, time_bucket, format_utc_timestamp
from buzzloom.operators.joins import MAX_BROADCAST_KEYS, look_up
from buzzloom.session import run_concurrently
from buzzloom.sources.landing import LandingZone
from buzzloom.sources.search_service import (
    PAGE_SIZE,
    SearchService,
    paginate,
    read_landed_pages,
    get_high_water_marks,
    read_searches,
    advance_high_water_marks,
)
from buzzloom.sources.search_source import SearchSource
from buzzloom.sources.tables import read_table
from buzzloom.storage.table import Table
from buzzloom.storage.workspace import materialize, materialize_with_metrics, new_folder


class RunLog:
    """Log of completed poll runs under a landing root. Also stores the high-water marks."""

    _RUNS = (
        "run_id BIGINT, query_name STRING, fetched BIGINT, pages BIGINT, "
        "mark_before STRING, mark_after STRING, status STRING"
    )
    _MARKS = "query_name STRING, mark_after STRING"

    def __init__(self, spark: SparkSession, root: str):
        self.runs = Table(
            spark,
            f"{root}/_runs",
            self._RUNS,
            "Every poll run with what it fetched and its new mark",
        )
        self.rebuilt_marks = Table(
            spark, f"{root}/_marks", self._MARKS, "Marks rebuilt from landed posts"
        )

    def resume(self, searches: Sequence[Search]) -> list[Search]:
        """Return the searches with their high-water marks advanced to the stored values."""
        if not self.runs.version and not self.rebuilt_marks.version:
            return list(searches)
        logged_marks = self.runs.read().select("query_name", "mark_after")
        return advance_high_water_marks(
            searches, logged_marks.union(self.rebuilt_marks.read())
        )

    def pending(self, runs: DataFrame) -> DataFrame:
        """Return the runs that have not been logged yet."""
        return runs.join(self.runs.read(), "run_id", "left_anti")


def fetch_runs(
    matches: DataFrame, searches: Sequence[Search], runs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the fetched `matches`, tagged with `run_id` and `started_at`, and one log row per run.

    Each post is assigned to the first run that starts at or after its index time. That run fetches it unless an
    earlier run has advanced the high-water mark past it. Runs for searches not in `searches` are ignored.
    """
    run_window = Window.partitionBy("query_name").orderBy("started_at", "run_id")
    runs = runs.join(
        F.broadcast(get_high_water_marks(runs.sparkSession, searches)), "query_name"
    )
    hours = F.sequence(
        time_bucket(F.coalesce("after", "started_at"), SECONDS_PER_HOUR),
        time_bucket("started_at", SECONDS_PER_HOUR),
    )
    runs, metrics = materialize_with_metrics(
        runs.withColumn("after", F.lag("started_at").over(run_window)).withColumn(
            "hours", hours
        ),
        hours=F.zeroifnull(F.sum(F.size("hours"))),
        last=F.unix_micros(F.max("started_at")),
    )

    def join_runs(posts: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
        can_broadcast = metrics["hours"] <= MAX_BROADCAST_KEYS
        return (
            posts.join(F.broadcast(lookup), list(keys))
            if can_broadcast
            else look_up(posts, lookup, keys, "inner")
        )

    # Range join bucketed by hour: match each post to the runs whose interval (`after`, `started_at`] overlaps
    # its hour. The first run's interval has no lower bound.
    first_hours = runs.filter("after IS NULL").selectExpr(
        "query_name", "hours[0] AS first_hour"
    )
    buckets = runs.select(
        "query_name", "run_id", "after", "started_at", F.explode("hours").alias("hour")
    )
    indexed = matches.filter(
        F.col("indexed_at") <= F.timestamp_micros(F.lit(metrics["last"]).cast("long"))
    )
    hour = F.greatest(time_bucket("indexed_at", SECONDS_PER_HOUR), "first_hour")
    candidates = materialize(
        join_runs(
            join_runs(indexed, first_hours, "query_name").withColumn("hour", hour),
            buckets,
            "query_name",
            "hour",
        )
        .filter("indexed_at <= started_at AND (after IS NULL OR indexed_at > after)")
        .select(*matches.columns, "run_id", "started_at")
    )

    max_ids = candidates.groupBy("run_id").agg(
        F.max(to_numeric_id("id")).alias("newest")
    )
    run_marks = materialize(
        runs.join(max_ids, "run_id", "left")
        .withColumn(
            "mark_after",
            F.greatest(to_numeric_id("since_id"), F.max("newest").over(run_window)),
        )
        .withColumn(
            "mark_before",
            F.greatest(to_numeric_id("since_id"), F.lag("mark_after").over(run_window)),
        )
    )
    is_above_mark = F.col("mark_before").isNull() | (
        to_numeric_id("id") > F.col("mark_before")
    )
    fetched = join_runs(
        candidates, run_marks.select("run_id", "mark_before"), "run_id"
    ).filter(is_above_mark)

    count = F.zeroifnull("count")
    status = F.concat(
        F.when(count > 0, "Updated at ").otherwise("No update at "),
        format_utc_timestamp("started_at"),
    )
    log_rows = run_marks.join(
        fetched.groupBy("run_id").count(), "run_id", "left"
    ).select(
        "run_id",
        "query_name",
        count.alias("fetched"),
        F.ceil(count / PAGE_SIZE).alias("pages"),
        F.col("mark_before").cast("string"),
        F.col("mark_after").cast("string"),
        status.alias("status"),
    )
    return fetched.drop("mark_before"), log_rows


def poll(
    service: SearchService,
    landing: LandingZone,
    searches: Sequence[Search],
    runs: DataFrame,
) -> DataFrame:
    """Execute the pending runs, write the fetched posts to the landing zone, and return the new log rows.

    The log is written last and commits the high-water marks. If the call is interrupted before then, the next
    call recomputes the same runs and leaves files that have already landed unchanged.
    """
    run_log = RunLog(landing.spark, landing.root)
    searches = run_log.resume(searches)
    fetched, log_rows = fetch_runs(
        service.find(searches), searches, run_log.pending(runs)
    )

    run_keys = ["query_name", "file_id", "landed_at"]
    pages = paginate(
        fetched.withColumnsRenamed({"run_id": "file_id", "started_at": "landed_at"}),
        run_keys,
    )
    run_concurrently(
        landing.spark,
        lambda: landing.land(service.data_pieces(pages, run_keys), "data"),
        lambda: landing.land(service.includes_pieces(pages, run_keys), "includes"),
    )
    return run_log.runs.append(log_rows)


def poll_now(service: SearchService, landing: LandingZone, search: Search) -> DataFrame:
    """Poll one search immediately. Runs are recorded up front, so any interrupted run is completed first."""
    schema = "run_id BIGINT, query_name STRING, started_at TIMESTAMP"
    started_runs = Table(
        landing.spark, f"{landing.root}/_started", schema, "Poll runs that were begun"
    )
    now = F.current_timestamp()
    run_columns = (
        F.unix_micros(now).alias("run_id"),
        F.lit(search.name).alias("query_name"),
        now.alias("started_at"),
    )
    started_runs.append(landing.spark.range(1).select(*run_columns))
    return poll(service, landing, [search], started_runs.read())


@job
def search_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts matching each stored search, excluding reposts and ignoring high-water marks.

    One row per search and post. Use it to preview a search's results before polling it;
    see `buzzloom.functions.search` for the query syntax.
    """
    searches = [
        search._replace(since_id=None) for search in read_searches(spark, data_dir)
    ]
    return (
        SearchService.from_tables(spark, data_dir)
        .find(searches)
        .select("query_name", "id", "created_at", "text")
    )


@job
def cursor_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages a `SearchSource` returns for each search's posts above its high-water mark.

    Pages hold 100 posts, newest first. Each row has a page's size, its first and last id and whether another
    page follows, which shows how many requests the next poll will make.
    """
    return (
        SearchSource(spark, data_dir, read_searches(spark, data_dir), fields=["id"])
        .read()
        .drop("data")
    )


@job
def poll_run_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Log each scheduled run's fetch count and high-water marks without landing any files.

    A dry run of `poll_and_land` with one row per run. A run fetches the matches that were indexed by its start
    time and are above the high-water mark. Runs already logged in `out_dir` are not logged again.
    """
    run_log = RunLog(spark, f"{out_dir or new_folder(spark)}/dry_run")
    searches = run_log.resume(read_searches(spark, data_dir))
    matches = (
        SearchService.from_tables(spark, data_dir)
        .find(searches)
        .select("query_name", "id", "indexed_at")
    )
    _, log_rows = fetch_runs(
        matches, searches, run_log.pending(read_table(spark, data_dir, "poll_runs"))
    )
    run_log.runs.append(log_rows)
    return run_log.runs.read()


@job
def poll_and_land(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    query_name: str | None = None,
) -> DataFrame:
    """Execute the scheduled runs for one or all searches and return the landed posts.

    One row per search and landed post, with the run and page that fetched it and the author and place included
    in that page. `out_dir` is the landing zone. Late-arriving posts, indexed after the high-water mark has passed
    them, are never fetched; `realtime_gap_check` detects them.
    """
    landing = LandingZone(spark, out_dir or new_folder(spark))
    searches = read_searches(spark, data_dir, query_name)
    poll(
        SearchService.from_tables(spark, data_dir),
        landing,
        searches,
        read_table(spark, data_dir, "poll_runs"),
    )
    return read_landed_pages(landing).selectExpr(
        "query_name",
        "id",
        "file_id AS run_id",
        "page_no",
        "text",
        "user.username",
        "place.full_name AS place_name",
    )
