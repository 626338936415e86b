"""Daily poller that exports each search's full window as a flat CSV alongside the raw JSON."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzloom.catalog import job
from buzzloom.functions.search import Search
from buzzloom.functions.times import ISO_TIMESTAMP_OPTIONS, utc_date
from buzzloom.schemas import METRIC_COLUMNS
from buzzloom.session import run_concurrently
from buzzloom.sources.landing import folder_name, query_name_from_path
from buzzloom.sources.search_service import SearchService, paginate, read_searches
from buzzloom.storage.files import HadoopFileSystem, staging_folder
from buzzloom.storage.named_files import write_json_arrays
from buzzloom.storage.workspace import materialize, new_folder

_EXPORT_SCHEMA = (
    f"id STRING, text STRING, created_at TIMESTAMP, lang STRING, {METRIC_COLUMNS}"
)

# RFC 4180 quoting, with no whitespace trimming or line ending conversion, so text round-trips unchanged.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    **ISO_TIMESTAMP_OPTIONS,
}


class SnapshotExport:
    """Daily snapshots stored under `root` as `<query_name>/<yyyyMMdd>/{csv,data,includes}`.

    Re-exporting a day replaces its entire folder and keeps the previous version under `_superseded`. Other days
    are unaffected, and a failed export leaves the previous one in place.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._files = HadoopFileSystem(spark, root)

    def write(
        self, service: SearchService, searches: Sequence[Search], day: date
    ) -> None:
        """Export all matches for the searches in one scan of the feed, ignoring their high-water marks."""
        # Partition staged output by search index, because search names may not be safe partition values.
        search_names = F.lit([search.name for search in searches]).cast("array<string>")
        results = service.find([search._replace(since_id=None) for search in searches])
        matches = materialize(
            results.withColumn(
                "_search", F.array_position(search_names, F.col("query_name"))
            )
        )
        fetch_keys = ["_search"]
        staging_dir = staging_folder(self.root)
        pages = paginate(matches, fetch_keys)

        def write_json(fragments: DataFrame, section: str) -> None:
            path = F.format_string(f"_search=%d/{section}/{day:%Y%m%d}.json", "_search")
            write_json_arrays(fragments.withColumn("path", path), f"{staging_dir}/json")

        csv_rows = matches.selectExpr(
            "id",
            "nullif(text, '') AS text",
            "created_at",
            "nullif(lang, '') AS lang",
            "public_metrics.*",
            "_search",
        )
        run_concurrently(
            self.spark,
            lambda: csv_rows.write.options(**CSV_OPTIONS)
            .partitionBy("_search")
            .csv(f"{staging_dir}/csv"),
            lambda: write_json(service.data_pieces(pages, fetch_keys), "data"),
            lambda: write_json(service.includes_pieces(pages, fetch_keys), "includes"),
        )
        for index, search in enumerate(searches, start=1):
            self._publish(
                f"{staging_dir}/json/_search={index}",
                f"{staging_dir}/csv/_search={index}",
                search.name,
                day,
            )

    def folder(self, query_name: str, day: date) -> str:
        return f"{self.root}/{_dated_folder(query_name, day)}"

    def read(self, query_names: Sequence[str], day: date) -> DataFrame:
        """Read the exported CSV rows for the given searches and day."""
        folders = filter(
            self._files.exists, (self.folder(name, day) for name in query_names)
        )
        reader = self.spark.read.schema(_EXPORT_SCHEMA).options(
            multiLine=True, **CSV_OPTIONS
        )
        df = reader.csv([f"{folder}/csv" for folder in folders])
        return df.select(
            query_name_from_path(depth=3), F.lit(day).alias("snapshot_date"), "*"
        )

    def _publish(
        self, staging_dir: str, csv_dir: str, query_name: str, day: date
    ) -> None:
        if self._files.exists(csv_dir):
            self._files.publish(csv_dir, f"{staging_dir}/csv")
        else:
            self._files.make_folder(f"{staging_dir}/csv")
        self._files.supersede(staging_dir, self.root, _dated_folder(query_name, day))


@job
def daily_snapshot_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    query_name: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Export one or all searches under `day` and return the CSV rows. `day` defaults to the feed's latest date.

    High-water marks are ignored, so the export captures posts the real-time poller missed, along with updated
    metrics. CSV cannot distinguish empty from missing text, so both are read back as null.
    """
    service = SearchService.from_tables(spark, data_dir)
    searches = read_searches(spark, data_dir, query_name)
    day = (
        day
        or service.posts.agg(
            utc_date(F.coalesce(F.max("indexed_at"), F.current_timestamp()))
        ).first()[0]
    )
    export = SnapshotExport(spark, out_dir or new_folder(spark))
    export.write(service, searches, day)
    return export.read([search.name for search in searches], day)


def _dated_folder(query_name: str, day: date) -> str:
    return f"{folder_name(query_name)}/{day:%Y%m%d}"
