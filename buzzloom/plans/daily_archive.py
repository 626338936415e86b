"""Compact each folder's landed files into daily archives: full posts as JSON, and all metrics as CSV."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzloom.catalog import job
from buzzloom.functions.post_json import parse_integer_sql, count_scalars
from buzzloom.functions.times import utc_date
from buzzloom.operators.joins import look_up
from buzzloom.operators.ranking import latest_per_key
from buzzloom.plans.export import CSV_OPTIONS
from buzzloom.session import run_concurrently
from buzzloom.sources.landing import (
    folder_column,
    is_post_or_corrupt_file,
    query_name_from_path,
    split_into_posts,
)
from buzzloom.sources.tables import read_table
from buzzloom.storage.files import HadoopFileSystem, staging_folder
from buzzloom.storage.named_files import write_json_arrays, write_lines
from buzzloom.storage.table import KeyedTable
from buzzloom.storage.workspace import materialize, materialize_with_metrics, new_folder

# Approximate rows per CSV part file. A day's parts are written in parallel.
CSV_PART_ROWS = 100_000

_DAY_KEYS = ["query_name", "day"]
_FIELDS = ("id", "text", "created_at", "lang")
_REJECTED_SCHEMA = "query_name STRING, day DATE, file_id BIGINT, position INT, reason STRING, content STRING"


class DailyArchive:
    """Daily archives stored under `root` as `<query_name>/<yyyyMMdd>/posts.json` and `posts.csv`.

    A large CSV is split into additional parts (`posts-1.csv`, `posts-2.csv` and so on), each with the same header.
    Rewriting a day overwrites its files and its rows in `quarantine`. Other days are unaffected.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._files = HadoopFileSystem(spark, root)
        comment = "Corrupt files and posts without an id"
        self.quarantine = KeyedTable(
            spark,
            f"{root}/_quarantine",
            _REJECTED_SCHEMA,
            comment,
            _DAY_KEYS,
            "unix_date(day)",
        )

    def write(self, files: DataFrame) -> int:
        """Archive all landed files for a set of days and return the maximum number of metric columns in any CSV.

        Posts are deduplicated by id within each query and day, keeping the latest landed record.
        """
        posts = (
            split_into_posts(files)
            .filter(is_post_or_corrupt_file())
            .withColumn("day", utc_date("landed_at"))
        )
        posts = materialize(posts.withColumn("id", _get_post_field("id")))
        deduped = latest_per_key(
            posts.filter("id IS NOT NULL"),
            [*_DAY_KEYS, "id"],
            ["landed_at", "file_id", "position"],
        )
        folder = F.concat_ws(
            "/", folder_column(), F.date_format(F.col("day"), "yyyyMMdd")
        )
        metrics = F.try_variant_get("post", "$.public_metrics", "MAP<STRING, VARIANT>")
        deduped = materialize(
            deduped.select(folder.alias("folder"), "id", "post")
        ).withColumn("metrics", metrics)

        metric_names = deduped.select(
            "folder", F.posexplode_outer(F.map_keys("metrics")).alias("at", "name")
        )
        num_parts = F.ceil(
            F.expr("count_if(coalesce(at, 0) = 0)") / CSV_PART_ROWS
        ).alias("parts")
        layouts = metric_names.groupBy("folder").agg(
            F.sort_array(F.collect_set("name")).alias("names"), num_parts
        )
        layouts, layout_stats = materialize_with_metrics(
            layouts, widest=F.max(F.size("names"))
        )

        staging_dir = staging_folder(self.root)
        json_rows = deduped.selectExpr(
            "folder || '/posts.json' AS path", "id AS position", "to_json(post) AS json"
        )
        rejected = posts.filter("id IS NULL").selectExpr(
            "*",
            "IF(post IS NULL, 'corrupt_file', 'missing_id') AS reason",
            "coalesce(to_json(post), body) AS content",
        )
        run_concurrently(
            self.spark,
            lambda: write_json_arrays(json_rows, staging_dir),
            lambda: write_lines(_csv_lines(deduped, layouts), staging_dir),
            lambda: self.quarantine.put(
                rejected.to(self.quarantine.schema),
                withdraw=posts.select(_DAY_KEYS).distinct(),
            ),
        )
        for (day_folder,) in layouts.select("folder").toLocalIterator():
            self._files.supersede(f"{staging_dir}/{day_folder}", self.root, day_folder)
        return layout_stats["widest"] or 0

    def read(self, max_metrics: int, day: date | None = None) -> DataFrame:
        """Read archived posts for one day or all days: `text` and `metrics` from the CSV, `scalar_values` from the JSON."""
        pattern = f"{self.root}/[^_]*/{day:%Y%m%d}" if day else f"{self.root}/[^_]*/*"
        folders = [pattern] if self._files.any_match(pattern) else []
        day_column = F.expr(
            "to_date(split_part(_metadata.file_path, '/', -2), 'yyyyMMdd') AS day"
        )
        partition_columns = query_name_from_path(depth=2), day_column

        # Schemas vary between files, so read columns by position and take their names from the header rows.
        cell_columns = [f"cell{i}" for i in range(max_metrics + 1)]
        schema = ", ".join(f"{name} STRING" for name in (*_FIELDS, *cell_columns))
        options = {
            **CSV_OPTIONS,
            "header": False,
            "multiLine": True,
            "pathGlobFilter": "posts*.csv",
        }
        lines = self.spark.read.schema(schema).options(**options).csv(folders)
        lines = materialize(
            lines.select(
                *partition_columns,
                "id",
                "text",
                "lang",
                F.array(*cell_columns).alias("cells"),
            )
        )
        is_header = F.expr("(id, text, lang) = ('id', 'text', 'lang')")
        headers = (
            lines.filter(is_header)
            .select(*_DAY_KEYS, F.array_compact("cells").alias("names"))
            .distinct()
        )
        metrics_expr = "transform(names, (name, at) -> struct(name, TRY_CAST(cells[at] AS BIGINT) AS value)) AS metrics"
        csv_rows = look_up(lines.filter(~is_header), headers, _DAY_KEYS).selectExpr(
            *_DAY_KEYS, "id", "text", metrics_expr
        )

        post_json = F.regexp_replace("value", r"^.|\]\z", "")
        json_rows = self.spark.read.text(
            folders, lineSep="\n", pathGlobFilter="posts.json"
        ).select(
            *partition_columns,
            F.get_json_object(post_json, "$.id").alias("id"),
            count_scalars(post_json).alias("scalar_values"),
        )
        return csv_rows.join(json_rows, [*_DAY_KEYS, "id"])


@job
def landed_daily_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Compact each folder's landed files for one `day`, or all days, into daily archives and read them back.

    The JSON preserves every field of a post, even those not in the schema. The CSV has a column for every metric in
    that day's posts. Returns one row per archived post, with its named metrics and its number of scalar values.
    """
    files = read_table(spark, data_dir, "landed_files")
    archive = DailyArchive(spark, out_dir or new_folder(spark))
    return archive.read(
        archive.write(files.filter(utc_date("landed_at") == day) if day else files), day
    )


def _get_post_field(name: str) -> Column:
    return F.try_variant_get("post", f"$.{name}", "STRING")


def _csv_lines(posts: DataFrame, layouts: DataFrame) -> DataFrame:
    """Build the header and data lines for each day's files. Spark's CSV writer would force one schema on all days."""

    def format_lines(
        df: DataFrame, position: Column, fields: Sequence[Column], metrics: Column
    ) -> DataFrame:
        def quote_cell(cell: Column) -> Column:
            return F.when(
                cell != "",
                F.concat(
                    F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"')
                ),
            )

        body = F.array_join(
            F.transform(F.concat(F.array(*fields), metrics), quote_cell), ",", ""
        )
        path = F.expr(
            "folder || '/posts' || IF(part = 0, '', '-' || part) || '.csv' AS path"
        )
        return df.select(path, position.alias("position"), body.alias("body"))

    metric_values = F.expr(
        f"transform(names, name -> string({parse_integer_sql('metrics[name]')}))"
    )
    parts = layouts.withColumn("part", F.expr("explode(sequence(0, parts - 1))"))
    partitioned_posts = look_up(posts, layouts, ["folder"]).withColumn(
        "part", F.expr("pmod(xxhash64(id), parts)")
    )
    headers = format_lines(
        parts, F.lit(None).cast("string"), list(map(F.lit, _FIELDS)), F.col("names")
    )
    return headers.union(
        format_lines(
            partitioned_posts,
            F.col("id"),
            list(map(_get_post_field, _FIELDS)),
            metric_values,
        )
    )
