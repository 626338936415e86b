"""End-to-end pipeline that loads the silver table and keeps the prediction and keyword tables in sync with it."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzloom.catalog import job
from buzzloom.models.encoder import Encoder, Extractor
from buzzloom.models.registry import ModelRegistry
from buzzloom.models.scoring import KEYWORDS_FUNCTION, Labeller, Routing
from buzzloom.operators.versions import tag_folders
from buzzloom.schemas import SINGLE_TOPIC_COLUMNS
from buzzloom.session import run_concurrently
from buzzloom.sources.landing import LandingZone
from buzzloom.sources.tables import read_table, stream_table
from buzzloom.storage.files import HadoopFileSystem
from buzzloom.storage.generations import mark_ready
from buzzloom.storage.table import Table
from buzzloom.storage.workspace import new_folder
from buzzloom.streaming.gold import GoldTable, PredictionTable
from buzzloom.streaming.silver import SilverLoad
from buzzloom.streaming.stream_job import running
from buzzloom.topics import HASHTAG, KILNWORKS, RIVALS, TECHNOLOGIES, Source


class MedallionPipeline:
    """A silver load and the gold tables for the given models, stored in numbered generations under `root`.

    `load` is a factory that creates the silver load for a folder. The pipeline resumes its latest generation;
    `full_refresh` starts a new one with its own data and checkpoints. Readers that use `current_tables` keep
    seeing the old tables until the new ones have caught up.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        load: Callable[[str], SilverLoad],
        labeller: Labeller | None = None,
        extractor: Extractor | None = None,
        full_refresh: bool = False,
    ):
        self.spark = spark
        self._labeller = labeller
        self._extractor = extractor
        latest_generation = max(HadoopFileSystem(spark, root).numbered(root), default=0)
        self.folder = f"{root}/{latest_generation + 1 if full_refresh or not latest_generation else latest_generation}"

        self._load = load(f"{self.folder}/silver")
        self.silver = self._load.silver
        self.predictions = labeller and PredictionTable(
            self.silver, f"{self.folder}/predictions", labeller
        )
        self.keywords = extractor and GoldTable.keywords(
            self.silver, f"{self.folder}/keywords", extractor
        )
        self._gold = [table for table in (self.predictions, self.keywords) if table]

    def catch_up(self) -> None:
        """Process all available input through to the gold tables."""
        self._load.catch_up()
        run_concurrently(self.spark, *(table.catch_up for table in self._gold))
        mark_ready(self.spark, self.folder)

    def run_continuously(
        self, interval: str, until: Callable[[], bool] = lambda: False
    ) -> None:
        """Catch up, then trigger every `interval`. Stop all stages when `until` returns True or any stage fails."""
        self.catch_up()
        with running([self._load, *self._gold], interval) as queries:
            while not until() and not any(
                query.awaitTermination(1) for query in queries
            ):
                continue

    def register_functions(self) -> None:
        """Register the pipeline's models as SQL functions."""
        if self._labeller:
            self._labeller.register(self.spark)
        if self._extractor:
            self._extractor.register(KEYWORDS_FUNCTION)


def with_stored_keywords(posts_df: DataFrame, keywords_df: DataFrame) -> DataFrame:
    """Add a `keywords` array with each post's phrases from a keyword table, ordered by descending score."""
    ranked = F.sort_array(F.collect_list(F.struct(-F.col("score"), "entity")))
    grouped_df = (
        keywords_df.filter("entity IS NOT NULL")
        .groupBy("pk_id")
        .agg(ranked["entity"].alias("keywords"))
    )
    return posts_df.join(grouped_df, "pk_id", "left").selectExpr(
        *posts_df.columns, "coalesce(keywords, array()) AS keywords"
    )


@job
def files_to_gold_continuous(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    restart_at: datetime = datetime(2024, 2, 19, tzinfo=UTC),
) -> DataFrame:
    """Process landed files into the silver, prediction and keyword tables, restarting partway through.

    Files that landed before `restart_at` are processed first. A new pipeline then resumes from the
    checkpoints and processes the rest. Returns each post with its labels and keywords.
    """
    folder = out_dir or new_folder(spark)
    archive_df = tag_folders(read_table(spark, data_dir, "landed_files"), TECHNOLOGIES)
    landing = LandingZone(spark, f"{folder}/landing")
    labeller = ModelRegistry(spark, folder).production(
        read_table(spark, data_dir, "labelled_posts")
    )
    extractor = Encoder(read_table(spark, data_dir, "word_vectors"))

    is_before_restart = F.col("landed_at") < restart_at
    for file_filter in (is_before_restart, ~is_before_restart):
        landing.restore(archive_df.filter(file_filter))
        pipeline = MedallionPipeline(
            spark,
            f"{folder}/tables",
            partial(SilverLoad.from_files, landing),
            labeller,
            extractor,
        )
        pipeline.catch_up()
    pipeline.register_functions()

    labels_df = pipeline.predictions.table.read().select(
        "pk_id", "class_general_label", "class_openai"
    )
    posts_df = (
        pipeline.silver.posts()
        .select("pk_id", "id", "twitter_query", "lang")
        .join(labels_df, "pk_id", "left")
    )
    return with_stored_keywords(posts_df, pipeline.keywords.table.read())


@job
def single_topic_gold(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    classifier: str = KILNWORKS.tag,
) -> DataFrame:
    """Label one hashtag's English posts with a single `classifier` and extract their keywords.

    Intended for a search with no labelled examples of its own. Returns the prediction table with each post's
    keywords as an array, ordered by descending score.
    """
    folder = out_dir or new_folder(spark)
    labelled_df = read_table(spark, data_dir, "labelled_posts")
    labeller = ModelRegistry(spark, folder).production(
        labelled_df, Routing(default=classifier)
    )
    files_df = stream_table(spark, data_dir, "landed_files")
    load = partial(
        SilverLoad.from_archive,
        files_df,
        sources=[HASHTAG],
        columns=SINGLE_TOPIC_COLUMNS,
    )
    pipeline = MedallionPipeline(
        spark,
        f"{folder}/tables",
        load,
        labeller,
        Encoder(read_table(spark, data_dir, "word_vectors")),
    )
    pipeline.catch_up()
    predictions_df = pipeline.predictions.table.read().drop(*PredictionTable.VERSIONS)
    return with_stored_keywords(predictions_df, pipeline.keywords.table.read())


@job
def full_refresh_new_source(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the tables from one technology, add the other with a full refresh, and compare the row counts.

    The stream has already advanced past the new source's historical posts, so only a refresh can backfill them.
    """
    root = out_dir or new_folder(spark)
    raw_posts = stream_table(spark, data_dir, "raw_posts")
    extractor = Encoder(read_table(spark, data_dir, "word_vectors"))

    def refresh_and_count(sources: Sequence[Source]) -> DataFrame:
        load = partial(SilverLoad.from_rows, raw_posts, sources=sources)
        pipeline = MedallionPipeline(
            spark, root, load, extractor=extractor, full_refresh=True
        )
        pipeline.catch_up()
        return _row_counts("silver", pipeline.silver.table).union(
            _row_counts("keywords", pipeline.keywords.table)
        )

    before_df = refresh_and_count([KILNWORKS]).withColumnRenamed("rows", "rows_before")
    after_df = refresh_and_count(TECHNOLOGIES).withColumnRenamed("rows", "rows_after")
    return before_df.join(after_df, ["table_name", "twitter_query"])


def _row_counts(name: str, table: Table) -> DataFrame:
    """Count the table's rows per technology, including technologies with no rows."""
    counts_df = table.read().agg(
        *(F.count_if(F.col("twitter_query") == tag).alias(tag) for tag in RIVALS)
    )
    return counts_df.withColumn("table_name", F.lit(name)).unpivot(
        "table_name", list(RIVALS), "twitter_query", "rows"
    )
