"""Gold tables maintained incrementally from the silver change feed: predictions, keywords and calendar features."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buzzloom.catalog import job
from buzzloom.functions.times import calendar_features
from buzzloom.models.encoder import Encoder, Extractor
from buzzloom.models.registry import PRODUCTION, STAGING, ModelRegistry
from buzzloom.models.scoring import (
    TECHNOLOGY_ROUTING,
    KEYWORD_COLUMNS,
    Labeller,
    explode_keywords,
)
from buzzloom.operators.joins import broadcast_if_small
from buzzloom.operators.ranking import latest_per_key
from buzzloom.session import run_concurrently
from buzzloom.sources.tables import read_table, stream_table
from buzzloom.storage.files import HadoopFileSystem
from buzzloom.storage.silver_table import SilverTable
from buzzloom.storage.table import SIGN, VERSION, Batch, KeyedTable, by_id_range
from buzzloom.storage.workspace import new_folder
from buzzloom.streaming.silver import SilverLoad, load_silver
from buzzloom.streaming.stream_job import ChangeFeedConsumer
from buzzloom.topics import GENERAL


class GoldTable(ChangeFeedConsumer):
    """Stores the zero or more rows that `transform` produces for each current post.

    A post is recomputed only when its `input_columns` change. The new rows replace all existing rows of the thread,
    so an edit that produces no rows, such as a language change, deletes the thread. The table records which `models`
    built it. If they change, it does a full refresh in a single write, so old and new model output is never mixed.
    """

    def __init__(
        self,
        silver: SilverTable,
        folder: str,
        transform: Callable[[DataFrame], DataFrame],
        input_columns: Sequence[str],
        comment: str,
        models: str = "",
    ):
        super().__init__(silver.table, folder)
        self._derive = transform
        self._reads = list(input_columns)
        self._models = models
        schema = transform(
            self.spark.createDataFrame([], silver.table.schema).select(self._reads)
        ).schema
        self.table = KeyedTable(
            self.spark,
            f"{folder}/table",
            schema,
            comment,
            ["pk_id"],
            by_id_range("pk_id"),
        )

    @classmethod
    def keywords(
        cls, silver: SilverTable, folder: str, extractor: Extractor
    ) -> "GoldTable":
        def extract_keywords(posts: DataFrame) -> DataFrame:
            return explode_keywords(posts, extractor).select(*KEYWORD_COLUMNS)

        input_columns = ("pk_id", "id", "twitter_query", "lang", "text")
        comment = "The key phrases of English posts, scored by their closeness to the whole post"
        return cls(
            silver, folder, extract_keywords, input_columns, comment, extractor.identity
        )

    @classmethod
    def time_features(cls, silver: SilverTable, folder: str) -> "GoldTable":
        def compute_features(posts: DataFrame) -> DataFrame:
            return posts.select("pk_id", "created_at", *calendar_features("created_at"))

        return cls(
            silver,
            folder,
            compute_features,
            ("pk_id", "created_at"),
            "Weekday and weekend flag of every current post",
        )

    def catch_up(self) -> None:
        fs = HadoopFileSystem(self.spark, self.folder)
        marker_dir = f"{self.folder}/models"
        if fs.read_newest(marker_dir) != self._models:
            if self.table.version:
                # Clear the marker so that, after a failure, the next run does a full refresh whichever models it uses.
                fs.write_next(marker_dir, None)
                latest_version = self.source.version
                batch = (
                    Batch(self.FEED, latest_version)
                    if latest_version > self.offset
                    else None
                )
                self.table.replace(
                    self._derive(self.source.read().select(self._reads)), batch
                )
            fs.write_next(marker_dir, self._models)
        super().catch_up()

    def process(self, changes: DataFrame, batch: Batch) -> None:
        retracted_keys = changes.filter(f"{SIGN} < 0").select("pk_id")
        if not (retraction_count := retracted_keys.count()):
            # Rows from a single silver write stay range-partitioned, unless a model is large enough to need a join.
            derived = self._derive(changes.select(self._reads))
            self.table.put(
                derived,
                batch,
                ranged=batch.number == self.offset + 1 and not _may_shuffle(derived),
            )
            return
        # A post with no retraction is a single-row insert. Transform it in place, in silver's range partitions.
        retracted_keys = broadcast_if_small(retracted_keys, retraction_count)
        inserted, modified = (
            changes.join(retracted_keys, "pk_id", how)
            for how in ("left_anti", "left_semi")
        )
        if not self.table.version:
            posts = (
                latest_per_key(modified, ["pk_id"], [VERSION, SIGN])
                .filter(f"{SIGN} > 0")
                .select(self._reads)
            )
            self.table.put(
                self._derive(inserted.select(self._reads).union(posts)), batch
            )
            return
        latest_changes = latest_per_key(
            self._changed_posts(modified), ["pk_id"], [VERSION, SIGN]
        )
        recomputed = self._derive_again(
            latest_changes.filter(f"{SIGN} > 0").select(self._reads), retracted_keys
        )
        derived = self._derive(inserted.select(self._reads)).unionByName(recomputed)
        self.table.put(derived, batch, withdraw=latest_changes.select("pk_id"))

    def _changed_posts(self, changes: DataFrame) -> DataFrame:
        """Return the change rows of posts whose inserts and retractions do not cancel out on the input columns."""
        net_sign = F.sum(SIGN).over(Window.partitionBy("pk_id", *self._reads))
        has_changed = F.bool_or(F.col("_net") != 0).over(Window.partitionBy("pk_id"))
        # A post has at most two rows per write. One shuffle on `pk_id` serves both windows and the downstream steps.
        by_post = changes.select(*self._reads, VERSION, SIGN).repartition("pk_id")
        return (
            by_post.withColumn("_net", net_sign)
            .withColumn("_differs", has_changed)
            .filter("_differs")
            .select(by_post.columns)
        )

    def _derive_again(self, posts: DataFrame, retracted_keys: DataFrame) -> DataFrame:
        """Recompute the rows of changed posts, whose keys are a subset of the silver table's `retracted_keys`."""
        return self._derive(posts)


class PredictionTable(GoldTable):
    """Stores English posts with their predicted labels and the model versions that produced them.

    If only a post's metrics changed, or an edit left its text unchanged, its labels are reused without rescoring.
    """

    VERSIONS = ("general_version", "technology_version")

    def __init__(self, silver: SilverTable, folder: str, labeller: Labeller):
        def score_posts(posts: DataFrame) -> DataFrame:
            return labeller.with_versions(labeller.predictions(posts))

        comment = "English posts with their general topic and the class given by their own classifier"
        super().__init__(
            silver, folder, score_posts, silver.columns, comment, labeller.identity
        )

    def _derive_again(self, posts: DataFrame, retracted_keys: DataFrame) -> DataFrame:
        join_keys = ["pk_id", "twitter_query", "lang", "text"]
        aliases = {
            name: f"_kept_{name}"
            for name in ("text", "class_general_label", "class_openai", *self.VERSIONS)
        }
        existing = self.table.lookup(retracted_keys).select(
            *join_keys, *(F.col(name).alias(aliases[name]) for name in aliases)
        )
        # Null out text that is already scored so the models skip it, then restore it along with its existing labels.
        model_input = posts.join(existing, join_keys, "left").withColumn(
            "text", F.when(F.isnull(aliases["text"]), F.col("text"))
        )
        labelled = self._derive(model_input).withColumns(
            {name: F.coalesce(aliases[name], name) for name in aliases}
        )
        return labelled.drop(*aliases.values())


def score_with_published_models(
    silver: SilverTable,
    folder: str,
    registry: ModelRegistry,
    stage_or_version: str | int = PRODUCTION,
    **overrides: str | int,
) -> DataFrame:
    """Update a prediction table using the classifiers of a stage or version, and register them for use in SQL.

    `overrides` sets the stage or version of individual classifiers, e.g. `general=3`.
    """
    labeller = registry.labeller(stage_or_version, exceptions=overrides)
    labeller.register(silver.table.spark)
    return _catch_up_and_read(PredictionTable(silver, folder, labeller))


@job
def gold_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Maintain a table of English posts labelled with a general topic and a technology-specific class.

    Returns the silver columns plus `class_general_label` and `class_openai`, which are null for posts without text.
    Scoring uses the Production classifiers in the `models` folder, which defaults to `out_dir`. If there are none
    yet, they are first trained on `labelled_posts` and saved there.
    """
    folder = out_dir or new_folder(spark)
    silver, labeller = run_concurrently(
        spark,
        lambda: load_silver(spark, data_dir, folder),
        lambda: ModelRegistry(spark, models or folder).production(
            read_table(spark, data_dir, "labelled_posts")
        ),
    )
    return _catch_up_and_read(
        PredictionTable(silver, f"{folder}/predictions", labeller)
    ).drop(*PredictionTable.VERSIONS)


@job
def gold_from_published_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models: str | None = None,
    stage: str = PRODUCTION,
    first_until: datetime = datetime(2024, 2, 19, tzinfo=UTC),
    restart_at: datetime = datetime(2024, 3, 11, tzinfo=UTC),
) -> DataFrame:
    """Maintain the prediction table using the classifiers in a registry stage, and report the model versions used.

    If a `models` folder is given, no training data is read. Otherwise baseline classifiers are published to `out_dir`,
    and version 2 of the general classifier and version 1 of the others are promoted to Production. The job stops after
    the posts that landed before `restart_at`, promotes a third version to Staging, and resumes scoring unaffected.
    """
    folder = out_dir or new_folder(spark)
    registry = ModelRegistry(spark, models or folder)
    label_sets = TECHNOLOGY_ROUTING.label_sets

    def publish_baselines(condition: Column) -> dict[str, int]:
        return registry.publish(
            read_table(spark, data_dir, "labelled_posts").filter(condition),
            label_sets,
            baseline=True,
        )

    if not models and not registry.stage(PRODUCTION):
        first_versions, second_versions = (
            publish_baselines(F.col("labelled_at") < cutoff)
            for cutoff in (first_until, restart_at)
        )
        registry.promote(
            first_versions | {GENERAL: second_versions[GENERAL]}, PRODUCTION
        )

    columns = ("pk_id", "id", "twitter_query", "lang", "text")
    load = SilverLoad.from_rows(
        stream_table(spark, data_dir, "raw_posts"), f"{folder}/silver", columns=columns
    )
    for _ in load.catch_up_around(restart_at):
        predictions = score_with_published_models(
            load.silver, f"{folder}/predictions", registry, stage
        )
        if not models and not registry.stage(STAGING):
            registry.promote(publish_baselines(F.lit(True)), STAGING)
    label_columns = (
        "class_general_label",
        "general_version",
        "class_openai",
        "technology_version",
    )
    return predictions.select(*columns[:3], *label_columns)


@job
def gold_keywords(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each English post's top five key phrases, scored by similarity to the whole post.

    Candidates are the unigrams and bigrams of words in the encoder's vocabulary. `score` is the cosine similarity of
    the phrase's and the post's mean vectors. A post with no candidates gets one row with a null `entity`.
    """
    folder = out_dir or new_folder(spark)
    silver = load_silver(spark, data_dir, folder)
    extractor = Encoder(read_table(spark, data_dir, "word_vectors"))
    return _catch_up_and_read(
        GoldTable.keywords(silver, f"{folder}/keywords", extractor)
    )


@job
def time_features_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a feature table with the UTC weekday and weekend flag of every current post.

    `day_of_week` ranges from 1 (Sunday) to 7 (Saturday). A post without a creation time has a null weekday and is
    not flagged as a weekend post.
    """
    folder = out_dir or new_folder(spark)
    return _catch_up_and_read(
        GoldTable.time_features(
            load_silver(spark, data_dir, folder), f"{folder}/time_features"
        )
    )


def _may_shuffle(df: DataFrame) -> bool:
    """Return whether the DataFrame's physical plan contains an Exchange and may therefore shuffle."""
    [(plan,)] = df.sparkSession.sql("EXPLAIN SELECT * FROM {rows}", rows=df).collect()
    return "Exchange" in plan


def _catch_up_and_read(gold: GoldTable) -> DataFrame:
    gold.catch_up()
    return gold.table.read()
