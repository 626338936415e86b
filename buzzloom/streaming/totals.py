"""Incrementally maintained aggregates over the current posts.

The silver table's change feed contains both the new row and the row it replaced. Adding the former and
subtracting the latter keeps totals correct after edits, at a cost that depends only on the batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzloom.catalog import job
from buzzloom.functions.posts import engagement
from buzzloom.functions.times import utc_date
from buzzloom.models.encoder import Encoder, Extractor
from buzzloom.models.scoring import explode_keywords
from buzzloom.schemas import METRICS
from buzzloom.sources.tables import read_table
from buzzloom.storage.merge import add_to_totals
from buzzloom.storage.silver_table import SilverTable
from buzzloom.storage.table import SIGN, Batch, KeyedTable
from buzzloom.storage.workspace import new_folder
from buzzloom.streaming.silver import load_silver
from buzzloom.streaming.stream_job import ChangeFeedConsumer, cached, materialize_cache


class LiveTotals(ChangeFeedConsumer):
    """Maintains post, impression and engagement totals per technology and language."""

    _SCHEMA = "twitter_query STRING, lang STRING, posts BIGINT, impressions BIGINT, engagement BIGINT"

    def __init__(self, silver: SilverTable, folder: str):
        super().__init__(silver.table, folder)
        comment = "Running totals of the current posts per technology and language"
        self.table = KeyedTable(
            self.spark,
            f"{folder}/table",
            self._SCHEMA,
            comment,
            ["twitter_query", "lang"],
        )

    def process(self, changes: DataFrame, batch: Batch) -> None:
        metrics = {
            "posts": F.lit(1),
            "impressions": F.zeroifnull("impression_count"),
            "engagement": engagement(),
        }
        deltas = changes.withColumns(
            {name: metric * F.col(SIGN) for name, metric in metrics.items()}
        )
        add_to_totals(self.table, deltas, "posts", batch)


class KeywordCounts(ChangeFeedConsumer):
    """Maintains the post count and maximum score per technology, day and keyword.

    A maximum does not support retractions, so each row also stores a histogram of post counts by score. Scores
    have four decimal places, which bounds the histogram size regardless of post count. A replaced post's
    keywords are re-extracted in order to retract them, so changing the extractor requires a new folder.
    """

    _KEYS = ("twitter_query", "day", "entity")
    _SCHEMA = (
        "twitter_query STRING, day DATE, entity STRING, posts BIGINT, best_score FLOAT, "
        "scores ARRAY<STRUCT<score: FLOAT, posts: BIGINT>>"
    )

    def __init__(self, silver: SilverTable, folder: str, extractor: Extractor):
        super().__init__(silver.table, folder)
        self._extractor = extractor
        comment = "Daily keyword counts of the current posts"
        self.table = KeyedTable(
            self.spark,
            f"{folder}/table",
            self._SCHEMA,
            comment,
            self._KEYS,
            "unix_date(day)",
        )

    def counts(self) -> DataFrame:
        """Return the keyword counts for the dashboard, without the score histogram."""
        return self.table.read().drop("scores")

    def process(self, changes: DataFrame, batch: Batch) -> None:
        dated_changes = changes.filter("created_at IS NOT NULL").withColumn(
            "day", utc_date("created_at")
        )
        # Group identical texts so keywords are extracted once and metric-only updates cancel out.
        text_deltas = dated_changes.groupBy("twitter_query", "day", "lang", "text").agg(
            F.sum(SIGN).alias("posts")
        )
        keywords = explode_keywords(
            text_deltas.filter("posts != 0"), self._extractor
        ).filter("entity IS NOT NULL")
        with cached(keywords.select(*self._KEYS, "score", "posts")) as deltas:
            materialize_cache(deltas)
            existing = self.table.lookup(deltas.select(*self._KEYS)).select(
                *self._KEYS, F.inline("scores")
            )
            histogram = (
                deltas.unionByName(existing)
                .groupBy(*self._KEYS, "score")
                .agg(F.sum("posts").alias("posts"))
            )
            updated = (
                self.table.in_ranges(histogram)
                .groupBy(self.table.range_keys)
                .agg(
                    F.expr("sum(posts) AS posts"),
                    F.expr("max(score) FILTER (WHERE posts > 0) AS best_score"),
                    F.expr(
                        "collect_list(struct(score, posts)) FILTER (WHERE posts > 0) AS scores"
                    ),
                )
            )
            self.table.put(
                updated.withColumn(SIGN, F.expr("IF(posts > 0, 1, -1)")), batch
            )


@job
def popularity_live_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain totals per technology and language as edits and metric updates replace earlier rows.

    After every batch the totals reflect the current posts. Groups with no remaining posts are deleted.
    """
    folder = out_dir or new_folder(spark)
    columns = ("pk_id", "id", "twitter_query", "lang", *METRICS)
    totals = LiveTotals(
        load_silver(spark, data_dir, folder, columns), f"{folder}/totals"
    )
    totals.catch_up()
    return totals.table.read()


@job
def keyword_counts_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain daily keyword counts as posts arrive and are edited.

    Returns one row per technology, creation date and keyword, with its post count and maximum score. An edit
    retracts the keywords of the version it replaces.
    """
    folder = out_dir or new_folder(spark)
    columns = ("pk_id", "id", "twitter_query", "created_at", "lang", "text")
    silver = load_silver(spark, data_dir, folder, columns)
    counts = KeywordCounts(
        silver, f"{folder}/counts", Encoder(read_table(spark, data_dir, "word_vectors"))
    )
    counts.catch_up()
    return counts.counts()
