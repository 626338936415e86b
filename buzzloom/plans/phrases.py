"""Unigram and bigram statistics that need no encoder: TF-IDF keywords and frequent phrases."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buzzloom.catalog import job
from buzzloom.functions.posts import to_numeric_id, is_scorable, total
from buzzloom.functions.text import tokens
from buzzloom.models.encoder import KEYWORDS_PER_POST
from buzzloom.models.token_arrays import split_tokens
from buzzloom.operators.joins import MAX_BROADCAST_KEYS, look_up
from buzzloom.operators.ranking import top_k
from buzzloom.sources.tables import read_current_posts
from buzzloom.storage.workspace import materialize, materialize_with_metrics

# Target number of phrases per task, small enough to count and rank in memory.
_PHRASES_PER_TASK = 1_000_000


def rarest_phrases(posts: DataFrame, count: int = KEYWORDS_PER_POST) -> DataFrame:
    """Return each post's top unigrams and bigrams by TF-IDF, using the given posts as the corpus."""
    # Use numeric ids: phrases are sorted by post, and numbers sort much faster than strings.
    tokenized = posts.select(
        to_numeric_id("pk_id").alias("post"),
        "twitter_query",
        tokens("text").alias("words"),
    )
    tokenized, metrics = materialize_with_metrics(
        tokenized, posts=F.count("*"), words=total(F.array_size("words"))
    )
    tokenized = tokenized.dropna()
    occurrences = 2 * metrics["words"]
    bigrams = "zip_with(words, slice(words, 2, size(words)), (word, next) -> word || ' ' || next)"
    phrases = F.expr(f"concat(words, {bigrams})")

    # Phrases above this document frequency threshold are few enough to broadcast and make up most of every post.
    post_phrases = tokenized.select(
        "post", "twitter_query", F.explode(F.array_distinct(phrases)).alias("entity")
    ).dropna()
    doc_freqs = post_phrases.groupBy("entity").agg(F.count("*").alias("df"))
    common_freqs = F.broadcast(
        materialize(
            doc_freqs.filter(F.col("df") > max(occurrences // MAX_BROADCAST_KEYS, 1))
        )
    )

    # Shuffle only rare phrases, so the threshold bounds each window partition. Phrases unique to one post
    # need not be shuffled back, because document frequency defaults to 1.
    by_phrase = Window.partitionBy("entity")
    rare_phrases = post_phrases.join(common_freqs, "entity", "left_anti")
    ranked = rare_phrases.withColumn(
        "holder", F.dense_rank().over(by_phrase.orderBy("post", "twitter_query"))
    )
    rare_freqs = ranked.select(
        *post_phrases.columns, F.max("holder").over(by_phrase).alias("rare_df")
    ).filter("rare_df > 1")

    # Shuffle each post once, as a space-delimited string, which is much smaller than the token array.
    num_partitions = max(
        occurrences // _PHRASES_PER_TASK,
        posts.sparkSession.sparkContext.defaultParallelism,
    )
    serialized = tokenized.filter("size(words) > 0").withColumn(
        "words", F.array_join("words", " ")
    )
    partitioned = serialized.repartition(num_partitions, "post").withColumn(
        "words", F.split("words", " ")
    )
    exploded = partitioned.select(
        "post", "twitter_query", F.explode(phrases).alias("entity")
    ).filter("entity IS NOT NULL")

    # Both sides are co-partitioned by post, so aggregating and ranking their union needs no further shuffle.
    combined = exploded.unionByName(
        rare_freqs.repartition(num_partitions, "post"), allowMissingColumns=True
    )
    term_freqs = combined.groupBy(post_phrases.columns).agg(
        F.count_if(F.isnull("rare_df")).alias("tf"), F.max("rare_df").alias("rare_df")
    )
    tfidf = F.col("tf") * F.log(
        metrics["posts"] / F.coalesce("df", "rare_df", F.lit(1))
    )
    scored = term_freqs.join(common_freqs, "entity", "left").withColumn(
        "score", F.rint(tfidf * 1e6) / 1e6
    )
    top_phrases = top_k(scored, ["post"], [F.desc("score"), "entity"], count)
    return top_phrases.selectExpr(
        "string(post) AS pk_id", "twitter_query", "entity", "score", "rank"
    )


def frequent_phrases(
    posts: DataFrame, share: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Find unigrams and bigrams in at least `share` of a technology's posts, using lossy counting.

    Each task prunes phrases that occur in less than `error` of a batch, keeping the long tail out of the
    shuffle. Counts are therefore underestimated by less than `error` of all posts, and never overestimated.
    """

    def count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tag in batch["twitter_query"].unique():
                batch_counts = _common_phrases(
                    batch["text"].filter(pc.equal(batch["twitter_query"], tag)), error
                )
                yield batch_counts.add_column(
                    0, "twitter_query", pa.repeat(tag, batch_counts.num_rows)
                )

    counts = materialize(
        posts.select("twitter_query", "text")
        .mapInArrow(count_phrases, "twitter_query STRING, phrase STRING, posts BIGINT")
        .groupBy("twitter_query", "phrase")
        .agg(F.sum("posts").alias("posts"))
    )
    totals = counts.filter("phrase IS NULL").selectExpr(
        "twitter_query", "posts AS total_posts"
    )
    is_frequent = F.col("posts") >= F.col("total_posts") * (share - error)
    return look_up(
        counts.filter("phrase IS NOT NULL"), totals, ["twitter_query"]
    ).filter(is_frequent)


@job
def keywords_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each English post's top five key phrases by TF-IDF over the whole corpus.

    A phrase is a unigram or bigram, scored as term frequency * ln(total posts / posts containing the phrase).
    Unlike the encoder, this also finds names and out-of-vocabulary words.
    """
    return rarest_phrases(read_current_posts(spark, data_dir).filter(is_scorable()))


@job
def frequent_phrases_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the unigrams and bigrams that occur in at least 1% of a technology's English posts.

    Each post counts once per phrase. `posts` may be underestimated by up to 0.1% of `total_posts`, so phrases
    just below the threshold are included to avoid false negatives.
    """
    return frequent_phrases(read_current_posts(spark, data_dir).filter(is_scorable()))


def _common_phrases(texts: pa.Array, min_share: float) -> pa.RecordBatch:
    """Count `posts` for each `phrase` in at least `min_share` of the texts. A null phrase row holds the total."""
    tokens, vocabulary = split_tokens(texts)
    phrases = tokens.phrases()
    _, indices, counts = np.unique(
        phrases.codes(), return_index=True, return_counts=True
    )
    is_common = counts >= min_share * len(texts)
    phrase_texts = pa.concat_arrays(
        [phrases.take(indices[is_common]).spelled(vocabulary), pa.nulls(1, pa.string())]
    )
    return pa.record_batch(
        {"phrase": phrase_texts, "posts": np.append(counts[is_common], len(texts))}
    )
