"""Jobs that run the corpus operators with production settings on a directory's full `documents` table."""

from collections.abc import Iterator
from hashlib import sha256
from itertools import cycle

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzloom.llm.bpe import BytePairCodec
from buzzloom.llm.corpus import read_documents, stage, text_or_empty, with_struct_fields
from buzzloom.llm.jaccard_join import similarity_components
from buzzloom.llm.language import fit_language_model, identify_languages
from buzzloom.llm.line_dedup import remove_repeated_lines
from buzzloom.llm.mixing import CorpusMixer, compute_capped_targets
from buzzloom.llm.passage_dedup import remove_repeated_passages
from buzzloom.llm.quality import evaluate_quality, add_quality_metrics
from buzzloom.llm.sharding import record_size, write_shards
from buzzloom.llm.suffix_dedup import remove_repeated_bytes

SHARDS = 24
# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and report the bytes removed per document."""
    docs = read_documents(spark, data_dir).withColumn(
        "n_bytes", F.octet_length(text_or_empty()).cast("long")
    )
    return remove_repeated_bytes(docs).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        "removed_spans",
    )


def robust_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, base rule result, and outlier check for its language and source."""
    evaluated = evaluate_quality(
        stage(add_quality_metrics(read_documents(spark, data_dir)).drop("text"))
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select("doc_id", *metric_cols, "base_failed", "kept", "distance")


def chained_passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that are at least 80% similar to a passage in an earlier document."""
    deduped = remove_repeated_passages(read_documents(spark, data_dir))
    passage_count = F.size("passages").cast("long").alias("n_passages")
    return deduped.select(
        "doc_id", "n_words", "n_removed_words", passage_count, "passages", "text"
    )


def metric_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components, linking documents whose 5-word shingles have a Jaccard index of at least 0.8."""
    return similarity_components(read_documents(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id"
    )


def segment_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, either exactly or within an edit distance of up to three."""
    deduped = remove_repeated_lines(read_documents(spark, data_dir))
    return deduped.select("doc_id", "n_removed_lines", "removed_lines", "text")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text, returning the token count and digests of the token ids and decoded text."""
    codec = BytePairCodec(spark)

    @F.arrow_udf("n_tokens BIGINT, ids_sha256 STRING, decoded_sha256 STRING")
    def compute_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            blocks = (
                pa.concat_arrays([ids[offset : offset + 256]])
                for offset in range(0, len(ids), 256)
            )
            id_strings = (
                row
                for block in blocks
                for row in pc.binary_join(block.cast(pa.list_(pa.string())), ",")
            )
            fields = {
                "n_tokens": ids.value_lengths().cast(pa.int64()),
                "ids_sha256": [
                    sha256(row.as_buffer()).hexdigest() for row in id_strings
                ],
                "decoded_sha256": [
                    sha256(text.encode()).hexdigest()
                    for text in codec.decode_batch(ids)
                ],
            }
            yield pa.record_batch(fields).to_struct_array()

    # Spark runs chained UDFs of the same type in one worker, so the token ids avoid a round trip through the JVM.
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return with_struct_fields(docs, compute_digests(codec.encode("text"))).drop("text")


def virtual_slot_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents to 24 shards of roughly equal byte size and return a manifest of the written records.

    `slot` is a record's position in its shard, and `virtual_slot` is the unit of rebalancing between shards.
    """
    return write_shards(read_documents(spark, data_dir), SHARDS, out_dir).select(
        "doc_id",
        record_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def entropy_balanced_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's size and target."""
    plan, sources = plan_source_mix(read_documents(spark, data_dir))
    joined = plan.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name")))
    return joined.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "rate",
        "copies",
    )


def plan_source_mix(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Plan a mix with the same word count as the corpus, allocated by SOURCE_WEIGHTS. The null source sorts last.

    Returns the `CorpusMixer` plan and a DataFrame of sources with `name`, `source_size` and `target`.
    """
    mixer = CorpusMixer(docs, ["source"])
    sizes = dict(
        sorted(
            mixer.sizes("source").items(), key=lambda item: (item[0] is None, item[0])
        )
    )
    targets = compute_capped_targets(
        sizes, dict(zip(sizes, cycle(SOURCE_WEIGHTS))), sum(sizes.values())
    )
    sources = pa.table(
        [list(sizes), list(sizes.values()), list(targets.values())],
        ["name", "source_size", "target"],
    )
    sources_df = docs.sparkSession.createDataFrame(
        sources, "name STRING, source_size BIGINT, target DOUBLE"
    )
    return mixer.plan({"source": targets}), sources_df


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's languages with a model trained without the 25% `held_out` split."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "languages")
