"""Build a tokenized training mix from raw documents.

Each stage consumes the full output of the previous one, which is materialized as Parquet in the shared
folder first. Every stage except the last preserves its input columns.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzloom.llm.bpe import BytePairCodec, tokenize_documents
from buzzloom.llm.corpus import apply_preserving_columns, read_documents, stage
from buzzloom.llm.jaccard_join import drop_near_duplicates
from buzzloom.llm.line_dedup import remove_repeated_lines
from buzzloom.llm.mixing import explode_copies
from buzzloom.llm.quality import evaluate_quality, add_quality_metrics
from buzzloom.llm.queries import plan_source_mix
from buzzloom.llm.resuming import CheckpointStore
from buzzloom.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules (e.g. null or empty text) or are outliers in their group."""
    return apply_preserving_columns(
        docs, lambda df: evaluate_quality(add_quality_metrics(df)).filter("kept")
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and recompute `n_chars`, dropping documents that become blank as a result."""

    def clean(df: DataFrame) -> DataFrame:
        became_blank = (F.col("n_removed_lines") > 0) & ~F.col("text").rlike(r"\S")
        return (
            remove_repeated_lines(df)
            .filter(~became_blank)
            .withColumn("n_chars", F.length("text").cast("long"))
        )

    return apply_preserving_columns(docs, clean)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Copies keep their `doc_id`."""
    return apply_preserving_columns(
        docs, lambda df: explode_copies(plan_source_mix(df)[0])
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the `text` column with `token_ids` and `n_tokens`."""
    return tokenize_documents(docs, BytePairCodec(spark)).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_near_duplicates", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    If `work_dir` is given, each stage is checkpointed there by name, and a rerun on the same input files skips
    completed stages.
    """
    docs = read_documents(spark, sf_dir)
    checkpoints = CheckpointStore(docs, work_dir) if work_dir else None
    for name, transform in STAGES:
        run_stage = partial(transform, spark, docs, sf_dir)
        docs = (
            checkpoints.result(name, run_stage) if checkpoints else stage(run_stage())
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data-dir", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--save", required=True, help="new Parquet folder for the token ids"
    )
    parser.add_argument(
        "--work-dir", help="keep the stages here, so that a stopped run can go on"
    )
    args = parser.parse_args(argv)
    run(build_session(), args.data_dir, args.work_dir).write.parquet(args.save)


if __name__ == "__main__":
    main()
