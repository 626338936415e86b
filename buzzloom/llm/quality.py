"""Quality filtering: two fixed thresholds, then robust multivariate outlier detection per language and source.

Each document's statistics form a feature vector. A minimum covariance determinant model (see `mcd`) is fitted per
language and source, and vectors too far from it are rejected. Each source's baseline is thus learned from all of its
documents, and low-quality documents cannot mask themselves unless they make up more than a quarter of the source.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzloom.llm.corpus import (
    broadcast_if_small,
    stage,
    unique_column_name,
    with_struct_fields,
)
from buzzloom.llm.mcd import RobustCovariance, chi_square_quantile
from buzzloom.llm.text_statistics import text_statistics
from buzzloom.operators.joins import look_up

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Feature expressions: log lengths and square roots of ratios, which are closer to normally distributed than the raw
# values. Each maps to its resolution, the variation seen in ordinary prose that carries no quality signal.
FEATURE_RESOLUTIONS = {
    "ln(word_chars / n_words)": 0.06,
    "ln(n_words / n_lines)": 0.4,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_capitals / word_chars)": 0.05,
    "sqrt(n_digits / word_chars)": 0.08,
    "sqrt(n_dup_lines / n_lines)": 0.15,
    "sqrt(n_repeat_words / n_words)": 0.15,
}


def add_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the `text_statistics` counts and a `base_failed` flag (fewer than 50 words, or more than half repeated)."""
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    return with_struct_fields(docs, text_statistics("text")).withColumn(
        "base_failed", base_failed
    )


def evaluate_quality(
    metrics: DataFrame, significance: float = 1e-6, min_group_size: int = 100
) -> DataFrame:
    """Add the Mahalanobis `distance` and a `kept` flag to the output of `add_quality_metrics`, which is read twice.

    Documents that fail the base rules, including null and empty texts, are rejected and excluded from fitting. The
    rest are rejected if their tail probability under a normal distribution is below `significance`. A language and
    source with fewer than `min_group_size` of them falls back to the language model, then to the corpus-wide model;
    without either, the distance is null and the document is kept. Duplicate rows each count and get the same result.
    """
    estimator = RobustCovariance(list(FEATURE_RESOLUTIONS.values()))
    features = F.when(~F.col("base_failed"), F.array(*map(F.expr, FEATURE_RESOLUTIONS)))
    groups = F.array(_group("lang", "source"), _group("lang"), _group()).alias("groups")
    sample_hash = F.xxhash64("doc_id", features).alias("draw")
    points = stage(
        metrics.filter("NOT base_failed").select(
            groups, features.alias("x"), sample_hash
        )
    )
    models = estimator.fit(
        points.select(F.explode("groups").alias("group"), "x", "draw"), min_group_size
    )

    levels = (
        points.select("groups")
        .distinct()
        .selectExpr("groups[0] AS own", "posexplode(groups) AS (level, group)")
    )
    best_models = stage(
        look_up(levels, models, ["group"], "inner")
        .groupBy("own")
        .agg(F.min_by("model", "level"))
    )
    x_col, group_col, model_col = (
        unique_column_name(metrics, name) for name in ("_x", "_own", "_model")
    )
    df = metrics.withColumns({x_col: features, group_col: _group("lang", "source")})
    df = df.join(
        broadcast_if_small(best_models.toDF(group_col, model_col)), group_col, "left"
    )
    threshold = chi_square_quantile(1 - significance, len(FEATURE_RESOLUTIONS)) ** 0.5
    df = df.withColumn(
        "distance", F.sqrt(estimator.squared_distance(x_col, model_col))
    ).drop(x_col, group_col, model_col)
    return df.withColumn(
        "kept",
        ~F.col("base_failed") & F.coalesce(F.col("distance") <= threshold, F.lit(True)),
    )


def _group(*columns: str) -> Column:
    return F.to_json(F.array(*columns).cast("array<string>"))
