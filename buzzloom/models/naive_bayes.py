"""Naive Bayes implemented with DataFrame operations. All label sets are fitted, and applied, in the same pass.

Both algorithms produce a parameter table with one row per observed `label_set`, `label` and `token`.
A text's score for a label is its `log_prior` plus, for each token in the label set's vocabulary, that
row's `log_likelihood`, falling back to the label's `log_unseen`. Each label also has one row with a null
token, whose `occurrences` counts its examples, so that labels without any tokens are preserved.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzzloom.functions.nulls import all_not_null
from buzzloom.functions.text import tokens
from buzzloom.models.serving import MAX_MODEL_BYTES, estimate_model_bytes
from buzzloom.operators.joins import look_up

_LABEL_KEYS = ["label_set", "label"]


def filter_valid_examples(labelled_posts: DataFrame) -> DataFrame:
    """Return the examples with a non-null label set, text and label."""
    return labelled_posts.filter(all_not_null("label_set", "text", "label"))


def count_tokens(
    examples: DataFrame, text_tokens: Column, *extra_group_cols: str
) -> DataFrame:
    """Count the `occurrences` of each `token` per label set and label. One null token is added to every example."""
    token = F.explode(F.array_append(text_tokens, F.lit(None).cast("string")))
    occurrences = examples.select(*_LABEL_KEYS, *extra_group_cols, token.alias("token"))
    return occurrences.groupBy(occurrences.columns).agg(
        F.count("*").alias("occurrences")
    )


def fit_multinomial(examples: DataFrame) -> DataFrame:
    """Fit the baseline model: multinomial naive Bayes over token counts, with Laplace (add-one) smoothing."""
    return _with_totals(
        count_tokens(filter_valid_examples(examples), tokens("text"))
    ).selectExpr(
        *_LABEL_KEYS,
        "token",
        "occurrences",
        "ln(try_divide(occurrences + 1, label_tokens + vocabulary)) AS log_likelihood",
        "ln(try_divide(1, label_tokens + vocabulary)) AS log_unseen",
        "log_prior",
    )


def fit_complement(examples: DataFrame) -> DataFrame:
    """Fit the production model: complement naive Bayes over `distinct_tokens`."""
    return compute_complement_parameters(
        count_tokens(filter_valid_examples(examples), distinct_tokens("text"))
    )


def compute_complement_parameters(counts: DataFrame) -> DataFrame:
    """Compute complement naive Bayes parameters (Rennie et al., ICML 2003) from the output of `count_tokens`.

    The rarer a token is in all other labels, the higher its weight for a label. The complement has far more
    examples, which makes small and imbalanced label sets much easier to learn. The evidence is spread over
    the other labels, so it is scaled by their count before being added to the log prior.
    """
    complement_tokens = "set_tokens - label_tokens + vocabulary"
    # The term ln(token_total + 1) is constant across labels. Including it lets unseen tokens share one value.
    rarity = "ln((token_total + 1) / (token_total - occurrences + 1))"
    return _with_totals(counts).selectExpr(
        *_LABEL_KEYS,
        "token",
        "occurrences",
        f"(labels - 1) * (ln({complement_tokens}) + {rarity}) AS log_likelihood",
        f"(labels - 1) * ln({complement_tokens}) AS log_unseen",
        "log_prior",
    )


def distinct_tokens(text_col: str) -> Column:
    """Return the deduplicated tokens of a text column."""
    return F.array_distinct(tokens(text_col))


def estimate_model_sizes(parameters: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Return each label set's number of `labels` and an upper bound on its model's in-memory size in `bytes`."""
    num_labels = F.count_if(F.col("token").isNull())
    grouped = parameters.groupBy("label_set", *extra_group_cols)
    return grouped.agg(
        num_labels.alias("labels"),
        estimate_model_bytes("token", num_labels).alias("bytes"),
    )


def predict_labels(
    df: DataFrame, parameters: DataFrame, max_bytes: int = MAX_MODEL_BYTES
) -> DataFrame:
    """Replace each row's `tokens` with the highest-scoring `label` in its `label_set` and that label's `score`.

    `confidence` is the label's softmax probability. The other columns must uniquely identify the row. Scores
    are compared at 6 decimals, and ties go to the first label. The results are null for null tokens or a label
    set without parameters.

    The parameters are joined, so they can be of any size. Up to `max_bytes` they are broadcast,
    and each row's token weights are summed before the shuffle.
    """
    key_cols = [name for name in df.columns if name != "tokens"]
    labels = parameters.filter("token IS NULL")
    width, size = (
        estimate_model_sizes(parameters)
        .selectExpr("coalesce(max(labels), 1)", "coalesce(sum(bytes), 0)")
        .first()
    )

    def join_model(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
        return (
            left.join(F.broadcast(right), keys, "left")
            if size <= max_bytes
            else look_up(left, right, keys)
        )

    # Pivot to one row per token and one column per label, holding the log-likelihood gain over an unseen token.
    label_index = (
        F.row_number().over(Window.partitionBy("label_set").orderBy("label")) - 1
    )
    indexed_labels = labels.select(*_LABEL_KEYS, label_index.alias("slot"))
    gains = (
        parameters.join(indexed_labels, _LABEL_KEYS)
        .groupBy("label_set", "token")
        .agg(
            *(
                F.expr(
                    f"sum(IF(slot = {i}, log_likelihood - log_unseen, 0)) AS gain{i}"
                )
                for i in range(width)
            )
        )
    )
    occurrences = df.selectExpr(
        *key_cols, "tokens IS NOT NULL AS has_text", "explode_outer(tokens) AS token"
    )
    sums_sql = ", ".join(f"sum(gain{i})" for i in range(width))
    gain_totals = (
        join_model(occurrences, gains, ["label_set", "token"])
        .groupBy(*key_cols, "has_text")
        .agg(F.count("gain0").alias("known"), F.expr(f"array({sums_sql}) AS gains"))
    )

    candidate_labels = labels.groupBy("label_set").agg(
        F.sort_array(
            F.collect_list(F.struct("label", "log_prior", "log_unseen"))
        ).alias("choices")
    )
    score_sql = "rint((choice.log_prior + coalesce(known * choice.log_unseen + gains[slot], 0)) * 1e6) / 1e6"
    return (
        join_model(gain_totals, candidate_labels, ["label_set"])
        .withColumn(
            "totals",
            F.expr(
                f"CASE WHEN has_text THEN transform(choices, (choice, slot) -> {score_sql}) END"
            ),
        )
        .withColumn("score", F.array_max("totals"))
        .selectExpr(
            *key_cols,
            "get(choices, CAST(array_position(totals, score) AS INT) - 1).label AS label",
            "score",
            "1 / aggregate(totals, 0D, (odds, total) -> odds + exp(total - score)) AS confidence",
        )
    )


def compute_token_weights(parameters: DataFrame) -> DataFrame:
    """Compute the `weight` of every token and label pair in each label set. The empty token holds the log prior."""
    labels = parameters.filter("token IS NULL").select(
        *_LABEL_KEYS, "log_unseen", "log_prior"
    )
    likelihoods = parameters.groupBy("label_set", "token").agg(
        F.map_from_entries(F.collect_list(F.struct("label", "log_likelihood"))).alias(
            "seen"
        )
    )
    weight_sql = (
        "IF(token IS NULL, log_prior, coalesce(seen[label], log_unseen)) AS weight"
    )
    return likelihoods.join(labels, "label_set").selectExpr(
        *_LABEL_KEYS, "coalesce(token, '') AS token", weight_sql
    )


def _with_totals(counts: DataFrame) -> DataFrame:
    """Add the totals per token, label and label set to the token counts."""
    token_window = Window.partitionBy("label_set", "token")
    counts = counts.withColumns(
        {
            "token_total": F.sum("occurrences").over(token_window),
            "stands_for_token": F.col("label") == F.min("label").over(token_window),
        }
    )
    totals = (
        counts.groupBy(_LABEL_KEYS)
        .agg(
            F.expr("sum(IF(token IS NULL, occurrences, 0)) AS examples"),
            F.expr("sum(IF(token IS NULL, 0, occurrences)) AS label_tokens"),
            F.expr("count_if(stands_for_token AND token IS NOT NULL) AS own_tokens"),
        )
        .selectExpr(
            *_LABEL_KEYS,
            "label_tokens",
            "count(*) OVER (PARTITION BY label_set) AS labels",
            "sum(label_tokens) OVER (PARTITION BY label_set) AS set_tokens",
            "sum(own_tokens) OVER (PARTITION BY label_set) AS vocabulary",
            "ln(examples / sum(examples) OVER (PARTITION BY label_set)) AS log_prior",
        )
    )
    return look_up(counts, totals, _LABEL_KEYS)
