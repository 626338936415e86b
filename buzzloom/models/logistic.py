"""A classification layer on top of fixed features: multinomial logistic regression per label set."""

from functools import partial

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzloom.session import run_concurrently

_WEIGHTS_SCHEMA = pa.schema(
    {
        "label_set": pa.string(),
        "label": pa.string(),
        "intercept": pa.float64(),
        "weights": pa.list_(pa.float64()),
    }
)


def fit_layers(examples: DataFrame, penalty: float) -> DataFrame:
    """Fit on the examples' `features` and return one row of `intercept` and `weights` per `label_set` and `label`.

    Minimises the mean log loss plus `penalty` times the sum of squared weights. Intercepts are not regularized,
    and features are not standardized.
    """
    labels_by_set: dict[str, list[str]] = {}
    for label_set, label in sorted(
        examples.select("label_set", "label").distinct().collect()
    ):
        labels_by_set.setdefault(label_set, []).append(label)

    spark = examples.sparkSession
    layers = run_concurrently(
        spark,
        *(
            partial(_fit_layer, examples, *item, penalty)
            for item in labels_by_set.items()
        ),
    )
    rows = [dict(zip(_WEIGHTS_SCHEMA.names, row)) for layer in layers for row in layer]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _WEIGHTS_SCHEMA))


def with_probabilities(df: DataFrame, layers: DataFrame) -> DataFrame:
    """Add `probabilities`, a map keyed by the labels of the row's `label_set`, and the top label as `predicted`."""
    label_params = F.sort_array(
        F.collect_list(F.struct("label", "intercept", "weights"))
    )
    layers_by_set = layers.groupBy("label_set").agg(label_params.alias("layer"))
    logit = "aggregate(zip_with(unit.weights, features, (w, x) -> w * x), unit.intercept, (sum, term) -> sum + term)"
    return (
        df.join(F.broadcast(layers_by_set), "label_set", "left")
        .withColumn("logits", F.expr(f"transform(layer, unit -> {logit})"))
        .withColumn(
            "odds", F.expr("transform(logits, logit -> exp(logit - array_max(logits)))")
        )
        .withColumn(
            "all_odds", F.expr("aggregate(odds, 0D, (sum, term) -> sum + term)")
        )
        .selectExpr(
            *df.columns,
            "map_from_arrays(layer.label, transform(odds, share -> share / all_odds)) AS probabilities",
            "get(layer, CAST(array_position(logits, array_max(logits)) AS INT) - 1).label AS predicted",
        )
    )


def _fit_layer(
    examples: DataFrame, label_set: str, labels: list[str], penalty: float
) -> list[tuple]:
    train_df = examples.filter(F.col("label_set") == label_set)
    if len(labels) == 1:
        return [(label_set, labels[0], 0.0, [0.0] * len(train_df.first()["features"]))]
    label_index = F.array_position(F.lit(labels), F.col("label")) - 1
    estimator = LogisticRegression(
        family="multinomial",
        regParam=2 * penalty,
        standardization=False,
        tol=1e-8,
        maxIter=1000,
    )
    model = estimator.fit(
        train_df.select(
            label_index.alias("label"), array_to_vector("features").alias("features")
        )
    )
    label_params = zip(
        labels, model.interceptVector.toArray(), model.coefficientMatrix.toArray()
    )
    return [(label_set, *params) for params in label_params]
