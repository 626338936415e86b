"""Route posts to the saved models and format their predictions for the gold tables."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzloom.functions.posts import is_english, is_scorable
from buzzloom.models.classifiers import Classifier, load_classifiers, save_classifiers
from buzzloom.models.encoder import Extractor
from buzzloom.storage.table import open_table
from buzzloom.topics import GENERAL, TECHNOLOGIES

KEYWORD_COLUMNS = ("twitter_query", "id", "pk_id", "text", "entity", "score")
KEYWORDS_FUNCTION = "keywords_extraction"


@dataclass(frozen=True)
class Routing:
    """Maps each `twitter_query` to the label set that classifies its posts. Unrouted posts get no prediction."""

    routes: Mapping[str, str] = field(default_factory=dict)
    default: str | None = None

    @property
    def targets(self) -> list[str]:
        """The label sets that posts can be routed to."""
        return sorted({*self.routes.values(), self.default} - {None})

    @property
    def label_sets(self) -> list[str]:
        """All required label sets: the general one and the routing targets."""
        return sorted({GENERAL, *self.targets})

    def label_set(self) -> Column:
        """Return a column expression for the label set that each post is routed to."""
        routes = F.create_map(
            *(F.lit(name) for route in self.routes.items() for name in route)
        )
        return F.coalesce(
            routes.cast("map<string, string>")[F.col("twitter_query")],
            F.lit(self.default),
        )


TECHNOLOGY_ROUTING = Routing({source.tag: source.tag for source in TECHNOLOGIES})


@dataclass(frozen=True)
class Labeller:
    """Labels posts using the general and routed classifiers, keyed by label set.

    `origin` and `versions` identify the models. Stored tables are rescored when they change.
    """

    classifiers: Mapping[str, Classifier]
    routing: Routing = TECHNOLOGY_ROUTING
    origin: str = ""
    versions: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def publish(
        cls, labelled_posts: DataFrame, path: str, routing: Routing = TECHNOLOGY_ROUTING
    ) -> "Labeller":
        """Fit and save the classifiers, then return a labeller loaded from the saved models."""
        spark = labelled_posts.sparkSession
        save_classifiers(labelled_posts, path)
        versions = dict.fromkeys(routing.label_sets, open_table(spark, path).version)
        return cls(
            load_classifiers(spark, path, routing.label_sets), routing, path, versions
        )

    @property
    def identity(self) -> str:
        components = [
            self.origin,
            dict(self.versions),
            dict(self.routing.routes),
            self.routing.default,
        ]
        return json.dumps(components, sort_keys=True)

    def with_versions(self, predictions: DataFrame) -> DataFrame:
        """Add `general_version` and `technology_version`, the versions of the two models that label each post."""
        versions = F.create_map(
            *(F.lit(value) for entry in self.versions.items() for value in entry)
        )
        keys = {
            "general_version": F.lit(GENERAL),
            "technology_version": self.routing.label_set(),
        }
        return predictions.withColumns(
            {name: versions.cast("map<string, int>")[key] for name, key in keys.items()}
        )

    def with_labels(self, posts: DataFrame) -> DataFrame:
        """Add `class_general_label` from the general classifier and `class_openai` from the post's routed classifier.

        The posts are scanned once. Each routed classifier receives null text for posts that are not
        routed to it, and nulls are never passed to a model.
        """
        text = F.col("text")
        route = self.routing.label_set()
        labelled_df = self.classifiers[GENERAL].classify(posts, text, "_general")
        routed_labels = [F.lit(None).cast("string")]
        for i, target in enumerate(self.routing.targets):
            labelled_df = self.classifiers[target].classify(
                labelled_df, F.when(route == target, text), f"_routed{i}"
            )
            routed_labels.append(F.col(f"_routed{i}.label"))
        general_label = F.col("_general.label").alias("class_general_label")
        return labelled_df.select(
            *posts.columns,
            general_label,
            F.coalesce(*routed_labels).alias("class_openai"),
        )

    def predictions(self, posts: DataFrame) -> DataFrame:
        """Build the prediction table's rows by labelling the English posts that have a route."""
        return self.with_labels(
            posts.filter(is_english() & self.routing.label_set().isNotNull())
        )

    def register(self, spark: SparkSession) -> None:
        """Register every classifier as a SQL function named by `classifier_function_name`."""
        for label_set, classifier in self.classifiers.items():
            classifier.register(spark, classifier_function_name(label_set))


def classifier_function_name(label_set: str) -> str:
    """Return the SQL function name for a label set, such as `general_classification`."""
    return f"{label_set}_classification"


def explode_keywords(posts: DataFrame, extractor: Extractor) -> DataFrame:
    """Explode English posts with text into one row per keyword (`entity`, `score`), with nulls if a post has none."""
    keywords_df = extractor.with_keywords(posts.filter(is_scorable()))
    return keywords_df.select(*posts.columns, F.inline_outer("keywords")).withColumn(
        "score", F.expr("float(score)")
    )
