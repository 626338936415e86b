"""File-based registry that stores all of a deployment's models in one directory.

    classifiers/       a versioned table; each version holds the classifiers that were fitted together
    names/<version>    the label sets published in that version
    stages/<stage>/    the version of each classifier assigned to the stage, with history
    encoder/           the word vectors of the keyword extractor

Publishing does not affect scoring jobs, which load models by stage or version and read no training examples.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzloom.models.classifiers import save_classifiers, build_classifiers
from buzzloom.models.encoder import Encoder
from buzzloom.models.scoring import TECHNOLOGY_ROUTING, Labeller, Routing
from buzzloom.storage.files import HadoopFileSystem
from buzzloom.storage.table import Table, open_table

PRODUCTION, STAGING = "Production", "Staging"


class ModelRegistry:
    """Stores the keyword extractor and tracks classifiers by name (their label set), version and stage."""

    def __init__(self, spark: SparkSession, root_dir: str):
        self._spark = spark
        self._folder = root_dir
        self._files = HadoopFileSystem(spark, root_dir)

    def publish(
        self, examples: DataFrame, names: Sequence[str] = (), baseline: bool = False
    ) -> dict[str, int]:
        """Fit the named label sets (by default, all with examples) as a new version. Return the version by name."""
        train_df = (
            examples.filter(F.col("label_set").isin(*names)) if names else examples
        )
        save_classifiers(train_df, f"{self._folder}/classifiers", baseline)
        table = self._classifiers()
        names = list(names) or [
            name for (name,) in table.read().select("label_set").distinct().collect()
        ]
        self._files.write_json(f"{self._folder}/names/{table.version}", names)
        return dict.fromkeys(names, table.version)

    def promote(self, versions: Mapping[str, str | int], stage: str) -> None:
        """Atomically assign these versions to a stage, leaving its other classifiers unchanged."""
        resolved = {
            name: self.resolve(name, version_ref)
            for name, version_ref in versions.items()
        }
        self._files.write_next(
            f"{self._folder}/stages/{stage}", self.stage(stage) | resolved
        )

    def stage(self, stage: str) -> dict[str, int]:
        """Return the version of each classifier in a stage."""
        return self._files.read_newest(f"{self._folder}/stages/{stage}") or {}

    def resolve(self, name: str, version_ref: str | int) -> int:
        """Resolve a stage name or version number to a published version of the classifier."""
        version = (
            self.stage(version_ref).get(name)
            if isinstance(version_ref, str)
            else version_ref
        )
        manifest_path = f"{self._folder}/names/{version}"
        if not self._files.exists(manifest_path) or name not in self._files.read_json(
            manifest_path
        ):
            raise ValueError(
                f"{self._folder} has no classifier {name!r} in stage or version {version_ref!r}"
            )
        return version

    def parameters(self, versions: Mapping[str, int]) -> DataFrame:
        """Read each classifier's parameters at its version. Classifiers fitted together are read in one scan."""
        table = self._classifiers()
        names = defaultdict(list)
        for name, version in versions.items():
            names[version].append(name)
        version_dfs = (
            table.written(version).filter(F.col("label_set").isin(names[version]))
            for version in names
        )
        return reduce(DataFrame.union, version_dfs, table.read().limit(0))

    def labeller(
        self,
        version_ref: str | int = PRODUCTION,
        routing: Routing = TECHNOLOGY_ROUTING,
        exceptions: Mapping[str, str | int] | None = None,
    ) -> Labeller:
        """Build a labeller from a stage or version. `exceptions` overrides it for individual classifiers."""
        versions = {
            name: self.resolve(name, (exceptions or {}).get(name, version_ref))
            for name in routing.label_sets
        }
        classifiers = build_classifiers(self.parameters(versions), routing.label_sets)
        return Labeller(classifiers, routing, self._files.uri(self._folder), versions)

    def production(
        self, examples: DataFrame, routing: Routing = TECHNOLOGY_ROUTING
    ) -> Labeller:
        """Return the Production labeller, first fitting and promoting any classifiers missing from that stage."""
        if missing := sorted(set(routing.label_sets) - self.stage(PRODUCTION).keys()):
            self.promote(self.publish(examples, missing), PRODUCTION)
        return self.labeller(PRODUCTION, routing)

    def publish_extractor(self, word_vectors: DataFrame) -> None:
        Encoder(word_vectors).save(f"{self._folder}/encoder")

    def extractor(self) -> Encoder:
        return Encoder.load(self._spark, f"{self._folder}/encoder")

    def _classifiers(self) -> Table:
        return open_table(self._spark, f"{self._folder}/classifiers")
