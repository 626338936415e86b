"""Working directories on shared storage, so that intermediate results survive executor loss."""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from buzzloom.storage.table import Table


def shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="buzzloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared root."""
    return f"{shared_root(spark)}/buzzloom/{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize the rows as Parquet on shared storage, truncating lineage and giving Spark size statistics."""
    folder = new_folder(rows.sparkSession)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like `materialize`, but also return aggregate metrics computed in the same pass."""
    observation = Observation()
    metric_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


def store(rows: DataFrame, path: str | None, comment: str) -> DataFrame:
    """Overwrite the table at `path`, or create one if no path is given, and return the stored rows."""
    spark = rows.sparkSession
    return Table(spark, path or new_folder(spark), rows.schema, comment).replace(rows)
