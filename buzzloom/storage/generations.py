"""Locate a deployment's silver and gold tables, which are stored in numbered generations under one root."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from buzzloom.storage.files import HadoopFileSystem
from buzzloom.storage.table import Table, open_table

_TABLE_FOLDERS = {
    "silver_posts": "silver/table",
    "quarantine": "silver/quarantine",
    "load_log": "silver/log",
    "predictions": "predictions/table",
    "keywords": "keywords/table",
}


def mark_ready(spark: SparkSession, generation: str) -> None:
    """Write the marker file that makes a generation's folder available to readers."""
    fs = HadoopFileSystem(spark, generation)
    if not fs.exists(f"{generation}/_ready.json"):
        fs.write_json(
            f"{generation}/_ready.json", {"since": datetime.now(UTC).isoformat()}
        )


def latest_ready_generation(spark: SparkSession, root: str) -> str | None:
    """Return the folder of the latest generation that has caught up at least once, or None."""
    fs = HadoopFileSystem(spark, root)
    folders = (f"{root}/{number}" for number in reversed(fs.numbered(root)))
    return next(
        (folder for folder in folders if fs.exists(f"{folder}/_ready.json")), None
    )


def current_tables(spark: SparkSession, root: str) -> dict[str, Table]:
    """Return the tables of the `latest_ready_generation`, keyed by name."""
    if (generation := latest_ready_generation(spark, root)) is None:
        raise FileNotFoundError(f"no generation under {root} has caught up yet")
    fs = HadoopFileSystem(spark, root)
    paths = {name: f"{generation}/{folder}" for name, folder in _TABLE_FOLDERS.items()}
    return {
        name: open_table(spark, path) for name, path in paths.items() if fs.exists(path)
    }
