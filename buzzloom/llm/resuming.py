"""Checkpointing for the steps of a long-running job, so that an interrupted run can resume."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzloom.llm.corpus import write_table
from buzzloom.storage.files import HadoopFileSystem, staging_folder


class CheckpointStore:
    """Checkpoints of completed steps for one version of a `source` table, which must be read directly from files.

    Adding, modifying or removing a source file starts a new checkpoint directory under `work_dir`. Code and
    configuration changes are not detected, so use a different `work_dir` after those. Checkpoints are never deleted.
    """

    def __init__(self, source: DataFrame, work_dir: str):
        self._spark = source.sparkSession
        self._files = HadoopFileSystem(source.sparkSession, work_dir)
        files = source.select(
            "_metadata.file_path",
            "_metadata.file_size",
            "_metadata.file_modification_time",
        )
        fingerprint = (
            files.distinct()
            .agg(F.hex(F.bit_xor(F.xxhash64(*files.columns))))
            .first()[0]
        )
        self._folder = f"{work_dir}/input-{fingerprint or 'empty'}"

    def result(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read a step's checkpoint. If it is missing, call `compute` and publish the result atomically first."""
        checkpoint_path = f"{self._folder}/{name}"
        if not self._files.exists(checkpoint_path):
            staging_path = staging_folder(self._folder)
            write_table(compute(), staging_path)
            self._files.publish(staging_path, checkpoint_path)
        return self._spark.read.parquet(checkpoint_path)
