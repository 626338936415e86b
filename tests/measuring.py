"""Collect Spark task metrics for a block of test code."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def counting_work(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated on exit with the block's `rows_read` (from files) and `rows_shuffled`."""
    context = spark.sparkContext._jsc.sc()

    def get_stage_ids() -> set[int]:
        context.listenerBus().waitUntilEmpty()
        jobs = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
            context.statusStore().jobsList(None)
        )
        return {
            int(stage_id)
            for job in jobs
            for stage_id in job.stageIds().mkString(" ").split()
        }

    metrics = Counter()
    previous_stage_ids = get_stage_ids()
    yield metrics
    for stage_id in get_stage_ids() - previous_stage_ids:
        stage_data = context.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            rows_read=stage_data.inputRecords(),
            rows_shuffled=stage_data.shuffleReadRecords(),
        )
