"""Base classes and helpers for streaming jobs: output directory, checkpointing and triggers."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from buzzloom.session import set_default
from buzzloom.sources.tables import max_bytes_per_batch
from buzzloom.storage.table import Batch, Table


class StreamJob(ABC):
    """Base class for jobs that incrementally update the tables under `folder` from a stream.

    Spark may replay a micro-batch after a failure. Passing its `Batch` to every write makes the writes
    idempotent, so a job can be stopped at any point and restarted on the same folder.
    """

    def __init__(self, stream: DataFrame, folder: str):
        self.spark = stream.sparkSession
        self.stream = stream
        self.folder = folder

    @abstractmethod
    def process(self, rows: DataFrame, batch: Batch) -> None:
        """Process one micro-batch."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval` (e.g. '30 seconds'), or with `availableNow` if omitted."""
        return self._start(self.stream, self.folder, interval)

    def catch_up(self) -> None:
        """Process all currently available input."""
        self.start().awaitTermination()

    def catch_up_around(self, restart_at: datetime) -> Iterator[None]:
        """Process rows that landed before `restart_at`, then the rest, stopping and yielding after each phase.

        Each phase has its own checkpoint, so a rerun with the same timestamp picks up new rows in both.
        """
        is_before_restart = F.col("landed_at") < restart_at
        for phase, condition in (
            ("before", is_before_restart),
            ("from", ~is_before_restart),
        ):
            query_dir = f"{self.folder}/{phase}_{restart_at.timestamp()}"
            self._start(
                self.stream.filter(condition), query_dir, None
            ).awaitTermination()
            yield

    def _start(
        self, stream: DataFrame, query_dir: str, interval: str | None
    ) -> StreamingQuery:
        def process_batch(rows: DataFrame, batch_id: int) -> None:
            # This only affects the stream's cloned session. Cached batches are too short-lived to be worth compressing.
            set_default(
                rows.sparkSession,
                "spark.sql.inMemoryColumnarStorage.compressed",
                "false",
            )
            query_id = rows.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            self.process(rows, Batch(query_id, batch_id))

        writer = stream.writeStream.foreachBatch(process_batch)
        return configure_stream_writer(writer, query_dir, interval).start()


class ChangeFeedConsumer(ABC):
    """Base class for jobs that apply the change feed of a `source` table to a target `table` in micro-batches.

    The offset is the last source version applied, and is stored in the same commit as the result.
    Each micro-batch reads a bounded number of complete commits after that offset, so its cost is independent of
    the length of the source's history, and changes are applied exactly once even if the job is interrupted.
    """

    FEED = "source"
    table: Table

    def __init__(self, source: Table, folder: str):
        self.spark = source.spark
        self.source = source
        self.folder = folder

    @abstractmethod
    def process(self, changes: DataFrame, batch: Batch) -> None:
        """Apply a micro-batch of source changes. Must make a single write to `table`, passing it `batch`."""

    @property
    def offset(self) -> int:
        return self.table.last_applied(self.FEED) or 0

    def catch_up(self) -> None:
        """Process all currently available changes."""
        latest_version = self.source.version
        while self.offset < latest_version:
            changes, end_version = self.source.changes_after(
                self.offset, max_bytes_per_batch(self.spark)
            )
            self.process(changes, Batch(self.FEED, end_version))

    def start(self, interval: str) -> StreamingQuery:
        """Run `catch_up` on every trigger of a streaming query, which can be monitored and stopped as usual."""
        trigger_stream = self.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )
        writer = trigger_stream.writeStream.foreachBatch(lambda *_: self.catch_up())
        return configure_stream_writer(writer, self.folder, interval).start()


def configure_stream_writer(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> DataStreamWriter:
    """Set the query name and checkpoint location from `folder`, and the trigger as in `StreamJob.start`."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.queryName(folder)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
    )


@contextmanager
def running(
    jobs: Sequence[StreamJob | ChangeFeedConsumer], interval: str
) -> Iterator[list[StreamingQuery]]:
    """Start the jobs, yield their queries, and stop them when the `with` block exits."""
    with ExitStack() as stack:
        queries = []
        for stream_job in jobs:
            queries.append(stream_job.start(interval))
            stack.callback(queries[-1].stop)
        yield queries


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse across several writes, and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def materialize_cache(rows: DataFrame) -> None:
    """Eagerly materialize a `cached` DataFrame so concurrent readers do not each compute the uncached partitions."""
    rows.select().write.format("noop").mode("append").save()
