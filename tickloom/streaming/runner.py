"""Run streaming queries until the available input is processed, or indefinitely."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count_if
from pyspark.sql.streaming import (
    DataStreamWriter,
    StreamingQuery,
    StreamingQueryListener,
)
from pyspark.sql.streaming.listener import StreamingQueryProgress

log = logging.getLogger(__name__)

_QUARANTINED_METRIC = "set_aside"


@dataclass(frozen=True)
class StreamReport:
    """Metrics for one streaming run or micro-batch.

    Spark drops late ticks after partial aggregation, so `late_groups` is nonzero exactly when ticks
    were dropped, but several ticks in the same window may count as one.
    """

    input_rows: int
    late_groups: int
    set_aside: int


def set_aside(stream: DataFrame, is_rejected: Column) -> DataFrame:
    """Filter out rows matching `is_rejected` and count them in the stream's observed metrics."""
    return stream.observe(
        _QUARANTINED_METRIC, count_if(is_rejected).alias("rows")
    ).filter(~is_rejected)


def for_each_batch(
    stream: DataFrame, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that caches each micro-batch and, if non-empty, calls `write_batch` on it.

    `write_batch` takes the batch and its id. It must be idempotent, as failed batches are replayed.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if batch.count():
                write_batch(batch, batch_id)
        finally:
            batch.unpersist()

    return stream.writeStream.foreachBatch(process_batch)


def drain(writer: DataStreamWriter, checkpoint: str) -> StreamReport:
    """Process all available input, then stop. The next run resumes from `checkpoint`.

    Open windows stay in the checkpoint. A failed write raises, and the next run retries its input.
    """
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return _report_progress(checkpoint, query.recentProgress)


def start_stream(
    writer: DataStreamWriter, checkpoint: str, interval: str
) -> StreamingQuery:
    """Start a query that triggers every `interval`, such as "10 seconds", until stopped.

    Counts of late and excluded ticks are logged after each micro-batch.
    """
    spark = SparkSession.active()
    spark.streams.addListener(_BatchProgressListener(spark, checkpoint))
    named_writer = writer.queryName(checkpoint).option("checkpointLocation", checkpoint)
    return named_writer.trigger(processingTime=interval).start()


class _BatchProgressListener(StreamingQueryListener):
    """Reports progress for each micro-batch of the named query until it terminates."""

    def __init__(self, spark: SparkSession, name: str):
        self.streams = spark.streams
        self.name = name
        self.run_id = None

    def onQueryStarted(self, event) -> None:
        if event.name == self.name and self.run_id is None:
            self.run_id = event.runId

    def onQueryProgress(self, event) -> None:
        if event.progress.runId == self.run_id:
            _report_progress(self.name, [event.progress])

    def onQueryTerminated(self, event) -> None:
        if event.runId == self.run_id:
            self.streams.removeListener(self)


def _report_progress(
    name: str, progress_updates: Sequence[StreamingQueryProgress]
) -> StreamReport:
    state_operators = [
        operator
        for progress in progress_updates
        for operator in progress.stateOperators
    ]
    quarantine_metrics = [
        progress.observedMetrics.get(_QUARANTINED_METRIC)
        for progress in progress_updates
    ]
    report = StreamReport(
        input_rows=sum(progress.numInputRows for progress in progress_updates),
        late_groups=sum(
            operator.numRowsDroppedByWatermark for operator in state_operators
        ),
        set_aside=sum(metric["rows"] for metric in quarantine_metrics if metric),
    )
    if report.late_groups:
        log.warning("%s: dropped %d groups of late ticks", name, report.late_groups)
    if report.set_aside:
        log.warning("%s: set %d ticks aside", name, report.set_aside)
    return report
