"""Structured Streaming ingest: the batch jobs run once per micro-batch.

Every stream reads files with a declared schema and a bounded number of
files per micro-batch, and hands each micro-batch to the same job the batch
path uses, inside ``foreachBatch`` with batch id ``s-<stream>-<epoch>``; the stream's id
is kept in its checkpoint, so streams that share a store never meet.  Because
each job replaces only its own batch partitions, a micro-batch that is
replayed after a stop or crash (Spark replays the last uncommitted epoch
from the checkpoint) replaces its partial output and adds no rows.

Arrival time for landing lines is ``current_timestamp()`` taken in the
streaming plan, which Spark records in the offset log, so a replay stamps
the same time again.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telestore.operators.logs import log_table as project_logs
from telestore.plans.ingest import IngestOptions, ingest_batch
from telestore.plans.ingest_json import ingest_lines
from telestore.plans.traces import LOG_DIMENSIONS, TraceConfig, export_span_batch, write_logs
from telestore.schemas import INPUT_TABLES, NARROW_METRIC_REQUESTS

DEFAULT_FILES_PER_TRIGGER = 4

BatchFn = Callable[[DataFrame, str], None]


def stream_batch_id(stream_id: str, epoch_id: int) -> str:
    return f"s-{stream_id}-{epoch_id:010d}"


def file_stream(spark: SparkSession, folder: str, table: str, files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """A stream of Parquet files of one input table, oldest first, bounded per trigger.

    Of metric requests only the members that the ingest uses are read.
    """
    return (
        spark.readStream.schema(NARROW_METRIC_REQUESTS if table == "metric_requests" else INPUT_TABLES[table])
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(folder)
    )


def run_stream(source: DataFrame, checkpoint_dir: str, process: BatchFn) -> StreamingQuery:
    """Start a stream that calls ``process(batch, batch_id)`` per micro-batch until input is exhausted."""
    stream_id: Future[str] = Future()

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        process(batch, stream_batch_id(stream_id.result(), epoch_id))

    query = (
        source.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    stream_id.set_result(str(query.id))
    return query


def metric_batches(spark: SparkSession, root: str, options: IngestOptions) -> BatchFn:
    """Micro-batch job for metric requests: the batch ingest job on each micro-batch."""
    return lambda batch, batch_id: ingest_batch(spark, batch, root, batch_id, options)


def json_batches(spark: SparkSession, root: str, options: IngestOptions) -> BatchFn:
    """Micro-batch job for landed lines carrying an ``arrival`` column."""
    return lambda batch, batch_id: ingest_lines(spark, batch, root, batch_id, F.col("arrival"), options)


def with_arrival(lines: DataFrame) -> DataFrame:
    """Stamp each micro-batch's arrival time in the streaming plan."""
    return lines.withColumn("arrival", F.current_timestamp())


def span_batches(config: TraceConfig, root: str) -> BatchFn:
    return lambda batch, batch_id: export_span_batch(batch, config, root, batch_id)


def log_batches(root: str, dimensions: list[str] = LOG_DIMENSIONS) -> BatchFn:
    return lambda batch, batch_id: write_logs(project_logs(batch, dimensions), root, batch_id)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now stream to take in all input; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
