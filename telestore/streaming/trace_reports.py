"""Traces reported as soon as they have gone quiet, while their spans stream in.

A trace's spans belong to one report until no new one has arrived for some
seconds; later spans begin another report.  Each micro-batch joins the spans
still waiting with the new ones, writes the reports that are complete, and
keeps the rest for the next micro-batch.  Both are stored under the
micro-batch's id, so a replay after a crash writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telestore.store.layout import read_dataset, write_batches
from telestore.streaming.jobs import BatchFn

QUIET_SECONDS = 10
ERROR = "STATUS_CODE_ERROR"
REPORT_COLUMNS = ["trace_id", "first_received", "last_received", "n_spans", "n_errors", "n_roots", "n_orphans", "duration_us"]
REPORTS = ("trace_id string, first_received timestamp, last_received timestamp, n_spans bigint, n_errors bigint, "
           "n_roots bigint, n_orphans bigint, duration_us bigint, batch_id string")
WAITING = ("trace_id string, span_id string, parent_span_id string, start_time timestamp, end_time timestamp, "
           "is_error boolean, received_at timestamp, digest string, batch_id string")


def waiting_spans(spans: DataFrame) -> DataFrame:
    """What reports need of each span, and a digest of the whole row by which exact copies are known."""
    digest = F.sha2(F.to_json(F.struct(*spans.columns), {"ignoreNullFields": "false"}), 256)
    return spans.select("trace_id", "span_id", "parent_span_id", "start_time", "end_time",
                        F.coalesce(F.col("status_code") == ERROR, F.lit(False)).alias("is_error"), "received_at", digest.alias("digest"))


def with_report(spans: DataFrame, quiet_seconds: int = QUIET_SECONDS) -> DataFrame:
    """:func:`waiting_spans` without copies, each with first_received and last_received of its report.

    Spans received within one slot of ``quiet_seconds`` are always of one
    report, so a trace is cut by one row per slot, however many spans it has.
    """
    quiet = quiet_seconds * 1_000_000
    spans = spans.dropDuplicates(["trace_id", "span_id", "received_at", "digest"]).withColumn("slot", F.floor(F.unix_micros("received_at") / F.lit(quiet)))
    slots = spans.groupBy("trace_id", "slot").agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    in_order = Window.partitionBy("trace_id").orderBy("slot")
    gap = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    slots = slots.withColumn("opens", F.when(gap.isNull() | (gap >= quiet), F.col("first")))
    slots = slots.withColumn("first_received", F.last("opens", ignorenulls=True).over(in_order))
    slots = slots.withColumn("last_received", F.max("last").over(Window.partitionBy("trace_id", "first_received")))
    slots = slots.select(F.col("trace_id").alias("_trace"), F.col("slot").alias("_slot"), "first_received", "last_received")
    return spans.join(slots, F.col("trace_id").eqNullSafe(F.col("_trace")) & F.col("slot").eqNullSafe(F.col("_slot"))).drop("_trace", "_slot", "slot")


def reports_of(spans: DataFrame) -> DataFrame:
    """One row per report of the spans that :func:`with_report` gives.

    n_roots counts spans without a parent, n_orphans those whose parent is
    not in the same report.
    """
    named = F.coalesce("parent_span_id", F.lit("")) != ""
    held = spans.select(F.col("trace_id").alias("_trace"), F.col("first_received").alias("_first"), F.col("span_id").alias("_span")).distinct()
    same = F.col("trace_id").eqNullSafe(F.col("_trace")) & F.col("first_received").eqNullSafe(F.col("_first")) & (F.col("parent_span_id") == F.col("_span"))
    return spans.join(held, same, "left").groupBy("trace_id", "first_received", "last_received").agg(
        F.count("*").alias("n_spans"),
        F.count_if("is_error").alias("n_errors"),
        F.count_if(~named).alias("n_roots"),
        F.count_if(named & F.col("_span").isNull()).alias("n_orphans"),
        (F.unix_micros(F.max("end_time")) - F.unix_micros(F.min("start_time"))).alias("duration_us"),
    )


def _before(batch_id: str) -> str:
    stream, _, epoch = batch_id.rpartition("-")
    return f"{stream}-{int(epoch) - 1:010d}"


def trace_batches(spark: SparkSession, root: str, quiet_seconds: int = QUIET_SECONDS) -> BatchFn:
    """Micro-batch job for spans that arrive in the order of received_at; ``root`` belongs to one stream."""
    def process(batch: DataFrame, batch_id: str) -> None:
        kept = read_dataset(spark, f"{root}/waiting", WAITING).where(F.col("batch_id") == _before(batch_id)).drop("batch_id")
        spans = with_report(waiting_spans(batch).unionByName(kept), quiet_seconds).persist()
        try:
            newest = spans.agg(F.max("received_at")).first()[0]
            quiet: Column = F.unix_micros("last_received") + quiet_seconds * 1_000_000 <= F.unix_micros(F.lit(newest))
            quiet = F.coalesce(quiet, F.lit(False))
            named = lambda df: df.withColumn("batch_id", F.lit(batch_id))
            write_batches(named(spans.where(~quiet).drop("first_received", "last_received")), f"{root}/waiting", ["batch_id"])
            write_batches(named(reports_of(spans.where(quiet))), f"{root}/reports", ["batch_id"])
        finally:
            spans.unpersist()

    return process


def quiet_reports(spark: SparkSession, root: str) -> DataFrame:
    """The reports written so far."""
    return read_dataset(spark, f"{root}/reports", REPORTS).select(*REPORT_COLUMNS)


def all_reports(spark: SparkSession, root: str, quiet_seconds: int = QUIET_SECONDS) -> DataFrame:
    """The reports written so far and those of the traces still waiting, as if no further span came."""
    waiting = read_dataset(spark, f"{root}/waiting", WAITING)
    last = waiting.agg(F.max("batch_id")).first()[0]
    rest = reports_of(with_report(waiting.where(F.col("batch_id") == last).drop("batch_id"), quiet_seconds))
    return quiet_reports(spark, root).unionByName(rest.select(*REPORT_COLUMNS))
