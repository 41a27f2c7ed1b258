"""Traces assembled from their spans: extent, depth, services, errors and gaps.

A trace can hold more spans than one task can, and be of any depth.  So no
trace is gathered in one place: every span looks up the span its pointer
names and takes over that span's pointer, which doubles the distance it sees
with each round.  Spans that never see a top lie on a circle or below one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telestore.operators.routing import service_of
from telestore.sources.tables import read_table
from telestore.workspace import remove_run_dir, stored

ERROR = "STATUS_CODE_ERROR"


def span_depths(spans: DataFrame) -> DataFrame:
    """Adds ``is_orphan`` and ``depth`` to spans (trace_id, span_id, parent_span_id, ...).

    An orphan names a parent its trace lacks.  A span without a parent and an
    orphan have depth 1, others one more than their parent; NULL if the
    parents lead in a circle.  A span_id must be unique in its trace.
    """
    keys = spans.select("trace_id", F.col("span_id").alias("parent_span_id"), F.lit(True).alias("found"))
    named = F.coalesce("parent_span_id", F.lit("")) != ""
    linked = spans.join(keys, ["trace_id", "parent_span_id"], "left").select(
        *spans.columns, (named & F.col("found").isNull()).alias("is_orphan"),
        F.when(named & F.col("found"), F.col("parent_span_id")).alias("up"), F.lit(1).cast("long").alias("passed"))
    state, folder = stored(linked, "span-depths")
    waiting, before = state.where("up is not null").count(), -1
    while waiting not in (0, before):
        above = state.select("trace_id", F.col("span_id").alias("up"), F.col("up").alias("next"), F.col("passed").alias("further"))
        moved = state.join(above, ["trace_id", "up"], "left").select(
            *spans.columns, "is_orphan", F.col("next").alias("up"), (F.col("passed") + F.coalesce("further", F.lit(0))).alias("passed"))
        old = folder
        state, folder = stored(moved, "span-depths")
        remove_run_dir(spans.sparkSession, old)
        waiting, before = state.where("up is not null").count(), waiting
    return state.select(*spans.columns, "is_orphan", F.when(F.col("up").isNull(), F.col("passed")).cast("int").alias("depth"))


def summarize_traces(spans: DataFrame) -> DataFrame:
    """One row per trace_id; exact copies of a span count once.

    n_spans; n_roots, spans without a parent; n_orphans, spans whose parent
    is missing; n_looped, spans below no root or orphan; depth, spans on the
    longest way down (0 if all are looped); start_time and duration_us from
    the first start to the last end; n_services, distinct service names;
    n_errors, spans that ended in an error.
    """
    rows = spans.dropDuplicates().select(
        "trace_id", "span_id", "parent_span_id", "start_time", "end_time",
        service_of(F.col("resource_attributes")).alias("service"), (F.col("status_code") == ERROR).alias("is_error"))
    return span_depths(rows).groupBy("trace_id").agg(
        F.count("*").alias("n_spans"),
        F.count_if(F.coalesce("parent_span_id", F.lit("")) == "").alias("n_roots"),
        F.count_if("is_orphan").alias("n_orphans"),
        F.count_if(F.col("depth").isNull()).alias("n_looped"),
        F.coalesce(F.max("depth"), F.lit(0)).alias("depth"),
        F.min("start_time").alias("start_time"),
        (F.unix_micros(F.max("end_time")) - F.unix_micros(F.min("start_time"))).alias("duration_us"),
        F.countDistinct("service").alias("n_services"),
        F.count_if("is_error").alias("n_errors"),
    )


def trace_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of every trace, to find slow, broken or incomplete ones."""
    return summarize_traces(read_table(spark, data_dir, "span_records"))
