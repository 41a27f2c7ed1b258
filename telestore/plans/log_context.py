"""The last value of a metric that a log record's service had reported by then."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telestore.operators.routing import DB_PREFIX, points_of_metrics, routable_metrics, service_of
from telestore.sources.tables import read_metric_requests, read_table

#: Seconds of one service's records and readings that a task works through together.
SLOT_SECONDS = 10
POINT_ORDER = ["received_at", "request_id", "resource_pos", "metric_pos", "point_pos"]


def metric_readings(requests: DataFrame, metric: str) -> DataFrame:
    """db, point_time and val of a metric, one row per db and time: of several points the one received last."""
    points = points_of_metrics(routable_metrics(requests).where(F.col("metric") == metric)).where("point_time is not null")
    return points.groupBy("db", "point_time").agg(F.max_by("val", F.struct(*POINT_ORDER)).alias("val"))


def last_reading(records: DataFrame, readings: DataFrame, slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """``records`` (db, ts, ...) with metric_time and val of the last of ``readings`` (db, point_time, val) at or before ts.

    However old the reading is, it counts; both columns are NULL where there
    is none, or the record has no db or ts.  Repeated records stay.  At most
    one reading per db and time is expected.

    The time of a service is cut into slots, each worked through in a task
    of its own, so a service with most of the records spreads over many
    tasks.  What a slot starts with comes from one row per slot.
    """
    def slot(ts: str) -> Column:
        return F.floor(F.unix_micros(ts) / F.lit(slot_seconds * 1_000_000))

    placed = F.col("db").isNotNull() & F.col("ts").isNotNull()
    reading = F.struct(F.col("point_time").alias("metric_time"), "val")
    rows = records.where(placed).select("db", slot("ts").alias("slot"), F.col("ts").alias("at"), F.lit(2).alias("turn"),
                                        F.lit(None).cast("struct<metric_time:timestamp,val:double>").alias("reading"), F.struct(*records.columns).alias("record"))
    known = readings.select("db", slot("point_time").alias("slot"), F.col("point_time").alias("at"), F.lit(1).alias("turn"), reading.alias("reading"))

    slots = rows.select("db", "slot").distinct().withColumn("reading", F.lit(None).cast("struct<metric_time:timestamp,val:double>"))
    slots = slots.unionByName(known.select("db", "slot", "reading")).groupBy("db", "slot").agg(F.max_by("reading", "reading.metric_time").alias("reading"))
    earlier = Window.partitionBy("db").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = slots.select("db", "slot", F.last("reading", ignorenulls=True).over(earlier).alias("reading")).where("reading is not null")
    # a slot opens with the reading carried into it
    opening = carried.select("db", "slot", F.lit(None).cast("timestamp").alias("at"), F.lit(0).alias("turn"), "reading")

    so_far = Window.partitionBy("db", "slot").orderBy(F.col("at").asc_nulls_first(), "turn").rowsBetween(Window.unboundedPreceding, 0)
    merged = rows.unionByName(known, allowMissingColumns=True).unionByName(opening, allowMissingColumns=True)
    found = merged.withColumn("reading", F.last("reading", ignorenulls=True).over(so_far)).where("turn = 2").select("record.*", "reading.*")
    return found.unionByName(records.where(~placed), allowMissingColumns=True)


def log_services(logs: DataFrame) -> DataFrame:
    """Log records with ``service`` (NULL without one), and ``ts`` as the time of the event or, without it, of its observation."""
    return logs.withColumn("service", service_of(F.col("resource_attributes"))).withColumn("ts", F.coalesce("ts", "observed_ts"))


def metric_at_log_time(spark: SparkSession, data_dir: str, metric: str = "process.memory.usage") -> DataFrame:
    """Each log record with its service's last memory reading, to see what led up to an error."""
    records = log_services(read_table(spark, data_dir, "log_records")).select(
        "ts", "service", "severity_number", "body", F.concat(F.lit(DB_PREFIX), "service").alias("db"))
    return last_reading(records, metric_readings(read_metric_requests(spark, data_dir), metric)).drop("db")
