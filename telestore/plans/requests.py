"""Queries over decoded metric export requests (the ``metric_requests`` table).

Each function takes a session and the folder holding the input tables and
returns a lazy DataFrame.  They are thin compositions of the operators in
:mod:`telestore.operators`: every one is a chain of generators and
projections with no shuffle, except the per-table aggregates, which combine
partially on the map side before their single exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telestore.functions.attributes import attribute_entries, attribute_map
from telestore.operators.flatten import (
    METRIC_TYPES,
    data_points,
    flatten_metrics as flatten_requests,
    metric_entries,
    resource_entries,
)
from telestore.operators.routing import (
    merge_tags as merge_tag_maps,
    reject_rows as reject_units,
    require_service as resource_services,
    routed_points,
    stamp_time as stamp_column,
    with_resource_tags,
    with_service,
)
from telestore.sources.tables import read_metric_requests
from telestore.store.layout import read_rejects, write_rejects
from telestore.workspace import new_run_dir

LINEAGE = ["request_id", "received_at"]
POINT_KEY = ["request_id", "received_at", "resource_pos", "metric_pos", "point_pos"]


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_metric_requests(spark, data_dir)


def flatten_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per data point of every kept metric, for all five types."""
    pts = flatten_requests(_requests(spark, data_dir))
    return pts.select(*POINT_KEY, "metric", "metric_type", "val", "point_time")


def _points_of_type(spark: SparkSession, data_dir: str, type_name: str) -> DataFrame:
    pts = flatten_requests(_requests(spark, data_dir)).where(F.col("metric_type") == type_name)
    return pts.select(*POINT_KEY, "metric", "val", "point_time")


def gauge_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gauge points of kept metrics; val is asDouble, else asInt, else 0."""
    return _points_of_type(spark, data_dir, "gauge")


def sum_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum points of kept metrics; delta and cumulative are not converted."""
    return _points_of_type(spark, data_dir, "sum")


def histogram_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram points of kept metrics; val is the point's sum, or 0."""
    return _points_of_type(spark, data_dir, "histogram")


def summary_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary points of kept metrics; val is the point's sum, or 0."""
    return _points_of_type(spark, data_dir, "summary")


def exp_histogram_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponential histogram points of kept metrics; val is the point's sum, or 0."""
    return _points_of_type(spark, data_dir, "exponential_histogram")


def explode_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per resource entry with its scope, metric-entry and attribute counts."""
    res = resource_entries(_requests(spark, data_dir))
    scopes = F.coalesce(F.col("rm.scopeMetrics"), F.array())
    n_entries = F.aggregate(scopes, F.lit(0), lambda acc, s: acc + F.coalesce(F.size(s.metrics), F.lit(0)))
    return res.select(
        *LINEAGE,
        "resource_pos",
        F.size(scopes).cast("int").alias("n_scopes"),
        n_entries.cast("int").alias("n_metric_entries"),
        F.coalesce(F.size("rm.resource.attributes"), F.lit(0)).cast("int").alias("n_attributes"),
    )


def explode_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per metric entry, numbered across scopes in order."""
    mets = metric_entries(resource_entries(_requests(spark, data_dir)))
    return mets.select(
        *LINEAGE, "resource_pos", "scope_pos", "metric_pos", "metric", "metric_type",
        F.col("n_points").cast("int").alias("n_points"),
    )


def dedup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each metric entry marked kept (first of its name in the resource) or dropped."""
    mets = metric_entries(resource_entries(_requests(spark, data_dir)))
    return mets.select(*LINEAGE, "resource_pos", "metric_pos", "metric", "kept")


def resource_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each resource's attributes as a text map, empty texts removed."""
    res = with_resource_tags(resource_entries(_requests(spark, data_dir)))
    return res.select(*LINEAGE, "resource_pos", F.col("resource_tags").alias("tags"))


def point_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each point's attribute map and its metric's metadata map, empty texts kept."""
    pts = flatten_requests(_requests(spark, data_dir))
    return pts.select(
        *POINT_KEY,
        attribute_map(F.col("point_attributes")).alias("point_tags"),
        attribute_map(F.col("metadata")).alias("fields"),
    )


def require_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per resource entry: its service name (or NULL), whether it is kept, its kept points."""
    res = resource_services(_requests(spark, data_dir))
    return res.select(*LINEAGE, "resource_pos", "service", "kept", F.col("n_points").cast("bigint"))


def _kept_resource_points(requests: DataFrame) -> DataFrame:
    """flatten_metrics rows of resources with a service, with their resource tags."""
    res = with_service(resource_entries(requests)).where(F.col("service").isNotNull())
    res = res.withColumn("resource_tags", attribute_map(F.col("rm.resource.attributes"), drop_empty=True))
    return data_points(metric_entries(res))


def stamp_time(spark: SparkSession, data_dir: str, time_source: str = "arrival") -> DataFrame:
    """Stored time of each point of a kept resource: arrival or event time."""
    pts = _kept_resource_points(_requests(spark, data_dir))
    return pts.select(
        *POINT_KEY,
        F.lit(time_source).alias("time_source"),
        stamp_column(F.col("received_at"), F.col("point_time"), time_source).alias("ts"),
    )


def merge_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept resource's point tags: resource tags overlaid with point tags."""
    pts = _kept_resource_points(_requests(spark, data_dir))
    tags = merge_tag_maps(F.col("resource_tags"), attribute_map(F.col("point_attributes")))
    return pts.select(*POINT_KEY, tags.alias("tags"))


def route_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Database and table of every storable point."""
    return routed_points(_requests(spark, data_dir)).select(*POINT_KEY, "db", "metric")


def list_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (db, metric) tables with their point count and first arrival."""
    pts = routed_points(_requests(spark, data_dir))
    return pts.groupBy("db", "metric").agg(
        F.count(F.lit(1)).alias("n_points"), F.min("received_at").alias("first_received")
    )


def service_metric_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points and total finite value that each service's metric table receives."""
    pts = routed_points(_requests(spark, data_dir))
    finite = ~F.isnan("val") & (F.abs("val") != F.lit(float("inf")))
    return pts.groupBy("db", "metric").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.coalesce(F.sum(F.when(finite, F.col("val"))), F.lit(0.0)).alias("val_sum"),
        F.count(F.when(~finite, F.lit(1))).alias("n_nonfinite"),
    )


def stringify_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every attribute entry of every list in the requests, with its stored text."""
    res = resource_entries(_requests(spark, data_dir))
    resource = res.select(*LINEAGE, F.lit("resource").alias("scope"), F.explode(attribute_entries(F.col("rm.resource.attributes"))).alias("a"))
    mets = res.select(
        *LINEAGE,
        F.explode(
            F.flatten(F.transform(F.coalesce("rm.scopeMetrics", F.array()), lambda s: F.coalesce(s.metrics, F.array())))
        ).alias("m"),
    )
    metadata = mets.select(*LINEAGE, F.lit("metadata").alias("scope"), F.explode(attribute_entries(F.col("m.metadata"))).alias("a"))
    point_lists = F.flatten(
        F.array(
            *[
                F.coalesce(F.transform(F.col(f"m.{member}.dataPoints"), lambda p: p.attributes), F.array())
                for member, _ in METRIC_TYPES
            ]
        )
    )
    points = mets.select(*LINEAGE, F.explode(point_lists).alias("attrs")).select(
        *LINEAGE, F.lit("point").alias("scope"), F.explode(attribute_entries(F.col("attrs"))).alias("a")
    )
    out = resource.unionByName(metadata).unionByName(points)
    return out.select(*LINEAGE, "scope", F.col("a.key").alias("key"), F.col("a.text").alias("text"))


def reject_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the rejected resources and metrics to a rejects table and read it back."""
    rejects = reject_units(_requests(spark, data_dir))
    out_dir = out_dir or new_run_dir(spark, "rejects")
    write_rejects(rejects, out_dir, "batch-0")
    return read_rejects(spark, out_dir).select(
        *LINEAGE, "resource_pos", "metric_pos", "reason", "n_points", "payload"
    )
