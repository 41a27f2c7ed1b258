"""Route flattened points to a database per service and a table per metric.

A resource needs a usable ``service.name`` resource attribute (present and
not '') to be stored; its points go to database ``metrics_<service>`` (the
service exactly as given) and table ``<metric name>``.  Each point's tags
are its resource's attributes overlaid with its own attributes, the point
winning on a shared key; its fields are the metric's metadata.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telestore.functions.attributes import attribute_map, attribute_text, let
from telestore.operators.flatten import (
    attributes_of_points,
    data_points,
    kept_point_count,
    metric_entries,
    point_count,
    resource_entries,
    with_metric_entries,
)

SERVICE_KEY = "service.name"
DB_PREFIX = "metrics_"
TIME_SOURCES = ("arrival", "event")


def service_of(attrs: Column) -> Column:
    """The usable service name of a resource attribute list, or NULL.

    The text of the last ``service.name`` entry (exact key), NULL when there
    is none or its text is ''.  This equals looking the key up in the
    resource tags, without building the whole map.
    """
    matches = F.filter(F.coalesce(attrs, F.array()), lambda a: a.key == F.lit(SERVICE_KEY))
    text = attribute_text(F.try_element_at(matches, F.lit(-1)).value)
    return let(text, lambda t: F.when(t != F.lit(""), t))


def with_service(resources: DataFrame) -> DataFrame:
    """Add ``service``: the resource's usable service name, or NULL."""
    return resources.withColumn("service", service_of(F.col("rm.resource.attributes")))


def with_resource_tags(resources: DataFrame) -> DataFrame:
    """Add ``resource_tags`` (empty texts dropped) and ``service`` (or NULL)."""
    tags = attribute_map(F.col("rm.resource.attributes"), drop_empty=True)
    return with_service(resources).withColumn("resource_tags", tags)


def require_service(requests: DataFrame, dedup_names: bool = True) -> DataFrame:
    """One row per resource entry with its service, whether it is kept, and its kept points."""
    res = with_metric_entries(with_service(resource_entries(requests)), dedup_names)
    carry = [c for c in res.columns if c not in ("rm", "entries")]
    return res.select(
        *carry,
        F.col("service").isNotNull().alias("kept"),
        kept_point_count(F.col("entries")).alias("n_points"),
    )


def merge_tags(resource_tags: Column, point_tags: Column) -> Column:
    """Every key of either map; the point's text wins on a shared key.

    Maps without a shared key, which most are, are joined as they are.
    """
    shared = F.arrays_overlap(F.map_keys(resource_tags), F.map_keys(point_tags))
    merged = F.map_zip_with(resource_tags, point_tags, lambda k, r, p: F.coalesce(p, r))
    return F.when(~shared, F.map_concat(resource_tags, point_tags)).otherwise(merged)


def stamp_time(arrival: Column, point_time: Column, time_source: str = "arrival") -> Column:
    """Stored time: arrival time, or for backfills the point's own time when it has one."""
    if time_source not in TIME_SOURCES:
        raise ValueError(f"time_source must be one of {TIME_SOURCES}, got {time_source!r}")
    if time_source == "arrival":
        return arrival
    return F.coalesce(point_time, arrival)


def routable_metrics(requests: DataFrame, dedup_names: bool = True) -> DataFrame:
    """Kept, typed, named metric entries of resources with a service, with fields."""
    res = with_service(resource_entries(requests)).where(F.col("service").isNotNull())
    res = res.withColumn("resource_tags", attribute_map(F.col("rm.resource.attributes"), drop_empty=True))
    mets = metric_entries(res, dedup_names)
    mets = mets.where(
        F.col("kept") & F.col("metric_type").isNotNull() & F.col("metric").isNotNull() & (F.col("metric") != "")
    )
    return mets.withColumn("fields", attribute_map(F.col("m.metadata")))


def routed_points(
    requests: DataFrame,
    time_source: str = "arrival",
    arrival_col: str = "received_at",
    dedup_names: bool = True,
    int_values: str = "cast",
) -> DataFrame:
    """Every storable point with db, metric, metric_type, val, ts, tags and fields.

    ``arrival_col`` names the column holding each request's arrival time.
    Lineage columns of the input are carried through.
    """
    return points_of_metrics(routable_metrics(requests, dedup_names), time_source, arrival_col, int_values)


def points_of_metrics(metrics: DataFrame, time_source: str = "arrival", arrival_col: str = "received_at", int_values: str = "cast") -> DataFrame:
    """The routed points of some of the metrics that :func:`routable_metrics` gives."""
    pts = data_points(metrics, int_values)
    pts = pts.withColumn("point_tags", attribute_map(F.col("point_attributes")))
    pts = pts.withColumn("tags", merge_tags(F.col("resource_tags"), F.col("point_tags")))
    pts = pts.withColumn("db", F.concat(F.lit(DB_PREFIX), F.col("service")))
    pts = pts.withColumn("ts", stamp_time(F.col(arrival_col), F.col("point_time"), time_source))
    return pts.drop("resource_tags", "point_tags", "service", "metadata", "point_attributes", "time_unix_nano")


def keys_of_metrics(metrics: DataFrame) -> DataFrame:
    """One row per metric that has points, of those that :func:`routable_metrics` gives.

    Besides lineage, position, db and metric it has n_points, the keys of
    all its points' tags and fields, and the tag keys of its first point;
    keys may repeat there.
    No point is laid out for it.
    """
    carry = [c for c in metrics.columns if c not in ("m", "kept", "scope_pos", "metric_type", "resource_tags", "fields", "service")]
    lists = metrics.where("n_points > 0").withColumn("lists", attributes_of_points(F.col("m")))

    def tag_keys(attrs: Column) -> Column:
        return F.concat(F.map_keys("resource_tags"), F.array_compact(attrs["key"]))

    return lists.select(
        *carry,
        F.concat(F.lit(DB_PREFIX), F.col("service")).alias("db"),
        F.lit(0).alias("point_pos"),
        tag_keys(F.flatten("lists")).alias("tag_keys"),
        tag_keys(F.col("lists")[0]).alias("first_keys"),
        F.map_keys("fields").alias("field_keys"),
    )


def reject_rows(requests: DataFrame, dedup_names: bool = True) -> DataFrame:
    """What cannot be stored, with a reason; everything else is still written.

    ``no_service``: a resource entry without a usable service name
    (metric_pos NULL, n_points its kept metrics' points).
    ``no_metric_name``: a kept metric of a kept resource whose name is NULL
    or ''.  ``payload`` holds the rejected element as JSON text.
    """
    unnamed = F.exists(F.coalesce(F.col("rm.scopeMetrics"), F.array()), lambda scope: F.exists(
        F.coalesce(scope.metrics, F.array()), lambda m: F.coalesce(m["name"], F.lit("")) == ""))
    # most resources have nothing to reject and go before their entries are laid out
    res = with_service(resource_entries(requests)).where(F.col("service").isNull() | unnamed)
    res = with_metric_entries(res, dedup_names)
    lineage = [c for c in res.columns if c not in ("rm", "entries", "service")]
    whole = F.array(F.struct(
        F.lit(None).cast("int").alias("metric_pos"),
        F.lit("no_service").alias("reason"),
        kept_point_count(F.col("entries")).alias("n_points"),
        F.to_json(F.col("rm")).alias("payload"),
    ))
    metrics = F.array_compact(F.transform("entries", lambda e, i: F.when(e.kept & (F.coalesce(e.m["name"], F.lit("")) == ""), F.struct(
        i.alias("metric_pos"),
        F.lit("no_metric_name").alias("reason"),
        point_count(e.m).cast("bigint").alias("n_points"),
        F.to_json(e.m).alias("payload"),
    ))))
    return res.select(*lineage, F.inline(F.when(F.col("service").isNull(), whole).otherwise(metrics)))
