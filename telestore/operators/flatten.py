"""Flatten nested metric export requests.

The walk is request -> resource entry -> metric entry (scopes, then metrics
in list order) -> data point.  It is a chain of ``posexplode`` generators
with no shuffle.  Repeated metric names are resolved on the per-resource
array before the metric explode, so a dropped metric never has its points
exploded, and the same plan works on a stream.

Columns of the input other than ``resourceMetrics`` (request_id,
received_at, file_path, line_no, a batch time, ...) are carried through as
lineage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telestore.functions.attributes import let

RESOURCE_METRICS = "resourceMetrics"

# The five metric type members, in the order they are checked, with the
# name used for them in the tables.
METRIC_TYPES = [
    ("gauge", "gauge"),
    ("sum", "sum"),
    ("histogram", "histogram"),
    ("summary", "summary"),
    ("exponentialHistogram", "exponential_histogram"),
]
_NUMBER_TYPES = {"gauge", "sum"}


def resource_entries(requests: DataFrame) -> DataFrame:
    """One row per resource entry: lineage, ``resource_pos`` and ``rm``."""
    lineage = [c for c in requests.columns if c != RESOURCE_METRICS]
    return requests.select(*lineage, F.posexplode(RESOURCE_METRICS).alias("resource_pos", "rm"))


def metric_entry_list(rm: Column) -> Column:
    """All metric entries of one resource, in scope then list order."""
    per_scope = F.transform(
        F.coalesce(rm.scopeMetrics, F.array()),
        lambda s, si: F.transform(
            F.coalesce(s.metrics, F.array()), lambda m: F.struct(si.alias("scope_pos"), m.alias("m"))
        ),
    )
    return F.flatten(per_scope)


def metric_type(m: Column) -> Column:
    """Name of the first set type member of a metric, NULL when untyped."""
    expr = F.lit(None).cast("string")
    for member, name in reversed(METRIC_TYPES):
        expr = F.when(m[member].isNotNull(), F.lit(name)).otherwise(expr)
    return expr


INT_VALUES = ("cast", "zero")


def unified_points(m: Column, int_values: str = "cast") -> Column:
    """The metric's data points as array<struct<attributes, time_unix_nano, val>>.

    For gauges and sums the value is asDouble, else asInt as a double, else
    0.0; for the three distribution types it is the point's sum, or 0.0.
    With ``int_values='zero'`` integer points read 0.0 instead, as exporters
    that only ever read the double member store them.
    """
    if int_values not in INT_VALUES:
        raise ValueError(f"int_values must be one of {INT_VALUES}, got {int_values!r}")

    def number(p: Column) -> Column:
        as_int = p.asInt.cast("double") if int_values == "cast" else F.when(p.asInt.isNotNull(), F.lit(0.0))
        return F.struct(
            p.attributes.alias("attributes"),
            p.timeUnixNano.alias("time_unix_nano"),
            F.coalesce(p.asDouble, as_int, F.lit(0.0)).alias("val"),
        )

    def distribution(p: Column) -> Column:
        return F.struct(
            p.attributes.alias("attributes"),
            p.timeUnixNano.alias("time_unix_nano"),
            F.coalesce(p.sum, F.lit(0.0)).alias("val"),
        )

    expr = None
    for member, _name in METRIC_TYPES:
        fn = number if member in _NUMBER_TYPES else distribution
        pts = F.transform(m[member].dataPoints, fn)
        expr = F.when(m[member].isNotNull(), pts) if expr is None else expr.when(m[member].isNotNull(), pts)
    return expr


def point_count(m: Column) -> Column:
    """Length of the set type member's dataPoints; 0 when NULL or untyped."""
    expr = F.lit(0)
    for member, _name in reversed(METRIC_TYPES):
        expr = F.when(m[member].isNotNull(), F.coalesce(F.size(m[member].dataPoints), F.lit(0))).otherwise(expr)
    return expr


def attributes_of_points(m: Column) -> Column:
    """The attribute list of each data point of the set type member; NULL without points."""
    expr = F.lit(None)
    for member, _name in reversed(METRIC_TYPES):
        lists = F.transform(m[member].dataPoints, lambda p: F.coalesce(p.attributes, F.array()))
        expr = F.when(m[member].isNotNull(), lists).otherwise(expr)
    return expr


def with_metric_entries(resources: DataFrame, dedup_names: bool = True) -> DataFrame:
    """Add ``entries``: array<struct<scope_pos, m, first_pos, kept>> for each resource.

    ``first_pos`` is the position of the first entry with the same name
    within the resource (NULL counts as ''); ``kept`` is true for that first
    entry.  An untyped or empty metric still claims its name.  With
    ``dedup_names=False`` every entry is kept.
    """
    raw = resources.withColumn("entries", metric_entry_list(F.col("rm")))
    if not dedup_names:
        return raw.withColumn(
            "entries",
            F.transform(
                "entries", lambda e, i: F.struct(e.scope_pos, e.m, i.alias("first_pos"), F.lit(True).alias("kept"))
            ),
        )
    first = raw.withColumn("_first", first_positions(F.transform("entries", lambda e: F.coalesce(e.m["name"], F.lit("")))))
    return first.withColumn(
        "entries",
        F.transform(
            F.arrays_zip(F.col("entries").alias("e"), F.col("_first").alias("first")),
            lambda z, i: F.struct(
                z["e"].scope_pos.alias("scope_pos"), z["e"].m.alias("m"), z["first"].alias("first_pos"), (z["first"] == i).alias("kept")
            ),
        ),
    ).drop("_first")


def first_positions(names: Column) -> Column:
    """For each name of a list, the position of its first occurrence.

    The list is bound once, so its elements are not worked out again for
    every lookup.
    """
    return let(names, lambda bound: F.transform(bound, lambda n: (F.array_position(bound, n) - 1).cast("int")))


def kept_point_count(entries: Column) -> Column:
    """Points of the kept metric entries of one resource."""
    return F.aggregate(
        F.filter(entries, lambda e: e.kept), F.lit(0).cast("bigint"), lambda acc, e: acc + point_count(e.m)
    )


def metric_entries(resources: DataFrame, dedup_names: bool = True) -> DataFrame:
    """One row per metric entry of each resource (kept or not).

    Adds metric_pos, scope_pos, metric (name as given), metric_type,
    n_points, kept and ``m`` (the metric struct); drops ``rm``.
    """
    df = with_metric_entries(resources, dedup_names)
    carry = [c for c in df.columns if c not in ("rm", "entries")]
    df = df.select(*carry, F.posexplode("entries").alias("metric_pos", "e"))
    return df.select(
        *carry,
        "metric_pos",
        F.col("e.scope_pos").alias("scope_pos"),
        F.col("e.m.name").alias("metric"),
        metric_type(F.col("e.m")).alias("metric_type"),
        point_count(F.col("e.m")).alias("n_points"),
        F.col("e.kept").alias("kept"),
        F.col("e.m").alias("m"),
    )


def point_time(time_unix_nano: Column) -> Column:
    """Point time in microseconds; NULL when the nanosecond time is 0 or NULL."""
    return F.when(time_unix_nano != 0, F.timestamp_micros(F.call_function("div", time_unix_nano, F.lit(1000))))


def data_points(metrics: DataFrame, int_values: str = "cast") -> DataFrame:
    """One row per data point of each kept metric entry.

    Adds point_pos, val, point_time and point_attributes; drops ``m``.
    ``metric`` becomes '' for a NULL name.  Untyped metrics give no rows.
    """
    kept = metrics.where(F.col("kept") & F.col("metric_type").isNotNull())
    carry = [c for c in kept.columns if c not in ("m", "metric", "kept", "n_points", "scope_pos")]
    df = kept.select(
        *carry,
        F.coalesce(F.col("metric"), F.lit("")).alias("metric"),
        F.col("m.metadata").alias("metadata"),
        F.posexplode(unified_points(F.col("m"), int_values)).alias("point_pos", "p"),
    )
    carry = [c for c in df.columns if c != "p"]
    return df.select(
        *carry,
        F.col("p.val").alias("val"),
        point_time(F.col("p.time_unix_nano")).alias("point_time"),
        F.col("p.attributes").alias("point_attributes"),
        F.col("p.time_unix_nano").alias("time_unix_nano"),
    )


def flatten_metrics(requests: DataFrame, dedup_names: bool = True, int_values: str = "cast") -> DataFrame:
    """Long form: one row per data point of every kept metric, all resources."""
    return data_points(metric_entries(resource_entries(requests), dedup_names), int_values)
