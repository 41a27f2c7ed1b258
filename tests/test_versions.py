"""Rewrites and snapshots: readers see the old or the new points, never both or neither."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import attrs, metric, npoint, requests_df, resource
from telestore.store import layout, versions
from telestore.workspace import new_run_dir

T0 = dt.datetime(2026, 11, 2, 1, tzinfo=dt.timezone.utc)


def request(i, at, val, sender="gw"):
    return i, at, sender, [resource(attrs(**{"service.name": "api"}), [metric("lat", "gauge", [npoint(val), npoint(val)])])]


def write(spark, requests, root, batch):
    """Stores routed points directly, which is all these tests need of an ingest."""
    resources = requests.select("request_id", "received_at", F.explode("resourceMetrics").alias("r"), F.lit(0).alias("resource_pos"))
    points = resources.select("*", F.lit(0).alias("metric_pos"), F.posexplode(F.col("r").scopeMetrics[0].metrics[0].gauge.dataPoints).alias("point_pos", "p"))
    none = F.create_map().cast("map<string,string>")
    layout.write_points(points.select("request_id", "received_at", "resource_pos", "metric_pos", "point_pos", F.lit("metrics_api").alias("db"), F.lit("lat").alias("metric"),
                                      F.lit("gauge").alias("metric_type"), F.col("received_at").alias("ts"), F.col("p.asDouble").alias("val"),
                                      none.alias("tags"), none.alias("fields"), F.lit(0).alias("bucket")), root, batch)


def rows(spark, root, version=None):
    return sorted((r.request_id, r.received_at, r.point_pos, r.val) for r in layout.read_points(spark, root, version).collect())


def files(spark, root):
    return layout.read_points(spark, root).select(F.input_file_name()).distinct().count()


def test_versions_never_change(spark):
    root = new_run_dir(spark, "test-store")
    source = new_run_dir(spark, "test-store")
    write(spark, requests_df(spark, [request(i, T0 + dt.timedelta(days=i), float(i)) for i in range(3)]), source, "b-1")
    points, none = layout.read_points(spark, source), layout.batch_points(spark, root)
    for i in range(2):
        versions.commit_append(spark, root, points.where(F.col("request_id") == i), none)
    broken = points.where("request_id = 2").withColumn("val", F.when(F.col("point_pos") == 1, F.raise_error(F.lit("lost")).cast("double")).otherwise(F.col("val")))
    with pytest.raises(Exception, match="lost"):
        versions.commit_append(spark, root, broken, none)
    versions.commit_append(spark, root, points.where("request_id = 2"), none)
    versions.commit_rewrite(spark, root, lambda p: p, none)
    assert versions.version_numbers(spark, root) == [1, 2, 3, 4]
    assert [len(rows(spark, root, v)) for v in (1, 2, 3, 4)] == [2, 4, 6, 6]
    assert rows(spark, root) == rows(spark, source)
    with pytest.raises(versions.VersionConflict):
        versions._publish(spark, root, versions.Version(4, "append"))
