"""The batch ingest job and the store: idempotent re-runs, counts, registry, retention."""

from __future__ import annotations

import datetime as dt
import os
import re

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from telestore.operators.registry import TableSettings, column_name, listed_columns, observed_columns
from telestore.operators.routing import keys_of_metrics, reject_rows, routable_metrics, routed_points
from telestore.plans import ingest
from telestore.plans.ingest import REQUEST_ORDER, IngestOptions, ingest_batch, registry_now
from telestore.schemas import NARROW_METRIC_REQUESTS
from telestore.store import layout
from telestore.streaming import jobs
from telestore.workspace import new_run_dir, work_root

from builders import attrs, dpoint, metric, npoint, requests_df, resource, s

T0 = dt.datetime(2026, 11, 2, 1, 0, tzinfo=dt.timezone.utc)


def _requests(spark):
    # made-up requests: two tables, a later point adds a tag key
    r1 = resource(attrs(**{"service.name": "api", "host": "a"}), [metric("lat", "gauge", [npoint(1.0), npoint(2.0)])])
    r2 = resource(attrs(**{"service.name": "api", "host": "b", "zone": "z1"}), [metric("lat", "gauge", [npoint(3.0)]), metric("cnt", "sum", [npoint(None, as_int=4)])])
    return requests_df(spark, [(1, T0, "gw", [r1]), (2, T0 + dt.timedelta(hours=30), "gw", [r2])])


def test_rerun_adds_no_rows_and_counts_once(spark):
    root = new_run_dir(spark, "test-store")
    opts = IngestOptions(settings=TableSettings(partition_num=4))
    req = _requests(spark)
    ingest_batch(spark, req, root, "b-1", opts)
    first = sorted(tuple(r) for r in layout.read_points(spark, root).select("request_id", "metric", "val", "bucket").collect())
    counts = {(r.metric, r.rows_added) for r in layout.read_counts(spark, root).collect()}
    assert counts == {("lat", 3), ("cnt", 1)}
    ingest_batch(spark, req, root, "b-1", opts)
    again = sorted(tuple(r) for r in layout.read_points(spark, root).select("request_id", "metric", "val", "bucket").collect())
    assert again == first and len(first) == 4
    assert {r.rows_added for r in layout.read_counts(spark, root).collect()} == {0}


def test_hash_keys_come_from_first_point_and_stay(spark):
    root = new_run_dir(spark, "test-store")
    opts = IngestOptions(settings=TableSettings(partition_num=4))
    req = _requests(spark)
    ingest_batch(spark, req.where("request_id = 1"), root, "b-1", opts)
    ingest_batch(spark, req.where("request_id = 2"), root, "b-2", opts)
    reg = {(r.metric, r.key, r.role): r.is_partition_key for r in registry_now(spark, root).collect()}
    assert reg[("lat", "host", "tag")] is True
    assert reg[("lat", "zone", "tag")] is False
    assert reg[("cnt", "zone", "tag")] is True
    pts = layout.read_points(spark, root)
    assert pts.where("bucket < 0 or bucket >= 4").count() == 0
    # one series, one bucket, whatever the batch
    per_series = pts.groupBy("metric", F.col("tags")["host"]).agg(F.countDistinct("bucket").alias("n"))
    assert per_series.where("n > 1").count() == 0


def test_column_names_are_distinct_ignoring_case(spark):
    keys = [("host", "tag"), ("Host", "tag"), ("host", "field"), ("ts", "tag"), ("val", "field"), ("", "tag"), ("a.b", "tag"), ("a_b", "tag")]
    df = spark.createDataFrame(keys, "key string, role string")
    names = [r.n for r in df.select(column_name(F.col("key"), F.col("role")).alias("n")).collect()]
    lowered = [n.lower() for n in names]
    assert len(set(lowered)) == len(keys)
    assert "ts" not in lowered and "val" not in lowered and all(names)


def test_new_columns_read_empty_for_older_rows(spark):
    from telestore.operators.registry import table_columns_of, wide_table

    root = new_run_dir(spark, "test-store")
    opts = IngestOptions(settings=TableSettings(partition_num=2))
    req = _requests(spark)
    ingest_batch(spark, req.where("request_id = 1"), root, "b-1", opts)
    ingest_batch(spark, req.where("request_id = 2"), root, "b-2", opts)
    cols = table_columns_of(registry_now(spark, root), "metrics_api", "lat")
    zone = [name for key, role, name in cols if key == "zone"][0]
    wide = wide_table(layout.read_points(spark, root).where("db = 'metrics_api' and metric = 'lat'"), cols)
    got = sorted((r.val, r[zone]) for r in wide.collect())
    assert got == [(1.0, ""), (2.0, ""), (3.0, "z1")]
    assert all(v is not None for r in wide.collect() for v in r)


def test_streams_and_batches_share_a_store(spark, tmp_path):
    root = new_run_dir(spark, "test-store")
    landing = str(tmp_path / "landing")
    _requests(spark).write.parquet(landing)
    opts = IngestOptions(settings=TableSettings(partition_num=8, ttl_hours=24))
    process = jobs.metric_batches(spark, root, opts)
    for checkpoint in ("one", "two", "two"):
        jobs.run_to_end(jobs.run_stream(jobs.file_stream(spark, landing, "metric_requests"), str(tmp_path / checkpoint), process))
    assert layout.read_points(spark, root).count() == 8
    keys = registry_now(spark, root).orderBy("db", "metric", "key", "role").collect()
    for batch in ("b-9", "b-1", "b-9"):
        ingest_batch(spark, _requests(spark), root, batch, opts)
    points = layout.read_points(spark, root)
    assert points.count() == 16
    assert registry_now(spark, root).orderBy("db", "metric", "key", "role").collect() == keys
    series = points.groupBy("db", "metric", F.to_json("tags").alias("series")).agg(F.countDistinct("bucket").alias("buckets"))
    assert series.where("buckets > 1").count() == 0
    counts = layout.read_counts(spark, root).agg(F.sum("rows_in_batch")).first()[0]
    assert counts == 16


def test_no_second_copy_of_the_points_is_left(spark):
    root, size = new_run_dir(spark, "test-store"), 500_000
    long = resource(attrs(**{"service.name": "api", "note": "x" * size}), [metric("lat", "gauge", [npoint(1.0)])])
    req = requests_df(spark, [(1, T0, "gw", [long])])
    files = lambda: {os.path.join(d, n) for d, _, names in os.walk(work_root(spark)) for n in names}
    before = files()
    ingest_batch(spark, req, root, "b-1")
    assert layout.read_points(spark, root).count() == 1
    assert sum(os.path.getsize(f) for f in files() - before if not f.startswith(root)) < size


def test_columns_are_exchanged_by_key_not_by_key_set(spark, capsys):
    # made-up points of one metric, each with a tag of its own
    points = [npoint(1.0, a=attrs(**{f"tag{i}": "x"})) for i in range(5)]
    rows = [(i, T0 + dt.timedelta(hours=i), "gw", [resource(attrs(**{"service.name": "api"}), [metric("lat", "gauge", points[::1 - 2 * i])])]) for i in (1, 0)]
    found = observed_columns(routed_points(requests_df(spark, rows)), REQUEST_ORDER)
    assert {(r.key, r.first_key) for r in found.collect()} == {("service.name", True), ("tag0", True), *((f"tag{i}", False) for i in range(1, 5))}
    found.explain()
    exchanged = re.findall(r"hashpartitioning\((.*), \d+\)", capsys.readouterr().out)
    assert exchanged and {name.split("#")[0] for by in exchanged for name in by.split(", ")} <= {"db", "metric", "key", "role"}


def test_a_batch_keeps_one_row_per_metric_for_its_columns(spark, monkeypatch):
    # made-up points: keys that repeat, are null, shared with the resource or only on a later point
    points = [npoint(1.0, a=[*attrs(a="x", host="p"), {"key": None, "value": s("x")}]), npoint(2.0, a=[*attrs(b=""), *attrs(b="y")]), npoint(3.0) | {"attributes": None}]
    tags = attrs(**{"service.name": "api", "host": "h", "none": ""})
    metrics = [metric("lat", "gauge", points, attrs(unit="ms")), metric("idle", "sum"), metric("size", "histogram", [dpoint(1.0, a=attrs(c="z"))]), metric("untyped")]
    requests = requests_df(spark, [(i, T0 + dt.timedelta(hours=i), "gw", [resource(tags, metrics[::1 - 2 * i])]) for i in (1, 0)])
    kept = keys_of_metrics(routable_metrics(requests))
    assert sorted((r.metric, r.n_points) for r in kept.collect()) == [("lat", 3)] * 2 + [("size", 1)] * 2
    listed = lambda df: sorted(map(tuple, df.select("db", "metric", "key", "role", "first_seen", "first_key").collect()))
    assert listed(listed_columns(kept, REQUEST_ORDER)) == listed(observed_columns(routed_points(requests), REQUEST_ORDER))

    rows = []
    keep = ingest.stored
    monkeypatch.setattr(ingest, "stored", lambda df, name: rows.append(df.count()) or keep(df, name))
    root = new_run_dir(spark, "test-store")
    ingest_batch(spark, requests, root, "b-1")
    assert rows == [4] and layout.read_points(spark, root).count() == 8
    assert {(r.metric, r.rows_added) for r in layout.read_counts(spark, root).collect()} == {("lat", 6), ("size", 2)}


def test_streams_read_only_the_members_that_ingest_uses(spark, tmp_path):
    source = jobs.file_stream(spark, str(tmp_path), "metric_requests")
    assert source.schema == StructType.fromDDL(NARROW_METRIC_REQUESTS)


def test_rejects_are_found_in_one_pass(spark, capsys):
    # made-up requests: a resource without a service, and nameless metrics of one with a service
    served = resource(attrs(**{"service.name": "api"}), [metric("lat", "gauge", [npoint(1.0)])], [metric(None, "gauge", [npoint(1.0), npoint(2.0)]), metric("", "sum", [npoint(3.0)])])
    rows = [(1, T0, "gw", [resource(attrs(host="a"), [metric("lat", "gauge", [npoint(1.0)])]), served]), (2, T0, "gw", [resource(attrs(**{"service.name": "api"}), [metric("lat")])])]
    found = reject_rows(requests_df(spark, rows))
    assert [(r.request_id, r.resource_pos, r.metric_pos, r.reason, r.n_points) for r in found.orderBy("resource_pos").collect()] == [(1, 0, None, "no_service", 1), (1, 1, 1, "no_metric_name", 2)]
    found.explain()
    assert capsys.readouterr().out.count("Scan") == 1
