"""Report queries against brute-force counts over small built tables, and read pruning."""

from __future__ import annotations

import datetime as dt

import pytest
from telestore.plans.ingest import IngestOptions, ingest_batch
from telestore.operators.registry import TableSettings
from telestore.store import layout
from telestore.workspace import new_run_dir

from builders import attrs, metric, npoint, requests_df, resource

T0 = dt.datetime(2026, 11, 2, 1, 0, tzinfo=dt.timezone.utc)
NS = 1_000_000_000


def _rows():
    # made-up requests: an exact copy, a retry with the same body, a late and a future point
    body = [resource(attrs(**{"service.name": "api"}), [metric("lat", "gauge", [
        npoint(1.0, t=int((T0 - dt.timedelta(hours=2)).timestamp()) * NS),
        npoint(2.0, t=int((T0 + dt.timedelta(minutes=5)).timestamp()) * NS),
        npoint(3.0, t=0),
    ])])]
    other = [resource(attrs(**{"service.name": "db"}), [metric("q", "sum", [npoint(None, as_int=1)])]), resource([], [])]
    return [
        (1, T0, "gw-a", body),
        (1, T0, "gw-a", body),
        (1, T0 + dt.timedelta(seconds=30), "gw-a", body),
        (2, T0 + dt.timedelta(minutes=70), None, other),
    ]


@pytest.fixture(scope="module")
def data_dir(spark):
    folder = new_run_dir(spark, "report-tables")
    requests_df(spark, _rows()).write.parquet(f"{folder}/metric_requests.parquet")
    return folder


def test_store_reads_prune_partitions(spark, data_dir):
    root = new_run_dir(spark, "report-store")
    from telestore.sources.tables import read_metric_requests

    ingest_batch(spark, read_metric_requests(spark, data_dir), root, "b-1", IngestOptions(settings=TableSettings(partition_num=2)))
    q = layout.read_points(spark, root).where("db = 'metrics_api' and ts_date = date'2026-11-02'")
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "metrics_api" in plan
    assert q.count() == 9
