"""Service graph, hourly latency, hourly series and lag per sender, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

from telestore.plans.metric_store import estimated_series, hourly_rollup

T0 = dt.datetime(2026, 11, 2, 23, 59, 59)


def _span(span_id, parent, service, us=10, status="STATUS_CODE_OK", trace="t", at=T0):
    service_name = [] if service is None else [{"key": "service.name", "value": {"stringValue": service}}]
    row = {"trace_id": trace, "span_id": span_id, "parent_span_id": parent, "name": "get", "kind": "SPAN_KIND_SERVER", "start_time": at,
           "end_time": at + dt.timedelta(microseconds=us), "status_code": status, "status_message": "", "resource_attributes": service_name,
           "attributes": [], "received_at": at}
    return row


def test_hourly_rollup_leaves_non_finite_values_out_of_the_sums(spark):
    later = T0 + dt.timedelta(seconds=1)
    rows = [("d", "m", T0, v, {"k": "a"}) for v in (1.5, -2.0, math.nan, math.inf, None)]
    rows += [("d", "m", later, math.nan, {"k": "a"}), ("d", "m", T0, 4.0, {"k": "A"}), ("d", "m", T0, 4.0, {"k": "A"}), ("d", "m", T0, 7.0, {})]
    out = hourly_rollup(spark.createDataFrame(rows, "db string, metric string, ts timestamp, val double, tags map<string,string>")).collect()
    assert sorted(((r.hour.hour, *tuple(r)[4:]) for r in out), key=str) == [
        (0, 1, 0, None, None, None), (23, 1, 1, 7.0, 7.0, 7.0), (23, 2, 2, 4.0, 4.0, 8.0), (23, 5, 2, -2.0, 1.5, -0.5),
    ]


def test_estimated_series_of_small_and_large_tables(spark, capsys):
    points = spark.range(30_000).selectExpr("'db' as db", "if(id < 3, 'small', 'large') as metric", "map('host', cast(id % 9000 as string)) as tags")
    found = estimated_series(points)
    rows = {r.metric: r for r in found.collect()}
    assert (rows["small"].n_points, rows["small"].n_series_est) == (3, 3)
    assert rows["large"].n_points == 29_997 and abs(rows["large"].n_series_est - 9_000) <= 450
    found.explain()
    assert "hll_sketch_agg" in capsys.readouterr().out
