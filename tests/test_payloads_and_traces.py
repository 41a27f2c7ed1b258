"""Landing-line parsing, trace configuration checks and span routing."""

from __future__ import annotations

import datetime as dt

from telestore.operators.logs import log_table
from telestore.schemas import LOG_RECORDS


def _config(name, dims=("service.name",), fields=(), scope="name", parts=8, ttl=24):
    return (name, parts, ttl, 10, 100, None, "spans", list(dims), list(fields), scope)


def _kv(pairs):
    return [{"key": k, "value": {"stringValue": v}} for k, v in pairs]


def _span(name, attrs=(), res=()):
    t = dt.datetime(2026, 11, 2, 1, 0)
    kv = _kv
    return ("t1", "s-" + name, "", name, "SPAN_KIND_SERVER", t, t + dt.timedelta(microseconds=1500), "STATUS_CODE_OK", "", kv(res), kv(attrs), t)


def test_log_table_tags_and_time(spark):
    t = dt.datetime(2026, 11, 2, 1, 0)
    logs = spark.createDataFrame([
        (None, t, 9, "info", " body\n", None, [{"key": "service.name", "value": {"stringValue": "svc"}}], []),
    ], LOG_RECORDS)
    r = log_table(logs, ["service.name", "http.route"]).first()
    assert r.ts == t and r.body == " body\n" and r.tags == {"service.name": "svc", "http.route": ""}
