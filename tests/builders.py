"""Builders of small metric requests for tests (all values made up for the tests)."""

from __future__ import annotations

from telestore.schemas import METRIC_REQUESTS


def s(v):
    return {"stringValue": v, "boolValue": None, "intValue": None, "doubleValue": None,
            "bytesValue": None, "arrayValue": None, "kvlistValue": None}


def typed(**kw):
    base = {"stringValue": None, "boolValue": None, "intValue": None, "doubleValue": None,
            "bytesValue": None, "arrayValue": None, "kvlistValue": None}
    base.update(kw)
    return base


def attrs(**kv):
    return [{"key": k, "value": s(v)} for k, v in kv.items()]


def npoint(val=None, as_int=None, t=1_730_505_600_000_000_000, a=None):
    return {"attributes": a or [], "startTimeUnixNano": 0, "timeUnixNano": t, "asDouble": val, "asInt": as_int, "flags": 0}


def dpoint(total=None, t=1_730_505_600_000_000_000, a=None):
    return {"attributes": a or [], "startTimeUnixNano": 0, "timeUnixNano": t, "count": 1, "sum": total}


def metric(name, kind=None, points=(), metadata=None):
    m = {"name": name, "description": "", "unit": "", "metadata": metadata or [],
         "gauge": None, "sum": None, "histogram": None, "summary": None, "exponentialHistogram": None}
    if kind == "gauge":
        m["gauge"] = {"dataPoints": list(points)}
    elif kind == "sum":
        m["sum"] = {"dataPoints": list(points), "aggregationTemporality": 2, "isMonotonic": True}
    elif kind in ("histogram", "exponentialHistogram"):
        m[kind] = {"dataPoints": list(points), "aggregationTemporality": 2}
    elif kind == "summary":
        m["summary"] = {"dataPoints": list(points)}
    return m


def resource(resource_attrs, *scopes):
    return {
        "resource": {"attributes": resource_attrs, "droppedAttributesCount": 0},
        "scopeMetrics": [{"scope": {"name": "s", "version": "1"}, "metrics": list(ms)} for ms in scopes],
        "schemaUrl": "",
    }


def requests_df(spark, rows):
    """rows: (request_id, received_at, sender, [resources])."""
    return spark.createDataFrame(rows, METRIC_REQUESTS)
