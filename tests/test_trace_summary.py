"""Trace summaries against a plain walk over made-up spans."""

import datetime as dt
import random

from builders import attrs
from telestore.plans.trace_summary import summarize_traces
from telestore.schemas import INPUT_TABLES

T0 = dt.datetime(2026, 11, 2)


def span(trace, span_id, parent, service="a", start=0, end=1, status="STATUS_CODE_OK"):
    at = lambda us: T0 + dt.timedelta(microseconds=us)
    row = {"trace_id": trace, "span_id": span_id, "parent_span_id": parent, "name": "n", "kind": "SPAN_KIND_SERVER", "start_time": at(start),
           "end_time": at(end), "status_code": status, "status_message": "", "resource_attributes": attrs(**{"service.name": service}),
           "attributes": [], "received_at": at(end)}
    return row


def walk(rows):
    traces = {}
    for r in rows:
        traces.setdefault(r["trace_id"], {})[r["span_id"]] = r
    out = {}
    for trace, spans in traces.items():
        depths = []
        for s in spans.values():
            seen, n, at = set(), 1, s
            while at["parent_span_id"] in spans and at["parent_span_id"] and at["span_id"] not in seen:
                seen.add(at["span_id"])
                at, n = spans[at["parent_span_id"]], n + 1
            depths.append(None if at["span_id"] in seen else n)
        start = min(s["start_time"] for s in spans.values())
        services = {a["value"]["stringValue"] for s in spans.values() for a in s["resource_attributes"]} - {""}
        out[trace] = (
            len(spans), sum(not s["parent_span_id"] for s in spans.values()), sum(bool(s["parent_span_id"]) and s["parent_span_id"] not in spans for s in spans.values()),
            depths.count(None), max([d for d in depths if d], default=0), start,
            (max(s["end_time"] for s in spans.values()) - start) // dt.timedelta(microseconds=1), len(services), sum("ERROR" in s["status_code"] for s in spans.values()))
    return out


def test_summary_equals_a_walk(spark):
    rng = random.Random(1)
    rows = []
    for t in range(30):
        n = rng.randrange(1, 25)
        for i in range(n):
            parent = rng.choice(["", None, f"s{rng.randrange(n)}", f"s{rng.randrange(n)}", f"s{max(i - 1, 0)}", "gone"])
            rows.append(span(f"t{t}", f"s{i}", parent, rng.choice(["a", "b", ""]), rng.randrange(99), rng.randrange(99, 999), rng.choice(["STATUS_CODE_OK", "STATUS_CODE_ERROR"])))
    rows += [span("deep", f"s{i}", f"s{i - 1}" if i else "") for i in range(70)]
    rows += [span("circle", "a", "b"), span("circle", "b", "a"), span("circle", "c", "a"), span("self", "a", "a")]
    rows += rows[:40:3]
    df = spark.createDataFrame(rows, INPUT_TABLES["span_records"])
    got = {r.trace_id: tuple(r)[1:] for r in summarize_traces(df).collect()}
    assert got == walk(rows)


def test_no_spans(spark):
    assert summarize_traces(spark.createDataFrame([], INPUT_TABLES["span_records"])).count() == 0
