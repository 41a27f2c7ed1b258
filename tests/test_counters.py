"""Hourly counter increase against a plain loop, and which points count."""

import datetime as dt
import random
from collections import defaultdict

from builders import attrs, metric, npoint, requests_df, resource
from telestore.plans.counters import counter_points, increase_per_hour

T0 = dt.datetime(2026, 11, 2, 10)


def loop(rows):
    series = defaultdict(dict)
    for db, m, s, t, v in rows:
        series[db, m, s][t] = max(v, series[db, m, s].get(t, v))
    out = defaultdict(lambda: [0.0, 0, 0, set()])
    for (db, m, s), points in series.items():
        times = sorted(points)
        for a, b in zip(times, times[1:]):
            o = out[db, m, b.replace(minute=0, second=0, microsecond=0)]
            fell = points[b] < points[a]
            o[0] += points[b] - (0 if fell else points[a])
            o[1] += 1
            o[2] += fell
            o[3].add(s)
    return {k: (v[0], v[1], v[2], len(v[3])) for k, v in out.items()}


def test_increase_equals_a_loop(spark):
    rng = random.Random(6)
    rows = [("d", rng.choice("mn"), rng.choice("xyz"), T0 + dt.timedelta(seconds=60 * rng.randrange(600)), float(rng.randrange(50))) for _ in range(700)]
    rows += [("d", "m", "lone", T0, 5.0), ("d", "gap", "x", T0, 5.0), ("d", "gap", "x", T0 + dt.timedelta(hours=30), 4.0)]
    df = spark.createDataFrame(rows, "db string, metric string, series string, point_time timestamp, val double")
    got = {(r.db, r.metric, r.hour): tuple(r)[3:] for r in increase_per_hour(df).collect()}
    assert got == loop(rows)


def test_only_usable_points_of_cumulative_counters(spark):
    nano = 1_793_613_600_000_000_000
    values = [1.0, float("nan"), float("inf"), -1.0, 4.0]
    delta = metric("delta", "sum", [npoint(1.0, t=nano)])
    delta["sum"]["aggregationTemporality"] = 1
    falling = metric("falling", "sum", [npoint(1.0, t=nano)])
    falling["sum"]["isMonotonic"] = False
    ms = [metric("c", "sum", [npoint(v, t=nano + i) for i, v in enumerate(values)] + [npoint(9.0, t=0)]), delta, falling, metric("g", "gauge", [npoint(1.0)])]
    df = requests_df(spark, [(1, T0, "s", [resource(attrs(**{"service.name": "a"}), ms)])])
    assert sorted((r.db, r.metric, r.val) for r in counter_points(df).collect()) == [("metrics_a", "c", 1.0), ("metrics_a", "c", 4.0)]
