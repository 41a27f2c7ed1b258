"""Last readings against a nested loop; frequent tag values against plain counts."""

import datetime as dt
import random
from collections import Counter

from telestore.plans.log_context import last_reading
from telestore.plans.tag_values import frequent_values

T0 = dt.datetime(2026, 11, 2)


def test_last_reading_equals_a_nested_loop(spark):
    rng = random.Random(3)
    # made-up records: most belong to one service, many fall on the time of a reading
    at = lambda span: T0 + dt.timedelta(seconds=rng.randrange(span))
    readings = {(rng.choice("aab"), at(400)): float(i) for i in range(60)}
    readings[("a", T0 + dt.timedelta(seconds=20))] = float("nan")
    records = [(rng.choice(["a", "a", "a", "b", "c", None]), rng.choice([at(400), at(4_000), None]), f"r{i}") for i in range(400)]
    records += records[:20]

    def plain(db, ts):
        times = [t for d, t in readings if d == db and ts is not None and t <= ts]
        return (max(times), str(readings[db, max(times)])) if times else (None, "None")

    got = last_reading(spark.createDataFrame(records, "db string, ts timestamp, body string"),
                       spark.createDataFrame([(*k, v) for k, v in readings.items()], "db string, point_time timestamp, val double"))
    assert got.columns == ["db", "ts", "body", "metric_time", "val"]
    assert Counter((r.db, r.ts, r.body, r.metric_time, str(r.val)) for r in got.collect()) == Counter((*r, *plain(*r[:2])) for r in records)


def test_no_readings_and_no_records(spark):
    records = spark.createDataFrame([("a", T0)], "db string, ts timestamp")
    none = spark.createDataFrame([], "db string, point_time timestamp, val double")
    assert [tuple(r) for r in last_reading(records, none).collect()] == [("a", T0, None, None)]
    assert last_reading(records.limit(0), none).count() == 0


def test_frequent_values_keep_their_error_bounds(spark):
    rng = random.Random(8)
    # a few heavy values, some about the threshold, and a long tail of rare ones
    hosts = ["h"] * 30_000 + ["H"] * 1_050 + [""] * 1_000 + ["near"] * 880 + [f"rare-{i}" for i in range(67_070)]
    rng.shuffle(hosts)
    rows = [("d", {"host": h}) for h in hosts] + [("few", {"host": f"x{i % 150}", "all": "1"}) for i in range(900)]
    points = spark.createDataFrame(rows, "db string, tags map<string,string>").repartition(7)
    got = {(r.db, r.key, r.value): (r.n_key, r.n_points) for r in frequent_values(points).collect()}
    count = Counter(hosts)
    assert {v for d, _, v in got if d == "d"} == {"h", "H", ""}
    for (d, _, v), (n_key, n) in got.items():
        if d == "d":
            assert n_key == 100_000 and 0 <= n - count[v] <= 100
    assert {k: n for k, n in got.items() if k[0] == "few"} == {("few", "all", "1"): (900, 900)}
