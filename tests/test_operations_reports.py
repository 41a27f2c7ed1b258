"""Message patterns, hourly volume and self time on small built tables."""

import datetime as dt
import random
from statistics import median
from telestore.plans.log_patterns import daily_patterns
from telestore.plans.volume import hourly_volume

T0 = dt.datetime(2026, 11, 2)
US = dt.timedelta(microseconds=1)


def test_patterns_join_messages_that_differ_in_numbers_and_spacing(spark):
    day = dt.timedelta(days=1)
    rows = [("a", T0, 9, " took 15 ms\n"), ("a", T0, 17, "took\t\t7 ms"), ("a", T0 + day, 9, "took 1 ms"), ("b", T0 + day, 1, "took 1 ms"),
            (None, T0, None, ""), (None, T0, 3, " "), ("a", T0, 1, None), ("a", T0, 1, "Took ٣ ms")]
    got = {(r.service, r.pattern, r.day): (r.n_records, r.max_severity, r.is_new) for r in daily_patterns(
        spark.createDataFrame(rows, "service string, ts timestamp, severity_number int, body string")).collect()}
    one, two = T0.date(), (T0 + day).date()
    assert got == {("a", "took # ms", one): (2, 17, True), ("a", "took # ms", two): (1, 9, False), ("b", "took # ms", two): (1, 1, True),
                   (None, "", one): (2, 3, True), ("a", "Took ٣ ms", one): (1, 1, True)}


def test_hourly_volume_equals_a_loop(spark):
    rng = random.Random(2)
    counts = {("a", h): rng.choice([9, 10, 11, 12]) for h in range(30)} | {("b", 3): 2, ("c", 29): 1, ("a", 7): 0, ("a", 8): 60, ("a", 9): 1}
    rows = [(db, T0 + h * dt.timedelta(hours=1) + i * dt.timedelta(seconds=1)) for (db, h), n in counts.items() for i in range(n)]
    got = {(r.db, r.hour): tuple(r)[2:] for r in hourly_volume(spark.createDataFrame(rows, "db string, ts timestamp")).collect()}
    want = {}
    for db in "abc":
        n = [counts.get((db, h), 0) for h in range(30)]
        usual = median(n)
        spread = median(abs(x - usual) for x in n)
        for h, x in enumerate(n):
            state = "rare" if not usual else "silent" if not x else "low" if x < usual - 5 * spread else "high" if x > usual + 5 * spread else "normal"
            want[db, T0 + h * dt.timedelta(hours=1)] = (x, usual, spread, state)
    assert got == want and {s for *_, s in want.values()} == {"rare", "silent", "low", "high", "normal"}
    assert hourly_volume(spark.createDataFrame([], "db string, ts timestamp")).count() == 0
