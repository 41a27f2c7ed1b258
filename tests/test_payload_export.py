"""Exported payloads keep both limits and every point."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from telestore.plans.payloads import pack_payloads, payload_points, read_payloads, write_payloads

T0 = dt.datetime(2026, 11, 2)


def points(spark):
    odd = [float("nan"), float("inf"), float("-inf"), -0.0, 0.1, 1e300]
    rows = [(i, T0, 0, 0, 0, "busy" if i % 3 else "d,/=é", "m\n", T0 + dt.timedelta(microseconds=i), odd[i % 6], {"k\"": "é\n\\" * (i % 40)}, {}) for i in range(900)]
    rows += [(2_000, T0, 0, 0, 0, "busy", "m", T0, 1.0, {"long": "x" * 5_000}, {"f": ""}), rows[5], rows[5]]
    return spark.createDataFrame(rows, "request_id long, received_at timestamp, resource_pos int, metric_pos int, point_pos int, db string, metric string,"
                                       " ts timestamp, val double, tags map<string,string>, fields map<string,string>").repartition(7)


def comparable(df):
    return sorted(df.select("db", "metric", "ts", F.col("val").cast("string"), F.to_json("tags"), F.to_json("fields")).collect())


def test_limits_hold_and_points_read_back(spark, tmp_path):
    df, path = points(spark), str(tmp_path / "payloads")
    for _ in range(2):
        write_payloads(df, path, 20, 2_000)
    payloads = read_payloads(spark, path)
    assert comparable(payload_points(payloads)) == comparable(df)
    rows = payloads.collect()
    assert len({r.payload_id for r in rows}) == len(rows)
    needed = {}
    for r in rows:
        n_lines, n_bytes = r.body.count("\n"), len(r.body.encode())
        assert n_lines <= 20 and (n_bytes <= 2_000 or n_lines == 1)
        n = needed.setdefault(r.db, [0, 0, 0])
        needed[r.db] = [n[0] + 1, n[1] + n_lines, n[2] + n_bytes]
    for n, n_lines, n_bytes in needed.values():
        assert n <= 4 * max(-(-n_lines // 20), -(-n_bytes // 2_000))


def test_limits_must_be_positive(spark):
    with pytest.raises(ValueError):
        pack_payloads(points(spark), 0, 10)


def test_payloads_are_filled(spark):
    """Lines of equal length need no more payloads than their bytes do."""
    rows = [(i, T0, 0, 0, 0, "d", "m", T0, 1.0, {"k": f"{i:04d}"}, {}) for i in range(150)]
    df = spark.createDataFrame(rows, points(spark).schema)
    line = len(pack_payloads(df, 1, 10_000).first().body)
    packed = pack_payloads(df, 1_000, 10 * line + line // 2).collect()
    assert sorted(r.body.count("\n") for r in packed) == [10] * 15
