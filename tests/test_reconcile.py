"""The audit finds lost and doubled points."""

import datetime as dt

from builders import attrs, metric, npoint, requests_df, resource
from telestore.operators.routing import reject_rows, routed_points
from telestore.plans.reconcile import reconcile

T0 = dt.datetime(2026, 11, 2, 23)


def test_every_point_has_one_fate(spark):
    two = [npoint(1.0), npoint(2.0)]
    served = resource(attrs(**{"service.name": "a"}), [metric("m", "gauge", two), metric("m", "sum", two[:1]), metric("", "gauge", two), metric("u")])
    unserved = resource(attrs(host="h"), [metric("m", "gauge", two), metric("m", "gauge", two[:1])])
    later = T0 + dt.timedelta(hours=2)
    requests = requests_df(spark, [(1, T0, "s", [served, unserved]), (1, T0, "s", [served, unserved]), (2, T0, None, [served]), (3, later, "s", []), (4, later, "t", [unserved])])
    points, rejects = routed_points(requests).checkpoint(), reject_rows(requests)
    day, next_day = dt.date(2026, 11, 2), dt.date(2026, 11, 3)
    want = {("s", day): (16, 4, 4, 4, 4, 0), (None, day): (5, 1, 0, 2, 2, 0), ("s", next_day): (0, 0, 0, 0, 0, 0), ("t", next_day): (3, 1, 2, 0, 0, 0)}
    got = lambda p: {(r.sender, r.day): tuple(r)[2:] for r in reconcile(requests, p, rejects).collect()}
    assert got(points) == want
    lost = got(points.where("not (request_id = 2 and point_pos = 0)"))
    assert lost[None, day] == (5, 1, 0, 2, 1, 1) and lost["s", day] == want["s", day]
    assert got(points.unionByName(points.where("request_id = 1")))["s", day] == (16, 4, 4, 4, 8, -4)
