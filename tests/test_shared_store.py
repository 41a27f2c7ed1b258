"""Writers that find a table new at the same moment agree on its hash keys."""

import datetime as dt
import threading

from pyspark.sql import functions as F

from builders import attrs, metric, npoint, requests_df, resource
from telestore.operators.registry import TableSettings
from telestore.plans import ingest
from telestore.plans.ingest import IngestOptions, ingest_batch, registry_now
from telestore.store import commits, layout
from telestore.workspace import new_run_dir

T0 = dt.datetime(2026, 11, 2, 1, tzinfo=dt.timezone.utc)
OPTIONS = IngestOptions(settings=TableSettings(partition_num=16))


def _requests(spark, first, keys):
    # made-up requests of one table; each writer's first point has its own tag key
    rows = [(first + 2 * i, T0, "gw", [resource(attrs(**{"service.name": "api", "host": f"h{i % 5}"}, **(keys if i == 0 else {})), [metric("lat", "gauge", [npoint(float(i))])])])
            for i in range(12)]
    return requests_df(spark, rows)


def _check(spark, root, n_rows):
    registry = registry_now(spark, root)
    assert layout.read_registry_rows(spark, root).groupBy("db", "metric", "key", "role").count().where("count > 1").isEmpty()
    hashed = {r.key for r in registry.where("is_partition_key").collect()}
    assert hashed in ({"service.name", "host", "zone"}, {"service.name", "host", "rack"})
    assert {r.key for r in registry.collect()} == {"service.name", "host", "zone", "rack"}
    points = layout.read_points(spark, root)
    assert points.count() == n_rows
    assert points.groupBy(F.to_json("tags")).agg(F.countDistinct("bucket").alias("n")).where("n > 1").isEmpty()
    return hashed


def test_second_writer_follows_the_first(spark, monkeypatch):
    root = new_run_dir(spark, "test-shared")
    propose, waiting = ingest.registry_additions, [True]

    def overtaken(observed, registry, settings):
        rows = propose(observed, registry, settings)
        if waiting and waiting.pop():
            ingest_batch(spark, _requests(spark, 1, {"rack": "r"}), root, "b-2", OPTIONS)
        return rows

    monkeypatch.setattr(ingest, "registry_additions", overtaken)
    ingest_batch(spark, _requests(spark, 0, {"zone": "z"}), root, "b-1", OPTIONS)
    assert _check(spark, root, 24) == {"service.name", "host", "rack"}


def test_writers_at_once(spark):
    root = new_run_dir(spark, "test-shared")
    start, failed = threading.Barrier(2), []

    def write(first, keys, batch):
        requests = _requests(spark, first, keys)
        start.wait()
        try:
            ingest_batch(spark, requests, root, batch, OPTIONS)
        except Exception as e:
            failed.append(e)

    writers = [threading.Thread(target=write, args=a) for a in ((0, {"zone": "z"}, "b-1"), (1, {"rack": "r"}, "b-2"))]
    [w.start() for w in writers]
    [w.join() for w in writers]
    assert not failed
    _check(spark, root, 24)


def test_a_number_is_published_once(spark):
    folder = new_run_dir(spark, "test-commits")
    won = []
    writers = [threading.Thread(target=lambda i=i: won.append((commits.publish(spark, folder, 1, {"writer": i}), i))) for i in range(8)]
    [w.start() for w in writers]
    [w.join() for w in writers]
    winners = [i for ok, i in won if ok]
    assert len(won) == 8 and len(winners) == 1
    assert commits.published(spark, folder) == [1] and commits.read(spark, folder, 1) == {"writer": winners[0]}
