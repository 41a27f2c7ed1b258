"""Export of stored points as payloads that respect a database's limits of lines and bytes a request."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telestore.plans.ingest import edge_settings
from telestore.plans.metric_store import shared_store, stored_points
from telestore.store import layout
from telestore.workspace import new_run_dir

#: Payloads' worth of points that one task packs, about.
GROUP_PAYLOADS = 16
LINE = "db string, metric string, ts_us long, val double, tags map<string,string>, fields map<string,string>"
PAYLOADS = "payload_id string, body string, db string"


def point_line(points: DataFrame) -> Column:
    """A stored point as one line of JSON; its time is in microseconds since 1970."""
    return F.to_json(F.struct("db", "metric", F.unix_micros("ts").alias("ts_us"), "val", "tags", "fields"))


def pack_payloads(points: DataFrame, max_lines: int, max_bytes: int) -> DataFrame:
    """Every point as a line of exactly one payload (payload_id, body, db) of its database.

    A body has at most ``max_lines`` lines and ``max_bytes`` bytes in UTF-8,
    line ends included; only a single line can be longer.  The points of a
    database are dealt to groups of about GROUP_PAYLOADS payloads, so a busy
    database spreads over many tasks.  A task fills one payload after the
    other and holds only that one.  Each begins where the next line would
    pass a limit, so there are at most about three times as many payloads as
    the limits require.
    """
    if max_lines < 1 or max_bytes < 1:
        raise ValueError("payload limits must be positive")
    spread = F.xxhash64("request_id", "received_at", "resource_pos", "metric_pos", "point_pos")
    lines = points.select("db", spread.alias("spread"), F.concat(point_line(points), F.lit("\n")).alias("line")).withColumn("size", F.octet_length("line"))
    totals = lines.groupBy("db").agg(F.greatest(F.count("*") / max_lines, F.sum("size") / max_bytes).alias("least"))
    part = F.pmod("spread", F.ceil(F.col("least") / GROUP_PAYLOADS))
    dealt = lines.join(F.broadcast(totals), "db").select("db", F.concat_ws("/", "db", part).alias("place"), "line", "size")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, db, number, held, n, size = None, None, 0, [], 0, 0

        def payload() -> pa.RecordBatch:
            return pa.record_batch({"payload_id": [f"{place}/{number}"], "body": ["".join(held)], "db": [db]})

        for batch in batches:
            dbs, places, line, sizes = batch.columns
            total = np.concatenate([[0], np.cumsum(sizes.to_numpy(), dtype=np.int64)])
            ends = np.append(np.flatnonzero(np.diff(places.dictionary_encode().indices.to_numpy())) + 1, len(places))
            at = 0
            for end in ends[ends > 0]:
                if places[at].as_py() != place:
                    if held:
                        yield payload()
                    place, db, number, held, n, size = places[at].as_py(), dbs[at].as_py(), 0, [], 0, 0
                while at < end:
                    fitting = int(np.searchsorted(total, total[at] + max_bytes - size, "right")) - 1
                    upto = min(int(end), at + max_lines - n, fitting)
                    if upto <= at and held:
                        yield payload()
                        number, held, n, size = number + 1, [], 0, 0
                        continue
                    upto = max(upto, at + 1)
                    held += line.slice(at, upto - at).to_pylist()
                    n, size, at = n + upto - at, size + int(total[upto] - total[at]), upto
        if held:
            yield payload()

    return dealt.repartition("place").sortWithinPartitions("place").mapInArrow(fill, PAYLOADS)


def write_payloads(points: DataFrame, path: str, max_lines: int, max_bytes: int) -> None:
    """Write the payloads of ``points`` to ``path``; a repeated export replaces those of its databases.

    A row can be as large as a payload, so the writer looks at its memory after every row.
    """
    each = {f"parquet.{part}.size.row.check.{bound}": "1" for part in ("page", "block") for bound in ("min", "max")}
    layout.write_batches(pack_payloads(points, max_lines, max_bytes), path, ["db"], each)


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """The written payloads: payload_id, body, db."""
    return layout.read_dataset(spark, path, PAYLOADS)


def payload_points(payloads: DataFrame) -> DataFrame:
    """The points that payloads hold, read back from their lines."""
    lines = payloads.select(F.explode(F.split(F.expr("substring(body, 1, length(body) - 1)"), "\n")).alias("line"))
    parsed = lines.select(F.from_json("line", LINE).alias("p")).select("p.*")
    return parsed.withColumn("ts", F.timestamp_micros("ts_us")).drop("ts_us")


def export_payloads(spark: SparkSession, data_dir: str, config_name: str = "default") -> DataFrame:
    """Export all stored points under a configuration's limits; returns each written payload's lines and bytes."""
    settings = edge_settings(spark, data_dir, config_name)
    path = f"{new_run_dir(spark, 'payloads')}/payloads"
    write_payloads(stored_points(spark, shared_store(spark, data_dir)), path, settings.payload_max_lines, settings.payload_max_bytes)
    return read_payloads(spark, path).select(
        "db", "payload_id", F.regexp_count("body", F.lit("\n")).cast("long").alias("n_lines"), F.octet_length("body").cast("long").alias("n_bytes"))
