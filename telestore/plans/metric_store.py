"""Queries over a metric store built from the input tables.

A store is built once per session, data folder and setting (configuration
and time source) under the session's work folder and then shared by the
read-only queries here; queries that change a store (retention, compaction,
split writes) build their own.
"""

from __future__ import annotations

import datetime as dt
import math
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telestore.operators.registry import (
    current_registry,
    describe_tables,
    infer_schema as infer_table_schema,
    observed_columns,
    registry_from_table_columns,
    schema_drift as drift_rows,
    table_columns_of,
    table_keys,
    wide_table,
    with_column_names,
)
from telestore.operators.routing import routed_points
from telestore.plans.ingest import (
    REQUEST_ORDER,
    IngestOptions,
    build_store,
    edge_settings,
    ingest_batch,
    registry_now,
    seed_registry,
)
from telestore.schemas import POINT_COLUMNS
from telestore.sources.tables import read_metric_requests, read_table
from telestore.store import layout
from telestore.store.maintenance import compact_days, payload_chunks, remove_repeats, retention_plan, sweep_partitions, ttl_filter
from telestore.workspace import new_run_dir

_stores: dict[tuple, str] = {}
_lock = threading.Lock()

NOW = dt.datetime(2026, 11, 9, tzinfo=dt.timezone.utc)


def shared_store(spark: SparkSession, data_dir: str, config_name: str = "edge", time_source: str = "arrival") -> str:
    """Root of a store holding all of ``metric_requests`` as one batch, built once per session."""
    key = (spark.sparkContext.applicationId, data_dir, config_name, time_source)
    with _lock:
        root = _stores.get(key)
        if root is None or not layout.path_exists(spark, layout.points_path(root)):
            root = build_store(spark, data_dir, new_run_dir(spark, f"store-{time_source}"), config_name, time_source)
            _stores[key] = root
    return root


def stored_points(spark: SparkSession, root: str) -> DataFrame:
    return layout.read_points(spark, root).select(*POINT_COLUMNS)


def ingest_metrics_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole batch job; returns the stored points read back."""
    return stored_points(spark, shared_store(spark, data_dir))


def backfill_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch job storing points under their own event time; returns them read back."""
    return stored_points(spark, shared_store(spark, data_dir, time_source="event"))


def affected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the batch added to each table that received rows."""
    counts = layout.read_counts(spark, shared_store(spark, data_dir))
    return counts.where(F.col("rows_added") > 0).select("db", "metric", "rows_added")


def use_database(spark: SparkSession, data_dir: str, db: str = "metrics_checkout") -> DataFrame:
    """Stored points of one service database (a partition filter)."""
    return stored_points(spark, shared_store(spark, data_dir)).where(F.col("db") == db)


def write_points(spark: SparkSession, data_dir: str, split: dt.datetime = dt.datetime(2026, 11, 5, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Store the batch as two appends split by arrival time; returns the store read back."""
    root = new_run_dir(spark, "store-split")
    seed_registry(spark, read_table(spark, data_dir, "table_columns"), root)
    requests = read_metric_requests(spark, data_dir)
    opts = IngestOptions(settings=edge_settings(spark, data_dir))
    ingest_batch(spark, requests.where(F.col("received_at") < F.lit(split)), root, "b-000001", opts)
    ingest_batch(spark, requests.where(F.col("received_at") >= F.lit(split)), root, "b-000002", opts)
    return stored_points(spark, root)


def apply_ttl(spark: SparkSession, data_dir: str, now: dt.datetime = NOW) -> DataFrame:
    """Stored points that each table's retention still allows at ``now``."""
    root = shared_store(spark, data_dir)
    return ttl_filter(stored_points(spark, root), registry_now(spark, root), now).select(*POINT_COLUMNS)


def retention_sweep(spark: SparkSession, data_dir: str, now: dt.datetime = NOW) -> DataFrame:
    """Retention job on a fresh store: drop day partitions whose every table expired."""
    root = build_store(spark, data_dir, new_run_dir(spark, "store-sweep"))
    plan = retention_plan(layout.read_points(spark, root), registry_now(spark, root), now).checkpoint(eager=True)
    sweep_partitions(spark, root, plan)
    return plan


def compact_closed_days(spark: SparkSession, data_dir: str, now: dt.datetime = NOW) -> DataFrame:
    """Store the batch as one small batch per arrival hour, then rewrite each closed day into fewer files.

    The hourly batches are written by one job: every point goes to the
    batch partition of its arrival hour.
    """
    root = new_run_dir(spark, "store-hourly")
    seed_registry(spark, read_table(spark, data_dir, "table_columns"), root)
    requests = read_metric_requests(spark, data_dir)
    opts = IngestOptions(settings=edge_settings(spark, data_dir))
    hourly = F.concat(F.lit("b-"), F.date_format(F.col("received_at"), "yyyyMMddHH"))
    ingest_batch(spark, requests, root, "b-0000000000", opts, points_batch=hourly)
    return compact_days(spark, root, now)


def remove_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean-up job on a fresh store: requests that arrived several times are stored once."""
    root = build_store(spark, data_dir, new_run_dir(spark, "store-clean"))
    remove_repeats(spark, root, read_metric_requests(spark, data_dir, full=True))
    return stored_points(spark, root)


def sql_query(spark: SparkSession, data_dir: str, sql_text: str | None = None) -> DataFrame:
    """Run SQL over the stored points, registered as the view ``points``.

    Without ``sql_text`` it runs a per-service, per-day summary.
    """
    root = shared_store(spark, data_dir)
    stored_points(spark, root).createOrReplaceTempView("points")
    registry_now(spark, root).createOrReplaceTempView("registry")
    text = sql_text or (
        "SELECT db, ts_date, metric_type, count(*) AS n_points, count(DISTINCT metric) AS n_tables, "
        "sum(CASE WHEN isnan(val) OR abs(val) = double('inf') THEN 0 ELSE val END) AS val_sum "
        "FROM points GROUP BY db, ts_date, metric_type"
    )
    return spark.sql(text)


# --- reports on stored points -------------------------------------------------


def points_per_service_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored points per service database and day."""
    pts = stored_points(spark, shared_store(spark, data_dir))
    return pts.groupBy("db", "ts_date").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.countDistinct("metric").alias("n_tables"),
        F.countDistinct("request_id").alias("n_requests"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def series_key(tags) -> F.Column:
    """A series' tags as compact JSON with keys sorted by code point."""
    return F.to_json(F.map_from_entries(F.array_sort(F.map_entries(tags))))


def latest_value_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most recent value of every series by the points' own time."""
    pts = stored_points(spark, shared_store(spark, data_dir, time_source="event"))
    order = F.struct("ts", "received_at", "request_id", "resource_pos", "metric_pos", "point_pos")
    pts = pts.withColumn("series_key", series_key(F.col("tags")))
    return pts.groupBy("db", "metric", "series_key").agg(
        F.max_by(F.struct("ts", "val"), order).alias("last"), F.count(F.lit(1)).alias("n_points")
    ).select("db", "metric", "series_key", "last.ts", "last.val", "n_points")


def hourly_rollup(points: DataFrame) -> DataFrame:
    """One row per series and UTC hour: points, finite values, and their least, largest and sum."""
    hour = F.timestamp_micros(F.unix_micros("ts") - F.pmod(F.unix_micros("ts"), F.lit(3_600_000_000)))
    finite = F.when(~F.isnan("val") & (F.abs("val") != float("inf")), F.col("val"))
    rows = points.select("db", "metric", series_key(F.col("tags")).alias("series_key"), hour.alias("hour"), finite.alias("val"))
    return rows.groupBy("db", "metric", "series_key", "hour").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count("val").alias("n_values"),
        F.min("val").alias("val_min"),
        F.max("val").alias("val_max"),
        F.sum("val").alias("val_sum"),
    )


def series_rollup_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored points rolled up by series and hour, to size downsampled tables."""
    return hourly_rollup(stored_points(spark, shared_store(spark, data_dir)))


def series_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct series, points and tag keys per table."""
    pts = stored_points(spark, shared_store(spark, data_dir))
    per_series = pts.groupBy("db", "metric", series_key(F.col("tags")).alias("series")).agg(
        F.count(F.lit(1)).alias("n"), F.first(F.map_keys("tags")).alias("keys")
    )
    keys = pts.select("db", "metric", F.explode(F.map_keys("tags")).alias("k")).groupBy("db", "metric").agg(
        F.countDistinct("k").alias("n_tag_keys")
    )
    series = per_series.groupBy("db", "metric").agg(F.count(F.lit(1)).alias("n_series"), F.sum("n").alias("n_points"))
    return series.join(keys, ["db", "metric"], "left").select(
        "db", "metric", "n_series", "n_points", F.coalesce("n_tag_keys", F.lit(0)).cast("bigint").alias("n_tag_keys")
    )


def estimated_series(points: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Points and estimated distinct series per table, with a relative standard error of at most ``rsd``.

    The sketches grow with the series they have seen, so the many small
    tables of a store send little.
    """
    rows = points.select("db", "metric", F.xxhash64(series_key(F.col("tags"))).alias("series"))
    sketch = F.hll_sketch_agg("series", math.ceil(2 * math.log2(1.04 / rsd)))
    return rows.groupBy("db", "metric").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.greatest(F.hll_sketch_estimate(sketch), F.lit(1)).cast("bigint").alias("n_series_est"),
    )


def approx_series_cardinality(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct series per table in one pass (HyperLogLog)."""
    return estimated_series(stored_points(spark, shared_store(spark, data_dir)), rsd)


def bucket_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points and series per hash partition of each table."""
    pts = stored_points(spark, shared_store(spark, data_dir))
    return pts.groupBy("db", "metric", "bucket").agg(
        F.count(F.lit(1)).alias("n_points"), F.countDistinct(series_key(F.col("tags"))).alias("n_series")
    )


def tag_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrence, distinct values, empties and longest text of every tag key."""
    pts = stored_points(spark, shared_store(spark, data_dir))
    kv = pts.select("db", "metric", F.explode("tags").alias("key", "text"))
    return kv.groupBy("db", "metric", "key").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.countDistinct("text").alias("n_values"),
        F.count(F.when(F.col("text") == "", F.lit(1))).alias("n_empty"),
        F.max(F.length("text")).cast("int").alias("max_len"),
    )


def metric_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables fed by more than one metric type, with the points of the minor types."""
    pts = stored_points(spark, shared_store(spark, data_dir))
    per_type = pts.groupBy("db", "metric", "metric_type").agg(F.count(F.lit(1)).alias("n"))
    tables = per_type.groupBy("db", "metric").agg(
        F.array_sort(F.collect_list("metric_type")).alias("types"),
        F.sum("n").alias("n_points"),
        # the most frequent type's count; a tie between types gives the same count
        F.max("n").alias("n_major"),
    )
    return tables.where(F.size("types") > 1).select(
        "db", "metric", "types", "n_points", (F.col("n_points") - F.col("n_major")).alias("n_minor")
    )


# --- registry queries -----------------------------------------------------------


def _observed(spark: SparkSession, data_dir: str) -> DataFrame:
    return observed_columns(routed_points(read_metric_requests(spark, data_dir)), REQUEST_ORDER)


def infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns and hash keys of every table from the points alone, with 'edge' settings."""
    points = routed_points(read_metric_requests(spark, data_dir))
    return infer_table_schema(points, edge_settings(spark, data_dir), REQUEST_ORDER)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed columns that ``table_columns`` does not register yet."""
    registry = registry_from_table_columns(read_table(spark, data_dir, "table_columns"))
    return drift_rows(_observed(spark, data_dir), registry).select(
        "db", "metric", "key", "role", "new_table", "first_seen"
    )


def update_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored registry after the batch."""
    return registry_now(spark, shared_store(spark, data_dir))


def _batch_additions(spark: SparkSession, data_dir: str, role: str) -> DataFrame:
    """Columns the batch added to tables that were registered before it."""
    root = shared_store(spark, data_dir)
    rows = layout.read_registry_rows(spark, root)
    seeded = rows.where(F.col("batch_id") == "0000-seed").select("db", "metric").distinct()
    added = rows.where((F.col("batch_id") == "b-000001") & (F.col("role") == role))
    return added.join(seeded, ["db", "metric"], "left_semi")


def evolve_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field columns added to existing tables; older rows read '' in them."""
    return _batch_additions(spark, data_dir, "field").select("db", "metric", "key", "first_seen")


def evolve_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag columns added to existing tables, never as hash keys."""
    return _batch_additions(spark, data_dir, "tag").select("db", "metric", "key", "is_partition_key", "first_seen")


def column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable, safe column name of every registered column."""
    reg = registry_now(spark, shared_store(spark, data_dir))
    return with_column_names(reg).select("db", "metric", "key", "role", "column_name")


def describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table's columns, types and roles as the registry knows them."""
    return describe_tables(registry_now(spark, shared_store(spark, data_dir)))


def metric_table(
    spark: SparkSession, data_dir: str, db: str = "metrics_checkout", metric: str = "http.server.request.duration"
) -> DataFrame:
    """One metric's points laid out wide: ts, val, a text column per registered key."""
    root = shared_store(spark, data_dir)
    columns = table_columns_of(registry_now(spark, root), db, metric)
    pts = layout.read_points(spark, root).where((F.col("db") == db) & (F.col("metric") == metric))
    return wide_table(pts, columns)


def wide_table_time_range(
    spark: SparkSession,
    data_dir: str,
    db: str = "metrics_checkout",
    metric: str = "http.server.request.duration",
    start: dt.datetime = dt.datetime(2026, 11, 5, tzinfo=dt.timezone.utc),
    end: dt.datetime = dt.datetime(2026, 11, 6, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """One metric's wide table over [start, end); the day bound prunes partitions."""
    root = shared_store(spark, data_dir)
    columns = table_columns_of(registry_now(spark, root), db, metric)
    pts = layout.read_points(spark, root).where(
        (F.col("db") == db)
        & (F.col("ts_date") >= F.lit(start.astimezone(dt.timezone.utc).date()))
        & (F.col("ts_date") <= F.lit(end.astimezone(dt.timezone.utc).date()))
        & (F.col("metric") == metric)
        & (F.col("ts") >= F.lit(start))
        & (F.col("ts") < F.lit(end))
    )
    return wide_table(pts, columns)


def hash_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hash partition of every stored point."""
    pts = stored_points(spark, shared_store(spark, data_dir))
    return pts.select("request_id", "received_at", "resource_pos", "metric_pos", "point_pos", "db", "metric", "bucket")


def limit_payloads(spark: SparkSession, data_dir: str, config_name: str = "default") -> DataFrame:
    """The written chunk of every stored point under the configuration's payload limits."""
    settings = edge_settings(spark, data_dir, config_name)
    pts = stored_points(spark, shared_store(spark, data_dir))
    chunked = payload_chunks(pts, settings.payload_max_lines, settings.payload_max_bytes)
    return chunked.select(
        "request_id", "received_at", "resource_pos", "metric_pos", "point_pos", "db", "metric", "ts_date", "chunk_id"
    )
