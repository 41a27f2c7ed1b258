"""The metric ingest job: requests in, points, registry, rejects and counts out.

One run of :func:`ingest_batch` stores one batch:

1. route every metric (flatten, keep-first-name, service check) and list the keys of its points;
2. compare the tables and columns the points need with the registry and
   write the additions (the registry is written before any point, since a
   registered column without data is harmless and the reverse is not);
   writers that run at once agree here on the hash keys of a new table;
3. lay out the points with their tags, give each its hash bucket and append them;
4. write the rejects and the rows added to each table.

Every output replaces its own ``batch_id`` partitions, so a re-run of the
same batch, also after a crash half-way, leaves exactly one copy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telestore.operators.registry import (
    TableSettings,
    current_registry,
    listed_columns,
    registry_additions,
    registry_from_table_columns,
    settings_from_config,
    with_bucket,
    REGISTRY_COLUMNS,
)
from telestore.operators.routing import keys_of_metrics, reject_rows, routable_metrics, routed_points
from telestore.sources.tables import read_metric_requests, read_table
from telestore.store import layout
from telestore.workspace import remove_run_dir, stored

SEED_BATCH = "0000-seed"
REQUEST_ORDER = ["received_at", "request_id"]
FILE_ORDER = ["file_path", "line_no"]


@dataclass(frozen=True)
class IngestOptions:
    """How one batch is stored."""

    settings: TableSettings = TableSettings()
    time_source: str = "arrival"
    arrival_col: str = "received_at"
    order_cols: tuple[str, ...] = tuple(REQUEST_ORDER)
    dedup_names: bool = True
    int_values: str = "cast"


def seed_registry(spark: SparkSession, table_columns: DataFrame, root: str) -> None:
    """Store columns registered before this store existed (idempotent)."""
    layout.write_registry_rows(current_registry(registry_from_table_columns(table_columns)), root, SEED_BATCH)


def registry_now(spark: SparkSession, root: str) -> DataFrame:
    """The current registry of a store: one row per (db, metric, key, role)."""
    return current_registry(layout.read_registry_rows(spark, root).select(*REGISTRY_COLUMNS))


def ingest_batch(
    spark: SparkSession,
    requests: DataFrame,
    root: str,
    batch_id: str,
    options: IngestOptions = IngestOptions(),
    extra_rejects: DataFrame | None = None,
    points_batch: Column | None = None,
) -> None:
    """Store one batch of requests in the store at ``root`` (see module docs).

    ``points_batch`` optionally spreads the points over several batch
    partitions named by a column (such as the arrival hour), all sorting
    after ``batch_id``; registry, rejects and counts stay under ``batch_id``.
    """
    if batch_id <= SEED_BATCH:
        raise ValueError(f"batch ids must sort after {SEED_BATCH!r}, got {batch_id!r}")
    order = list(options.order_cols)
    # the registry pass and the counts need only the keys and the number of
    # points of each metric, which are kept in the session's shared folder
    # meanwhile; the points themselves are laid out once, on their way into the store
    metrics, folder = stored(keys_of_metrics(routable_metrics(requests, options.dedup_names)), "metric-keys")
    try:
        _store_batch(spark, requests, metrics, root, batch_id, options, order, extra_rejects, points_batch)
    finally:
        remove_run_dir(spark, folder)


def _store_batch(spark, requests, metrics, root, batch_id, options, order, extra_rejects, points_batch) -> None:

    # 2. registry additions, written first
    # the whole registry counts, this batch's own earlier rows included, and
    # rows are only ever added: a table keeps its hash keys, and a series its
    # bucket, whatever the ids and the order of batches and however often one runs
    observed = listed_columns(metrics, order, options.arrival_col).checkpoint(eager=True)
    layout.add_registry_rows(spark, root, batch_id, lambda rows: registry_additions(
        observed, current_registry(rows.select(*REGISTRY_COLUMNS)), options.settings))
    registry = registry_now(spark, root)

    # 3. points
    # only the tables this batch writes need their hash keys, which bounds
    # what the bucket join may broadcast by the batch, not by the registry
    batch_tables = observed.select("db", "metric").distinct()
    points = routed_points(requests, options.time_source, options.arrival_col, options.dedup_names, options.int_values)
    registry = registry.join(batch_tables, ["db", "metric"], "left_semi")
    layout.write_points(with_bucket(spark, points, registry), root, batch_id if points_batch is None else points_batch)

    # 4. rejects and counts; rows_added is measured against the batch's last
    # completed run, so a clean re-run adds 0 and a replay after a crash
    # reports the batch's whole contribution once
    rejects = reject_rows(requests, options.dedup_names)
    if extra_rejects is not None:
        rejects = rejects.unionByName(extra_rejects, allowMissingColumns=True)
    layout.write_rejects(rejects, root, batch_id)
    before = layout.read_counts(spark, root).where(F.col("batch_id") == batch_id).select(
        "db", "metric", F.col("rows_in_batch").alias("n_before")
    ).checkpoint(eager=True)
    # the points of the routed metrics are exactly the rows written, so the batch's
    # rows per table are counted from them rather than by listing the store
    after = metrics.groupBy("db", "metric").agg(F.sum("n_points").alias("n_after"))
    counts = after.join(before, ["db", "metric"], "full").select(
        "db",
        "metric",
        (F.coalesce(F.col("n_after"), F.lit(0)) - F.coalesce(F.col("n_before"), F.lit(0))).alias("rows_added"),
        F.coalesce(F.col("n_after"), F.lit(0)).alias("rows_in_batch"),
    )
    layout.write_counts(counts, root, batch_id)


def edge_settings(spark: SparkSession, data_dir: str, config_name: str = "edge") -> TableSettings:
    return settings_from_config(read_table(spark, data_dir, "exporter_configs"), config_name)


def build_store(
    spark: SparkSession,
    data_dir: str,
    root: str,
    config_name: str = "edge",
    time_source: str = "arrival",
    batch_id: str = "b-000001",
) -> str:
    """Seed a store with ``table_columns`` and ingest all of ``metric_requests`` as one batch."""
    seed_registry(spark, read_table(spark, data_dir, "table_columns"), root)
    opts = IngestOptions(settings=edge_settings(spark, data_dir, config_name), time_source=time_source)
    ingest_batch(spark, read_metric_requests(spark, data_dir), root, batch_id, opts)
    return root
