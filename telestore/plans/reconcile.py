"""Audit of an ingest: every received data point is stored, rejected or dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telestore.operators.flatten import metric_entries, resource_entries
from telestore.plans.metric_store import shared_store
from telestore.sources.tables import read_metric_requests
from telestore.store import layout

ARRIVAL = ["request_id", "received_at"]
GROUP = ["sender", "day"]
FATES = ["n_repeated_name", "n_no_service", "n_no_name", "n_stored"]


def reconcile(requests: DataFrame, points: DataFrame, rejects: DataFrame) -> DataFrame:
    """Per sender and UTC day of arrival, what became of the data points of ``requests``.

    n_received counts the points of all typed metrics and n_repeated_name
    those under a metric name that its resource had already used.  The other
    fates are counted in what was written: n_no_service and n_no_name in
    ``rejects``, n_stored in ``points``.  n_missing is what is left: positive
    for lost points, negative for points stored twice.  A stored point
    belongs to the sender of the request with its id and arrival time.
    """
    day = layout.utc_date(F.col("received_at")).alias("day")
    entries = metric_entries(resource_entries(requests)).where(F.col("metric_type").isNotNull())
    received = entries.groupBy("sender", day).agg(
        F.sum("n_points").alias("n_received"), F.sum(F.when(~F.col("kept"), F.col("n_points"))).alias("n_repeated_name"))
    refused = rejects.groupBy("sender", day).agg(
        F.sum(F.when(F.col("reason") == "no_service", F.col("n_points"))).alias("n_no_service"),
        F.sum(F.when(F.col("reason") == "no_metric_name", F.col("n_points"))).alias("n_no_name"))
    senders = requests.groupBy(*ARRIVAL).agg(F.min("sender").alias("sender"))
    stored = points.groupBy(*ARRIVAL).agg(F.count("*").alias("n")).join(senders, ARRIVAL).groupBy("sender", day).agg(F.sum("n").alias("n_stored"))
    # the parts are added up rather than joined, since a sender may be NULL
    parts = requests.select("sender", day).distinct()
    for part in (received, refused, stored):
        parts = parts.unionByName(part, allowMissingColumns=True)
    summed = parts.groupBy(*GROUP).agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(n) for n in ("n_received", *FATES)])
    return summed.withColumn("n_missing", F.col("n_received") - sum(F.col(n) for n in FATES))


def reconcile_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts for every data point of the requests in the batch store."""
    root = shared_store(spark, data_dir)
    return reconcile(read_metric_requests(spark, data_dir), layout.read_points(spark, root), layout.read_rejects(spark, root))
