"""telestore: OTLP telemetry to queryable time-series tables on Spark.

Nested metric export requests are flattened into one long row per data
point, repeated metric names are removed per resource, points are routed to
a database per service and a table per metric, table schemas are inferred
and evolved in a registry, and points are stored as Parquet partitioned by
database, day and batch.  Spans and logs get rule-based tables.  Every
operator is a DataFrame transformation shared by batch and streaming jobs.
"""

__version__ = "0.1.0"
