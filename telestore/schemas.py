"""Declared schemas (Spark DDL) for inputs and stored outputs.

Inputs are always read with these schemas, never inferred: inference is
slow at scale, and it turns partition values such as ``007`` into numbers.
"""

from __future__ import annotations

# One typed OTLP attribute value; at most one member is set.  Nested array
# and key-value list values are kept as OTLP/JSON text.
ANY = (
    "struct<stringValue:string,boolValue:boolean,intValue:bigint,doubleValue:double,"
    "bytesValue:binary,arrayValue:string,kvlistValue:string>"
)
ATTRS = f"array<struct<key:string,value:{ANY}>>"

NUMBER_POINT = (
    f"struct<attributes:{ATTRS},startTimeUnixNano:bigint,timeUnixNano:bigint,"
    "asDouble:double,asInt:bigint,flags:int>"
)
DISTRIBUTION_POINT = (
    f"struct<attributes:{ATTRS},startTimeUnixNano:bigint,timeUnixNano:bigint,"
    "count:bigint,sum:double>"
)
METRIC = (
    f"struct<name:string,description:string,unit:string,metadata:{ATTRS},"
    f"gauge:struct<dataPoints:array<{NUMBER_POINT}>>,"
    f"sum:struct<dataPoints:array<{NUMBER_POINT}>,aggregationTemporality:int,isMonotonic:boolean>,"
    f"histogram:struct<dataPoints:array<{DISTRIBUTION_POINT}>,aggregationTemporality:int>,"
    f"summary:struct<dataPoints:array<{DISTRIBUTION_POINT}>>,"
    f"exponentialHistogram:struct<dataPoints:array<{DISTRIBUTION_POINT}>,aggregationTemporality:int>>"
)
RESOURCE_METRICS = (
    f"array<struct<resource:struct<attributes:{ATTRS},droppedAttributesCount:int>,"
    f"scopeMetrics:array<struct<scope:struct<name:string,version:string>,metrics:array<{METRIC}>>>,"
    "schemaUrl:string>>"
)

METRIC_REQUESTS = (
    f"request_id bigint, received_at timestamp, sender string, resourceMetrics {RESOURCE_METRICS}"
)

# The members the flatten, routing and registry read.  Reading with this
# schema lets Parquet skip every other nested column (descriptions, units,
# start times, counts, flags, scopes) and keeps plans over the nested type
# small.
_NARROW_NUMBER_POINT = f"struct<attributes:{ATTRS},timeUnixNano:bigint,asDouble:double,asInt:bigint>"
_NARROW_DISTRIBUTION_POINT = f"struct<attributes:{ATTRS},timeUnixNano:bigint,sum:double>"
_NARROW_METRIC = (
    f"struct<name:string,metadata:{ATTRS},"
    f"gauge:struct<dataPoints:array<{_NARROW_NUMBER_POINT}>>,"
    f"sum:struct<dataPoints:array<{_NARROW_NUMBER_POINT}>>,"
    f"histogram:struct<dataPoints:array<{_NARROW_DISTRIBUTION_POINT}>>,"
    f"summary:struct<dataPoints:array<{_NARROW_DISTRIBUTION_POINT}>>,"
    f"exponentialHistogram:struct<dataPoints:array<{_NARROW_DISTRIBUTION_POINT}>>>"
)
NARROW_RESOURCE_METRICS = (
    f"array<struct<resource:struct<attributes:{ATTRS}>,scopeMetrics:array<struct<metrics:array<{_NARROW_METRIC}>>>>>"
)
NARROW_METRIC_REQUESTS = (
    f"request_id bigint, received_at timestamp, sender string, resourceMetrics {NARROW_RESOURCE_METRICS}"
)

# OTLP/JSON writes 64-bit integers as quoted strings, so the text parser
# reads them as strings and casts afterwards.  bytesValue is base64 text,
# which the JSON reader decodes into binary directly.
_JSON_ANY = ANY.replace("intValue:bigint", "intValue:string")
_JSON_ATTRS = f"array<struct<key:string,value:{_JSON_ANY}>>"
JSON_RESOURCE_METRICS = (
    RESOURCE_METRICS.replace(ATTRS, _JSON_ATTRS)
    .replace("UnixNano:bigint", "UnixNano:string")
    .replace("asInt:bigint", "asInt:string")
    .replace("count:bigint", "count:string")
)
JSON_REQUEST = f"struct<resourceMetrics:{JSON_RESOURCE_METRICS}>"

METRIC_PAYLOADS = (
    "file_path string, line_no bigint, line string")

SPAN_RECORDS = (
    "trace_id string, span_id string, parent_span_id string, name string, kind string, "
    "start_time timestamp, end_time timestamp, status_code string, status_message string, "
    f"resource_attributes {ATTRS}, attributes {ATTRS}, received_at timestamp"
)
LOG_RECORDS = (
    "ts timestamp, observed_ts timestamp, severity_number int, severity_text string, "
    f"body string, trace_id string, resource_attributes {ATTRS}, attributes {ATTRS}"
)
_HISTOGRAM_BODY = (
    "value_count bigint, value_sum double, explicit_bounds array<double>, bucket_counts array<bigint>, "
    "exemplars array<struct<value:double,time:timestamp,trace_id:string,span_id:string>>"
)
HISTOGRAM_RECORDS = (
    f"point_id bigint, received_at timestamp, resource_attributes {ATTRS}, metric string, attributes {ATTRS}, "
    f"temporality int, start_time timestamp, point_time timestamp, {_HISTOGRAM_BODY}"
)
SENSOR_READINGS = (
    "ts timestamp, sid int, value float, flag tinyint")
SENSOR_BINDINGS = (
    "set_name string, sid int")
EXPORTER_CONFIGS = (
    "config_name string, partition_num int, ttl_hours int, payload_max_lines int, "
    "payload_max_bytes bigint, metrics_schema string, span_table string, "
    "span_dimensions array<string>, span_fields array<string>, custom_key_scope string"
)
SPAN_RULES = (
    "config_name string, rule_pos int, keys array<string>, table_name string, "
    "span_dimensions array<string>, span_fields array<string>"
)
TABLE_COLUMNS = (
    "db string, table_name string, column_name string, role string, is_partition_key boolean, "
    "partition_num int, ttl_hours int, first_seen timestamp"
)

INPUT_TABLES = {
    "metric_requests": METRIC_REQUESTS,
    "metric_payloads": METRIC_PAYLOADS,
    "span_records": SPAN_RECORDS,
    "log_records": LOG_RECORDS,
    "histogram_records": HISTOGRAM_RECORDS,
    "sensor_readings": SENSOR_READINGS,
    "sensor_bindings": SENSOR_BINDINGS,
    "exporter_configs": EXPORTER_CONFIGS,
    "span_rules": SPAN_RULES,
    "table_columns": TABLE_COLUMNS,
}

# Stored points: one long table for every metric.  db, ts_date and
# batch_id are directory partitions; bucket is the hash partition of the
# point's series within its table.
POINTS = (
    "request_id bigint, received_at timestamp, file_path string, line_no bigint, "
    "resource_pos int, metric_pos int, point_pos int, metric string, metric_type string, "
    "ts timestamp, val double, tags map<string,string>, fields map<string,string>, bucket int, "
    "db string, ts_date date, batch_id string"
)
# Columns of stored points as readers see them, for request and file lineage.
POINT_COLUMNS = [
    "request_id", "received_at", "resource_pos", "metric_pos", "point_pos", "db", "metric",
    "metric_type", "ts", "val", "tags", "fields", "bucket", "ts_date",
]
FILE_POINT_COLUMNS = ["file_path", "line_no"] + POINT_COLUMNS[2:]
POINT_PARTITIONS = ["db", "ts_date", "batch_id"]

# Registry: one row per column of each metric table.
REGISTRY = (
    "db string, metric string, key string, role string, is_partition_key boolean, "
    "partition_num int, ttl_hours int, first_seen timestamp, batch_id string"
)

REJECTS = (
    "request_id bigint, received_at timestamp, sender string, file_path string, line_no bigint, "
    "resource_pos int, metric_pos int, reason string, n_points bigint, payload string, batch_id string"
)

# Rows per table and batch: rows_in_batch is what the batch holds now,
# rows_added what its latest run added to the table.
TABLE_COUNTS = (
    "db string, metric string, rows_added bigint, rows_in_batch bigint, batch_id string")

# Stored spans and logs, partitioned by table (or db), UTC day and batch.
SPANS_STORED = (
    "table_name string, trace_id string, span_id string, ts timestamp, duration_us bigint, "
    "tags map<string,string>, fields map<string,string>, ts_date date, batch_id string"
)
LOGS_STORED = (
    "db string, ts timestamp, observed_ts timestamp, severity_text string, body string, "
    "tags map<string,string>, ts_date date, batch_id string"
)

# Stored histogram points, and those set aside with a reason.
HISTOGRAMS_STORED = (
    "point_id bigint, received_at timestamp, db string, metric string, tags map<string,string>, temporality int, "
    f"start_time timestamp, point_time timestamp, {_HISTOGRAM_BODY}, reason string, batch_id string"
)
