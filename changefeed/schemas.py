"""Schemas of the tables at each stage of the pipeline."""

from pyspark.sql.types import (
    BooleanType, DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

# Raw warehouse table: append-only, no key; event_ts is required.
RAW = StructType([
    StructField("event_ts", TimestampType(), False),
    StructField("wiki", StringType()),
    StructField("type", StringType()),
    StructField("user_name", StringType()),
    StructField("bot", BooleanType()),
    StructField("title", StringType()),
    StructField("namespace_id", LongType()),
])
RAW_COLUMNS = [f.name for f in RAW.fields]

# Lake rows: the seven data columns, partitioned on disk by dt and hour.
LAKE_DATA = StructType([
    StructField("event_ts", TimestampType(), False),
    StructField("wiki", StringType()),
    StructField("type", StringType()),
    StructField("user_name", StringType()),
    StructField("bot", BooleanType()),
    StructField("title", StringType()),
    StructField("namespace_id", IntegerType()),
])
LAKE = StructType(LAKE_DATA.fields + [
    StructField("dt", StringType()),
    StructField("hour", StringType()),
])
LAKE_COLUMNS = [f.name for f in LAKE.fields]
LAKE_DATA_COLUMNS = [f.name for f in LAKE_DATA.fields]

# Staging: the rolling analysis window the marts read.
STAGING = StructType([
    StructField("event_ts", TimestampType()),
    StructField("event_date", DateType()),
    StructField("event_hour", TimestampType()),
    StructField("wiki", StringType()),
    StructField("event_type", StringType()),
    StructField("user_name", StringType()),
    StructField("is_bot", BooleanType()),
    StructField("title", StringType()),
    StructField("namespace_id", LongType()),
])
STAGING_COLUMNS = [f.name for f in STAGING.fields]

# Parsed storage notice.
NOTICE = StructType([
    StructField("arrival_seq", LongType()),
    StructField("bucket", StringType()),
    StructField("object", StringType()),
    StructField("generation", StringType()),
    StructField("event_time", StringType()),
    StructField("event_type", StringType()),
    StructField("file_path", StringType()),
    StructField("prefix", StringType()),
])
NOTICE_COLUMNS = [f.name for f in NOTICE.fields]

# One row per folder load attempt.
LOAD_AUDIT = StructType([
    StructField("generation", StringType()),
    StructField("status", StringType()),
    StructField("loaded_uri", StringType()),
    StructField("failed_uri", StringType()),
    StructField("target_table", StringType()),
    StructField("output_rows", LongType()),
    StructField("dt", StringType()),
    StructField("hour", IntegerType()),
    StructField("error", StringType()),
])
LOAD_AUDIT_COLUMNS = [f.name for f in LOAD_AUDIT.fields]

# Topic messages as consumed.
TOPIC = StructType([
    StructField("offset", LongType()),
    StructField("partition", IntegerType()),
    StructField("broker_ts", TimestampType()),
    StructField("value", StringType()),
])

FEED_LINES = StructType([
    StructField("stream_id", StringType()),
    StructField("line_no", LongType()),
    StructField("received_at", TimestampType()),
    StructField("line", StringType()),
])

FOLDER_POLLS = StructType([
    StructField("bucket", StringType()),
    StructField("prefix", StringType()),
    StructField("generation", StringType()),
    StructField("poll_no", IntegerType()),
    StructField("polled_at", TimestampType()),
    StructField("file_count", LongType()),
    StructField("total_size", LongType()),
])

LAKE_OBJECTS = StructType([
    StructField("bucket", StringType()),
    StructField("name", StringType()),
    StructField("size", LongType()),
    StructField("created_at", TimestampType()),
    StructField("generation", LongType()),
])
