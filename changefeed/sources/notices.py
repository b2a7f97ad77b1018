"""Storage notices as a stream.

A notice carries a string map of attributes. From files (JSON or Parquet)
the attributes come as written; from Kafka they are the record headers,
turned into the same list of key/value pairs, so one parser serves both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, TimestampType

from changefeed.session import apply_required_conf

NOTICE_INPUT = StructType([
    StructField("arrival_seq", LongType()),
    StructField("message_id", StringType()),
    StructField("publish_time", TimestampType()),
    StructField("attributes", ArrayType(StructType([
        StructField("key", StringType()), StructField("value", StringType())]))),
])


def arrival_order(arrived: Column, partition: Column, offset: Column) -> Column:
    """A number that orders notices of all partitions by arrival, to the millisecond, and then by offset."""
    return F.shiftleft(F.unix_millis(arrived), 22) + F.shiftleft(F.pmod(offset, F.lit(1 << 14)), 8) + F.pmod(
        partition, F.lit(1 << 8))


def read_notice_stream(spark: SparkSession, fmt: str = "parquet", path: str | None = None,
                       options: dict | None = None) -> DataFrame:
    """Notices as a stream of (arrival_seq, message_id, publish_time, attributes)."""
    apply_required_conf(spark)
    options = dict(options or {})
    if fmt == "kafka":
        options.setdefault("startingOffsets", "earliest")
        options.setdefault("includeHeaders", "true")
        raw = spark.readStream.format("kafka").options(**options).load()
        headers = F.transform(F.col("headers"), lambda h: F.struct(
            h["key"].alias("key"), h["value"].cast("string").alias("value")))
        return raw.select(
            arrival_order(F.col("timestamp"), F.col("partition"), F.col("offset")).alias("arrival_seq"),
            F.col("key").cast("string").alias("message_id"),
            F.col("timestamp").alias("publish_time"),
            headers.alias("attributes"),
        )
    return spark.readStream.schema(NOTICE_INPUT).options(**options).format(fmt).load(path)
