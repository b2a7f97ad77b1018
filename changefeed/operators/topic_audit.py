"""What the topic's messages tell about their source: events that capture lost, and the fields that events carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changefeed.functions import json_values as J
from changefeed.functions.columns import once
from changefeed.session import apply_required_conf

# A source partition's numbers are searched in slices of 2^20, so that no task sorts a whole partition.
SLICE_BITS = 20


def _events(messages: DataFrame) -> DataFrame:
    """``broker_ts`` and the parsed ``event`` of each message that is one JSON object."""
    apply_required_conf(messages.sparkSession)
    parsed = messages.select("broker_ts", "value", once(J.wrap_payload(F.col("value")), "_w"))
    return parsed.select("broker_ts", "value", once(J.payload(F.col("_w")), "event")).where(
        J.json_type(F.col("event")).startswith("OBJECT"))


def capture_gaps(messages: DataFrame) -> DataFrame:
    """Runs of source numbers that no message holds, between the lowest and highest number of each source partition.

    Columns: source_topic, source_partition, first_missing, last_missing, missing, before_at, after_at; the last two are
    the first arrivals of the numbers on either side. ``missing`` is null for a run of more than 2^63 - 1 numbers.
    """
    where = {name: F.try_variant_get("event", f"$.meta.{name}", "variant") for name in ("topic", "partition", "offset")}
    found = _events(messages).select("broker_ts", once(F.struct(*[v.alias(k) for k, v in where.items()]), "_m"))
    place = {"source_topic": J.string_only(F.col("_m.topic")), "source_partition": J.integer_only(F.col("_m.partition")),
             "number": J.integer_only(F.col("_m.offset"))}
    seen = found.select("broker_ts", *[v.alias(k) for k, v in place.items()]).dropna(subset=list(place)).groupBy(
        *place).agg(F.min("broker_ts").alias("at")).withColumn("slice", F.shiftright("number", SLICE_BITS))

    source = ["source_topic", "source_partition"]
    last = F.max(F.struct("number", "at"))
    slices = seen.groupBy(*source, "slice").agg(last.alias("last")).select(
        *source, "slice", F.lag("last").over(Window.partitionBy(*source).orderBy("slice")).alias("slice_before"))
    within = F.lag(F.struct("number", "at")).over(Window.partitionBy(*source, "slice").orderBy("number"))
    steps = seen.withColumn("before", within).join(slices, [*source, "slice"]).withColumn(
        "before", F.coalesce("before", "slice_before"))
    return steps.where(F.col("number") > F.try_add("before.number", F.lit(1))).select(
        *source, F.try_add("before.number", F.lit(1)).alias("first_missing"),
        F.try_subtract("number", F.lit(1)).alias("last_missing"),
        F.try_subtract(F.try_subtract("number", F.lit(1)), F.col("before.number")).alias("missing"),
        F.col("before.at").alias("before_at"), F.col("at").alias("after_at"))


def _json_kind(value: Column) -> Column:
    kind = J.json_type(value)
    return (F.when(value.isNull() | F.is_variant_null(value), "null").when(kind == "STRING", "string")
            .when(kind == "BOOLEAN", "boolean").when(kind.startswith("OBJECT"), "object")
            .when(kind.startswith("ARRAY"), "array").otherwise("number"))


def _members(path: Column, value: Column) -> Column:
    """The keys of an object or the elements of an array, each with its path; null for any other value."""
    keys = F.transform(F.map_entries(F.try_variant_get(value, "$", "map<string,variant>")), lambda e: F.struct(
        F.coalesce(F.concat(path, F.lit("."), e["key"]), e["key"]).alias("path"), e["value"].alias("value")))
    elements = F.transform(F.try_variant_get(value, "$", "array<variant>"), lambda e: F.struct(
        F.concat(path, F.lit("[]")).alias("path"), e.alias("value")))
    return F.coalesce(keys, elements)


def event_schema(messages: DataFrame) -> DataFrame:
    """Every field of the topic's events at any depth: path, json_type, messages, first_seen, last_seen.

    A message is taken apart level by level within its row, as often as it has opening brackets, which is never less
    than its depth.
    """
    no_fields = F.array().cast("array<struct<path: string, json_type: string>>")
    no_members = F.array().cast("array<struct<path: string, value: variant>>")
    start = F.struct(F.coalesce(_members(F.lit(None).cast("string"), F.col("event")), no_members).alias("level"),
                     no_fields.alias("fields"))

    def next_level(done: Column, _: Column) -> Column:
        below = F.flatten(F.transform(done["level"], lambda m: F.coalesce(_members(m["path"], m["value"]), no_members)))
        fields = F.transform(done["level"], lambda m: F.struct(
            m["path"].alias("path"), _json_kind(m["value"]).alias("json_type")))
        return F.struct(below.alias("level"), F.array_union(done["fields"], fields).alias("fields"))

    brackets = F.length("value") - F.length(F.translate("value", "{[", ""))
    fields = F.aggregate(F.sequence(F.lit(1), brackets), start, next_level, lambda done: done["fields"])
    return _events(messages).select("broker_ts", F.explode(fields).alias("field")).groupBy("field.path", "field.json_type").agg(
        F.count("*").alias("messages"), F.min("broker_ts").alias("first_seen"), F.max("broker_ts").alias("last_seen"))
