"""Dashboard marts over the staging table.

Counts are longs and shares unrounded doubles. A null key forms its own
group. Time series have no rows for empty periods. Every mart is a
single hash aggregation with map-side partial aggregation, so a hot key
(one wiki or one bot holding a large share of rows) is combined before the
shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefeed.functions.timecols import parse_instant, to_utc_literal

EDIT = "edit"
ARTICLE_NAMESPACE = 0
DASHBOARD_DAYS = 30
TOP_PAGES = 10


def _is_bot() -> Column:
    return F.col("is_bot") == F.lit(True)


def _is_human() -> Column:
    return F.col("is_bot") == F.lit(False)


def _share(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("double"), whole.cast("double"))


def breakdown_by_wiki(stg: DataFrame) -> DataFrame:
    """Per (wiki, event_type, event_date): totals, bot and human counts, bot share."""
    return (
        stg.groupBy("wiki", "event_type", "event_date")
        .agg(
            F.count(F.lit(1)).alias("events_total"),
            F.count_if(_is_bot()).alias("bot_events"),
            F.count_if(_is_human()).alias("human_events"),
        )
        .withColumn("bot_share", _share(F.col("bot_events"), F.col("events_total")))
        .orderBy(F.col("wiki").asc_nulls_last(), F.col("events_total").desc())
    )


def dashboard_daily_counts(stg: DataFrame, as_of, days: int = DASHBOARD_DAYS) -> DataFrame:
    """Events per day, by bots and by humans, for days on or after (day of as_of) - days."""
    first_day = F.date_sub(F.to_date(to_utc_literal(parse_instant(as_of))), days)
    return (
        stg.where(F.col("event_date") >= first_day)
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("events_total"),
            F.count_if(_is_bot()).alias("events_by_bots"),
            F.count_if(_is_human()).alias("events_by_humans"),
        )
        .orderBy("event_date")
    )


def dist_bot_vs_human(stg: DataFrame) -> DataFrame:
    """Events split into 'bot' (is_bot true) and 'human' (false or null)."""
    actor = F.when(_is_bot(), F.lit("bot")).otherwise(F.lit("human"))
    return (
        stg.groupBy(actor.alias("actor_type"))
        .agg(F.count(F.lit(1)).alias("events_total"))
        .orderBy(F.col("events_total").desc())
    )


def dist_by_namespace(stg: DataFrame) -> DataFrame:
    return (
        stg.groupBy("namespace_id")
        .agg(F.count(F.lit(1)).alias("events_total"))
        .orderBy(F.col("events_total").desc())
    )


def dist_by_type(stg: DataFrame) -> DataFrame:
    return (
        stg.groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("events_total"))
        .orderBy(F.col("events_total").desc())
    )


def kpi_overview(stg: DataFrame, as_of) -> DataFrame:
    """One row: totals, bot share and exact distinct users and pages (a page is its title)."""
    return stg.agg(
        to_utc_literal(parse_instant(as_of)).alias("computed_at"),
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(F.col("event_type") == EDIT).alias("total_edits"),
        _share(F.count_if(_is_bot()), F.count(F.lit(1))).alias("bot_share"),
        F.count_distinct("user_name").alias("unique_users"),
        F.count_distinct("title").alias("unique_pages"),
    )


# log2 of the number of HyperLogLog buckets: about 0.8 % relative standard error.
SKETCH_LG_K = 14


def daily_distinct_sketches(stg: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per event day: row counts and mergeable HyperLogLog sketches of users and pages.

    The sketches are small binary values that can be stored and merged
    later, so a window's distinct counts come from its days' sketches
    without re-reading rows.
    """
    return stg.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == EDIT).alias("edits"),
        F.count_if(_is_bot()).alias("bot_events"),
        F.hll_sketch_agg("user_name", lg_k).alias("users_sketch"),
        F.hll_sketch_agg("title", lg_k).alias("pages_sketch"),
    )


def approx_kpi_overview(stg: DataFrame, as_of, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """``kpi_overview`` with estimated distinct users and pages.

    Counts are exact; distinct users and pages are merged from per-day
    sketches (fixed-size state per task and per day, also usable on streams,
    where exact distinct counts are not supported).
    """
    days = daily_distinct_sketches(stg, lg_k)
    return days.agg(
        to_utc_literal(parse_instant(as_of)).alias("computed_at"),
        F.coalesce(F.sum("events"), F.lit(0)).cast("bigint").alias("total_events"),
        F.coalesce(F.sum("edits"), F.lit(0)).cast("bigint").alias("total_edits"),
        _share(F.sum("bot_events"), F.sum("events")).alias("bot_share"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("users_sketch")), F.lit(0)).alias("users_estimate"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("pages_sketch")), F.lit(0)).alias("pages_estimate"),
    )


def kpi_today(stg: DataFrame, as_of) -> DataFrame:
    """One row for the UTC day of ``as_of``: events, edits, article edits, bot share."""
    day = F.to_date(to_utc_literal(parse_instant(as_of)))
    edit = F.col("event_type") == EDIT
    return stg.where(F.col("event_date") == day).agg(
        day.alias("day"),
        F.count(F.lit(1)).alias("events_today"),
        F.count_if(edit).alias("edits_today"),
        F.count_if(edit & (F.col("namespace_id") == ARTICLE_NAMESPACE)).alias("article_edits_today"),
        _share(F.count_if(_is_bot()), F.count(F.lit(1))).alias("bot_share_today"),
    )


def top_pages_by_edits(stg: DataFrame, k: int = TOP_PAGES) -> DataFrame:
    """The ``k`` titles with most edits across all wikis; ties by title, null last."""
    return (
        stg.where(F.col("event_type") == EDIT)
        .groupBy("title")
        .agg(F.count(F.lit(1)).alias("edits"))
        .orderBy(F.col("edits").desc(), F.col("title").asc_nulls_last())
        .limit(k)
    )


def ts_bot_vs_human_daily(stg: DataFrame) -> DataFrame:
    return (
        stg.groupBy("event_date")
        .agg(F.count_if(_is_bot()).alias("bot_events"), F.count_if(_is_human()).alias("human_events"))
        .orderBy("event_date")
    )


def ts_events_daily(stg: DataFrame) -> DataFrame:
    return stg.groupBy("event_date").agg(F.count(F.lit(1)).alias("events_total")).orderBy("event_date")


def ts_events_hourly(stg: DataFrame) -> DataFrame:
    return stg.groupBy("event_hour").agg(F.count(F.lit(1)).alias("events_total")).orderBy("event_hour")


def all_marts(stg: DataFrame, as_of) -> dict[str, DataFrame]:
    """The eleven dashboard marts by view name."""
    return {
        "breakdown_by_wiki": breakdown_by_wiki(stg),
        "dashboard_daily_counts": dashboard_daily_counts(stg, as_of),
        "dist_bot_vs_human": dist_bot_vs_human(stg),
        "dist_by_namespace": dist_by_namespace(stg),
        "dist_by_type": dist_by_type(stg),
        "kpi_overview": kpi_overview(stg, as_of),
        "kpi_today": kpi_today(stg, as_of),
        "top_pages_by_edits": top_pages_by_edits(stg),
        "ts_bot_vs_human_daily": ts_bot_vs_human_daily(stg),
        "ts_events_daily": ts_events_daily(stg),
        "ts_events_hourly": ts_events_hourly(stg),
    }
