"""What users do over time: active editors over moving windows, sessions of activity, and who comes back."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changefeed.operators.marts import EDIT

ACTIVE_WINDOWS = (1, 7, 30)
SESSION_GAP_SECONDS = 3600


def _people_edits(raw: DataFrame) -> DataFrame:
    return raw.where((F.col("type") == EDIT) & (F.col("bot") == F.lit(False)) & F.col("user_name").isNotNull()).select(
        "user_name", F.to_date("event_ts").alias("edited"))


def active_editors(raw: DataFrame, last_day: _dt.date, days: int = 30,
                   windows: tuple[int, ...] = ACTIVE_WINDOWS) -> DataFrame:
    """Per day, how many people edited in the 1, 7 and 30 days up to it: day, active_1d, active_7d, active_30d.

    An edit day counts until the user's next one, or until the longest window has passed. Users with the same edit day
    and the same time to the next are summed up first, so only a few thousand numbers are spread over the days, never a
    user's rows. ``raw`` must reach back ``days`` and the longest window before ``last_day``.
    """
    longest = max(windows)
    first_day = last_day - _dt.timedelta(days=days - 1)
    edit_days = _people_edits(raw).where(F.col("edited").between(
        F.lit(first_day - _dt.timedelta(days=longest - 1)), F.lit(last_day))).distinct()
    following = F.lead("edited").over(Window.partitionBy("user_name").orderBy("edited"))
    lasting = F.least(F.coalesce(F.date_diff(following, F.col("edited")), F.lit(longest)), F.lit(longest))
    spans = edit_days.select("edited", lasting.alias("lasting")).groupBy("edited", "lasting").agg(F.count("*").alias("users"))
    spread = spans.select("edited", "users", F.explode(F.sequence(
        F.col("edited"), F.date_add("edited", F.col("lasting") - 1))).alias("day"))
    age = F.date_diff("day", "edited")
    counts = spread.groupBy("day").agg(*[
        F.sum(F.when(age < w, F.col("users")).otherwise(0)).alias(f"active_{w}d") for w in windows])
    calendar = raw.sparkSession.range(days).select(F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("day"))
    return calendar.join(counts, "day", "left").select(
        "day", *[F.coalesce(f"active_{w}d", F.lit(0)).alias(f"active_{w}d") for w in windows])


def activity_sessions(stg: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Each user's staged events in sessions, split where more than ``gap_seconds`` pass without any.

    Columns: user_name, session_start, session_end, events, edits, pages. A user's time is cut into days, so that a bot
    with a tenth of all rows is not sorted by one task: sessions are found within each day, and one row per user and
    day tells how they go on from the day before.
    """
    events = stg.where(F.col("user_name").isNotNull()).groupBy("user_name", "event_date", "event_ts", "title").agg(
        F.count("*").alias("events"), F.count_if(F.col("event_type") == EDIT).alias("edits"))
    seconds = events.select("user_name", "event_date", "event_ts").distinct()

    day = ["user_name", "event_date"]
    earlier_days = Window.partitionBy("user_name").orderBy("event_date").rowsBetween(Window.unboundedPreceding, -1)
    latest = seconds.groupBy(*day).agg(F.max("event_ts").alias("latest")).select(
        *day, F.max("latest").over(earlier_days).alias("day_before"))
    within = Window.partitionBy(*day).orderBy("event_ts")
    before = F.coalesce(F.lag("event_ts").over(within), F.col("day_before"))
    marked = seconds.join(latest, day).withColumn("before", before).withColumn("start", F.when(
        F.col("before").isNull() | (F.unix_micros("event_ts") - F.unix_micros("before") > gap_seconds * 1_000_000),
        F.col("event_ts")))
    carried = marked.groupBy(*day).agg(F.max("start").alias("start")).select(
        *day, F.max("start").over(earlier_days).alias("carried"))
    placed = marked.select(*day, "event_ts", F.max("start").over(within).alias("start")).join(carried, day).select(
        *day, "event_ts", F.coalesce("start", "carried").alias("session_start"))
    return events.join(placed, [*day, "event_ts"]).groupBy("user_name", "session_start").agg(
        F.max("event_ts").alias("session_end"), F.sum("events").alias("events"), F.sum("edits").alias("edits"),
        F.count_distinct("title").alias("pages"))


def editor_retention(raw: DataFrame, since: _dt.date, weeks: int) -> DataFrame:
    """Of the people whose first edit lies in a week, how many edited again in each later one.

    Columns: cohort_start, weeks_later, joined, returned, retention. Weeks are counted from ``since``; edits outside the
    ``weeks`` are ignored. A user is reduced to the set of their weeks before anything is shuffled.
    """
    week = F.floor(F.date_diff("edited", F.lit(since)) / 7).cast("int")
    active = _people_edits(raw).select("user_name", week.alias("week")).where(F.col("week").between(0, weeks - 1)).groupBy(
        "user_name").agg(F.collect_set("week").alias("active"))
    pairs = active.select(F.array_min("active").alias("first"), F.explode("active").alias("week")).groupBy("first", "week").agg(
        F.count("*").alias("people"))
    cohorts = pairs.groupBy("first").agg(
        F.max(F.when(F.col("week") == F.col("first"), F.col("people"))).alias("joined"),
        F.map_from_entries(F.collect_list(F.struct("week", "people"))).alias("by_week"))
    later = F.explode(F.sequence(F.lit(0), weeks - 1 - F.col("first"))).alias("weeks_later")
    returned = F.coalesce(F.try_element_at("by_week", F.col("first") + F.col("weeks_later")), F.lit(0))
    return cohorts.select("*", later).select(
        F.date_add(F.lit(since), F.col("first") * 7).alias("cohort_start"), "weeks_later", "joined",
        returned.alias("returned"), (returned / F.col("joined")).alias("retention"))
